"""Paginated customer journey worklists and their file exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.expressions import is_in
from trowel.operators.ordering import ValueOrder
from trowel.operators.paging import Cursor, Paginator
from trowel.operators.reshape import cast_report_types
from trowel.plans.core.hierarchy import Scope, filter_by_scope
from trowel.plans.journey.board import assign_contracts_to_cards
from trowel.plans.journey.stages import (
    filter_by_search,
    staged_contracts,
    with_contacts,
)
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.delimited import read_delimited, write_delimited
from trowel.sources.editions import VersionedOutput
from trowel.sources.snapshot import Snapshot

_OPEN_BUCKETS = range(1, 8)
_LIST_COLUMNS = [
    "customer_name",
    "customer_phone",
    "cso_name",
    "days_in_stage",
    "pct_paid",
    "sqme",
]
_EXPORT_COLUMNS = """contract_id app_bucket country branch customer_name customer_phone cso_name signed days_in_stage pct_paid
    sqme outstanding_amount""".split()


def _paginate(
    df: DataFrame, paginator: Paginator, page: int | None, after: Cursor | None
) -> DataFrame:
    """Return the page following the ``after`` cursor, otherwise page number ``page``, or all rows if neither is set."""
    list_df = df.select("contract_id", *paginator.within, *_LIST_COLUMNS)
    if after is not None:
        paged_df = paginator.numbered_after(cast_report_types(list_df), after)
    else:
        paged_df = (
            paginator.numbered(list_df)
            if page is None
            else paginator.page(list_df, page)
        )
    return cast_report_types(
        paged_df, ["contract_id", *paginator.within, "position", "page", *_LIST_COLUMNS]
    )


def journey_worklist(
    spark: SparkSession,
    data_dir: str,
    bucket: int | None = None,
    search: str = "",
    sort_by: str = "days_in_stage",
    descending: bool = True,
    page: int | None = None,
    page_size: int = 50,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    after: Cursor | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Return paginated call lists per country and open bucket, by default sorted by days in stage descending.

    ``search`` is a case-insensitive literal match on customer name, customer phone and seller name; an empty string
    disables it. Nulls sort last in both directions, and ``contract_id`` breaks ties to keep pagination stable.
    ``None`` selects all buckets, pages or locations. With a location filter, pages are numbered within that location.
    Pass a page's last row as the ``after`` cursor to get the next page of its list without numbering the other rows.
    """
    if sort_by not in _LIST_COLUMNS:
        raise ValueError(
            f"Cannot sort by {sort_by!r}; choose one of {', '.join(_LIST_COLUMNS)}"
        )
    snapshot = Snapshot(spark, data_dir, today)
    buckets = _OPEN_BUCKETS if bucket is None else [bucket]
    staged_df = (
        Scope(country, branch, territory)
        .keep(staged_contracts(snapshot))
        .filter(is_in("app_bucket", buckets))
    )
    matched_df = filter_by_search(with_contacts(snapshot, staged_df), search)
    paginator = Paginator(
        ValueOrder(sort_by, "contract_id", descending),
        ["country", "app_bucket"],
        page_size,
    )
    return _paginate(matched_df, paginator, page, after)


def journey_card_list(
    spark: SparkSession,
    data_dir: str,
    card: str | None = None,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    search: str = "",
    page: int | None = None,
    page_size: int = 50,
    after: Cursor | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Return exactly the contracts counted by each ``journey_board`` card, sorted by days in stage descending.

    Pagination is stable, and pages are numbered within the selected location, or per country if there is none.
    ``None`` selects all cards or pages. Pass a page's last row as the ``after`` cursor to get the next page of its
    list without numbering the other rows.
    """
    snapshot = Snapshot(spark, data_dir, today)
    cards_df = filter_by_scope(
        assign_contracts_to_cards(snapshot, Scope(country, branch, territory)),
        card=card,
    )
    matched_df = filter_by_search(with_contacts(snapshot, cards_df), search)
    sort_order = ValueOrder("days_in_stage", "contract_id", descending=True)
    return _paginate(
        matched_df, Paginator(sort_order, ["country", "card"], page_size), page, after
    )


def journey_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export the journey lists as CSV partitioned by bucket and as unpartitioned TSV, then return the CSV read back.

    Both outputs replace the previous export together. They are written to the ``csv`` and ``tsv`` subdirectories of
    ``VersionedOutput(spark, "<store_dir>/journey_export").current()``.
    """
    snapshot = Snapshot(spark, data_dir, today)
    contracts_df = with_contacts(
        snapshot, staged_contracts(snapshot).filter("app_bucket IS NOT NULL")
    )
    export_df = checkpoint_df(cast_report_types(contracts_df, _EXPORT_COLUMNS))
    output = VersionedOutput(spark, resolve_job_dir(spark, store_dir, "journey_export"))
    with output.replacement() as version_dir:
        write_delimited(export_df, f"{version_dir}/csv", split_by="app_bucket")
        write_delimited(export_df, f"{version_dir}/tsv", separator="\t")
    return read_delimited(spark, f"{output.current()}/csv", export_df.schema)
