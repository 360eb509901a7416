"""Sorting, stable pagination and full-table export for the large list reports.

Every list is paginated per country, with null treated as its own country. In both sort directions, nulls come last
and ties are broken by row id. Strings sort as stored, by code point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import literal
from trowel.operators.ordering import ValueOrder
from trowel.operators.paging import Cursor, Paginator
from trowel.operators.reshape import union_by_name
from trowel.plans.core.hierarchy import Scope, filter_by_scope
from trowel.plans.journey.stages import JOURNEY_COLUMNS, build_journey_rows
from trowel.plans.quality.checks import quality_visits
from trowel.plans.quality.tasks import qa_task_list
from trowel.plans.workers.roster import ROSTER_COLUMNS, WeekSelection, build_roster
from trowel.session import resolve_job_dir
from trowel.sources.delimited import write_delimited
from trowel.sources.editions import VersionedOutput
from trowel.sources.snapshot import Snapshot

PAGE_SIZE = 50


@dataclass(frozen=True)
class ListSpec:
    """A list's row loader and default sort order. The order's ``tie_break`` is the row id column."""

    rows: Callable[[Snapshot, Scope], DataFrame]
    default_order: ValueOrder

    def pages(
        self, df: DataFrame, sort_by: str | None, descending: bool, page_size: int
    ) -> Paginator:
        if sort_by is None:
            return Paginator(self.default_order, ["country"], page_size)
        if sort_by not in df.columns:
            raise ValueError(
                f"Cannot sort by {sort_by!r}; choose one of {', '.join(df.columns)}"
            )
        return Paginator(
            ValueOrder(sort_by, self.default_order.tie_break, descending),
            ["country"],
            page_size,
        )


def _loader_from_job(
    job: Callable[..., DataFrame],
) -> Callable[[Snapshot, Scope], DataFrame]:
    return lambda snapshot, scope: job(
        snapshot.spark, snapshot.data_dir, **asdict(scope), today=snapshot.today
    )


def _load_masons(snapshot: Snapshot, scope: Scope) -> DataFrame:
    """Load the mason roster for ``scope``. In Rwanda, the branch filter refers to a district."""
    level, name = "territory", scope.territory
    if scope.territory is None:
        branch_level = (
            "district" if scope.country == config.TERRITORY_COUNTRY else "branch"
        )
        level = branch_level if scope.country and scope.branch else None
        name = scope.branch
    roster_df = build_roster(
        snapshot, scope.country, level, name, WeekSelection.of(snapshot.today)
    )
    return roster_df.select(*ROSTER_COLUMNS, "mason_name")


def _load_journey(snapshot: Snapshot, scope: Scope) -> DataFrame:
    return scope.keep(build_journey_rows(snapshot)).select(*JOURNEY_COLUMNS)


LIST_SPECS = {
    "visits": ListSpec(
        _loader_from_job(quality_visits),
        ValueOrder("visit_date", "inspection_id", descending=True),
    ),
    "tasks": ListSpec(
        _loader_from_job(qa_task_list),
        ValueOrder("days_open", "task_id", descending=True),
    ),
    "masons": ListSpec(
        _load_masons, ValueOrder("earnings", "mason_id", descending=True)
    ),
    "journey": ListSpec(
        _load_journey, ValueOrder("days_in_stage", "contract_id", descending=True)
    ),
}


def list_page(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "journey",
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    sort_by: str | None = None,
    descending: bool = False,
    page_size: int = PAGE_SIZE,
    after: str | Cursor | None = None,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return one sorted page of the visits, tasks, masons or journey list, with all its columns.

    ``after`` is the pagination cursor: the last row of the previous page, or its id. It limits the page to that row's
    country. Without it, the first page of each country in scope is returned. Without ``sort_by``, the default order
    applies: latest visit, oldest task, best-paid mason or longest wait first. With a ``store_dir``, pages are read from
    the full lists last written there by ``sorted_list_pages``, so they take one scan and are stable between requests.
    """
    spec = _get_list_spec(list_name)
    if store_dir is None:
        df = spec.rows(
            Snapshot(spark, data_dir, today), Scope(country, branch, territory)
        )
    elif branch is None and territory is None:
        df = filter_by_scope(
            _read_current_copy(spark, _copies(spark, store_dir, list_name)),
            country=country,
        )
    else:
        raise ValueError("The stored lists are those of whole countries")

    paginator = spec.pages(df, sort_by, descending, page_size)
    id_column = spec.default_order.tie_break
    if after is None:
        return paginator.page(df, 1).orderBy("country", "position").select(*df.columns)
    cursor_rows = (
        filter_by_scope(df, **{id_column: after}).take(2)
        if isinstance(after, str)
        else [after]
    )
    if not cursor_rows:
        raise LookupError(
            f"{after!r} is not on the list; pass the whole row to go on from where it stood"
        )
    if len(cursor_rows) > 1:
        raise LookupError(
            f"{after!r} is on the lists of several countries; choose one, or pass the whole row"
        )
    return paginator.after(df, cursor_rows[0])


def sorted_list_pages(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[str] = tuple(LIST_SPECS),
    page_size: int = PAGE_SIZE,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Export full sorted lists and return each row's position, page number and page cursor.

    Each entry in ``orders`` is a list name with an optional sort column and direction: "visits", "tasks:customer_name"
    or "masons:pct_qa_pass:desc". ``after_id`` is the last id of the previous page; pass it to ``list_page`` as
    ``after``. Each list is written as TSV files, ordered by file name, to ``tsv`` under the directory returned by
    ``VersionedOutput(spark, "<store_dir>/lists/<list>").current()``.
    """
    snapshot = Snapshot(spark, data_dir, today)
    page_index_dfs = []
    for name, sort_by, descending in map(_parse_order, orders):
        spec = _get_list_spec(name)
        output = _copies(spark, store_dir, name)
        df = spec.rows(snapshot, Scope())
        paginator = spec.pages(df, sort_by, descending, page_size)
        with output.replacement() as version_dir:
            df.write.parquet(f"{version_dir}/rows")
            df = spark.read.schema(df.schema).parquet(f"{version_dir}/rows")
            sorted_df = df.orderBy(df.country.asc_nulls_last(), *paginator.by.columns)
            write_delimited(sorted_df, f"{version_dir}/tsv", separator="\t")
        keys_df = df.select(
            *dict.fromkeys(["country", paginator.by.value, paginator.by.tie_break])
        )
        columns = [
            f"{literal(name)} AS list_name",
            "country",
            f"{paginator.by.tie_break} AS row_id",
        ]
        page_index_dfs.append(
            paginator.with_cursors(paginator.numbered(keys_df)).selectExpr(
                *columns, "position", "page", "after_id"
            )
        )
    return union_by_name(*page_index_dfs)


def _get_list_spec(name: str) -> ListSpec:
    if name not in LIST_SPECS:
        raise ValueError(
            f"There is no list {name!r}; choose one of {', '.join(LIST_SPECS)}"
        )
    return LIST_SPECS[name]


def _parse_order(order: str) -> tuple[str, str | None, bool]:
    name, _, sort_spec = order.partition(":")
    column, _, direction = sort_spec.partition(":")
    if direction not in ("", "asc", "desc"):
        raise ValueError(f"A direction is asc or desc, not {direction!r}")
    return name, column or None, direction == "desc"


def _copies(spark: SparkSession, store_dir: str | None, name: str) -> VersionedOutput:
    return VersionedOutput(spark, resolve_job_dir(spark, store_dir, f"lists/{name}"))


def _read_current_copy(spark: SparkSession, output: VersionedOutput) -> DataFrame:
    return spark.read.parquet(f"{output.current()}/rows")
