"""Per-batch contract updates, and lookups of their related rows in other tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from trowel.operators.joins import FEW_KEYS, broadcast_if_small, prefilter_by_keys
from trowel.plans.core.places import location_places, sales_places
from trowel.session import checkpoint_df
from trowel.sources.files import Folder
from trowel.sources.schemas import add_missing_columns
from trowel.sources.snapshot import Snapshot
from trowel.streaming.keyed import ClusteredTable


class LookupSpec(NamedTuple):
    """The columns of ``table`` needed for cash and the journey: the lookup ``key`` and the space-separated ``others``."""

    table: str
    key: str
    others: str

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.others.split()]


_DELETE_FLAG_COLUMNS = "is_deleted _fivetran_deleted"
LOOKUP_SPECS = {
    "people": LookupSpec("people", "id", "name"),
    "payment_plans": LookupSpec(
        "payment_plans", "opportunity_c", f"id {_DELETE_FLAG_COLUMNS}"
    ),
    "plan_owners": LookupSpec("payment_plans", "id", "opportunity_c"),
    "instalments": LookupSpec(
        "instalments",
        "payment_c",
        f"status_c date_paid_c installment_amount_c {_DELETE_FLAG_COLUMNS}",
    ),
    "timesheets": LookupSpec(
        "timesheets", "opportunity_id", "start_date is_deleted fivetran_deleted"
    ),
    "inspections": LookupSpec(
        "inspections",
        "opportunity_name_c",
        f"record_type date_c {_DELETE_FLAG_COLUMNS}",
    ),
}


class ContractUpdates:
    """Checkpointed ``rows`` holding each contract's ``id``, its ``new`` version and the ``old`` version it replaces, if any.

    The old version may have fewer fields than the new.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.old = rows.filter("old IS NOT NULL").select("old.*")
        self.new = rows.select("new.*")

    @cached_property
    def ids(self) -> DataFrame:
        """The updated ``contract_id`` values, with a broadcast hint if the set is small."""
        return broadcast_if_small(self.rows.selectExpr("id AS contract_id"))

    def leaving_out(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Exclude updated contracts from ``rows``. Return the rows resolved without a shuffle and the few that need one."""
        if self.rows.count() <= FEW_KEYS:
            return rows.join(self.ids, "contract_id", "left_anti"), rows.limit(0)
        ids = self.rows.selectExpr("id AS contract_id")
        return prefilter_by_keys(rows, ids, "left_anti"), prefilter_by_keys(
            rows, ids
        ).join(ids, "contract_id", "left_anti")

    def values(self, field: str, name: str) -> DataFrame:
        """Return the non-null old and new values of ``field`` as the column ``name``."""
        field_refs = (
            f"old.{field}, new.{field}" if field in self.old.columns else f"new.{field}"
        )
        return self.rows.selectExpr(
            f"explode(array_compact(array({field_refs}))) AS {name}"
        )


def get_or_build_clustered_table(
    snapshot: Snapshot, path: str, key: str, sources: Collection[str], rows: DataFrame
) -> ClusteredTable:
    """Materialise ``rows`` as a table clustered by ``key``, rebuilding it only if the files of ``sources`` have changed."""
    table = ClusteredTable(snapshot.spark, path, [key])
    fingerprints = [
        Folder(snapshot.spark, snapshot.path(name)).stamp() for name in sources
    ]
    if table.stored.version().notes.get("stamps") != fingerprints:
        table.replace(rows, stamps=fingerprints)
    return table


class ContractLookups:
    """Lookup tables for computing contract metrics: column-pruned copies of the sources, clustered by lookup key.

    Copies of ``streamed`` tables start empty and are appended to. The others are materialised on first use.
    """

    def __init__(
        self, snapshot: Snapshot, work_dir: str, streamed: Collection[str] = ()
    ):
        self._snapshot = snapshot
        self._path = f"{work_dir}/copies"
        self._streamed = streamed
        self._copies: dict[str, ClusteredTable] = {}

    def copy(self, name: str) -> ClusteredTable:
        if name not in self._copies:
            snapshot = self._snapshot
            path = f"{self._path}/{name}"
            spec = LOOKUP_SPECS[name]
            source_df = (
                snapshot.table(spec.table).select(*spec.columns).dropna(subset=spec.key)
            )
            if name in self._streamed:
                self._copies[name] = ClusteredTable(snapshot.spark, path, [spec.key])
                self._copies[name].start_from(source_df.limit(0))
            else:
                self._copies[name] = get_or_build_clustered_table(
                    snapshot, path, spec.key, [spec.table], source_df
                )
        return self._copies[name]

    def whole(self, contracts: DataFrame) -> Snapshot:
        """Return a snapshot of all ``contracts`` in which the streamed tables hold the rows ingested so far."""
        streamed_dfs = {
            name: add_missing_columns(self.copy(name).read(), name)
            for name in self._streamed
        }
        return self._with_places(self._places.read(), contracts, streamed_dfs)

    def around(
        self, updates: ContractUpdates, tables: Collection[str]
    ) -> Callable[[DataFrame], Snapshot]:
        """Return a snapshot factory for the updated contracts (old or new), with ``tables`` filtered to their related rows."""
        related_dfs = {}
        for name in tables:
            if name == "instalments":
                related_dfs["payment_plans"] = checkpoint_df(
                    related_dfs["payment_plans"]
                )
                keys = related_dfs["payment_plans"].select("id")
            else:
                keys = (
                    updates.values("signed_by_employee_c", "id")
                    if name == "people"
                    else updates.rows.select("id")
                )
            related_dfs[name] = self.copy(name).matching(
                keys.toDF(LOOKUP_SPECS[name].key)
            )
        table_overrides = {
            name: add_missing_columns(df, name) for name, df in related_dfs.items()
        }
        places = self._places.matching(updates.values("umudugudu_c", "location_id"))
        return lambda contracts: self._with_places(places, contracts, table_overrides)

    def paid_days(self, instalments: DataFrame) -> DataFrame:
        """Return the ``contract_id`` and payment ``day`` for ``instalments``, which should already be checkpointed."""
        payment_dates = instalments.selectExpr("payment_c AS id", "date_paid_c AS day")
        plan_contracts = self.copy("plan_owners").matching(payment_dates)
        return (
            payment_dates.distinct()
            .join(plan_contracts, "id")
            .selectExpr("opportunity_c AS contract_id", "day")
        )

    @cached_property
    def _places(self) -> ClusteredTable:
        snapshot = self._snapshot
        return get_or_build_clustered_table(
            snapshot,
            f"{self._path}/places",
            "location_id",
            ["locations"],
            sales_places(snapshot),
        )

    def _with_places(
        self, places: DataFrame, contracts: DataFrame, tables: dict[str, DataFrame]
    ) -> Snapshot:
        precomputed = {
            sales_places: places,
            location_places: places.drop("sales_branch"),
        }
        return self._snapshot.replacing(
            precomputed, contracts=add_missing_columns(contracts, "contracts"), **tables
        )
