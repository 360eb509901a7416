"""Apply the contract change feed to the synced contracts table and its downstream datasets."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import FEED_DAY
from trowel.functions.expressions import named_struct
from trowel.operators.ordering import latest_per_key
from trowel.operators.reshape import derive, union_by_name
from trowel.plans.agents.cash import daily_cash_report, money_events
from trowel.plans.core.contracts import VERSION_ORDER
from trowel.plans.finance.output import daily_revenue, revenue_events
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.schemas import SCHEMAS
from trowel.sources.snapshot import Relation, Snapshot
from trowel.sources.store import (
    StoredTable,
    country_month_partition,
    list_partition_names,
    publish_view,
)
from trowel.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available_batches,
    open_feed,
)
from trowel.streaming.keyed import KeyedTable
from trowel.streaming.updates import ContractLookups, ContractUpdates

# Contract columns required by the revenue and agent cash datasets, which sync only these columns.
_REVENUE_FIELDS = """id synced_at _fivetran_deleted stage_name record_type phase_c umudugudu_c signed_by_employee_c
    franchisee_mason_building_the_asset_c product_interest_c new_product_interest_c total_payment_amount_c
    date_associated_project_completed_c""".split()
_COMMISSION_FIELDS = """customer_signed_date_c date_50_of_total_payment_is_made_c date_100_of_total_payment_is_made_c
    x_50_cso_commission_rw_c x_100_cso_commission_rw_c""".split()


class SyncedContracts:
    """A stored replica holding the latest version of each contract, optionally limited to ``fields``."""

    def __init__(
        self,
        snapshot: Snapshot,
        work_dir: str,
        fields: Collection[str] = SCHEMAS["contracts"].keys(),
    ):
        self._columns = [*fields, "change_id"]
        self.table = KeyedTable(snapshot.spark, f"{work_dir}/contracts", ["id"])
        self.table.start_from(
            snapshot.table("contracts").selectExpr(*fields, "BIGINT(NULL) AS change_id")
        )

    @property
    def progress(self) -> int:
        """The ID of the last committed batch."""
        return self.table.stored.version().progress

    def updates(
        self, changes_df: DataFrame, old_fields: Collection[str] = ()
    ) -> ContractUpdates:
        """Return the contracts that ``changes_df`` inserts or updates, with the previous values of ``old_fields``.

        The latest version is chosen by ``VERSION_ORDER``, regardless of arrival order, duplicates or batch boundaries.
        """
        latest_df = checkpoint_df(
            latest_per_key(changes_df.selectExpr(*self._columns), ["id"], VERSION_ORDER)
        )
        incoming_df = latest_df.selectExpr("id", "struct(*) AS new")
        old_columns_sql = ", ".join(dict.fromkeys([*old_fields, *VERSION_ORDER]))
        existing_df = self.table.matching(latest_df).selectExpr(
            "id", f"struct({old_columns_sql}) AS old"
        )
        old_version, new_version = (
            named_struct(**{field: f"{alias}.{field}" for field in VERSION_ORDER})
            for alias in ("old", "new")
        )
        return ContractUpdates(
            checkpoint_df(
                incoming_df.join(existing_df, "id", "left").filter(
                    f"old IS NULL OR {new_version} > {old_version}"
                )
            )
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.updates(changes_df).new, batch_id)


@dataclass(frozen=True)
class DailyDataset:
    """A daily aggregate whose rows for each country and date depend only on the events for that country and date."""

    name: str
    events: Relation  # events with a location, date and contract_id
    rows: Callable[[Snapshot, DataFrame], DataFrame]
    day: str
    fields: Collection[str]
    follows: Collection[
        str
    ] = ()  # child tables whose rows produce events for their parent contract


COMPLETED_VALUE = DailyDataset(
    "live_completed_value",
    revenue_events,
    daily_revenue,
    "completed_date",
    _REVENUE_FIELDS,
)
AGENT_CASH = DailyDataset(
    name="live_agent_cash",
    events=money_events,
    rows=daily_cash_report,
    day="day",
    fields=_REVENUE_FIELDS + _COMMISSION_FIELDS,
    follows=["payment_plans", "instalments"],
)


class MonthlyStore:
    """Storage for a dataset's ``events`` and aggregated ``table``, both partitioned by country and month."""

    def __init__(self, dataset: DailyDataset, spark: SparkSession, work_dir: str):
        self._dataset = dataset
        self._piece = country_month_partition(dataset.day)
        self.events, self.table = (
            StoredTable(spark, f"{work_dir}/{name}") for name in ("events", "rows")
        )

    def catch_up(self, full_snapshot: Snapshot) -> None:
        """Run a full refresh from a snapshot of all contracts, unless the stored as-of date already matches it."""
        metadata = {"as_of": full_snapshot.today.isoformat()}
        if self.table.version().notes != metadata:
            self.events.write(self._dataset.events(full_snapshot), split_by=self._piece)
            self.table.write(
                self._dataset.rows(full_snapshot, self.events.read()),
                split_by=self._piece,
                notes=metadata,
            )

    def restate(
        self,
        snapshot: Snapshot,
        updates: ContractUpdates,
        lookups: ContractLookups,
        filter_changed_events: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Replace the updated contracts' events and re-aggregate only the partitions with their old or new events.

        Pass ``filter_changed_events`` to ignore events known to be unchanged when finding the affected partitions.
        """
        build_snapshot = lookups.around(updates, self._dataset.follows)
        old_events_df, new_events_df = (
            self._dataset.events(build_snapshot(df))
            for df in (updates.old, updates.new)
        )
        events_df = checkpoint_df(
            union_by_name(
                derive(old_events_df, is_new="FALSE"),
                derive(new_events_df, is_new="TRUE"),
            )
        )
        if affected_partitions := list_partition_names(
            filter_changed_events(events_df), self._piece
        ):
            unshuffled_df, shuffled_df = updates.leaving_out(
                self.events.read(affected_partitions)
            )
            to_repartition_df = union_by_name(
                events_df.filter("is_new").drop("is_new"), shuffled_df
            )
            self.events.write(
                to_repartition_df,
                split_by=self._piece,
                replacing=affected_partitions,
                carried=unshuffled_df,
            )
            aggregated_df = self._dataset.rows(
                snapshot, self.events.read(affected_partitions)
            )
            self.table.write(
                aggregated_df, split_by=self._piece, replacing=affected_partitions
            )


class IncrementalDataset:
    """A ``MonthlyStore`` updated incrementally along with the synced contracts.

    Each batch is committed to the events, aggregate and contracts tables, in that order. If a run fails between
    commits, the replayed batch finds the same updates and rebuilds the same partitions.
    """

    def __init__(self, dataset: DailyDataset, snapshot: Snapshot, work_dir: str):
        self._snapshot = snapshot
        self._surroundings = ContractLookups(snapshot, work_dir)
        self._store = MonthlyStore(dataset, snapshot.spark, work_dir)
        self._fields = dataset.fields
        self.contracts, self.table = (
            SyncedContracts(snapshot, work_dir, dataset.fields),
            self._store.table,
        )
        self._store.catch_up(self._surroundings.whole(self.contracts.table.read()))

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        updates = self.contracts.updates(changes_df, self._fields)
        self._store.restate(self._snapshot, updates, self._surroundings)
        self.contracts.table.add(updates.new, batch_id)


def _process_change_feed(
    dataset: DailyDataset, snapshot: Snapshot, work_dir: str, batches: int
) -> DataFrame:
    incremental_dataset = IncrementalDataset(dataset, snapshot, work_dir)
    process_available_batches(
        open_feed(snapshot, "contract_changes", work_dir, batches),
        incremental_dataset.apply,
        work_dir,
    )
    return publish_view(incremental_dataset.table.read(), dataset.name)


def sync_contract_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert the change feed into the contracts replica, keeping each contract's latest version, even if soft-deleted.

    Stores and publishes all columns as ``synced_contracts``, and returns the most frequently updated ones.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = resolve_job_dir(spark, store_dir, "synced_contracts")
    contracts = SyncedContracts(snapshot, work_dir)
    process_available_batches(
        open_feed(snapshot, "contract_changes", work_dir, batches),
        contracts.apply,
        work_dir,
    )
    columns = """id change_id stage_name umudugudu_c signed_by_employee_c total_payment_amount_c total_cash_paid_c
        date_associated_project_completed_c _fivetran_deleted synced_at"""
    return publish_view(contracts.table.read(), "synced_contracts").selectExpr(
        *columns.split()
    )


def refresh_completed_value(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Refresh live revenue from the change feed, rewriting only the country-month partitions each batch affects."""
    work_dir = resolve_job_dir(spark, store_dir, COMPLETED_VALUE.name)
    return _process_change_feed(
        COMPLETED_VALUE, Snapshot(spark, data_dir), work_dir, batches
    )


def refresh_agent_cash(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    today: date = FEED_DAY,
) -> DataFrame:
    """Refresh daily agent cash, reattributing the past payments and commission of each changed contract.

    Only contract changes are streamed; ``refresh_from_all_feeds`` also streams instalments. Each value of ``today``
    uses a separate store, initialized from the other source tables as of that date.
    """
    work_dir = resolve_job_dir(
        spark, store_dir, f"{AGENT_CASH.name}/{today.isoformat()}"
    )
    return _process_change_feed(
        AGENT_CASH, Snapshot(spark, data_dir, today), work_dir, batches
    )
