"""Refresh the stored customer journey when contracts or the as-of date change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import FEED_DAY, SNAPSHOT_DAY
from trowel.functions.expressions import literal, aliased_columns
from trowel.operators.reshape import derive
from trowel.plans.journey.stages import JOURNEY_COLUMNS, build_journey_rows
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import Version, publish_view
from trowel.streaming.contracts import SyncedContracts
from trowel.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available_batches,
    open_feed,
)
from trowel.streaming.keyed import KeyedTable
from trowel.streaming.updates import ContractLookups, ContractUpdates


class StoredJourney:
    """The customer journey table at ``path``, with an ``as_of`` date on every row.

    A contract that leaves the journey keeps a tombstone row with a null stage, preserving ``stage_before`` in case it
    re-enters. Callers must commit each batch here before the contracts table, so a replay finds the same updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["contract_id"])

    def start_from(self, full_snapshot: Snapshot) -> None:
        """Initialize the table if it does not exist, using ``full_snapshot`` as the baseline for ``stage_before``."""
        if not self.table.stored.version().number:
            baseline_df = derive(
                build_journey_rows(full_snapshot),
                stage_before="stage_code",
                as_of=literal(full_snapshot.today),
            )
            self.table.replace(baseline_df, as_of=full_snapshot.today.isoformat())

    def catch_up(self, full_snapshot: Snapshot, last_batch_id: int) -> None:
        """Recompute all stages if the as-of date has changed, since ages change and future dates may have been reached.

        ``full_snapshot`` holds the contracts as of ``last_batch_id``. Any later batch is rolled back here and must be
        replayed.
        """
        self.start_from(full_snapshot)
        if self.table.stored.version().notes["as_of"] != (
            as_of := full_snapshot.today.isoformat()
        ):
            self.table.replace(
                _build_journey_with_tombstones(full_snapshot, self.table.read()),
                last_batch_id,
                as_of=as_of,
            )

    def restage(
        self, updates: ContractUpdates, lookups: ContractLookups, batch_id: int
    ) -> None:
        """Recompute stages for the updated contracts only."""
        snapshot = lookups.around(updates, ["timesheets", "inspections", "people"])(
            updates.new
        )
        updated_ids_df = updates.rows.selectExpr("id AS contract_id")
        self.table.add(
            _build_journey_with_tombstones(
                snapshot,
                updated_ids_df.join(
                    self.table.matching(updated_ids_df), "contract_id", "left"
                ),
            ),
            batch_id,
        )

    def moved_by(self, activity_df: DataFrame) -> DataFrame:
        """Return the IDs of contracts whose earliest activity dates change given new ``build_work_activity`` rows."""
        first_activity_df = checkpoint_df(
            activity_df.groupBy("contract_id").agg(
                *aliased_columns(line="min(worked)", visit="min(evaluated)")
            )
        )
        is_earlier = """NOT least(line, first_timesheet) <=> first_timesheet
            OR NOT least(visit, first_plaster_eval) <=> first_plaster_eval"""
        existing_df = self.table.matching(first_activity_df).filter(
            "stage_code IS NOT NULL"
        )
        return (
            existing_df.join(first_activity_df, "contract_id")
            .filter(is_earlier)
            .select("contract_id")
        )

    def read(self, version: Version | None = None) -> DataFrame:
        return self.table.read(version).filter("stage_code IS NOT NULL")


def _build_journey_with_tombstones(
    snapshot: Snapshot, previous_df: DataFrame
) -> DataFrame:
    """Build the journey for ``snapshot``, adding a null-stage tombstone for each contract found only in ``previous_df``."""
    journey_df = build_journey_rows(snapshot).join(
        previous_df.select("contract_id", "stage_before"), "contract_id", "full"
    )
    return derive(journey_df, as_of=literal(snapshot.today))


def refresh_customer_journey(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    since: date = SNAPSHOT_DAY,
    today: date = FEED_DAY,
) -> DataFrame:
    """Refresh the customer journey from the change feed as of ``today``, and return current and baseline stages.

    A new store is initialized as of ``since``. ``stage_before`` is the contract's stage on that date, or null if it was
    not in the journey then. New timesheets and inspections take effect the next day or when the contract next changes;
    ``refresh_from_all_feeds`` applies them as they arrive.
    """
    dataset_name = "live_customer_journey"
    snapshot = Snapshot(spark, data_dir, today)
    work_dir = resolve_job_dir(spark, store_dir, dataset_name)
    contracts = SyncedContracts(snapshot, work_dir)
    lookups = ContractLookups(snapshot, work_dir)
    journey = StoredJourney(spark, f"{work_dir}/rows")

    def apply_batch(changes_df: DataFrame, batch_id: int) -> None:
        updates = contracts.updates(changes_df)
        journey.restage(updates, lookups, batch_id)
        contracts.table.add(updates.new, batch_id)

    journey.start_from(Snapshot(spark, data_dir, since))
    journey.catch_up(lookups.whole(contracts.table.read()), contracts.progress)
    process_available_batches(
        open_feed(snapshot, "contract_changes", work_dir, batches),
        apply_batch,
        work_dir,
    )
    return publish_view(journey.read(), dataset_name).select(
        *JOURNEY_COLUMNS, "stage_before"
    )
