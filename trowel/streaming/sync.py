"""Streaming sync that keeps agent cash and the customer journey up to date from all four feeds."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trowel.config import FEED_DAY
from trowel.functions.expressions import (
    typed_literal,
    literal,
    aliased_columns,
    named_struct,
)
from trowel.operators.reshape import derive, union_by_name
from trowel.plans.agents.cash import with_target_basis
from trowel.plans.journey.terms import build_work_activity
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.files import Folder
from trowel.sources.schemas import SCHEMAS
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view
from trowel.streaming.contracts import AGENT_CASH, MonthlyStore, SyncedContracts
from trowel.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available_batches,
    open_feed,
)
from trowel.streaming.journey import StoredJourney
from trowel.streaming.updates import LOOKUP_SPECS, ContractLookups, ContractUpdates

CHANGES_TABLE = "contract_changes"
APPEND_ONLY_TABLES = ("instalments", "timesheets", "inspections")

_WORK_ACTIVITY_TABLES = ("timesheets", "inspections")
_STORE_NAME = "live_feeds"
_FEED_COLUMNS = {CHANGES_TABLE: list(SCHEMAS[CHANGES_TABLE])} | {
    name: LOOKUP_SPECS[name].columns for name in APPEND_ONLY_TABLES
}
_CASH_COLUMNS = "country cso_id day unit cash_received revenue_completed commission weekly_cash_target".split()
_JOURNEY_COLUMNS = "country contract_id started stage_code days_in_stage outstanding_amount cleanup_reason".split()


class LiveData(NamedTuple):
    """Both stores as of the same completed batch. ``freshness`` holds the latest applied ``synced_at`` per ``source``."""

    cash: DataFrame
    journey: DataFrame
    freshness: DataFrame


class LiveStores:
    """The agent cash and customer journey stores under ``work_dir``.

    A batch commits to the stores sequentially, then writes a numbered release manifest that pins a version of each.
    Readers resolve versions through the manifest, so they never see one store ahead of the other.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.cash = MonthlyStore(AGENT_CASH, spark, f"{work_dir}/cash")
        self.journey = StoredJourney(spark, f"{work_dir}/journey")
        self._spark = spark
        self._releases = Folder(spark, f"{work_dir}/releases")

    def read(self) -> LiveData:
        if not (manifest := self._latest()):
            raise FileNotFoundError("No batch has been applied yet")
        watermarks = [
            {"source": name, "synced_at": manifest["synced_at"].get(name)}
            for name in _FEED_COLUMNS
        ]
        freshness_df = self._spark.sql(
            f"SELECT inline({typed_literal(watermarks, 'array<struct<source string, synced_at string>>')})"
        )
        return LiveData(
            with_target_basis(
                self.cash.table.read(version=self.cash.table.version(manifest["cash"]))
            ),
            self.journey.read(
                self.journey.table.stored.version(manifest["journey"])
            ).drop("stage_before"),
            derive(freshness_df, synced_at="CAST(synced_at AS TIMESTAMP_NTZ)"),
        )

    def release(self, synced_at: Mapping[str, str]) -> None:
        """Publish the current store versions to readers, advancing each feed's high watermark to its ``synced_at``."""
        latest_manifest = self._latest()
        watermarks = dict(latest_manifest.get("synced_at", {}))
        watermarks |= {
            name: max(timestamp, watermarks.get(name, timestamp))
            for name, timestamp in synced_at.items()
        }
        versions = {
            "cash": self.cash.table.version().number,
            "journey": self.journey.table.stored.version().number,
        }
        if (manifest := versions | {"synced_at": watermarks}) != latest_manifest:
            self._releases.create_text(
                f"{int(self._releases.last_name() or 0) + 1:08d}", json.dumps(manifest)
            )

    def _latest(self) -> dict:
        name = self._releases.last_name()
        return json.loads(self._releases.read_text(name)) if name else {}


class FeedSync:
    """Applies micro-batches that mix contract changes with new instalments, timesheet lines and inspections.

    New rows are first appended to their clustered lookup tables, even if their contract has not arrived yet. Each
    affected contract is then recomputed from only its own rows, and the contract versions are committed last. This makes
    replays idempotent: a replayed batch adds no duplicates and affects the same contracts until both stores are updated.
    """

    def __init__(self, snapshot: Snapshot, work_dir: str):
        self.stores = LiveStores(snapshot.spark, work_dir)
        self._snapshot = snapshot
        self._work_dir = work_dir
        self._contracts = SyncedContracts(snapshot, work_dir)
        self._surroundings = ContractLookups(
            snapshot, work_dir, streamed=APPEND_ONLY_TABLES
        )

    def run(self, batches: int = DEFAULT_NUM_BATCHES) -> None:
        """Refresh both stores to the snapshot date, then process all available feed data."""
        full_snapshot = self._surroundings.whole(self._contracts.table.read())
        self.stores.cash.catch_up(full_snapshot)
        self.stores.journey.catch_up(full_snapshot, self._contracts.progress)
        feeds = (
            open_feed(
                self._snapshot, name, f"{self._work_dir}/feeds/{name}", batches
            ).selectExpr(
                f"{literal(name)} AS feed",
                "synced_at",
                f"struct({', '.join(columns)}) AS {name}",
            )
            for name, columns in _FEED_COLUMNS.items()
        )
        process_available_batches(union_by_name(*feeds), self.apply, self._work_dir)
        self.stores.release({})

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Each row has a ``feed`` column and a payload struct named after that feed."""
        batch_df = checkpoint_df(batch_df)
        synced_at = dict(
            batch_df.groupBy("feed")
            .agg(*aliased_columns(latest="STRING(max(synced_at))"))
            .collect()
        )
        feed_dfs = {
            name: batch_df.filter(f"feed = {literal(name)}").select(f"{name}.*")
            for name in _FEED_COLUMNS
        }
        for name in synced_at.keys() & APPEND_ONLY_TABLES:
            self._surroundings.copy(name).add(
                feed_dfs[name].dropna(subset=LOOKUP_SPECS[name].key), batch_id
            )

        updates = self._contracts.updates(feed_dfs[CHANGES_TABLE], AGENT_CASH.fields)
        if synced_at.keys() & {CHANGES_TABLE, "instalments"}:
            self._restate_cash(
                updates,
                checkpoint_df(self._surroundings.paid_days(feed_dfs["instalments"])),
            )
        if synced_at.keys() & {CHANGES_TABLE, *_WORK_ACTIVITY_TABLES}:
            work_activity = build_work_activity(
                feed_dfs["timesheets"], feed_dfs["inspections"], self._snapshot.today
            )
            affected_contracts = self._including(
                updates,
                self.stores.journey.moved_by(work_activity),
                SCHEMAS["contracts"],
            )
            self.stores.journey.restage(
                affected_contracts, self._surroundings, batch_id
            )
        if CHANGES_TABLE in synced_at:
            self._contracts.table.add(updates.new, batch_id)
        self.stores.release(
            {name: timestamp for name, timestamp in synced_at.items() if timestamp}
        )

    def _restate_cash(self, updates: ContractUpdates, payment_dates: DataFrame) -> None:
        """Recompute agent cash. A contract change affects all of that contract's months; a payment only its own month."""

        def filter_affected_events(events: DataFrame) -> DataFrame:
            updated_contract_events = events.join(
                updates.ids, "contract_id", "left_semi"
            )
            return union_by_name(
                updated_contract_events,
                events.join(payment_dates, ["contract_id", "day"], "left_semi"),
            )

        affected_contracts = self._including(updates, payment_dates, AGENT_CASH.fields)
        self.stores.cash.restate(
            self._snapshot,
            affected_contracts,
            self._surroundings,
            filter_affected_events,
        )

    def _including(
        self, updates: ContractUpdates, df: DataFrame, fields: Collection[str]
    ) -> ContractUpdates:
        """Extend ``updates`` with the other stored contracts referenced by ``df``, projecting ``new`` to ``fields``."""
        unchanged_ids = (
            df.select("contract_id")
            .distinct()
            .join(updates.ids, "contract_id", "left_anti")
        )
        unchanged_df = self._contracts.table.matching(
            checkpoint_df(unchanged_ids.toDF("id"))
        )
        updated_df = derive(
            updates.rows,
            new=named_struct(**{field: f"new.{field}" for field in fields}),
        )
        return ContractUpdates(
            checkpoint_df(
                union_by_name(
                    updated_df,
                    unchanged_df.selectExpr(
                        "id", f"struct({', '.join(fields)}) AS new"
                    ),
                )
            )
        )


def read_live_data(spark: SparkSession, store_dir: str) -> LiveData:
    """Read the latest release of ``refresh_from_all_feeds`` under ``store_dir``. Safe to call while that job is running."""
    return LiveStores(spark, resolve_job_dir(spark, store_dir, _STORE_NAME)).read()


def refresh_from_all_feeds(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    today: date = FEED_DAY,
) -> DataFrame:
    """Incrementally update agent cash and the customer journey from contract changes, payments, timesheets and inspections.

    A new store is initialised from the contracts only. After each batch, both stores reflect all data received so far,
    regardless of arrival order. A row that arrives before its contract is included once the contract arrives. A batch
    recomputes only the affected contracts and cash country-month partitions; a new ``today`` triggers a full refresh.

    Returns the main columns of both stores, distinguished by ``dataset``. The full tables are published as
    ``live_agent_cash`` and ``live_customer_journey``, and each source's latest applied sync time as ``live_freshness``.
    """
    sync = FeedSync(
        Snapshot(spark, data_dir, today), resolve_job_dir(spark, store_dir, _STORE_NAME)
    )
    sync.run(batches)
    live_data = sync.stores.read()
    publish_view(live_data.freshness, "live_freshness")
    return union_by_name(
        publish_view(live_data.cash, AGENT_CASH.name).selectExpr(
            "'cash' AS dataset", *_CASH_COLUMNS
        ),
        publish_view(live_data.journey, "live_customer_journey").selectExpr(
            "'journey' AS dataset", *_JOURNEY_COLUMNS
        ),
    )
