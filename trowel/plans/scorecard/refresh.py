"""Materialize the scorecard so that readers do not wait for it to be computed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.aggregates import sum_where
from trowel.functions.expressions import aliased_columns
from trowel.operators.reshape import cast_report_types, fill_nulls_with_zero
from trowel.plans.scorecard.card import scorecard
from trowel.plans.scorecard.grid import Grid
from trowel.plans.scorecard.pieces import (
    Partition,
    StoredReport,
    build_refresh_report,
    read_partitions,
)
from trowel.session import resolve_job_dir
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view


class StoredScorecard(StoredReport):
    """The materialized year-to-date scorecard. Quarter rows are stored in the partition of their first month."""

    def build(self, grid: Grid, months: Collection[date]) -> DataFrame:
        return scorecard(grid, months=months)

    def report(self, outcomes: dict[Partition, str]) -> DataFrame:
        """Return each partition's refresh outcome with control totals read back from the stored table."""
        outcomes_df = build_refresh_report(self.table.spark, outcomes)
        if not self.table.version().folders:
            return outcomes_df.select(
                "*",
                *aliased_columns(
                    stored_rows="0L",
                    contracts_built="BIGINT(NULL)",
                    revenue="DOUBLE(NULL)",
                ),
            )

        is_total = "level = 'country' AND is_whole_month"
        control_totals = {
            column: sum_where(column, is_total)
            for column in ("contracts_built", "revenue")
        }
        stored_df = publish_view(read_partitions(self.table), "stored_scorecard")
        totals_df = stored_df.groupBy("country", "month").agg(
            *aliased_columns(stored_rows="count(*)", **control_totals)
        )
        report_df = fill_nulls_with_zero(
            outcomes_df.join(totals_df, ["country", "month"], "left"), ["stored_rows"]
        )
        return cast_report_types(
            report_df, ["country", "month", "outcome", "stored_rows", *control_totals]
        )


def scorecard_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = (),
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Refresh the scorecard's stale partitions and return every partition's outcome. Intended to run on a schedule.

    The latest three months become stale after 15 minutes and older months after a day; missing partitions are always
    rebuilt. The refresh runs once for each of ``run_times`` (the current time if empty) and reports on the last run.
    The partitions are published as the ``stored_scorecard`` view, with a ``built_at`` timestamp on each row.
    """
    stored_scorecard = StoredScorecard(
        Snapshot(spark, data_dir, today),
        resolve_job_dir(spark, store_dir, "period_scorecard"),
    )
    return stored_scorecard.report(stored_scorecard.refresh_at(run_times))
