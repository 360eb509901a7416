"""Materialize the planning page for fast reads, in country-month partitions that each have their own history window."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import week_index
from trowel.functions.expressions import map_lookup
from trowel.operators.reshape import derive
from trowel.periods import WEEKS_IN_MONTH, month_start
from trowel.plans.capacity.focus import build_planning_page
from trowel.plans.scorecard.events import PLANNING_RULES
from trowel.plans.scorecard.facts import fresh_facts
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS, Grid
from trowel.plans.scorecard.pieces import (
    Partition,
    StoredReport,
    build_refresh_report,
    read_partitions,
)
from trowel.session import resolve_job_dir
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import StoredTable, country_month_partition, publish_view

_STORE_NAME = "capacity_focus"
_REPORT_COLUMNS = """contracts_sold contracts_collected contracts_built sqme_built masons_on_timesheet masons_to_hire
    collected_not_built approval_rate constraint_type focus_as_of weeks_4w built_4w built_prev_4w masons_4w
    masons_prev_4w sqme_gap_4w focus_rank is_focus focus_weeks trig_masons trig_earnings weakest_4w""".split()


class StoredPlanning(StoredReport):
    """This year's stored planning page. Each partition holds one month's rows from the page for that month."""

    def build(self, grid: Grid, months: Collection[date]) -> DataFrame:
        """Build all ``months`` from a single page whose history starts where the earliest month's does.

        Blocks and alerts look back at most nine weeks, so they are identical for any history of six months or more.
        Only streaks can extend further, so they are truncated at the first full block of each month's own history.
        """
        history_start = month_start(min(months), -config.CHOSEN_HISTORY_MONTHS)
        history_grid = Grid.of_window(
            grid.snapshot, grid.country, max(months), history_start
        )
        required_grid = history_grid.keeping(
            lambda period: period.is_single_week
            or period.month in months
            and not period.is_quarter
        )
        page_df = build_planning_page(fresh_facts(required_grid, PLANNING_RULES))
        first_week = (
            f"{week_index('month')} - {WEEKS_IN_MONTH * config.CHOSEN_HISTORY_MONTHS}"
        )
        max_streak = f"{week_index('focus_as_of')} - ({first_week} + {config.BLOCK_WEEKS - 1}) + 1"
        return derive(page_df, focus_weeks=f"least(focus_weeks, {max_streak})").select(
            *page_df.columns
        )

    def report(self, outcomes: dict[Partition, str]) -> DataFrame:
        """Read the key metrics back from the store and add each partition's refresh ``outcome`` to its rows.

        The ``planning_outcomes`` view lists every partition, including those that failed before their first write.
        """
        publish_view(
            build_refresh_report(self.table.spark, outcomes), "planning_outcomes"
        )
        if not self.table.version().number:
            empty_grid = self.grid.keeping(lambda period: False)
            self.table.write(
                build_planning_page(fresh_facts(empty_grid, PLANNING_RULES)),
                split_by=country_month_partition("month"),
            )
        outcome_expr = map_lookup(
            country_month_partition("month"),
            {partition.name: outcome for partition, outcome in outcomes.items()},
        )
        stored_df = publish_view(
            read_partitions(self.table, outcomes), "stored_planning"
        )
        return stored_df.selectExpr(
            *PLACE_PERIOD_KEYS, f"STRING({outcome_expr}) AS outcome", *_REPORT_COLUMNS
        )


def read_stored_planning_page(
    spark: SparkSession, store_dir: str, country: str, month: date
) -> DataFrame:
    """Read one country-month partition as last written by ``planning_refresh``, with its ``built_at`` timestamp.

    No source table is read. A partition that has never been written returns no rows.
    """
    return read_partitions(
        StoredTable(spark, resolve_job_dir(spark, store_dir, _STORE_NAME)),
        [Partition(country, month_start(month))],
    )


def planning_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[datetime] = (),
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Refresh stale partitions of the stored planning page and return its key metrics. Run this on a schedule.

    The latest three months become stale after 15 minutes and older ones after a day; missing partitions are always
    built. The refresh runs once at the current time, or once for each of ``run_times`` if given. ``outcome`` is the
    last run's result for a row's partition. All ``capacity_focus`` columns are stored and published as
    ``stored_planning``.
    """
    stored_report = StoredPlanning(
        Snapshot(spark, data_dir, today), resolve_job_dir(spark, store_dir, _STORE_NAME)
    )
    return stored_report.report(stored_report.refresh_at(run_times))
