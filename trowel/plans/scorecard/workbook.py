"""Rwanda's weekly meeting workbook: full metric tables for the lowest-scoring places, ready to paste."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import week_index
from trowel.functions.expressions import literal, is_in, only_if, within
from trowel.operators.reshape import cast_report_types, derive, union_by_name
from trowel.periods import (
    QUARTER_KEY,
    WEEKS_IN_MONTH,
    Period,
    Week,
    month_start,
    quarter_start,
    reporting_periods,
)
from trowel.plans.core.hierarchy import Scope
from trowel.plans.quality.checks import pass_rate_target, get_worst_branches
from trowel.plans.scorecard.card import build_funnel_metrics
from trowel.plans.scorecard.grid import Grid
from trowel.plans.scorecard.meetings import TERRITORY_LISTS, get_worst_places
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.delimited import write_delimited
from trowel.sources.editions import VersionedOutput
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_SALES_COLUMNS = """manager contracts_sold sales_target pct_of_sales_target contracts_collected coll_target pct_of_coll_target
    csos_active min_csos contracts_per_cso""".split()
_BUILD_COLUMNS = """sqme_built sqme_target pct_of_sqme_target contracts_built masons_on_timesheet masons_assigned min_masons
    masons_to_hire builds_per_mason target_per_mason""".split()
_PASS_RATE_COLUMNS = (
    "visits passed rework not_ready pass_rate rework_rate not_ready_rate".split()
)
_AGREEMENT_COLUMNS = "spot_checks matched match_rate".split()

# Output columns for each workbook block, in presentation order.
BLOCK_COLUMNS = {
    "sales": _SALES_COLUMNS,
    **{f"builds {region}": _BUILD_COLUMNS for region in config.REGIONS.values()},
    "pass rate": [*_PASS_RATE_COLUMNS, "pass_target"],
    "agreement": [*_AGREEMENT_COLUMNS, "pass_target"],
}
_TREND_COLUMNS = "block position name point period_start masons_on_timesheet min_masons earnings_per_mason".split()


class MeetingReport:
    """Territory metrics for one reporting period and for the last complete weeks up to its end."""

    def __init__(self, snapshot: Snapshot, month: date | None, week_key: str | None):
        self._snapshot = snapshot
        self._period = _resolve_period(
            month or snapshot.today, week_key, snapshot.today
        )
        last_week = min(self._period.weeks[-1], Week.of(snapshot.today).shifted(-1))
        self._trend_weeks = last_week.shifted(1 - config.TREND_WEEKS).through(last_week)
        self._territories = checkpoint_df(self._territory_figures())

    def blocks(self) -> DataFrame:
        """Return the lowest-scoring places per ``block``, with nulls in columns that belong only to other blocks."""
        period = self._period
        scope = Scope(config.TERRITORY_COUNTRY)
        week_filter = is_in(week_index("day"), (week.index for week in period.weeks))
        period_filter = f"{within('day', period.start, period.end)} AND {week_filter}"
        branches_df = get_worst_branches(
            self._snapshot, scope, period_filter, config.MEETING_LIST_SIZE
        )
        worst_places_df = union_by_name(
            self._listed_territories(),
            derive(branches_df, pass_target=pass_rate_target(literal(period.end))),
        )
        metric_exprs = {
            column: only_if(
                is_in(
                    "list_name",
                    (
                        block
                        for block in BLOCK_COLUMNS
                        if column in BLOCK_COLUMNS[block]
                    ),
                ),
                column,
            )
            for column in (
                *_SALES_COLUMNS,
                *_BUILD_COLUMNS,
                *_PASS_RATE_COLUMNS,
                *_AGREEMENT_COLUMNS,
                "pass_target",
            )
        }
        return cast_report_types(
            derive(worst_places_df, block="list_name", **metric_exprs),
            ["block", "position", "name", *metric_exprs],
        )

    def trends(self) -> DataFrame:
        """Return recent weekly metrics for each territory on the build lists."""
        build_lists_df = self._listed_territories().filter("list_name != 'sales'")
        first_index = self._trend_weeks[0].index
        last_index = self._trend_weeks[-1].index
        weekly_df = self._territories.filter(
            f"is_single_week AND {within('last_week', first_index, last_index)}"
        )
        trends_df = weekly_df.join(
            build_lists_df.selectExpr("name", "list_name AS block", "position"), "name"
        )
        return cast_report_types(
            derive(trends_df, point=f"last_week - {first_index} + 1"), _TREND_COLUMNS
        )

    def _listed_territories(self) -> DataFrame:
        period_filter = f"month = {literal(self._period.month)} AND week_key = {literal(self._period.week_key)}"
        return get_worst_places(
            self._territories.filter(period_filter),
            TERRITORY_LISTS,
            config.MEETING_LIST_SIZE,
        )

    def _territory_figures(self) -> DataFrame:
        def is_required_period(period: Period) -> bool:
            is_trend_week = (
                period.is_single_week and period.weeks[0] in self._trend_weeks
            )
            return is_trend_week or period.is_whole_month or period == self._period

        first_month = min(self._period.month, self._trend_weeks[0].month)
        grid = Grid.of_window(
            self._snapshot, config.TERRITORY_COUNTRY, self._period.end, first_month
        )
        metrics_df = build_funnel_metrics(grid.keeping(is_required_period), "region")
        # One week's headcount does not indicate a hiring gap, so week sets use their month's staffing requirements.
        staffing_exprs = {
            column: f"IF(is_quarter, {column}, max({only_if('is_whole_month', column)}) OVER (PARTITION BY name, month))"
            for column in ("min_csos", "min_masons", "masons_to_hire")
        }
        territories_df = derive(
            metrics_df.filter("level = 'territory'"),
            **staffing_exprs,
            coll_target="build_target",
            target_per_mason=f"DOUBLE(n_weeks) * {config.BUILDS_PER_MASON} / {WEEKS_IN_MONTH}",
        )
        keys = [
            "country",
            "level",
            "name",
            "region",
            "month",
            "week_key",
            "is_single_week",
            "last_week",
        ]
        return territories_df.select(
            *keys,
            "period_start",
            "earnings_per_mason",
            *_SALES_COLUMNS,
            *_BUILD_COLUMNS,
        )


def _resolve_period(month: date, week_key: str | None, today: date) -> Period:
    start_of_quarter = quarter_start(month)
    target_month = start_of_quarter if week_key == QUARTER_KEY else month_start(month)
    for period in reporting_periods(
        start_of_quarter, month_start(start_of_quarter, 2), today
    ):
        if period.month == target_month and (
            period.week_key == week_key or week_key is None and period.is_whole_month
        ):
            return period
    raise ValueError(f"{month:%B %Y} has no started period {week_key or ''}".strip())


def meeting_workbook(
    spark: SparkSession,
    data_dir: str,
    month: date | None = None,
    week_key: str | None = None,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Build Rwanda's weekly meeting workbook: sales, build and quality tables, each for its five lowest-scoring places.

    The period is ``month`` to date (default: the current month). Use ``week_key`` to select a subset of its weeks, such
    as "13", or its quarter, "Q". Each block and ``meeting_build_trends`` are also written as TSV to the directory
    returned by ``VersionedOutput(spark, "<store_dir>/meeting_workbook").current()``.
    """
    report = MeetingReport(Snapshot(spark, data_dir, today), month, week_key)
    # The lists are bounded in size, so each is written as a single file in presentation order.
    blocks_df, trends_df = (
        checkpoint_df(df).coalesce(1) for df in (report.blocks(), report.trends())
    )
    with VersionedOutput(
        spark, resolve_job_dir(spark, store_dir, "meeting_workbook")
    ).replacement() as output_dir:
        for block, columns in BLOCK_COLUMNS.items():
            output_df = (
                blocks_df.filter(f"block = {literal(block)}")
                .sortWithinPartitions("position")
                .select("name", *columns)
            )
            write_delimited(
                output_df, f"{output_dir}/{block.lower().replace(' ', '_')}", "\t"
            )
        write_delimited(
            trends_df.sortWithinPartitions("block", "position", "point"),
            f"{output_dir}/trends",
            "\t",
        )
    publish_view(trends_df, "meeting_build_trends")
    return publish_view(blocks_df, "meeting_workbook")


def meeting_build_trends(
    spark: SparkSession,
    data_dir: str,
    month: date | None = None,
    week_key: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return five weeks of mason headcount, required headcount and pay per territory on the workbook's build lists.

    The series covers the last complete weeks up to the period's end, and shows whether a crew is shrinking or just small.
    """
    return MeetingReport(Snapshot(spark, data_dir, today), month, week_key).trends()
