"""SQL queries for the planning page's deep dive: each mason's recent performance and their place's bottleneck."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where_or_zero
from trowel.functions.calendar import week_index
from trowel.functions.expressions import case_when_label, literal, is_in, within
from trowel.functions.numbers import to_decimal
from trowel.periods import Period, month_start, reporting_periods
from trowel.plans.capacity.table_functions import register_table_functions
from trowel.plans.scorecard.facts import fresh_facts
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import materialize

_LEVELS = ("territory", "district", "branch")
_EARNINGS_BANDS = {
    "G": "is_productive",
    "A": f"{to_decimal('earnings')} >= {config.NEARLY_PRODUCTIVE_THRESHOLD} * {to_decimal('threshold')}",
}
_LOWEST_BAND = "R"


def masons_sql(level: str | None, name: str | None, period: Period) -> str:
    """Build a query joining mason metrics for the block ending with ``period`` to place metrics for the period."""
    weeks = period.weeks[-1].shifted(1 - config.BLOCK_WEEKS).through(period.weeks[-1])
    week_filters = [f"week_start = {literal(week.start)}" for week in weeks]
    in_period = is_in("week_start", (week.start for week in period.weeks))
    pct_exprs = (
        f"{sum_where_or_zero('pct_of_threshold', week_filter)} AS pct_{n}"
        for n, week_filter in enumerate(week_filters, 1)
    )
    band_exprs = (
        case_when_label(
            {
                band: f"bool_or({week_filter} AND {condition})"
                for band, condition in _EARNINGS_BANDS.items()
            },
            _LOWEST_BAND,
        )
        for week_filter in week_filters
    )
    return f"""
        WITH masons AS (
            SELECT country, level, name, mason_id, mason_name, {", ".join(pct_exprs)},
                concat({", ".join(band_exprs)}) AS form,
                DOUBLE(sum({to_decimal("earnings")})) AS approved_pay,
                {sum_where_or_zero("builds_completed", in_period)} AS builds,
                BIGINT({len(period.weeks) * config.WEEKLY_BUILDS_PER_MASON}) AS builds_target
            FROM worker_weekly({literal(level)}, {literal(name)}, {literal(period.end)})
            WHERE week_start >= {literal(weeks[0].start)}
            GROUP BY country, level, name, mason_id, mason_name
        ),
        places AS (
            SELECT country, level, name, collected_not_built, constraint_type, is_focus
            FROM capacity_focus(NULL, {literal(period.month)})
            WHERE month = {literal(period.month)} AND week_key = {literal(period.week_key)}
        )
        SELECT * FROM masons JOIN places USING (country, level, name)
    """


def trend_sql(level: str | None, name: str | None, period: Period) -> str:
    """Build a query for each place's weekly masons with builds and their pay through ``period``, oldest first."""
    first_week = period.weeks[-1].shifted(1 - config.TREND_WEEKS)
    return f"""
        SELECT country, level, name, BIGINT({week_index("period_start")} - {first_week.index} + 1) AS point,
            period_start AS week_start, masons_built, mason_earnings
        FROM capacity_focus(NULL, {literal(period.month)})
        WHERE is_single_week AND {within("period_start", first_week.start, period.end)}
            AND {is_in("level", [level] if level else _LEVELS)} AND name = coalesce({literal(name)}, name)
    """


def _resolve_period(month: date, week_set: str | None, today: date) -> Period:
    periods_by_key = {
        period.week_key: period
        for period in reporting_periods(month, month, today)
        if not period.is_quarter
    }
    default_key = max(
        (key for key in periods_by_key if periods_by_key[key].end < today),
        key=len,
        default="1",
    )
    key = "".join(sorted(set(week_set))) if week_set else default_key
    if key not in periods_by_key:
        raise ValueError(f"{month:%B %Y} has no started weeks {key}")
    return periods_by_key[key]


def planning_deep_dive(
    spark: SparkSession,
    data_dir: str,
    level: str | None = None,
    name: str | None = None,
    month: date | None = None,
    week_set: str | None = None,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return each mason's four-week performance, pay and builds with their territory, district or branch bottleneck.

    ``builds`` covers the ``week_set`` of ``month``, which defaults to the current month's complete weeks. ``form``
    lists the earnings bands of the four weeks ending with the last selected week, oldest first: G for reaching the pay
    threshold, A for 80% of it, R for less. Each place's five-week trend is materialized as ``planning_trend``. Both
    results are SQL queries over the table functions ``worker_weekly`` and ``capacity_focus``, which remain registered
    in the session.
    """
    if level not in (None, *_LEVELS):
        raise ValueError(
            f"There is no deep dive by {level!r}; choose one of {', '.join(_LEVELS)}"
        )
    period = _resolve_period(month_start(month or today), week_set, today)
    start_date = min(config.RECORDS_SINCE, period.month)
    register_table_functions(
        Snapshot(spark, data_dir, today),
        fresh_facts,
        start_date,
        ["worker_weekly", "capacity_focus"],
    )
    materialize(spark.sql(trend_sql(level, name, period)), "planning_trend", store_dir)
    return spark.sql(masons_sql(level, name, period))
