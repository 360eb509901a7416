"""Weekly work, pay and builds per mason, compared with the productivity threshold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import latest_value, sum_columns, sum_where_or_zero
from trowel.functions.calendar import (
    month_of,
    wednesdays,
    week_end,
    week_label,
    week_number,
    week_start,
)
from trowel.functions.countries import CURRENCY, IN_OPERATING_COUNTRY, WEEKLY_BAR
from trowel.functions.expressions import literal, aliased_columns
from trowel.functions.numbers import safe_divide
from trowel.operators.ordering import ScoreOrder, histogram_median, running_total
from trowel.operators.reshape import cast_report_types, derive, fill_nulls_with_zero
from trowel.periods import month_start
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.hierarchy import (
    DISTRICT_PLACE,
    UNIT_PLACE,
    UNIT_JOIN_CONDITION,
    UNIT_KEYS,
    known_units,
    explode_to_places,
)
from trowel.plans.core.labour import (
    LABOUR_AGGREGATES,
    SUBTOTAL_RELATIONS,
    build_labour_events,
    aggregate_by_unit,
    build_subtotals_sql,
)
from trowel.plans.workers.pay import WEEK_THRESHOLD
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view
from trowel.sources.templates import QueryTemplate, argument

_COLUMNS = """country level name mason_id week_start mason_name week_label is_complete_week timesheets earnings
    builds_completed threshold pct_of_threshold is_productive""".split()
_IS_BUILT_JOB = "is_master AND is_job AND NOT is_house AND mason_id IS NOT NULL"
_RELATIONS = {
    **SUBTOTAL_RELATIONS,
    "jobs": lambda snapshot: placed_contracts(snapshot).filter(_IS_BUILT_JOB),
    "places": lambda snapshot: explode_to_places(
        known_units(snapshot), [UNIT_PLACE, DISTRICT_PLACE]
    ),
}


def _default_date_range(today: date) -> tuple[date, date]:
    return month_start(today, -config.DEFAULT_HISTORY_MONTHS), today


def sheet_template(
    snapshot: Snapshot, level: str, name: str, last_day: str
) -> QueryTemplate:
    """Build the mason-week query for territories, districts and branches. Filters are SQL; null matches all places.

    The range starts on the first of the month containing the fifth week before ``last_day`` (18 months back if null)
    and ends on the earlier of ``last_day`` and today. Each mason's name comes from their latest timesheet line in any
    unit, so it is consistent across places.
    """
    default_start, today = map(literal, _default_date_range(snapshot.today))
    start_date = f"coalesce({month_of(f'date_sub({last_day}, {config.WEEKLY_LOOKBACK_DAYS})')}, {default_start})"
    end_date = f"least({last_day}, {today})"
    name_variants_sql = build_subtotals_sql(
        snapshot,
        start_date,
        end_date,
        {"typed_name": "mason"},
        {"last_seen": "max(day)"},
    )
    # Join names as in ``join_aggregate``, so skewed mason keys can be split and the join is pruned when unused.
    query = f"""
        WITH names AS (
            SELECT mason_id AS named_mason, {latest_value("typed_name", "last_seen")} AS latest_name
            FROM ({name_variants_sql}) AS own LEFT SEMI JOIN {{places}} AS place ON {UNIT_JOIN_CONDITION}
            GROUP BY mason_id
        )
        SELECT country, level, name, mason_id, week_start,
            coalesce(latest_name, mason_id) AS mason_name,
            {week_label("week_start")} AS week_label,
            {week_end("week_start")} < {today} AS is_complete_week,
            timesheets, DOUBLE(pay) AS earnings, builds_completed,
            DOUBLE({WEEK_THRESHOLD}) AS threshold,
            {safe_divide("pay", "threshold")} AS pct_of_threshold,
            pay >= BIGINT(threshold) AS is_productive,
            {month_of("week_start")} AS month,
            BIGINT({week_number("week_start")}) AS week_no,
            {week_end("week_start")} AS week_end,
            {wednesdays("week_start", "week_end")} AS wednesdays,
            {CURRENCY} AS currency,
            DOUBLE({WEEKLY_BAR}) AS weekly_threshold
        FROM ({_build_weekly_sql(snapshot, start_date, end_date)})
        LEFT JOIN names ON mason_id <=> named_mason AND mason_id = named_mason
        WHERE ({level} IS NULL OR level = {level}) AND ({name} IS NULL OR name = {name})
    """
    return QueryTemplate(snapshot, query, _RELATIONS)


def _build_weekly_sql(snapshot: Snapshot, start_date: str, end_date: str) -> str:
    """Build SQL for work lines, pay and completed jobs by place, mason and week. Either source alone yields a row."""
    aggregates = {name: LABOUR_AGGREGATES[name] for name in ("work_lines", "pay")} | {
        "builds": "0L"
    }
    return f"""
        SELECT own.country, level, name, mason_id, week_start,
            coalesce(sum(work_lines), 0) AS timesheets, coalesce(sum(pay), 0) AS pay, sum(builds) AS builds_completed
        FROM (
            {build_subtotals_sql(snapshot, start_date, end_date, {"week_start": week_start("day")}, aggregates)}
            UNION ALL
            SELECT country, unit, mason_id, {week_start("completed")}, NULL, NULL, count(*)
            FROM {{jobs}}
            WHERE completed >= {start_date} AND completed <= {end_date}
            GROUP BY 1, 2, 3, 4
        ) AS own
        JOIN {{places}} AS place ON {UNIT_JOIN_CONDITION}
        GROUP BY ALL
    """


def weekly_sheet(
    snapshot: Snapshot, level: str | None, name: str | None, last_week_end: date | None
) -> DataFrame:
    """Run the ``sheet_template`` query with the given values."""
    return sheet_template(
        snapshot, argument(level), argument(name), argument(last_week_end, "DATE")
    ).run()


def worker_weekly(
    spark: SparkSession,
    data_dir: str,
    level: str | None = None,
    name: str | None = None,
    last_week_end: date | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Report each mason's timesheets, pay and builds by place and week, scored against the productivity threshold.

    Defaults to all places over 18 months. With ``last_week_end``, covers at least the five weeks up to that date.
    """
    weekly_df = weekly_sheet(
        Snapshot(spark, data_dir, today), level, name, last_week_end
    )
    return publish_view(weekly_df, "worker_weekly").selectExpr(*_COLUMNS)


def worker_daily(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Report each mason's work and pay by unit and day over the last 18 months, to drill down into weekly totals.

    Lines with an unknown or null unit are kept, since they usually explain a shortfall.
    """
    snapshot = Snapshot(spark, data_dir, today)
    group_keys = {"mason_id": "mason_id", "day": "day"}
    subtotals_df = aggregate_by_unit(
        snapshot,
        build_labour_events(snapshot, *_default_date_range(today)),
        group_keys,
        LABOUR_AGGREGATES,
    )
    return cast_report_types(
        fill_nulls_with_zero(
            subtotals_df.groupBy(*UNIT_KEYS, *group_keys).agg(
                *aliased_columns(**sum_columns(LABOUR_AGGREGATES))
            ),
            ["pay"],
        )
    )


def productivity_bands(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count masons who meet, nearly meet or miss the threshold by country and week, with their exact median pay.

    A mason who worked in two units counts in both.
    """
    snapshot = Snapshot(spark, data_dir, today)
    group_keys = ["country", "week_start"]
    mason_weeks_df = QueryTemplate(
        snapshot,
        _build_weekly_sql(snapshot, *map(literal, _default_date_range(today))),
        _RELATIONS,
    ).run()
    unit_level_df = mason_weeks_df.filter("level != 'district'").withColumnRenamed(
        "pay", "earnings"
    )
    histogram_df = unit_level_df.groupBy(*group_keys, "earnings").agg(
        *aliased_columns(masons="count(*)")
    )
    cumulative_df = running_total(
        histogram_df, group_keys, ScoreOrder("earnings"), "masons"
    )
    amber_threshold = f"{config.NEARLY_PRODUCTIVE_THRESHOLD} * bar"
    bands_df = (
        derive(cumulative_df, bar=WEEK_THRESHOLD)
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                mason_weeks="sum(masons)",
                green=sum_where_or_zero("masons", "earnings >= bar"),
                amber=sum_where_or_zero(
                    "masons", f"earnings >= {amber_threshold} AND earnings < bar"
                ),
                red=sum_where_or_zero("masons", f"earnings < {amber_threshold}"),
                share_productive=safe_divide("green", "mason_weeks"),
                median_earnings=histogram_median("earnings"),
            )
        )
    )
    return cast_report_types(bands_df)
