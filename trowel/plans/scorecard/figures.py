"""Roll up weekly facts by place and period into flows, headcounts, targets and staffing shortfalls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where, sum_columns, sum_where_or_zero
from trowel.functions.countries import ESTABLISHMENT, IN_TERRITORY_COUNTRY
from trowel.functions.expressions import aliased_columns, only_if
from trowel.functions.numbers import clip_at_zero, to_decimal, safe_divide
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    explode_variants,
    union_by_name,
)
from trowel.periods import WEEKS_IN_MONTH
from trowel.plans.core.budgets import budget_entries
from trowel.plans.core.hierarchy import (
    UNIT_PLACE,
    PLACE_KEYS,
    PARENT_PLACES,
    filter_by_scope,
    explode_to_places,
)
from trowel.plans.scorecard.events import FUNNEL_EVENTS, SCORECARD_RULES, STOCK_EVENTS
from trowel.plans.scorecard.facts import WeeklyFacts, fresh_facts, live_facts
from trowel.plans.scorecard.grid import (
    PLACE_ATTRIBUTES,
    PLACE_PERIOD_KEYS,
    TERRITORY_ATTRIBUTES,
    Grid,
)
from trowel.plans.scorecard.people import HEADCOUNT_AGGREGATES, compute_headcounts
from trowel.sources.snapshot import Snapshot

FLOW_COLUMNS = """contracts_sold contracts_collected contracts_built sqme_sold sqme_collected sqme_built paint_sold
    paint_collected paint_built paint_sqme_sold paint_sqme_collected paint_sqme_built sold_then_paid collected_today
    floors_built plasters_built other_built builds_on_time builds_late revenue cash_received qa_measured
    qa_passed""".split()

_WEEK_FRACTION_OF_MONTH = 1 / WEEKS_IN_MONTH
# Semi-additive measures: they sum across units but not over time, so a period takes its last week's value.
_STOCK_COLUMNS = {"collected_not_built"}

# Rollups from units to places. A missing target stays null, which is not the same as a target of 0.
_TARGET_AGGREGATES = {
    "has_targets": "count(min_csos) > 0",
    "n_targeted": "count(min_csos)",
    **sum_columns(["build_target", "sqme_target"]),
    "sales_target": f"sum(build_target * {config.SALES_UPLIFT})",
    "sqme_sales_target": f"sum(sqme_target * {config.SALES_UPLIFT})",
    "min_masons": "sum(min_masons)",
    "min_csos": "DOUBLE(sum(min_csos))",
}

_STAFFING_GAPS = {
    "working": "coalesce(masons_on_timesheet, 0)",
    "mason_gap": "min_masons - coalesce(masons_total, 0)",
    "cso_gap": "min_csos - coalesce(csos_active, 0)",
}
_EXPECTED_BUILDS = "sum(standard * working)"
_WEIGHTED_PRODUCTIVITY_STANDARD = safe_divide(
    _EXPECTED_BUILDS, sum_where("working", "standard IS NOT NULL")
)

# Gaps are clipped at zero per unit before summing, so a surplus in one unit does not offset a shortfall in another.
_SHORTFALL_AGGREGATES = {
    "masons_to_hire": f"sum({clip_at_zero('mason_gap')})",
    "territories_short": "count_if(mason_gap > 0)",
    "csos_short": f"DOUBLE(sum({clip_at_zero('cso_gap')}))",
    "units_short_csos": "count_if(cso_gap > 0)",
    "expected_builds": _EXPECTED_BUILDS,
    "usual_builds_per_mason": f"coalesce({_WEIGHTED_PRODUCTIVITY_STANDARD}, avg(standard))",
}
# For narrative text, round each unit's fractional shortfall up to whole masons.
_HIRING_AGGREGATES = {"whole_masons_to_hire": f"sum(ceil({clip_at_zero('mason_gap')}))"}

TARGET_COLUMNS = list(_TARGET_AGGREGATES)
SHORTFALL_COLUMNS = list(_SHORTFALL_AGGREGATES)


# The next two helpers cast back to narrower types, since Spark reduces decimal scale when precision would exceed 38.
def _sum_as_decimal(column: str) -> str:
    return f"CAST(sum({column}) AS DECIMAL(30, 11))"


def _weekly_mean(column: str) -> str:
    """Return a SQL expression for the weekly mean of ``column``, ignoring weeks whose month has no value."""
    return f"({to_decimal(f'sum({column})')} / TINYINT(nullif(count({column}), 0)))"


def _period_flow_aggregates(facts: WeeklyFacts) -> dict[str, str]:
    """Return the aggregate expressions that roll up weekly flows to periods."""
    return sum_columns(facts.flows) | {
        name: sum_where(name, "is_last_week")
        for name in _STOCK_COLUMNS & set(facts.flows)
    }


def _aggregate_unit_periods(facts: WeeklyFacts) -> DataFrame:
    """Aggregate flows and targets by known unit and period. Volumes are summed; required headcount is averaged."""
    return (
        facts.grid.over_periods(derive(facts.of("unit"), **UNIT_PLACE))
        .groupBy(
            *facts.keys, *PLACE_PERIOD_KEYS, "unit", "district", "manager", "region"
        )
        .agg(
            *aliased_columns(
                **_period_flow_aggregates(facts),
                build_target=_sum_as_decimal("build_target"),
                sqme_target=_sum_as_decimal("sqme_target"),
                min_masons=_weekly_mean("masons_needed"),
                min_csos=only_if("bool_or(is_targeted)", ESTABLISHMENT),
                standard=f"DOUBLE({_weekly_mean('monthly_standard')}) * count(*) * {_WEEK_FRACTION_OF_MONTH}",
            ),
        )
    )


def _aggregate_place_flows(facts: WeeklyFacts) -> DataFrame:
    """Aggregate attributes and flows by place and period. Weekly flows are additive, so they roll up to places first."""
    place_weeks = (
        explode_to_places(facts.of("unit"))
        .groupBy(
            *facts.keys, *PLACE_KEYS, "week", *aliased_columns(**TERRITORY_ATTRIBUTES)
        )
        .agg(*aliased_columns(**PLACE_ATTRIBUTES, **sum_columns(facts.flows)))
    )
    # Repartition by place so the rows exploded across periods can be aggregated map-side.
    return (
        facts.grid.over_periods(place_weeks.hint("rebalance", *PLACE_KEYS))
        .groupBy(
            *facts.keys, *PLACE_PERIOD_KEYS, *TERRITORY_ATTRIBUTES, *PLACE_ATTRIBUTES
        )
        .agg(
            *aliased_columns(
                **{
                    name: f"coalesce({agg_expr}, 0)"
                    for name, agg_expr in _period_flow_aggregates(facts).items()
                }
            )
        )
    )


def build_place_metrics(facts: WeeklyFacts, *extra_metrics: DataFrame) -> DataFrame:
    """Build attributes, flows and targets by place and period, plus headcounts and shortfalls if facts include labour.

    A single aggregation rolls up flows, targets and gaps from units to parent places, while each place keeps its own
    headcounts. ``extra_metrics`` are summed by place and period and left-joined, so they are null where absent.

    If ``facts.in_parts`` is true, flows are aggregated separately so that Spark can prune the rest when it is not read.
    """
    keys = [*facts.keys, *PLACE_PERIOD_KEYS]
    period_rows = _aggregate_unit_periods(facts)
    aggregates = dict(_TARGET_AGGREGATES)
    if "labour" in facts.rules.topics:
        # Filters on the join keys are pushed down to both sides of a left join; a full join would block the pushdown.
        period_rows = derive(
            compute_headcounts(facts).join(period_rows, keys, "left"),
            own_level="level",
            **_STAFFING_GAPS,
        )
        aggregates |= (
            {
                name: sum_where_or_zero(name, "level = own_level")
                for name in HEADCOUNT_AGGREGATES
            }
            | _SHORTFALL_AGGREGATES
            | _HIRING_AGGREGATES
        )
    places = explode_variants(
        period_rows,
        ["* EXCEPT (level, name)"],
        [{"level": "level", "name": "name"}, *PARENT_PLACES],
    )
    places = places.filter("name IS NOT NULL")
    if facts.in_parts:
        metrics = _aggregate_place_flows(facts).join(
            places.groupBy(*keys).agg(*aliased_columns(**aggregates)), keys, "left"
        )
    else:
        aggregates = {
            **PLACE_ATTRIBUTES,
            **{name: f"coalesce(sum({name}), 0)" for name in facts.flows},
            **aggregates,
        }
        metrics = places.groupBy(*keys, *aliased_columns(**TERRITORY_ATTRIBUTES)).agg(
            *aliased_columns(**aggregates)
        )
    if extra_metrics:
        extra_aggregates = sum_columns(
            name for df in extra_metrics for name in df.columns if name not in keys
        )
        metrics = metrics.join(
            union_by_name(*extra_metrics)
            .groupBy(*keys)
            .agg(*aliased_columns(**extra_aggregates)),
            keys,
            "left",
        )
    return facts.grid.with_periods_described(metrics)


def build_revenue_targets(grid: Grid) -> DataFrame:
    """Prorate revenue budgets by period. They are set per branch (district in Rwanda); territories and managers have none."""
    budgets = budget_entries(grid.snapshot).filter(
        "metric = 'revenue' AND branch IS NOT NULL"
    )
    place_variants = [
        {
            "level": f"IF({IN_TERRITORY_COUNTRY}, 'district', 'branch')",
            "name": "branch",
        },
        {"level": "'country'", "name": "country"},
    ]
    place_budgets = explode_variants(
        filter_by_scope(budgets, country=grid.country),
        ["country", "month", "figure"],
        place_variants,
    )
    prorated_target_expr = (
        f"figure * own_weeks * {_WEEK_FRACTION_OF_MONTH} AS revenue_target"
    )
    return grid.over_month_periods(place_budgets).selectExpr(
        *PLACE_PERIOD_KEYS, prorated_target_expr
    )


def _load_ytd_facts(
    spark: SparkSession, data_dir: str, today: date, topics: Sequence[str]
) -> WeeklyFacts:
    fact_source = fresh_facts if "labour" in topics else live_facts
    return fact_source(
        Grid.year_to_date(Snapshot(spark, data_dir, today)),
        SCORECARD_RULES.only(*topics),
    )


def scorecard_flows(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return sales, collections, builds, revenue, cash and quality for every place and period this year.

    The measures are additive: weeks sum to their multi-week periods, and units to their parent places.
    """
    facts = _load_ytd_facts(
        spark, data_dir, today, [*FUNNEL_EVENTS, "checked", "cashed"]
    )
    return cast_report_types(
        build_place_metrics(facts), [*PLACE_PERIOD_KEYS, *FLOW_COLUMNS]
    )


def scorecard_people(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count distinct active sellers and working, paid, productive and assigned masons by place and period this year.

    A mason is *assigned* if they are on site at the end of the period but recorded no work during it.
    """
    facts = _load_ytd_facts(
        spark, data_dir, today, [*FUNNEL_EVENTS, *STOCK_EVENTS, "labour"]
    )
    return cast_report_types(
        build_place_metrics(facts),
        [*PLACE_PERIOD_KEYS, *HEADCOUNT_AGGREGATES, "collected_not_built"],
    )


def scorecard_targets(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Allocate monthly build, area, headcount and revenue targets to every place and period this year.

    Each week gets a quarter of its month's volumes, even while in progress, and sales targets are 30% above build
    targets. A missing target is null, never 0.
    """
    facts = _load_ytd_facts(spark, data_dir, today, [])
    targets = build_place_metrics(facts, build_revenue_targets(facts.grid))
    return cast_report_types(
        targets, [*PLACE_PERIOD_KEYS, *TARGET_COLUMNS, "revenue_target"]
    )


def staffing_shortfall(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return mason and seller shortfalls, and the expected output of working masons, by place and period this year.

    Gaps are computed per unit and then summed, so one unit's surplus never offsets another's shortfall.
    """
    facts = _load_ytd_facts(
        spark, data_dir, today, [*FUNNEL_EVENTS, "onsite", "labour"]
    )
    return cast_report_types(
        build_place_metrics(facts), [*PLACE_PERIOD_KEYS, *SHORTFALL_COLUMNS]
    )
