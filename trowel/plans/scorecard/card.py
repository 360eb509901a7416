"""Assemble the scorecard from actuals, targets, attainment ratios and place ranks."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.countries import CURRENCY, WEEKLY_BAR
from trowel.functions.numbers import safe_divide
from trowel.operators.reshape import cast_report_types, derive
from trowel.periods import year_start
from trowel.plans.scorecard.events import FUNNEL_EVENTS, SCORECARD_RULES
from trowel.plans.scorecard.facts import (
    FactSource,
    WeeklyFacts,
    get_fact_source,
    fresh_facts,
    live_facts,
)
from trowel.plans.scorecard.figures import (
    FLOW_COLUMNS,
    SHORTFALL_COLUMNS,
    TARGET_COLUMNS,
    build_place_metrics,
    build_revenue_targets,
)
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS, Grid
from trowel.plans.scorecard.people import HEADCOUNT_AGGREGATES
from trowel.plans.scorecard.ranks import (
    RANK_COLUMNS,
    RANK_MOVE,
    RANK_RULES,
    rank_places_by_area,
)
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

# Collections are measured against the build target because every build needs a paid contract.
_ATTAINMENT_METRICS = {
    "pct_of_build_target": safe_divide("contracts_built", "build_target"),
    "pct_of_sqme_target": safe_divide("sqme_built", "sqme_target"),
    "pct_of_sales_target": safe_divide("contracts_sold", "sales_target"),
    "pct_of_sqme_sales_target": safe_divide("sqme_sold", "sqme_sales_target"),
    "pct_of_coll_target": safe_divide("contracts_collected", "build_target"),
    "pct_of_sqme_coll_target": safe_divide("sqme_collected", "sqme_target"),
    "pct_sold_then_paid": safe_divide("sold_then_paid", "contracts_sold"),
    "pct_on_time": safe_divide("builds_on_time", "builds_on_time + builds_late"),
}

_SOLD_PER_CSO = safe_divide("contracts_sold", "csos_active")
_SALES_TARGET_PER_CSO = safe_divide("sales_target", "min_csos")
_PER_PERSON_METRICS = {
    "earnings_per_mason": safe_divide("mason_earnings", "masons_paid"),
    "pct_masons_productive": safe_divide("masons_productive", "masons_on_timesheet"),
    "builds_per_mason": safe_divide("contracts_built", "masons_on_timesheet"),
    "pct_build_productivity": safe_divide("contracts_built", "expected_builds"),
    "contracts_per_cso": _SOLD_PER_CSO,
    "usual_contracts_per_cso": _SALES_TARGET_PER_CSO,
    "pct_sales_productivity": safe_divide(_SOLD_PER_CSO, _SALES_TARGET_PER_CSO),
    "pct_coll_productivity": safe_divide(
        safe_divide("contracts_collected", "csos_active"),
        safe_divide("build_target", "min_csos"),
    ),
}

_FINANCE_AND_QUALITY_METRICS = {
    "currency": CURRENCY,
    "weekly_threshold": f"DOUBLE({WEEKLY_BAR})",
    "pct_of_revenue_target": safe_divide("revenue", "revenue_target"),
    "pct_qa_pass": safe_divide("qa_passed", "qa_measured"),
    "waiting_per_mason": safe_divide("collected_not_built", "masons_on_timesheet"),
}

_DESCRIPTIVE_COLUMNS = """parent manager region n_units month_label period_label n_weeks is_single_week is_quarter
    is_whole_month is_complete period_start period_end wednesdays""".split()


def build_operating_metrics(facts: WeeklyFacts, *extra_metrics: DataFrame) -> DataFrame:
    """Add attainment and per-person ratios to ``build_place_metrics``. Requires facts with funnel and labour topics."""
    return derive(
        build_place_metrics(facts, *extra_metrics),
        **_ATTAINMENT_METRICS,
        **_PER_PERSON_METRICS,
    )


def build_funnel_metrics(grid: Grid, *extra_topics: str) -> DataFrame:
    """Build the scorecard's operating metrics without backlog, cash, quality and ranks."""
    return build_operating_metrics(
        fresh_facts(
            grid,
            SCORECARD_RULES.only(*FUNNEL_EVENTS, "onsite", "labour", *extra_topics),
        )
    )


def scorecard(
    grid: Grid,
    fact_source: FactSource = fresh_facts,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Build the scorecard for ``grid`` from the weekly facts returned by ``fact_source``.

    If ``months`` is given, only those months are returned, and prior periods are read only to compute previous ranks.
    """
    output_grid = grid.keeping(lambda period: months is None or period.month in months)
    rank_period_keys = {
        (month, period.week_key)
        for period in output_grid.periods
        for month in (period.month, period.previous_month)
    }
    rank_grid = grid.keeping(
        lambda period: (period.month, period.week_key) in rank_period_keys
    )
    facts = fact_source(output_grid, SCORECARD_RULES)
    ranks = rank_places_by_area(
        facts if rank_grid == output_grid else live_facts(rank_grid, RANK_RULES)
    )
    metrics = derive(
        build_operating_metrics(facts, build_revenue_targets(output_grid), ranks),
        **_FINANCE_AND_QUALITY_METRICS,
        **RANK_MOVE,
    )

    actual_columns = [*FLOW_COLUMNS, *HEADCOUNT_AGGREGATES, "collected_not_built"]
    target_columns = [*TARGET_COLUMNS, "revenue_target", *SHORTFALL_COLUMNS]
    ratio_columns = [
        *_ATTAINMENT_METRICS,
        *_PER_PERSON_METRICS,
        *_FINANCE_AND_QUALITY_METRICS,
    ]
    return cast_report_types(
        metrics,
        [
            *PLACE_PERIOD_KEYS,
            *_DESCRIPTIVE_COLUMNS,
            *actual_columns,
            *target_columns,
            *ratio_columns,
            *RANK_COLUMNS,
        ],
    )


def period_scorecard(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    month: date | None = None,
    first_month: date | None = None,
    store_dir: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Build the full scorecard: flows, financials, quality, headcounts, targets, ratios and ranks by place and period.

    Defaults to all countries, year to date. Each source is scanned once; if ``store_dir`` is given, the facts that
    ``weekly_facts`` wrote there are read instead.
    """
    month = month or today
    grid = Grid.of_window(
        Snapshot(spark, data_dir, today),
        country,
        month,
        first_month or year_start(month),
    )
    return publish_view(
        scorecard(grid, get_fact_source(spark, store_dir)), "period_scorecard"
    )
