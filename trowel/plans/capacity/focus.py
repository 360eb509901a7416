"""The planning page: each week set's diagnosis, latest four-week metrics and summary text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from trowel import config
from trowel.functions.calendar import week_label
from trowel.functions.expressions import aliased_columns
from trowel.functions.numbers import safe_divide
from trowel.operators.reshape import cast_report_types, derive
from trowel.plans.capacity.blocks import (
    BLOCK_COLUMNS,
    CREW_COLUMNS,
    FOCUS_COLUMNS,
    weekly_history,
    with_history,
)
from trowel.plans.capacity.constraints import (
    CONSTRAINT_COLUMNS,
    DIAGNOSIS_COLUMNS,
    build_constraint_rows,
    current_planning_facts,
    planning_grid,
    with_diagnosis,
)
from trowel.plans.capacity.sentences import SENTENCE_COLUMNS, with_sentences
from trowel.plans.scorecard.events import FUNNEL_EVENTS, PLANNING_RULES
from trowel.plans.scorecard.facts import WeeklyFacts, get_fact_source
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_BLOCK_SCORES = {"sqme_gap_prev_4w": "sqme_target_prev_4w - sqme_built_prev_4w"} | {
    f"pct_{name}_{suffix}": safe_divide(f"{actual}_{suffix}", f"{target}_{suffix}")
    for name, actual, target in [
        ("build", "built", "target"),
        ("sqme", "sqme_built", "sqme_target"),
        ("sales", "sold", "sales_target"),
        ("coll", "coll", "target"),
    ]
    for suffix in ("4w", "prev_4w")
}
_PERIOD_COLUMNS = """parent manager n_units month_label n_weeks is_single_week period_start period_end is_complete
    n_targeted masons_total masons_onsite masons_built earnings_per_mason approval_rate territories_short
    units_short_csos pct_of_build_target pct_of_sqme_target pct_of_sales_target pct_of_coll_target builds_per_mason
    contracts_per_cso usual_contracts_per_cso""".split()
_LABELS = {
    "week_label": f"IF(is_single_week, {week_label('period_start')}, 'W' || array_join(split(week_key, ''), '+W'))",
    "is_current_week": "is_single_week AND NOT is_complete",
}


def _period_metrics(facts: WeeklyFacts) -> DataFrame:
    """Return each week set's metrics with its last week's approval rate, which indicates how final the pay is."""
    join_keys = [*facts.keys, "country", "last_week"]
    # There is one rate per configured country and calendar week. Grouping tells Spark the join keys are unique, so it
    # can skip the timesheet scan when a query does not select the rate.
    grouped_by_week = facts.of("country").groupBy(
        *join_keys[:-1], *aliased_columns(last_week="week")
    )
    rates_df = grouped_by_week.agg(
        *aliased_columns(approval_rate=safe_divide("sum(approved)", "sum(lines)"))
    )
    metrics_df = build_constraint_rows(facts).join(
        broadcast(rates_df), join_keys, "left"
    )
    helper_columns = ["whole_masons_to_hire", "last_week"]
    return metrics_df.selectExpr(
        *facts.keys,
        *PLACE_PERIOD_KEYS,
        *_PERIOD_COLUMNS,
        *CONSTRAINT_COLUMNS,
        *helper_columns,
    )


def build_planning_page(facts: WeeklyFacts) -> DataFrame:
    """Build all planning page columns for each place and week set in the planning ``facts``."""
    metrics_df = with_history(
        facts,
        with_diagnosis(_period_metrics(facts)),
        weekly_history(facts, with_focus=True),
    )
    history_columns = ["focus_as_of", *BLOCK_COLUMNS, *CREW_COLUMNS, *FOCUS_COLUMNS]
    page_df = derive(with_sentences(metrics_df), **_LABELS, **_BLOCK_SCORES)
    base_columns = [
        *facts.keys,
        *PLACE_PERIOD_KEYS,
        *_PERIOD_COLUMNS,
        *CONSTRAINT_COLUMNS,
        *DIAGNOSIS_COLUMNS,
    ]
    return cast_report_types(
        page_df,
        [*base_columns, *_LABELS, *history_columns, *_BLOCK_SCORES, *SENTENCE_COLUMNS],
    )


def capacity_focus(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    month: date | None = None,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return the full planning page for ``month`` (default: the current month) and the six months before it.

    The page includes period metrics, blocks, the focus list and summary text. Each source is scanned once; with a
    ``store_dir``, the facts stored there by ``weekly_facts`` are read instead.
    """
    grid = planning_grid(Snapshot(spark, data_dir, today), country, month or today)
    return publish_view(
        build_planning_page(get_fact_source(spark, store_dir)(grid, PLANNING_RULES)),
        "capacity_focus",
    )


def capacity_takeaways(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return the plain-language constraint summary, diagnosis and takeaway for each place and week set."""
    facts = current_planning_facts(spark, data_dir, today)
    history_df = weekly_history(facts.only(*FUNNEL_EVENTS), with_focus=False)
    takeaways_df = with_sentences(
        with_history(facts, with_diagnosis(build_constraint_rows(facts)), history_df)
    )
    return cast_report_types(
        takeaways_df,
        [
            *PLACE_PERIOD_KEYS,
            "constraint_type",
            "side",
            "focus_as_of",
            "weakest_4w",
            *SENTENCE_COLUMNS,
        ],
    )
