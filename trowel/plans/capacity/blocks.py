"""Rolling four-week blocks and the focus list derived from them.

Builds cluster at month end, so a week-over-week comparison would only reflect calendar effects. Any four
consecutive weeks contain exactly one month end, which makes blocks comparable.

Metrics are computed on one narrow row per place and complete week, then joined to the wide page rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.config import BLOCK_WEEKS
from trowel.functions.aggregates import sum_columns
from trowel.functions.calendar import start_of_indexed_week, week_end
from trowel.functions.expressions import literal, aliased_columns, only_if, named_struct
from trowel.functions.numbers import to_decimal, decimal_divide, safe_divide
from trowel.operators.ordering import ScoreOrder, number_rows
from trowel.operators.reshape import cast_report_types, derive, union_by_name
from trowel.operators.series import block_sums, series_window_sql, with_streak
from trowel.periods import Week
from trowel.plans.capacity.constraints import planning_grid
from trowel.plans.core.hierarchy import (
    UNIT_PLACE,
    PLACE_KEYS,
    UNIT_KEYS,
    explode_to_places,
)
from trowel.plans.scorecard.events import FUNNEL_EVENTS, PLANNING_RULES
from trowel.plans.scorecard.facts import WeeklyFacts, fresh_facts
from trowel.sources.snapshot import Snapshot

# The per-unit weekly expression aggregated by each block sum.
_SUM_MEASURES = {
    "built": "contracts_built",
    "sold": "contracts_sold",
    "coll": "contracts_collected",
    "sqme_built": "coalesce(sqme_built, 0)",
    "target": "build_target",
    "sales_target": f"build_target * {config.SALES_UPLIFT}",
    "sqme_target": "sqme_target",
}
_CREW_AGGREGATES = {
    "masons_4w": "count_if(worked)",
    "paid_4w": "count_if(paid)",
    "pay_4w": "coalesce(sum(pay), 0)",
}
_PREVIOUS_CREW_COLUMN_MAP = {
    "masons_prev_4w": "masons_4w",
    "paid_prev_4w": "paid_4w",
    "pay_prev_4w": "pay_4w",
}
_PEER_GROUP_KEYS = ["country", "manager", "week"]
_MISSING_ATTAINMENT = (
    9  # sentinel that keeps a stage without a target from being ranked weakest
)

BLOCK_END = week_end(start_of_indexed_week("week"))
BLOCK_COLUMNS = [
    "weeks_4w",
    *(f"{name}_{suffix}" for name in _SUM_MEASURES for suffix in ("4w", "prev_4w")),
]
CREW_COLUMNS = [
    "masons_4w",
    "masons_prev_4w",
    "epm_4w",
    "epm_prev_4w",
    "trig_masons",
    "trig_earnings",
]
FOCUS_COLUMNS = [
    "sqme_gap_4w",
    "focus_rank",
    "is_focus",
    "focus_weeks",
    "is_new_focus",
    "weakest_4w",
]


def weekly_history(facts: WeeklyFacts, with_focus: bool) -> DataFrame:
    """Return one row per place and complete week, with the ``BLOCK_COLUMNS`` as of that week.

    ``CREW_COLUMNS`` are added if the facts include labour, and ``FOCUS_COLUMNS`` if ``with_focus`` is set.
    """
    series_keys = [*facts.keys, *PLACE_KEYS]
    unit_weeks_df = _complete_unit_weeks(facts)
    input_dfs = [
        explode_to_places(unit_weeks_df).select(
            *series_keys, "week", *aliased_columns(**_SUM_MEASURES)
        )
    ]
    agg_exprs = sum_columns(_SUM_MEASURES)
    current_sums = block_sums(
        series_keys,
        "week",
        {"weeks_4w": "1"} | {f"{name}_4w": name for name in _SUM_MEASURES},
        BLOCK_WEEKS,
    )
    block_exprs = current_sums | block_sums(
        series_keys,
        "week",
        {f"{name}_prev_4w": name for name in _SUM_MEASURES},
        BLOCK_WEEKS,
        back=1,
    )
    derived_exprs = {"weakest_4w": only_if("sqme_target_4w != 0", _weakest_stage())}
    if "labour" in facts.rules.topics:
        input_dfs.append(_crew_members(facts))
        agg_exprs = agg_exprs | _CREW_AGGREGATES
        block_exprs = block_exprs | _previous_crew_metrics(facts)
        derived_exprs = derived_exprs | _crew_alerts()
    if with_focus:
        input_dfs.append(_focus_ranks(facts))
        agg_exprs |= sum_columns(["focus_rank", "full_gap"])
        block_exprs["is_focus"] = (
            f"coalesce(focus_rank <= {config.FOCUS_SIZE} AND full_gap > 0, FALSE)"
        )
        derived_exprs["sqme_gap_4w"] = (
            f"{to_decimal('sqme_target_4w')} - {to_decimal('sqme_built_4w')}"
        )
    # Crew rows extend into blocks that end after the last complete week. Those have no unit row, so filter them out.
    weekly_df = (
        union_by_name(*input_dfs)
        .groupBy(*series_keys, "week")
        .agg(*aliased_columns(**agg_exprs))
        .filter("built IS NOT NULL")
    )
    history_df = derive(weekly_df, **block_exprs)
    if with_focus:
        history_df = with_streak(
            history_df, series_keys, "week", "is_focus", "focus_weeks"
        )
        derived_exprs["is_new_focus"] = "focus_weeks = 1"
    return derive(history_df, **derived_exprs).drop(*_SUM_MEASURES)


def with_history(facts: WeeklyFacts, df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each place and period to ``history_df`` on the latest complete week up to the period's last week.

    ``focus_as_of`` is that week's end date. An incomplete week has no effect, and a week set gets the same history as
    its last week.
    """
    as_of_df = derive(
        df,
        week=f"least(last_week, {_last_complete_week(facts)})",
        focus_as_of=BLOCK_END,
    )
    return as_of_df.join(history_df, [*facts.keys, *PLACE_KEYS, "week"], "left")


def _last_complete_week(facts: WeeklyFacts) -> int:
    return Week.of(facts.grid.snapshot.today).index - 1


def _complete_unit_weeks(facts: WeeklyFacts) -> DataFrame:
    return facts.of("unit").filter(f"week <= {_last_complete_week(facts)}")


def _weakest_stage() -> str:
    """Return SQL for the funnel stage with the lowest attainment in the current block. Ties go to the first listed."""
    stages = [
        ("built", "sqme_built_4w", "sqme_target_4w"),
        ("collected", "coll_4w", "target_4w"),
        ("sold", "sold_4w", "sales_target_4w"),
    ]
    stage_scores = (
        named_struct(
            score=f"coalesce({decimal_divide(actual, target)}, {_MISSING_ATTAINMENT})",
            tie=str(tie_break),
            link=literal(stage),
        )
        for tie_break, (stage, actual, target) in enumerate(stages)
    )
    return f"least({', '.join(stage_scores)}).link"


def _crew_members(facts: WeeklyFacts) -> DataFrame:
    """Return one row per mason, place and block (keyed by its last ``week``), with ``worked`` and ``paid`` flags."""
    return (
        explode_to_places(facts.of("person").filter("work_lines IS NOT NULL"))
        .selectExpr(
            "* EXCEPT (week)",
            f"explode(sequence(week, week + {BLOCK_WEEKS - 1})) AS week",
        )
        .groupBy(*facts.keys, *PLACE_KEYS, "week", "person")
        .agg(
            *aliased_columns(
                worked="bool_or(work_lines > 0)",
                paid="bool_or(pay_lines > 0)",
                pay="sum(pay)",
            )
        )
    )


def _previous_crew_metrics(facts: WeeklyFacts) -> dict[str, str]:
    """Return SQL for the previous block's crew metrics, which are 0 until the history fully covers that block."""
    has_baseline = f"week >= {facts.first_week} + {2 * BLOCK_WEEKS - 1}"
    frame = f"RANGE BETWEEN {BLOCK_WEEKS} PRECEDING AND {BLOCK_WEEKS} PRECEDING"
    lag_window = series_window_sql([*facts.keys, *PLACE_KEYS], "week", frame)
    return {
        previous: f"IF({has_baseline}, max({current}) {lag_window}, 0)"
        for previous, current in _PREVIOUS_CREW_COLUMN_MAP.items()
    }


def _crew_alerts() -> dict[str, str]:
    """Return SQL for earnings per mason (epm) in both blocks, and for alerts on sharp drops in epm or headcount."""
    # Cross-multiply instead of dividing, so that a drop exactly at the threshold always triggers the alert.
    has_pay_drop = (
        f"pay_4w * paid_prev_4w <= {config.ALERT_SHARE} * pay_prev_4w * paid_4w"
    )
    return {
        "epm_4w": safe_divide("pay_4w", "paid_4w"),
        "epm_prev_4w": safe_divide("pay_prev_4w", "paid_prev_4w"),
        "trig_masons": f"masons_prev_4w > 0 AND masons_4w <= {config.ALERT_SHARE} * masons_prev_4w",
        "trig_earnings": f"pay_prev_4w > 0 AND {has_pay_drop}",
    }


def _full_block_gaps(facts: WeeklyFacts) -> DataFrame:
    """Return each unit's area shortfall over the block ending in each week, or null if the block is partial."""
    weekly_measures = {"target": "sqme_target", "built": "coalesce(sqme_built, 0)"}
    rolling_sums = block_sums(
        [*facts.keys, *UNIT_KEYS], "week", weekly_measures, BLOCK_WEEKS
    )
    is_full = f"week >= {facts.first_week} + {BLOCK_WEEKS - 1}"
    gap = only_if(
        is_full,
        f"{to_decimal(rolling_sums['target'])} - {to_decimal(rolling_sums['built'])}",
    )
    return _complete_unit_weeks(facts).select(
        *facts.keys, *_PEER_GROUP_KEYS, *aliased_columns(**UNIT_PLACE, full_gap=gap)
    )


def _focus_ranks(facts: WeeklyFacts) -> DataFrame:
    """Rank units by full-block area shortfall within each week and manager (or country)."""
    # A downstream span filter is not pushed down to the range boundary computation, so clear the spans there to read
    # each week only once.
    gap_order = ScoreOrder(
        "full_gap",
        "name",
        descending=True,
        drawn_from=_full_block_gaps(replace(facts, spans=())),
    )
    return number_rows(
        _full_block_gaps(facts),
        [*facts.keys, *_PEER_GROUP_KEYS],
        gap_order,
        "focus_rank",
    )


def _current_history(
    snapshot: Snapshot, topics: Sequence[str], with_focus: bool
) -> DataFrame:
    facts = fresh_facts(
        planning_grid(snapshot, None, snapshot.today), PLANNING_RULES.only(*topics)
    )
    return derive(weekly_history(facts, with_focus), week_end=BLOCK_END)


def capacity_blocks(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Compare each place's last four complete weeks to the previous four, with alerts on headcount and pay per mason.

    An alert requires eight complete weeks and fires when the metric drops by 20% or more.
    """
    blocks_df = _current_history(
        Snapshot(spark, data_dir, today), [*FUNNEL_EVENTS, "labour"], with_focus=False
    )
    return cast_report_types(
        blocks_df, [*PLACE_KEYS, "week_end", *BLOCK_COLUMNS, *CREW_COLUMNS]
    )


def focus_ranking(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Flag the four units furthest behind target per manager and week, with their streak and weakest funnel stage.

    Units are ranked by absolute area shortfall over four complete weeks, to prioritise those with the most to recover.
    Branches have no manager and are ranked within their country.
    """
    focus_df = _current_history(
        Snapshot(spark, data_dir, today), FUNNEL_EVENTS, with_focus=True
    )
    return cast_report_types(focus_df, [*PLACE_KEYS, "week_end", *FOCUS_COLUMNS])
