"""Place rankings by area built against target."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.expressions import literal, aliased_columns, only_if
from trowel.functions.numbers import decimal_divide
from trowel.operators.ordering import ScoreOrder, number_rows
from trowel.operators.reshape import derive, explode_variants
from trowel.periods import QUARTER_KEY, SHORT_QUARTER_KEYS
from trowel.plans.core.hierarchy import (
    DISTRICT_PLACE,
    UNIT_PLACE,
    PLACE_KEYS,
    explode_to_places,
)
from trowel.plans.scorecard.events import SCORECARD_RULES
from trowel.plans.scorecard.facts import WeeklyFacts, live_facts
from trowel.plans.scorecard.figures import build_place_metrics
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS, Grid
from trowel.sources.snapshot import Snapshot

RANK_RULES = SCORECARD_RULES.only("built")
RANK_MOVE = {"rank_move": "rank_prev - rank_sqme"}
RANK_COLUMNS = ["rank_sqme", "rank_prev", *RANK_MOVE]


def rank_places_by_area(facts: WeeklyFacts) -> DataFrame:
    """Return each place's rank among its peers (1 is best) for each period and the previous comparable period.

    The result is an input to ``build_place_metrics``. Only territories, districts and branches with a positive area
    target are ranked. Ranking takes several shuffles and needs only the area built and its target, so it runs
    separately to avoid shuffling wider rows.
    """
    attainment_df = (
        facts.grid.over_periods(
            explode_to_places(facts.of("unit"), [UNIT_PLACE, DISTRICT_PLACE])
        )
        .groupBy(*PLACE_PERIOD_KEYS)
        .agg(
            *aliased_columns(
                target="sum(sqme_target)", built="coalesce(sum(sqme_built), 0)"
            )
        )
        .filter("target > 0")
        .selectExpr(
            *PLACE_PERIOD_KEYS, f"{decimal_divide('built', 'target')} AS attainment"
        )
    )
    partition_keys = ["country", "level", "month", "week_key"]
    ranked_df = number_rows(
        attainment_df,
        partition_keys,
        ScoreOrder("attainment", "name", descending=True),
        "position",
    )

    # Emit each rank for its own period and as the next period's previous rank, even if the place is unranked then.
    is_quarter = f"week_key = {literal(QUARTER_KEY)}"
    next_period = {
        "month": f"add_months(month, IF({is_quarter}, 3, 1))",
        "week_key": "week_key",
        "rank_prev": "position",
    }
    variants = [
        {"month": "month", "week_key": "week_key", "rank_sqme": "position"},
        next_period,
    ]
    # A partial quarter is still compared with the previous full quarter.
    partial_quarter_keys = sorted(
        {period.week_key for period in facts.grid.periods}.intersection(
            SHORT_QUARTER_KEYS
        )
    )
    variants += [
        {**next_period, "week_key": only_if(is_quarter, literal(key))}
        for key in partial_quarter_keys
    ]
    return explode_variants(ranked_df, PLACE_KEYS, variants)


def scorecard_ranks(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each place's rank by area built against target, and its rank change, for every period this year."""
    grid = Grid.year_to_date(Snapshot(spark, data_dir, today))
    metrics_df = build_place_metrics(
        live_facts(grid, SCORECARD_RULES.only()),
        rank_places_by_area(live_facts(grid, RANK_RULES)),
    )
    return derive(metrics_df, **RANK_MOVE).select(*PLACE_PERIOD_KEYS, *RANK_COLUMNS)
