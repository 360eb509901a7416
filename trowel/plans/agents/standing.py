"""Sales officer standings: recent performance, rank within the unit and the combined scorecard."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where_or_zero
from trowel.functions.expressions import (
    case_when_label,
    literal,
    aliased_columns,
    only_if,
    within,
)
from trowel.functions.numbers import round_score
from trowel.operators.joins import join_aggregate
from trowel.operators.ordering import rank_with_ties
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    union_by_name,
    fill_nulls_with_zero,
)
from trowel.periods import month_end, month_start
from trowel.plans.agents.cash import cash_by_period, pending_totals
from trowel.plans.agents.performance import branch_performance, territory_performance
from trowel.plans.core.hierarchy import Scope, filter_by_scope
from trowel.session import checkpoint_df
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

log = logging.getLogger(__name__)

_OFFICER_KEYS = ["country", "cso_id"]
_SCORE_HISTORY_COLUMNS = ["score", "score_1", "score_2", "score_3", "score_4"]
_RESULT_COLUMNS = [
    "contracts_sold",
    "contracts_collected",
    "sqme_sold",
    "sqme_collected",
]
_STANDARD_COLUMNS = ["sales_standard", "coll_standard", "pct_of_coll_standard"]
_CASH_COLUMNS = [
    "cash_day",
    "commission_day",
    "cash_week",
    "cash_month",
    "commission_month",
    "revenue_month",
]
_FOLLOW_UP_COLUMNS = ["pending", "owed", "over_a_year"]

# Territory sellers are scored on contract count, and branch sellers on area.
_TERRITORY_COLUMN_MAP = {
    "unit": "territory",
    "branch": "district",
    "is_ranked": "TRUE",
    "month_score": "pct_sales_productivity",
    "sales_standard": "min_sales_contracts",
    "coll_standard": "min_coll_contracts",
    "pct_of_coll_standard": "pct_coll_productivity",
}
_BRANCH_COLUMN_MAP = {
    "unit": "branch",
    "branch": "branch",
    "is_ranked": "is_ranked",
    "month_score": "pct_sales_sqme_productivity",
    "sales_standard": "min_sales_sqme",
    "coll_standard": "min_coll_sqme",
    "pct_of_coll_standard": "pct_coll_sqme_productivity",
}


def _to_common_schema(
    seller_months: DataFrame, column_map: dict[str, str]
) -> DataFrame:
    return seller_months.select(
        *_OFFICER_KEYS,
        "month",
        "cso_name",
        "is_active_staff",
        *_RESULT_COLUMNS,
        *aliased_columns(**column_map),
    )


def _recent_performance(seller_months: DataFrame, month: date) -> DataFrame:
    """Return one row per officer active in the six months up to ``month``. A month without activity scores 0."""
    months = [
        month_start(month, -offset) for offset in range(config.PERFORMANCE_TIER_MONTHS)
    ]
    in_report_month = f"month = {literal(months[0])}"

    def build_score_expr(month: date) -> str:
        in_month = f"month = {literal(month)}"
        return (
            f"IF(bool_or({in_month}), max(month_score) FILTER (WHERE {in_month}), 0D)"
        )

    attribute_columns = ("unit", "branch", "cso_name", "is_active_staff", "is_ranked")
    return (
        seller_months.filter(within("month", months[-1], months[0]))
        .groupBy(*_OFFICER_KEYS)
        .agg(
            *aliased_columns(
                **{column: f"max_by({column}, month)" for column in attribute_columns},
                **{
                    column: sum_where_or_zero(column, in_report_month)
                    for column in _RESULT_COLUMNS
                },
                **{
                    column: f"max({column}) FILTER (WHERE {in_report_month})"
                    for column in _STANDARD_COLUMNS
                },
                **{
                    column: build_score_expr(month)
                    for column, month in zip(_SCORE_HISTORY_COLUMNS, months)
                },
                months_at_target=f"count_if({round_score('month_score')} >= 1)",
            )
        )
    )


def _build_leaderboard(performance: DataFrame) -> DataFrame:
    """Add the performance tier and declining-score flag.

    The rows are checkpointed because they are read twice: to compute the ranks and to join them back.
    """
    tier_conditions = {
        label: f"merit >= {threshold}" for threshold, label in config.PERFORMANCE_TIERS
    }
    return derive(
        checkpoint_df(derive(performance, merit=round_score("score"))),
        standing=only_if(
            "merit IS NOT NULL",
            case_when_label(tier_conditions, otherwise=config.LOWEST_PERFORMANCE_TIER),
        ),
        is_declining=f"(merit < {round_score('score_1')} AND {round_score('score_1')} < {round_score('score_2')}) <=> TRUE",
    )


def _with_rank(officers: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Add ``unit_rank``, computed from the full ``leaderboard`` even when ``officers`` is a filtered subset."""
    partition_keys = ["country", "unit", "is_ranked"]
    eligible_officers = leaderboard.filter(
        "is_ranked AND unit IS NOT NULL AND merit IS NOT NULL"
    )
    return join_aggregate(
        officers,
        rank_with_ties(eligible_officers, partition_keys, "merit", "unit_rank"),
        [*partition_keys, "merit"],
    )


def agent_standing(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return the Rwandan sales officer leaderboard: territory rank, months at target, recent scores and tier.

    A month's score is its sales productivity, or 0 without activity. Declining means two consecutive monthly decreases.
    """
    seller_months = _to_common_schema(
        territory_performance(Snapshot(spark, data_dir, today)), _TERRITORY_COLUMN_MAP
    )
    required_columns = [
        *_OFFICER_KEYS,
        "unit",
        "is_ranked",
        *_SCORE_HISTORY_COLUMNS,
        "months_at_target",
        "contracts_sold = 0 AS no_sales",
    ]
    leaderboard = _build_leaderboard(
        _recent_performance(seller_months, today).selectExpr(*required_columns)
    )
    ranked_officers = _with_rank(leaderboard, leaderboard).withColumnsRenamed(
        {"unit": "territory", "unit_rank": "territory_rank"}
    )
    summary_columns = [
        "months_at_target",
        "no_sales",
        "territory_rank",
        "standing",
        "is_declining",
    ]
    return cast_report_types(
        ranked_officers,
        ["cso_id", "territory", *_SCORE_HISTORY_COLUMNS, *summary_columns],
    )


def agent_scorecard(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    month: date | None = None,
    day: date | None = None,
    current_staff_only: bool = False,
    search: str = "",
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return one row per sales officer in any country: tier, rank, monthly results, cash, commission and follow-ups.

    Cash metrics are daily, week-to-date and month-to-date as of ``day``. ``month`` defaults to the month of ``day``,
    and ``day`` defaults to the last day of ``month``, capped at ``today``. ``search`` is a case-insensitive substring
    match on the name. Filters do not affect ranks. The officer count per performance tier is logged and published as
    ``agent_standing_counts``.
    """
    snapshot = Snapshot(spark, data_dir, today)
    month = month or day or today
    seller_months = union_by_name(
        _to_common_schema(territory_performance(snapshot), _TERRITORY_COLUMN_MAP),
        _to_common_schema(branch_performance(snapshot), _BRANCH_COLUMN_MAP),
    )
    leaderboard = _build_leaderboard(
        _recent_performance(filter_by_scope(seller_months, country=country), month)
    )
    filtered_officers = Scope(country, branch, territory).keep(
        derive(leaderboard, territory="unit")
    )
    if current_staff_only:
        filtered_officers = filtered_officers.filter("is_active_staff")
    if search:
        filtered_officers = filtered_officers.filter(
            f"contains(lower(cso_name), lower({literal(search)}))"
        )

    tier_counts = publish_view(
        filtered_officers.groupBy("standing").agg(
            *aliased_columns(officers="count(*)")
        ),
        "agent_standing_counts",
    )
    if log.isEnabledFor(logging.INFO):
        for tier, officer_count in tier_counts.orderBy("standing").collect():
            log.info("%s: %d", tier or "No score", officer_count)

    scorecard = (
        _with_rank(filtered_officers, leaderboard)
        .join(
            cash_by_period(snapshot, day or min(month_end(month), today)),
            _OFFICER_KEYS,
            "left",
        )
        .join(pending_totals(snapshot), _OFFICER_KEYS, "left")
    )
    columns = [
        *_OFFICER_KEYS,
        "cso_name",
        "unit",
        "is_active_staff",
        *_RESULT_COLUMNS,
        *_STANDARD_COLUMNS,
        *_SCORE_HISTORY_COLUMNS,
        "months_at_target",
    ]
    columns += ["unit_rank", "standing", "is_declining", *_CASH_COLUMNS]
    columns += [
        "weekly_cash_target",
        "pct_of_weekly_target",
        "cash_to_revenue",
        *_FOLLOW_UP_COLUMNS,
    ]
    return publish_view(
        cast_report_types(
            fill_nulls_with_zero(scorecard, [*_CASH_COLUMNS, *_FOLLOW_UP_COLUMNS]),
            columns,
        ),
        "agent_scorecard",
    )
