"""Country budgets and budgeted cost to serve."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where_or_zero
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import literal, aliased_columns, is_in
from trowel.functions.numbers import to_decimal, safe_divide
from trowel.operators.reshape import cast_report_types, derive
from trowel.plans.core.budgets import budget_entries, exchange_rates
from trowel.plans.finance.output import COUNTRY_MONTH_KEYS
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import materialize, publish_view

log = logging.getLogger(__name__)


def _get_budget_entries_by_layer(snapshot: Snapshot) -> DataFrame:
    """Return finance budget entries labelled by layer (country or branch). Branch budgets exclude country overheads."""
    metric_filter = (
        f"IF(branch IS NULL, {is_in('metric', config.COUNTRY_BUDGET_METRICS)}, "
        f"{is_in('metric', config.BRANCH_BUDGET_METRICS)})"
    )
    return derive(
        budget_entries(snapshot).filter(metric_filter),
        layer="IF(branch IS NULL, 'country', 'branch')",
    )


def _aggregate_budget_costs(snapshot: Snapshot, entries_df: DataFrame) -> DataFrame:
    burn_expr = sum_where_or_zero(
        "IF(metric = 'revenue', figure, -figure)", "metric != 'sqme'"
    )
    monthly_df = entries_df.groupBy("country", "layer", "month").agg(
        *aliased_columns(
            burn_budget=burn_expr,
            sqme_budget=sum_where_or_zero("figure", "metric = 'sqme'"),
        )
    )
    costs_df = derive(
        monthly_df.join(exchange_rates(snapshot), COUNTRY_MONTH_KEYS, "left"),
        cts_budget=safe_divide("burn_budget", "sqme_budget"),
        cts_budget_usd=safe_divide("abs(cts_budget)", "rate_per_usd"),
    )
    return cast_report_types(
        costs_df, [*monthly_df.columns, "cts_budget", "cts_budget_usd"]
    )


def compute_budgeted_costs(snapshot: Snapshot) -> DataFrame:
    """Compute budgeted burn per unit of area by country, layer and month.

    This is a ratio of sums, not an average of branch ratios.
    """
    return _aggregate_budget_costs(snapshot, _get_budget_entries_by_layer(snapshot))


def budget_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budgeted cost per unit of area for the country and branch layers, in local currency and USD."""
    return compute_budgeted_costs(Snapshot(spark, data_dir))


def country_budget(
    spark: SparkSession,
    data_dir: str,
    year: int = config.PLAN_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Materialize the country budget sheets for ``year`` with one row per country, month and metric.

    As a sanity check, the USD cost to serve is computed from the stored rows, logged, and published as
    ``country_budget_check``. A misaligned column or an incorrect unit is easy to spot in that metric.
    """
    snapshot = Snapshot(spark, data_dir)
    targets_df = (
        _get_budget_entries_by_layer(snapshot)
        .filter(f"layer = 'country' AND budget_year = {literal(year)}")
        .groupBy(*COUNTRY_MONTH_KEYS, "metric")
        .agg(*aliased_columns(target_value="sum(figure)"))
    )
    stored_df = materialize(cast_report_types(targets_df), "country_budget", store_dir)

    stored_entries_df = derive(
        stored_df, layer="'country'", figure=to_decimal("target_value")
    )
    check_df = publish_view(
        _aggregate_budget_costs(snapshot, stored_entries_df), "country_budget_check"
    )
    # Safe to collect: at most twelve rows per configured country.
    for row in sorted(check_df.filter(IN_OPERATING_COUNTRY).collect()):
        log.info(
            "Budget cost to serve, %s %s: %s USD",
            row.country,
            f"{row.month:%Y-%m}",
            row.cts_budget_usd,
        )
    return stored_df
