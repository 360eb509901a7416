"""Year-to-date cost to serve and the cross-country executive dashboard.

Costs only include closed accounting months. Year-to-date cost is total spend divided by total area, with each month's
spend converted at that month's exchange rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import literal, aliased_columns, only_if
from trowel.functions.numbers import safe_divide, round_score
from trowel.operators.ordering import ScoreOrder, number_rows
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.periods import month_start, months_between, year_start
from trowel.plans.finance.budget import compute_budgeted_costs
from trowel.plans.finance.output import (
    COUNTRY_MONTH_KEYS,
    aggregate_country_area,
    build_country_month_spine,
)
from trowel.plans.finance.statements import (
    build_branch_statement,
    build_country_statement,
)
from trowel.plans.workers.pay import FLAT_MONTHLY_THRESHOLD, aggregate_monthly_earnings
from trowel.session import resolve_job_dir
from trowel.sources.delimited import read_delimited, write_delimited
from trowel.sources.editions import VersionedOutput
from trowel.sources.snapshot import Snapshot


def _filter_closed_months_ytd(statement_df: DataFrame, today: date) -> DataFrame:
    return statement_df.filter(
        f"books_closed = 1 AND month >= {literal(year_start(today))}"
    )


def _get_country_budgets(snapshot: Snapshot) -> DataFrame:
    return compute_budgeted_costs(snapshot).filter("layer = 'country'")


def cost_to_serve_ytd(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each country's latest and year-to-date cost to serve against budget, in USD and local currency."""
    snapshot = Snapshot(spark, data_dir, today)
    closed_months_df = _filter_closed_months_ytd(
        build_country_statement(snapshot), today
    )
    monthly_df = closed_months_df.join(
        _get_country_budgets(snapshot), COUNTRY_MONTH_KEYS, "left"
    )
    currency_variants = [
        {"currency": "'local'", "burn": "DOUBLE(burn_country)", "budget": "cts_budget"},
        {"currency": "'USD'", "burn": "burn_country_usd", "budget": "cts_budget_usd"},
    ]
    return (
        explode_variants(
            monthly_df, [*COUNTRY_MONTH_KEYS, "sqme_built"], currency_variants
        )
        .filter("burn IS NOT NULL")
        .groupBy("country", "currency")
        .agg(
            *aliased_columns(
                closed_months="count(*)",
                latest_month="max(month)",
                latest_cts=f"max_by({safe_divide('abs(burn)', 'sqme_built')}, month)",
                latest_budget="max_by(abs(budget), month)",
                gap_to_budget="latest_cts - latest_budget",
                ytd_cts=safe_divide("abs(sum(burn))", "sum(sqme_built)"),
            )
        )
    )


def branch_cost_grid(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Pivot each branch's USD cost to serve by month, with the year-to-date actual and target.

    Branches are ranked within each country by descending year-to-date cost. A month with spend but no builds has a null
    cost to serve, but its spend still counts towards the year-to-date value.
    """
    snapshot = Snapshot(spark, data_dir, today)
    monthly_aggs = {
        f"m{month:%m}": f"max({safe_divide('abs(burn_usd)', 'sqme_built')}) FILTER (WHERE month = {literal(month)})"
        for month in months_between(year_start(today), today)
    }
    ytd_aggs = {
        "ytd_cts": safe_divide("abs(sum(burn_usd))", "sum(sqme_built)"),
        "ytd_target": safe_divide("abs(sum(burn_target_usd))", "sum(sqme_target)"),
    }
    branch_costs_df = (
        _filter_closed_months_ytd(build_branch_statement(snapshot), today)
        .filter("burn_usd IS NOT NULL")
        .groupBy("country", "branch")
        .agg(*aliased_columns(**monthly_aggs, **ytd_aggs, cost=round_score("ytd_cts")))
    )
    ranked_df = number_rows(
        branch_costs_df,
        ["country"],
        ScoreOrder("cost", "branch", descending=True),
        "position",
    )
    return cast_report_types(
        ranked_df, ["country", "branch", "position", *monthly_aggs, *ytd_aggs]
    )


def executive_dashboard(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Report area built, mason earnings and USD cost to serve against budget for each country and month of ``year``.

    Missing values are null, never 0. The result is exported to CSV, and the returned DataFrame reads from that export.
    """
    snapshot = Snapshot(spark, data_dir, today)
    year = year or today.year
    costs_df = build_country_statement(snapshot).select(
        *COUNTRY_MONTH_KEYS, "books_closed", "cts_country_usd"
    )
    monthly_df = (
        build_country_month_spine(
            spark, date(year, 1, 1), min(date(year, 12, 31), today)
        )
        .join(aggregate_country_area(snapshot), COUNTRY_MONTH_KEYS, "left")
        .join(aggregate_monthly_earnings(snapshot), COUNTRY_MONTH_KEYS, "left")
        .join(costs_df, COUNTRY_MONTH_KEYS, "left")
        .join(_get_country_budgets(snapshot), COUNTRY_MONTH_KEYS, "left")
    )
    metric_variants = [
        {
            "metric": "'sqme_built'",
            "actual": "DOUBLE(sqme_built)",
            "budget": "DOUBLE(sqme_target)",
        },
        {
            "metric": "'mason_earnings'",
            "actual": "avg_pay",
            "budget": FLAT_MONTHLY_THRESHOLD,
        },
        {
            "metric": "'cost_to_serve_usd'",
            "actual": only_if("books_closed = 1", "abs(cts_country_usd)"),
            "budget": "cts_budget_usd",
        },
    ]
    dashboard_df = derive(
        explode_variants(monthly_df, COUNTRY_MONTH_KEYS, metric_variants),
        is_current_month=f"month = {literal(month_start(today))}",
    )

    export = VersionedOutput(
        spark, resolve_job_dir(spark, store_dir, "executive_dashboard")
    )
    with export.replacement() as output_dir:
        write_delimited(dashboard_df, output_dir)
    return read_delimited(spark, export.current(), dashboard_df.schema)
