"""Revenue and area metrics for completed builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import pivot_sums, sum_columns, sum_where_or_zero
from trowel.functions.calendar import calendar_grains, month_of
from trowel.functions.countries import IN_OPERATING_COUNTRY, IN_TERRITORY_COUNTRY
from trowel.functions.expressions import (
    typed_literal,
    literal,
    aliased_columns,
    only_if,
)
from trowel.functions.numbers import safe_divide
from trowel.functions.products import IS_RETAIL, IS_SCORED
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    explode_variants,
    fill_nulls_with_zero,
)
from trowel.periods import months_between
from trowel.plans.core.budgets import budget_entries
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.people import get_person_names
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

COUNTRY_MONTH_KEYS = ["country", "month"]

# Revenue is the contract value of a completed build. Contractor builds are excluded as they are not in-house work.
IS_REVENUE_ELIGIBLE = f"is_open AND completed IS NOT NULL AND NOT is_contractor AND {IN_OPERATING_COUNTRY}"

_REVENUE_GRAIN = {
    "country": "country",
    "branch": "branch",
    "territory": only_if(IN_TERRITORY_COUNTRY, "territory"),
    "cso_id": "cso_id",
    "mason_id": "mason_id",
    "product": "product",
    "completed_date": "completed",
}


def build_country_month_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per operating country and month in the date range, including months with no data."""
    months = months_between(start_date, end_date)
    spine_rows = [
        {"country": country, "month": month}
        for country in config.COUNTRY_NAMES
        for month in months
    ]
    return spark.sql(
        f"SELECT inline({typed_literal(spine_rows, 'array<struct<country string, month date>>')})"
    )


def get_revenue_contracts(snapshot: Snapshot) -> DataFrame:
    """Return the contracts that count towards live revenue, including those with a future completion date."""
    return placed_contracts(snapshot).filter(IS_REVENUE_ELIGIBLE)


def revenue_events(snapshot: Snapshot) -> DataFrame:
    """Select the columns of ``get_revenue_contracts`` that are needed to compute daily revenue."""
    return get_revenue_contracts(snapshot).select(
        "contract_id", "is_job", "value", *aliased_columns(**_REVENUE_GRAIN)
    )


def daily_revenue(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Aggregate ``revenue_events`` by day, location, seller, mason and product. Names are joined after aggregation."""
    revenue_aggs = {
        "contracts": "count(*)",
        "jobs": "count_if(is_job)",
        "completed_value": "sum(value)",
    }
    daily_df = (
        events.groupBy(*_REVENUE_GRAIN)
        .agg(*aliased_columns(**revenue_aggs))
        .join(get_person_names(snapshot, "cso"), "cso_id", "left")
        .join(get_person_names(snapshot, "mason"), "mason_id", "left")
    )
    return cast_report_types(
        daily_df, [*_REVENUE_GRAIN, "cso_name", "mason_name", *revenue_aggs]
    )


def aggregate_branch_area(snapshot: Snapshot) -> DataFrame:
    """Sum the scored area built up to the snapshot date by country, branch and month."""
    return (
        get_revenue_contracts(snapshot)
        .filter(f"{IS_SCORED} AND completed <= {literal(snapshot.today)}")
        .groupBy("country", "branch", *aliased_columns(month=month_of("completed")))
        .agg(*aliased_columns(sqme_built="sum(sqme)"))
    )


def aggregate_area_budgets(snapshot: Snapshot) -> DataFrame:
    """Sum branch area budgets into a monthly target per country."""
    entries_df = budget_entries(snapshot).filter(
        "metric = 'sqme' AND branch IS NOT NULL"
    )
    return entries_df.groupBy(*COUNTRY_MONTH_KEYS).agg(
        *aliased_columns(sqme_target="sum(figure)")
    )


def aggregate_country_area(snapshot: Snapshot) -> DataFrame:
    """Aggregate area built by country and month, pivoted by product and joined to the area budget."""
    today_literal = literal(snapshot.today)
    area_aggs = {
        **pivot_sums(
            "product",
            "sqme",
            {f"{product.lower()}_sqme": product for product in config.RETAIL_PRODUCTS},
        ),
        "other_sqme": sum_where_or_zero("sqme", f"NOT {IS_RETAIL}"),
        "sqme_built": "sum(scored_sqme)",
        "sqme_built_all": "sum(sqme)",
    }
    built_area_df = (
        get_revenue_contracts(snapshot)
        .filter(f"completed <= {today_literal}")
        .groupBy("country", *aliased_columns(month=month_of("completed")))
        .agg(*aliased_columns(**area_aggs))
    )
    budgets_df = aggregate_area_budgets(snapshot).filter(
        f"{IN_OPERATING_COUNTRY} AND month <= {today_literal}"
    )
    monthly_df = built_area_df.join(budgets_df, COUNTRY_MONTH_KEYS, "full")
    return derive(
        fill_nulls_with_zero(monthly_df, area_aggs),
        pct_of_target=safe_divide("sqme_built", "sqme_target"),
    )


def completed_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish live revenue: the contract value of completed builds by day, location, seller, mason and product.

    Live revenue is available as soon as a build is completed, weeks before the month-end close. It includes all phases
    and products but excludes contractor builds.
    """
    snapshot = Snapshot(spark, data_dir)
    return publish_view(
        daily_revenue(snapshot, revenue_events(snapshot)), "completed_value_daily"
    )


def built_area(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return scored area built per branch by month, quarter and year. Filter to one grain to avoid double counting.

    This is the denominator of every cost-to-serve metric. Contractor builds and future-dated completions are excluded.
    """
    periods_df = explode_variants(
        aggregate_branch_area(Snapshot(spark, data_dir, today)),
        ["*"],
        calendar_grains("month"),
    )
    return cast_report_types(
        periods_df.groupBy("country", "branch", "grain", "period_start").agg(
            *aliased_columns(**sum_columns(["sqme_built"]))
        )
    )


def company_kpi_monthly(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return monthly area built per country, split by product, against the area budget.

    Only floors and plaster count towards the budget. Unlike the scorecard, this includes builds in units that have no
    targets.
    """
    columns = "floor_sqme plaster_sqme paint_sqme other_sqme sqme_built sqme_built_all sqme_target pct_of_target"
    return cast_report_types(
        aggregate_country_area(Snapshot(spark, data_dir, today)),
        [*COUNTRY_MONTH_KEYS, *columns.split()],
    )
