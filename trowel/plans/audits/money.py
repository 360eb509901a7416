"""Reconciliations of revenue and of the payment milestone dates used for commission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import pivot_sums, sum_where_or_zero
from trowel.functions.calendar import month_of
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import (
    case_when_label,
    literal,
    aliased_columns,
    only_if,
    named_struct,
    within,
)
from trowel.functions.numbers import to_decimal
from trowel.operators.joins import fill_gaps
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    explode_variants,
    union_by_name,
)
from trowel.periods import month_end, year_start
from trowel.plans.core.contracts import (
    VERSION_ORDER,
    normalize_contracts,
    placed_contracts,
)
from trowel.plans.core.hierarchy import UNIT_KEYS, known_units
from trowel.plans.core.payments import first_date_share_paid, with_balances
from trowel.plans.core.places import location_places
from trowel.plans.finance.output import (
    COUNTRY_MONTH_KEYS,
    IS_REVENUE_ELIGIBLE,
    get_revenue_contracts,
    build_country_month_spine,
)
from trowel.sources.snapshot import Snapshot


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Reconcile live revenue with scorecard revenue for each month this year, alongside booked income.

    Each contract's value is attributed to the first matching exclusion reason, or to scorecard revenue if none applies.
    """
    snapshot = Snapshot(spark, data_dir, today)
    start_date = year_start(today)
    end_date = month_end(today)
    exclusions = {
        "future_value": f"completed > {literal(today)}",
        "house_value": "is_house",
        "not_master_value": "NOT is_master <=> TRUE",
    }
    unit_months = (
        get_revenue_contracts(snapshot)
        .filter(within("completed", start_date, end_date))
        .groupBy(
            *UNIT_KEYS,
            *aliased_columns(
                month=month_of("completed"), exclusion=case_when_label(exclusions)
            ),
        )
        .agg(*aliased_columns(value="sum(value)"))
        .join(
            known_units(snapshot).selectExpr(*UNIT_KEYS, "TRUE AS is_known"),
            UNIT_KEYS,
            "left",
        )
    )
    category_expr = (
        "coalesce(exclusion, IF(is_known, 'scorecard_revenue', 'unplaced_value'))"
    )
    pivot_columns = {
        column: column
        for column in (*exclusions, "unplaced_value", "scorecard_revenue")
    }
    revenue_aggs = aliased_columns(
        completed_value="sum(value)",
        **pivot_sums(category_expr, "value", pivot_columns),
    )
    revenue = unit_months.groupBy(*COUNTRY_MONTH_KEYS).agg(*revenue_aggs)
    booked_income = (
        snapshot.table("ledger_lines")
        .filter(
            f"pl_group = {literal(config.LEDGER_GROUPS['revenue'])} AND {within('month_start', start_date, end_date)}"
        )
        .groupBy("country", *aliased_columns(month=month_of("month_start")))
        .agg(*aliased_columns(booked_income=f"sum({to_decimal('amount_local')})"))
    )
    return cast_report_types(
        fill_gaps(
            build_country_month_spine(spark, start_date, end_date),
            COUNTRY_MONTH_KEYS,
            revenue,
            booked_income,
        )
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue before and after applying the change feed, and count the affected contracts.

    A contract that moves to another month or country counts as ``departed`` in the old row and ``entered`` in the new
    one. A contract whose value changes within the same month and country counts as ``repriced``.
    """
    snapshot = Snapshot(spark, data_dir)
    crm_rows = union_by_name(
        snapshot.table("contracts"), snapshot.table("contract_changes")
    )
    versions = normalize_contracts(crm_rows, *VERSION_ORDER)
    booking = only_if(
        IS_REVENUE_ELIGIBLE,
        named_struct(
            cell=named_struct(country="country", month=month_of("completed")),
            value="value",
        ),
    )
    contracts = (
        derive(
            versions.join(location_places(snapshot), "location_id", "left"),
            booking=booking,
        )
        .groupBy("contract_id")
        .agg(
            *aliased_columns(
                before="max(booking) FILTER (WHERE change_id IS NULL)",
                after=f"max_by(booking, struct({', '.join(VERSION_ORDER)}))",
                stayed="before.cell <=> after.cell",
                is_repriced="stayed AND before.value != after.value",
            )
        )
    )
    booking_variants = [
        {"is_after": "FALSE", "booking": "before"},
        {"is_after": "TRUE", "booking": "after"},
    ]
    restatements = (
        explode_variants(contracts, ["stayed", "is_repriced"], booking_variants)
        .filter("booking IS NOT NULL")
        .groupBy(
            *aliased_columns(country="booking.cell.country", month="booking.cell.month")
        )
        .agg(
            *aliased_columns(
                value_before=sum_where_or_zero("booking.value", "NOT is_after"),
                value_after=sum_where_or_zero("booking.value", "is_after"),
                entered="count_if(is_after AND NOT stayed)",
                departed="count_if(NOT is_after AND NOT stayed)",
                repriced="count_if(is_after AND is_repriced)",
            )
        )
    )
    return cast_report_types(restatements)


def milestone_audit(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Compare the recorded 50% and 100% milestone dates with the dates cumulative payments reached those thresholds.

    Collections and commission both use the recorded dates, so the findings indicate how reliable those metrics are.
    """
    snapshot = Snapshot(spark, data_dir, today)
    contracts = placed_contracts(snapshot).filter(
        f"is_master AND value > 0 AND {IN_OPERATING_COUNTRY}"
    )
    milestones = [
        {"milestone": "50L", "stamp": "d50", "reached": first_date_share_paid("0.5")},
        {"milestone": "100L", "stamp": "d100", "reached": first_date_share_paid("1")},
    ]
    findings = {
        "not due": "stamp IS NULL AND reached IS NULL",
        "never stamped": "stamp IS NULL",
        "impossible date": f"stamp < signed OR stamp > {literal(today)}",
        "not backed by cash": "reached IS NULL",
        "agrees": "stamp = reached",
    }
    return (
        explode_variants(
            with_balances(snapshot, contracts), ["country", "signed"], milestones
        )
        .groupBy(
            "country",
            "milestone",
            *aliased_columns(finding=case_when_label(findings, otherwise="other day")),
        )
        .agg(*aliased_columns(contracts="count(*)"))
    )
