"""Cash metrics per sales officer: cash received, completed revenue, commission earned and outstanding balances."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import (
    value_at_max_weight,
    latest_value,
    sum_where_or_zero,
)
from trowel.functions.calendar import month_of
from trowel.functions.countries import ESTABLISHMENT, IN_OPERATING_COUNTRY
from trowel.functions.expressions import literal, aliased_columns, only_if, within
from trowel.functions.numbers import safe_divide
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    explode_variants,
    union_by_name,
)
from trowel.periods import Week, month_start
from trowel.plans.core.budgets import budget_entries
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.payments import received_cash
from trowel.plans.core.people import get_person_names
from trowel.plans.journey.stages import staged_contracts, with_contacts
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view


def money_events(snapshot: Snapshot) -> DataFrame:
    """Return the payment, completion and commission events for each seller's contracts, dated by ``day``.

    No payout date is recorded, so a commission is booked on the day the customer reached its milestone.
    """
    dimension_columns = ["contract_id", "country", "cso_id", "branch", "territory"]
    event_variants = [
        {"day": only_if("NOT is_contractor", "completed"), "revenue": "value"},
        {"day": only_if("commission_50 > 0", "d50"), "commission": "commission_50"},
        {"day": only_if("commission_100 > 0", "d100"), "commission": "commission_100"},
    ]
    events = union_by_name(
        received_cash(snapshot).selectExpr(
            *dimension_columns, "paid_on AS day", "amount AS cash", "largest"
        ),
        explode_variants(
            placed_contracts(snapshot).filter("is_master"),
            dimension_columns,
            event_variants,
        ),
    )
    in_window = within("day", config.AGENT_CASH_SINCE, snapshot.today)
    return events.filter(
        f"cso_id IS NOT NULL AND {IN_OPERATING_COUNTRY} AND {in_window}"
    )


def daily_seller_cash(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Aggregate cash, revenue and commission by seller and day.

    Each day is attributed to the branch and territory of its largest payment. That branch's budget sets the target.
    """
    daily_totals = events.groupBy("country", "cso_id", "day").agg(
        *aliased_columns(
            month=month_of("day"),
            unit=value_at_max_weight("branch", "coalesce(largest, 0)"),
            territory=value_at_max_weight("territory", "coalesce(largest, 0)"),
            cash_received="coalesce(sum(cash), 0)",
            revenue_completed="coalesce(sum(revenue), 0)",
            commission="coalesce(sum(commission), 0)",
        )
    )
    targets = (
        budget_entries(snapshot)
        .filter("metric = 'revenue'")
        .groupBy("country", "month", *aliased_columns(unit="branch"))
        .agg(
            *aliased_columns(
                weekly_cash_target=f"{safe_divide('sum(figure)', ESTABLISHMENT)} / {config.WEEKS_PER_MONTH}"
            )
        )
    )
    return join_aggregate(daily_totals, targets, ["country", "unit", "month"])


def daily_cash_report(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Join the seller's name to ``daily_seller_cash`` and cast the result to the report schema."""
    columns = "country cso_id day cso_name unit territory cash_received revenue_completed commission weekly_cash_target"
    daily_cash = daily_seller_cash(snapshot, events).join(
        get_person_names(snapshot, "cso"), "cso_id", "left"
    )
    return cast_report_types(daily_cash, columns.split())


def with_target_basis(daily_cash: DataFrame) -> DataFrame:
    """Add the month and planned headcount used to calculate the weekly target to ``daily_cash_report`` rows."""
    return derive(
        daily_cash, month=month_of("day"), csos_per_unit=f"BIGINT({ESTABLISHMENT})"
    )


def agent_cash_daily(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each sales officer's daily cash, completed contract value, milestone commission and weekly cash target.

    Sellers are tracked daily, so all three measures use the event date and can be summed over any longer period.
    The weekly target is the branch's monthly revenue budget divided by its planned headcount and by 4.33 weeks.
    The published view also includes that month and headcount.
    """
    snapshot = Snapshot(spark, data_dir, today)
    daily_cash = daily_cash_report(snapshot, money_events(snapshot))
    publish_view(with_target_basis(daily_cash), "agent_cash_daily")
    return daily_cash


def cash_by_period(snapshot: Snapshot, day: date) -> DataFrame:
    """Return each seller's daily, week-to-date and month-to-date cash metrics as of ``day``."""
    on_day = f"day = {literal(day)}"
    in_week = f"day >= {literal(Week.of(day).start)}"
    period_totals = (
        daily_seller_cash(
            snapshot,
            money_events(snapshot).filter(within("day", month_start(day), day)),
        )
        .groupBy("country", "cso_id")
        .agg(
            *aliased_columns(
                cash_day=sum_where_or_zero("cash_received", on_day),
                commission_day=sum_where_or_zero("commission", on_day),
                cash_week=sum_where_or_zero("cash_received", in_week),
                cash_month="sum(cash_received)",
                commission_month="sum(commission)",
                revenue_month="sum(revenue_completed)",
                weekly_cash_target=latest_value("weekly_cash_target", "day"),
            )
        )
    )
    ratios = {
        "pct_of_weekly_target": safe_divide("cash_week", "weekly_cash_target"),
        "cash_to_revenue": safe_divide("cash_month", "revenue_month"),
    }
    return derive(period_totals, **ratios)


def agent_cash_periods(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each sales officer's cash and commission for ``today``, with week-to-date and month-to-date totals.

    Week-to-date cash is compared with the latest weekly target. The cash-to-revenue ratio shows whether payments keep
    pace with completed builds.
    """
    return cast_report_types(cash_by_period(Snapshot(spark, data_dir, today), today))


def _pending_contracts(snapshot: Snapshot) -> DataFrame:
    """Return open contracts that are pending collection.

    Milestone dates often go unrecorded, so a null date is not enough: the contract must also be below its payment
    threshold and have no build activity.
    """
    return staged_contracts(snapshot).filter(
        "is_open AND collected IS NULL AND stage_code IN ('A', 'B')"
    )


def collection_followups(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """List the contracts in ``pending_collections``, with contact details and the amount needed to start the build."""
    snapshot = Snapshot(spark, data_dir, today)
    followups = derive(
        with_contacts(snapshot, _pending_contracts(snapshot)),
        days_since_payment="days_in_stage",
        owed="outstanding_amount",
        short_of_gate="greatest(gate * value - cash_paid, 0)",
    )
    columns = """contract_id country unit cso_id cso_name customer_name customer_phone signed days_since_payment owed
        short_of_gate"""
    return cast_report_types(followups, columns.split())


def pending_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate contracts pending collection by country and seller."""
    return (
        _pending_contracts(snapshot)
        .groupBy("country", "cso_id")
        .agg(
            *aliased_columns(
                pending="count(*)",
                owed="sum(outstanding_amount)",
                zero_paid="count_if(is_zero_paid)",
                over_a_year=f"count_if(signed < {literal(snapshot.today - timedelta(days=365))})",
                oldest_signed="min(signed)",
            )
        )
    )


def pending_collections(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each sales officer's pending contract counts and outstanding balance.

    A missing milestone date alone does not make a contract pending.
    """
    return cast_report_types(pending_totals(Snapshot(spark, data_dir, today)))
