"""Instalments joined to their contracts through payment plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import literal, aliased_columns
from trowel.functions.numbers import decimal_or_zero
from trowel.operators.reshape import cast_report_types, derive
from trowel.operators.series import series_window_sql
from trowel.plans.core.contracts import placed_contracts
from trowel.sources.schemas import IS_LIVE
from trowel.sources.snapshot import Snapshot, shared_plan


def filter_valid_instalments(instalments: DataFrame, today: date) -> DataFrame:
    """Return the instalments paid on or before ``today``, excluding deleted and refunded ones."""
    valid_instalments = instalments.filter(
        f"{IS_LIVE} AND NOT status_c <=> 'Refunded' AND date_paid_c <= {literal(today)}"
    )
    return valid_instalments.select(
        *aliased_columns(
            instalment_id="id",
            plan_id="payment_c",
            paid_on="date_paid_c",
            amount=decimal_or_zero("installment_amount_c"),
        )
    )


def aggregate_daily_plan_payments(instalments: DataFrame, today: date) -> DataFrame:
    """Aggregate valid instalments by plan and day into a count, total ``amount`` and ``largest`` amount.

    Unmatched payments are booked to a suspense plan. Aggregating before any join keeps that key from causing skew.
    """
    aggregates = aliased_columns(
        instalments="count(*)", amount="sum(amount)", largest="max(amount)"
    )
    return (
        filter_valid_instalments(instalments, today)
        .groupBy("plan_id", "paid_on")
        .agg(*aggregates)
    )


def get_live_plans(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.table("payment_plans")
        .filter(IS_LIVE)
        .selectExpr("id AS plan_id", "opportunity_c AS contract_id")
    )


@shared_plan
def contract_payments(snapshot: Snapshot) -> DataFrame:
    """Return daily payment totals for live plans, with their ``contract_id``. A contract can have several plans."""
    return aggregate_daily_plan_payments(
        snapshot.table("instalments"), snapshot.today
    ).join(get_live_plans(snapshot), "plan_id")


def get_cash_contracts(snapshot: Snapshot) -> DataFrame:
    """Return contracts whose payments count as cash, including old and lost ones as the money was still received."""
    return placed_contracts(snapshot).filter(
        f"is_live AND {IN_OPERATING_COUNTRY} AND NOT is_house"
    )


@shared_plan
def received_cash(snapshot: Snapshot) -> DataFrame:
    """Return the ``contract_payments`` that count as cash, joined to their contracts."""
    return contract_payments(snapshot).join(get_cash_contracts(snapshot), "contract_id")


def with_balances(snapshot: Snapshot, contracts: DataFrame) -> DataFrame:
    """Add a ``balances`` array with the cumulative amount paid at the end of each payment date.

    Instalments are summed per day first, so the array size is bounded by the number of days, not of instalments.
    """
    daily_payments = (
        contract_payments(snapshot)
        .groupBy("contract_id", "paid_on")
        .agg(*aliased_columns(paid="sum(amount)"))
    )
    balances = (
        derive(
            daily_payments,
            balance=f"sum(paid) {series_window_sql(['contract_id'], 'paid_on')}",
        )
        .groupBy("contract_id")
        .agg(*aliased_columns(balances="collect_list(struct(paid_on, balance))"))
    )
    return contracts.join(balances, "contract_id", "left")


def first_date_share_paid(share: str) -> str:
    """Return SQL for the first date in ``balances`` whose closing balance reached ``share`` of the contract value.

    The contract value must be positive. Later decreases in the balance are ignored.
    """
    qualifying_balances = (
        f"filter(balances, entry -> value > 0 AND entry.balance >= {share} * value)"
    )
    return f"array_min({qualifying_balances}.paid_on)"


def cash_lines(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Attribute each received instalment to a seller and place by joining through its plan and contract.

    All cash metrics are based on these rows. Refunds and whole-house contracts are excluded; lost and old contracts
    are included because the money was still received. Payments entered twice are not deduplicated.
    """
    snapshot = Snapshot(spark, data_dir, today)
    # Join plans to contracts first, so the larger instalments table goes through one join instead of two.
    plan_contracts = get_live_plans(snapshot).join(
        get_cash_contracts(snapshot), "contract_id"
    )
    lines = filter_valid_instalments(snapshot.table("instalments"), today).join(
        plan_contracts, "plan_id"
    )
    columns = "instalment_id contract_id cso_id country branch unit paid_on amount is_contractor"
    return cast_report_types(lines, columns.split())
