"""Journey contracts with validated lifecycle dates and payment status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.countries import IN_TERRITORY_COUNTRY
from trowel.functions.expressions import (
    case_when_label,
    literal,
    aliased_columns,
    is_in,
    only_if,
)
from trowel.functions.numbers import safe_divide, ratio_at_least
from trowel.functions.text import contains_any
from trowel.operators.reshape import cast_report_types, derive, union_by_name
from trowel.plans.core.contracts import all_contracts, placed_contracts
from trowel.plans.core.labour import IS_NOT_DELETED
from trowel.sources.snapshot import Snapshot

_NON_FUTURE_DATE_COLUMNS = (
    "completed",
    "materials",
    "compaction",
    "screed",
    "varnish",
    "paint",
    "final_eval",
)
_POST_SIGNING_DATE_COLUMNS = (
    "deposit",
    "last_payment",
    "d50",
    "d75",
    "d100",
    "insecticide",
    "termite",
    "construction",
)


def _is_on_or_after_signing(date_expr: str) -> str:
    return f"(signed IS NULL OR {date_expr} >= signed)"


def prepare_journey_contracts(contracts_df: DataFrame, today: date) -> DataFrame:
    """Return live contracts signed (or, if unsigned, created) since ``RECORDS_SINCE``, with invalid dates set to null.

    ``track`` determines which build steps apply. ``recorded_completion`` preserves the raw completion date.
    """
    date_exprs = {
        column: only_if(f"{column} <= {literal(today)}", column)
        for column in _NON_FUTURE_DATE_COLUMNS
    }
    date_exprs |= {
        column: only_if(
            f"{column} <= {literal(today)} AND {_is_on_or_after_signing(column)}",
            column,
        )
        for column in _POST_SIGNING_DATE_COLUMNS
    }
    track_conditions = {
        "repair": "product = 'Repair'",
        "wall": is_in("product", config.WALL_PRODUCTS),
    }
    return derive(
        contracts_df.filter(
            f"is_live AND coalesce(signed, created) >= {literal(config.RECORDS_SINCE)}"
        ),
        recorded_completion="completed",
        track=case_when_label(track_conditions, otherwise="floor"),
        **date_exprs,
    )


def with_payment_status(contracts_df: DataFrame) -> DataFrame:
    """Add the balance, payment threshold (``gate``) and whether enough has been paid to start building.

    Expects journey contracts with location columns. A zero price marks a contract as free only if it names a product;
    otherwise the record is just incomplete.
    """
    requires_full_payment = (
        f"{IN_TERRITORY_COUNTRY} OR startswith(lower(product_text), 'paint')"
    )
    is_free_product = f"{contains_any('product_text', config.FREE_KEYWORDS)} OR product_text != '' AND value <= 0"
    return derive(
        contracts_df,
        product_family="lower(product)",
        is_demo=f"{is_in('contract_type', config.DEMO_TYPES)} <=> TRUE",
        is_free=f"(signed IS NOT NULL AND ({is_free_product})) <=> TRUE",
        is_zero_paid="cash_paid = 0",
        pct_paid=f"IF(is_zero_paid OR value = 0, 0D, {safe_divide('cash_paid', 'value')})",
        outstanding_amount="greatest(value - cash_paid, 0)",
        gate=f"IF(track = 'wall', IF({requires_full_payment}, {config.FULL_PAYMENT_THRESHOLD}, {config.PLASTER_PAYMENT_THRESHOLD}), {config.FLOOR_PAYMENT_THRESHOLD})",
        is_paid=f"is_demo OR is_free OR {ratio_at_least('cash_paid', 'value', 'gate')}",
    )


def build_work_activity(
    timesheets_df: DataFrame, inspections_df: DataFrame, today: date
) -> DataFrame:
    """Union timesheet (``worked``) and plaster check (``evaluated``) dates up to ``today``, with ``contract_id``."""
    valid_timesheets_df = timesheets_df.filter(
        f"{IS_NOT_DELETED} AND start_date <= {literal(today)}"
    )
    visits_df = inspections_df.filter(
        "NOT is_deleted <=> TRUE AND NOT _fivetran_deleted <=> TRUE"
    )
    evaluations_df = visits_df.filter(
        f"{is_in('record_type', config.PLASTER_FORMS)} AND date_c <= {literal(today)}"
    )
    return union_by_name(
        valid_timesheets_df.selectExpr(
            "opportunity_id AS contract_id", "start_date AS worked"
        ),
        evaluations_df.selectExpr(
            "opportunity_name_c AS contract_id", "date_c AS evaluated"
        ),
    )


def with_start_dates(snapshot: Snapshot, contracts_df: DataFrame) -> DataFrame:
    """Add ``started``, the earliest work activity date, often from a timesheet or visit rather than a contract field.

    Activity before signing is ignored, but the signing date is only available after the join. Timesheets and visits
    are therefore pre-aggregated to distinct dates per contract, bounding each array by the number of days, not rows.
    """
    activity_dates_df = (
        build_work_activity(
            snapshot.table("timesheets"), snapshot.table("inspections"), snapshot.today
        )
        .groupBy("contract_id")
        .agg(
            *aliased_columns(
                days_worked="collect_set(worked)",
                days_evaluated="collect_set(evaluated)",
            )
        )
    )
    plaster_start = only_if("track = 'wall'", "first_plaster_eval")
    return derive(
        contracts_df.join(activity_dates_df, "contract_id", "left"),
        first_timesheet=f"array_min(filter(days_worked, day -> {_is_on_or_after_signing('day')}))",
        first_plaster_eval=f"array_min(filter(days_evaluated, day -> {_is_on_or_after_signing('day')}))",
        started=f"least(construction, insecticide, termite, first_timesheet, {plaster_start})",
    )


def journey_dates(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each journey contract's validated lifecycle dates and actual build start date.

    Future dates, and payment or work start dates before signing, are set to null. Such dates are usually left over
    from an earlier contract.
    """
    snapshot = Snapshot(spark, data_dir, today)
    contracts_df = with_start_dates(
        snapshot, prepare_journey_contracts(all_contracts(snapshot), today)
    )
    start_cols = ["first_timesheet", "first_plaster_eval", "started"]
    validated_cols = [*_NON_FUTURE_DATE_COLUMNS, *_POST_SIGNING_DATE_COLUMNS]
    return cast_report_types(
        contracts_df, ["contract_id", "signed", "created", *validated_cols, *start_cols]
    )


def journey_payment(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each journey contract's build track, balance, and whether it meets the payment threshold for building.

    Floors require 50% of the price. Walls require 100%, except plaster outside Rwanda, which requires 75%. Demo and
    free contracts require no payment.
    """
    contracts_df = prepare_journey_contracts(
        placed_contracts(Snapshot(spark, data_dir, today)), today
    )
    columns = "contract_id product_family track is_demo is_free pct_paid outstanding_amount is_zero_paid gate is_paid"
    return cast_report_types(with_payment_status(contracts_df), columns.split())
