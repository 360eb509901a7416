"""Customer journey history: step events for each contract and the transitions between steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import explode_dates
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import (
    case_when_label,
    case_when,
    literal,
    aliased_columns,
    only_if,
)
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.periods import months_between, year_start
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.payments import first_date_share_paid, with_balances
from trowel.plans.journey.terms import (
    prepare_journey_contracts,
    with_payment_status,
    with_start_dates,
)
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

# Maps each forward journey step, in order, to its date expression.
_STEP_DATE_COLUMNS = {
    "Signed": "signed",
    "Paid": "paid_date",
    "Materials ready": "materials",
    "Started": "started",
    "Delivered": "coalesce(varnish, paint)",
    "Completed": "completed",
    "Lost": only_if(f"stage_name = {literal(config.LOST_STAGE)}", "close_date"),
}
_PERCENTILE_ACCURACY = 1000  # Relative rank error is at most 1 / accuracy.
_GATE_DATE_COLUMNS = {
    config.FLOOR_PAYMENT_THRESHOLD: "d50",
    config.PLASTER_PAYMENT_THRESHOLD: "d75",
    config.FULL_PAYMENT_THRESHOLD: "d100",
}


def _with_paid_date(snapshot: Snapshot) -> DataFrame:
    """Return journey contracts with the date the payment threshold was met, from the best available ``source``."""
    contracts_df = with_payment_status(
        prepare_journey_contracts(placed_contracts(snapshot), snapshot.today)
    )
    date_columns_by_source = {
        "milestone": "stamped",
        "instalments": "reached",
        "last_payment": "last_payment",
    }
    return derive(
        with_balances(snapshot, contracts_df),
        stamped=case_when(
            (f"gate = {threshold}", date_column)
            for threshold, date_column in _GATE_DATE_COLUMNS.items()
        ),
        reached=first_date_share_paid("gate"),
        paid_date=only_if(
            "is_paid", f"coalesce({', '.join(date_columns_by_source.values())})"
        ),
        source=case_when_label(
            {
                source: f"{date_column} IS NOT NULL"
                for source, date_column in date_columns_by_source.items()
            }
        ),
    )


def gate_crossing_date(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return the date each paid contract reached its payment threshold, inferred from instalments if not recorded.

    ``source`` identifies where the date came from. In order of precedence: the recorded milestone, the date cumulative
    instalments reached the threshold, or the last payment date.
    """
    paid_df = _with_paid_date(Snapshot(spark, data_dir, today)).filter("is_paid")
    return cast_report_types(paid_df, ["contract_id", "paid_date", "source"])


def journey_events(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Publish an event log of each contract's forward steps. Steps with no date are dropped rather than imputed."""
    snapshot = Snapshot(spark, data_dir, today)
    step_variants = [
        {"step_no": literal(step_no), "step": literal(step), "event_date": date_expr}
        for step_no, (step, date_expr) in enumerate(_STEP_DATE_COLUMNS.items(), start=1)
    ]
    events_df = explode_variants(
        with_start_dates(snapshot, _with_paid_date(snapshot)),
        ["contract_id", "country"],
        step_variants,
    )
    events_to_date_df = events_df.filter(f"event_date <= {literal(today)}")
    return publish_view(
        cast_report_types(
            events_to_date_df,
            ["contract_id", "step_no", "step", "event_date", "country"],
        ),
        "journey_events",
    )


def journey_position(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count contracts by step transition for each month of the current year, including those whose step is unchanged.

    A contract's position is the furthest step reached as of a given date. All step dates are on the same row, so
    positions are computed per row and only the counts are shuffled.
    """

    def build_position_expr(as_of_column: str) -> str:
        step_conditions = {
            step_no: f"{date_expr} <= {as_of_column}"
            for step_no, date_expr in enumerate(_STEP_DATE_COLUMNS.values(), start=1)
        }
        return case_when_label(dict(reversed(step_conditions.items())), otherwise=0)

    snapshot = Snapshot(spark, data_dir, today)
    month_expr = explode_dates(months_between(year_start(today), today))
    transitions_df = derive(
        with_start_dates(snapshot, _with_paid_date(snapshot)).selectExpr(
            "*", f"{month_expr} AS month"
        ),
        opening="date_sub(month, 1)",
        closing=f"least(last_day(month), {literal(today)})",
        from_step=build_position_expr("opening"),
        to_step=build_position_expr("closing"),
    )
    grouped_transitions = transitions_df.filter("to_step > 0").groupBy(
        "country", "month", "from_step", "to_step"
    )
    return cast_report_types(
        grouped_transitions.agg(*aliased_columns(contracts="count(*)"))
    )


def approx_cycle_times(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return approximate p50, p90 and p99 cycle times in days by country and product.

    Customer wait times are measured from signing to payment and from payment to completion. Counts are exact. Each
    percentile is an observed value with a relative rank error of at most 0.1%.
    """
    jobs_df = placed_contracts(Snapshot(spark, data_dir, today)).filter(
        f"is_master AND is_job AND {IN_OPERATING_COUNTRY}"
    )
    interval_variants = [
        {
            "leg": "'sign_to_collect'",
            "days": "datediff(collected, signed)",
            "ended": "collected",
        },
        {
            "leg": "'collect_to_build'",
            "days": "datediff(completed, collected)",
            "ended": "completed",
        },
    ]
    percentiles_df = (
        explode_variants(jobs_df, ["country", "product"], interval_variants)
        .filter(f"days >= 0 AND ended <= {literal(today)}")
        .groupBy("country", "product", "leg")
        .agg(
            *aliased_columns(
                jobs="count(*)",
                cuts=f"percentile_approx(days, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})",
            )
        )
    )
    return cast_report_types(
        percentiles_df.selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
        )
    )
