"""Country-level pay metrics, computed directly from timesheets regardless of unit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.calendar import month_of, wednesdays, week_end, week_start
from trowel.functions.countries import IN_OPERATING_COUNTRY, WEEKLY_BAR
from trowel.functions.expressions import literal, aliased_columns
from trowel.functions.numbers import safe_divide
from trowel.operators.reshape import cast_report_types, derive
from trowel.periods import WEEKS_IN_MONTH, month_end
from trowel.plans.core.labour import IS_PAY_LINE, IS_APPROVAL_ELIGIBLE, LINE_PAY
from trowel.sources.snapshot import Snapshot

# Masons are paid on Wednesdays, so a period's threshold is the weekly threshold times its number of Wednesdays.
WEEK_THRESHOLD = f"{WEEKLY_BAR} * {wednesdays('week_start', week_end('week_start'))}"
FLAT_MONTHLY_THRESHOLD = f"DOUBLE({WEEKS_IN_MONTH} * {WEEKLY_BAR})"


def with_threshold_attainment(df: DataFrame, threshold: str) -> DataFrame:
    """Add ``threshold``, the ratio of ``earnings`` to it, and a flag for whether it is met."""
    return derive(
        df,
        threshold=f"DOUBLE({threshold})",
        pct_of_threshold=safe_divide("earnings", "threshold"),
        is_productive="earnings >= BIGINT(threshold)",
    )


def weekly_pay(timesheets: DataFrame) -> DataFrame:
    """Compare each mason's pay per country and week with the threshold. Supports batch and streaming input."""
    weekly_df = (
        timesheets.filter(
            f"{IS_PAY_LINE} AND {IN_OPERATING_COUNTRY} AND end_date IS NOT NULL"
        )
        .groupBy(
            "country", "mason_id", *aliased_columns(week_start=week_start("end_date"))
        )
        .agg(*aliased_columns(lines="count(*)", earnings=f"sum({LINE_PAY})"))
    )
    return cast_report_types(
        with_threshold_attainment(weekly_df, WEEK_THRESHOLD).drop("pct_of_threshold")
    )


def aggregate_weekly_approvals(timesheets: DataFrame) -> DataFrame:
    """Compute timesheet line counts and the approval rate by country and week of ``end_date``."""
    weekly_df = (
        timesheets.filter(IS_APPROVAL_ELIGIBLE)
        .filter("country IS NOT NULL AND end_date IS NOT NULL")
        .groupBy("country", *aliased_columns(week_start=week_start("end_date")))
        .agg(
            *aliased_columns(lines="count(*)", approved="count_if(status = 'Approved')")
        )
    )
    return derive(weekly_df, approval_rate=safe_divide("approved", "lines"))


def aggregate_monthly_earnings(snapshot: Snapshot) -> DataFrame:
    """Compute paid and productive mason counts and average pay by country and month."""
    pay_days = wednesdays("month", "last_day(month)")
    monthly_df = (
        snapshot.table("timesheets")
        .filter(
            f"{IS_PAY_LINE} AND {IN_OPERATING_COUNTRY} AND end_date <= {literal(month_end(snapshot.today))}"
        )
        .groupBy("country", "mason_id", *aliased_columns(month=month_of("end_date")))
        .agg(*aliased_columns(earnings=f"sum({LINE_PAY})"))
        .groupBy("country", "month")
        .agg(
            *aliased_columns(
                masons_paid="count(*)",
                avg_pay=safe_divide("sum(earnings)", "count(*)"),
                masons_productive=f"count_if(earnings >= {WEEKLY_BAR} * {pay_days})",
            )
        )
    )
    return derive(
        monthly_df,
        wednesdays=pay_days,
        weekly_actual="avg_pay / wednesdays",
        threshold=f"DOUBLE({WEEKLY_BAR} * wednesdays)",
        flat_bar=FLAT_MONTHLY_THRESHOLD,
    )


def worker_earnings_monthly(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report masons paid and average monthly pay by country, with the Wednesday-scaled and flat thresholds."""
    columns = "country month masons_paid avg_pay wednesdays weekly_actual threshold flat_bar masons_productive"
    return cast_report_types(
        aggregate_monthly_earnings(Snapshot(spark, data_dir, today)), columns.split()
    )


def timesheet_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly timesheet approval rate. The latest week is understated until its approvals arrive."""
    return aggregate_weekly_approvals(Snapshot(spark, data_dir).table("timesheets"))
