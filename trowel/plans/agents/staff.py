"""Sales officer staffing: tenure, headcount by location, inactivity and the supervisor hierarchy."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import explode_dates, month_of
from trowel.functions.countries import IN_TERRITORY_COUNTRY
from trowel.functions.expressions import literal, aliased_columns, is_in, within
from trowel.functions.numbers import safe_divide
from trowel.functions.products import IS_RETAIL
from trowel.functions.text import trim_to_null
from trowel.operators.graphs import roll_up_chains
from trowel.operators.joins import fill_gaps
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.periods import months_between, year_start
from trowel.plans.core.contracts import all_contracts, placed_contracts
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

STAFF_COLUMNS = [
    "cso_name",
    "tenure_ratio",
    "is_part_month",
    "is_new_cso",
    "is_active_staff",
    "is_unverified_staff",
]


def sellers(snapshot: Snapshot) -> DataFrame:
    """Select staff attributes from the people table, keyed by ``cso_id`` for joining to contracts."""
    return snapshot.table("people").select(
        *aliased_columns(
            cso_id="id",
            cso_name="name",
            cso_phone="coalesce(phone, mobile_phone)",
            hire_date="hire_date_c",
            employee_status="employee_status_c",
            position=trim_to_null("staff_position_c"),
            assigned_district=trim_to_null("work_location_c"),
            supervisor_id="employee_s_supervisor_c",
        )
    )


def explode_active_months(
    contracts: DataFrame, date_columns: Iterable[str], today: date
) -> DataFrame:
    """Explode each contract into one row per distinct ``month`` in its ``date_columns``, up to the current month."""
    months_expr = f"array_distinct(array({', '.join(map(month_of, date_columns))}))"
    return contracts.selectExpr("*", f"explode({months_expr}) AS month").filter(
        f"month <= {literal(today)}"
    )


def with_tenure(snapshot: Snapshot, seller_months: DataFrame) -> DataFrame:
    """Add staff attributes and the fraction of the month available to rows with a ``cso_id`` and ``month``."""
    first_day = f"IF({month_of('hire_date')} = month, hire_date, month)"
    return derive(
        seller_months.join(sellers(snapshot), "cso_id", "left"),
        month_days="day(last_day(month))",
        days_available=f"greatest(datediff(least(last_day(month), {literal(snapshot.today)}), {first_day}) + 1, 1)",
        tenure_ratio=safe_divide("days_available", "month_days"),
        is_part_month="days_available < month_days",
        is_new_cso=f"(hire_date > add_months(month, -{config.NEW_HIRE_MONTHS})) <=> TRUE",
        is_active_staff="employee_status <=> 'Active'",
        is_unverified_staff="employee_status IS NULL AND hire_date IS NULL",
        is_ranked=f"coalesce({is_in('position', config.SALES_POSITIONS)}, TRUE)",
    )


def territory_sales(snapshot: Snapshot) -> DataFrame:
    """Return the contracts that count towards Rwandan sales officers' performance."""
    is_eligible = (
        f"is_open AND cso_id IS NOT NULL AND {IN_TERRITORY_COUNTRY} AND {IS_RETAIL}"
    )
    return placed_contracts(snapshot).filter(is_eligible)


def agent_tenure(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return the fraction of each active month that a sales officer was available, with staff status flags.

    A full month's target should not apply to a mid-month hire or to a month still in progress. *New* means hired
    within two months before the month began, or later; *unverified* means no status and no hire date on record.
    """
    snapshot = Snapshot(spark, data_dir, today)
    contracts = all_contracts(snapshot).filter("is_open AND cso_id IS NOT NULL")
    seller_months = (
        explode_active_months(contracts, ["signed", "d50", "d75", "d100"], today)
        .select("cso_id", "month")
        .distinct()
    )
    return cast_report_types(
        with_tenure(snapshot, seller_months),
        ["cso_id", "month", "days_available", *STAFF_COLUMNS, "is_ranked"],
    )


def agent_headcount(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count distinct active Rwandan sales officers per month at territory, district and country level.

    The counts are non-additive and must not be summed: an officer who sells in two territories counts once in their
    district. Former and current staff are counted separately.
    """
    snapshot = Snapshot(spark, data_dir, today)
    activity_columns = ["cso_id", "month", "country", "district", "territory"]
    activity = (
        explode_active_months(
            territory_sales(snapshot).filter("is_job"), ["signed", "collected"], today
        )
        .selectExpr(*activity_columns)
        .distinct()
        .join(sellers(snapshot), "cso_id", "left")
    )
    levels = [
        {"level": "'territory'", "name": "territory", "parent": "district"},
        {"level": "'district'", "name": "district"},
        {"level": "'country'", "name": "country"},
    ]
    headcount = (
        explode_variants(
            activity,
            ["cso_id", "month", "employee_status <=> 'Active' AS current_staff"],
            levels,
        )
        .filter("name IS NOT NULL")
        .groupBy("level", "name", "month", "current_staff")
        .agg(*aliased_columns(parent="min(parent)", csos="count(DISTINCT cso_id)"))
    )
    return publish_view(headcount, "agent_headcount")


def idle_agents(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """List active sales staff with no sales or collections, and so no performance row, for each month this year."""
    snapshot = Snapshot(spark, data_dir, today)
    activity = (
        all_contracts(snapshot)
        .filter("is_open")
        .selectExpr("cso_id", "explode(array(signed, collected)) AS day")
        .filter(f"day <= {literal(today)}")
        .groupBy("cso_id", *aliased_columns(month=month_of("day")))
        .agg(*aliased_columns(day="max(day)"))
        .groupBy("cso_id")
        .agg(*aliased_columns(last_day_by_month="collect_list(day)"))
    )
    staff = sellers(snapshot).filter(
        f"employee_status = 'Active' AND {is_in('position', config.SALES_POSITIONS)}"
    )
    staff_months = (
        staff.join(activity, "cso_id", "left")
        .selectExpr(
            "*", f"{explode_dates(months_between(year_start(today), today))} AS month"
        )
        .filter("hire_date IS NULL OR hire_date <= last_day(month)")
    )
    with_last_active = derive(
        staff_months,
        last_active="array_max(filter(last_day_by_month, day -> day <= last_day(month)))",
    )
    return with_last_active.filter("last_active IS NULL OR last_active < month").select(
        "cso_id", "month", "last_active"
    )


def supervisor_rollup(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Roll up year-to-date sales through the full supervisor hierarchy. Null ``top_id`` and ``depth`` mark a cycle."""
    snapshot = Snapshot(spark, data_dir, today)
    jobs_sold = (
        all_contracts(snapshot)
        .filter(
            f"is_master AND is_job AND {within('signed', year_start(today), today)}"
        )
        .groupBy(*aliased_columns(node="cso_id"))
        .agg(*aliased_columns(weight="count(*)"))
    )
    edges = sellers(snapshot).selectExpr("cso_id AS node", "supervisor_id AS parent")
    return roll_up_chains(fill_gaps(edges, ["node"], jobs_sold)).select(
        *aliased_columns(person_id="node", top_id="top", depth="depth"),
        *aliased_columns(team_size="members - 1", own_jobs="weight", team_jobs="total"),
    )
