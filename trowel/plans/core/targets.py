"""Monthly operating targets for territories and branches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where
from trowel.functions.calendar import month_of
from trowel.functions.countries import (
    ESTABLISHMENT,
    IN_BRANCH_COUNTRY,
    IN_TERRITORY_COUNTRY,
)
from trowel.functions.expressions import (
    case_when,
    literal,
    aliased_columns,
    is_in,
    named_struct,
    within,
)
from trowel.functions.numbers import to_decimal
from trowel.functions.text import strip_suffix
from trowel.operators.reshape import cast_report_types, derive, union_by_name
from trowel.plans.core.budgets import budget_entries
from trowel.sources.snapshot import Snapshot, shared_plan
from trowel.sources.store import materialize

_QUANTITY_COLUMNS = ("build_target", "sqme_target", "min_productive_masons")
_ATTRIBUTE_COLUMNS = ("district", "manager", "min_build_productivity")


def map_to_recipient_units(targets: DataFrame, rule: config.Reallocation) -> DataFrame:
    """Explode each ``unit`` and ``month`` row into one row per recipient unit, with its ``share``.

    Once the rule takes effect, donor rows are copied to every recipient and the recipients' own rows are dropped.
    All other rows keep their unit.
    """
    is_effective = f"month >= {literal(rule.since)}"
    recipients = ", ".join(
        named_struct(unit=literal(unit), share=literal(share))
        for unit, share in rule.shares.items()
    )
    shares = case_when(
        [
            (
                f"{is_effective} AND {is_in('unit', rule.donors)}",
                f"array({recipients})",
            ),
            (f"{is_effective} AND {is_in('unit', rule.shares)}", "NULL"),
        ],
        otherwise=f"array({named_struct(unit='unit', share='1.0')})",
    )
    return targets.selectExpr("* EXCEPT (unit)", f"inline({shares})")


def reallocate_targets(targets: DataFrame, rule: config.Reallocation) -> DataFrame:
    """Sum the donors' quantities by month and redistribute them to the recipients, preserving the totals.

    The per-mason productivity target is a rate, so it is inherited rather than split.
    """
    quantities = {
        column: to_decimal(f"sum({column} * share)") for column in _QUANTITY_COLUMNS
    }
    attributes = {column: f"max({column})" for column in _ATTRIBUTE_COLUMNS}
    return (
        map_to_recipient_units(targets, rule)
        .groupBy("country", "unit", "month")
        .agg(*aliased_columns(**quantities, **attributes))
    )


@shared_plan
def territory_sheets(snapshot: Snapshot) -> DataFrame:
    """Return the target rows that have a territory and a date."""
    targets = derive(
        snapshot.table("unit_targets"), unit="unit_name", month=month_of("target_date")
    )
    return targets.filter(
        f"{IN_TERRITORY_COUNTRY} AND unit IS NOT NULL AND target_date IS NOT NULL"
    )


@shared_plan
def territory_targets(snapshot: Snapshot) -> DataFrame:
    """Return one row per territory and month, after reallocation. Duplicates are merged using each column's maximum."""
    aggregates = {
        column: f"max({to_decimal(column)})"
        for column in (*_QUANTITY_COLUMNS, "min_build_productivity")
    }
    deduplicated = (
        territory_sheets(snapshot)
        .groupBy("country", "unit", "month")
        .agg(
            *aliased_columns(
                district="max(district)", manager="max(manager)", **aggregates
            )
        )
    )
    return reallocate_targets(deduplicated, config.TARGET_REALLOCATION)


def get_branch_budget_entries(snapshot: Snapshot, year: int | None = None) -> DataFrame:
    """Return branch budget entries in branch-managed countries for ``year``, or for all plan years to date."""
    first_year, last_year = (
        (year, year)
        if year
        else (config.PLAN_YEAR, max(config.PLAN_YEAR, snapshot.today.year))
    )
    entries = budget_entries(snapshot)
    return entries.filter(
        f"{IN_BRANCH_COUNTRY} AND branch IS NOT NULL AND {within('budget_year', first_year, last_year)}"
    )


def build_planned_branch_targets(
    snapshot: Snapshot, year: int | None = None
) -> DataFrame:
    """Return the targets and required headcount for each branch and month that has a builds budget."""
    planned_targets = (
        get_branch_budget_entries(snapshot, year)
        .filter("metric IN ('builds', 'sqme')")
        .groupBy("country", "branch", "month")
        .agg(
            *aliased_columns(
                build_target=to_decimal(sum_where("figure", "metric = 'builds'")),
                sqme_target=to_decimal(sum_where("figure", "metric = 'sqme'")),
            )
        )
    )
    return derive(
        planned_targets.filter("build_target IS NOT NULL"),
        min_productive_masons=to_decimal(f"build_target / {config.BUILDS_PER_MASON}"),
        min_build_productivity=to_decimal(literal(config.BUILDS_PER_MASON)),
        min_csos=to_decimal(ESTABLISHMENT),
    )


@shared_plan
def monthly_targets(snapshot: Snapshot) -> DataFrame:
    """Union the territory and planned branch targets, keyed by country, unit and month."""
    branch_targets = build_planned_branch_targets(snapshot).selectExpr(
        "* EXCEPT (branch, min_csos)", "branch AS unit"
    )
    return union_by_name(territory_targets(snapshot), branch_targets)


@shared_plan
def sales_branch_targets(snapshot: Snapshot) -> DataFrame:
    """Return monthly branch sales targets. The source repeats them on every daily row, so they must not be summed."""
    return (
        snapshot.table("unit_targets")
        .filter(
            f"{IN_BRANCH_COUNTRY} AND unit_name IS NOT NULL AND target_date IS NOT NULL"
        )
        .groupBy(
            "country",
            *aliased_columns(
                branch=strip_suffix("unit_name", "Branch"),
                month=month_of("target_date"),
            ),
        )
        .agg(
            *aliased_columns(
                build_target=to_decimal("max(build_target)"),
                sqme_target=to_decimal("max(sqme_target)"),
            )
        )
    )


def unit_month_targets(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return monthly unit targets for all countries, with the configured territory reallocation applied.

    Rwandan territory targets come from the monthly target sheet, and other countries' from the yearly build plan.
    """
    columns = """country unit month district manager build_target sqme_target min_productive_masons
        min_build_productivity"""
    return cast_report_types(
        monthly_targets(Snapshot(spark, data_dir, today)), columns.split()
    )


def branch_capacity_targets(
    spark: SparkSession,
    data_dir: str,
    year: int = config.PLAN_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Materialize a year's branch build plan as a monthly table, with the required mason and seller headcount.

    These branches have no staffing sheet, so mason headcount is derived from planned builds at four per mason per
    month, and seller headcount is the budgeted staffing level (``ESTABLISHMENT``).
    """
    targets = build_planned_branch_targets(Snapshot(spark, data_dir), year)
    return materialize(cast_report_types(targets), "branch_capacity_targets", store_dir)


def branch_month_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sales target per Ugandan or Kenyan branch and month, deduplicated from the sheet's daily rows."""
    return cast_report_types(sales_branch_targets(Snapshot(spark, data_dir)))
