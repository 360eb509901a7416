"""Work and pay events derived from masons' timesheet lines.

A line produces a *work* event on its start date. If it is also approved and not deleted, it produces a *pay* event on
its end date, so the two events can fall in different weeks.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from trowel.functions.calendar import week_index
from trowel.functions.countries import IN_OPERATING_COUNTRY, IN_TERRITORY_COUNTRY
from trowel.functions.expressions import (
    aliased_columns,
    only_if,
    named_struct,
    select_list,
    within,
)
from trowel.functions.numbers import decimal_or_zero
from trowel.functions.text import trim_to_null
from trowel.operators.reshape import explode_variants
from trowel.sources.schemas import date_range_predicate
from trowel.sources.snapshot import Snapshot

IS_WORK_LINE = "mason_id IS NOT NULL AND fivetran_deleted = FALSE"
IS_PAY_LINE = f"{IS_WORK_LINE} AND is_deleted = FALSE AND status = 'Approved'"
LINE_PAY = decimal_or_zero("amount_of_payment")
# A more lenient filter for when a line only has to show attendance: a null flag counts as not deleted.
IS_NOT_DELETED = "NOT is_deleted <=> TRUE AND NOT fivetran_deleted <=> TRUE"
# A line counts towards the approval rate even without a mason.
IS_APPROVAL_ELIGIBLE = "is_deleted = FALSE AND fivetran_deleted = FALSE"

LINE_EVENTS = (
    {"is_pay": "FALSE", "day": "start_date", "pay": "NULL"},
    {"is_pay": "TRUE", "day": only_if(IS_PAY_LINE, "end_date"), "pay": LINE_PAY},
)
# A line's work site, and the unit derived from it after joining ``site_branches``.
SITE_COLUMNS = {
    "site": f"IF({IN_TERRITORY_COUNTRY}, territory, location_id)",
    "site_district": f"IF({IN_TERRITORY_COUNTRY}, NULL, district)",
}
SITE_UNIT = f"IF({IN_TERRITORY_COUNTRY}, site, coalesce(site_branch, site_district))"

# Aggregates over the output of ``build_labour_events``.
LABOUR_AGGREGATES = {
    "work_lines": "count_if(NOT is_pay)",
    "pay_lines": "count_if(is_pay)",
    "pay": "sum(pay)",
}


def build_labour_events(snapshot: Snapshot, first: date, last: date) -> DataFrame:
    """Explode lines into work and pay events from ``first`` to ``last``, adding ``day``, ``is_pay`` and ``pay``."""
    lines = snapshot.dated("timesheets", first, last).filter(
        f"{IS_WORK_LINE} AND {IN_OPERATING_COUNTRY}"
    )
    return explode_variants(lines, ["*"], LINE_EVENTS).filter(
        within("day", first, last)
    )


def site_branches(snapshot: Snapshot) -> DataFrame:
    """Return the ``site`` to ``site_branch`` lookup, excluding sites without a branch."""
    branches = snapshot.table("locations").selectExpr(
        "id AS site", f"{trim_to_null('branch_c')} AS site_branch"
    )
    return branches.filter("site_branch IS NOT NULL")


def aggregate_by_unit(
    snapshot: Snapshot,
    lines: DataFrame,
    keys: Mapping[str, str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Aggregate timesheet rows by work site and ``keys``, labelling each subtotal with its ``country`` and ``unit``.

    In Rwanda the unit is the line's territory. Elsewhere it is the location's branch, falling back to the district.
    Timesheets are the largest table, so they are pre-aggregated by site before the join to locations. A unit has
    several sites, so callers must re-aggregate the subtotals.
    """
    return (
        lines.groupBy("country", *aliased_columns(**SITE_COLUMNS, **keys))
        .agg(*aliased_columns(**aggregates))
        .join(site_branches(snapshot), "site", "left")
        .selectExpr("country", f"{SITE_UNIT} AS unit", *keys, *aggregates)
    )


SUBTOTAL_RELATIONS = {
    "lines": lambda snapshot: snapshot.partitioned("timesheets").filter(
        f"{IS_WORK_LINE} AND {IN_OPERATING_COUNTRY}"
    ),
    "sites": site_branches,
}


def build_subtotals_sql(
    snapshot: Snapshot,
    first: str,
    last: str,
    key: Mapping[str, str],
    aggregates: Mapping[str, str],
    **derived_columns: str,
) -> str:
    """Return a SQL template equivalent to ``aggregate_by_unit`` over ``build_labour_events``, per mason.

    The date bounds are SQL expressions. An aggregate cannot reference a SQL function's parameters, so ``aggregates``
    access them through ``derived_columns`` added to each event.
    """
    date_filter = date_range_predicate(
        "timesheets", snapshot.partitioned("timesheets").columns, first, last
    )
    return f"""
        SELECT country, {SITE_UNIT} AS unit, mason_id, {", ".join([*key, *aggregates])}
        FROM (
            SELECT country, mason_id, {select_list(**SITE_COLUMNS, **key, **aggregates)}
            FROM (
                SELECT {select_list("*", **derived_columns)}
                FROM {{lines}} LATERAL VIEW inline(array({", ".join(named_struct(**event) for event in LINE_EVENTS)})) events
                WHERE {date_filter} AND day >= {first} AND day <= {last}
            )
            GROUP BY country, mason_id, {", ".join([*SITE_COLUMNS.values(), *key.values()])}
        )
        LEFT JOIN {{sites}} USING (site)
    """


def aggregate_weekly_labour(snapshot: Snapshot, first: date, last: date) -> DataFrame:
    """Compute labour subtotals by country, unit, mason and week index in a single scan.

    Returns ``work_lines``, ``pay_lines`` and ``pay``, plus how many ``lines`` ended in the week and were ``approved``.
    Only the last two include lines without a mason.
    """
    lines = snapshot.dated("timesheets", first, last).filter(
        f"fivetran_deleted = FALSE AND {IN_OPERATING_COUNTRY}"
    )
    start_event = {"day": "start_date", "is_work": IS_WORK_LINE}
    end_event = {
        "day": "end_date",
        "pay": only_if(IS_PAY_LINE, LINE_PAY),
        "is_approved": only_if(IS_APPROVAL_ELIGIBLE, "status <=> 'Approved'"),
    }
    aggregates = {
        "work_lines": "count_if(is_work)",
        "pay_lines": "count(pay)",
        "pay": "sum(pay)",
        "lines": "count(is_approved)",
        "approved": "count_if(is_approved)",
    }
    events = explode_variants(lines, ["*"], [start_event, end_event]).filter(
        within("day", first, last)
    )
    return aggregate_by_unit(
        snapshot,
        events,
        {"mason_id": "mason_id", "week": week_index("day")},
        aggregates,
    )
