"""Quality inspections and first-pass verdicts, which count only the first check of each build step."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from trowel import config
from trowel.functions.expressions import (
    case_when_label,
    literal,
    aliased_columns,
    only_if,
    named_struct,
    select_list,
)
from trowel.functions.text import contains_any
from trowel.operators.reshape import derive
from trowel.periods import month_start
from trowel.sources.schemas import (
    IS_LIVE,
    MONTH_PARTITION_COLUMNS,
    date_range_predicate,
)
from trowel.sources.snapshot import Snapshot

VERDICT_COLUMNS = ["contract_id", "qa_date", "steps_checked", "qa_passed"]


def visits(inspections: DataFrame, last: date, *extra_columns: str) -> DataFrame:
    """Normalize the non-deleted inspections that reference a contract and are dated on or before ``last``."""
    step_conditions = {
        step: f"startswith(record_type, {literal(step)})"
        for step in config.BUILD_STEPS.values()
    }
    is_research = contains_any("type_c", [config.RESEARCH_ROLE_KEYWORD])
    is_qa_role = (
        f"{contains_any('type_c', config.QA_ROLE_KEYWORDS)} AND NOT {is_research}"
    )
    return inspections.filter(
        f"{IS_LIVE} AND opportunity_name_c IS NOT NULL AND date_c <= {literal(last)}"
    ).select(
        *extra_columns,
        *aliased_columns(
            visit_id="id",
            contract_id="opportunity_name_c",
            day="date_c",
            entered="created_date",
            form="record_type",
            step=case_when_label(step_conditions),
            role="type_c",
            by_qa=is_qa_role,
            evaluator_id="evaluator_c",
            decision="decision_c",
            passed="decision_c <=> 'Pass'",
            comments="comments_c",
        ),
    )


def first_visit(condition: str, *extra_fields: str) -> str:
    """Return an aggregate expression for the earliest row of ``visits`` that matches ``condition``.

    The resulting struct includes ``day``, ``passed`` and any ``extra_fields``.
    """
    visit = named_struct(
        day="day",
        entered="entered",
        id="visit_id",
        passed="passed",
        **{name: name for name in extra_fields},
    )
    return f"min({visit}) FILTER (WHERE {condition})"


_IS_QA_CHECK = "by_qa AND step IS NOT NULL"
_FIRST_CHECKS = {
    column: first_visit(f"step = {literal(step)}")
    for column, step in config.BUILD_STEPS.items()
}


def first_checks_lookback_start(window_start: date) -> date:
    """Return the lookback start date, so a recheck early in the report window is not mistaken for a first check."""
    return month_start(window_start, -config.FIRST_CHECK_LOOKBACK_MONTHS)


def first_checks(
    inspections: DataFrame, first: date, last: date = date.max
) -> DataFrame:
    """Return each contract's first QA check from ``first`` to ``last``, with one column per build step.

    This is a single aggregation, so it also runs unchanged on a streaming DataFrame.
    """
    checks = visits(inspections, last).filter(
        f"{_IS_QA_CHECK} AND day >= {literal(first)}"
    )
    return checks.groupBy("contract_id").agg(*aliased_columns(**_FIRST_CHECKS))


def with_verdict(checks: DataFrame, today: date) -> DataFrame:
    """Add verdict columns to ``first_checks``. A contract passes only if all first checks up to ``today`` passed."""
    checks_to_date = [
        only_if(f"{step}.day <= {literal(today)}", step) for step in config.BUILD_STEPS
    ]
    return derive(
        checks,
        qa_date=f"least({', '.join(f'{check}.day' for check in checks_to_date)})",
        steps_checked=" + ".join(
            f"BIGINT({check} IS NOT NULL)" for check in checks_to_date
        ),
        qa_passed=" AND ".join(
            f"coalesce({check}.passed, TRUE)" for check in checks_to_date
        ),
    )


def first_pass_verdicts(snapshot: Snapshot, first: date, last: date) -> DataFrame:
    """Return the verdict for each contract checked by QA staff from ``first`` to ``last``."""
    checks = first_checks(snapshot.dated("inspections", first, last), first, last)
    return with_verdict(checks, last).selectExpr(*VERDICT_COLUMNS)


def step_checks(snapshot: Snapshot) -> DataFrame:
    """Return all QA checks of build steps, keeping the date and partition columns needed for pruning."""
    inspections = snapshot.partitioned("inspections")
    partition_columns = [
        column
        for column in MONTH_PARTITION_COLUMNS["inspections"]
        if column in inspections.columns
    ]
    return visits(inspections, date.max, "date_c", *partition_columns).filter(
        _IS_QA_CHECK
    )


def verdicts_sql(snapshot: Snapshot, first: str, last: str) -> str:
    """Return ``first_pass_verdicts`` as a SQL template over ``step_checks``, with SQL expressions as date bounds."""
    date_filter = date_range_predicate(
        "inspections", snapshot.partitioned("inspections").columns, first, last
    )
    return f"""
        SELECT contract_id,
            least({", ".join(f"{step}.day" for step in _FIRST_CHECKS)}) AS qa_date,
            {" AND ".join(f"coalesce({step}.passed, TRUE)" for step in _FIRST_CHECKS)} AS qa_passed
        FROM (SELECT contract_id, {select_list(**_FIRST_CHECKS)} FROM {{checks}} WHERE {date_filter} GROUP BY contract_id)
    """
