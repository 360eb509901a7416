"""Quality inspection results, as aggregate metrics and visit-level detail."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import month_of, week_end, week_start
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import (
    case_when_label,
    literal,
    map_lookup,
    aliased_columns,
    only_if,
    within,
)
from trowel.functions.numbers import safe_divide
from trowel.operators.reshape import (
    cast_report_types,
    derive,
    explode_variants,
    union_by_name,
)
from trowel.periods import month_start, year_start
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.hierarchy import PLACE_KEYS, Scope, filter_by_scope
from trowel.plans.core.inspections import (
    first_checks_lookback_start,
    first_pass_verdicts,
    first_visit,
    visits,
)
from trowel.plans.core.people import get_person_names
from trowel.plans.scorecard.meetings import get_worst_places
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_OUTCOMES = ("passed", "not_ready", "rework")
_VISIT_COUNTS = {
    "visits": "count(*)",
    **{name: f"count_if(outcome = {literal(name)})" for name in _OUTCOMES},
}
_VISIT_RATES = {
    "pass_rate": safe_divide("passed", "visits"),
    "not_ready_rate": safe_divide("not_ready", "visits"),
    "rework_rate": safe_divide("rework", "visits"),
}
_CHECK_COUNTS = {"spot_checks": "count(*)", "matched": "count_if(is_matched)"}
_CHECK_RATES = {"match_rate": safe_divide("matched", "spot_checks")}
_FOCUS_LISTS = (
    {"list_name": "'pass rate'", "score": "pass_rate"},
    {"list_name": "'agreement'", "score": "match_rate"},
)


def pass_rate_target(date_expr: str) -> str:
    """Return a SQL expression for the target pass rate in the quarter containing ``date_expr``."""
    return map_lookup(f"trunc({date_expr}, 'quarter')", config.PASS_TARGETS)


def _date_range_predicate(first_day: date | None, last_day: date | None) -> str:
    conditions = [
        f"day {op} {literal(bound)}"
        for op, bound in ((">=", first_day), ("<=", last_day))
        if bound
    ]
    return " AND ".join(conditions) or "TRUE"


def _get_visits_with_decision(snapshot: Snapshot) -> DataFrame:
    return visits(snapshot.table("inspections"), snapshot.today).filter(
        "decision IS NOT NULL"
    )


def _get_staff_visits(snapshot: Snapshot) -> DataFrame:
    """Return QA staff visits, including rechecks, with their outcome. ``not_ready`` is a wasted visit, not a failure."""
    outcome_conditions = {
        "passed": "passed",
        "not_ready": f"decision = {literal(config.NOT_READY_DECISION)}",
    }
    return derive(
        _get_visits_with_decision(snapshot).filter("by_qa"),
        outcome=case_when_label(outcome_conditions, otherwise="rework"),
    )


def _get_spot_checks(snapshot: Snapshot) -> DataFrame:
    """Return build steps inspected by both QA staff and a territory lead, with the QA visit's date and officer.

    Compares each role's first visit across the full history. A single aggregation finds both, avoiding a self-join.
    """
    is_lead = f"role = {literal(config.LEAD_ROLE)}"
    return (
        _get_visits_with_decision(snapshot)
        .filter(f"step IS NOT NULL AND (by_qa OR {is_lead})")
        .groupBy("contract_id", "step")
        .agg(
            *aliased_columns(
                inspector=first_visit("by_qa", "evaluator_id"),
                lead=first_visit(is_lead, "decision"),
            )
        )
        .filter("inspector IS NOT NULL AND lead IS NOT NULL")
        .select(
            "contract_id",
            "inspector.day",
            "inspector.evaluator_id",
            *aliased_columns(
                visit_id="inspector.id",
                lead_decision="lead.decision",
                is_matched="inspector.passed = lead.passed",
            ),
        )
    )


def _get_live_contracts(snapshot: Snapshot, scope: Scope) -> DataFrame:
    return scope.keep(placed_contracts(snapshot)).filter(
        f"is_live AND {IN_OPERATING_COUNTRY}"
    )


def _count_by_contract(
    rows: DataFrame, counts: Mapping[str, str], **group_keys: str
) -> DataFrame:
    """Pre-aggregate counts per contract so that frequently visited contracts don't skew the join to contracts."""
    return rows.groupBy("contract_id", *aliased_columns(**group_keys)).agg(
        *aliased_columns(**counts)
    )


def _aggregate_counts_and_rates(
    counts_df: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Sum the count columns present in ``counts_df`` by ``group_keys`` and derive the corresponding rates."""
    count_cols = [
        name for name in (*_VISIT_COUNTS, *_CHECK_COUNTS) if name in counts_df.columns
    ]
    rate_exprs = (_VISIT_RATES if "visits" in count_cols else {}) | (
        _CHECK_RATES if "spot_checks" in count_cols else {}
    )
    return derive(
        counts_df.groupBy(*group_keys).agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in count_cols}
            )
        ),
        **rate_exprs,
    )


def _get_check_counts_with_location(
    snapshot: Snapshot, scope: Scope, date_filter: str = "TRUE", **group_keys: str
) -> DataFrame:
    """Count visits and spot checks matching ``date_filter`` by contract and ``group_keys``, and join their location."""
    counts_df = union_by_name(
        _count_by_contract(
            _get_staff_visits(snapshot).filter(date_filter), _VISIT_COUNTS, **group_keys
        ),
        _count_by_contract(
            _get_spot_checks(snapshot).filter(date_filter), _CHECK_COUNTS, **group_keys
        ),
    )
    return counts_df.join(_get_live_contracts(snapshot, scope), "contract_id")


def get_worst_branches(
    snapshot: Snapshot, scope: Scope, date_filter: str, size: int
) -> DataFrame:
    """Return each country's bottom ``size`` branches by pass rate and by agreement rate, within ``date_filter``."""
    branches_df = _aggregate_counts_and_rates(
        derive(
            _get_check_counts_with_location(snapshot, scope, date_filter), name="branch"
        ),
        ["country", "name"],
    )
    return get_worst_places(branches_df, _FOCUS_LISTS, size)


def first_pass_quality(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return whether each contract passed every inspected build step on the first QA visit.

    Rechecks never change the result. The lookback window starts six months before this year's scorecard begins.
    """
    return first_pass_verdicts(
        Snapshot(spark, data_dir, today),
        first_checks_lookback_start(year_start(today)),
        today,
    )


def quality_outcomes(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return quarterly pass, not-ready and rework rates per country, branch and QA officer, with the target pass rate.

    Optional location and date filters restrict which visits are counted.
    """
    snapshot = Snapshot(spark, data_dir, today)
    visits_df = _get_staff_visits(snapshot).filter(
        _date_range_predicate(first_day, last_day)
    )
    counts_df = _count_by_contract(
        visits_df,
        _VISIT_COUNTS,
        officer="evaluator_id",
        quarter="trunc(day, 'quarter')",
    )
    scoped_df = counts_df.join(
        _get_live_contracts(snapshot, Scope(country, branch, territory)), "contract_id"
    )
    levels = [
        {"level": literal(level), "name": level}
        for level in ("country", "branch", "officer")
    ]
    outcomes_df = _aggregate_counts_and_rates(
        explode_variants(scoped_df, ["*"], levels), [*PLACE_KEYS, "quarter"]
    )
    return cast_report_types(
        derive(outcomes_df, pass_target=pass_rate_target("quarter"))
    )


def spot_check_agreement(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return each branch's agreement rate between QA staff and territory leads inspecting the same build step.

    Optional location and date filters apply to the QA visit.
    """
    snapshot = Snapshot(spark, data_dir, today)
    checks_df = _get_spot_checks(snapshot).filter(
        _date_range_predicate(first_day, last_day)
    )
    scoped_df = checks_df.join(
        _get_live_contracts(snapshot, Scope(country, branch, territory)), "contract_id"
    )
    return derive(
        scoped_df.groupBy("country", "branch").agg(*aliased_columns(**_CHECK_COUNTS)),
        **_CHECK_RATES,
    )


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return visit outcomes and agreement with leads per location and officer, by week, month, quarter and date range.

    ``last_day`` defaults to today, and ``first_day`` to the start of the month containing ``last_day``. Spot checks are
    attributed to the QA visit's date and officer. With a location filter, officer metrics cover only that location.
    """
    last_day = last_day or today
    first_day = first_day or month_start(last_day)
    if first_day > last_day:
        raise ValueError(
            f"The range starts on {first_day}, after it ends on {last_day}"
        )
    scope = Scope(country, branch, territory)
    counts_df = _get_check_counts_with_location(
        Snapshot(spark, data_dir, today), scope, officer="evaluator_id", day="day"
    )
    daily_df = _aggregate_counts_and_rates(
        scope.spread(counts_df, officer="officer"), [*PLACE_KEYS, "day"]
    )

    quarter = "trunc(day, 'quarter')"
    periods = [
        ("week", week_start("day"), week_end(week_start("day"))),
        ("month", month_of("day"), "last_day(day)"),
        ("quarter", quarter, f"last_day(add_months({quarter}, 2))"),
        (
            "range",
            only_if(within("day", first_day, last_day), literal(first_day)),
            literal(last_day),
        ),
    ]
    period_variants = [
        {"grain": literal(grain), "period_start": start, "period_end": end}
        for grain, start, end in periods
    ]
    group_keys = [*PLACE_KEYS, "grain", "period_start", "period_end"]
    totals_df = _aggregate_counts_and_rates(
        explode_variants(daily_df, ["*"], period_variants).filter(
            "period_start IS NOT NULL"
        ),
        group_keys,
    )
    columns = [
        *group_keys,
        *_VISIT_COUNTS,
        *_VISIT_RATES,
        "pass_target",
        *_CHECK_COUNTS,
        *_CHECK_RATES,
    ]
    return publish_view(
        cast_report_types(
            derive(totals_df, pass_target=pass_rate_target("period_end")), columns
        ),
        "quality_scorecard",
    )


def quality_visits(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    officer: str | None = None,
    outcome: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return visit-level detail for the quality metrics: contract, officer, mason, decision and comments.

    ``officer`` is an ID, and ``outcome`` is ``passed``, ``not_ready`` or ``rework``. Visits that are part of a spot
    check also include the territory lead's decision and whether the two agree.
    """
    if outcome not in (None, *_OUTCOMES):
        raise ValueError(
            f"There is no outcome {outcome!r}; choose one of {', '.join(_OUTCOMES)}"
        )
    snapshot = Snapshot(spark, data_dir, today)
    date_filter = _date_range_predicate(first_day, last_day)
    visits_df = filter_by_scope(
        _get_staff_visits(snapshot), evaluator_id=officer, outcome=outcome
    ).filter(date_filter)
    # Comments can be thousands of words long, so join them last to shuffle them once instead of four times.
    details_df = (
        derive(
            visits_df.drop("comments"),
            inspection_id="visit_id",
            visit_date="day",
            officer_id="evaluator_id",
        )
        .join(
            _get_live_contracts(snapshot, Scope(country, branch, territory)),
            "contract_id",
        )
        .join(get_person_names(snapshot, "officer"), "officer_id", "left")
        .join(get_person_names(snapshot, "mason"), "mason_id", "left")
        .join(
            _get_spot_checks(snapshot).select(
                "visit_id", "lead_decision", "is_matched"
            ),
            "visit_id",
            "left",
        )
        .join(visits_df.select("visit_id", "comments"), "visit_id", "left")
    )
    columns = """inspection_id contract_id country branch unit customer_name visit_date form step officer_id
        officer_name mason_id mason_name decision outcome comments lead_decision is_matched"""
    return cast_report_types(details_df, columns.split())


def quality_focus_lists(
    spark: SparkSession,
    data_dir: str,
    size: int = config.MEETING_LIST_SIZE,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return each country's worst branches by pass rate and by agreement with leads, by default for this month."""
    date_filter = _date_range_predicate(
        first_day or month_start(last_day or today), last_day
    )
    worst_branches_df = get_worst_branches(
        Snapshot(spark, data_dir, today), Scope(), date_filter, size
    )
    report_df = derive(
        worst_branches_df,
        branch="name",
        checks="IF(list_name = 'agreement', spot_checks, visits)",
    )
    return cast_report_types(
        report_df, ["list_name", "country", "position", "branch", "checks", "score"]
    )
