"""Plain-language summaries of the planning metrics. Messages are descriptive, never prescriptive."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame

from trowel import config
from trowel.functions.expressions import case_when_label, case_when, literal, map_lookup
from trowel.operators.reshape import derive

SENTENCE_COLUMNS = ["constraint_reading", "diagnosis", "takeaway"]

_CONSTRAINT_MESSAGES = {
    "NO TARGET SET": "There are no targets for this month",
    "NO DATA": "Nothing was collected or built",
    "BUILD MORE": "Building is the bottleneck",
    "SELL MORE": "Selling is the bottleneck",
    "BALANCED": "Building keeps pace with collections",
}

# Each dict maps message templates to conditions, and the first match is used. Braces contain SQL expressions.
# Surpluses never offset shortfalls, so a place can have understaffed units even when its total headcount is sufficient.
_MASON_MESSAGES = {
    "Too few masons: {masons_total} of {ceil(min_masons)} needed, {whole_masons_to_hire} to hire.": (
        "mason_cause = 'headcount' AND n_units = 1"
    ),
    "Too few masons in {territories_short} of its {n_units} units, {whole_masons_to_hire} to hire there.": (
        "mason_cause = 'headcount'"
    ),
    "No mason logged any work.": "mason_cause = 'nobody'",
    "Builds per mason came to {builds_per_mason}, with no standard to compare.": "usual_builds_per_mason IS NULL",
    "Builds per mason came to {builds_per_mason}; the standard is {usual_builds_per_mason}.": "TRUE",
}
_SELLER_MESSAGES = {
    "Too few sellers: {csos_active} of {min_csos} needed, {csos_short} to hire.": (
        "cso_cause = 'headcount' AND n_units = 1"
    ),
    "Too few sellers in {units_short_csos} of its {n_units} units, {csos_short} to hire there.": (
        "cso_cause = 'headcount'"
    ),
    "No seller signed or collected anything.": "cso_cause = 'nobody'",
    "Contracts per seller came to {contracts_per_cso}, with no sales target to compare.": (
        "NOT (sales_target > 0) <=> TRUE"
    ),
    "Sellers are signing as many contracts as planned.": "cso_cause = 'on standard'",
    "Contracts per seller came to {contracts_per_cso}; the standard is {usual_contracts_per_cso}.": "TRUE",
}
_WEAKEST_STAGE_MESSAGES = {
    "Recent weeks had no area target to measure against.": "weakest_4w IS NULL",
    "New sales have been furthest from target in recent weeks.": "weakest_4w = 'sold'",
    "Payments have been furthest from target in recent weeks, which holds up builds.": "weakest_4w = 'collected'",
    "Hardly anything was built in recent weeks.": f"sqme_built_4w < {config.NEGLIGIBLE_THRESHOLD} * sqme_target_4w",
    "Building has been furthest from target in recent weeks.": "TRUE",
}
_PAYMENT_LAG_MESSAGE = "Customers have signed, but their payments lag behind."


def _interpolate_sentence(template: str) -> str:
    """Return SQL that renders ``template``, formatting each expression in braces to at most two decimal places."""
    parts = []
    for text, expr, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if expr:
            parts.append(f"format_number(round(DOUBLE({expr}), 2), '0.##')")
    return f"concat({', '.join(parts)})"


def _first_matching_sentence(templates: dict[str, str]) -> str:
    return case_when(
        (condition, _interpolate_sentence(template))
        for template, condition in templates.items()
    )


def with_sentences(df: DataFrame) -> DataFrame:
    """Add the ``SENTENCE_COLUMNS`` to rows that already have diagnosis columns and their latest block metrics.

    The diagnosis covers the row's own period. The takeaway names the block's weakest funnel stage, then states
    whether headcount or productivity limits that stage in the row's own period.
    """
    diagnosis_by_side = {
        "masons": "on_masons",
        "csos": "on_sellers",
        "payments": literal(_PAYMENT_LAG_MESSAGE),
    }
    explanation = case_when(
        [("weakest_4w = 'built'", "on_masons"), ("weakest_4w = 'sold'", "on_sellers")]
    )
    return derive(
        df,
        on_masons=_first_matching_sentence(_MASON_MESSAGES),
        on_sellers=_first_matching_sentence(_SELLER_MESSAGES),
        constraint_reading=map_lookup("constraint_type", _CONSTRAINT_MESSAGES),
        diagnosis=case_when(
            (f"side = {literal(side)}", message_expr)
            for side, message_expr in diagnosis_by_side.items()
        ),
        takeaway=f"concat_ws(' ', {case_when_label(_WEAKEST_STAGE_MESSAGES)}, {explanation})",
    )
