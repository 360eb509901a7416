"""A parameterized scorecard for table functions, where the reporting window is unknown at planning time.

Only three things about a row depend on the window: where its quarter is truncated, whether the previous period is
available for rank comparison, and which checks count as first checks. A single base scorecard therefore holds every
month and every full and partial quarter. Each call filters that scorecard and computes its own first-check counts.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from trowel import config
from trowel.functions.calendar import month_of, week_index
from trowel.functions.expressions import literal, only_if, select_list
from trowel.functions.numbers import safe_divide
from trowel.periods import QUARTER_KEY, SHORT_QUARTER_KEYS, WEEKS_IN_MONTH, Period
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.hierarchy import (
    UNIT_JOIN_CONDITION,
    scope_condition,
    known_units,
    explode_to_places,
)
from trowel.plans.core.inspections import step_checks, verdicts_sql
from trowel.plans.scorecard.card import scorecard
from trowel.plans.scorecard.events import SCORECARD_RULES
from trowel.plans.scorecard.facts import FactSource
from trowel.plans.scorecard.grid import PLACE_PERIOD_KEYS, Grid
from trowel.sources.snapshot import Snapshot
from trowel.sources.templates import QueryTemplate, escape_braces

_RELATIONS = {
    "jobs": lambda snapshot: placed_contracts(snapshot).filter(
        f"{SCORECARD_RULES.counted} AND is_job"
    ),
    "checks": step_checks,
    "places": lambda snapshot: explode_to_places(known_units(snapshot)),
}


def scorecard_template(
    snapshot: Snapshot,
    source: FactSource,
    since: date,
    country: str,
    month: str,
    first_month: str,
) -> QueryTemplate:
    """Build a scorecard query template that takes the ``Grid.of_window`` arguments as SQL expressions.

    The query raises an error if the window starts before ``since``.
    """
    grid = _with_short_quarters(Grid.of_window(snapshot, first_month=since))
    scorecard_df = scorecard(grid, source)
    today = literal(snapshot.today)

    selected_month = month_of(f"coalesce({month}, {today})")
    end_month = month_of(f"least({month}, {today})")
    history_months = f"IF({month} IS NULL, {config.DEFAULT_HISTORY_MONTHS}, {config.CHOSEN_HISTORY_MONTHS})"
    requested_start = f"least(coalesce({month_of(first_month)}, add_months({selected_month}, -{history_months})), add_months({selected_month}, -1))"
    start_month = f"IF({requested_start} < {literal(since)}, raise_error('The scorecard starts with {since:%Y-%m}'), {requested_start})"
    partial_quarter_key = f"get(array({', '.join(map(literal, SHORT_QUARTER_KEYS))}), INT(months_between({end_month}, month)))"
    has_previous_period = f"add_months(month, IF(is_quarter, -3, -1)) >= {start_month}"
    output_columns = {
        **{column: column for column in scorecard_df.columns},
        **{
            column: only_if(has_previous_period, column)
            for column in ("rank_prev", "rank_move")
        },
        "week_key": f"IF(is_quarter, {literal(QUARTER_KEY)}, week_key)",
        "qa_measured": "coalesce(measured, 0)",
        "qa_passed": "coalesce(passed, 0)",
        "pct_qa_pass": safe_divide("passed", "measured"),
    }
    query = f"""
        SELECT {select_list(**output_columns)}
        FROM {{periods}} LEFT JOIN ({_build_first_checks_sql(grid, start_month)}) USING ({", ".join(PLACE_PERIOD_KEYS)})
        WHERE {scope_condition(country=country)} AND month >= {start_month} AND month <= {end_month} AND (
            NOT startswith(week_key, {literal(QUARTER_KEY)}) OR week_key = coalesce({partial_quarter_key}, {literal(QUARTER_KEY)})
        )
    """
    return QueryTemplate(
        snapshot, query, {**_RELATIONS, "periods": lambda _: scorecard_df}
    )


def _with_short_quarters(grid: Grid) -> Grid:
    partial_quarters = (
        Period(period.month, key, period.weeks[: n_months * WEEKS_IN_MONTH])
        for period in grid.periods
        if period.is_quarter
        for n_months, key in enumerate(SHORT_QUARTER_KEYS, start=1)
    )
    return replace(grid, periods=(*grid.periods, *partial_quarters))


def _build_first_checks_sql(grid: Grid, first_month: str) -> str:
    """Build SQL counting jobs ``measured`` and ``passed`` per place and period, for a window from ``first_month``."""
    lookback_start = f"add_months({first_month}, -{config.FIRST_CHECK_LOOKBACK_MONTHS})"
    return f"""
        SELECT own.country, level, name, periods.month, week_key, sum(measured) AS measured, sum(passed) AS passed
        FROM (
            SELECT country, unit, {week_index("qa_date")} AS week, count(*) AS measured, count_if(qa_passed) AS passed
            FROM {{jobs}} JOIN ({verdicts_sql(grid.snapshot, lookback_start, literal(grid.snapshot.today))}) USING (contract_id)
            WHERE qa_date >= {first_month}
            GROUP BY ALL
        ) AS own
        JOIN {{places}} AS place ON {UNIT_JOIN_CONDITION}
        LATERAL VIEW {escape_braces(grid.periods_of_week)} periods
        GROUP BY ALL
    """
