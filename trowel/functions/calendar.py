"""SQL expressions that apply the ``trowel.periods`` reporting calendar to date columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from trowel.functions.expressions import typed_literal, only_if
from trowel.periods import WEEKS_IN_MONTH, Week


def month_of(day: str) -> str:
    return f"trunc({day}, 'month')"


def month_label(month: str) -> str:
    """Reads ``September 2026``."""
    return f"date_format({month}, 'MMMM yyyy')"


def week_number(day: str) -> str:
    return f"({_weeks_into_month(day)} + 1)"


def week_index(day: str) -> str:
    """Return the SQL equivalent of ``Week.of(day).index``."""
    return f"((year({day}) * 12 + month({day}) - 1) * {WEEKS_IN_MONTH} + {_weeks_into_month(day)})"


def week_start(day: str) -> str:
    return f"date_add({month_of(day)}, 7 * {_weeks_into_month(day)})"


def start_of_indexed_week(index: str) -> str:
    """Return the SQL equivalent of ``Week(index).start``."""
    months = f"INT({index} div {WEEKS_IN_MONTH})"
    return f"make_date(INT({months} div 12), {months} % 12 + 1, {index} % {WEEKS_IN_MONTH} * 7 + 1)"


def week_end(start_date: str) -> str:
    """Return the last day of the reporting week that begins on ``start_date``."""
    return (
        f"IF(day({start_date}) = 22, last_day({start_date}), date_add({start_date}, 6))"
    )


def week_label(start_date: str) -> str:
    """Format a week label, e.g. ``W2 (08-14 Sep)``."""
    date_range = f"date_format({start_date}, 'dd'), '-', date_format({week_end(start_date)}, 'dd MMM')"
    return f"concat('W', {week_number(start_date)}, ' (', {date_range}, ')')"


def wednesdays(start_date: str, end_date: str) -> str:
    """Count Wednesdays in an inclusive date range. Each 7-day block from the epoch (a Thursday) ends on a Wednesday."""
    return (
        f"(floor((unix_date({end_date}) + 1) / 7) - floor(unix_date({start_date}) / 7))"
    )


def week_ends_between(
    start_date: str, end_date: str, first_week: Week, last_week: Week
) -> str:
    """Return the indexes of weeks from ``first_week`` to ``last_week`` that end within ``[start_date, end_date)``.

    Building a short array per row avoids a range join against the calendar, which would compare every row with
    every week. The result is null if no week matches or ``start_date`` is null.
    """
    min_index = f"greatest({week_index(start_date)}, {first_week.index})"
    max_index = f"least({week_index(end_date)} - 1, {last_week.index})"
    return only_if(
        f"{start_date} IS NOT NULL AND {min_index} <= {max_index}",
        f"sequence({min_index}, {max_index})",
    )


def calendar_grains(day: str) -> list[dict[str, str]]:
    """Return ``grain`` and ``period_start`` expressions for the month, quarter and year containing ``day``."""
    grains = ("'month'", "'quarter'", "'year'")
    return [
        {"grain": grain, "period_start": f"trunc({day}, {grain})"} for grain in grains
    ]


def explode_dates(dates: Iterable[date]) -> str:
    """Explode a short list of report dates into one row per date."""
    return f"explode({typed_literal(list(dates), 'array<date>')})"


def _weeks_into_month(day: str) -> str:
    return f"least(INT((day({day}) - 1) div 7), 3)"
