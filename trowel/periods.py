"""The reporting calendar. Every month has exactly four weeks: days 1-7, 8-14, 15-21 and 22 to month end.

These objects describe the small set of periods covered by a report. ``trowel.functions.calendar`` applies the same
rules to date columns.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations, groupby

WEEKS_IN_MONTH = 4
WEEKS_IN_QUARTER = 12
QUARTER_KEY = "Q"
# Keys for partial quarters, used when a report ends with the quarter's first or second month.
SHORT_QUARTER_KEYS = ("Q1", "Q2")


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def quarter_start(day: date) -> date:
    return month_start(day, -((day.month - 1) % 3))


def year_start(day: date) -> date:
    return date(day.year, 1, 1)


def months_between(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [month_start(start, offset) for offset in range(num_months)]


@dataclass(frozen=True, order=True)
class Week:
    """A reporting week. Consecutive weeks have consecutive indexes, and each quarter starts at a multiple of twelve."""

    index: int

    @classmethod
    def of(cls, day: date) -> Week:
        return cls(
            (day.year * 12 + day.month - 1) * WEEKS_IN_MONTH
            + min((day.day - 1) // 7, 3)
        )

    @property
    def number(self) -> int:
        return self.index % WEEKS_IN_MONTH + 1

    @property
    def month(self) -> date:
        year, month = divmod(self.index // WEEKS_IN_MONTH, 12)
        return date(year, month + 1, 1)

    @property
    def start(self) -> date:
        return self.month + timedelta(weeks=self.number - 1)

    @property
    def end(self) -> date:
        return self.shifted(1).start - timedelta(days=1)

    @property
    def wednesdays(self) -> int:
        """The number of paydays in the week. Masons are paid on Wednesdays, so a long fourth week can have two."""
        days = range(self.start.toordinal(), self.end.toordinal() + 1)
        return sum(date.fromordinal(day).isoweekday() == 3 for day in days)

    def shifted(self, weeks: int) -> Week:
        return Week(self.index + weeks)

    def through(self, end_week: Week) -> list[Week]:
        return [Week(index) for index in range(self.index, end_week.index + 1)]


@dataclass(frozen=True)
class Period:
    """A reporting period: a subset of a month's started weeks (keyed like ``'13'``) or all of a quarter's (``'Q'``)."""

    month: date
    week_key: str
    weeks: tuple[Week, ...]
    is_whole_month: bool = False

    @property
    def is_quarter(self) -> bool:
        return self.week_key.startswith(QUARTER_KEY)

    @property
    def is_single_week(self) -> bool:
        return len(self.weeks) == 1 and not self.is_quarter

    @property
    def start(self) -> date:
        return self.weeks[0].start

    @property
    def end(self) -> date:
        return self.weeks[-1].end

    @property
    def wednesdays(self) -> int:
        return sum(week.wednesdays for week in self.weeks)

    @property
    def previous_month(self) -> date:
        """The start month of the previous comparable period."""
        return month_start(self.month, -3 if self.is_quarter else -1)

    @property
    def label(self) -> str:
        if self.is_quarter:
            return f"Q{self.month.month // 3 + 1} {self.month.year}"
        if self.is_whole_month:
            return f"{self.month:%B %Y}"
        return f"W{'+W'.join(self.week_key)} of {self.month:%B %Y}"


def reporting_periods(first_month: date, last_month: date, today: date) -> list[Period]:
    """Return every non-empty combination of each month's started weeks, plus each quarter that begins in the range."""
    started_weeks = Week.of(month_start(first_month)).through(
        Week.of(min(month_end(last_month), today))
    )
    periods = []
    for month, group in groupby(started_weeks, lambda week: week.month):
        weeks = tuple(group)
        for size in range(1, len(weeks) + 1):
            for subset in combinations(weeks, size):
                week_key = "".join(str(week.number) for week in subset)
                periods.append(
                    Period(month, week_key, subset, is_whole_month=subset == weeks)
                )
    for month, group in groupby(started_weeks, lambda week: quarter_start(week.month)):
        if month >= month_start(first_month):
            periods.append(Period(month, QUARTER_KEY, tuple(group)))
    return periods
