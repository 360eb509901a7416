"""The scorecard's place-by-period grid, and the mapping of weekly unit metrics onto it."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import (
    typed_literal,
    literal,
    aliased_columns,
    only_if,
    within,
)
from trowel.operators.reshape import cast_report_types
from trowel.periods import (
    WEEKS_IN_QUARTER,
    Period,
    Week,
    month_start,
    months_between,
    reporting_periods,
    year_start,
)
from trowel.plans.core.hierarchy import (
    PLACE_KEYS,
    filter_by_scope,
    known_units,
    explode_to_places,
    units_with_region,
)
from trowel.sources.snapshot import Snapshot

PLACE_PERIOD_KEYS = [*PLACE_KEYS, "month", "week_key"]

# Place attributes derived from units. Aggregating strings forces a sort-based aggregation in Spark, so territory-only
# attributes are used as grouping keys, and the alphabetically first region is found by its array index.
TERRITORY_ATTRIBUTES = {
    "parent": only_if("level = 'territory'", "district"),
    "manager": only_if("level = 'territory'", "manager"),
}
_REGIONS = f"array({', '.join(map(literal, sorted(config.REGIONS.values())))})"
PLACE_ATTRIBUTES = {
    "region": only_if(
        "level != 'country'",
        f"get({_REGIONS}, INT(min(array_position({_REGIONS}, region))) - 1)",
    ),
    "n_units": "count(unit)",
}

_PERIOD_FIELDS = """n_weeks bigint, period_start date, period_end date, wednesdays bigint, last_week int,
    is_complete boolean, is_whole_month boolean, is_single_week boolean, is_quarter boolean, period_label string,
    month_label string"""


@dataclass(frozen=True)
class Grid:
    """The cross product of the places in ``country`` (default: all countries) and ``periods``.

    The number of places grows with the business, but a month has at most sixteen periods. The calendar is therefore
    embedded in the query plan as a literal, and each row looks up the few periods it belongs to.
    """

    snapshot: Snapshot
    first_month: date
    periods: tuple[Period, ...]
    country: str | None = None

    @classmethod
    def of_window(
        cls,
        snapshot: Snapshot,
        country: str | None = None,
        month: date | None = None,
        first_month: date | None = None,
    ) -> Grid:
        """Create a grid for the window ending with ``month``, which defaults to and is capped at the current month.

        The window starts at ``first_month``, by default 6 months before ``month`` or 18 before the current month. It
        always includes at least one earlier month as a baseline for rank changes.
        """
        history_months = (
            config.CHOSEN_HISTORY_MONTHS if month else config.DEFAULT_HISTORY_MONTHS
        )
        end = month or snapshot.today
        start = min(
            (
                month_start(first_month)
                if first_month
                else month_start(end, -history_months)
            ),
            month_start(end, -1),
        )
        return cls(
            snapshot,
            start,
            tuple(reporting_periods(start, end, snapshot.today)),
            country,
        )

    @classmethod
    def year_to_date(cls, snapshot: Snapshot) -> Grid:
        return cls.of_window(
            snapshot, month=snapshot.today, first_month=year_start(snapshot.today)
        )

    def keeping(self, predicate: Callable[[Period], bool]) -> Grid:
        """Return a grid of the periods matching ``predicate``. Source scans are pruned to the remaining weeks."""
        return replace(self, periods=tuple(filter(predicate, self.periods)))

    @property
    def first_week(self) -> Week:
        return min(
            (period.weeks[0] for period in self.periods),
            default=Week.of(self.first_month),
        )

    @property
    def last_week(self) -> Week:
        return max(
            (period.weeks[-1] for period in self.periods),
            default=self.first_week.shifted(-1),
        )

    @property
    def weeks(self) -> list[Week]:
        return self.first_week.through(self.last_week)

    @property
    def units(self) -> DataFrame:
        return filter_by_scope(known_units(self.snapshot), country=self.country)

    def with_periods_described(self, df: DataFrame) -> DataFrame:
        """Add period bounds, flags and labels, looked up by ``month`` and ``week_key``."""
        months = self._months
        week_keys = sorted({period.week_key for period in self.periods})
        attributes = {
            (period.month, period.week_key): self._describe(period)
            for period in self.periods
        }
        lookup = typed_literal(
            [attributes.get((m, key)) for m in months for key in week_keys],
            f"array<struct<{_PERIOD_FIELDS}>>",
        )
        key_index = f"INT(array_position({typed_literal(week_keys, 'array<string>')}, week_key)) - 1"
        lookup_index = f"{self._position('month')} * {len(week_keys)} + {key_index}"
        return df.selectExpr("*", f"inline(array(get({lookup}, {lookup_index})))")

    def over_periods(self, weekly_df: DataFrame) -> DataFrame:
        """Explode each row to the periods containing its ``week`` index: at most eight week sets and one quarter."""
        return weekly_df.selectExpr("*", self.periods_of_week)

    @property
    def periods_of_week(self) -> str:
        """The SQL generator expression used by ``over_periods``."""
        periods_by_week = {week: [] for week in self.weeks}
        for period in self.periods:
            for week in period.weeks:
                periods_by_week[week].append(
                    {**_period_key(period), "is_last_week": week == period.weeks[-1]}
                )
        return _lookup_period_fields(
            list(periods_by_week.values()),
            "is_last_week boolean",
            f"week - {self.first_week.index}",
        )

    def over_month_periods(self, monthly_df: DataFrame) -> DataFrame:
        """Explode each row to the periods that overlap its ``month``.

        ``own_weeks`` is how many of the period's ``n_weeks`` fall in that month.
        """
        periods_by_month = [
            [
                {
                    **_period_key(period),
                    "n_weeks": len(period.weeks),
                    "own_weeks": overlap_weeks,
                }
                for period in self.periods
                if (overlap_weeks := sum(week.month == month for week in period.weeks))
            ]
            for month in self._months
        ]
        filtered_df = monthly_df.filter(
            within("month", self.first_week.month, self.last_week.month)
        )
        periods_expr = _lookup_period_fields(
            periods_by_month,
            "n_weeks tinyint, own_weeks tinyint",
            self._position("own_month"),
        )
        return filtered_df.withColumnRenamed("month", "own_month").selectExpr(
            "*", periods_expr
        )

    def over_quarter_periods(self, quarterly_df: DataFrame) -> DataFrame:
        """Explode each place row to the periods in its ``quarter`` index, with each period's weeks as bitmasks."""
        first_quarter, last_quarter = (
            week.index // WEEKS_IN_QUARTER for week in (self.first_week, self.last_week)
        )
        periods_by_quarter = [
            [
                {
                    **_period_key(period),
                    "all_weeks": _week_bitmask(period.weeks),
                    "final_week": _week_bitmask(period.weeks[-1:]),
                    "wednesdays": period.wednesdays,
                }
                for period in self.periods
                if period.weeks[0].index // WEEKS_IN_QUARTER == quarter
            ]
            for quarter in range(first_quarter, last_quarter + 1)
        ]
        periods_expr = _lookup_period_fields(
            periods_by_quarter,
            "all_weeks int, final_week int, wednesdays int",
            f"INT(quarter) - {first_quarter}",
        )
        return _repartition_by_place_and_quarter(quarterly_df).selectExpr(
            "*", periods_expr
        )

    @property
    def _months(self) -> list[date]:
        return months_between(self.first_week.month, self.last_week.month)

    def _position(self, month: str) -> str:
        """Return a SQL expression for the zero-based index of the ``month`` column in ``_months``."""
        return f"INT(months_between({month}, {literal(self.first_week.month)}))"

    def _describe(self, period: Period) -> dict:
        return {
            "n_weeks": len(period.weeks),
            "period_start": period.start,
            "period_end": period.end,
            "wednesdays": period.wednesdays,
            "last_week": period.weeks[-1].index,
            "is_complete": period.end < self.snapshot.today,
            "is_whole_month": period.is_whole_month,
            "is_single_week": period.is_single_week,
            "is_quarter": period.is_quarter,
            "period_label": period.label,
            "month_label": f"{period.month:%B %Y}",
        }


def _period_key(period: Period) -> dict:
    return {"month": period.month, "week_key": period.week_key}


def _week_bitmask(weeks: Collection[Week]) -> int:
    return sum(1 << week.index % WEEKS_IN_QUARTER for week in weeks)


def _repartition_by_place_and_quarter(df: DataFrame) -> DataFrame:
    """Co-locate rows by place and quarter before exploding them to periods.

    The exploded rows are then partially aggregated within the same task and are never shuffled. Unlike a plain
    repartition, the rebalance hint splits skewed partitions, which every country-level place produces.
    """
    return df.hint("rebalance", *PLACE_KEYS, "quarter")


def _lookup_period_fields(
    periods: list[list[dict]], fields_ddl: str, index_expr: str
) -> str:
    lookup = typed_literal(
        periods, f"array<array<struct<month date, week_key string, {fields_ddl}>>>"
    )
    return f"inline(get({lookup}, {index_expr}))"


def period_spine(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return a dense grid of every place and reporting period this year, with bounds, flags and labels."""
    columns = """parent manager region n_units n_weeks period_start period_end wednesdays is_complete is_whole_month
        period_label"""
    grid = Grid.year_to_date(Snapshot(spark, data_dir, today))
    place_units_df = explode_to_places(units_with_region(grid.snapshot))
    places_df = place_units_df.groupBy(
        *PLACE_KEYS, *aliased_columns(**TERRITORY_ATTRIBUTES)
    ).agg(*aliased_columns(**PLACE_ATTRIBUTES))
    calendar = typed_literal(
        list(map(_period_key, grid.periods)),
        "array<struct<month date, week_key string>>",
    )
    spine_df = grid.with_periods_described(
        places_df.selectExpr("*", f"inline({calendar})")
    )
    return cast_report_types(spine_df, [*PLACE_PERIOD_KEYS, *columns.split()])
