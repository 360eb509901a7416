"""Scorecard reports for the weekly operations meeting. Each job computes only the periods it reports on."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import literal, only_if, within
from trowel.functions.numbers import round_score
from trowel.operators.ordering import top_n_per_group
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.periods import Period, Week, month_start, year_start
from trowel.plans.core.hierarchy import PLACE_KEYS
from trowel.plans.scorecard.card import build_funnel_metrics
from trowel.plans.scorecard.grid import Grid
from trowel.sources.snapshot import Snapshot

_TREND_MEASURES = """period_start pct_of_sqme_target pct_of_sales_target pct_of_coll_target masons_on_timesheet
    earnings_per_mason csos_active contracts_per_cso""".split()
_MONTHLY_STAFFING_COLUMNS = ["min_masons", "min_csos", "masons_to_hire", "csos_short"]

_IS_TERRITORY = "level = 'territory'"
TERRITORY_LISTS = (
    {
        "list_name": "'sales'",
        "score": only_if(
            _IS_TERRITORY, "(pct_of_sales_target + pct_of_coll_target) / 2"
        ),
    },
    {
        "list_name": "concat('builds ', region)",
        "score": only_if(_IS_TERRITORY, "pct_of_sqme_target"),
    },
)
_PRODUCTIVITY_LIST = {
    "list_name": "'productivity'",
    "score": only_if(
        "level IN ('district', 'branch')",
        "least(pct_build_productivity, pct_sales_productivity)",
    ),
}


def get_worst_places(
    df: DataFrame, list_specs: Iterable[Mapping[str, str]], size: int
) -> DataFrame:
    """Return the ``size`` lowest-scoring places per country and list, ignoring null names and scores.

    Each entry in ``list_specs`` provides a ``list_name`` and a ``score`` expression.
    """
    scored_df = explode_variants(df, ["*"], list_specs).filter(
        "score IS NOT NULL AND name IS NOT NULL"
    )
    candidates_df = derive(scored_df, standing=round_score("score"))
    return top_n_per_group(
        candidates_df, ["list_name", "country"], ["standing", "name"], size, "position"
    )


def meeting_focus_lists(
    spark: SparkSession,
    data_dir: str,
    size: int = config.MEETING_LIST_SIZE,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return this month's lowest-scoring places for sales and collections, builds per region, and productivity.

    The sales and build lists rank Rwandan territories. The productivity list ranks districts and branches by the lower
    of their mason and seller productivity. Places with a null score are excluded.
    """
    snapshot = Snapshot(spark, data_dir, today)
    current_month = month_start(today)
    grid = Grid.year_to_date(snapshot).keeping(
        lambda period: period.is_whole_month and period.month == current_month
    )
    metrics_df = build_funnel_metrics(grid, "region")
    worst_places_df = get_worst_places(
        metrics_df, [*TERRITORY_LISTS, _PRODUCTIVITY_LIST], size
    )
    return cast_report_types(
        worst_places_df, ["list_name", "country", "position", "name", "score"]
    )


def trend_series(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return chart series for every place: whole months since January, and the last five complete weeks.

    Weekly points use their month's staffing requirements, so one week's headcount is not mistaken for a hiring gap.
    """
    snapshot = Snapshot(spark, data_dir, today)
    start_of_year = year_start(today)
    first_week = Week.of(today).shifted(-config.TREND_WEEKS)
    last_week = Week.of(today).shifted(-1)

    def is_trend_period(period: Period) -> bool:
        return period.is_whole_month or (
            period.is_single_week and first_week <= period.weeks[0] <= last_week
        )

    grid = Grid.of_window(
        snapshot, month=today, first_month=min(start_of_year, first_week.month)
    ).keeping(is_trend_period)
    month_window = f"OVER (PARTITION BY {', '.join(PLACE_KEYS)}, month)"
    staffing_exprs = {
        column: f"max({only_if('is_whole_month', column)}) {month_window}"
        for column in _MONTHLY_STAFFING_COLUMNS
    }
    is_recent_week = (
        f"is_single_week AND {within('last_week', first_week.index, last_week.index)}"
    )
    series_specs = [
        {
            "series": "'month'",
            "point": only_if(
                f"is_whole_month AND month >= {literal(start_of_year)}", "month(month)"
            ),
        },
        {
            "series": "'week'",
            "point": only_if(is_recent_week, f"last_week - {first_week.index} + 1"),
        },
    ]
    points_df = explode_variants(
        derive(build_funnel_metrics(grid), **staffing_exprs), ["*"], series_specs
    )
    return cast_report_types(
        points_df.filter("point IS NOT NULL"),
        [*PLACE_KEYS, "series", "point", *_TREND_MEASURES, *_MONTHLY_STAFFING_COLUMNS],
    )
