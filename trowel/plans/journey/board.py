"""Journey board: staged contracts aggregated by bucket and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import pivot_sums, sum_columns, sum_where_or_zero
from trowel.functions.countries import IN_OPERATING_COUNTRY, IN_TERRITORY_COUNTRY
from trowel.functions.expressions import (
    case_when_label,
    literal,
    aliased_columns,
    is_in,
    only_if,
    within,
)
from trowel.functions.numbers import safe_divide
from trowel.operators.ordering import histogram_median
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.operators.series import series_window_sql
from trowel.periods import month_end, month_start
from trowel.plans.core.hierarchy import PLACE_KEYS, Scope
from trowel.plans.core.inspections import visits
from trowel.plans.journey.stages import (
    APP_BUCKETS,
    filter_by_search,
    staged_contracts,
    with_contacts,
)
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_BUILDING_BUCKET = 6
_IS_IN_PROGRESS = f"{is_in('stage_code', 'FGHIJ')} AND unit IS NOT NULL"
_STEP_TRACKS = {"compaction": "floor", "screed": "floor", "prior_paint": "wall"}
_CARD_AGGREGATES = {
    "contracts": "count(*)",
    "sqme": "sum(sqme)",
    "owed": "sum(outstanding_amount)",
    "zero_paid": "count_if(is_zero_paid)",
    "waiting_on_materials": "count_if(stage_code = 'C')",
}
_AGE_BANDS = {
    "days_0_30": "days_in_stage <= 30",
    "days_31_60": within("days_in_stage", 31, 60),
    "days_61_90": within("days_in_stage", 61, 90),
    "days_over_90": "days_in_stage > 90",
    "days_unknown": "days_in_stage IS NULL",
}


def _aggregate_card_metrics(
    contracts_df: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Aggregate board card metrics by ``group_keys``.

    The median is computed from a histogram of whole days, whose size is bounded by the date range.
    """
    histogram_df = contracts_df.groupBy(*group_keys, "days_in_stage").agg(
        *aliased_columns(**_CARD_AGGREGATES, dated="count(days_in_stage)")
    )
    cumulative_df = derive(
        histogram_df,
        running=f"sum(dated) {series_window_sql(group_keys, 'days_in_stage')}",
        group_total=f"sum(dated) OVER (PARTITION BY {', '.join(group_keys)})",
    )
    age_band_aggs = {
        band: sum_where_or_zero("contracts", condition)
        for band, condition in _AGE_BANDS.items()
    }
    card_aggs = aliased_columns(
        **sum_columns(_CARD_AGGREGATES),
        median_days=histogram_median("days_in_stage"),
        **age_band_aggs,
    )
    return cast_report_types(cumulative_df.groupBy(*group_keys).agg(*card_aggs))


def stage_aging(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return contract volume, outstanding balance, exact median days in stage and age bands by country and bucket.

    ``country``, ``branch`` and ``territory`` optionally filter the contracts to one location.
    """
    staged_df = Scope(country, branch, territory).keep(
        staged_contracts(Snapshot(spark, data_dir, today))
    )
    return _aggregate_card_metrics(
        staged_df.filter("app_bucket IS NOT NULL"), ["country", "app_bucket"]
    )


def assign_contracts_to_cards(snapshot: Snapshot, scope: Scope) -> DataFrame:
    """Return the staged contracts in ``scope``, with one row per contract and assigned ``card``.

    ``card`` is the bucket number, except for in-progress houses, which are grouped by their pending step.
    """
    staged_df = scope.keep(staged_contracts(snapshot)).filter(
        f"{IN_OPERATING_COUNTRY} AND app_bucket IS NOT NULL"
    )
    card_variants = [
        {"card": f"STRING(nullif(app_bucket, {_BUILDING_BUCKET}))"},
        {"card": only_if(_IS_IN_PROGRESS, "awaited")},
    ]
    return explode_variants(
        _with_pending_step(snapshot, staged_df), ["*"], card_variants
    ).filter("card IS NOT NULL")


def journey_board(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    search: str = "",
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Publish card metrics for each territory, branch and country, with in-progress houses split by pending step.

    Medians are computed separately for each location. A house from a prior year appears on both the old-work card and
    the card for its pending step. ``search`` applies the same filter as in ``journey_card_list``, which lists the
    contracts counted on a card.
    """
    snapshot = Snapshot(spark, data_dir, today)
    scope = Scope(country, branch, territory)
    card_contracts_df = assign_contracts_to_cards(snapshot, scope)
    filtered_df = (
        filter_by_search(with_contacts(snapshot, card_contracts_df), search)
        if search
        else card_contracts_df
    )
    return publish_view(
        _aggregate_card_metrics(scope.spread(filtered_df), [*PLACE_KEYS, "card"]),
        "journey_board",
    )


def stage_matrix(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Pivot each location's contract count and weighted area by journey bucket, with totals for each country."""
    location_expr = (
        f"coalesce(IF({IN_TERRITORY_COUNTRY}, territory, branch), 'Unassigned')"
    )
    bucket_totals_df = (
        staged_contracts(Snapshot(spark, data_dir, today))
        .filter(f"{IN_OPERATING_COUNTRY} AND app_bucket IS NOT NULL")
        .groupBy("country", "app_bucket", *aliased_columns(own_place=location_expr))
        .agg(*aliased_columns(contracts="count(*)", sqme="sum(sqme)"))
    )
    row_variants = [
        {"place": group_expr, "measure": literal(measure), "figure": measure}
        for group_expr in ("own_place", "NULL")
        for measure in ("contracts", "sqme")
    ]
    bucket_aggs = pivot_sums(
        "app_bucket", "figure", {f"bucket_{bucket}": bucket for bucket in APP_BUCKETS}
    )
    grouped = explode_variants(
        bucket_totals_df, ["country", "app_bucket"], row_variants
    ).groupBy("country", "place", "measure")
    return cast_report_types(
        grouped.agg(
            *aliased_columns(
                is_total="place IS NULL", **bucket_aggs, total="sum(figure)"
            )
        )
    )


def backlog_cover(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each branch's backlog of paid, unstarted work and the estimated months needed to clear it.

    Throughput varies widely between branches, so the estimate uses each branch's build rate over the last three full
    months. ``months_of_work`` is null for branches with no builds in that period.
    """
    is_backlog = "stage_code IN ('C', 'D')"
    in_lookback_period = within(
        "completed",
        month_start(today, -config.BUILD_RATE_MONTHS),
        month_end(month_start(today, -1)),
    )
    recent_area_expr = sum_where_or_zero(
        "sqme", f"stage_code = 'L' AND {in_lookback_period}"
    )
    backlog_df = (
        staged_contracts(Snapshot(spark, data_dir, today))
        .filter(IN_OPERATING_COUNTRY)
        .groupBy("country", "branch")
        .agg(
            *aliased_columns(
                contracts=f"count_if({is_backlog})",
                sqme_waiting=sum_where_or_zero("sqme", is_backlog),
                oldest_days=f"max(days_in_stage) FILTER (WHERE {is_backlog})",
                monthly_rate=safe_divide(
                    recent_area_expr, literal(config.BUILD_RATE_MONTHS)
                ),
            )
        )
    )
    return cast_report_types(
        derive(
            backlog_df.filter("contracts > 0"),
            months_of_work=safe_divide("sqme_waiting", "monthly_rate"),
        )
    )


def unit_funnel(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Aggregate each unit's contracts into the four phases that managers track, from unpaid to finished this month."""
    phase_conditions = {
        "Sold, not paid": is_in("stage_code", "AB"),
        "Paid, not started": is_in("stage_code", "CD"),
        "In progress": is_in("stage_code", "FGHIJK"),
        "Finished this month": f"stage_code = 'L' AND completed >= {literal(month_start(today))}",
    }
    funnel_df = (
        derive(
            staged_contracts(Snapshot(spark, data_dir, today)),
            phase=case_when_label(phase_conditions),
        )
        .filter(f"{IN_OPERATING_COUNTRY} AND phase IS NOT NULL")
        .groupBy("country", "unit", "phase")
        .agg(
            *aliased_columns(
                **_CARD_AGGREGATES, over_30_days="count_if(days_in_stage > 30)"
            )
        )
    )
    return cast_report_types(funnel_df)


def _with_pending_step(snapshot: Snapshot, houses_df: DataFrame) -> DataFrame:
    """Add ``awaited``: the first inspection on the house's track that has not passed, or delivery if none remain."""
    passed_step_aggs = {
        f"{name}_passed": f"bool_or(step = {literal(step)})"
        for name, step in config.BUILD_STEPS.items()
    }
    passed_steps_df = (
        visits(snapshot.table("inspections"), snapshot.today)
        .filter("passed AND step IS NOT NULL")
        .groupBy("contract_id")
        .agg(*aliased_columns(**passed_step_aggs))
    )
    pending_conditions = {
        name: f"track = {literal(track)} AND NOT {name}_passed <=> TRUE"
        for name, track in _STEP_TRACKS.items()
    }
    return derive(
        houses_df.join(passed_steps_df, "contract_id", "left"),
        awaited=case_when_label(pending_conditions, otherwise="delivery"),
    )


def _get_in_progress_houses(snapshot: Snapshot) -> DataFrame:
    return _with_pending_step(
        snapshot,
        staged_contracts(snapshot).filter(
            f"{_IS_IN_PROGRESS} AND {IN_OPERATING_COUNTRY}"
        ),
    )


def waiting_houses(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """List each in-progress house with its pending inspection or delivery, for use by territory leads."""
    columns = (
        "contract_id country unit mason_id customer_name awaited started days_in_stage"
    )
    return cast_report_types(
        _get_in_progress_houses(Snapshot(spark, data_dir, today)), columns.split()
    )


def waiting_for(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count each unit's in-progress houses by pending inspection or delivery."""
    pending_step_aggs = {
        name: f"count_if(awaited = {literal(name)})"
        for name in (*_STEP_TRACKS, "delivery")
    }
    houses_df = _get_in_progress_houses(Snapshot(spark, data_dir, today))
    return houses_df.groupBy("country", "unit").agg(
        *aliased_columns(**pending_step_aggs, started="count(*)")
    )
