"""Distinct headcounts across units, and the overlap caused by masons working in several units."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.calendar import calendar_grains, month_of
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import literal, aliased_columns
from trowel.operators.graphs import connected_components
from trowel.operators.joins import join_aggregate, fill_gaps
from trowel.operators.reshape import cast_report_types, derive, explode_variants
from trowel.periods import year_start
from trowel.plans.core.hierarchy import (
    PLACE_KEYS,
    UNIT_KEYS,
    known_units,
    explode_to_places,
)
from trowel.plans.core.labour import IS_WORK_LINE, aggregate_by_unit
from trowel.session import checkpoint_df
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import materialize

# 2^14 registers: a standard error of 0.8% in at most 16 KB. Low-cardinality sketches use four bytes per mason.
SKETCH_BITS = 14


def _get_work_lines(snapshot: Snapshot) -> DataFrame:
    date_filter = f"start_date <= {literal(snapshot.today)}"
    return snapshot.table("timesheets").filter(
        f"{IS_WORK_LINE} AND {IN_OPERATING_COUNTRY} AND {date_filter}"
    )


def build_mason_sketches(snapshot: Snapshot) -> DataFrame:
    """Return the work line count and a HyperLogLog sketch of mason IDs per known unit and month."""
    group_keys = {"month": month_of("start_date"), "mason_id": "mason_id"}
    return (
        aggregate_by_unit(
            snapshot, _get_work_lines(snapshot), group_keys, {"work_lines": "count(*)"}
        )
        .groupBy(*UNIT_KEYS, "month")
        .agg(
            *aliased_columns(
                work_lines="sum(work_lines)",
                crew=f"hll_sketch_agg(xxhash64(mason_id), {SKETCH_BITS})",
            )
        )
        .join(known_units(snapshot), UNIT_KEYS)
    )


def estimate_headcounts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct masons per place by month, quarter and year, using only ``build_mason_sketches`` output."""
    return (
        explode_variants(
            explode_to_places(sketches_df), ["*"], calendar_grains("month")
        )
        .groupBy(*PLACE_KEYS, "grain", "period_start")
        .agg(
            *aliased_columns(
                work_lines="sum(work_lines)",
                masons="hll_sketch_estimate(hll_union_agg(crew))",
            )
        )
    )


def approx_mason_headcount(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Materialize a mason sketch per unit and month, then estimate rolled-up headcounts from the stored sketches.

    Exact distinct counts are non-additive, so each new place or date range would need another timesheet scan.
    HyperLogLog sketches can be merged, with a standard error below 1%.
    """
    sketches_df = build_mason_sketches(Snapshot(spark, data_dir, today))
    return estimate_headcounts(
        materialize(sketches_df, "mason_crew_sketches", store_dir)
    )


def _get_mason_unit_memberships(snapshot: Snapshot) -> DataFrame:
    """Map masons to their known units this year. Pooled labour IDs are excluded, as they would connect every unit."""
    work_lines_df = _get_work_lines(snapshot).filter(
        f"start_date >= {literal(year_start(snapshot.today))}"
    )
    masons_df = (
        snapshot.table("people")
        .filter("staff_position_c = 'Mason'")
        .selectExpr("id AS mason_id")
    )
    # Rows with the same ID are duplicates and share a site, so per-site distinct counts can be summed.
    memberships_df = (
        aggregate_by_unit(
            snapshot,
            work_lines_df,
            {"mason_id": "mason_id"},
            {"lines": "count(DISTINCT id)"},
        )
        .groupBy(*UNIT_KEYS, "mason_id")
        .agg(*aliased_columns(lines="sum(lines)"))
        .filter(f"lines >= {config.POOL_MIN_LINES}")
        .join(masons_df, "mason_id", "left_semi")
    )
    return join_aggregate(memberships_df, known_units(snapshot), UNIT_KEYS, "left_semi")


def shared_mason_pools(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Group units into pools: the connected components of units that share masons, directly or transitively.

    Each pool is named after its alphabetically first unit. Within a pool, unit headcounts overlap and crews could be
    reassigned. A mason belongs to a unit if they have at least three distinct work lines there this year.
    """
    snapshot = Snapshot(spark, data_dir, today)
    memberships_df = checkpoint_df(_get_mason_unit_memberships(snapshot))
    # An edge from each of a mason's units to their first unit yields the same components as an edge for every pair.
    first_units_df = memberships_df.groupBy("country", "mason_id").agg(
        *aliased_columns(first_unit="min(unit)")
    )
    edges_df = join_aggregate(
        memberships_df, first_units_df, ["country", "mason_id"]
    ).selectExpr(
        "struct(country, unit) AS node", "struct(country, first_unit AS unit) AS other"
    )
    components_df = connected_components(edges_df).selectExpr(
        "node.*", "root.unit AS root"
    )

    def with_pool(df: DataFrame) -> DataFrame:
        return derive(
            join_aggregate(df, components_df, UNIT_KEYS), pool="coalesce(root, unit)"
        )

    pool_keys = ["country", "pool"]
    units_df = with_pool(known_units(snapshot).select(*UNIT_KEYS))
    pool_units_df = units_df.groupBy(*pool_keys).agg(
        *aliased_columns(pool_units="count(*)")
    )
    pool_masons_df = (
        with_pool(memberships_df)
        .groupBy(*pool_keys)
        .agg(*aliased_columns(pool_masons="count(DISTINCT mason_id)"))
    )
    unit_masons_df = memberships_df.groupBy(*UNIT_KEYS).agg(
        *aliased_columns(unit_masons="count(*)")
    )
    report_df = join_aggregate(
        fill_gaps(units_df, UNIT_KEYS, unit_masons_df),
        fill_gaps(pool_units_df, pool_keys, pool_masons_df),
        pool_keys,
    )
    return cast_report_types(
        report_df, [*UNIT_KEYS, "pool", "pool_units", "pool_masons", "unit_masons"]
    )
