"""Monthly builds against target for territories and branches. Each report follows its own bonus scheme's rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where_or_zero
from trowel.functions.calendar import month_label, month_of
from trowel.functions.countries import ESTABLISHMENT, IN_TERRITORY_COUNTRY
from trowel.functions.expressions import literal, aliased_columns, is_in
from trowel.functions.numbers import to_decimal, safe_divide
from trowel.functions.products import IS_RETAIL, IS_SCORED, weighted_area
from trowel.functions.text import contains_any, trim_to_null
from trowel.operators.reshape import cast_report_types, derive, fill_nulls_with_zero
from trowel.periods import month_end
from trowel.plans.core.contracts import placed_contracts, sales_contracts
from trowel.plans.core.labour import IS_NOT_DELETED
from trowel.plans.core.targets import sales_branch_targets, territory_targets
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_TERRITORY_MONTH_KEYS = ["country", "territory", "month"]
_BRANCH_MONTH_KEYS = ["country", "branch", "month"]


def _territory_builds(snapshot: Snapshot) -> DataFrame:
    # This scheme predates the product classes: a product whose text is null or contains "floor" is weighted as a floor.
    sqme = weighted_area(
        "area", f"product_text IS NULL OR {contains_any('product_text', ['floor'])}"
    )
    return (
        placed_contracts(snapshot)
        .filter(
            f"is_open AND is_job AND {IN_TERRITORY_COUNTRY} AND territory IS NOT NULL"
        )
        .filter(f"completed <= {literal(month_end(snapshot.today))}")
        .groupBy("country", "territory", *aliased_columns(month=month_of("completed")))
        .agg(
            *aliased_columns(
                builds_completed="count(*)",
                sqme_built=f"round(sum({sqme}))",
                built_in="min(district)",
            )
        )
    )


def _territory_masons(snapshot: Snapshot) -> DataFrame:
    return (
        derive(
            snapshot.table("timesheets"),
            territory=trim_to_null("territory"),
            month=month_of("end_date"),
        )
        .filter(
            f"{IS_NOT_DELETED} AND {IN_TERRITORY_COUNTRY} AND mason_id IS NOT NULL AND territory IS NOT NULL"
        )
        .filter(f"end_date <= {literal(month_end(snapshot.today))}")
        .groupBy(*_TERRITORY_MONTH_KEYS)
        .agg(
            *aliased_columns(
                masons_active="count(DISTINCT mason_id)",
                mason_sqm=f"round(sum({to_decimal('sqm')}))",
            )
        )
    )


def territory_capacity_monthly(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return monthly builds, distinct masons and productivity for each Rwandan territory, with or without targets.

    The mason shortfall is signed in this report, so a surplus is negative.
    """
    snapshot = Snapshot(spark, data_dir, today)
    activity_df = _territory_builds(snapshot).join(
        _territory_masons(snapshot), _TERRITORY_MONTH_KEYS, "full"
    )
    actuals_df = fill_nulls_with_zero(
        activity_df, ["builds_completed", "sqme_built", "masons_active", "mason_sqm"]
    )
    targets_df = territory_targets(snapshot).selectExpr(
        "* EXCEPT (district)", "unit AS territory"
    )
    monthly_df = derive(
        actuals_df.join(targets_df, _TERRITORY_MONTH_KEYS, "left"),
        month_label=month_label("month"),
        district="coalesce(built_in, 'Unassigned')",
        has_targets="unit IS NOT NULL",
        min_masons="min_productive_masons",
        min_csos=f"DOUBLE({ESTABLISHMENT})",
        masons_short="min_masons - masons_active",
        pct_of_build_target=safe_divide("builds_completed", "build_target"),
        builds_per_mason=safe_divide("builds_completed", "masons_active"),
        pct_build_productivity=safe_divide(
            "builds_per_mason", "min_build_productivity"
        ),
    )
    columns = """territory month builds_completed sqme_built masons_active mason_sqm has_targets build_target min_masons
        masons_short pct_of_build_target builds_per_mason pct_build_productivity""".split()
    detail_columns = [
        "month_label",
        "district",
        "manager",
        "sqme_target",
        "min_build_productivity",
        "min_csos",
    ]
    return publish_view(
        cast_report_types(monthly_df, [*columns, *detail_columns]),
        "territory_capacity_monthly",
    ).selectExpr(*columns)


def branch_builds_monthly(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return monthly builds, area and targets for Ugandan and Kenyan branches, including months with no builds.

    Contracts are grouped by their own country and sales branch, as in the sellers' bonus scheme. Paint has no target
    and is reported separately from the scored products.
    """
    snapshot = Snapshot(spark, data_dir, today)
    cutoff_date = literal(month_end(today))
    measures = {}
    for prefix, condition in {
        "builds": IS_SCORED,
        "paint_builds": "product = 'Paint'",
    }.items():
        measures[prefix] = f"count_if({condition} AND is_job)"
        measures[f"{prefix}_all"] = f"count_if({condition})"
        measures[f"{prefix}_sqme"] = f"round({sum_where_or_zero('sqme', condition)}, 1)"

    branch = "coalesce(sales_branch, 'Unassigned')"
    builds_df = (
        sales_contracts(snapshot)
        .filter(f"is_open AND {IS_RETAIL} AND completed <= {cutoff_date}")
        .filter(is_in("own_country", config.BRANCH_COUNTRIES))
        .groupBy(
            *aliased_columns(
                country="own_country", branch=branch, month=month_of("completed")
            )
        )
        .agg(*aliased_columns(**measures))
    )
    targets_df = derive(
        sales_branch_targets(snapshot).filter(f"month <= {cutoff_date}"),
        is_targeted="TRUE",
    )
    joined_df = fill_nulls_with_zero(
        builds_df.join(targets_df, _BRANCH_MONTH_KEYS, "full"), measures
    )
    monthly_df = derive(
        joined_df, has_targets="is_targeted <=> TRUE", month_label=month_label("month")
    )
    columns = [
        *_BRANCH_MONTH_KEYS,
        *measures,
        "build_target",
        "sqme_target",
        "has_targets",
    ]
    return publish_view(
        cast_report_types(monthly_df, [*columns, "month_label"]),
        "branch_builds_monthly",
    ).selectExpr(*columns)
