"""Monthly sales officer performance against their share of the unit's target, prorated by days available."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import (
    value_at_max_weight,
    sum_columns,
    sum_where_or_zero,
)
from trowel.functions.calendar import month_label, month_of
from trowel.functions.countries import ESTABLISHMENT
from trowel.functions.expressions import (
    literal,
    aliased_columns,
    is_in,
    only_if,
    named_struct,
)
from trowel.functions.numbers import safe_divide
from trowel.functions.products import IS_RETAIL, IS_SCORED
from trowel.functions.text import contains_any
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import cast_report_types, derive
from trowel.periods import month_start
from trowel.plans.agents.staff import (
    STAFF_COLUMNS,
    explode_active_months,
    territory_sales,
    with_tenure,
)
from trowel.plans.core.contracts import sales_contracts, null_if_before_signing
from trowel.plans.core.people import get_person_names
from trowel.plans.core.targets import sales_branch_targets, territory_targets
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_SOLD_IN_MONTH = f"{month_of('signed')} = month"
_COLLECTED_IN_MONTH = f"{month_of('collected')} = month"
_STAFF_DETAIL_COLUMNS = """cso_phone hire_date employee_status position days_available month_days month_label is_current_month
    establishment""".split()


def _aggregate_seller_months(
    snapshot: Snapshot,
    contracts: DataFrame,
    unit_column: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``measures`` by seller and active month, adding tenure and the most frequent sales location.

    ``usual`` holds the ``unit_column`` value and district with the most contracts that month. ``home`` holds the same
    across all of the seller's contracts.
    """
    location_aggs = {
        "votes": "count(*)",
        "site": only_if(
            f"{unit_column} IS NOT NULL",
            named_struct(name=unit_column, district="min(district)"),
        ),
    }
    top_location = value_at_max_weight("site", "votes")
    seller_months = (
        explode_active_months(
            derive(contracts, sqme="round(sqme, 1)"),
            ["signed", "collected"],
            snapshot.today,
        )
        .groupBy("cso_id", "month", unit_column)
        .agg(*aliased_columns(**measures, **location_aggs, country="min(country)"))
        .groupBy("cso_id", "month")
        .agg(
            *aliased_columns(
                **sum_columns(measures), usual=top_location, country="min(country)"
            )
        )
    )
    home_locations = (
        contracts.groupBy("cso_id", unit_column)
        .agg(*aliased_columns(**location_aggs))
        .groupBy("cso_id")
        .agg(*aliased_columns(home=top_location))
    )
    enriched_months = derive(
        seller_months.join(home_locations, "cso_id", "left"),
        is_away_from_home="(usual.name != home.name) <=> TRUE",
        establishment=ESTABLISHMENT,
        month_label=month_label("month"),
        is_current_month=f"month = {literal(month_start(snapshot.today))}",
    )
    return with_tenure(snapshot, enriched_months)


def _score_against_standards(seller_months: DataFrame) -> DataFrame:
    """Prorate the unit's targets by planned headcount and days available, then compute actual-to-target ratios."""

    def prorate(target: str, uplift: float = 1) -> str:
        return safe_divide(
            f"{target} * {uplift} * TINYINT(days_available)",
            "establishment * month_days",
        )

    return derive(
        seller_months,
        min_sales_contracts=prorate("build_target", config.SALES_UPLIFT),
        min_coll_contracts=prorate("build_target"),
        min_sales_sqme=prorate("sqme_target", config.SALES_UPLIFT),
        min_coll_sqme=prorate("sqme_target"),
        pct_sales_productivity=safe_divide("contracts_sold", "min_sales_contracts"),
        pct_coll_productivity=safe_divide("contracts_collected", "min_coll_contracts"),
        pct_sales_sqme_productivity=safe_divide("sqme_sold", "min_sales_sqme"),
        pct_coll_sqme_productivity=safe_divide("sqme_collected", "min_coll_sqme"),
    )


def _with_territory_targets(snapshot: Snapshot, seller_months: DataFrame) -> DataFrame:
    """Join territory targets, falling back to the next month's when no territory has targets for a month."""
    join_keys = {"country": "country", "territory": "unit", "target_month": "month"}
    targets = territory_targets(snapshot).select(
        *aliased_columns(**join_keys, is_targeted="TRUE"),
        "manager",
        "build_target",
        "sqme_target",
    )
    target_month_lookup = (
        targets.selectExpr(
            "target_month",
            "explode(array(target_month, add_months(target_month, -1))) AS month",
        )
        .groupBy("month")
        .agg(*aliased_columns(nearest="min(target_month)"))
    )
    with_target_month = derive(
        join_aggregate(seller_months, target_month_lookup, ["month"]),
        target_month="coalesce(nearest, month)",
    )
    return join_aggregate(with_target_month, targets, list(join_keys))


def territory_performance(snapshot: Snapshot) -> DataFrame:
    """Compute monthly seller performance for Rwanda. Paint counts towards area, unlike in the branch countries."""
    measures = {
        "contracts_sold": f"count_if({_SOLD_IN_MONTH} AND is_job)",
        "contracts_collected": f"count_if({_COLLECTED_IN_MONTH} AND is_job)",
        "sqme_sold": sum_where_or_zero("sqme", _SOLD_IN_MONTH),
        "sqme_collected": sum_where_or_zero("sqme", _COLLECTED_IN_MONTH),
        "sold_missing_sqm": f"count_if({_SOLD_IN_MONTH} AND NOT has_area)",
    }
    seller_months = derive(
        _aggregate_seller_months(
            snapshot, territory_sales(snapshot), "territory", measures
        ),
        territory="usual.name",
        district="usual.district",
        home_territory="home.name",
        home_district="home.district",
        is_outside_assigned_district="(district != assigned_district) <=> TRUE",
    )
    return derive(
        _score_against_standards(_with_territory_targets(snapshot, seller_months)),
        has_targets="is_targeted <=> TRUE",
    )


def _branch_measures() -> dict[str, str]:
    """Build the aggregate expressions for branch performance.

    Floors and plaster are scored, while paint and donations are counted separately. The ``_all`` measures include
    contracts of every phase.
    """
    is_scored = f"{IS_SCORED} AND NOT is_donated"
    is_paint = "product = 'Paint' AND NOT is_donated"
    conditions = {
        "contracts_sold": f"{_SOLD_IN_MONTH} AND {is_scored}",
        "contracts_collected": f"{_COLLECTED_IN_MONTH} AND {is_scored}",
        "paint_sold": f"{_SOLD_IN_MONTH} AND {is_paint}",
        "paint_collected": f"{_COLLECTED_IN_MONTH} AND {is_paint}",
        "donated": f"{_SOLD_IN_MONTH} AND is_donated",
    }
    is_scored_sale = conditions["contracts_sold"]
    is_floor_sale = f"{conditions['contracts_sold']} AND product = 'Floor'"
    return {
        **{
            name: f"count_if({condition} AND is_job)"
            for name, condition in conditions.items()
        },
        **{
            f"{name}_all": f"count_if({condition})"
            for name, condition in conditions.items()
        },
        "floor_sold": f"count_if({is_floor_sale} AND is_job)",
        "plaster_sold": f"count_if({is_scored_sale} AND product = 'Plaster' AND is_job)",
        "sqme_sold": sum_where_or_zero("sqme", is_scored_sale),
        "sqme_collected": sum_where_or_zero("sqme", conditions["contracts_collected"]),
        "floor_sqme_sold": sum_where_or_zero("sqme", is_floor_sale),
        "value_sold": sum_where_or_zero("value", is_scored_sale),
        "paint_m2": sum_where_or_zero("area", conditions["paint_sold"]),
        "paint_sqme": sum_where_or_zero("sqme", conditions["paint_sold"]),
        "paint_collected_sqme": sum_where_or_zero(
            "sqme", conditions["paint_collected"]
        ),
        "paint_value": sum_where_or_zero("value", conditions["paint_sold"]),
    }


def branch_performance(snapshot: Snapshot) -> DataFrame:
    """Compute monthly seller performance for Uganda and Kenya, using the country recorded on the contract.

    Plaster counts as collected at the 75% payment milestone here.
    """
    collection_date = "coalesce(IF(product = 'Floor', d50, NULL), IF(product = 'Paint', NULL, d75), d100)"
    contracts = derive(
        sales_contracts(snapshot)
        .filter(
            f"is_open AND signed IS NOT NULL AND cso_id IS NOT NULL AND {IS_RETAIL}"
        )
        .filter(is_in("own_country", config.BRANCH_COUNTRIES)),
        country="own_country",
        collected=null_if_before_signing(collection_date),
        is_donated=f"value <= 0 OR {contains_any('product_text', [config.DONATION_KEYWORD])}",
    )
    seller_months = derive(
        _aggregate_seller_months(
            snapshot, contracts, "sales_branch", _branch_measures()
        ),
        branch="usual.name",
    )
    targets = derive(sales_branch_targets(snapshot), is_targeted="TRUE")
    return derive(
        _score_against_standards(
            join_aggregate(seller_months, targets, ["country", "branch", "month"])
        ),
        has_targets="is_targeted <=> TRUE",
        branch="coalesce(branch, 'Unassigned')",
        home_branch="coalesce(home.name, 'Unassigned')",
    )


def agent_monthly_territory(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each Rwandan sales officer's monthly sales and collections against target.

    An officer's target is a prorated fifth of the territory's. The published view adds their staff record, districts
    and manager.
    """
    measure_columns = """territory home_territory is_away_from_home contracts_sold contracts_collected sqme_sold sqme_collected
        target_month min_sales_contracts min_coll_contracts min_sales_sqme min_coll_sqme pct_sales_productivity
        pct_coll_productivity pct_sales_sqme_productivity pct_coll_sqme_productivity"""
    detail_columns = """district home_district assigned_district is_outside_assigned_district manager has_targets
        sold_missing_sqm"""
    columns = ["cso_id", "month", *STAFF_COLUMNS, *measure_columns.split()]
    performance = territory_performance(Snapshot(spark, data_dir, today))
    report = cast_report_types(
        performance, [*columns, *_STAFF_DETAIL_COLUMNS, *detail_columns.split()]
    )
    return publish_view(report, "agent_monthly_territory").selectExpr(*columns)


def agent_monthly_branch(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each Ugandan and Kenyan sales officer's monthly scored area against a prorated share of the branch target.

    The published view adds their staff record, the product breakdown and the counts across all phases.
    """
    snapshot = Snapshot(spark, data_dir, today)
    measure_columns = """is_ranked country branch contracts_sold contracts_collected sqme_sold sqme_collected paint_sold
        donated min_sales_sqme min_coll_sqme pct_sales_sqme_productivity pct_coll_sqme_productivity"""
    detail_columns = """supervisor_name home_branch is_away_from_home has_targets build_target sqme_target min_sales_contracts
        min_coll_contracts pct_sales_productivity pct_coll_productivity"""
    columns = ["cso_id", "month", *STAFF_COLUMNS, *measure_columns.split()]
    breakdown_columns = [name for name in _branch_measures() if name not in columns]
    performance = branch_performance(snapshot)
    with_supervisors = performance.join(
        get_person_names(snapshot, "supervisor"), "supervisor_id", "left"
    )
    publish_view(
        cast_report_types(
            with_supervisors,
            [
                *columns,
                *_STAFF_DETAIL_COLUMNS,
                *detail_columns.split(),
                *breakdown_columns,
            ],
        ),
        "agent_monthly_branch",
    )
    return cast_report_types(performance, columns)


def agent_product_mix(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each Ugandan and Kenyan sales officer's monthly volume by product, for jobs and all contract phases."""
    performance = branch_performance(Snapshot(spark, data_dir, today))
    return cast_report_types(performance, ["cso_id", "month", *_branch_measures()])
