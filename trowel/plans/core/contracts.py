"""Normalized CRM contracts with product class, weighted area, milestone dates and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import literal, aliased_columns, is_in
from trowel.functions.numbers import decimal_or_zero
from trowel.functions.products import (
    IS_SCORED,
    product_class,
    register_product_class,
    weighted_area,
)
from trowel.operators.reshape import cast_report_types, derive, derive_once
from trowel.plans.core.people import get_person_names, with_supervisor_name
from trowel.plans.core.places import location_places, sales_places
from trowel.sources.snapshot import Snapshot, shared_plan
from trowel.sources.store import materialize

_CRM_FIELDS = {
    "contract_id": "id",
    "contract_name": "name",
    "contract_type": "type_c",
    "location_id": "umudugudu_c",
    "own_country": "country_c",
    "cso_id": "signed_by_employee_c",
    "mason_id": "franchisee_mason_building_the_asset_c",
    "product_text": "coalesce(product_interest_c, new_product_interest_c)",
    "area": decimal_or_zero("total_square_meters_c"),
    "has_area": "total_square_meters_c IS NOT NULL",
    "value": decimal_or_zero("total_payment_amount_c"),
    "cash_paid": decimal_or_zero("total_cash_paid_c"),
    "commission_50": decimal_or_zero("x_50_cso_commission_rw_c"),
    "commission_100": decimal_or_zero("x_100_cso_commission_rw_c"),
    "created": "CAST(created_date AS DATE)",
    "signed": "customer_signed_date_c",
    "deposit": "dp_date_c",
    "last_payment": "last_payment_date_c",
    "d50": "date_50_of_total_payment_is_made_c",
    "d75": "seventyfive_payment_made_c",
    "d100": "date_100_of_total_payment_is_made_c",
    "materials": "date_materials_confirmed_c",
    "construction": "actual_construction_start_date_c",
    "insecticide": "insecticide_movement_date_c",
    "termite": "anti_termite_movement_date_c",
    "varnish": "varnish_movement_date_c",
    "paint": "plaster_paint_movement_date_c",
    "completed": "date_associated_project_completed_c",
    "compaction": "compaction_evaluation_date_c",
    "screed": "max_screed_evaluation_date_c",
    "final_eval": "final_evaluation_date_c",
    "compaction_result": "compaction_evaluation_results_c",
    "screed_result": "screed_evaluation_results_c",
    "prior_paint_result": "prior_paint_varnish_evaluation_result_c",
    "final_result": "final_floor_evaluation_result_c",
    "materials_available": "materials_available_c <=> TRUE",
    "is_live": "_fivetran_deleted = FALSE",
    "is_job": "phase_c <=> '1'",
    "is_contractor": "record_type <=> 'Contractor'",
}

_PASSTHROUGH_FIELDS = """stage_name associated_project_status build_on_time close_date customer_name customer_phone
    customer_mobile_phone""".split()

# Sort key for deduplicating contract versions; the highest is kept. The stored row has no change id, so a change
# record takes precedence when sync times are equal.
VERSION_ORDER = ("synced_at", "change_id")

# The payment milestone required to start building. A floor paid in a single payment may have no 50% date.
GATE_MILESTONE = "coalesce(IF(product = 'Floor', d50, NULL), d100)"


def null_if_before_signing(date_expr: str) -> str:
    """Return SQL that nulls out ``date_expr`` as invalid if it precedes the contract's signing date."""
    return f"IF({date_expr} < signed, NULL, {date_expr})"


def normalize_contracts(raw_contracts: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename CRM contract fields to business names and add the shared derived columns.

    A *job* is a first-phase contract. *Open* contracts are not deleted, lost or leads; *master* contracts are open and
    signed on or after ``RECORDS_SINCE``. ``is_live``, ``is_open`` and ``is_master`` propagate nulls from their inputs,
    which keeps them simple enough for Parquet predicate pushdown.
    """
    field_exprs = (f"{field} AS {name}" for name, field in _CRM_FIELDS.items())
    classified = derive_once(
        raw_contracts, product=product_class(_CRM_FIELDS["product_text"])
    )
    return derive(
        classified.selectExpr(
            *_PASSTHROUGH_FIELDS, *extra_columns, "product", *field_exprs
        ),
        is_open=f"is_live AND NOT {is_in('stage_name', config.NOT_OPEN_STAGES)}",
        is_master=f"is_open AND signed >= {literal(config.RECORDS_SINCE)}",
        is_house="product = 'House'",
        sqme=weighted_area("area", "product = 'Floor'"),
        scored_sqme=f"IF({IS_SCORED}, sqme, 0)",
        collected=null_if_before_signing(GATE_MILESTONE),
    )


@shared_plan
def all_contracts(snapshot: Snapshot) -> DataFrame:
    return normalize_contracts(snapshot.table("contracts"))


@shared_plan
def placed_contracts(snapshot: Snapshot) -> DataFrame:
    """Return all contracts with their location's country, district, territory, branch and unit (null if unmatched)."""
    return all_contracts(snapshot).join(
        location_places(snapshot), "location_id", "left"
    )


@shared_plan
def sales_contracts(snapshot: Snapshot) -> DataFrame:
    """Return ``placed_contracts`` with the sales branch added."""
    return all_contracts(snapshot).join(sales_places(snapshot), "location_id", "left")


def contract_master(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Materialize the curated table of master contracts with location, product class, weighted area and staff names.

    Contracts with no matching location or person are kept, with nulls in those columns.
    """
    snapshot = Snapshot(spark, data_dir)
    sellers = with_supervisor_name(snapshot).selectExpr(
        "id AS cso_id", "name AS cso_name", "supervisor_name"
    )
    master = (
        derive(
            placed_contracts(snapshot).filter("is_master"),
            buildable="coalesce(collected, signed)",
        )
        .join(sellers, "cso_id", "left")
        .join(get_person_names(snapshot, "mason"), "mason_id", "left")
    )
    columns = """contract_id country district territory branch unit product is_job is_contractor sqme value signed
        collected buildable completed cso_id cso_name supervisor_name mason_id mason_name associated_project_status
        build_on_time"""
    return materialize(
        cast_report_types(master, columns.split()), "contract_master", store_dir
    )


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product text in use with its class and contract count, to help detect new spellings.

    Also registers ``product_class(text)`` as a SQL function.
    """
    register_product_class(spark)
    live_contracts = all_contracts(Snapshot(spark, data_dir)).filter("is_live")
    product_counts = live_contracts.groupBy("product_text").agg(
        *aliased_columns(contracts="count(*)")
    )
    return product_counts.selectExpr(
        "product_text", "product_class(product_text) AS product", "contracts"
    )
