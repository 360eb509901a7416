"""Schema definitions and validation for the source tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

# Fivetran soft-deletes rows. Rows with a null _fivetran_deleted flag are untrusted and also excluded.
IS_LIVE = "(_fivetran_deleted = FALSE AND NOT is_deleted <=> TRUE)"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


_DELETE_FLAGS = _columns_of_type("boolean", "is_deleted _fivetran_deleted")
_SYNCED_AT = {"synced_at": "timestamp_ntz"}

_CONTRACTS_SCHEMA = {
    **_columns_of_type(
        "string",
        """id name record_type stage_name type_c phase_c associated_project_status umudugudu_c country_c
        signed_by_employee_c franchisee_mason_building_the_asset_c customer_name customer_phone
        customer_mobile_phone product_interest_c new_product_interest_c pre_house_assessment_result_c
        compaction_evaluation_results_c screed_evaluation_results_c prior_paint_varnish_evaluation_result_c
        final_floor_evaluation_result_c""",
    ),
    **_columns_of_type(
        "double",
        """total_square_meters_c total_payment_amount_c total_cash_paid_c x_50_cso_commission_rw_c
        x_100_cso_commission_rw_c""",
    ),
    **_columns_of_type(
        "date",
        """customer_signed_date_c close_date dp_date_c last_payment_date_c date_50_of_total_payment_is_made_c
        seventyfive_payment_made_c date_100_of_total_payment_is_made_c date_materials_confirmed_c
        actual_construction_start_date_c insecticide_movement_date_c anti_termite_movement_date_c
        varnish_movement_date_c plaster_paint_movement_date_c date_associated_project_completed_c
        pre_house_evaluation_date_c compaction_evaluation_date_c max_screed_evaluation_date_c
        final_evaluation_date_c""",
    ),
    "build_on_time": "bigint",
    **_columns_of_type("boolean", "materials_available_c _fivetran_deleted"),
    "created_date": "timestamp_ntz",
    **_SYNCED_AT,
}

SCHEMAS: dict[str, dict[str, str]] = {
    "contracts": _CONTRACTS_SCHEMA,
    "contract_changes": {"change_id": "bigint", **_CONTRACTS_SCHEMA},
    "locations": _columns_of_type(
        "string", "id type_c country_c district_c branch_c sector_c territory_c"
    ),
    "people": {
        **_columns_of_type(
            "string",
            "id name phone mobile_phone employee_status_c staff_position_c work_location_c employee_s_supervisor_c",
        ),
        "hire_date_c": "date",
    },
    "payment_plans": {
        **_columns_of_type("string", "id opportunity_c"),
        **_DELETE_FLAGS,
    },
    "instalments": {
        **_columns_of_type("string", "id payment_c status_c"),
        "date_paid_c": "date",
        "installment_amount_c": "double",
        **_DELETE_FLAGS,
        **_SYNCED_AT,
    },
    "timesheets": {
        **_columns_of_type(
            "string",
            "id opportunity_id mason_id mason country district territory location_id status",
        ),
        **_columns_of_type("date", "start_date end_date"),
        **_columns_of_type("double", "amount_of_payment sqm"),
        **_columns_of_type("boolean", "is_deleted fivetran_deleted"),
        **_SYNCED_AT,
    },
    "inspections": {
        **_columns_of_type(
            "string",
            "id opportunity_name_c record_type type_c evaluator_c decision_c comments_c",
        ),
        "date_c": "date",
        "created_date": "timestamp_ntz",
        **_DELETE_FLAGS,
        **_SYNCED_AT,
    },
    "qa_tasks": {
        **_columns_of_type("string", "id opportunity_id task_type status"),
        "created_on": "date",
    },
    "unit_targets": {
        **_columns_of_type("string", "country unit_name district manager region"),
        "target_date": "date",
        **_columns_of_type(
            "double",
            "build_target sqme_target min_productive_masons min_build_productivity",
        ),
    },
    "budget_plans": {
        **_columns_of_type("string", "country branch metric"),
        "budget_year": "int",
        "by_month": "array<double>",
    },
    "ledger_lines": {
        "line_id": "bigint",
        **_columns_of_type("string", "country branch pl_group memo"),
        "month_start": "date",
        "amount_local": "double",
        **_SYNCED_AT,
    },
}

# Optional month partition columns for large tables, mapped to the date columns they are derived from.
MONTH_PARTITION_COLUMNS = {
    "timesheets": {"start_month": "start_date", "end_month": "end_date"},
    "instalments": {"paid_month": "date_paid_c"},
    "inspections": {"visit_month": "date_c"},
}


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(
        f"`{column}` {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def date_range_predicate(
    table: str, columns: Collection[str], start_expr: str, end_expr: str
) -> str:
    """Build a SQL predicate matching rows of ``table`` with a date between ``start_expr`` and ``end_expr``, inclusive.

    If ``columns`` includes the table's ``MONTH_PARTITION_COLUMNS``, also filter on those to enable partition pruning.
    """
    partition_columns = MONTH_PARTITION_COLUMNS[table]
    date_filter = " OR ".join(
        f"{column} >= {start_expr} AND {column} <= {end_expr}"
        for column in partition_columns.values()
    )
    month_filter = " OR ".join(
        f"{column} >= trunc({start_expr}, 'month') AND {column} <= {end_expr}"
        for column in partition_columns
    )
    return (
        f"({date_filter}) AND ({month_filter})"
        if partition_columns.keys() <= set(columns)
        else f"({date_filter})"
    )


def add_missing_columns(df: DataFrame, table: str) -> DataFrame:
    """Add placeholders for the columns of ``table`` missing from ``df``. They are pruned if unused and raise if read."""
    placeholders = (
        f"CAST(raise_error('{table}.{column} is not among the stored columns') AS {data_type}) AS {column}"
        for column, data_type in SCHEMAS[table].items()
        if column not in df.columns
    )
    return df.selectExpr("*", *placeholders)


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select only the declared columns of ``table``, raising ``SchemaMismatchError`` if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{table}.{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
        for column, data_type in SCHEMAS[table].items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return (
        df
        if len(actual_types) == len(SCHEMAS[table])
        else df.selectExpr(*SCHEMAS[table])
    )
