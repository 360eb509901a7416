"""Source table profiling and counts of rows that cannot be mapped to a scorecard unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trowel.functions.aggregates import sum_columns
from trowel.functions.countries import IN_OPERATING_COUNTRY
from trowel.functions.expressions import case_when_label, literal, aliased_columns
from trowel.operators.reshape import cast_report_types, union_by_name
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.hierarchy import UNIT_KEYS, known_units
from trowel.plans.core.labour import LINE_PAY, aggregate_by_unit
from trowel.sources.schemas import SCHEMAS
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import publish_view

_DELETE_FLAGS = ("_fivetran_deleted", "fivetran_deleted", "is_deleted")
_ROW_ID_COLUMNS = ("change_id", "line_id", "id")


def _deduplication_keys(columns: list[str]) -> dict[str, str]:
    """Return the grouping expressions used to detect duplicate rows.

    Rows are compared by id and a hash of their values and null positions, which avoids shuffling long comment and
    memo fields. Tables without an id are narrow, so they are compared on all columns.
    """
    id_column = next((column for column in _ROW_ID_COLUMNS if column in columns), None)
    if id_column is None:
        return {column: column for column in columns}
    return {
        id_column: id_column,
        "content": f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})",
    }


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    is_deleted = (
        " OR ".join(flag for flag in _DELETE_FLAGS if flag in df.columns) or "FALSE"
    )
    synced_at = "synced_at" if "synced_at" in df.columns else "NULL"
    return (
        df.groupBy(*aliased_columns(**_deduplication_keys(df.columns)))
        .agg(
            *aliased_columns(
                copies="count(*)",
                deleted=f"count_if({is_deleted})",
                synced=f"max(CAST({synced_at} AS DATE))",
            )
        )
        .agg(
            *aliased_columns(
                table_name=literal(table_name),
                row_count="coalesce(sum(copies), 0)",
                repeated_rows="coalesce(sum(copies - 1), 0)",
                deleted_rows="coalesce(sum(deleted), 0)",
                last_synced="max(synced)",
            )
        )
    )


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source table's schema, publish it as a view, and report size, duplicates, deletes and freshness."""
    snapshot = Snapshot(spark, data_dir)
    return union_by_name(
        *(
            _profile_table(publish_view(snapshot.table(name), name), name)
            for name in SCHEMAS
        )
    )


def unplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contracts and timesheet lines excluded from the scorecards because they match no managed unit.

    Each row is counted once, under the first reason that applies: no country, no unit, or no targets for that unit.
    """
    snapshot = Snapshot(spark, data_dir)
    contract_totals = (
        placed_contracts(snapshot)
        .filter("is_master")
        .groupBy(*UNIT_KEYS)
        .agg(
            *aliased_columns(
                source="'contracts'", row_count="count(*)", amount="sum(value)"
            )
        )
    )
    timesheets = snapshot.table("timesheets").filter("fivetran_deleted = FALSE")
    timesheet_aggs = {
        "source": "'timesheets'",
        "row_count": "count(*)",
        "amount": f"sum({LINE_PAY})",
    }
    reasons = {
        "no country": f"NOT {IN_OPERATING_COUNTRY} <=> TRUE",
        "no unit": "unit IS NULL",
        "unit without targets": "is_known IS NULL",
    }
    totals_by_reason = (
        union_by_name(
            contract_totals, aggregate_by_unit(snapshot, timesheets, {}, timesheet_aggs)
        )
        .join(
            known_units(snapshot).selectExpr(*UNIT_KEYS, "TRUE AS is_known"),
            UNIT_KEYS,
            "left",
        )
        .groupBy(
            "source",
            "country",
            *aliased_columns(reason=case_when_label(reasons, otherwise="placed")),
        )
        .agg(*aliased_columns(**sum_columns(["row_count", "amount"])))
    )
    return cast_report_types(totals_by_reason)
