"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from trowel import crosschecks
from trowel.sources.schemas import SCHEMAS


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict by key, asserting uniqueness. Dates in keys are converted to strings."""
    rows = df.collect()
    row_keys = [
        tuple(str(row[key]) if isinstance(row[key], date) else row[key] for key in keys)
        for row in rows
    ]
    assert len(set(row_keys)) == len(rows), f"{keys} is not a key"
    return {key if len(keys) > 1 else key[0]: row for key, row in zip(row_keys, rows)}


def values(df: DataFrame, key: str, column: str) -> dict:
    return {row_key: row[column] for row_key, row in collect_by_key(df, key).items()}


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the DuckDB reference query ``name`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        cursor = connection.execute(crosschecks.build_query(name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance, so they cannot be part of a key."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        column
        for row in actual + expected
        for column, value in row.items()
        if isinstance(value, float)
    }
    key_columns = [column for column in actual[0] if column not in float_columns]

    def sort_key(row: dict) -> str:
        return repr([row[column] for column in key_columns])

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not values_match(row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {expected_row}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output as a string. Capturing stdout would interleave plans from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_partitions_read(df: DataFrame) -> int:
    """Execute ``df`` and return the maximum number of partitions read by any scan of a partitioned table."""

    def iter_partition_counts(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec" and node.metrics().contains(
            "numPartitions"
        ):
            yield node.metrics().apply("numPartitions").value()
        elif node_type == "AdaptiveSparkPlanExec" or node_type.endswith(
            "QueryStageExec"
        ):
            yield from iter_partition_counts(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        for i in range(node.children().size()):
            yield from iter_partition_counts(node.children().apply(i))

    df.collect()
    return max(
        iter_partition_counts(df._jdf.queryExecution().executedPlan()), default=0
    )


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plans of DataFrames written or checkpointed in the block, which the final query plan omits."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return df

    with (
        patch.object(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        ),
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
    ):
        yield plans
