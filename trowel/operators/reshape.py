"""Operators that reshape DataFrames without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from trowel.functions.expressions import named_struct


def derive(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions, which may reference new columns defined by earlier arguments."""
    replaced_cols = ", ".join(f"`{name}`" for name in df.columns if name in columns)
    passthrough = f"* EXCEPT ({replaced_cols})" if replaced_cols else "*"
    return df.selectExpr(
        passthrough,
        *(f"{expression} AS `{name}`" for name, expression in columns.items()),
    )


def derive_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns while preventing downstream filters from re-evaluating their expressions.

    Catalyst pushes a filter below a projection by inlining the column's full expression at every reference, which
    multiplies the cost of a long CASE expression. A single-row generator acts as a barrier to predicate pushdown.
    """
    return explode_variants(df, ["*"], [columns])


def explode_variants(
    df: DataFrame, keep_cols: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into one row per variant, in a single scan.

    Each variant maps column names to SQL expressions. Columns missing from a variant are null in its rows.
    """
    variants = list(variants)
    null_defaults = {name: "NULL" for variant in variants for name in variant}
    structs = ", ".join(
        named_struct(**{**null_defaults, **variant}) for variant in variants
    )
    return df.selectExpr(*keep_cols, f"inline(array({structs}))")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in ``columns``, preserving their types."""
    return derive(df, **{column: f"coalesce({column}, 0)" for column in columns})


def cast_report_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` (default: all) and cast them to the report output types: decimal to double, int to bigint."""
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str) -> str:
        if dtypes[name].startswith("decimal"):
            return f"DOUBLE(`{name}`) AS `{name}`"
        return f"BIGINT(`{name}`) AS `{name}`" if dtypes[name] == "int" else f"`{name}`"

    return df.selectExpr(*map(build_cast_expr, columns or df.columns))
