"""Aggregate expressions. All combine map-side, so a hot key reaches its reducer as one row per input task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from trowel.functions.expressions import literal


def sum_where(value: str, condition: str) -> str:
    """Sum ``value`` over the rows matching ``condition``, returning null if none match."""
    return f"sum({value}) FILTER (WHERE {condition})"


def sum_where_or_zero(value: str, condition: str) -> str:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return f"coalesce({sum_where(value, condition)}, 0)"


def sum_columns(columns: Iterable[str]) -> dict[str, str]:
    """Return a sum expression for each column, keyed by column name."""
    return {column: f"sum({column})" for column in columns}


def pivot_sums(
    metric: str, value: str, columns: Mapping[str, object]
) -> dict[str, str]:
    """Pivot long to wide, summing ``value`` for each ``{column: metric value}``. Missing metrics default to 0."""
    return {
        column: sum_where_or_zero(value, f"{metric} = {literal(label)}")
        for column, label in columns.items()
    }


def value_at_max_weight(value: str, weight: str) -> str:
    """Return the non-null ``value`` with the highest non-null ``weight``. Ties go to the smallest value."""
    return f"min_by({value}, struct(-({weight}), {value})) FILTER (WHERE {_both_not_null(value, weight)})"


def latest_value(value: str, day: str) -> str:
    """Return the non-null ``value`` with the latest non-null ``day``. Ties go to the largest value."""
    return f"max_by({value}, struct({day}, {value})) FILTER (WHERE {_both_not_null(value, day)})"


def _both_not_null(value: str, sort_key: str) -> str:
    return f"{value} IS NOT NULL AND {sort_key} IS NOT NULL"
