"""Helpers for building SQL expressions: literals, CASE expressions and aliased columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def select_list(*columns: str, **expressions: str) -> str:
    """Build a SQL SELECT list of ``columns`` followed by the aliased ``expressions``."""
    return ", ".join(
        [
            *columns,
            *(f"{expression} AS `{name}`" for name, expression in expressions.items()),
        ]
    )


def literal(value: object) -> str:
    """Render ``value`` as a SQL literal. Floats become decimals, so ``0.333`` is represented exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark would expand "${...}" as a configuration variable, even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, (bool, int, float)):
        return str(value)
    raise TypeError(f"No SQL constant for {value!r}")


def typed_literal(value: list, data_type: str) -> str:
    """Render a short nested list, such as a report calendar, as a single constant of ``data_type``."""
    return f"from_json({literal(json.dumps(value, default=date.isoformat))}, {literal(data_type)})"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an IN predicate. It evaluates to null for null input, and is always false if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "FALSE"


def within(expression: str, lower: object, upper: object) -> str:
    """Check whether ``expression`` is between ``lower`` and ``upper``, inclusive."""
    return f"({expression} >= {literal(lower)} AND {expression} <= {literal(upper)})"


def only_if(condition: str, expression: str) -> str:
    """Return ``expression`` when ``condition`` is true, otherwise null."""
    return f"IF({condition}, {expression}, NULL)"


def case_when(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in rules
    )
    return f"CASE {branches} ELSE {otherwise} END"


def case_when_label(rules: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first matching label in ``{label: condition}``."""
    return case_when(
        ((condition, literal(label)) for label, condition in rules.items()),
        literal(otherwise),
    )


def map_lookup(expression: str, mapping: Mapping[object, object]) -> str:
    """Look up ``expression`` in a small literal map, returning null if the key is missing."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {expression})" if entries else "NULL"


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )
