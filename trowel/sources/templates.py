"""SQL templates that define a dataset once, to be run as a job or registered as a table function.

Templates reference input relations with ``{name}`` placeholders and take SQL expressions as arguments. Jobs pass
literals and table functions pass their parameters, so both always use the same query.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from trowel.functions.expressions import literal
from trowel.sources.snapshot import Relation, Snapshot
from trowel.sources.store import publish_view


def escape_braces(expression: str) -> str:
    """Escape braces in ``expression`` so they are not parsed as template placeholders."""
    return expression.replace("{", "{{").replace("}", "}}")


def argument(value: object, data_type: str = "STRING") -> str:
    """Format a job option as a typed SQL literal for use in a template."""
    return f"CAST({escape_braces(literal(value))} AS {data_type})"


def format_signature(parameters: Mapping[str, str]) -> str:
    """Format a SQL function's parameter list from a name-to-type mapping. Every parameter defaults to null."""
    return ", ".join(
        f"{parameter} {data_type} DEFAULT NULL"
        for parameter, data_type in parameters.items()
    )


@dataclass(frozen=True)
class QueryTemplate:
    """A SQL query over ``relations``. Only those referenced in ``text`` are planned, so unused tables are not loaded."""

    snapshot: Snapshot
    text: str
    relations: Mapping[str, Relation]

    def run(self) -> DataFrame:
        return self.snapshot.spark.sql(self.text, **self._inputs())

    def declare(self, function_name: str, parameters: Mapping[str, str]) -> None:
        """Register the query as a temporary table function in the current session."""
        views = {}
        for name, df in self._inputs().items():
            publish_view(df, views.setdefault(name, f"{function_name}_{name}"))
        create_clause = f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}({format_signature(parameters)})"
        self.snapshot.spark.sql(
            f"{create_clause} RETURNS TABLE RETURN {self.text.format(**views)}"
        )

    def _inputs(self) -> dict[str, DataFrame]:
        relation_names = {
            name for _, name, _, _ in Formatter().parse(self.text) if name
        }
        return {
            name: self.relations[name](self.snapshot) for name in sorted(relation_names)
        }
