"""Independent DuckDB reference queries. The tests compare each job's output with its reference query.

The queries favour clarity over scalability: they cross join locations with periods, traverse chains one step at a
time and share no code with the jobs. Each is a ``.sql`` file next to the job it validates, runs as of the snapshot
date, and declares its dependencies in a ``-- uses:`` header. Dependencies in a ``-- later:`` header are evaluated
as of the change feed's last day.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from trowel.config import FEED_DAY, SNAPSHOT_DAY


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    return set(_load_sql_files())


def build_query(name: str) -> str:
    """Build the reference query ``name`` over the source tables, with its dependencies inlined as CTEs."""
    feed_day_ctes = {
        cte: build_query(cte).replace(str(SNAPSHOT_DAY), str(FEED_DAY))
        for cte in _parse_header_list(name, "-- later:")
    }
    ctes = feed_day_ctes | {
        cte: _load_sql_files()[cte] for cte in _resolve_dependencies(name)
    }
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _parse_header_list(name: str, prefix: str) -> list[str]:
    lines = (
        line.removeprefix(prefix)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(prefix)
    )
    return [dep for line in lines for dep in line.split()]


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for direct_dep in _parse_header_list(name, "-- uses:")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
