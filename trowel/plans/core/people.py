"""Name lookups for staff and masons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trowel.sources.snapshot import Snapshot


def get_person_names(snapshot: Snapshot, role: str) -> DataFrame:
    """Return a lookup of all people with columns ``<role>_id`` and ``<role>_name``."""
    return snapshot.table("people").selectExpr(
        f"id AS {role}_id", f"name AS {role}_name"
    )


def with_supervisor_name(snapshot: Snapshot) -> DataFrame:
    """Return the people table with each person's ``supervisor_name``."""
    people = snapshot.table("people").withColumnRenamed(
        "employee_s_supervisor_c", "supervisor_id"
    )
    return people.join(
        get_person_names(snapshot, "supervisor"), "supervisor_id", "left"
    )
