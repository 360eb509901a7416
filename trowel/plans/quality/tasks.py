"""Outstanding QA inspection tasks. Tasks are rarely closed manually, so many open ones are not actionable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.aggregates import sum_where_or_zero
from trowel.functions.expressions import literal, aliased_columns, is_in
from trowel.functions.numbers import clip_at_zero
from trowel.operators.joins import join_aggregate
from trowel.operators.reshape import cast_report_types, derive
from trowel.plans.core.contracts import placed_contracts
from trowel.plans.core.hierarchy import Scope, filter_by_scope
from trowel.plans.core.inspections import visits
from trowel.sources.snapshot import Snapshot


def _get_open_tasks(snapshot: Snapshot) -> DataFrame:
    """Return the deduplicated open inspection tasks for build steps."""
    return (
        snapshot.table("qa_tasks")
        .filter(
            f"{is_in('status', config.OPEN_TASK_STATUSES)} AND {is_in('task_type', config.BUILD_STEPS.values())}"
        )
        .selectExpr(
            "id AS task_id",
            "opportunity_id AS contract_id",
            "task_type",
            "status",
            "created_on",
        )
        .distinct()
    )


def _with_contract_details(snapshot: Snapshot, tasks: DataFrame) -> DataFrame:
    """Join the contract columns and flag tasks that QA has already inspected or whose contract is no longer active."""
    qa_visits = (
        visits(snapshot.table("inspections"), snapshot.today)
        .filter("by_qa")
        .selectExpr("contract_id", "step AS task_type", "TRUE AS was_visited")
        .distinct()
    )
    return derive(
        join_aggregate(tasks, qa_visits, ["contract_id", "task_type"]).join(
            placed_contracts(snapshot), "contract_id", "left"
        ),
        already_checked="was_visited <=> TRUE",
        not_live=f"NOT (is_open AND (completed IS NULL OR completed > {literal(snapshot.today)})) <=> TRUE",
        is_actionable="NOT (already_checked OR not_live)",
    )


def open_qa_tasks(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Count open inspection tasks by place and type, including how many are already done or on inactive contracts.

    Tasks are rarely closed manually, so only the ``actionable`` ones need a QA officer's attention.
    """
    snapshot = Snapshot(spark, data_dir, today)
    grouped_tasks = _get_open_tasks(snapshot).groupBy("contract_id", "task_type")
    contract_tasks = _with_contract_details(
        snapshot,
        grouped_tasks.agg(
            *aliased_columns(tasks="count(*)", requested="min(created_on)")
        ),
    )
    return contract_tasks.groupBy("country", "branch", "task_type").agg(
        *aliased_columns(
            open_tasks="sum(tasks)",
            already_checked=sum_where_or_zero("tasks", "already_checked"),
            not_live=sum_where_or_zero("tasks", "not_live"),
            actionable=sum_where_or_zero("tasks", "is_actionable"),
            oldest_created="min(requested)",
        )
    )


def qa_task_list(
    spark: SparkSession,
    data_dir: str,
    country: str | None = None,
    branch: str | None = None,
    territory: str | None = None,
    task_type: str | None = None,
    today: date = config.SNAPSHOT_DAY,
) -> DataFrame:
    """Return the QA officers' work list: each task counted by ``open_qa_tasks``, with its contract, age and flags.

    Tasks with a missing contract or location are included unless a place filter is given.
    """
    snapshot = Snapshot(spark, data_dir, today)
    tasks = derive(
        _with_contract_details(
            snapshot, filter_by_scope(_get_open_tasks(snapshot), task_type=task_type)
        ),
        days_open=clip_at_zero(f"datediff({literal(today)}, created_on)"),
        customer_phone="coalesce(customer_phone, customer_mobile_phone)",
    )
    columns = """task_id contract_id task_type status created_on days_open country branch unit customer_name
        customer_phone already_checked not_live is_actionable"""
    return cast_report_types(
        Scope(country, branch, territory).keep(tasks), columns.split()
    )
