"""Streaming aggregations over the append-only tables: instalments, timesheet lines and inspections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel.config import SNAPSHOT_DAY
from trowel.functions.aggregates import sum_columns
from trowel.functions.expressions import literal, aliased_columns
from trowel.operators.reshape import cast_report_types, union_by_name
from trowel.periods import year_start
from trowel.plans.core.inspections import (
    VERDICT_COLUMNS,
    first_checks,
    first_checks_lookback_start,
    with_verdict,
)
from trowel.plans.core.payments import (
    get_cash_contracts,
    get_live_plans,
    aggregate_daily_plan_payments,
)
from trowel.plans.workers.pay import weekly_pay
from trowel.session import checkpoint_df, resolve_job_dir
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import (
    StoredTable,
    country_month_partition,
    list_partition_names,
    publish_view,
)
from trowel.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available_batches,
    open_feed,
)
from trowel.streaming.keyed import KeyedTable
from trowel.streaming.updates import get_or_build_clustered_table


def _run_streaming_aggregation(
    snapshot: Snapshot,
    source: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    work_dir: str,
    batches: int,
) -> DataFrame:
    """Run a batch aggregation as a stateful streaming query, upserting the groups that each micro-batch changes."""
    table = KeyedTable(snapshot.spark, f"{work_dir}/rows", keys)
    table.start_from(aggregate(snapshot.table(source).filter("FALSE")))
    changed_groups = aggregate(open_feed(snapshot, source, work_dir, batches))
    process_available_batches(
        changed_groups,
        lambda batch_df, batch_id: table.add(checkpoint_df(batch_df), batch_id),
        work_dir,
    )
    return table.read()


def stream_worker_pay(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Keep each mason's weekly pay and productive flag up to date as timesheet lines arrive, restating past weeks."""
    name = "live_worker_pay"
    keys = ["country", "mason_id", "week_start"]
    snapshot = Snapshot(spark, data_dir)
    work_dir = resolve_job_dir(spark, store_dir, name)
    return publish_view(
        _run_streaming_aggregation(
            snapshot, "timesheets", weekly_pay, keys, work_dir, batches
        ),
        name,
    )


def stream_first_pass_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Keep each contract's first-check verdict up to date. A late-arriving earlier check can flip it to pass or fail.

    The checks are stored with the verdict, so a future-dated check is included once ``today`` reaches its date. The
    lookback window is relative to the start of the year, so each year has a separate store.
    """

    def compute_verdicts(inspections: DataFrame) -> DataFrame:
        return with_verdict(
            first_checks(inspections, first_checks_lookback_start(year_start(today))),
            today,
        )

    name = "live_first_pass_quality"
    snapshot = Snapshot(spark, data_dir, today)
    work_dir = resolve_job_dir(spark, store_dir, f"{name}/{today.year}")
    stored_verdicts = _run_streaming_aggregation(
        snapshot, "inspections", compute_verdicts, ["contract_id"], work_dir, batches
    )
    return publish_view(
        with_verdict(stored_verdicts, today)
        .filter("steps_checked > 0")
        .selectExpr(*VERDICT_COLUMNS),
        name,
    )


def stream_unit_cash(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Keep each unit's daily cash up to date as instalments arrive, with no cutoff for late data.

    Each batch is aggregated both before and after the join to payment plans, which a single stateful query cannot do.
    Instead, it is merged into the stored totals of the affected country-month partitions, which are the only state.
    """
    name = "live_unit_cash"
    keys = ["country", "unit", "paid_on"]
    snapshot = Snapshot(spark, data_dir, today)
    work_dir = resolve_job_dir(spark, store_dir, name)
    in_house_contracts = get_cash_contracts(snapshot).filter("NOT is_contractor")
    plans_with_units = (
        get_live_plans(snapshot)
        .join(in_house_contracts, "contract_id")
        .select("plan_id", "country", "unit")
    )
    sources = ["payment_plans", "contracts", "locations"]
    plan_unit_lookup = get_or_build_clustered_table(
        snapshot, f"{work_dir}/plan_units", "plan_id", sources, plans_with_units
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *aliased_columns(**sum_columns(["instalments", "cash_received"]))
        )

    def aggregate_daily_unit_cash(payments: DataFrame) -> DataFrame:
        return aggregate_totals(
            plan_unit_lookup.matching(payments).join(
                payments.withColumnRenamed("amount", "cash_received"), "plan_id"
            )
        )

    def merge_batch(instalments: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version().progress:
            return
        # Store future-dated payments too, so they appear in the view once their date is reached.
        batch_totals = checkpoint_df(
            aggregate_daily_unit_cash(
                checkpoint_df(aggregate_daily_plan_payments(instalments, date.max))
            )
        )
        partitions = list_partition_names(batch_totals, partition_expr)
        table.write(
            aggregate_totals(union_by_name(table.read(partitions), batch_totals)),
            split_by=partition_expr,
            replacing=partitions,
            progress=batch_id,
        )

    table = StoredTable(spark, f"{work_dir}/days")
    partition_expr = country_month_partition("paid_on")
    if not table.version().number:
        table.write(
            aggregate_daily_unit_cash(
                aggregate_daily_plan_payments(
                    snapshot.table("instalments").filter("FALSE"), today
                )
            ),
            split_by=partition_expr,
        )
    process_available_batches(
        open_feed(snapshot, "instalments", work_dir, batches), merge_batch, work_dir
    )
    return publish_view(
        cast_report_types(table.read().filter(f"paid_on <= {literal(today)}")), name
    )
