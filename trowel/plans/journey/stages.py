"""Definitions of the sixteen journey stages and the customer journey table derived from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trowel import config
from trowel.functions.expressions import case_when_label, literal, map_lookup, is_in
from trowel.functions.numbers import clip_at_zero, ratio_at_least
from trowel.operators.reshape import cast_report_types, derive, derive_once
from trowel.plans.core.contracts import sales_contracts
from trowel.plans.core.people import get_person_names
from trowel.plans.journey.terms import (
    prepare_journey_contracts,
    with_payment_status,
    with_start_dates,
)
from trowel.sources.snapshot import Relation, Snapshot, shared_plan
from trowel.sources.store import publish_view


@dataclass(frozen=True)
class Stage:
    """A journey stage with its SQL predicate, anchor date expression, queue owner and buckets."""

    code: str
    label: str
    when: str
    waiting_since: str
    stage_class: str
    queue_owner: str = "none"
    simple_bucket: int | None = None
    app_bucket: int | None = None


def _by_track(floor_expr: str, wall_expr: str) -> str:
    return f"IF(track = 'floor', {floor_expr}, {wall_expr})"


def _is_failed(result_col: str) -> str:
    return is_in(result_col, config.FAILED_RESULTS)


_SINCE_LAST_CHECK = (
    f"coalesce({_by_track('screed', 'first_plaster_eval')}, d100, signed)"
)
_SINCE_PAID = f"coalesce({_by_track('d50', 'd100')}, last_payment, signed)"
_SINCE_LAST_PAYMENT = "coalesce(last_payment, deposit, signed)"
_IS_CURRENT_COHORT = f"signed >= {literal(config.CURRENT_COHORT_SINCE)}"

# Ordered from most to least advanced: a contract is assigned the first stage whose predicate matches.
STAGES = (
    Stage(
        "Q",
        "Lost",
        f"stage_name = {literal(config.LOST_STAGE)}",
        "close_date",
        "terminal",
    ),
    Stage(
        "N",
        "Repair done",
        "track = 'repair' AND completed >= created",
        "completed",
        "terminal",
        app_bucket=8,
    ),
    Stage(
        "M",
        "Repair open",
        "track = 'repair'",
        "coalesce(deposit, signed, created)",
        "repairs",
        "TL",
    ),
    Stage(
        "L", "Completed", "completed IS NOT NULL", "completed", "terminal", app_bucket=8
    ),
    Stage(
        "P",
        "Final check passed, completion not recorded",
        "final_result = 'Pass'",
        "final_eval",
        "terminal",
    ),
    Stage(
        "K",
        "Varnish or paint on site",
        when="coalesce(varnish, paint) IS NOT NULL",
        waiting_since="coalesce(varnish, paint)",
        stage_class="finishing",
        queue_owner="TL",
        simple_bucket=6,
        app_bucket=7,
    ),
    Stage(
        "J",
        "Checks passed, awaiting varnish or paint",
        when=f"{_by_track('screed_result', 'prior_paint_result')} = 'Pass'",
        waiting_since=_SINCE_LAST_CHECK,
        stage_class="finishing",
        queue_owner="TL",
        simple_bucket=5,
        app_bucket=6,
    ),
    Stage(
        "I",
        "Screed or plaster needs rework",
        when=_by_track(
            f"compaction_result = 'Pass' AND {_is_failed('screed_result')}",
            _is_failed("prior_paint_result"),
        ),
        waiting_since=_SINCE_LAST_CHECK,
        stage_class="building",
        queue_owner="QA",
        simple_bucket=5,
        app_bucket=6,
    ),
    Stage(
        "H",
        "Screeding or plastering",
        when=_by_track("compaction_result = 'Pass'", "prior_paint_result IS NOT NULL"),
        waiting_since=f"coalesce({_by_track('compaction', 'started')}, d100, signed)",
        stage_class="building",
        queue_owner="TL",
        simple_bucket=5,
        app_bucket=6,
    ),
    Stage(
        "G",
        "Compaction needs rework",
        when=f"track = 'floor' AND coalesce(insecticide, termite) IS NOT NULL AND {_is_failed('compaction_result')}",
        waiting_since="coalesce(compaction, insecticide, termite)",
        stage_class="building",
        queue_owner="QA",
        simple_bucket=5,
        app_bucket=6,
    ),
    Stage(
        "F",
        "Work has started",
        when=f"{_by_track('started', 'coalesce(construction, first_timesheet, first_plaster_eval)')} IS NOT NULL",
        waiting_since="started",
        stage_class="building",
        queue_owner="TL",
        simple_bucket=5,
        app_bucket=6,
    ),
    Stage(
        "D",
        "Paid, materials ready",
        when="is_paid AND materials_available",
        waiting_since=f"coalesce(materials, {_SINCE_PAID})",
        stage_class="ready_to_build",
        queue_owner="branch_ops",
        simple_bucket=4,
        app_bucket=5,
    ),
    Stage(
        "C",
        "Paid, materials not confirmed",
        when="is_paid",
        waiting_since=_SINCE_PAID,
        stage_class="ready_to_build",
        queue_owner="branch_ops",
        simple_bucket=3,
        app_bucket=4,
    ),
    Stage(
        "B",
        "Signed, collecting",
        when=_IS_CURRENT_COHORT,
        waiting_since=_SINCE_LAST_PAYMENT,
        stage_class="collecting",
        queue_owner="DOL",
        simple_bucket=2,
        app_bucket=3,
    ),
    Stage(
        "A",
        "Signed in an earlier year, still unpaid",
        when="signed IS NOT NULL",
        waiting_since=_SINCE_LAST_PAYMENT,
        stage_class="backlog",
        queue_owner="DOL_campaign",
        simple_bucket=1,
        app_bucket=1,
    ),
    Stage("O", "Promised, not signed", "TRUE", "created", "promised"),
)

# Column labels for the journey board.
APP_BUCKETS = {
    1: "Unpaid, earlier years",
    2: "Paid but unfinished, earlier years",
    3: "Unpaid",
    4: "Paid, waiting for materials",
    5: "Ready to build",
    6: "Being built",
    7: "Waiting for the final check",
    8: "Finished",
}

# Paid but unfinished contracts from earlier years share one bucket. Those with materials ready are excluded because
# they are immediately actionable.
_OLD_WORK_STAGES, _OLD_WORK_BUCKET = "CFGHIJKP", 2

JOURNEY_COLUMNS = """contract_id customer_name customer_phone cso_name country branch district territory track
    product_family is_demo is_free pct_paid outstanding_amount is_zero_paid sqme signed started completed stage_code
    stage_class queue_owner simple_bucket app_bucket days_in_stage cleanup_reason""".split()
_DETAIL_COLUMNS = """contract_name stage_label bucket_label area value cash_paid created materials_available materials
    first_timesheet first_plaster_eval needs_data_cleanup""".split()


def _lookup_stage_attribute(attribute: str) -> str:
    return map_lookup(
        "stage_code", {stage.code: getattr(stage, attribute) for stage in STAGES}
    )


def _cleanup_reason(today: date) -> str:
    """Return a SQL expression for the first violated data quality rule, checking invalid before incomplete records."""
    is_build = "track != 'repair'"
    has_balance_due = f"NOT ({ratio_at_least('cash_paid', 'value', '1')} OR is_free)"
    lacks_final_pass = "track = 'floor' AND NOT final_result <=> 'Pass'"
    is_loan = f"contract_type <=> {literal(config.LOAN_TYPE)}"
    return case_when_label(
        {
            "signed date in the future": f"signed > {literal(today)}",
            "no product or price recorded": "signed IS NOT NULL AND coalesce(product_text, '') = '' AND value <= 0",
            "completion date in the future": f"{is_build} AND recorded_completion > {literal(today)}",
            "completed before signing": f"{is_build} AND recorded_completion < signed",
            "completion date before work started": f"{is_build} AND recorded_completion < started",
            "final eval pass but no completion date": "stage_code = 'P'",
            "completed but never contracted": "stage_code = 'L' AND signed IS NULL",
            "completed without final eval record": f"stage_code = 'L' AND {lacks_final_pass}",
            "completed but not fully paid": f"stage_code IN ('L', 'N') AND {has_balance_due} AND NOT {is_loan}",
        }
    )


@shared_plan
def staged_contracts(snapshot: Snapshot) -> DataFrame:
    """Return journey contracts with stage and days in stage. ``branch`` is the sales branch; ``sqme`` is rounded."""
    return _assign_stages(snapshot, derive_once)


def _get_prunable_staged_contracts(snapshot: Snapshot) -> DataFrame:
    """Return a variant of ``staged_contracts`` that supports column pruning, for use in views.

    Queries that don't need the stage can then skip the timesheet and inspection scans, whereas Spark never prunes
    columns added by ``derive_once``. The trade-off is that a filter inlines the stage CASE expression at every
    reference to the stage, so each derived column references it only a few times.
    """
    return _assign_stages(snapshot, derive)


def _assign_stages(
    snapshot: Snapshot, derive_fn: Callable[..., DataFrame]
) -> DataFrame:
    contracts_df = with_start_dates(
        snapshot,
        with_payment_status(
            prepare_journey_contracts(sales_contracts(snapshot), snapshot.today)
        ),
    )
    stage_index = map_lookup(
        "stage_code", {stage.code: index for index, stage in enumerate(STAGES)}
    )
    is_old_work = (
        f"{is_in('stage_code', _OLD_WORK_STAGES)} AND NOT {_IS_CURRENT_COHORT}"
    )
    return derive(
        derive_fn(
            contracts_df,
            stage_code=case_when_label({stage.code: stage.when for stage in STAGES}),
        ),
        anchor_date=f"get(array({', '.join(stage.waiting_since for stage in STAGES)}), {stage_index})",
        days_in_stage=clip_at_zero(f"datediff({literal(snapshot.today)}, anchor_date)"),
        app_bucket=f"IF({is_old_work}, {_OLD_WORK_BUCKET}, {_lookup_stage_attribute('app_bucket')})",
        branch="sales_branch",
        sqme="round(sqme, 1)",
    )


def with_contacts(snapshot: Snapshot, contracts_df: DataFrame) -> DataFrame:
    """Add the seller's name and the customer's phone number, falling back to the mobile number."""
    with_phone_df = derive(
        contracts_df, customer_phone="coalesce(customer_phone, customer_mobile_phone)"
    )
    return with_phone_df.join(get_person_names(snapshot, "cso"), "cso_id", "left")


def filter_by_search(contacts_df: DataFrame, search: str) -> DataFrame:
    """Filter ``with_contacts`` output by a case-insensitive literal substring of customer name, phone or seller name."""
    search_cols = ("customer_name", "customer_phone", "cso_name")
    predicate = " OR ".join(
        f"contains(lower({column}), lower({literal(search)}))" for column in search_cols
    )
    return contacts_df.filter(predicate) if search else contacts_df


def journey_stage(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Assign each journey contract to one of the sixteen ``STAGES``.

    A contract gets the most advanced stage with any supporting evidence, because earlier steps often go unrecorded.
    """
    return cast_report_types(
        staged_contracts(Snapshot(spark, data_dir, today)),
        ["contract_id", "stage_code"],
    )


def journey_age(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return each contract's days in stage, measured from the stage's anchor date; null if that date is missing."""
    staged_df = staged_contracts(Snapshot(spark, data_dir, today))
    return cast_report_types(
        staged_df, ["contract_id", "stage_code", "anchor_date", "days_in_stage"]
    )


def journey_cleanup(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return contracts with invalid or incomplete records, each with the first data quality rule it violates.

    The result is a worklist for CRM cleanup. No records are corrected here.
    """
    flagged_df = derive_once(
        staged_contracts(Snapshot(spark, data_dir, today)),
        cleanup_reason=_cleanup_reason(today),
    )
    return cast_report_types(
        flagged_df.filter("cleanup_reason IS NOT NULL"),
        ["contract_id", "stage_code", "cleanup_reason"],
    )


def build_journey_rows(
    snapshot: Snapshot, staged_relation: Relation = staged_contracts
) -> DataFrame:
    """Return ``JOURNEY_COLUMNS`` and the drill-down columns for every journey contract."""
    journey_df = derive(
        with_contacts(snapshot, staged_relation(snapshot)),
        **{
            name: _lookup_stage_attribute(name)
            for name in ("stage_class", "queue_owner", "simple_bucket")
        },
        stage_label=_lookup_stage_attribute("label"),
        bucket_label=map_lookup("app_bucket", APP_BUCKETS),
        cleanup_reason=_cleanup_reason(snapshot.today),
        needs_data_cleanup="cleanup_reason IS NOT NULL",
    )
    return cast_report_types(journey_df, [*JOURNEY_COLUMNS, *_DETAIL_COLUMNS])


def customer_journey(
    spark: SparkSession, data_dir: str, today: date = config.SNAPSHOT_DAY
) -> DataFrame:
    """Return one row per contract with its stage, buckets, queue owner, days in stage, balance and cleanup reason.

    Bad records are flagged, never dropped or corrected. The published view includes additional drill-down columns.
    """
    journey_df = build_journey_rows(
        Snapshot(spark, data_dir, today), _get_prunable_staged_contracts
    )
    return publish_view(journey_df, "customer_journey").selectExpr(*JOURNEY_COLUMNS)
