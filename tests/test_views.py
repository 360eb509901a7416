"""Tests that published views return complete results and skip unneeded scans when few columns are selected."""

import pytest

from tests.results import assert_same_rows, get_query_plan, collect_records
from trowel import config, jobs
from trowel.plans.capacity.constraints import planning_grid
from trowel.plans.capacity.focus import build_planning_page
from trowel.plans.capacity.sql_calls import default_views
from trowel.plans.scorecard.card import scorecard
from trowel.plans.scorecard.events import PLANNING_RULES
from trowel.plans.scorecard.facts import fresh_facts
from trowel.plans.scorecard.grid import Grid
from trowel.sources.snapshot import Snapshot

LARGE_TABLES = ("contracts", "timesheets", "inspections", "instalments")


@pytest.fixture(scope="module")
def snapshot(spark, messy_dir) -> Snapshot:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return Snapshot(session, messy_dir)


@pytest.fixture(scope="module")
def views(snapshot) -> dict:
    view_jobs = (jobs.customer_journey, jobs.agent_monthly_territory)
    return default_views(snapshot) | {
        job.__name__: job(snapshot.spark, snapshot.data_dir) for job in view_jobs
    }


def get_scanned_large_tables(df) -> list[str]:
    """Return the large tables scanned by ``df``, with one entry per scan."""
    plan = get_query_plan(df)
    return [
        table for table in LARGE_TABLES for _ in range(plan.count(f"/{table}.parquet"))
    ]


@pytest.mark.parametrize(
    ("view", "column", "tables"),
    [
        ("period_scorecard", "sqme_built", ["contracts"]),
        ("period_scorecard", "cash_received", ["contracts", "instalments"]),
        ("period_scorecard", "qa_passed", ["contracts", "inspections"]),
        ("period_scorecard", "region", []),
        ("capacity_focus", "sqme_built", ["contracts"]),
        ("worker_weekly", "builds_completed", ["contracts", "timesheets"]),
        ("customer_journey", "outstanding_amount", ["contracts"]),
    ],
)
def test_view_scans_only_tables_needed_for_selected_columns(
    views, view, column, tables
):
    assert get_scanned_large_tables(views[view].select("country", column)) == tables


def test_selecting_agent_sales_does_not_scan_targets(views):
    assert "unit_targets.parquet" not in get_query_plan(
        views["agent_monthly_territory"].select("cso_id", "sqme_sold")
    )


@pytest.mark.parametrize("view", ["period_scorecard", "capacity_focus"])
def test_full_view_matches_report_from_materialized_facts(snapshot, views, view):
    if view == "period_scorecard":
        expected_df = scorecard(Grid.of_window(snapshot))
    else:
        expected_df = build_planning_page(
            fresh_facts(planning_grid(snapshot, None, None), PLANNING_RULES)
        )
    assert views[view].dtypes == expected_df.dtypes
    assert_same_rows(collect_records(views[view]), collect_records(expected_df))


@pytest.mark.parametrize(
    "condition",
    ["stage_code = 'D'", "days_in_stage > 30", "cleanup_reason IS NOT NULL"],
)
def test_journey_filter_keeps_stage_expression_duplication_bounded(views, condition):
    journey_df = views["customer_journey"]
    filtered_df = journey_df.filter(condition)
    assert (
        1
        <= get_query_plan(filtered_df.select("contract_id")).count(
            f"= {config.LOST_STAGE})"
        )
        <= 8
    )
    assert_same_rows(
        collect_records(filtered_df),
        collect_records(journey_df.localCheckpoint().filter(condition)),
    )
