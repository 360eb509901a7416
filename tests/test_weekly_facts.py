import shutil

import pytest

from tests.results import (
    assert_same_rows,
    collect_by_key,
    count_partitions_read,
    get_query_plan,
    collect_records,
    stored_plans,
)
from tests.tables import make_contract, day, make_target
from trowel import jobs
from trowel.plans.scorecard.events import PLANNING_RULES
from trowel.plans.scorecard.facts import fresh_facts, live_facts
from trowel.plans.scorecard.figures import build_place_metrics
from trowel.plans.scorecard.grid import Grid
from trowel.session import SMALL_TASK_SETTINGS
from trowel.sources.snapshot import Snapshot

REPORT_JOBS = [jobs.capacity_focus, jobs.period_scorecard]


@pytest.fixture(scope="module")
def store(spark, messy_dir, tmp_path_factory) -> str:
    """Return a directory containing the materialized facts, with budget plans as the only source table."""
    store_dir = tmp_path_factory.mktemp("facts")
    jobs.weekly_facts(spark, messy_dir, str(store_dir))
    shutil.copy(f"{messy_dir}/budget_plans.parquet", store_dir)
    return str(store_dir)


@pytest.mark.parametrize("page", REPORT_JOBS)
def test_report_scans_large_tables_once_and_pushes_down_country_filter(
    tuned, messy_dir, page
):
    session = tuned({"spark.sql.maxMetadataStringLength": "5000"})
    with stored_plans(session) as query_plans:
        final_plan = get_query_plan(page(session, messy_dir, country="Uganda"))
    plan_lines = "\n".join([*query_plans, final_plan]).splitlines()
    [timesheet_scan], [_] = (
        [line for line in plan_lines if f"{table}.parquet" in line]
        for table in ("timesheets", "contracts")
    )
    assert "EqualTo(country,Uganda)" in timesheet_scan


@pytest.mark.parametrize("page", REPORT_JOBS)
def test_reports_read_shared_store_with_partition_pruning(
    spark, messy_dir, store, page
):
    report_df = page(spark, store, "Rwanda", day("2026-07-01"), store_dir=store)
    assert count_partitions_read(report_df) == 7
    rows = [row.asDict() for row in report_df.collect()]
    assert_same_rows(
        rows, collect_records(page(spark, messy_dir, "Rwanda", day("2026-07-01")))
    )


@pytest.mark.parametrize("page", REPORT_JOBS)
def test_report_plan_has_no_dynamic_pruning_or_sort_aggregate(spark, store, page):
    plan = get_query_plan(page(spark, store, store_dir=store))
    assert "dynamicpruning" not in plan and "SortAggregate" not in plan


def test_filter_on_metrics_is_pushed_down_to_timesheet_scans(tuned, messy_dir):
    grid = Grid.year_to_date(
        Snapshot(tuned({"spark.sql.maxMetadataStringLength": "5000"}), messy_dir)
    )
    plan = get_query_plan(
        build_place_metrics(live_facts(grid, PLANNING_RULES)).filter(
            "country = 'Kenya'"
        )
    )
    scans = [line for line in plan.splitlines() if "timesheets.parquet" in line]
    assert scans and all("EqualTo(country,Kenya)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("page", "options", "lacking"),
    [
        (jobs.capacity_focus, {"month": day("2025-12-01")}, "weeks"),
        (jobs.capacity_focus, {"today": day("2026-09-16")}, "day"),
        (jobs.period_scorecard, {"first_month": day("2026-02-01")}, "first checks"),
    ],
)
def test_report_rejects_incompatible_materialized_facts(
    spark, store, page, options, lacking
):
    with pytest.raises(ValueError, match=f"do not have the {lacking} of"):
        page(spark, store, store_dir=store, **options)


def test_facts_apply_per_report_rules_and_include_inactive_weeks(spark, make_data):
    field_overrides = [{}, {"phase": "2"}, {"record_type": "Contractor"}]
    completed_contracts = [
        make_contract(completed="2026-08-09", **fields) for fields in field_overrides
    ]
    data_dir = make_data(
        unit_targets=[make_target("North", "2026-08-01")],
        contracts=[*completed_contracts, make_contract(place="south")],
    )
    weeks = collect_by_key(jobs.weekly_facts(spark, data_dir), "rules", "week_start")
    facts_by_rules = {
        rules: weeks[rules, "2026-08-08"] for rules in ("scorecard", "planning")
    }
    assert {
        rules: (row.contracts_built, row.sqme_built, row.sqme_target)
        for rules, row in facts_by_rules.items()
    } == {
        "scorecard": (1, 20, 20),
        "planning": (2, 20, 20),
    }
    inactive_week = weeks["planning", "2025-07-01"]
    assert (len(weeks), inactive_week.contracts_sold, inactive_week.build_target) == (
        2 * 59,
        0,
        None,
    )


def test_facts_write_temporarily_overrides_advisory_partition_size(
    tuned, messy_dir, tmp_path, monkeypatch
):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    monkeypatch.setitem(SMALL_TASK_SETTINGS, advisory_size_key, "1k")
    session = tuned(
        {
            advisory_size_key: "1g",
            f"{coalesce_prefix}.minPartitionSize": "1",
            f"{coalesce_prefix}.parallelismFirst": "false",
        }
    )
    jobs.weekly_facts(session, messy_dir, str(tmp_path))
    assert len(list(tmp_path.rglob("of_country=Rwanda/month=2026-08-01/*.parquet"))) > 1
    assert session.conf.get(
        advisory_size_key
    ) == "1g" and not session.catalog.listTables("global_temp", "rows_*")


def test_unit_weeks_are_rebalanced_before_aggregation(spark, messy_dir):
    plan = get_query_plan(
        live_facts(
            Grid.year_to_date(Snapshot(spark, messy_dir)), PLANNING_RULES.only()
        ).rows
    )
    explode_node = next(
        line
        for line in plan.splitlines()
        if "Generate explode" in line and "[week#" in line
    )
    assert (
        "REBALANCE_PARTITIONS_BY_COL"
        in plan[plan.index("partial_max(is_targeted") : plan.index(explode_node)]
    )


def test_unit_weeks_are_written_to_single_file(tuned, make_data):
    session = tuned({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    grid = Grid.year_to_date(
        Snapshot(session, make_data(unit_targets=[make_target("North", "2026-08-01")]))
    )
    rows = (
        fresh_facts(grid, PLANNING_RULES.only())
        .rows.selectExpr("unit", "input_file_name() AS file")
        .collect()
    )
    assert len({row.file for row in rows if row.unit == "North"}) == 1
