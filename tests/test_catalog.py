"""Test catalog source tables and cross-session access to published datasets."""

import pytest
from pyspark.errors import PySparkException

from tests.results import (
    assert_same_rows,
    collect_by_key,
    count_partitions_read,
    collect_records,
)
from tests.tables import (
    make_budget,
    make_contract,
    day,
    line,
    make_ledger_entry,
    make_target,
    make_inspection,
)
from trowel import jobs
from trowel.plans.deployment import CONTROL_COLUMNS, Deployment
from trowel.sources.catalog import SourceCatalog
from trowel.sources.schemas import SchemaMismatchError
from trowel.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def data(make_data):
    timesheets = [line("m", f"2026-{month:02}-02", 5) for month in range(1, 10)]
    locations = [{}, {"place": "lake", "country_c": "Uganda"}]
    budget_keys = [("Lake", "builds"), ("Lake", "sqme"), (None, "sqme")]
    return make_data(
        contracts=[
            make_contract(completed="2026-08-09", **location) for location in locations
        ],
        unit_targets=[make_target("North", "2026-08-01")],
        timesheets=[
            *timesheets,
            line("slow", "2026-01-05", 7, end_date="2026-08-03"),
            line("undated", None),
        ],
        inspections=[
            make_inspection("c", inspection_date)
            for inspection_date in ("2024-01-01", "2026-08-01")
        ],
        budget_plans=[
            make_budget("Uganda", *budget_key, [8] * 12) for budget_key in budget_keys
        ],
        ledger_lines=[make_ledger_entry("2026-08-01", "Income", 100)],
    )


@pytest.fixture(scope="module")
def deployment(spark, data, tmp_path_factory):
    field_deployment = Deployment(
        spark, "field", str(tmp_path_factory.mktemp("deployed"))
    )
    field_deployment.load_sources(Snapshot(spark, data))
    field_deployment.publish_views()
    field_deployment.rebuild_stored()
    return field_deployment


@pytest.fixture
def sources(spark, data, deployment):
    """Yield the source catalog and restore the contracts and ledger tables on teardown."""
    yield deployment.sources
    for name in ("contracts", "ledger_lines"):
        deployment.sources.load(name, Snapshot(spark, data).table(name))


def query_sqme_built(session, dataset: str) -> float:
    scorecard_filter = "AND level = 'country' AND week_key = '1234'" * (
        dataset == "period_scorecard"
    )
    return session.sql(
        f"SELECT sum(sqme_built) FROM global_temp.{dataset} WHERE country = 'Rwanda' {scorecard_filter}"
    ).first()[0]


def test_materialized_dataset_and_its_rebuild_are_visible_to_another_session(
    spark, data, make_data
):
    other_session = spark.newSession()
    for data_dir, revenue in (
        (data, 100),
        (make_data(ledger_lines=[make_ledger_entry("2026-08-01", "Income", 7)]), 7),
    ):
        jobs.country_financials(spark, data_dir)
        assert other_session.sql(
            "SELECT revenue FROM country_financials"
        ).collect() == [(revenue,)]


def test_jobs_read_catalog_tables_with_month_partition_pruning(spark, data, deployment):
    weekly_df = jobs.worker_weekly(
        spark, "catalog:field", last_week_end=day("2026-08-21")
    )
    assert (
        count_partitions_read(weekly_df) == 3
        and count_partitions_read(spark.table("field.timesheets")) == 11
    )
    assert_same_rows(
        collect_records(weekly_df),
        collect_records(
            jobs.worker_weekly(spark, data, last_week_end=day("2026-08-21"))
        ),
    )
    assert weekly_df.filter("mason_id = 'slow'").first().earnings == 7
    assert count_partitions_read(jobs.first_pass_quality(spark, "catalog:field")) == 1


def test_source_reload_updates_views_immediately_and_materialized_datasets_on_rebuild(
    spark, data, deployment, sources
):
    other_session = spark.newSession()
    datasets = ("period_scorecard", "country_financials")
    assert [query_sqme_built(other_session, name) for name in datasets] == [10, 10]
    contracts_df = Snapshot(spark, data).table("contracts")
    sources.load(
        "contracts",
        contracts_df.withColumn(
            "total_square_meters_c", contracts_df.total_square_meters_c * 3
        ),
    )
    assert [query_sqme_built(other_session, name) for name in datasets] == [30, 10]
    deployment.rebuild_stored()
    assert query_sqme_built(other_session, "country_financials") == 30


def test_view_includes_rows_inserted_by_another_session(spark, sources):
    other_session = spark.newSession()
    query = "SELECT sum(contracts) FROM global_temp.completed_value_daily"
    assert other_session.sql(query).first()[0] == 2
    spark.newSession().sql("INSERT INTO field.contracts SELECT * FROM field.contracts")
    assert other_session.sql(query).first()[0] == 4


def test_failed_rebuild_or_load_preserves_existing_rows(
    spark, data, make_data, deployment, sources
):
    with pytest.raises(SchemaMismatchError, match="contracts.phase_c"):
        sources.load(
            "contracts", Snapshot(spark, data).table("contracts").drop("phase_c")
        )
    # Use an artificially large amount to force a numeric overflow.
    overflow_data = make_data(
        ledger_lines=[make_ledger_entry("2026-08-01", "Income", 1e30)]
    )
    sources.load("ledger_lines", Snapshot(spark, overflow_data).table("ledger_lines"))
    with pytest.raises(PySparkException):
        deployment.rebuild_stored()
    other_session = spark.newSession()
    assert other_session.table("global_temp.country_financials").first().revenue == 100
    assert other_session.table("field.contracts").count() == 2


def test_republishing_from_catalog_sources_produces_all_datasets(spark, deployment):
    totals = collect_by_key(
        jobs.publish_datasets(spark, "catalog:field"), "dataset", "country"
    )
    assert {dataset for dataset, _ in totals} == set(CONTROL_COLUMNS) and len(
        CONTROL_COLUMNS
    ) == 15
    # Four locations, each with eight week combinations and one quarter; capacity_focus excludes quarters.
    assert [
        totals[name, "Rwanda"].control_total
        for name in ("period_scorecard", "capacity_focus")
    ] == [360, 320]
    assert (
        totals["country_budget", "Uganda"][2:],
        totals["agent_headcount", "Rwanda"][2:],
    ) == ((12, 96), (3, 3))


def test_load_does_not_overwrite_managed_table(spark, data, tmp_path):
    sources = SourceCatalog(spark, "theirs", str(tmp_path))
    spark.range(3).write.saveAsTable("theirs.people")
    assert not sources.can_be_followed("people")
    with pytest.raises(ValueError, match="managed"):
        sources.load("people", Snapshot(spark, data).table("people"))
    assert spark.table("theirs.people").count() == 3


def test_streaming_job_requires_data_directory(spark, deployment):
    with pytest.raises(ValueError, match="needs a data folder"):
        jobs.stream_worker_pay(spark, "catalog:field")
