from datetime import UTC, datetime, timedelta

import pytest

from tests.results import assert_same_rows, collect_by_key, collect_records, values
from tests.tables import make_contract, day, line, make_target
from trowel import jobs
from trowel.plans.capacity.refresh import StoredPlanning, read_stored_planning_page

NOON = datetime(2026, 9, 17, 12, tzinfo=UTC)
TARGETS = [
    make_target("North", f"{year}-{month:02}-01")
    for year in (2025, 2026)
    for month in range(1, 13)
]


@pytest.fixture(scope="module")
def store(spark, messy_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("planning"))
    jobs.planning_refresh(spark, messy_dir, store_dir, [NOON])
    return store_dir


@pytest.mark.parametrize(
    ("country", "month"), [("Uganda", "2026-01-01"), ("Rwanda", "2026-09-01")]
)
def test_stored_partition_matches_capacity_focus_for_same_month(
    spark, messy_dir, store, country, month
):
    stored_rows = collect_records(
        read_stored_planning_page(spark, store, country, day(month))
    )
    assert {row.pop("built_at") for row in stored_rows} == {NOON}
    focus_df = jobs.capacity_focus(spark, messy_dir, country, day(month))
    assert_same_rows(
        stored_rows, collect_records(focus_df.filter(f"month = DATE '{month}'"))
    )


def test_only_stale_partitions_refresh_and_streaks_are_bounded_by_lookback(
    spark, make_data, tmp_path
):
    jobs.planning_refresh(spark, make_data(unit_targets=TARGETS), str(tmp_path), [NOON])
    updated_dir = make_data(
        unit_targets=TARGETS,
        contracts=[make_contract(signed="2026-06-01", completed="2026-06-30")],
    )
    refreshed_df = jobs.planning_refresh(
        spark, updated_dir, str(tmp_path), [NOON + timedelta(minutes=20)]
    )
    by_month = collect_by_key(
        refreshed_df.filter("name = 'North' AND week_key = '4'"), "month"
    )
    june = by_month["2026-06-01"]
    july = by_month["2026-07-01"]
    assert (june.outcome, june.contracts_built, july.outcome, july.built_prev_4w) == (
        "skipped",
        0,
        "refreshed",
        1,
    )
    assert {row.focus_weeks for row in by_month.values()} == {7 * 4 - 3}


def test_failed_partition_keeps_existing_rows_while_earlier_months_refresh(
    spark, make_data, tmp_path
):
    options = {"store_dir": str(tmp_path), "today": day("2026-02-20")}
    jobs.planning_refresh(
        spark, make_data(unit_targets=TARGETS), run_times=[NOON], **options
    )
    # The synthetic amount is large enough to overflow any sum.
    timesheets = [line("m", "2026-01-05"), line("m", "2026-02-05", 1e30)]
    data_dir = make_data(unit_targets=TARGETS, timesheets=timesheets)
    run_times = [NOON + timedelta(hours=1)]
    result_df = jobs.planning_refresh(
        spark, data_dir, run_times=run_times, **options
    ).filter("name = 'North' AND week_key = '1'")
    assert values(result_df, "outcome", "masons_on_timesheet") == {
        "refreshed": 1,
        "failed": 0,
    }


def test_failed_partitions_are_reported_when_store_is_empty(
    spark, make_data, monkeypatch
):
    def failing_build(*_):
        raise OSError("the disk went away")

    monkeypatch.setattr(StoredPlanning, "build", failing_build)
    assert jobs.planning_refresh(spark, make_data(unit_targets=TARGETS)).collect() == []
    assert [row.outcome for row in spark.table("planning_outcomes").collect()] == [
        "failed"
    ] * 9
