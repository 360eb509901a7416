import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from tests.results import assert_same_rows, collect_records
from tests.tables import day, line, make_target
from trowel import jobs
from trowel.functions.expressions import is_in
from trowel.plans.scorecard import refresh
from trowel.plans.scorecard.refresh import StoredScorecard
from trowel.session import SMALL_TASK_SETTINGS
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import StoredTable

NOON = datetime(2026, 9, 17, 12, tzinfo=timezone.utc)


def test_incremental_refresh_matches_full_scorecard(spark, messy_dir, tmp_path):
    jobs.scorecard_refresh(spark, messy_dir, str(tmp_path), [NOON])
    report_df = jobs.scorecard_refresh(
        spark, messy_dir, str(tmp_path), [NOON + timedelta(minutes=15)]
    )
    assert {
        row.month.month for row in report_df.collect() if row.outcome == "refreshed"
    } == {7, 8, 9}
    stored_rows = collect_records(spark.table("stored_scorecard"))
    assert {
        (row["month"].month > 6, row.pop("built_at").minute) for row in stored_rows
    } == {(False, 0), (True, 15)}
    assert_same_rows(
        stored_rows, collect_records(jobs.period_scorecard(spark, messy_dir))
    )


def test_invalid_timesheet_fails_only_its_month_partition(spark, make_data, tmp_path):
    # The synthetic amount is large enough to overflow any sum.
    data_dir = make_data(
        unit_targets=[make_target("North", "2026-01-01")],
        timesheets=[line("m", "2026-01-20", 1e30)],
    )
    report_df = jobs.scorecard_refresh(
        spark, data_dir, str(tmp_path), today=day("2026-04-20")
    )
    assert [row.outcome for row in report_df.orderBy("month").collect()] == [
        "failed",
        *["refreshed"] * 3,
    ]


def test_missing_table_aborts_refresh_instead_of_failing_partitions(
    spark, make_data, tmp_path
):
    without_timesheets = make_data(
        feed="timesheets", unit_targets=[make_target("North", "2026-01-01")]
    )
    with pytest.raises(AnalysisException, match="timesheets"):
        jobs.scorecard_refresh(spark, without_timesheets, str(tmp_path))


class TestScheduling:
    """Test partition refresh scheduling with a stub scorecard that versions its output and fails for configured months."""

    @pytest.fixture(autouse=True)
    def store(self, spark, make_data, tmp_path, monkeypatch):
        self.edition, self.broken, self.builds_before_stop = 1, [], math.inf
        snapshot = Snapshot(
            spark,
            make_data(unit_targets=[make_target("North", "2026-01-01")]),
            day("2026-05-20"),
        )
        self.open_store = lambda: StoredScorecard(snapshot, str(tmp_path))
        monkeypatch.setattr(refresh, "scorecard", self.stand_in)

    def stand_in(self, grid, months):
        if self.builds_before_stop == 0:
            raise KeyboardInterrupt
        self.builds_before_stop -= 1
        should_fail = is_in("month(month)", self.broken)
        built_expr = f"IF({should_fail}, raise_error('bad rows'), {self.edition}L) AS contracts_built"
        month_expr = "explode(sequence(DATE '2026-01-01', DATE '2026-05-01', INTERVAL 1 MONTH)) AS month"
        df = grid.snapshot.spark.range(1).selectExpr(
            "'Rwanda' AS country", "'country' AS level", month_expr
        )
        return df.selectExpr("*", "TRUE AS is_whole_month", "0D AS revenue", built_expr)

    def run(self, **offset) -> tuple[str, list]:
        """Refresh at NOON plus the offset and return the outcome initials and partition versions in month order."""
        store = self.open_store()
        report_df = store.report(store.refresh(NOON + timedelta(**offset)))
        self.edition += 1
        rows = report_df.orderBy("month").collect()
        return "".join(row.outcome[0] for row in rows), [
            row.contracts_built for row in rows
        ]

    def test_recent_months_refresh_after_minutes_and_older_months_daily(self):
        assert self.run() == ("rrrrr", [1, 1, 1, 1, 1])
        assert self.run(minutes=14) == ("sssss", [1, 1, 1, 1, 1])
        assert self.run(hours=23, minutes=50) == ("ssrrr", [1, 1, 3, 3, 3])
        assert self.run(days=1) == ("rrsss", [4, 4, 3, 3, 3])

    def test_failed_partition_keeps_existing_rows_and_does_not_block_others(self):
        self.run()
        self.broken = [4]
        assert self.run(minutes=20) == ("ssrfr", [1, 1, 2, 1, 2])
        self.broken = []
        assert self.run(minutes=21) == ("sssrs", [1, 1, 2, 3, 2])

    def test_only_missing_partitions_are_built_after_interruption(self):
        self.broken, self.builds_before_stop = [5], 3
        with pytest.raises(KeyboardInterrupt):
            self.run()
        self.edition, self.broken, self.builds_before_stop = 2, [], math.inf
        assert self.run(minutes=1) == ("ssrrr", [1, 1, 2, 2, 2])

    def test_each_partition_is_retried_once_when_all_fail(self):
        self.broken, self.builds_before_stop = [1, 2, 3, 4, 5], 1 + 5
        assert self.run() == ("fffff", [None] * 5)


def test_partitions_are_built_with_small_task_settings(
    spark, make_data, tmp_path, monkeypatch
):
    captured_settings = []

    def capture_settings(table, df, **options):
        captured_settings.append(
            {key: df.sparkSession.conf.get(key) for key in SMALL_TASK_SETTINGS}
        )

    monkeypatch.setattr(refresh, "scorecard", lambda grid, months: spark.range(1))
    monkeypatch.setattr(StoredTable, "write", capture_settings)
    snapshot = Snapshot(
        spark, make_data(unit_targets=[make_target("North", "2026-01-01")])
    )
    StoredScorecard(snapshot, str(tmp_path)).refresh(NOON)
    assert captured_settings == [SMALL_TASK_SETTINGS]
