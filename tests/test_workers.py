import pytest

from tests.results import collect_by_key, run_reference_query, values
from tests.tables import make_contract, day, line, make_target, make_inspection
from trowel import jobs
from trowel.plans.workers.overlap import estimate_headcounts
from trowel.sources.store import StoredTable


@pytest.fixture(scope="module")
def data(make_data):
    return make_data(
        unit_targets=[
            make_target("North", "2026-08-01", sqme_target=86.6),
            make_target("South", "2026-08-01"),
        ],
        people=[{"id": "idle", "name": "Ida"}],
        contracts=[
            make_contract(
                id="job", mason="busy", completed="2026-08-10", build_on_time=0
            ),
            make_contract(mason="idle", area=25, status="On Hold"),
            make_contract(mason="stale", signed="2026-05-22"),
        ],
        inspections=[make_inspection("job", "2026-08-05")],
        timesheets=[
            line("busy", "2026-07-25", 50_000, mason="Old name"),
            line("busy", "2026-08-03", 25_000, mason="New name"),
            line("busy", "2026-08-10", 7, territory="South"),
            line("busy", "2026-08-17", 24_999.9, territory="South"),
            line("busy", "2026-08-18", 0.1, territory="South"),
            line("busy", "2026-08-19", 5, territory="Untargeted", mason="Elsewhere"),
        ],
    )


@pytest.fixture(scope="module")
def roster(spark, data):
    jobs.worker_roster(
        spark, data, start=day("2026-08-01"), end=day("2026-08-31"), week_set="13"
    )
    return collect_by_key(spark.table("worker_roster"), "mason_id")


def test_unselected_week_is_excluded_from_pay_but_not_builds(roster):
    busy = roster["busy"]
    assert (
        busy.timesheets,
        busy.earnings,
        busy.is_productive,
        busy.builds_completed,
    ) == (3, 50_000, True, 1)
    assert (busy.status, busy.unit, busy.mason_name) == ("Working", "South", "New name")
    assert (busy.pct_on_time, busy.pct_qa_pass) == (0, 1)


def test_form_covers_five_weeks_with_per_week_thresholds(roster):
    assert (roster["busy"].form, roster["idle"].form) == ("NYYNY", "NNNNN")
    assert [
        (week.week_label, week.threshold, week.is_selected)
        for week in roster["busy"].weeks
    ] == [
        ("W3 Jul", 25_000, False),
        ("W4 Jul", 50_000, False),
        ("W1 Aug", 25_000, True),
        ("W2 Aug", 25_000, False),
        ("W3 Aug", 25_000, True),
    ]


def test_contract_counts_as_assigned_for_ninety_days_regardless_of_status(roster):
    idle = roster["idle"]
    assert (idle.status, idle.mason_name) == ("Assigned, not started", "Ida")
    assert idle.time_needed_weeks == pytest.approx(2.5)
    assert "stale" not in roster


def test_roster_counts_only_activity_in_selected_territory(spark, data):
    south_df = jobs.worker_roster(spark, data, level="territory", name="South")
    assert [
        (row.mason_id, row.earnings, row.builds_completed) for row in south_df.collect()
    ] == [("busy", 25_007, 0)]


@pytest.mark.parametrize(
    "choice", [{"week_set": "15"}, {"start": day("2026-09-01"), "week_set": "4"}]
)
def test_roster_rejects_invalid_week_selections(spark, data, choice):
    with pytest.raises(ValueError):
        jobs.worker_roster(spark, data, **choice)


def test_district_weekly_earnings_aggregate_territories_through_cutoff_date(
    spark, data
):
    weekly_df = jobs.worker_weekly(
        spark, data, level="district", last_week_end=day("2026-08-17")
    )
    assert values(weekly_df, "week_label", "earnings") == {
        "W4 (22-31 Jul)": 50_000,
        "W1 (01-07 Aug)": 25_000,
        "W2 (08-14 Aug)": 7,
        "W3 (15-21 Aug)": 24_999.9,
    }


def test_monthly_threshold_scales_with_wednesday_count(spark, data):
    months = collect_by_key(jobs.worker_earnings_monthly(spark, data), "month")
    assert {month: (row.threshold, row.flat_bar) for month, row in months.items()} == {
        "2026-07-01": (125_000, 100_000),
        "2026-08-01": (100_000, 100_000),
    }


def test_pools_link_units_transitively_through_regular_masons_only(spark, make_data):
    units_by_mason = {"ab": "AB", "bc": "BC", "pooled labour": "AD"}
    lines = [
        line(mason, "2026-05-04", territory=unit)
        for mason, units in units_by_mason.items()
        for unit in units * 3
    ]
    duplicate_lines = [line("bc", "2026-05-04", territory="D")] * 3
    people = [{"id": mason, "staff_position_c": "Mason"} for mason in ("ab", "bc")]
    targets = [make_target(unit, "2026-01-01") for unit in "ABCD"]
    data_dir = make_data(
        unit_targets=targets, people=people, timesheets=lines + duplicate_lines
    )
    assert {
        unit: tuple(row)[2:]
        for unit, row in collect_by_key(
            jobs.shared_mason_pools(spark, data_dir), "unit"
        ).items()
    } == {
        "A": ("A", 3, 2, 1),
        "B": ("A", 3, 2, 2),
        "C": ("A", 3, 2, 1),
        "D": ("D", 1, 0, 0),
    }


@pytest.fixture(scope="module")
def large_crews(make_data):
    """Create crews that overlap across units and months and are far too large for a sketch to count exactly."""
    crews = [
        ("North", "2026-01-05", 0),
        ("North", "2026-02-05", 10_000),
        ("South", "2026-02-05", 15_000),
    ]
    lines = [
        line(f"m{id_offset + i}", work_date, territory=unit)
        for unit, work_date, id_offset in crews
        for i in range(20_000)
    ]
    return make_data(
        unit_targets=[make_target(unit, "2026-01-01") for unit in ("North", "South")],
        timesheets=lines,
    )


@pytest.mark.parametrize("source", ["sample_dir", "messy_dir", "large_crews"])
def test_stored_sketches_estimate_all_headcounts_within_tolerance(
    request, spark, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    key_columns = ("country", "level", "name", "grain", "period_start")
    job_estimates = collect_by_key(
        jobs.approx_mason_headcount(spark, data_dir, str(tmp_path)), *key_columns
    )
    sketches_df = StoredTable(spark, f"{tmp_path}/mason_crew_sketches").read()
    assert sketches_df.selectExpr("max(length(crew))").first()[0] < 17_000

    exact_rows = run_reference_query("exact_mason_headcount", data_dir)
    for estimates in (
        job_estimates,
        collect_by_key(estimate_headcounts(sketches_df), *key_columns),
    ):
        assert len(estimates) == len(exact_rows)
        for row in exact_rows:
            estimate = estimates[tuple(str(row[column]) for column in key_columns)]
            assert estimate.work_lines == row["work_lines"]
            assert abs(estimate.masons - row["masons"]) <= max(1, 0.05 * row["masons"])


def test_worker_weekly_uses_latest_mason_name_across_territories(spark, make_data):
    lines = [
        line("m", "2026-08-03", mason="Old"),
        line("m", "2026-09-03", mason="New", territory="South"),
    ]
    data_dir = make_data(
        unit_targets=[make_target(unit, "2026-08-01") for unit in ("North", "South")],
        timesheets=lines,
    )
    assert values(
        jobs.worker_weekly(spark, data_dir, "territory", "North"),
        "mason_id",
        "mason_name",
    ) == {"m": "New"}


def test_productivity_bands_change_at_80_and_100_percent_of_threshold(spark, make_data):
    lines = [
        line(f"m{pay}", "2026-09-02", pay) for pay in (25_000, 24_999, 20_000, 19_999)
    ]
    data_dir = make_data(
        unit_targets=[make_target("North", "2026-09-01")], timesheets=lines
    )
    assert [
        tuple(row)[2:] for row in jobs.productivity_bands(spark, data_dir).collect()
    ] == [(4, 1, 2, 1, 0.25, 22_499.5)]


def test_worker_daily_separates_work_from_pay_and_keeps_null_units(spark, make_data):
    lines = [
        line("m", "2026-09-01", 50, end_date="2026-09-02"),
        line("m", "2026-09-02", 9, status="Submitted"),
    ]
    rows_by_date = collect_by_key(
        jobs.worker_daily(
            spark,
            make_data(timesheets=[record | {"territory": None} for record in lines]),
        ),
        "day",
    )
    assert {
        date: (row.unit, row.work_lines, row.pay_lines, row.pay)
        for date, row in rows_by_date.items()
    } == {
        "2026-09-01": (None, 1, 0, 0),
        "2026-09-02": (None, 1, 1, 50),
    }


def test_approval_rate_uses_end_date_and_includes_lines_without_mason(spark, make_data):
    lines = [
        line(None, "2026-08-08"),
        line("m", "2026-08-01", end_date="2026-08-14", status=None),
    ]
    data_dir = make_data(timesheets=[*lines, line("m", "2026-08-09", is_deleted=None)])
    [week] = jobs.timesheet_approval_rate(spark, data_dir).collect()
    assert (str(week.week_start), week.lines, week.approval_rate) == (
        "2026-08-08",
        2,
        0.5,
    )
