import re

import pytest
from pyspark.errors import PySparkException

from tests.results import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_reference_query,
)
from tests.tables import make_budget, make_contract, day, line, make_target
from trowel import jobs
from trowel.plans.capacity.sql_calls import CapacitySql
from trowel.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def data(make_data):
    """Build data where North has August collections but few builds, and drops from 10 to 8 masons in April and August."""
    crew_sizes = {"2026-03-02": 10, "2026-04-02": 8, "2026-07-02": 10, "2026-08-02": 8}
    return make_data(
        unit_targets=[
            make_target("North", f"2026-{month:02}-01") for month in range(3, 10)
        ],
        budget_plans=[make_budget("Uganda", "Lake", "builds", [8] * 12)],
        contracts=[
            *(make_contract(d50="2026-08-04") for _ in range(3)),
            make_contract(
                d50="2026-08-04",
                completed="2026-08-20",
                area=4,
                record_type="Contractor",
            ),
            make_contract(d100="2026-08-04"),
            make_contract(signed="2026-09-19"),
        ],
        timesheets=[
            line(f"m{i}", work_date, 100)
            for work_date, size in crew_sizes.items()
            for i in range(size)
        ],
    )


@pytest.fixture(scope="module")
def north(spark, data):
    rows = collect_by_key(
        jobs.capacity_focus(spark, data, country="Rwanda").filter("name = 'North'"),
        "month",
        "week_key",
    )
    return lambda month, week_key="1234": rows[f"2026-{month}-01", week_key]


def test_capacity_includes_contractors_and_future_dates_but_not_collections_without_d50(
    north,
):
    assert (
        north("08").contracts_collected,
        north("08").contracts_built,
        north("09", "3").contracts_sold,
    ) == (4, 1, 1)


def test_drop_of_exactly_20_percent_triggers_alert_after_eight_weeks_of_history(north):
    assert (north("04", "3").masons_prev_4w, north("04", "3").trig_masons) == (0, False)
    eighth_week = north("04", "4")
    assert (
        eighth_week.masons_prev_4w,
        eighth_week.masons_4w,
        eighth_week.trig_masons,
        eighth_week.trig_earnings,
    ) == (10, 8, True, False)


def test_focus_starts_in_fourth_week_and_ignores_incomplete_weeks(north):
    assert [north("03", week).focus_weeks for week in "1234"] == [0, 0, 0, 1]
    assert (north("03", "4").is_new_focus, north("04", "1").is_new_focus) == (
        True,
        False,
    )
    complete_weeks = 6 * 4 + 2
    for week in "23":
        assert (north("09", week).focus_as_of, north("09", week).focus_weeks) == (
            day("2026-09-14"),
            complete_weeks - 3,
        )


def test_week_labels_and_approval_rates(north):
    assert (north("08", "2").week_label, north("08", "134").week_label) == (
        "W2 (08-14 Aug)",
        "W1+W3+W4",
    )
    assert (north("08", "1").approval_rate, north("08", "12").approval_rate) == (
        1,
        None,
    )


def test_summary_text_reports_row_metrics(north):
    august, june = north("08"), north("06")
    assert august.constraint_reading == "Building is the bottleneck"
    assert august.diagnosis == "Builds per mason came to 0.13; the standard is 4."
    assert (
        august.takeaway
        == f"Hardly anything was built in recent weeks. {august.diagnosis}"
    )
    assert (june.constraint_reading, june.diagnosis) == (
        "Nothing was collected or built",
        None,
    )
    assert june.takeaway.endswith("Too few masons: 0 of 2 needed, 2 to hire.")


def test_district_diagnosis_reports_understaffed_units_instead_of_net_total(
    spark, make_data
):
    targets = [
        make_target(unit, "2026-09-01", min_productive_masons=2.5)
        for unit in ("North", "South")
    ]
    timesheets = [line(f"n{i}", "2026-09-02") for i in range(2)]
    timesheets += [line(f"s{i}", "2026-09-02", territory="South") for i in range(6)]
    paid_contracts = [
        make_contract(d50="2026-09-02", completed="2026-09-03" if i % 2 else None)
        for i in range(12)
    ]
    data = make_data(
        unit_targets=targets, timesheets=timesheets, contracts=paid_contracts
    )
    takeaways = collect_by_key(
        jobs.capacity_takeaways(spark, data).filter(
            "month = '2026-09-01' AND week_key = '1'"
        ),
        "name",
    )
    assert takeaways["North"].diagnosis == "Too few masons: 2 of 3 needed, 1 to hire."
    assert (
        takeaways["Hills"].diagnosis
        == "Too few masons in 1 of its 2 units, 1 to hire there."
    )


def test_summary_text_is_consistent_with_row_metrics(spark, sample_dir):
    for row in collect_records(
        jobs.capacity_focus(spark, sample_dir).select(
            "diagnosis", "takeaway", "sales_target"
        )
    ):
        summary = f"{row['diagnosis']} {row['takeaway']}"
        assert all(
            float(actual) < float(required)
            for actual, required in re.findall(r"([\d.]+) of ([\d.]+) needed", summary)
        )
        assert not re.search(r"\.\d+ (needed|to hire)", summary)
        assert row["sales_target"] or "as planned" not in summary


@pytest.fixture(scope="module")
def messy_page(spark, messy_dir):
    return collect_records(jobs.capacity_focus(spark, messy_dir))


@pytest.mark.parametrize(
    "part",
    ["capacity_constraints", "capacity_diagnosis", "capacity_blocks", "focus_ranking"],
)
def test_capacity_focus_matches_component_reference_queries(
    messy_page, messy_dir, part
):
    expected, rows = run_reference_query(part, messy_dir), messy_page
    if "week_end" in expected[0]:
        rows = [
            row | {"week_end": row["period_end"]}
            for row in rows
            if row["is_single_week"] and row["is_complete"]
        ]
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in rows], expected
    )


def test_takeaways_are_complete_sentences_and_match_capacity_focus(
    spark, messy_dir, messy_page
):
    rows = collect_records(jobs.capacity_takeaways(spark, messy_dir))
    assert_same_rows(
        rows, [{column: row[column] for column in rows[0]} for row in messy_page]
    )
    for row in rows:
        assert row["constraint_reading"] and row["takeaway"].endswith(".")
        assert (row["diagnosis"] is None) == (row["side"] is None)
        assert (". " in row["takeaway"]) == (row["weakest_4w"] in ("built", "sold"))


def test_monthly_territory_capacity_reports_surplus_and_rounds_area_half_up(
    spark, make_data
):
    contracts = [
        make_contract(completed="2026-09-30", product=None, area=0.25),
        make_contract(completed="2026-09-01", area=2.25),
    ]
    timesheets = [
        line(mason, "2026-09-02", territory=" North ", is_deleted=None)
        for mason in "abcc"
    ]
    data = make_data(
        unit_targets=[make_target("North", "2026-09-01")],
        contracts=contracts,
        timesheets=timesheets,
    )
    [row] = jobs.territory_capacity_monthly(spark, data).collect()
    assert (
        row.builds_completed,
        row.sqme_built,
        row.masons_active,
        row.masons_short,
    ) == (2, 3, 3, -1)
    assert (
        spark.sql("SELECT manager FROM territory_capacity_monthly").first().manager
        == "Mo"
    )


def test_daily_branch_targets_are_deduplicated_per_month_not_summed(spark, make_data):
    targets = [
        make_target("Lake Branch", f"2026-07-{day_num:02}", country="Uganda")
        for day_num in range(1, 32)
    ]
    completed_contract = make_contract(
        country_c="Uganda", place="reeds", completed="2026-08-05"
    )
    data = make_data(unit_targets=targets, contracts=[completed_contract])
    actual = collect_by_key(jobs.branch_builds_monthly(spark, data), "branch", "month")
    assert {key: (row.builds, row.build_target) for key, row in actual.items()} == {
        ("Lake", "2026-07-01"): (0, 8),
        ("Lake", "2026-08-01"): (1, None),
    }


@pytest.fixture(scope="module")
def sql(spark, data):
    return CapacitySql(Snapshot(spark, data)).sql


class TestSqlCalls:
    @pytest.mark.parametrize(
        ("call", "expected"),
        [
            (
                "period_scorecard('Uganda', DATE '2027-01-05')",
                (1, "2026-07-01", "2026-09-01"),
            ),
            (
                "period_scorecard(month => '2026-05-09', first_month => '2026-05-01')",
                (2, "2026-04-01", "2026-05-01"),
            ),
            (
                "capacity_focus(initcap('rwanda'), add_months(DATE '2026-09-01', -1))",
                (1, "2026-02-01", "2026-08-01"),
            ),
        ],
    )
    def test_arguments_set_the_country_and_window(self, sql, call, expected):
        query = f"SELECT count(DISTINCT country), STRING(min(month)), STRING(max(month)) FROM {{{call}}}"
        assert tuple(sql(query).first()) == expected

    def test_future_window_returns_no_rows(self, sql):
        assert (
            sql("SELECT * FROM {period_scorecard(NULL, DATE '2030-01-01')}").collect()
            == []
        )

    def test_multiple_calls_can_be_joined(self, sql):
        joined_df = sql("""
            SELECT count(*) AS weeks, count(DISTINCT mason_id) AS masons
            FROM {worker_roster('Rwanda', 'district', 'Hills', DATE '2026-08-01', DATE '2026-08-31', '1')} AS roster
            JOIN {worker_weekly('territory', 'North', DATE '2026-08-31')} AS weeks USING (mason_id)
            """)
        assert tuple(joined_df.first()) == (16, 8)

    @pytest.mark.parametrize(
        "call", ["period_scorecard(month => 'August')", "worker_weekly(1, 2, 3, 4)"]
    )
    def test_spark_rejects_invalid_argument_types(self, sql, call):
        with pytest.raises(PySparkException):
            sql(f"SELECT * FROM {{{call}}}")

    @pytest.mark.parametrize("view", ["period_scorecard_all", "capacity_focus_all"])
    def test_default_views_have_eighteen_month_lookback(self, spark, sql, view):
        assert sql(f"SELECT min(month) FROM {view}").first()[0] == day("2025-03-01")
        assert spark.catalog.tableExists(view)

    @pytest.mark.parametrize(
        "view", ["period_scorecard_all", "capacity_focus_all", "worker_weekly_all"]
    )
    def test_default_views_are_readable_from_another_session(self, spark, sql, view):
        assert (
            spark.newSession()
            .sql(f"SELECT name FROM global_temp.{view} WHERE name = 'North'")
            .count()
        )

    def test_default_worker_view_includes_territory_and_district_levels(self, sql):
        assert {
            row.level for row in sql("SELECT level FROM worker_weekly_all").collect()
        } == {"territory", "district"}
