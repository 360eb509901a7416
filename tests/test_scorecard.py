"""Test the scorecard against a small hand-calculated dataset and check invariants that must hold for any input."""

from collections import defaultdict

import pytest

from tests.results import collect_by_key, collect_records
from tests.tables import (
    make_budget,
    make_contract,
    day,
    make_instalment,
    line,
    plan,
    make_target,
    make_inspection,
)
from trowel import jobs
from trowel.plans.scorecard.figures import FLOW_COLUMNS


@pytest.fixture(scope="module")
def data(make_data):
    targets = [
        make_target(unit, month)
        for unit in ("North", "South")
        for month in ("2026-07-01", "2026-08-01")
    ]
    return make_data(
        unit_targets=[
            *targets,
            make_target("North", "2026-09-01", min_productive_masons=13),
        ],
        budget_plans=[
            make_budget("Rwanda", branch, "revenue", [400] * 12)
            for branch in ("Hills", "Unknown to operations")
        ],
        contracts=[
            make_contract(
                id="built",
                d100="2026-08-08",
                completed="2026-08-21",
                mason="m1",
                build_on_time=1,
            ),
            make_contract(
                phase="2", product="Plaster", area=100, completed="2026-08-21"
            ),
            make_contract(
                product="Paint", area=100, place="south", completed="2026-08-22"
            ),
            make_contract(
                place="south", signed="2026-07-01", completed="2026-07-02", cso="bo"
            ),
            make_contract(signed="2026-06-02", mason="waiting", status="In Progress"),
            make_contract(signed="2025-08-01", d50="2025-08-14"),
            make_contract(
                id="outsourced", record_type="Contractor", completed="2026-08-04"
            ),
            make_contract(signed="2026-09-18"),
        ],
        payment_plans=[plan("built"), plan("outsourced")],
        instalments=[
            make_instalment("built", "2026-08-08", 70),
            make_instalment("outsourced", "2026-08-08", 5),
        ],
        inspections=[
            make_inspection("built", "2026-08-10", "Redo"),
            make_inspection("built", "2026-08-11"),
        ],
        timesheets=[
            line("m1", "2026-08-07", 25_000, end_date="2026-08-09"),
            line("m1", "2026-08-15", 12_500),
            line("m1", "2026-08-15", 12_500, territory="South"),
            line("m2", "2026-08-01", 99_000, is_deleted=True),
            line("m3", "2026-09-20", 1),
        ],
    )


@pytest.fixture(scope="module")
def cell(spark, data):
    rows = collect_by_key(
        jobs.period_scorecard(spark, data), "name", "month", "week_key"
    )
    return lambda name, week_key="1234", month="08": rows[
        name, f"2026-{month}-01", week_key
    ]


def test_counts_are_per_job_while_area_and_revenue_include_all_phases(cell):
    north = cell("North")
    assert (
        north.contracts_built,
        north.sqme_built,
        north.revenue,
        north.cash_received,
    ) == (1, 43.3, 2000, 70)


def test_paint_area_is_reported_separately_from_scored_area(cell):
    south = cell("South")
    assert (
        south.contracts_built,
        south.sqme_built,
        south.paint_sqme_built,
        south.other_built,
    ) == (1, 0, 33.3, 1)


def test_reinspection_does_not_override_first_qa_failure(cell):
    assert (cell("North", "2").qa_measured, cell("North", "2").pct_qa_pass) == (1, 0)


def test_timesheet_line_counts_work_in_start_week_and_pay_in_end_week(cell):
    start_week = cell("North", "1")
    end_week = cell("North", "2")
    assert (
        start_week.masons_on_timesheet,
        start_week.masons_paid,
        start_week.mason_earnings,
    ) == (2, 0, 0)
    assert (
        end_week.masons_on_timesheet,
        end_week.masons_paid,
        end_week.masons_productive,
    ) == (0, 1, 1)


def test_headcounts_are_distinct_across_units_and_weeks(cell):
    assert [
        cell(name).masons_on_timesheet for name in ("North", "South", "Hills", "Rwanda")
    ] == [2, 1, 2, 2]
    assert [
        cell(name, "3").masons_productive for name in ("North", "South", "Hills")
    ] == [0, 0, 1]
    assert (cell("Hills").csos_active, cell("Hills", "Q", "07").csos_active) == (1, 2)


def test_onsite_mason_counts_as_assigned_only_without_work_in_period(cell):
    periods = [cell("North", "2"), cell("North", "12")]
    assert [(period.masons_onsite, period.masons_assigned) for period in periods] == [
        (2, 2),
        (2, 1),
    ]


def test_stock_metrics_use_last_week_of_period_and_expire(cell):
    assert [
        cell("North", key).collected_not_built for key in ("1", "2", "12", "3")
    ] == [1, 2, 2, 0]
    assert (
        cell("North", "4").masons_onsite,
        cell("North", "1", "09").masons_onsite,
    ) == (1, 0)


def test_incomplete_week_includes_future_timesheets_but_not_future_sales(cell):
    week = cell("North", "3", "09")
    assert (
        week.is_complete,
        week.masons_on_timesheet,
        week.contracts_sold,
        week.build_target,
    ) == (False, 1, 0, 2)


def test_staffing_surplus_does_not_offset_shortfall_in_another_unit(cell):
    district = cell("Hills")
    assert (
        district.min_masons,
        cell("North").masons_total,
        cell("South").masons_total,
    ) == (4, 3, 1)
    assert (district.masons_to_hire, district.territories_short) == (1, 1)


def test_gaps_and_ranks_are_null_without_target(cell):
    south = cell("South", "123", "09")
    assert (
        south.has_targets,
        south.build_target,
        south.masons_to_hire,
        south.rank_sqme,
    ) == (False, None, None, None)
    assert south.rank_prev == 2


def test_quarter_sums_weekly_volumes_and_averages_headcounts(cell):
    quarter = cell("North", "Q", "07")
    assert (
        quarter.n_weeks,
        quarter.build_target,
        quarter.sales_target,
        quarter.min_masons,
    ) == (11, 22, 28.6, 5)


def test_revenue_targets_exist_for_districts_and_countries_only(cell):
    assert [
        cell(name, "13").revenue_target for name in ("North", "Hills", "Mo", "Rwanda")
    ] == [None, 200, None, 400]


def test_rank_change_is_relative_to_same_weeks_of_previous_month(cell):
    rows = [cell("North"), cell("South"), cell("Mo")]
    assert [(row.rank_sqme, row.rank_move) for row in rows] == [
        (1, 1),
        (2, -1),
        (None, None),
    ]


def test_january_weekly_trend_includes_previous_year(spark, data):
    points = collect_by_key(
        jobs.trend_series(spark, data, today=day("2027-01-14")).filter(
            "name = 'North'"
        ),
        "series",
        "point",
    )
    assert sorted(points) == [("month", 1), *(("week", point) for point in range(1, 6))]
    assert (points["week", 1].period_start, points["week", 5].period_start) == (
        day("2026-12-01"),
        day("2027-01-01"),
    )


def test_flows_are_additive_and_headcounts_subadditive_across_weeks_and_units(
    spark, messy_dir
):
    rows = collect_records(
        jobs.period_scorecard(
            spark, messy_dir, month=day("2026-04-01"), today=day("2026-04-07")
        )
    )
    country_month_rows = [
        row for row in rows if row["level"] == "country" and row["is_whole_month"]
    ]
    totals = {(row["country"], row["month"]): row for row in country_month_rows}
    unit_weeks = defaultdict(list)
    for row in rows:
        if row["level"] in ("territory", "branch") and row["is_single_week"]:
            unit_weeks[row["country"], row["month"]].append(row)

    assert len(totals) == 3 * 4
    for key, total in totals.items():
        for column in FLOW_COLUMNS:
            assert total[column] == pytest.approx(
                sum(unit_week[column] for unit_week in unit_weeks[key])
            )
        headcounts = [unit_week["masons_on_timesheet"] for unit_week in unit_weeks[key]]
        assert max(headcounts) <= total["masons_on_timesheet"] <= sum(headcounts)
        assert total["is_complete"] == (total["month"] < day("2026-04-01"))
