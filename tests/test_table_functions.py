import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.results import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_records,
)
from tests.tables import make_contract, day, line, make_target
from trowel import jobs
from trowel.functions.expressions import literal
from trowel.plans.capacity.sql_calls import default_views
from trowel.plans.capacity.table_functions import register_table_functions
from trowel.plans.scorecard.card import scorecard
from trowel.plans.scorecard.facts import fresh_facts
from trowel.plans.scorecard.grid import Grid
from trowel.sources.schemas import SCHEMAS
from trowel.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def session(spark, messy_dir):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    register_table_functions(Snapshot(isolated_session, messy_dir), fresh_facts)
    return isolated_session


@pytest.mark.parametrize(
    ("arguments", "options"),
    [
        ("", {}),
        (
            "'district', NULL, DATE '2026-08-10'",
            {"level": "district", "last_week_end": day("2026-08-10")},
        ),
        (
            "name => 'North', last_week_end => '2027-01-01'::DATE - 100",
            {"name": "North", "last_week_end": day("2026-09-23")},
        ),
    ],
)
def test_worker_weekly_matches_job_output(
    spark, session, messy_dir, arguments, options
):
    jobs.worker_weekly(spark, messy_dir, **options)
    actual_rows = collect_records(
        session.sql(f"SELECT * FROM worker_weekly({arguments})")
    )
    assert actual_rows
    assert_same_rows(actual_rows, collect_records(spark.table("worker_weekly")))


@pytest.mark.parametrize(
    ("country", "month"), [("Rwanda", "2026-07-20"), (None, "2026-12-01")]
)
def test_capacity_focus_matches_job_output(spark, session, messy_dir, country, month):
    actual_df = session.sql(
        "SELECT * FROM capacity_focus(:country, :month)",
        {"country": country, "month": day(month)},
    )
    expected_df = jobs.capacity_focus(spark, messy_dir, country, day(month))
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_capacity_focus_without_arguments_matches_default_view(
    spark, session, messy_dir
):
    view_df = default_views(Snapshot(spark, messy_dir))["capacity_focus"]
    assert_same_rows(
        collect_records(session.sql("SELECT * FROM capacity_focus()")),
        collect_records(view_df),
    )


def test_capacity_focus_is_empty_after_calendar_end_and_raises_before_start(session):
    assert (
        session.sql(
            "SELECT * FROM capacity_focus(month => DATE '2030-01-01')"
        ).collect()
        == []
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="starts with 2024-01"):
        session.sql(
            "SELECT * FROM capacity_focus(month => DATE '2023-12-31')"
        ).collect()


@pytest.mark.parametrize(
    "arguments",
    [
        (None,) * 6,
        ("Rwanda", "district", None, day("2026-06-20"), day("2026-08-10"), "43"),
        (None, None, "Kenya", None, day("2026-05-03"), "Q"),
    ],
)
def test_worker_roster_matches_job_output(spark, session, messy_dir, arguments):
    jobs.worker_roster(spark, messy_dir, *arguments)
    actual_df = session.sql(
        f"SELECT * FROM worker_roster({', '.join(map(literal, arguments))})"
    )
    assert actual_df.dtypes == spark.table("worker_roster").dtypes
    assert (actual_rows := collect_records(actual_df))
    assert_same_rows(actual_rows, collect_records(spark.table("worker_roster")))


def test_roster_is_empty_for_future_weeks_and_rejects_invalid_week(session):
    assert (
        session.sql(
            "SELECT * FROM worker_roster(start_day => DATE '2026-09-01', week_set => '4')"
        ).collect()
        == []
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="digits from 1 to 4"):
        session.sql("SELECT * FROM worker_roster(week_set => '15')").collect()


def test_roster_pushes_down_country_and_date_filters(session):
    plan = get_query_plan(
        session.sql(
            "SELECT * FROM worker_roster('Kenya', end_day => DATE '2026-08-31', week_set => '2')"
        )
    )
    assert "EqualTo(country,Kenya)" in plan and "NestedLoop" not in plan
    assert (
        "GreaterThanOrEqual(start_date,2026-07-08)" in plan
        and "LessThanOrEqual(date_c,2026-08-14)" in plan
    )


def test_missing_mason_name_falls_back_to_id_without_people_table(tuned, make_data):
    data_dir = make_data(
        unit_targets=[make_target("North", "2026-08-01")],
        timesheets=[line("m", "2026-08-03", 5, mason=None)],
    )
    isolated_session = tuned({})
    tables = {
        name: Snapshot(isolated_session, data_dir).table(name)
        for name in SCHEMAS
        if name != "people"
    }
    register_table_functions(
        Snapshot(isolated_session, f"{data_dir}/nowhere", tables=tables),
        names=["worker_roster"],
    )
    assert collect_records(
        isolated_session.sql("SELECT mason_name, earnings FROM worker_roster()")
    ) == [{"mason_name": "m", "earnings": 5}]


@pytest.mark.parametrize("job", [jobs.worker_roster, jobs.worker_weekly])
def test_braces_in_name_are_not_interpolated(spark, messy_dir, job):
    assert job(spark, messy_dir, name="{places} ${x} }").collect() == []


# Cover windows ending in the first month of a quarter, in the second month, and today.
@pytest.mark.parametrize(
    "arguments",
    [
        ("Rwanda", day("2026-07-20"), None),
        (None, day("2026-08-01"), day("2026-04-09")),
        (None,) * 3,
    ],
)
def test_period_scorecard_matches_scorecard_for_same_window(
    spark, session, messy_dir, arguments
):
    actual_df = session.sql(
        f"SELECT * FROM period_scorecard({', '.join(map(literal, arguments))})"
    )
    expected_df = scorecard(Grid.of_window(Snapshot(spark, messy_dir), *arguments))
    assert (
        actual_df.dtypes == expected_df.dtypes
        and "NestedLoop" not in get_query_plan(actual_df)
    )
    assert_same_rows(collect_records(actual_df), collect_records(expected_df))


def test_period_scorecard_rejects_month_before_calendar_start(session):
    with pytest.raises((PySparkException, Py4JJavaError), match="starts with 2023-07"):
        session.sql(
            "SELECT name FROM period_scorecard(first_month => DATE '2023-06-30')"
        ).collect()


def test_worker_weekly_pushes_down_date_filters(session):
    plan = get_query_plan(
        session.sql("SELECT * FROM worker_weekly(NULL, NULL, DATE '2026-09-14')")
    )
    assert (
        "GreaterThanOrEqual(start_date,2026-07-01)" in plan and "NestedLoop" not in plan
    )
    assert "LessThanOrEqual(date_associated_project_completed_c,2026-09-14)" in plan


def test_deep_dive_scores_four_weeks_but_counts_builds_in_selected_weeks(
    tuned, make_data
):
    pay_by_date = {
        "2026-07-25": 40_000,
        "2026-08-03": 19_999,
        "2026-08-17": 12_500,
        "2026-08-24": 99_000,
    }
    lines = [
        line("m", work_date, pay, mason=f"as of {work_date}")
        for work_date, pay in pay_by_date.items()
    ]
    data_dir = make_data(
        unit_targets=[make_target(unit, "2026-08-01") for unit in ("North", "South")],
        timesheets=[
            *lines,
            line("m", "2026-08-16", 12_500, territory="South"),
            line("earlier", "2026-07-21", 7),
        ],
        contracts=[
            make_contract(mason="m", completed=completed_date)
            for completed_date in ("2026-08-04", "2026-08-10")
        ],
    )
    session = tuned({})
    [mason] = jobs.planning_deep_dive(
        session, data_dir, "district", "Hills", day("2026-08-01"), "31"
    ).collect()
    # The last week of July has two Wednesdays, so its pay threshold is doubled.
    assert (mason.pct_1, mason.pct_3, mason.pct_4, mason.form) == (0.8, 0, 1, "ARRG")
    assert (mason.approved_pay, mason.builds, mason.builds_target) == (84_999, 1, 2)
    assert (mason.mason_name, mason.constraint_type, mason.is_focus) == (
        "as of 2026-08-17",
        "SELL MORE",
        False,
    )
    trend = collect_by_key(session.table("planning_trend"), "point")
    assert [trend[point][-2:] for point in range(1, 6)] == [
        (0, 7),
        (0, 40_000),
        (1, 19_999),
        (1, 0),
        (0, 25_000),
    ]


@pytest.mark.parametrize(
    "options", [{"level": "country"}, {"week_set": "4"}, {"month": day("2026-10-01")}]
)
def test_deep_dive_rejects_unsupported_level_and_future_weeks(
    spark, messy_dir, options
):
    with pytest.raises(ValueError, match="no deep dive|no started weeks"):
        jobs.planning_deep_dive(spark, messy_dir, **options)


def test_capacity_focus_ranks_history_only_for_requested_month(session):
    plan_lines = get_query_plan(
        session.sql("SELECT * FROM capacity_focus(NULL, DATE '2026-09-01')")
    ).splitlines()
    explode_parents = [
        parent
        for parent, child in zip(plan_lines, plan_lines[1:])
        if "Generate explode" in child and "[span#" in child
    ]
    assert explode_parents and all(
        re.search(r"Filter .*\(span#\d+ = 33\)", parent) for parent in explode_parents
    )
