import pytest

from tests.results import collect_by_key, values
from tests.tables import make_contract, day, make_inspection
from trowel import jobs


def test_first_pass_quality_uses_only_first_inspection_by_qa_staff(spark, make_data):
    inspections = [
        make_inspection("rechecked", "2026-08-01", "Redo"),
        make_inspection("rechecked", "2026-08-02"),
        make_inspection("undecided", "2026-08-01", None),
        make_inspection("one bad step", "2026-08-01"),
        make_inspection(
            "one bad step", "2026-08-09", "pass", record_type="Screed Evaluation"
        ),
        make_inspection(
            "same day", "2026-08-01", "Redo", created_date="2026-08-01T08:00"
        ),
        make_inspection("same day", "2026-08-01", created_date=None),
        make_inspection("others came first", "2025-06-30", "Redo"),
        make_inspection(
            "others came first", "2026-08-01", "Redo", type_c="R&D quality"
        ),
        make_inspection(
            "others came first", "2026-08-01", "Redo", type_c="Territory Lead"
        ),
        make_inspection("others came first", "2026-08-02", type_c="Senior AUDITOR"),
        make_inspection("tomorrow", "2026-09-18"),
    ]
    assert values(
        jobs.first_pass_quality(spark, make_data(inspections=inspections)),
        "contract_id",
        "qa_passed",
    ) == {
        "rechecked": False,
        "undecided": False,
        "one bad step": False,
        "same day": True,
        "others came first": True,
    }


def test_not_ready_visits_are_counted_separately_from_rework(spark, make_data):
    decisions = ["Pass", "Pass", "Not Ready for Evaluation", "Anything else", None]
    data_dir = make_data(
        contracts=[make_contract(id="c")],
        inspections=[
            make_inspection("c", "2026-08-01", decision) for decision in decisions
        ],
    )
    assert tuple(
        collect_by_key(jobs.quality_outcomes(spark, data_dir), "level")["branch"]
    )[4:] == (4, 2, 1, 1, 0.5, 0.25, 0.25, 0.9)


def test_spot_check_treats_different_failure_decisions_as_agreement(spark, make_data):
    decisions_by_contract = {
        "agreed": ("Redo", "Failed"),
        "disputed": ("Pass", "Redo"),
        "one-sided": ("Pass", None),
    }
    inspections = [
        make_inspection(name, "2026-08-01", decision, type_c=role)
        for name, decisions in decisions_by_contract.items()
        for role, decision in zip(("QA", "Territory Lead"), decisions)
    ]
    data_dir = make_data(
        contracts=[make_contract(id=name) for name in decisions_by_contract],
        inspections=inspections,
    )
    assert [
        tuple(row) for row in jobs.spot_check_agreement(spark, data_dir).collect()
    ] == [("Rwanda", "Hills", 2, 1, 0.5)]


def test_task_done_and_contract_completed_flags_can_overlap(spark, make_data):
    task = {
        "task_type": "Compaction",
        "status": "Not Started",
        "created_on": "2026-08-01",
    }
    data_dir = make_data(
        contracts=[
            make_contract(id="finished", completed="2026-09-17"),
            make_contract(id="in work"),
        ],
        inspections=[
            make_inspection("finished", "2026-08-02", "Redo"),
            make_inspection("in work", "2026-08-02", type_c="Territory Lead"),
        ],
        qa_tasks=[
            task | {"id": name, "opportunity_id": name}
            for name in ("finished", "in work", "in work", "gone")
        ],
    )
    assert {
        branch: tuple(row)[3:]
        for branch, row in collect_by_key(
            jobs.open_qa_tasks(spark, data_dir), "branch"
        ).items()
    } == {
        "Hills": (2, 1, 1, 1, day("2026-08-01")),
        None: (1, 0, 1, 0, day("2026-08-01")),
    }
    tasks = collect_by_key(jobs.qa_task_list(spark, data_dir), "task_id")
    assert {task_id: (row.days_open, *row[-3:]) for task_id, row in tasks.items()} == {
        "finished": (47, True, True, False),
        "in work": (47, False, False, True),
        "gone": (47, False, True, False),
    }
    assert (
        jobs.qa_task_list(
            spark, data_dir, territory="North", task_type="Compaction"
        ).count()
        == 2
    )


@pytest.fixture(scope="module")
def visited(make_data):
    """Create three inspections by one officer: two of a North house after a territory lead's, and one in South."""
    return make_data(
        contracts=[
            make_contract(id="n", mason="m"),
            make_contract(id="s", place="south"),
        ],
        people=[{"id": "q", "name": "Quinn"}],
        inspections=[
            make_inspection("n", "2026-07-30", "Failed", type_c="Territory Lead"),
            make_inspection(
                "n",
                "2026-08-08",
                "pass",
                id="first",
                evaluator_c="q",
                comments_c="cracked " * 3000,
            ),
            make_inspection("n", "2026-08-22", id="recheck", evaluator_c="q"),
            make_inspection(
                "s",
                "2026-08-21",
                "Not Ready for Evaluation",
                id="wasted",
                evaluator_c="q",
            ),
        ],
    )


def test_custom_date_range_has_totals_and_spot_checks_use_officer_visit_date(
    spark, visited
):
    date_range = {"first_day": day("2026-08-08"), "last_day": day("2026-08-21")}
    scorecard = collect_by_key(
        jobs.quality_scorecard(spark, visited, **date_range),
        "name",
        "grain",
        "period_start",
    )
    assert tuple(scorecard["Hills", "range", "2026-08-08"])[6:] == (
        2,
        0,
        1,
        1,
        0,
        0.5,
        0.5,
        0.9,
        1,
        1,
        1,
    )
    assert tuple(scorecard["North", "week", "2026-08-22"])[5:] == (
        day("2026-08-31"),
        1,
        1,
        0,
        0,
        1,
        0,
        0,
        0.9,
        0,
        0,
        None,
    )
    assert (
        values(jobs.quality_outcomes(spark, visited, **date_range), "level", "visits")[
            "officer"
        ]
        == 2
    )
    assert jobs.spot_check_agreement(
        spark, visited, first_day=day("2026-08-09")
    ).isEmpty()
    with pytest.raises(ValueError, match="after it ends"):
        jobs.quality_scorecard(spark, visited, first_day=day("2026-10-01"))


def test_location_filter_applies_to_officer_visit_counts(spark, visited):
    jobs.quality_scorecard(spark, visited, territory="North")
    assert values(
        spark.table("quality_scorecard").filter("grain = 'quarter'"), "name", "visits"
    ) == {"North": 2, "q": 2}


def test_visits_are_listed_untruncated_and_only_first_is_spot_check(spark, visited):
    visits = collect_by_key(jobs.quality_visits(spark, visited), "inspection_id")
    assert {
        inspection_id: (row.outcome, row.lead_decision, row.is_matched)
        for inspection_id, row in visits.items()
    } == {
        "first": ("rework", "Failed", True),
        "recheck": ("passed", None, None),
        "wasted": ("not_ready", None, None),
    }
    first = visits["first"]
    assert (
        first.officer_name,
        first.mason_id,
        first.mason_name,
        len(first.comments),
    ) == ("Quinn", "m", None, 24_000)
    filtered_df = jobs.quality_visits(
        spark, visited, branch="Hills", officer="q", outcome="passed"
    )
    assert values(filtered_df, "inspection_id", "unit") == {"recheck": "North"}
