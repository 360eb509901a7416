"""Tests for the weekly meeting lists and workbook, using hand-calculated results for two territories."""

from pathlib import Path

import pytest

from tests.results import collect_by_key
from tests.tables import make_contract, day, line, make_target, make_inspection
from trowel import jobs
from trowel.sources.editions import VersionedOutput


@pytest.fixture(scope="module")
def data(make_data):
    """Create three North floors sold, collected and built in week 1 of September, and one South sale in week 2."""
    milestones = {
        "signed": "2026-09-01",
        "d50": "2026-09-02",
        "completed": "2026-09-03",
    }
    return make_data(
        unit_targets=[
            make_target(unit, f"2026-{month}-01", manager=unit, region=region)
            for unit, region in (("North", "East Rwanda"), ("South", "South Rwanda"))
            for month in ("08", "09")
        ],
        contracts=[
            *(make_contract(id=contract_id, **milestones) for contract_id in "abc"),
            make_contract(id="d", place="south", signed="2026-09-08"),
        ],
        timesheets=[line("m1", "2026-09-02", 300), line("m2", "2026-09-09", 100)],
        inspections=[
            make_inspection("a", "2026-09-04"),
            make_inspection("a", "2026-08-30", "Redo", type_c="Territory Lead"),
            make_inspection("b", "2026-09-09", "Redo"),
            make_inspection("c", "2026-08-31", "Redo"),
        ],
    )


def get_non_null_fields(row) -> dict:
    return {
        name: value
        for name, value in row.asDict().items()
        if value is not None and name not in ("block", "name")
    }


def test_focus_lists_rank_lowest_score_first(spark, data):
    focus_lists = collect_by_key(
        jobs.meeting_focus_lists(spark, data), "list_name", "position"
    )
    assert {
        key: (row.name, round(row.score, 3)) for key, row in focus_lists.items()
    } == {
        ("sales", 1): ("South", round(1 / 7.8 / 2, 3)),
        ("sales", 2): ("North", round((3 / 7.8 + 3 / 6) / 2, 3)),
        ("builds East and North", 1): ("North", 30 / 60),
        ("builds South and West", 1): ("South", 0),
        ("productivity", 1): ("Hills", 3 / (2 * 3)),
    }


def test_quality_lists_cover_month_to_date(spark, data):
    def get_quality_lists(**date_range) -> dict:
        by_list = collect_by_key(
            jobs.quality_focus_lists(spark, data, **date_range), "list_name"
        )
        return {
            name: (row.branch, row.checks, row.score) for name, row in by_list.items()
        }

    assert get_quality_lists() == {
        "pass rate": ("Hills", 2, 0.5),
        "agreement": ("Hills", 1, 0),
    }
    assert get_quality_lists(last_day=day("2026-08-31")) == {
        "pass rate": ("Hills", 1, 0)
    }


def test_drilldown_assigns_week_start_to_each_event(spark, data):
    events = collect_by_key(
        jobs.scorecard_drilldown(spark, data).filter("contract_id >= 'c'"),
        "contract_id",
        "event",
    )
    assert {key: str(row.week_start) for key, row in events.items()} == {
        **{("c", event): "2026-09-01" for event in ("sold", "collected", "built")},
        ("c", "checked"): "2026-08-22",
        ("d", "sold"): "2026-09-08",
    }


def test_workbook_populates_and_exports_block_specific_columns(spark, data, tmp_path):
    workbook = collect_by_key(
        jobs.meeting_workbook(spark, data, store_dir=str(tmp_path)), "block", "name"
    )
    assert list(
        get_non_null_fields(workbook["builds East and North", "North"]).values()
    ) == [1, 30, 60, 0.5, 3, 2, 0, 2, 0, 1.5, 3]
    assert list(get_non_null_fields(workbook["pass rate", "Hills"]).values()) == [
        1,
        2,
        1,
        1,
        0,
        0.5,
        0.5,
        0,
        0.9,
    ]

    export_dir = Path(VersionedOutput(spark, f"{tmp_path}/meeting_workbook").current())
    sheets = {
        path.parent.name: path.read_text().splitlines()
        for path in export_dir.glob("*/*.csv")
    }
    assert sheets["agreement"] == [
        "name\tspot_checks\tmatched\tmatch_rate\tpass_target",
        "Hills\t1\t0\t0.0\t0.9",
    ]
    assert [row.split("\t")[0] for row in sheets["sales"]] == ["name", "South", "North"]
    assert (len(sheets), len(sheets["trends"])) == (6, 1 + 2 * 5)
    trend = (
        spark.table("meeting_build_trends")
        .filter("name = 'North'")
        .orderBy("point")
        .collect()
    )
    assert [tuple(row)[-3:] for row in trend] == [
        *[(0, 2, None)] * 3,
        (1, 2, 300),
        (1, 2, 100),
    ]


def test_week_selection_filters_results_but_keeps_monthly_headcount_needs(spark, data):
    workbook = collect_by_key(
        jobs.meeting_workbook(spark, data, week_key="13"), "block", "name"
    )
    north = workbook["builds East and North", "North"]
    assert (
        north.sqme_target,
        north.masons_on_timesheet,
        north.masons_to_hire,
        north.target_per_mason,
    ) == (40, 1, 0, 2)
    assert workbook["pass rate", "Hills"].visits == 1


def test_workbook_accepts_any_month_of_quarter_and_rejects_future_week(spark, data):
    workbook = collect_by_key(
        jobs.meeting_workbook(spark, data, day("2026-08-15"), "Q"), "block", "name"
    )
    assert (
        workbook["sales", "North"].coll_target,
        workbook["pass rate", "Hills"].visits,
    ) == (8 + 6, 3)
    with pytest.raises(ValueError, match="no started period 4"):
        jobs.meeting_workbook(spark, data, week_key="4")
