"""Test journey board summaries and lists against hand-calculated results for a small set of contracts."""

from collections import Counter

import pytest

from tests.results import collect_by_key, values
from tests.tables import make_contract, day, make_inspection
from trowel import jobs


@pytest.fixture(scope="module")
def data(make_data):
    """Build contracts that default to 10 square meters and a value of 1000. Numeric ID suffixes are days in stage."""
    in_progress_fields = {"paid": 500, "construction": "2026-09-07"}
    return make_data(
        contracts=[
            make_contract(id="unpaid 30", signed="2026-08-18", customer_name="Odile"),
            make_contract(id="unpaid 31", signed="2026-08-17", paid=100),
            make_contract(id="unpaid 91", signed="2026-06-18", place="south"),
            make_contract(id="paid 7", paid=500, d50="2026-09-10", area=25),
            make_contract(
                id="ready 2",
                paid=600,
                materials_available_c=True,
                materials="2026-09-15",
                area=5,
            ),
            make_contract(id="floor 10", **in_progress_fields),
            make_contract(id="old floor 10", signed="2025-05-05", **in_progress_fields),
            make_contract(id="checked floor 10", **in_progress_fields),
            make_contract(
                id="wall 10", product="Plaster", area=30, **in_progress_fields
            ),
            make_contract(id="no unit 10", place="reeds", **in_progress_fields),
            make_contract(
                id="built in August",
                paid=1000,
                d50="2026-08-05",
                completed="2026-08-31",
                area=45,
            ),
            make_contract(id="built this month", paid=1000, completed="2026-09-01"),
            make_contract(id="lost", stage_name="Closed Lost", close_date="2026-09-02"),
        ],
        inspections=[
            make_inspection("floor 10", "2026-09-10", "Redo"),
            make_inspection("old floor 10", "2026-09-10", type_c="Territory Lead"),
            make_inspection("checked floor 10", "2026-09-10"),
            make_inspection(
                "checked floor 10", "2026-09-11", record_type="Screed Evaluation"
            ),
        ],
    )


def test_stage_aging_reports_volume_balance_median_age_and_age_buckets(spark, data):
    cards = {
        key: tuple(row)[2:]
        for key, row in collect_by_key(
            jobs.stage_aging(spark, data), "country", "app_bucket"
        ).items()
    }
    assert cards["Rwanda", 3] == (3, 30, 2900, 2, 0, 31, 1, 1, 0, 1, 0)
    assert cards["Rwanda", 4] == (1, 25, 500, 0, 1, 7, 1, 0, 0, 0, 0)
    assert (
        values(
            jobs.stage_aging(spark, data, territory="North"),
            "app_bucket",
            "median_days",
        )[3]
        == 30.5
    )


def test_stage_matrix_includes_row_and_column_totals(spark, data):
    matrix = collect_by_key(
        jobs.stage_matrix(spark, data).filter("country = 'Rwanda'"), "place", "measure"
    )
    assert tuple(matrix["North", "contracts"])[3:] == (
        False,
        0,
        1,
        2,
        1,
        1,
        3,
        0,
        2,
        10,
    )
    assert tuple(matrix[None, "sqme"])[3:] == (True, 0, 10, 30, 25, 5, 30, 0, 55, 155)


def test_backlog_cover_uses_complete_months_only(spark, data):
    assert [tuple(row) for row in jobs.backlog_cover(spark, data).collect()] == [
        ("Rwanda", "Hills", 2, 30, 7, 15, 2)
    ]


def test_funnel_finished_phase_includes_only_current_month_builds(spark, data):
    funnel = collect_by_key(
        jobs.unit_funnel(spark, data).filter("unit = 'North'"), "phase"
    )
    assert {
        phase: (row.contracts, row.owed, row.over_30_days)
        for phase, row in funnel.items()
    } == {
        "Sold, not paid": (2, 1900, 1),
        "Paid, not started": (2, 900, 0),
        "In progress": (4, 2000, 0),
        "Finished this month": (1, 0, 0),
    }


def test_in_progress_house_awaits_first_inspection_not_yet_passed(spark, data):
    assert values(jobs.waiting_houses(spark, data), "contract_id", "awaited") == {
        "floor 10": "compaction",
        "old floor 10": "screed",
        "checked floor 10": "delivery",
        "wall 10": "prior_paint",
    }
    assert [tuple(row) for row in jobs.waiting_for(spark, data).collect()] == [
        ("Rwanda", "North", 1, 1, 1, 1, 4)
    ]


def test_journey_events_include_only_steps_with_dates(spark, data):
    events_df = jobs.journey_events(spark, data).filter(
        "contract_id IN ('built in August', 'lost')"
    )
    assert {
        key: row.event_date
        for key, row in collect_by_key(events_df, "contract_id", "step").items()
    } == {
        ("built in August", "Signed"): day("2026-08-03"),
        ("built in August", "Paid"): day("2026-08-05"),
        ("built in August", "Completed"): day("2026-08-31"),
        ("lost", "Signed"): day("2026-08-03"),
        ("lost", "Lost"): day("2026-09-02"),
    }


def test_board_splits_in_progress_houses_and_computes_median_per_location(spark, data):
    jobs.journey_board(spark, data)
    board = collect_by_key(spark.table("journey_board"), "name", "card")
    waiting_counts = dict.fromkeys(
        ["compaction", "screed", "prior_paint", "delivery"], 1
    )
    country_counts = {
        card: row.contracts for (name, card), row in board.items() if name == "Rwanda"
    }
    assert country_counts == {"2": 1, "3": 3, "4": 1, "5": 1, "8": 2, **waiting_counts}
    assert [board[name, "3"].median_days for name in ("North", "South", "Hills")] == [
        30.5,
        91,
        31,
    ]
    assert {row.country for row in board.values()} == {"Rwanda"}


@pytest.mark.parametrize(
    "choice", [{"territory": "North"}, {"territory": "North", "search": "ODI"}]
)
def test_card_list_row_counts_match_board_counts(spark, data, choice):
    counts_by_card = Counter(
        row.card for row in jobs.journey_card_list(spark, data, **choice).collect()
    )
    assert counts_by_card and counts_by_card == values(
        jobs.journey_board(spark, data, **choice), "card", "contracts"
    )


def test_pagination_is_applied_after_location_filter(spark, data):
    options = {"territory": "North", "page": 2, "page_size": 1}
    for page_df in (
        jobs.journey_card_list(spark, data, "3", **options),
        jobs.journey_worklist(spark, data, 3, **options),
    ):
        assert values(page_df, "contract_id", "position") == {"unpaid 30": 2}


def test_unfiltered_worklist_includes_all_open_contracts(spark, data):
    assert jobs.journey_worklist(spark, data).count() == 10
