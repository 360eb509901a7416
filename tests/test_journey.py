from pathlib import Path

import pytest

from tests.results import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_reference_query,
    values,
)
from tests.tables import (
    make_contract,
    day,
    make_instalment,
    line,
    plan,
    make_inspection,
)
from trowel import jobs
from trowel.sources.delimited import read_delimited
from trowel.sources.editions import VersionedOutput

TEN_DAYS_AGO = "2026-09-07"
FINISHED = {"completed": TEN_DAYS_AGO, "final_result": "Pass", "paid": 1000}

# One contract per stage, each of which entered its stage ten days ago.
FIELDS_BY_STAGE = {
    "O": {"signed": None, "created_date": f"{TEN_DAYS_AGO}T23:59"},
    "A": {"signed": "2025-12-31", "deposit": TEN_DAYS_AGO},
    "B": {"paid": 499.99, "last_payment": TEN_DAYS_AGO},
    "C": {"paid": 500, "d50": TEN_DAYS_AGO},
    "D": {
        "type_c": "Demonstration",
        "materials_available_c": True,
        "materials": TEN_DAYS_AGO,
    },
    "F": {"termite": TEN_DAYS_AGO},
    "G": {
        "insecticide": "2026-08-04",
        "compaction_result": "Redo",
        "compaction": TEN_DAYS_AGO,
    },
    "H": {
        "product": "Plaster",
        "prior_paint_result": "pass",
        "construction": TEN_DAYS_AGO,
    },
    "I": {
        "compaction_result": "Pass",
        "screed_result": "Failed",
        "screed": TEN_DAYS_AGO,
    },
    "J": {"product": "Paint", "prior_paint_result": "Pass", "d100": TEN_DAYS_AGO},
    "K": {"varnish": "2026-09-18", "paint": TEN_DAYS_AGO},
    "P": {"final_result": "Pass", "final_eval": TEN_DAYS_AGO},
    "L": FINISHED,
    "M": {"product": "Rescreed", "completed": "2025-12-31", "deposit": TEN_DAYS_AGO},
    "N": {"product": "Floor repair", "completed": TEN_DAYS_AGO, "value": 0},
    "Q": {**FINISHED, "stage_name": "Closed Lost", "close_date": TEN_DAYS_AGO},
}
RULE_VIOLATION_CASES = {
    "signed date in the future": {"signed": "2026-09-18", "product": None, "value": 0},
    "no product or price recorded": {"product": "", "value": None},
    "completion date in the future": {"completed": "2026-09-18"},
    "completed before signing": {"completed": "2026-08-02"},
    "completion date before work started": {**FINISHED, "construction": "2026-09-08"},
    "final eval pass but no completion date": {"final_result": "Pass"},
    "completed but never contracted": {**FINISHED, "signed": None},
    "completed without final eval record": {**FINISHED, "final_result": None},
    "completed but not fully paid": {**FINISHED, "paid": 999},
}
OTHER_CASES = {
    "lost undated": {"stage_name": "Closed Lost"},
    "loan": {**FINISHED, "paid": 1, "type_c": "Loan Contract"},
    "old work": {"signed": "2025-06-01", "paid": 500},
    "old but ready": {
        "signed": "2025-06-01",
        "paid": 500,
        "materials_available_c": True,
    },
    "plaster abroad": {
        "product": "Plaster",
        "place": "lake",
        "value": 0.4,
        "paid": 0.3,
    },
    "plaster at home": {"product": "Plaster", "paid": 750, "termite": TEN_DAYS_AGO},
    "bundle abroad": {"product": "Plaster_Paint", "place": "lake", "paid": 750},
    "paint abroad": {"product": "Paint", "place": "lake", "paid": 750},
    "worked on": {"product": "Plaster"},
}


@pytest.fixture(scope="module")
def journey(spark, make_data):
    lines = [
        line("m", date, opportunity_id="worked on")
        for date in ("2026-08-02", "2026-08-20", "2026-08-20")
    ]
    data = make_data(
        contracts=[
            make_contract(id=name, **fields)
            for name, fields in (
                FIELDS_BY_STAGE | RULE_VIOLATION_CASES | OTHER_CASES
            ).items()
        ],
        timesheets=[
            *lines,
            line("m", "2026-08-04", opportunity_id="worked on", is_deleted=True),
        ],
        inspections=[
            make_inspection(
                "worked on",
                "2026-08-10",
                record_type="Mud plaster evaluation",
                _fivetran_deleted=None,
            )
        ],
    )
    jobs.customer_journey(spark, data)
    return collect_by_key(spark.table("customer_journey"), "contract_id")


@pytest.mark.parametrize("code", FIELDS_BY_STAGE)
def test_assigns_stage_code_and_days_in_stage(journey, code):
    assert (journey[code].stage_code, journey[code].days_in_stage) == (code, 10)


@pytest.mark.parametrize("reason", RULE_VIOLATION_CASES)
def test_flags_cleanup_rule_violations(journey, reason):
    assert (journey[reason].cleanup_reason, journey[reason].needs_data_cleanup) == (
        reason,
        True,
    )


def test_completed_loans_and_free_repairs_do_not_require_full_payment(journey):
    assert [journey[name].cleanup_reason for name in ("loan", "N", "L")] == [None] * 3


def test_days_in_stage_is_null_without_date_and_never_negative(journey):
    assert (
        journey["lost undated"].days_in_stage,
        journey["signed date in the future"].days_in_stage,
    ) == (None, 0)


def test_old_contracts_get_separate_bucket_unless_materials_are_available(journey):
    assert [
        journey[name].app_bucket for name in ("old work", "old but ready", "C", "P")
    ] == [2, 5, 4, None]


def test_wall_payment_threshold_depends_on_country_and_product(journey):
    names = ("plaster abroad", "plaster at home", "bundle abroad", "paint abroad")
    assert [journey[name].stage_code for name in names] == ["C", "B", "C", "B"]


def test_start_date_is_earliest_valid_work_event(journey):
    row = journey["worked on"]
    assert (row.first_timesheet, row.started) == (day("2026-08-20"), day("2026-08-10"))


def test_payment_threshold_date_falls_back_to_end_of_day_balances(spark, make_data):
    payments = {
        "2026-08-04": [600, -600, 499.7],
        "2026-08-06": [0.1, 0.2],
        "2026-08-09": [-400],
    }
    data = make_data(
        contracts=[
            make_contract(id="paid", paid=500, d50="2026-08-01"),
            make_contract(id="free", value=0),
            make_contract(),
        ],
        payment_plans=[plan("paid")],
        instalments=[
            make_instalment("paid", date, amount)
            for date, amounts in payments.items()
            for amount in amounts
        ],
    )
    assert sorted(map(tuple, jobs.gate_crossing_date(spark, data).collect())) == [
        ("free", None, None),
        ("paid", day("2026-08-06"), "instalments"),
    ]


def test_position_is_monotonic_with_out_of_order_dates(spark, make_data):
    data = make_data(
        contracts=[
            make_contract(
                signed="2026-06-30", varnish="2026-08-01", construction="2026-09-01"
            )
        ]
    )
    transitions = {
        row.month.month: (row.from_step, row.to_step)
        for row in jobs.journey_position(spark, data).collect()
    }
    assert transitions == {6: (0, 1), 7: (1, 1), 8: (1, 5), 9: (5, 5)}


def test_worklist_uses_literal_search_and_stable_pagination(spark, make_data):
    names = {
        "a": "HERVÉ 5%",
        "b": "Hervé 5%",
        "c": "hervé 5% too",
        "d": "Herve 5%",
        "e": "Hervé 55",
        "f": None,
    }
    data = make_data(
        contracts=[
            make_contract(id=key, customer_name=name, area=ord(key) % 2)
            for key, name in names.items()
        ]
    )
    options = {"search": "vé 5%", "sort_by": "sqme", "page_size": 2}
    assert values(
        jobs.journey_worklist(spark, data, **options), "contract_id", "position"
    ) == {"a": 1, "c": 2, "b": 3}
    assert values(
        jobs.journey_worklist(spark, data, bucket=3, page=2, **options),
        "contract_id",
        "page",
    ) == {"b": 2}
    with pytest.raises(ValueError, match="Cannot sort"):
        jobs.journey_worklist(spark, data, sort_by="colour")


def test_export_replaces_previous_version_and_drops_empty_partitions(
    spark, make_data, tmp_path
):
    customer = {"customer_name": ' "Q",\tq\n', "customer_phone": "+000"}
    jobs.journey_export(
        spark,
        make_data(contracts=[make_contract(**customer), make_contract(paid=500)]),
        str(tmp_path),
    )
    export_df = jobs.journey_export(
        spark, make_data(contracts=[make_contract(**customer)]), str(tmp_path)
    )

    export_dir = VersionedOutput(spark, f"{tmp_path}/journey_export").current()
    assert [path.name for path in Path(export_dir, "csv").glob("app_bucket=*")] == [
        "app_bucket=3"
    ]
    assert [
        {column: row[column] for column in customer} for row in export_df.collect()
    ] == [customer]
    assert_same_rows(
        collect_records(
            read_delimited(spark, f"{export_dir}/tsv", export_df.schema, "\t")
        ),
        collect_records(export_df),
    )


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_cycle_time_percentile_rank_error_is_within_one_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        (row["country"], row["product"], row["leg"]): row["days"]
        for row in run_reference_query("cycle_days", data_dir)
    }
    approx = collect_by_key(
        jobs.approx_cycle_times(spark, data_dir), "country", "product", "leg"
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        durations = exact[key]
        assert row.jobs == len(durations) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in durations
            assert sum(duration < value for duration in durations) <= (
                quantile + 0.01
            ) * len(durations)
            assert sum(duration <= value for duration in durations) >= (
                quantile - 0.01
            ) * len(durations)
