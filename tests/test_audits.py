from tests.results import collect_by_key, values
from tests.tables import (
    make_contract_change,
    make_contract,
    day,
    make_instalment,
    line,
    plan,
    make_ledger_entry,
    make_target,
)
from trowel import jobs


def test_only_identical_rows_count_as_duplicates(spark, make_data):
    base_row = line(
        "m", "2026-08-01", id="same", mason="x", district=None, is_deleted=True
    )
    shifted_row = base_row | {"mason": None, "country": "x", "district": "Rwanda"}
    data = make_data(
        timesheets=[base_row, base_row, shifted_row],
        unit_targets=[make_target(None, None)] * 2,
    )
    report = {
        name: tuple(row)[1:]
        for name, row in collect_by_key(
            jobs.source_load(spark, data), "table_name"
        ).items()
    }
    assert report["timesheets"] == (3, 1, 3, day("2026-09-01"))
    assert (report["unit_targets"], report["contracts"]) == (
        (2, 1, 0, None),
        (0, 0, 0, None),
    )
    assert spark.sql("SELECT count(*) FROM timesheets").first()[0] == 3


def test_revenue_reconciliation_assigns_each_contract_to_exactly_one_category(
    spark, make_data
):
    house_fields = {"product": "House"}
    variants = [
        house_fields | {"completed": "2026-09-18"},
        house_fields,
        {"signed": None},
        {"place": "south"},
        {},
    ]
    data = make_data(
        unit_targets=[make_target("North", "2026-01-01")],
        contracts=[
            make_contract(value=10**i, **{"completed": "2026-09-01"} | overrides)
            for i, overrides in enumerate(variants)
        ],
        ledger_lines=[make_ledger_entry("2026-09-30", "Income", 7)],
    )
    september = collect_by_key(
        jobs.revenue_reconciliation(spark, data), "country", "month"
    )["Rwanda", "2026-09-01"]
    assert tuple(september)[2:] == (11_111, 1, 10, 100, 1000, 10_000, 7)


def test_changed_completion_date_restates_old_and_new_months(spark, make_data):
    data = make_data(
        contracts=[
            make_contract(id=contract_id, completed="2026-07-01")
            for contract_id in ("moved", "repriced", "untouched")
        ],
        contract_changes=[
            make_contract_change(1, id="moved", completed="2026-08-01"),
            *[
                make_contract_change(
                    2, id="repriced", completed="2026-07-09", value=None
                )
            ]
            * 2,
            make_contract_change(
                3, id="untouched", deleted=True, synced_at="2026-01-01T00:00"
            ),
        ],
    )
    assert {
        month: tuple(row)[2:]
        for month, row in collect_by_key(
            jobs.restated_months(spark, data), "month"
        ).items()
    } == {
        "2026-07-01": (3000, 1000, 0, 1, 1),
        "2026-08-01": (0, 1000, 1, 0, 0),
    }


def test_milestone_dates_are_validated_against_payments(spark, make_data):
    data = make_data(
        contracts=[make_contract(id="c", d50="2026-08-05", d100="2026-08-06")],
        payment_plans=[plan("c"), plan("c", id="second plan")],
        instalments=[
            make_instalment("c", "2026-08-04", 250),
            make_instalment("c", "2026-08-05", 250, payment_c="second plan"),
        ],
    )
    findings = values(jobs.milestone_audit(spark, data), "milestone", "finding")
    assert findings == {50: "agrees", 100: "not backed by cash"}


def test_unplaced_rows_are_grouped_by_first_failed_check(spark, make_data):
    data = make_data(
        unit_targets=[make_target("North", "2026-08-01")],
        contracts=[
            make_contract(place=location_id)
            for location_id in ("north", "north", "south", "reeds", "nowhere")
        ],
        timesheets=[line("m", "2026-08-03", 5, territory=None)],
    )
    assert {
        key: row[-2:]
        for key, row in collect_by_key(
            jobs.unplaced_rows(spark, data), "source", "reason"
        ).items()
    } == {
        ("contracts", "placed"): (2, 2000),
        ("contracts", "unit without targets"): (1, 1000),
        ("contracts", "no unit"): (1, 1000),
        ("contracts", "no country"): (1, 1000),
        ("timesheets", "no unit"): (1, 5),
    }
