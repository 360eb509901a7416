from collections import defaultdict

from tests.results import collect_by_key, values
from tests.tables import (
    make_budget,
    make_contract,
    day,
    make_instalment,
    plan,
    make_target,
)
from trowel import jobs
from trowel.sources.store import StoredTable


def test_reallocation_preserves_total_and_replaces_recipient_target(spark, make_data):
    rows = [
        make_target(f"Velmora {unit}", month)
        for unit in "AB"
        for month in ("2026-08-01", "2026-09-01")
    ]
    rows += [
        make_target("Velmora B", "2026-09-20", build_target=12),
        make_target("Velmora C", "2026-09-01", build_target=99),
    ]
    rows += [
        make_target("Velmora C", "2026-10-01"),
        make_target("Velmora A", "2026-11-01", build_target=None),
    ]
    actual = collect_by_key(
        jobs.unit_month_targets(spark, make_data(unit_targets=rows)), "month", "unit"
    )
    build_targets = defaultdict(list)
    for month, unit in sorted(actual):
        build_targets[month].append(actual[month, unit].build_target)
    assert build_targets == {
        "2026-08-01": [8, 8],
        "2026-09-01": [5, 10, 5],
        "2026-11-01": [None, None, None],
    }
    assert actual["2026-09-01", "Velmora C"].min_build_productivity == 4


def test_hierarchy_uses_latest_month_and_resolves_region_ties_to_east(spark, make_data):
    rows = [
        make_target("North", "2026-01-01", manager="Old", region="East Rwanda"),
        make_target("North", "2026-02-01", district=None),
        make_target("South", "2026-01-01", region="South Rwanda"),
        make_target("West", "2026-01-01", manager=None, region="South Rwanda"),
    ]
    actual = collect_by_key(
        jobs.place_hierarchy(spark, make_data(unit_targets=rows)), "unit", "level"
    )
    assert actual["North", "district"].name == "Unknown"
    assert tuple(actual["North", "manager"])[2:] == ("Mo", "North", 2, "East and North")
    assert tuple(actual["West", "manager"])[2:] == (
        "Unassigned",
        "West",
        1,
        "South and West",
    )


def test_branch_targets_sum_budget_rows_and_ignore_nulls_and_thirteenth_month(
    spark, make_data, tmp_path
):
    budgets = [
        make_budget("Uganda", "Lake", "builds", [10, None, 0], year=2027),
        make_budget("Uganda", "Lake", "builds", [1] + [None] * 11 + [99], year=2027),
        make_budget("Uganda", "Lake", "sqme", [200, 300], year=2027),
        make_budget("Uganda", "Lake", "builds", [5]),
    ]
    targets_df = jobs.branch_capacity_targets(
        spark, make_data(budget_plans=budgets), year=2027, store_dir=str(tmp_path)
    )
    assert {
        month: tuple(row)[3:]
        for month, row in collect_by_key(targets_df, "month").items()
    } == {
        "2027-01-01": (11, 200, 2.75, 4, 9),
        "2027-03-01": (0, None, 0, 4, 9),
    }
    assert StoredTable(spark, f"{tmp_path}/branch_capacity_targets").read().count() == 2


def test_location_directory_applies_country_specific_mapping(spark, make_data):
    data = make_data(unit_targets=[make_target("North", "2026-01-01")])
    actual = collect_by_key(jobs.location_directory(spark, data), "location_id")
    assert {
        location_id: tuple(actual[location_id])[-4:]
        for location_id in ("north", "south", "lake", "reeds", "rift")
    } == {
        "north": ("Hills", "North", "Hills", True),
        "south": ("Hills", "South", "Hills", False),
        "lake": ("Lake", "Lake", "Lake", False),
        "reeds": (None, None, "Lake", False),
        "rift": ("Rift", "Rift", "Rift", False),
    }


def test_contract_master_filters_and_enriches_contracts(spark, make_data):
    contracts = [
        make_contract(id="unstamped half", d100="2026-08-09"),
        make_contract(id="half before signing", d50="2026-07-01", d100="2026-08-09"),
        make_contract(
            id="plaster", product="Plaster", d50="2026-08-04", place="nowhere"
        ),
        make_contract(signed="2023-12-31"),
        make_contract(stage_name=None),
        make_contract(deleted=None),
    ]
    people = [
        {"id": "ana", "name": "Ana", "employee_s_supervisor_c": "bo"},
        {"id": "bo", "name": "Bo"},
    ]
    jobs.contract_master(spark, make_data(contracts=contracts, people=people))
    master_df = spark.table("contract_master")
    expected_dates = {
        "unstamped half": day("2026-08-09"),
        "half before signing": None,
        "plaster": None,
    }
    assert values(master_df, "contract_id", "collected") == expected_dates
    plaster = collect_by_key(master_df, "contract_id")["plaster"]
    assert (plaster.sqme, plaster.country, plaster.supervisor_name) == (
        3.33,
        None,
        "Bo",
    )
    assert plaster.buildable == plaster.signed


def test_cash_lines_include_old_and_lost_contracts_but_exclude_refunds_and_houses(
    spark, make_data
):
    lost_contract = make_contract(
        id="lost", stage_name="Closed Lost", signed="2023-01-01"
    )
    contracts = [lost_contract, make_contract(id="house", product="House")]
    instalments = [
        make_instalment("lost", "2026-09-17", -5, id="reversal"),
        make_instalment("lost", "2026-09-01", None, id="blank", is_deleted=None),
        make_instalment("lost", "2026-09-18", 1),
        make_instalment("lost", "2026-09-01", 1, status_c="Refunded"),
        make_instalment("house", "2026-09-01", 1),
        make_instalment("no plan", "2026-09-01", 1),
    ]
    data = make_data(
        contracts=contracts,
        payment_plans=[plan("lost"), plan("house")],
        instalments=instalments,
    )
    assert values(jobs.cash_lines(spark, data), "instalment_id", "amount") == {
        "reversal": -5,
        "blank": 0,
    }


def test_future_branch_budget_applies_once_its_year_starts(spark, make_data):
    data = make_data(
        budget_plans=[
            make_budget("Kenya", "Rift", "builds", [8], year) for year in (2027, 2028)
        ]
    )
    assert jobs.unit_month_targets(spark, data).isEmpty()
    targets_df = jobs.scorecard_targets(spark, data, today=day("2027-01-25")).filter(
        "week_key = '1234'"
    )
    assert values(targets_df.filter("name = 'Rift'"), "month", "build_target") == {
        "2026-12-01": None,
        "2027-01-01": 8,
    }


def test_monthly_branch_target_is_max_of_daily_targets(spark, make_data):
    daily_targets = [
        ("Lake Branch", "2026-07-01", 8),
        ("Lake", "2026-07-31", 9),
        (None, "2026-07-02", 99),
    ]
    targets = [
        make_target(branch, target_date, country="Uganda", build_target=builds)
        for branch, target_date, builds in daily_targets
    ]
    [row] = jobs.branch_month_targets(spark, make_data(unit_targets=targets)).collect()
    assert (row.branch, row.build_target, row.sqme_target) == ("Lake", 9, 80)


def test_classifies_each_distinct_product_text_of_non_deleted_contracts(
    spark, make_data
):
    product_texts = ["Plaster_Paint", "Plaster_Paint", "Cluster", "cluster", None]
    data = make_data(
        contracts=[
            *(make_contract(product=text) for text in product_texts),
            make_contract(deleted=True),
        ]
    )
    actual = {
        text: row[1:]
        for text, row in collect_by_key(
            jobs.product_classes(spark, data), "product_text"
        ).items()
    }
    assert actual.pop("Plaster_Paint") == ("Paint", 2)
    assert actual == {
        "Cluster": ("Floor", 1),
        "cluster": ("Other", 1),
        None: ("Unknown", 1),
    }
