import logging

import pytest

from tests.results import assert_same_rows, collect_by_key, collect_records, values
from tests.tables import make_budget, make_contract, day, make_ledger_entry
from trowel import jobs

COGS = "Cost of Goods Sold"


@pytest.fixture(scope="module")
def data(make_data):
    """Create three closed months (March has no exchange rate) and an April whose COGS entries net to zero."""
    january = {
        "Income": 100,
        COGS: 150,
        "District Overheads": 50,
        "Country Overheads": 100,
        "Global Overheads": 200,
    }
    return make_data(
        contracts=[
            make_contract(completed="2026-01-10"),
            make_contract(completed="2026-02-10", area=30),
        ],
        ledger_lines=[
            *(
                make_ledger_entry("2026-01-15", group, amount)
                for group, amount in january.items()
            ),
            make_ledger_entry("2026-01-01", "Other Income", 999),
            make_ledger_entry("2026-02-01", COGS, 120),
            make_ledger_entry("2026-03-01", COGS, 80, branch="Unbudgeted"),
            *(
                make_ledger_entry("2026-04-01", COGS, amount)
                for amount in (0.1, 0.2, -0.3)
            ),
            make_ledger_entry("2026-10-01", COGS, 1),
        ],
        budget_plans=[
            make_budget("Rwanda", None, "rate_per_usd", [2, 4]),
            make_budget("Rwanda", None, "rate_per_usd", [1, 1]),
            make_budget("Rwanda", None, "cogs", [80, 80]),
            make_budget("Rwanda", None, "sqme", [10, 10]),
            make_budget("Rwanda", "Hills", "cogs", [60, None, 60]),
            make_budget("Rwanda", "Hills", "sqme", [20]),
        ],
    )


def test_burn_accumulates_overheads_by_layer_and_excludes_other_income(
    spark, data, tmp_path
):
    first_run = collect_records(jobs.country_financials(spark, data, str(tmp_path)))
    assert_same_rows(
        collect_records(jobs.country_financials(spark, data, str(tmp_path))), first_run
    )
    by_month = collect_by_key(spark.table("country_financials"), "month")
    january = by_month["2026-01-01"]
    assert (january.cts_branch, january.cts_country, january.cts_company) == (
        -10,
        -20,
        -40,
    )
    assert january.cts_country_usd == -10
    assert {
        row.month_label: (row.books_closed, row.burn_country_usd)
        for row in by_month.values()
    } == {
        "2026-01 (Jan)": (1, -100),
        "2026-02 (Feb)": (1, -30),
        "2026-03 (Mar)": (1, None),
        "2026-04 (Apr)": (0, None),
    }


def test_branch_actuals_default_to_zero_and_budgets_to_null(spark, data):
    by_month = collect_by_key(jobs.branch_financials(spark, data), "month")
    assert [
        (row.burn, row.burn_target, row.sqme_target, row.books_closed)
        for _, row in sorted(by_month.items())
    ] == [
        (-100, -60, 20, 1),
        (-120, None, None, 1),
        (0, -60, 0, 1),
        (0, None, None, 0),
    ]


def test_ytd_cost_is_ratio_of_sums_at_monthly_exchange_rates(spark, data):
    by_currency = collect_by_key(jobs.cost_to_serve_ytd(spark, data), "currency")
    assert tuple(by_currency["USD"])[2:] == (2, day("2026-02-01"), 1, 2, -1, 130 / 40)
    assert tuple(by_currency["local"])[2:] == (
        3,
        day("2026-03-01"),
        None,
        None,
        None,
        400 / 40,
    )


def test_dashboard_keeps_empty_cells_for_full_past_year(spark, data):
    cells = jobs.executive_dashboard(spark, data, year=2025).collect()
    assert len(cells) == 3 * 12 * 3
    assert {(row.actual, row.is_current_month) for row in cells} == {(None, False)}


def test_budget_load_reports_usd_cost_to_serve(spark, data, caplog):
    with caplog.at_level(logging.INFO, "trowel"):
        assert jobs.country_budget(spark, data).count() == 4
    assert "Rwanda 2026-01: 4.0 USD" in caplog.text
    assert values(spark.table("country_budget_check"), "month", "cts_budget_usd") == {
        "2026-01-01": 4,
        "2026-02-01": 2,
    }


def test_branch_grid_converts_monthly_costs_to_usd_and_aggregates_ytd(spark, data):
    [row] = jobs.branch_cost_grid(spark, data).collect()
    assert (row.branch, row.position, row.m01, row.m02, row.m03) == (
        "Hills",
        1,
        100 / 2 / 10,
        120 / 4 / 30,
        None,
    )
    assert (row.ytd_cts, row.ytd_target) == ((50 + 30) / 40, 30 / 20)


def test_only_floors_and_plaster_count_towards_area_budget(spark, make_data):
    areas = {"Floor": 10, "Plaster": 1000, "Paint": 2000, "Rescreed": 3000}
    contracts = [
        make_contract(product=product, area=area, completed="2026-01-10")
        for product, area in areas.items()
    ]
    data = make_data(
        contracts=contracts,
        budget_plans=[make_budget("Rwanda", "Hills", "sqme", [686, 5])],
    )
    assert {
        month: tuple(row)[2:]
        for month, row in collect_by_key(
            jobs.company_kpi_monthly(spark, data), "month"
        ).items()
    } == {
        "2026-01-01": (10, 333, 666, 999, 343, 2008, 686, 0.5),
        "2026-02-01": (0, 0, 0, 0, 0, 0, 5, 0),
    }


def test_budgeted_cost_is_ratio_of_sums_not_mean_of_ratios(spark, make_data):
    entries = [
        ("A", "sqme", 10),
        ("A", "cogs", 100),
        ("B", "sqme", 90),
        ("B", "cogs", 150),
        ("B", "revenue", 50),
    ]
    budgets = [
        make_budget("Uganda", branch, metric, [amount])
        for branch, metric, amount in entries
    ]
    data = make_data(
        budget_plans=[*budgets, make_budget("Uganda", None, "rate_per_usd", [4])]
    )
    [january] = jobs.budget_cost_to_serve(spark, data).collect()
    assert (
        january.layer,
        january.burn_budget,
        january.cts_budget,
        january.cts_budget_usd,
    ) == ("branch", -200, -2, 0.5)


def test_daily_revenue_includes_all_phases_and_excludes_contractors_and_lost_contracts(
    spark, make_data
):
    overrides = [
        {},
        {"phase": "2"},
        {"record_type": "Contractor"},
        {"stage_name": "Closed Lost"},
    ]
    data = make_data(
        contracts=[
            make_contract(completed="2026-12-01", value=0.1, **fields)
            for fields in overrides
        ]
    )
    [row] = jobs.completed_value_daily(spark, data).collect()
    assert (row.territory, row.contracts, row.jobs, row.completed_value) == (
        "North",
        2,
        1,
        0.2,
    )
