import pytest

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


def make_sales_agent(agent_id: str, **fields) -> dict:
    return {
        "id": agent_id,
        "employee_status_c": "Active",
        "staff_position_c": " Sales Rep ",
    } | fields


@pytest.fixture(scope="module")
def rwanda(spark, make_data):
    data = make_data(
        people=[
            make_sales_agent(
                "ana", hire_date_c="2026-06-16", work_location_c=" Plains "
            )
        ],
        unit_targets=[
            make_target(unit, "2026-06-01", build_target=20)
            for unit in ("North", "South")
        ],
        contracts=[
            make_contract(signed="2026-06-20", d50="2026-06-21", place="south"),
            make_contract(signed="2026-06-20", product="Paint", area=50),
            make_contract(signed="2026-05-20", place="south"),
            make_contract(signed="2026-04-20", place="south", area=None),
        ],
    )
    jobs.agent_monthly_territory(spark, data)
    return collect_by_key(spark.table("agent_monthly_territory"), "month")


def test_minimum_targets_are_prorated_from_hire_date(rwanda):
    june = rwanda["2026-06-01"]
    assert (june.tenure_ratio, june.is_part_month) == (0.5, True)
    assert (june.min_coll_contracts, june.min_sales_contracts) == (2, 2.6)


def test_territory_assignment_counts_contract_sold_and_collected_in_same_month_once(
    rwanda,
):
    june = rwanda["2026-06-01"]
    assert (june.territory, june.home_territory, june.is_away_from_home) == (
        "North",
        "South",
        True,
    )
    assert (june.district, june.is_outside_assigned_district) == ("Hills", True)


def test_rwanda_sqme_includes_paint_and_rounds_per_contract(rwanda):
    assert (rwanda["2026-06-01"].sqme_sold, rwanda["2026-04-01"].sold_missing_sqm) == (
        26.7,
        1,
    )


def test_earliest_targets_are_backfilled_one_month_only(rwanda):
    assert (
        rwanda["2026-05-01"].target_month,
        rwanda["2026-05-01"].min_coll_contracts,
    ) == (day("2026-06-01"), 4)
    assert (rwanda["2026-04-01"].target_month, rwanda["2026-04-01"].has_targets) == (
        day("2026-04-01"),
        False,
    )


def test_branch_metrics_collect_plaster_at_75_percent_and_exclude_donations(
    spark, make_data
):
    kenya_fields = {"country_c": "Kenya", "place": "rift", "d75": "2026-08-05"}
    products = ["Plaster", "Paint", "Floor | DonateDiscount"]
    data = make_data(
        contracts=[
            make_contract(product=product, **kenya_fields) for product in products
        ],
        unit_targets=[
            make_target("Rift Branch", "2026-08-09", country="Kenya", sqme_target=70)
        ],
        people=[
            make_sales_agent("ana", employee_s_supervisor_c="bo"),
            make_sales_agent("bo", name="Bo"),
        ],
    )
    [row] = jobs.agent_monthly_branch(spark, data).collect()
    assert (
        row.contracts_sold,
        row.contracts_collected,
        row.paint_sold,
        row.donated,
    ) == (1, 1, 1, 1)
    assert (row.sqme_collected, row.min_coll_sqme) == (3.3, 10)
    assert tuple(
        spark.sql(
            "SELECT supervisor_name, paint_collected FROM agent_monthly_branch"
        ).first()
    ) == ("Bo", 0)


def test_agent_in_two_territories_counts_once_in_district_headcount(spark, make_data):
    headcount_df = jobs.agent_headcount(
        spark, make_data(contracts=[make_contract(), make_contract(place="south")])
    )
    assert values(headcount_df, "name", "csos") == {
        "North": 1,
        "South": 1,
        "Hills": 1,
        "Rwanda": 1,
    }


def test_daily_cash_is_attributed_to_territory_of_largest_payment(spark, make_data):
    data = make_data(
        contracts=[
            make_contract(
                id="n",
                d50="2026-08-01",
                commission_50=9,
                commission_100=-1,
                d100="2026-08-01",
            ),
            make_contract(
                id="s", place="south", record_type="Contractor", completed="2026-08-01"
            ),
        ],
        payment_plans=[plan("n"), plan("s")],
        instalments=[
            make_instalment(contract_id, "2026-08-01", amount)
            for contract_id, amount in (("n", 40), ("n", 40), ("s", 50))
        ],
        budget_plans=[make_budget("Rwanda", "Hills", "revenue", [2165] * 12)],
    )
    [row] = jobs.agent_cash_daily(spark, data).collect()
    assert (
        row.territory,
        row.cash_received,
        row.revenue_completed,
        row.commission,
    ) == ("South", 130, 0, 9)
    assert row.weekly_cash_target == pytest.approx(100)


def test_equal_productivity_ties_rank_and_two_monthly_drops_flag_decline(
    spark, make_data
):
    sales_by_agent = {
        "full": {"09": 2},
        "half": {"09": 1},
        "fading": {"07": 3, "08": 1},
    }
    data = make_data(
        people=[
            make_sales_agent("full", hire_date_c="2026-09-04"),
            make_sales_agent("half", hire_date_c="2026-09-11"),
        ],
        unit_targets=[
            make_target("North", f"2026-{month}-01") for month in ("07", "08", "09")
        ],
        contracts=[
            make_contract(cso=cso, signed=f"2026-{month}-12")
            for cso, monthly_sales in sales_by_agent.items()
            for month, sales_count in monthly_sales.items()
            for _ in range(sales_count)
        ],
    )
    standings = collect_by_key(jobs.agent_standing(spark, data), "cso_id")
    assert {
        cso: (row.territory_rank, row.standing, row.is_declining, row.no_sales)
        for cso, row in standings.items()
    } == {
        "full": (1, "Top performer", False, False),
        "half": (1, "Top performer", False, False),
        "fading": (3, "Needs support", True, True),
    }


def test_missing_milestone_date_alone_is_not_a_pending_collection(spark, make_data):
    not_pending = [
        make_contract(paid=500),
        make_contract(d50="2026-12-01"),
        make_contract(construction="2026-08-04"),
    ]
    data = make_data(
        contracts=[
            make_contract(id="short", paid=100, signed="2025-09-16"),
            *not_pending,
        ]
    )
    [pending] = jobs.pending_collections(spark, data).collect()
    assert tuple(pending) == ("Rwanda", "ana", 1, 900, 0, 1, day("2025-09-16"))
    assert values(
        jobs.collection_followups(spark, data), "contract_id", "short_of_gate"
    ) == {"short": 400}


def test_idle_months_start_at_hire_month_and_report_last_sale_date(spark, make_data):
    people = [
        make_sales_agent("ana", hire_date_c="2026-07-31"),
        make_sales_agent("clerk", staff_position_c="Clerk"),
    ]
    data = make_data(
        people=people, contracts=[make_contract(), make_contract(signed="2026-09-18")]
    )
    last_active_by_month = values(jobs.idle_agents(spark, data), "month", "last_active")
    assert last_active_by_month == {"2026-07-01": None, "2026-09-01": day("2026-08-03")}


def test_supervisor_cycle_has_no_root_and_counts_each_agent_once(spark, make_data):
    supervisors = {"ana": "bo", "bo": "cy", "cy": "bo", "di": "di", "ed": "di"}
    people = [
        make_sales_agent(agent_id, employee_s_supervisor_c=supervisor_id)
        for agent_id, supervisor_id in supervisors.items()
    ]
    rollup_df = jobs.supervisor_rollup(
        spark,
        make_data(people=people, contracts=[make_contract(), make_contract(cso="cy")]),
    )
    assert sorted(map(tuple, rollup_df.collect())) == [
        ("ana", None, None, 0, 1, 1),
        ("bo", None, None, 2, 0, 2),
        ("cy", None, None, 2, 1, 2),
        ("di", "di", 0, 1, 0, 0),
        ("ed", "di", 1, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def officers(make_data):
    """Build sales data for Ana in North (no September target) and for Bo, Cy and a manager in Lake."""
    lake_fields = {"place": "lake", "country_c": "Uganda", "signed": "2026-09-02"}
    payments = {"2026-08-31": 1, "2026-09-14": 20, "2026-09-15": 300, "2026-09-17": 133}
    return make_data(
        people=[
            {"id": "ana", "name": "Ana", "employee_status_c": "Active"},
            {"id": "bo", "name": "Bo", "employee_status_c": "Active"},
            {"id": "boss", "name": "Bosco", "staff_position_c": "Branch Manager"},
        ],
        unit_targets=[
            make_target("North", "2026-08-01"),
            make_target("Lake", "2026-09-01", country="Uganda", sqme_target=270),
        ],
        budget_plans=[make_budget("Rwanda", "Hills", "revenue", [5 * 4330] * 12)],
        contracts=[
            make_contract(id="paying", paid=454),
            make_contract(completed="2026-09-03", d50="2026-09-17", commission_50=7),
            *(
                make_contract(cso=cso, area=area, **lake_fields)
                for cso, area in (("bo", 10), ("cy", 30), ("boss", 90))
            ),
        ],
        payment_plans=[plan("paying")],
        instalments=[
            make_instalment("paying", payment_date, amount)
            for payment_date, amount in payments.items()
        ],
    )


def test_cash_is_aggregated_by_day_week_and_month(spark, officers):
    [row] = jobs.agent_cash_periods(spark, officers).collect()
    assert tuple(row)[2:] == pytest.approx(
        (133, 7, 433, 453, 7, 1000, 1000, 0.433, 0.453)
    )


def test_scorecard_ranks_only_sales_staff_and_fills_missing_metrics_with_zero(
    spark, officers, caplog
):
    caplog.set_level("INFO", "trowel")
    scorecard = collect_by_key(jobs.agent_scorecard(spark, officers), "cso_id")
    assert {
        cso: (row.unit, row.unit_rank, row.standing) for cso, row in scorecard.items()
    } == {
        "ana": ("North", None, None),
        "bo": ("Lake", 2, "Needs support"),
        "cy": ("Lake", 1, "Top performer"),
        "boss": ("Lake", None, "Top performer"),
    }
    ana, bo = scorecard["ana"], scorecard["bo"]
    assert (
        ana.contracts_sold,
        ana.cash_week,
        ana.pending,
        ana.owed,
        ana.sales_standard,
    ) == (0, 433, 1, 546, None)
    assert (bo.coll_standard, bo.cash_month, bo.cash_to_revenue) == (
        270 / 9 * 17 / 30,
        0,
        None,
    )
    assert "Top performer: 2" in caplog.messages


def test_scorecard_filters_preserve_ranks_and_day_sets_reporting_month(spark, officers):
    filtered_df = jobs.agent_scorecard(
        spark, officers, branch="Lake", current_staff_only=True, search="BO"
    )
    assert values(filtered_df, "cso_id", "unit_rank") == {"bo": 2}
    assert values(spark.table("agent_standing_counts"), "standing", "officers") == {
        "Needs support": 1
    }
    [ana] = jobs.agent_scorecard(
        spark, officers, territory="North", day=day("2026-08-31")
    ).collect()
    assert (ana.contracts_sold, ana.cash_day, ana.cash_month) == (2, 1, 1)


def test_product_mix_reports_paint_and_donations_separately_from_scored_sales(
    spark, make_data
):
    variants = [
        {},
        {"phase": "2"},
        {"product": "Plaster", "d75": "2026-08-09"},
        {"product": "Paint"},
        {"value": 0},
    ]
    data = make_data(
        contracts=[
            make_contract(country_c="Uganda", place="lake", area=100, **overrides)
            for overrides in variants
        ]
    )
    [mix] = jobs.agent_product_mix(spark, data).collect()
    assert (
        mix.contracts_sold,
        mix.contracts_sold_all,
        mix.floor_sold,
        mix.plaster_sold,
    ) == (2, 3, 1, 1)
    assert (mix.sqme_sold, mix.sqme_collected, mix.paint_m2, mix.donated) == (
        233.3,
        33.3,
        100,
        1,
    )


def test_tenure_starts_at_hire_date_and_is_capped_at_today(spark, make_data):
    people = [
        {"id": "ana", "hire_date_c": "2026-08-22", "staff_position_c": " Driver "}
    ]
    tenure_by_month = collect_by_key(
        jobs.agent_tenure(
            spark, make_data(people=people, contracts=[make_contract(d50="2026-09-02")])
        ),
        "month",
    )
    assert {month: row.days_available for month, row in tenure_by_month.items()} == {
        "2026-08-01": 10,
        "2026-09-01": 17,
    }
    assert {
        (row.is_part_month, row.is_new_cso, row.is_ranked)
        for row in tenure_by_month.values()
    } == {(True, True, False)}
