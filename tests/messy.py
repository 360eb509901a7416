"""Generate a small, deliberately dirty synthetic dataset for the tests.

Values are sampled from short lists of edge cases: week and window boundaries, exact milestone and pay thresholds,
padded and missing locations, dangling foreign keys and null flags. This makes ties and boundary cases common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.tables import (
    LOCATION_ROWS,
    make_budget,
    make_contract,
    make_instalment,
    line,
    plan,
    make_ledger_entry,
    make_target,
    territory,
    make_inspection,
)
from trowel.config import SNAPSHOT_DAY

_TERRITORIES = [
    "North",
    "South",
    "Velmora A",
    "Velmora B",
    "Velmora C",
    "East",
    "Écart",
    "Zenith",
    "Untargeted",
]
_BRANCHES = {
    "Uganda": ["Lake", "Falls", "Shore", "Delta", "Plain", "Hills"],
    "Kenya": ["Rift", "Coast"],
}
_COUNTRIES = ["Rwanda"] * 4 + ["Uganda"] * 3 + ["Kenya"] * 2 + ["Elsewhere"]
_PRODUCTS = (
    ["Floor_Matt"] * 6
    + ["Ceiling PLASTER"] * 3
    + ["paint_Red", "Plaster_Paint", "Floor repair", "House"]
)
_PRODUCTS += [
    "Cluster",
    "cluster",
    "Masking",
    "",
    "Floor | Donate Discount",
    "Plaster | DonateDiscount",
]
_RESULTS = [
    "Pass",
    "Pass",
    "pass",
    "Failed",
    "Redo",
    "Repair minor issues",
    "Not Ready for Evaluation",
]
_FORMS = [
    "Compaction Evaluation",
    "Screed check",
    "Prior Paint Evaluation",
    "Mud plaster evaluation",
    "screed",
]
_ROLES = [
    "Quality Officer",
    "qa",
    "AUDITOR",
    "Territory Lead",
    "Territory Lead",
    "R&D Quality",
    "Mason",
]
_LEDGER_GROUPS = [
    "Income",
    "Cost of Goods Sold",
    "District Overheads",
    "Country Overheads",
    "Global Overheads",
]
_LEDGER_GROUPS += ["Other Income", "Suspense"]
_POSITIONS = [" Sales Rep ", "Sales Agent", " ", "Clerk"]
_DAYS_FROM_TODAY = [-366, -365, -271, -270, -91, -90, -60, -1, 0, 1, 4, 5, 13, 14]
_SELLERS = [f"s{number}" for number in range(14)]
_OCCASIONAL_SELLERS = [f"o{number}" for number in range(20)]
_MASONS = [f"m{number}" for number in range(16)]


class _RandomSampler(random.Random):
    def pick(self, values, missing: float = 0.06):
        return None if self.random() < missing else self.choice(values)

    def flag(self) -> bool | None:
        return self.pick([False] * 15 + [True], missing=0.04)

    def day(self, missing: float = 0.05) -> date | None:
        if self.random() < missing:
            return None
        if self.random() < 0.25:
            return SNAPSHOT_DAY + timedelta(self.choice(_DAYS_FROM_TODAY))
        year, month = self.choice(
            [(2026, month) for month in (*range(1, 10), 7, 8, 9)]
            + [(2025, 3), (2024, 1)]
        )
        return date(year, month, 1) + timedelta(
            self.choice([-1, 0, 6, 7, 13, 14, 20, 21, 25])
        )

    def after(self, start: date | None, missing: float) -> date | None:
        offset_days = self.pick([-3, 0, 0, 1, 7, 14, 30, 60, 61, 90, 91], missing)
        return (
            None
            if offset_days is None
            else (start or SNAPSHOT_DAY) + timedelta(offset_days)
        )

    def moment(self) -> datetime:
        return datetime(2026, 9, self.randint(1, 4))


def _generate_locations() -> list[dict]:
    rows = [
        row
        for name in _TERRITORIES[2:]
        for row in territory(name, None if name == "East" else name[:4])
    ]
    for country, branches in _BRANCHES.items():
        rows += [
            {"id": name, "country_c": country, "branch_c": name, "district_c": name[:3]}
            for name in branches
        ]
    edge_cases = [
        {
            "id": "padded",
            "country_c": "Kenya",
            "branch_c": "  ",
            "district_c": " Rift ",
        },
        {
            "id": "office",
            "country_c": "Uganda",
            "type_c": "District",
            "district_c": "Shore",
            "branch_c": "Falls ",
        },
        {"id": "remote", "country_c": "Uganda", "district_c": "Remote"},
        {"id": "nameless", "country_c": "Uganda"},
        {
            "id": "border",
            "country_c": "Uganda",
            "branch_c": "Lake",
            "sector_c": "sector-North",
        },
        {
            "id": "lost",
            "country_c": "Rwanda",
            "district_c": "Hills",
            "sector_c": "gone",
        },
        {"id": "abroad", "country_c": "Elsewhere", "branch_c": "Lake"},
    ]
    return LOCATION_ROWS + rows + edge_cases


def _generate_contract(
    rng: _RandomSampler, contract_id: str, location_ids: list[str]
) -> dict:
    signed_date = rng.day()
    common_dates = {
        field: rng.after(signed_date, 0.4)
        for field in "d50 d75 d100 deposit last_payment close_date".split()
    }
    sparse_date_fields = "materials construction insecticide termite varnish paint compaction screed final_eval".split()
    result_fields = (
        "compaction_result",
        "screed_result",
        "prior_paint_result",
        "final_result",
    )
    return make_contract(
        id=contract_id,
        record_type=rng.pick(["Household"] * 9 + ["Contractor"]),
        stage_name=rng.pick(
            ["Signed"] * 16 + ["Closed Lost", "Houses meet criteria"], 0.03
        ),
        type_c=rng.pick(["Standard"] * 9 + ["Demonstration", "Loan Contract"]),
        phase=rng.pick(["1"] * 9 + ["2", "1.0"]),
        place=rng.pick(location_ids, 0.03),
        country_c=rng.pick(_COUNTRIES),
        cso=rng.pick([*_SELLERS, "stranger", rng.choice(_OCCASIONAL_SELLERS)]),
        mason=rng.pick([*_MASONS, "s0"], 0.15),
        product=rng.pick(_PRODUCTS, 0.2),
        new_product_interest_c=rng.pick(_PRODUCTS, 0.3),
        customer_name=rng.pick(
            ["HERVÉ", 'Ré "vé", \\', " a\tb\n", "", "Steve", "a\r\nb\r"]
        ),
        customer_phone=rng.pick(["007", "+000 1", ""], 0.3),
        customer_mobile_phone=rng.pick(["0001"], 0.5),
        area=rng.pick([0, 0.1, 0.2, 10, 10, 33.3, 50, 150]),
        value=rng.pick([1000] * 6 + [0.4, 0, -1000]),
        paid=rng.pick([0, 0.2, 0.3, 499.9, 500, 750, 1000, -500]),
        commission_50=rng.pick([10, 0, -5], 0.3),
        commission_100=rng.pick([0.1, 0], 0.3),
        status=rng.pick(["In Progress", "In Progress", "On Hold"]),
        build_on_time=rng.pick([0, 1, 2], 0.2),
        materials_available_c=rng.pick([True, False], 0.3),
        signed=signed_date,
        completed=rng.after(signed_date, 0.5),
        created_date=rng.pick(
            ["2023-12-31T23:59:59", "2024-01-01T00:00", "2026-06-01T12:00"]
        ),
        deleted=rng.flag(),
        synced_at=rng.moment(),
        **common_dates,
        **{field: rng.after(signed_date, 0.88) for field in sparse_date_fields},
        **{field: rng.pick(_RESULTS, 0.65) for field in result_fields},
    )


def _generate_timesheets(
    rng: _RandomSampler, contract_ids: list[str], location_ids: list[str]
) -> list[dict]:
    rows = []
    for _ in range(2500):
        start = rng.day()
        country = rng.pick(_COUNTRIES)
        mason_index = rng.randrange(len(_MASONS))
        threshold = {"Rwanda": 25000, "Uganda": 62500}.get(country, 2500)
        rows.append(
            line(
                rng.pick([_MASONS[mason_index]]),
                start,
                rng.pick(
                    [
                        threshold,
                        threshold,
                        0.8 * threshold,
                        threshold / 2,
                        threshold - 0.3,
                        0.1,
                        0.2,
                        -threshold,
                        0,
                    ]
                ),
                end_date=(
                    start + timedelta(rng.choice([0, 0, 1, 9]))
                    if start
                    else rng.day(0.5)
                ),
                opportunity_id=rng.pick(contract_ids[::3], 0.3),
                mason=rng.pick(["Kay", "kay", "Zed"], 0.5),
                country=country,
                territory=rng.pick(
                    [_TERRITORIES[mason_index // 2]] * 25
                    + [*_TERRITORIES, " North", " "]
                ),
                district=rng.pick(["Rift", "Lake", "Nowhere"], 0.7),
                location_id=rng.pick(
                    [location_ids[-1 - mason_index]] * 150 + location_ids
                ),
                status=rng.pick(["Approved"] * 6 + ["approved", "Submitted"]),
                sqm=rng.pick([0.1, 0.2, 0.25, 2.5]),
                is_deleted=rng.flag(),
                fivetran_deleted=rng.flag(),
                synced_at=rng.moment(),
            )
        )
    return rows + rows[::15]


def _generate_targets(rng: _RandomSampler) -> list[dict]:
    months = [
        date(2026, month, rng.choice([1, 15]))
        for month in (1, 2, 3, 5, 6, 7, 8, 9, 9, 10)
    ]
    units = [("Rwanda", name) for name in _TERRITORIES[:-1]]
    suffixes = ["", " Branch", "  Branch"]
    units += [
        (country, name + rng.choice(suffixes))
        for country, names in _BRANCHES.items()
        for name in names
    ]
    return [
        make_target(
            rng.pick([unit]),
            rng.pick([month]),
            country=rng.pick([country]),
            district=rng.pick(["Hills", "Velm"], 0.2),
            manager=rng.pick(["Mo"] * 5 + ["Jo"], 0.1),
            region=rng.pick(
                ["East Rwanda", "South Rwanda", "South Rwanda", "West Rwanda"], 0.3
            ),
            build_target=rng.pick([0, 2, 4, 10]),
            sqme_target=rng.pick([0, 33.3, 99.9, 400, 400]),
            min_productive_masons=rng.pick([0, 2, 3, 4.25, 7], 0.15),
            min_build_productivity=rng.pick([0, 1, 3, 4], 0.15),
        )
        for country, unit in units
        for month in months
    ]


def _generate_budgets(rng: _RandomSampler) -> list[dict]:
    metrics = [
        "sqme",
        "revenue",
        "cogs",
        "district_expense",
        "country_expense",
        "builds",
        "builds",
        "rate_per_usd",
    ]
    branches = {
        "Rwanda": ["Hills", "Velm", "Ghost"],
        "Elsewhere": ["Abroad"],
        **_BRANCHES,
    }

    def generate_monthly_values() -> list[float | None]:
        return [
            rng.pick([0, 0.1, 4, 12, 100, 100], 0.1)
            for _ in range(rng.choice([0, 8, 12, 12, 12, 13]))
        ]

    return [
        make_budget(
            country,
            branch,
            metric,
            generate_monthly_values(),
            rng.choice([2025] + [2026] * 7),
        )
        for country in branches
        for branch in (None, None, *branches[country])
        for metric in metrics
    ]


def _generate_people(rng: _RandomSampler) -> list[dict]:
    staff_ids = _SELLERS + _MASONS
    occasional_sellers = [
        {
            "id": person_id,
            "employee_status_c": "Active",
            "staff_position_c": "Sales Rep",
            "hire_date_c": rng.day(0.3),
        }
        for person_id in _OCCASIONAL_SELLERS
    ]
    return occasional_sellers + [
        {
            "id": person_id,
            "name": rng.pick(["Vé One", "Sam Two"], 0.2),
            "employee_status_c": rng.pick(["Active", "Active", "active", "Left"], 0.3),
            "staff_position_c": rng.pick(
                ["Mason"] if person_id in _MASONS else _POSITIONS
            ),
            "employee_s_supervisor_c": rng.pick([*staff_ids, "gone"]),
            "hire_date_c": rng.day(0.3),
        }
        for person_id in staff_ids
    ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomSampler(seed)
    locations = _generate_locations()
    location_ids = [
        "nowhere",
        *(row["id"] for row in locations if row.get("type_c") != "Sector"),
    ]
    contract_ids = [f"c{number}" for number in range(1200)]

    def generate_sync_fields() -> dict:
        return {
            "is_deleted": rng.flag(),
            "_fivetran_deleted": rng.flag(),
            "synced_at": rng.moment(),
        }

    def generate_inspection() -> dict:
        form = {
            "record_type": rng.pick(_FORMS),
            "type_c": rng.pick(_ROLES),
            "evaluator_c": rng.pick(_SELLERS[:3]),
        }
        created_at = rng.pick([rng.moment()], 0.3)
        return make_inspection(
            rng.pick(contract_ids[::4]),
            rng.day(),
            rng.pick(_RESULTS),
            created_date=created_at,
            **form,
            **generate_sync_fields(),
        )

    def generate_instalment() -> dict:
        amount = rng.pick([0.1, 0.2, 250, 250, 500, 1000, -250, 0])
        status = rng.pick(["Paid"] * 8 + ["Refunded"], 0.2)
        plan_name = rng.choice(contract_ids[::2]) + rng.choice(["", "", "b"])
        return make_instalment(
            plan_name, rng.day(), amount, status_c=status, **generate_sync_fields()
        )

    def generate_task(number: int) -> dict:
        task_type = rng.pick(["Compaction", "Screed", "Prior Paint", "Call"])
        state = {
            "status": rng.pick(["Not Started", "In Progress", "Completed"]),
            "created_on": rng.day(),
        }
        return {
            "id": f"q{number}",
            "opportunity_id": rng.pick(contract_ids[::2]),
            "task_type": task_type,
            **state,
        }

    def generate_ledger_entry() -> dict:
        country = rng.choice(_COUNTRIES)
        branch = rng.pick(
            _BRANCHES.get(country, ["Hills", "Velm", "Abroad", "Unbudgeted"])
        )
        amount = rng.pick([0.1, 0.2, -0.3, 100, -100, 250.55])
        return make_ledger_entry(
            rng.day(0), rng.pick(_LEDGER_GROUPS), amount, country=country, branch=branch
        )

    def generate_payment_plan(name: str) -> dict:
        flags = {"is_deleted": rng.flag(), "_fivetran_deleted": rng.flag()}
        return plan(rng.pick([name.removesuffix("b")]), id=f"plan-{name}", **flags)

    contracts = [
        _generate_contract(rng, contract_id, location_ids)
        for contract_id in contract_ids[:-60]
    ]
    milestone_instalments = [
        make_instalment(row["id"], row["date_50_of_total_payment_is_made_c"], 500)
        for row in contracts[1::10]
    ]
    changes = [
        _generate_contract(rng, rng.choice(contract_ids[::5]), location_ids)
        | {"change_id": number}
        for number in range(400)
    ]
    tasks = [generate_task(number) for number in range(400)]
    return {
        "locations": locations,
        "people": _generate_people(rng),
        "contracts": contracts,
        "contract_changes": changes + changes[::7],
        "payment_plans": [
            generate_payment_plan(contract_id + suffix)
            for contract_id in contract_ids
            for suffix in ("", "b")
        ],
        "instalments": [generate_instalment() for _ in range(2500)]
        + milestone_instalments,
        "timesheets": _generate_timesheets(rng, contract_ids, location_ids),
        "inspections": [generate_inspection() for _ in range(2500)],
        "qa_tasks": tasks + tasks[::5],
        "unit_targets": _generate_targets(rng),
        "budget_plans": _generate_budgets(rng),
        "ledger_lines": [generate_ledger_entry() for _ in range(700)],
    }
