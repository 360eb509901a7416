"""Builders for small source tables. All people, places and figures in the tests are fictional."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trowel.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

_CONTRACT_COLUMNS = {
    "place": "umudugudu_c",
    "cso": "signed_by_employee_c",
    "mason": "franchisee_mason_building_the_asset_c",
    "product": "product_interest_c",
    "phase": "phase_c",
    "status": "associated_project_status",
    "area": "total_square_meters_c",
    "value": "total_payment_amount_c",
    "paid": "total_cash_paid_c",
    "commission_50": "x_50_cso_commission_rw_c",
    "commission_100": "x_100_cso_commission_rw_c",
    "signed": "customer_signed_date_c",
    "deposit": "dp_date_c",
    "last_payment": "last_payment_date_c",
    "d50": "date_50_of_total_payment_is_made_c",
    "d75": "seventyfive_payment_made_c",
    "d100": "date_100_of_total_payment_is_made_c",
    "materials": "date_materials_confirmed_c",
    "construction": "actual_construction_start_date_c",
    "insecticide": "insecticide_movement_date_c",
    "termite": "anti_termite_movement_date_c",
    "varnish": "varnish_movement_date_c",
    "paint": "plaster_paint_movement_date_c",
    "completed": "date_associated_project_completed_c",
    "compaction": "compaction_evaluation_date_c",
    "screed": "max_screed_evaluation_date_c",
    "final_eval": "final_evaluation_date_c",
    "compaction_result": "compaction_evaluation_results_c",
    "screed_result": "screed_evaluation_results_c",
    "prior_paint_result": "prior_paint_varnish_evaluation_result_c",
    "final_result": "final_floor_evaluation_result_c",
    "deleted": "_fivetran_deleted",
}
_SYNC_DEFAULTS = {"synced_at": "2026-09-01T08:00"}
_NOT_DELETED = {"is_deleted": False, "_fivetran_deleted": False}
_id_counter = count(1)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_contract(**fields) -> dict:
    """Build a contract row. Defaults to an open, unpaid floor job in the North territory, signed on 3 August 2026."""
    defaults = {
        "id": f"c{next(_id_counter):05}",
        "record_type": "Household",
        "stage_name": "Contract signed",
        "phase": "1",
        "place": "north",
        "country_c": "Rwanda",
        "cso": "ana",
        "product": "Floor",
        "area": 10,
        "value": 1000,
        "signed": "2026-08-03",
        "created_date": "2026-01-01T09:00",
        "deleted": False,
    }
    return {
        _CONTRACT_COLUMNS.get(name, name): value
        for name, value in (defaults | _SYNC_DEFAULTS | fields).items()
    }


def make_contract_change(change_id: int, **fields) -> dict:
    return make_contract(
        **{"synced_at": "2026-09-10T08:00", "change_id": change_id} | fields
    )


def line(mason_id: str | None, start: str, pay: float | None = 0, **fields) -> dict:
    """Build a timesheet row. Defaults to an approved one-day entry in the North territory."""
    defaults = {
        "id": f"t{next(_id_counter):05}",
        "country": "Rwanda",
        "territory": "North",
        "status": "Approved",
    }
    entry = {
        "mason_id": mason_id,
        "start_date": start,
        "end_date": start,
        "amount_of_payment": pay,
    }
    return (
        defaults
        | entry
        | {"is_deleted": False, "fivetran_deleted": False}
        | _SYNC_DEFAULTS
        | fields
    )


def make_inspection(
    contract_id: str | None,
    inspection_date: str | None,
    decision: str | None = "Pass",
    **fields,
) -> dict:
    """Build an inspection row. Defaults to a compaction evaluation by a quality officer."""
    defaults = {
        "id": f"v{next(_id_counter):05}",
        "record_type": "Compaction Evaluation",
        "type_c": "Quality Officer",
    }
    return (
        defaults
        | {
            "opportunity_name_c": contract_id,
            "date_c": inspection_date,
            "decision_c": decision,
        }
        | _NOT_DELETED
        | _SYNC_DEFAULTS
        | fields
    )


def plan(contract_id: str | None, **fields) -> dict:
    return (
        {"id": f"plan-{contract_id}", "opportunity_c": contract_id}
        | _NOT_DELETED
        | fields
    )


def make_instalment(
    contract_id: str | None, paid_date: str | None, amount: float | None, **fields
) -> dict:
    defaults = {"id": f"i{next(_id_counter):05}", "payment_c": f"plan-{contract_id}"}
    return (
        defaults
        | {"date_paid_c": paid_date, "installment_amount_c": amount}
        | _NOT_DELETED
        | _SYNC_DEFAULTS
        | fields
    )


def make_target(unit: str | None, month: str | None, **fields) -> dict:
    """Build a monthly target row. Defaults to a Rwandan territory with 8 builds, an area of 80 and 2 masons."""
    targets = {
        "build_target": 8,
        "sqme_target": 80,
        "min_productive_masons": 2,
        "min_build_productivity": 4,
    }
    unit_fields = {
        "country": "Rwanda",
        "unit_name": unit,
        "district": "Hills",
        "manager": "Mo",
    }
    return unit_fields | {"target_date": month} | targets | fields


def make_budget(
    country: str, branch: str | None, metric: str, by_month: list, year: int = 2026
) -> dict:
    return {
        "country": country,
        "branch": branch,
        "metric": metric,
        "budget_year": year,
        "by_month": by_month,
    }


def make_ledger_entry(
    month: str, group: str | None, amount: float | None, **fields
) -> dict:
    defaults = {"line_id": next(_id_counter), "country": "Rwanda", "branch": "Hills"}
    return (
        defaults
        | {"month_start": month, "pl_group": group, "amount_local": amount}
        | _SYNC_DEFAULTS
        | fields
    )


def territory(name: str, district: str | None = "Hills") -> list[dict]:
    """Build location rows for a Rwandan sector and one village. The village ID is the lowercased territory name."""
    location = {"country_c": "Rwanda", "district_c": district}
    return [
        location | {"id": f"sector-{name}", "type_c": "Sector", "territory_c": name},
        location
        | {"id": name.lower(), "type_c": "Village", "sector_c": f"sector-{name}"},
    ]


LOCATION_ROWS = [
    *territory("North"),
    *territory("South"),
    {
        "id": "lake",
        "type_c": "Village",
        "country_c": "Uganda",
        "district_c": "Shore",
        "branch_c": " Lake ",
    },
    {
        "id": "reeds",
        "type_c": "Village",
        "country_c": "Uganda",
        "district_c": "Shore",
        "branch_c": "",
    },
    {
        "id": "shore",
        "type_c": "District",
        "country_c": "Uganda",
        "district_c": "Shore",
        "branch_c": "Lake",
    },
    {"id": "rift", "type_c": "Village", "country_c": "Kenya", "district_c": "Rift"},
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write ``rows`` as one Parquet file using the declared schema of ``table``. Dates may be ISO strings."""
    schema = SCHEMAS[table]
    assert all(set(row) <= set(schema) for row in rows), f"unknown column for {table}"

    def build_column(name: str, data_type: str) -> pa.Array:
        parse = _TEXT_PARSERS.get(data_type, str)
        values = [
            parse(row[name]) if isinstance(row.get(name), str) else row.get(name)
            for row in rows
        ]
        return pa.array(values, _ARROW_TYPES[data_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {name: build_column(name, data_type) for name, data_type in schema.items()}
        ),
        path,
    )


def write_tables(
    data_dir: Path, feed: str | tuple[str, ...] = (), **tables: list[dict]
) -> str:
    """Write all source tables except those named in ``feed``, which the caller appends one file at a time."""
    for table in SCHEMAS.keys() - ({feed} if isinstance(feed, str) else feed):
        write_rows(
            data_dir / f"{table}.parquet",
            table,
            ({"locations": LOCATION_ROWS} | tables).get(table, []),
        )
    return str(data_dir)


def append_file(data_dir: str, table: str, *rows: dict) -> None:
    """Append one Parquet part file to a table stored as a directory."""
    write_rows(
        Path(data_dir) / f"{table}.parquet" / f"part-{next(_id_counter):05}.parquet",
        table,
        list(rows),
    )
