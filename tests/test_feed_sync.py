"""Tests for syncing all four feeds together. The cross-checks verify that the final stores match the batch jobs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.results import collect_by_key, values
from tests.tables import (
    make_contract_change,
    make_contract,
    day,
    append_file,
    make_instalment,
    line,
    plan,
    make_inspection,
)
from trowel import jobs
from trowel.sources.store import StoredTable
from trowel.streaming.journey import StoredJourney
from trowel.streaming.sync import (
    CHANGES_TABLE,
    APPEND_ONLY_TABLES,
    LiveStores,
    read_live_data,
)
from trowel.streaming.updates import ContractLookups


class Feeds:
    """Test harness seeded with a plaster contract, its payment plan and a plan for a late-arriving contract."""

    def __init__(self, spark, make_data, store_dir: Path):
        self.spark, self.store = spark, str(store_dir)
        tables = {
            "contracts": [make_contract(id="wall", product="Plaster")],
            "payment_plans": [plan("wall"), plan("later")],
        }
        self.data = make_data(feed=(CHANGES_TABLE, *APPEND_ONLY_TABLES), **tables)
        for feed in (CHANGES_TABLE, *APPEND_ONLY_TABLES):
            append_file(self.data, feed)

    def sync(
        self, today: str = "2026-09-30", **rows_by_feed: list[dict]
    ) -> tuple[dict, dict]:
        for feed, rows in rows_by_feed.items():
            append_file(self.data, feed, *rows)
        jobs.refresh_from_all_feeds(
            self.spark, self.data, self.store, batches=1, today=day(today)
        )
        return self.released()

    def released(self) -> tuple[dict, dict]:
        """Return the published cash totals by seller and day, and start dates by contract."""
        live = read_live_data(self.spark, self.store)
        cash = {
            key: row.cash_received
            for key, row in collect_by_key(live.cash, "cso_id", "day").items()
        }
        return cash, values(
            live.journey.selectExpr("contract_id", "STRING(started)"),
            "contract_id",
            "started",
        )


@pytest.fixture
def feeds(spark, make_data, tmp_path) -> Feeds:
    return Feeds(spark, make_data, tmp_path)


def test_rows_join_late_arriving_contract_and_payment_rewrites_only_its_partition(
    feeds,
):
    payments = [
        make_instalment("later", "2026-07-02", 5),
        make_instalment("wall", "2026-06-02", 6),
    ]
    initial = feeds.sync(
        instalments=payments,
        timesheets=[line("m", "2026-08-20", opportunity_id="later")],
    )
    assert initial == ({("ana", "2026-06-02"): 6}, {"wall": None})

    cash_table = StoredTable(feeds.spark, f"{feeds.store}/live_feeds/cash/rows")
    june_partition = cash_table.version().folders["Rwanda_2026-06"]
    late_rows = [
        make_instalment("wall", "2026-03-04", 7, synced_at="2026-09-29T10:00:00.25")
    ]
    cash, start_dates = feeds.sync(
        contract_changes=[make_contract_change(1, id="later", cso="bo")],
        instalments=late_rows,
    )
    assert cash == {
        ("ana", "2026-06-02"): 6,
        ("ana", "2026-03-04"): 7,
        ("bo", "2026-07-02"): 5,
    }
    assert start_dates == {"wall": None, "later": "2026-08-20"}
    assert cash_table.version().folders["Rwanda_2026-06"] == june_partition
    assert values(feeds.spark.table("live_freshness"), "source", "synced_at") == {
        CHANGES_TABLE: datetime(2026, 9, 10, 8),
        "instalments": datetime(2026, 9, 29, 10, 0, 0, 250_000),
        "timesheets": datetime(2026, 9, 1, 8),
        "inspections": None,
    }


def test_recomputes_on_late_inspection_signing_date_change_and_day_rollover(feeds):
    future_payments = [make_instalment("wall", "2026-10-01", 9)]
    timesheets = [line("m", "2026-08-20", opportunity_id="wall")]
    assert feeds.sync(timesheets=timesheets, instalments=future_payments) == (
        {},
        {"wall": "2026-08-20"},
    )
    inspections = [
        make_inspection("wall", "2026-08-10", record_type="Mud plaster evaluation")
    ]
    assert feeds.sync(inspections=inspections) == ({}, {"wall": "2026-08-10"})
    signing_changes = [
        make_contract_change(1, id="wall", product="Plaster", signed="2026-08-15")
    ]
    next_day_state = feeds.sync("2026-10-01", contract_changes=signing_changes)
    assert next_day_state == ({("ana", "2026-10-01"): 9}, {"wall": "2026-08-20"})


def test_batches_are_atomic_and_replays_are_idempotent(feeds, monkeypatch):
    def simulate_crash(*_):
        raise OSError("the machine went away")

    before = feeds.sync(instalments=[make_instalment("wall", "2026-08-04", 5)])
    append_file(feeds.data, "instalments", make_instalment("wall", "2026-08-04", 6))
    append_file(
        feeds.data, "timesheets", line("m", "2026-08-20", opportunity_id="wall")
    )
    append_file(
        feeds.data,
        CHANGES_TABLE,
        make_contract_change(1, id="wall", cso="bo", place="lake"),
    )
    for failure_point in ((StoredJourney, "restage"), (LiveStores, "release")):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the machine went away"
        ):
            patch.setattr(*failure_point, simulate_crash)
            feeds.sync()
        assert feeds.released() == before
    assert feeds.sync() == ({("bo", "2026-08-04"): 11}, {"wall": "2026-08-20"})


def test_only_first_event_per_type_recomputes_journey_and_payment_selects_only_cash_columns(
    feeds, monkeypatch
):
    timesheets = [
        line("m", "2026-08-20", opportunity_id=contract_id)
        for contract_id in ("wall", "later")
    ]
    feeds.sync(
        contract_changes=[make_contract_change(1, id="later")], timesheets=timesheets
    )
    recomputed = {}
    original_around = ContractLookups.around

    def spy_around(lookups, updates, tables):
        ids = {row.id for row in updates.new.collect()}
        store = "cash" if "instalments" in tables else "journey"
        recomputed[store] = (
            ids,
            updates.old.count(),
            "customer_name" in updates.new.columns,
        )
        return original_around(lookups, updates, tables)

    monkeypatch.setattr(ContractLookups, "around", spy_around)
    cash, start_dates = feeds.sync(
        timesheets=[line("m", "2026-08-25", opportunity_id="later")],
        inspections=[
            make_inspection("wall", "2026-08-27", record_type="Mud plaster evaluation")
        ],
        instalments=[make_instalment("later", "2026-08-04", 5)],
    )
    assert recomputed == {"cash": ({"later"}, 0, False), "journey": ({"wall"}, 0, True)}
    assert (cash, start_dates) == (
        {("ana", "2026-08-04"): 5},
        {"wall": "2026-08-20", "later": "2026-08-20"},
    )
    first_eval_dates = values(
        feeds.spark.table("live_customer_journey"), "contract_id", "first_plaster_eval"
    )
    assert first_eval_dates == {"wall": day("2026-08-27"), "later": None}
