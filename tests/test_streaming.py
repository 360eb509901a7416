"""Tests for late-arriving data, replays and restarts. Streaming/batch parity is covered by the cross-checks."""

import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.results import (
    collect_by_key,
    count_partitions_read,
    get_query_plan,
    stored_plans,
    values,
)
from tests.tables import (
    LOCATION_ROWS,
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
from trowel.operators import joins
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import StoredTable
from trowel.streaming import feeds, updates
from trowel.streaming import keyed as keyed_tables
from trowel.streaming.contracts import AGENT_CASH, IncrementalDataset
from trowel.streaming.keyed import ClusteredTable, KeyedTable


@contextmanager
def stopping(monkeypatch, when: str):
    """Inject a failure ``before`` or ``after`` the next batch commit and assert that the enclosed job fails."""
    original_write = StoredTable.write

    def failing_write(table, df, **options):
        if options.get("progress", -1) < 0:
            return original_write(table, df, **options)
        if when == "after":
            original_write(table, df, **options)
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine went away"
    ):
        patch.setattr(StoredTable, "write", failing_write)
        yield


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(keyed_tables, "MAX_BUCKETS", 4)


@contextmanager
def buckets_read(monkeypatch):
    """Yield a dict mapping table name to (buckets read, total buckets) for the lookups made in the block."""
    bucket_counts = {}
    original_matching = ClusteredTable.matching

    def matching_spy(table, keys_df):
        table_dir, [layer] = (
            Path(table.stored.path.removeprefix("file:")),
            table.stored.version().folders.values(),
        )
        bucket_counts[table_dir.name] = count_partitions_read(
            original_matching(table, keys_df)
        ), len(list(table_dir.glob(f"{layer}/bucket=*")))
        return original_matching(table, keys_df)

    with monkeypatch.context() as patch:
        patch.setattr(ClusteredTable, "matching", matching_spy)
        yield bucket_counts


def test_keyed_table_compacts_only_when_deltas_outgrow_base(spark, tmp_path):
    def make_df(num_rows: int, note: str):
        columns = [
            "nullif(id, 0) AS key",
            f"'{note}' AS note",
            "md5(STRING(id)) AS bulk",
        ]
        return spark.range(num_rows, numPartitions=1).selectExpr(*columns)

    def count_by_note() -> dict:
        return values(table.read().groupBy("note").count(), "note", "count")

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.start_from(make_df(2000, "first"))
    [base_layer] = table.stored.version().folders.values()
    for batch_id, num_rows, note in [
        (0, 400, "a"),
        (0, 9, "replayed"),
        (1, 3, "b"),
        (2, 2, "c"),
    ]:
        table.add(make_df(num_rows, note), batch_id)
    layers = list(table.stored.version().folders.values())
    assert (layers[0], len(layers), count_by_note()) == (
        base_layer,
        3,
        {"c": 2, "b": 1, "a": 397, "first": 1600},
    )
    table.add(make_df(1500, "d"), 3)
    assert (len(table.stored.version().folders), count_by_note()) == (
        1,
        {"d": 1500, "first": 500},
    )


@pytest.mark.parametrize(("kind", "copies"), [(KeyedTable, 1), (ClusteredTable, 2)])
def test_single_key_lookup_reads_one_bucket_per_layer(
    spark, tmp_path, small_buckets, kind, copies
):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "nullif(id, 0) AS key", "md5(STRING(id)) AS bulk"
    )
    table = kind(spark, str(tmp_path), ["key"])
    table.start_from(df)
    assert (
        count_partitions_read(table.read()),
        count_partitions_read(table.matching(df.filter("key = 7"))),
    ) == (4, 1)
    table.add(df.limit(20), 0)
    assert table.matching(df.limit(20)).count() == 20 * copies
    assert table.matching(df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.sync_contract_changes, "contracts"),
        (jobs.refresh_completed_value, "contracts places"),
        (jobs.refresh_agent_cash, "contracts places payment_plans instalments"),
        (
            jobs.refresh_customer_journey,
            "contracts places timesheets inspections people rows",
        ),
        (jobs.stream_unit_cash, "plan_units"),
    ],
)
def test_single_contract_batch_reads_one_bucket_per_table(
    spark, make_data, small_buckets, monkeypatch, job, tables
):
    contract_ids = [f"contract {i}" for i in range(600)]
    data_dir = make_data(
        contracts=[
            make_contract(id=contract_id, cso=contract_id)
            for contract_id in contract_ids
        ],
        contract_changes=[
            make_contract_change(
                1, id=contract_ids[0], cso=contract_ids[0], completed="2026-09-01"
            )
        ],
        locations=[
            *LOCATION_ROWS,
            *({"id": contract_id} for contract_id in contract_ids),
        ],
        people=[{"id": contract_id} for contract_id in contract_ids],
        payment_plans=list(map(plan, contract_ids)),
        instalments=[
            make_instalment(contract_id, "2026-08-04", 5)
            for contract_id in contract_ids[: 1 if "plan_units" in tables else None]
        ],
        timesheets=[
            line("m", "2026-08-05", opportunity_id=contract_id)
            for contract_id in contract_ids
        ],
        inspections=[
            make_inspection(contract_id, "2026-08-06") for contract_id in contract_ids
        ],
    )
    with buckets_read(monkeypatch) as bucket_counts:
        job(spark, data_dir, batches=1)
    assert bucket_counts == dict.fromkeys(tables.split(), (1, 4))


def test_single_file_is_split_into_batches_and_processed_once(
    spark, make_data, tmp_path
):
    changes = [
        make_contract_change(i, id="c", value=i, synced_at=f"2026-09-{i:02}T09:00")
        for i in range(2, 12)
    ]
    data_dir = make_data(contracts=[make_contract(id="c")], contract_changes=changes)
    for _ in range(2):
        assert values(
            jobs.sync_contract_changes(spark, data_dir, str(tmp_path)),
            "id",
            "change_id",
        ) == {"c": 11}
        assert (
            StoredTable(spark, f"{tmp_path}/synced_contracts/contracts")
            .version()
            .progress
            == 2
        )


def test_max_batch_bytes_overrides_requested_batch_count(
    spark, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_BATCH_BYTES", 1)
    data_dir = make_data(feed="contract_changes")
    for change_id in range(2):
        append_file(data_dir, "contract_changes", make_contract_change(change_id))
    assert (
        jobs.sync_contract_changes(spark, data_dir, str(tmp_path), batches=1).count()
        == 2
    )
    assert (
        StoredTable(spark, f"{tmp_path}/synced_contracts/contracts").version().progress
        == 1
    )


def test_small_key_set_lookup_does_not_shuffle_table(tuned, tmp_path):
    session = tuned({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.start_from(session.range(1000))
    matched_df = table.matching(session.range(2))
    assert (
        "hashpartitioning" not in get_query_plan(matched_df) and matched_df.count() == 2
    )


def test_single_change_reads_only_affected_months_without_shuffling_payments(
    tuned, make_data, tmp_path
):
    data_dir = make_data(
        contracts=[make_contract(id="moved"), make_contract(id="other")],
        contract_changes=[make_contract_change(1, id="moved", place="lake")],
        payment_plans=[plan("moved"), plan("other")],
        instalments=[
            make_instalment("moved", "2026-02-02", 5),
            *(make_instalment("other", f"2026-0{month}-03", 6) for month in "234"),
        ],
    )
    session = tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "5000",
        }
    )
    snapshot = Snapshot(session, data_dir)
    dataset = IncrementalDataset(AGENT_CASH, snapshot, str(tmp_path))
    with stored_plans(session) as query_plans:
        dataset.apply(snapshot.table("contract_changes"), 0)
    assert set(re.findall(r"piece=([\w-]+)", "".join(query_plans))) == {
        "Rwanda_2026-02",
        "Uganda_2026-02",
    }
    payment_query_plans = [
        query_plan
        for query_plan in query_plans
        if "instalments.parquet" in query_plan or "payment_plans.parquet" in query_plan
    ]
    assert len(payment_query_plans) == 2 and "hashpartitioning" not in "".join(
        payment_query_plans
    )
    february_df = dataset.table.read().filter("month(day) = 2")
    assert values(february_df, "country", "cash_received") == {"Rwanda": 6, "Uganda": 5}


def test_sync_keeps_latest_version_regardless_of_arrival_order(
    spark, make_data, tmp_path
):
    base_synced_at = make_contract()["synced_at"]
    contracts = [
        make_contract(id=contract_id)
        for contract_id in ("tied", "overtaken", "revived")
    ]
    data_dir = make_data(feed="contract_changes", contracts=contracts)
    early_changes = [
        make_contract_change(5, id="tied", synced_at=base_synced_at, value=None),
        make_contract_change(6, id="revived", deleted=True),
    ]
    append_file(data_dir, "contract_changes", *early_changes)
    deleted_flags = values(
        jobs.sync_contract_changes(spark, data_dir, str(tmp_path)),
        "id",
        "_fivetran_deleted",
    )
    assert deleted_flags == {"tied": False, "overtaken": False, "revived": True}

    late_changes = [
        make_contract_change(4, id="tied", synced_at=base_synced_at),
        make_contract_change(9, id="overtaken", synced_at="2026-01-01T00:00"),
    ]
    append_file(
        data_dir,
        "contract_changes",
        *late_changes,
        *[make_contract_change(7, id="revived")] * 2,
        make_contract_change(8, id="new"),
    )
    synced = collect_by_key(
        jobs.sync_contract_changes(spark, data_dir, str(tmp_path)), "id"
    )
    latest_change_ids = {
        contract_id: row.change_id for contract_id, row in synced.items()
    }
    assert latest_change_ids == {"tied": 5, "overtaken": None, "revived": 7, "new": 8}
    assert (
        synced["tied"].total_payment_amount_c,
        synced["revived"]._fivetran_deleted,
    ) == (None, False)


@pytest.mark.parametrize("when", ["before", "after"])
def test_revenue_rewrites_only_affected_months_and_recovers_from_failure(
    spark, make_data, tmp_path, monkeypatch, when
):
    contracts = [
        make_contract(id=month, completed=f"2026-{month}-10") for month in ("05", "06")
    ]
    data_dir = make_data(feed="contract_changes", contracts=contracts)
    stale_change = make_contract_change(
        1, id="05", completed="2026-05-10", value=1, synced_at="2026-01-01T00:00"
    )
    append_file(
        data_dir,
        "contract_changes",
        stale_change,
        make_contract_change(2, id="06", completed="2026-07-10", place="lake"),
    )
    with stopping(monkeypatch, when):
        jobs.refresh_completed_value(spark, data_dir, str(tmp_path))

    revenue_df = jobs.refresh_completed_value(spark, data_dir, str(tmp_path))
    assert values(revenue_df, "completed_date", "completed_value") == {
        "2026-05-10": 1000,
        "2026-07-10": 1000,
    }
    table = StoredTable(spark, f"{tmp_path}/live_completed_value/rows")
    assert set(table.version().folders) == {"Rwanda_2026-05", "Uganda_2026-07"}
    assert (
        table.version().folders["Rwanda_2026-05"]
        == table.version(1).folders["Rwanda_2026-05"]
    )


def test_contract_updates_and_deletes_propagate_to_past_payments(spark, make_data):
    data_dir = make_data(
        feed="contract_changes",
        contracts=[make_contract(id="handed over"), make_contract(id="deleted")],
        payment_plans=[plan("handed over"), plan("deleted")],
        instalments=[
            make_instalment("handed over", "2026-02-02", 5),
            make_instalment("deleted", "2026-03-03", 6),
        ],
    )
    append_file(
        data_dir,
        "contract_changes",
        make_contract_change(1, id="handed over", cso="bo"),
        make_contract_change(2, id="deleted", deleted=True),
    )
    daily_cash = jobs.refresh_agent_cash(spark, data_dir).collect()
    assert [(row.cso_id, row.day, row.cash_received) for row in daily_cash] == [
        ("bo", day("2026-02-02"), 5)
    ]


@pytest.mark.parametrize("when", ["before", "after"])
def test_late_arriving_cash_is_counted_on_payment_date_exactly_once(
    spark, make_data, tmp_path, monkeypatch, when
):
    data_dir = make_data(
        feed="instalments",
        contracts=[make_contract(id="c", place="reeds")],
        payment_plans=[plan("c")],
    )
    append_file(
        data_dir,
        "instalments",
        make_instalment("c", "2026-01-05", 0.1),
        make_instalment("c", "2026-09-18", 9),
    )
    assert values(
        jobs.stream_unit_cash(spark, data_dir, str(tmp_path)),
        "paid_on",
        "cash_received",
    ) == {"2026-01-05": 0.1}

    append_file(data_dir, "instalments", make_instalment("c", "2026-01-05", 0.2))
    with stopping(monkeypatch, when):
        jobs.stream_unit_cash(spark, data_dir, str(tmp_path))
    next_day_df = jobs.stream_unit_cash(
        spark, data_dir, str(tmp_path), today=day("2026-09-18")
    )
    assert values(next_day_df, "paid_on", "cash_received") == {
        "2026-01-05": 0.3,
        "2026-09-18": 9,
    }


@pytest.mark.parametrize("when", ["before", "after"])
def test_late_arriving_timesheet_updates_weekly_pay_exactly_once(
    spark, make_data, tmp_path, monkeypatch, when
):
    data_dir = make_data(feed="timesheets")
    half_week_line = line("m", "2025-02-03", 12_500)
    append_file(data_dir, "timesheets", half_week_line, line("m", "2026-09-16", 1))
    assert not collect_by_key(
        jobs.stream_worker_pay(spark, data_dir, str(tmp_path)), "week_start"
    )["2025-02-01"].is_productive

    append_file(data_dir, "timesheets", half_week_line)
    with stopping(monkeypatch, when):
        jobs.stream_worker_pay(spark, data_dir, str(tmp_path))
    week = collect_by_key(
        jobs.stream_worker_pay(spark, data_dir, str(tmp_path)), "week_start"
    )["2025-02-01"]
    assert (week.lines, week.earnings, week.is_productive) == (2, 25_000, True)


def test_late_arriving_earlier_inspection_overrides_first_pass_result(
    spark, make_data, tmp_path
):
    def get_qa_results(**options) -> dict:
        return values(
            jobs.stream_first_pass_quality(spark, data_dir, str(tmp_path), **options),
            "contract_id",
            "qa_passed",
        )

    data_dir = make_data(feed="inspections")
    append_file(
        data_dir,
        "inspections",
        make_inspection("a", "2026-08-10"),
        make_inspection("b", "2026-08-10", "Redo"),
        make_inspection("c", "2026-08-10"),
    )
    assert get_qa_results() == {"a": True, "b": False, "c": True}
    late_inspections = [
        make_inspection("a", "2025-08-01", "Redo"),
        make_inspection("b", "2026-08-09"),
        make_inspection("c", "2026-08-11", "Redo"),
    ]
    future_inspections = [
        make_inspection(
            contract_id, "2026-09-18", "Redo", record_type="Screed Evaluation"
        )
        for contract_id in "cd"
    ]
    append_file(data_dir, "inspections", *late_inspections, *future_inspections)
    assert get_qa_results() == {"a": False, "b": True, "c": True}
    assert get_qa_results(today=day("2026-09-18")) == {
        "a": False,
        "b": True,
        "c": False,
        "d": False,
    }


@pytest.mark.parametrize("when", ["before", "after"])
def test_journey_reflects_changes_and_as_of_date_after_restart(
    spark, make_data, tmp_path, monkeypatch, when
):
    def refresh_journey(today: str) -> dict:
        rows = collect_by_key(
            jobs.refresh_customer_journey(
                spark, data_dir, str(tmp_path), today=day(today)
            ),
            "contract_id",
        )
        return {
            contract_id: (row.stage_before, row.stage_code, row.days_in_stage)
            for contract_id, row in rows.items()
        }

    contracts = [
        make_contract(id="due", completed="2026-09-19"),
        make_contract(id="refunded", paid=500),
        make_contract(id="revived"),
    ]
    data_dir = make_data(feed="contract_changes", contracts=contracts)
    append_file(
        data_dir,
        "contract_changes",
        make_contract_change(1, id="refunded"),
        make_contract_change(2, id="revived", deleted=True),
    )
    assert refresh_journey("2026-09-17") == {
        "due": ("B", "B", 45),
        "refunded": ("C", "B", 45),
    }

    append_file(
        data_dir,
        "contract_changes",
        make_contract_change(3, id="revived", paid=500),
        make_contract_change(4, id="new"),
        make_contract_change(1, id="refunded"),
    )
    with stopping(monkeypatch, when):
        refresh_journey("2026-09-17")
    assert refresh_journey("2026-09-20") == {
        "due": ("B", "L", 1),
        "refunded": ("C", "B", 48),
        "revived": ("B", "C", 48),
        "new": (None, "B", 48),
    }


def test_large_table_is_bucketed_without_shuffle_and_compacted_with_one_shuffle(
    tuned, tmp_path, small_buckets
):
    session = tuned({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = session.range(5000, numPartitions=2).selectExpr(
        "nullif(id, 0) AS key", "md5(STRING(id)) AS bulk"
    )
    table = KeyedTable(session, str(tmp_path), ["key"])
    with stored_plans(session) as query_plans:
        table.start_from(df.selectExpr("*", "'old' AS note"))
        table.add(
            df.filter("key IS NULL OR key < 4000").selectExpr("*", "'new' AS note"), 0
        )
    assert [query_plan.count("Exchange") for query_plan in query_plans] == [0, 0, 0, 1]
    assert values(table.read().groupBy("note").count(), "note", "count") == {
        "new": 4000,
        "old": 1000,
    }
    matched_df = table.matching(df.filter("key IS NULL OR key IN (7, 4500)"))
    assert values(matched_df, "key", "note") == {None: "new", 7: "new", 4500: "old"}


def test_large_key_set_lookup_prefilters_rows_before_shuffle(
    tuned, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "FEW_KEYS", 0)
    session = tuned({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, keys_df = (
        session.range(num_rows).selectExpr("nullif(id, 0) AS id")
        for num_rows in (5000, 100)
    )
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.start_from(df)
    matched_df = table.matching(keys_df)
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi.*FileScan",
        get_query_plan(matched_df),
        re.DOTALL,
    )
    assert {row.id for row in matched_df.collect()} == {None, *range(1, 100)}
    assert (
        joins.prefilter_by_keys(df, keys_df).count(),
        joins.prefilter_by_keys(df, keys_df, "left_anti").count(),
    ) == (100, 4900)


def test_prefilter_false_positives_do_not_drop_or_duplicate_events(
    spark, make_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "FEW_KEYS", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    contract_ids = [f"c{i}" for i in range(90)]
    data_dir = make_data(
        contracts=[make_contract(id=contract_id) for contract_id in contract_ids],
        contract_changes=[
            make_contract_change(i, id=contract_id, cso="bo")
            for i, contract_id in enumerate(contract_ids[:30])
        ],
        payment_plans=[plan(contract_id) for contract_id in contract_ids],
        instalments=[
            make_instalment(contract_id, "2026-02-02", 5)
            for contract_id in contract_ids
        ],
    )
    snapshot = Snapshot(spark, data_dir)
    dataset = IncrementalDataset(AGENT_CASH, snapshot, str(tmp_path))
    dataset.apply(snapshot.table("contract_changes"), 0)
    assert values(dataset.table.read(), "cso_id", "cash_received") == {
        "ana": 300,
        "bo": 150,
    }
