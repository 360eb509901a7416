import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.results import get_query_plan, values
from tests.tables import make_contract
from trowel import jobs
from trowel.__main__ import main
from trowel.session import SCALE_SETTINGS, get_shared_dir
from trowel.sources.delimited import read_delimited, write_delimited
from trowel.sources.editions import VersionedOutput
from trowel.sources.files import Folder
from trowel.sources.schemas import SchemaMismatchError
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import StoredTable, materialize

# Synthetic strings that a naive delimited export would corrupt.
EDGE_CASE_STRINGS = [None, "", " ", "  padded ", "007", "+000 1", "a,b", "a\tb"]
EDGE_CASE_STRINGS += ['say "hi"', '"', '""', "\\", '\\"', "ends\\", "\\N"]
EDGE_CASE_STRINGS += ["two\nlines", "\n", "crlf\r\nhere", "cr\rhere"]
EDGE_CASE_STRINGS += ["#comment", "NULL", "Ångström 屋 🏠", "\ufeffmark", "x" * 20_000]


@pytest.mark.parametrize(
    "scheme", ["", "file://"], ids=["local footer", "through Spark"]
)
def test_schema_mismatch_error_names_table_and_columns(spark, make_data, scheme):
    path = Path(make_data()) / "locations.parquet"
    table = pq.read_table(path).drop_columns(["branch_c", "sector_c"])
    pq.write_table(table.append_column("sector_c", pa.array(range(len(table)))), path)
    with pytest.raises(
        SchemaMismatchError,
        match="locations.branch_c is missing.*locations.sector_c is bigint",
    ):
        jobs.source_load(spark, f"{scheme}{path.parent}")


def test_extra_columns_are_ignored(spark, make_data):
    path = Path(make_data()) / "locations.parquet"
    table = pq.read_table(path)
    pq.write_table(
        table.append_column("extra", pa.array(range(len(table)), pa.uint8())), path
    )
    assert Snapshot(spark, path.parent).table("locations").columns == table.column_names


def test_tables_can_be_supplied_as_dataframes(spark, make_data):
    snapshot = Snapshot(spark, make_data())
    village_snapshot = snapshot.replacing(
        locations=snapshot.table("locations").filter("type_c = 'Village'")
    )
    assert (
        snapshot.table("locations").count(),
        village_snapshot.table("locations").count(),
    ) == (8, 5)


def test_scan_uses_predicate_pushdown_and_column_pruning(tuned, sample_dir):
    plan = get_query_plan(
        jobs.built_area(
            tuned({"spark.sql.maxMetadataStringLength": "5000"}), sample_dir
        )
    )
    assert (
        "EqualTo(_fivetran_deleted,false)" in plan
        or "Not(EqualTo(_fivetran_deleted,true))" in plan
    )
    assert "LessThanOrEqual(date_associated_project_completed_c,2026-09-17)" in plan
    assert "customer_name" not in plan


def test_failed_write_preserves_existing_table_and_view(spark, tmp_path):
    materialize(spark.range(3), "numbers", str(tmp_path))
    with pytest.raises(PySparkException):
        materialize(
            spark.range(9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id"),
            "numbers",
            str(tmp_path),
        )
    assert (
        StoredTable(spark, f"{tmp_path}/numbers").read().count()
        == spark.table("numbers").count()
        == 3
    )


def test_existing_reader_keeps_its_version_after_view_is_updated(spark, tmp_path):
    original_df = materialize(spark.range(3), "numbers", str(tmp_path))
    materialize(spark.range(5), "numbers", str(tmp_path))
    assert (original_df.count(), spark.table("numbers").count()) == (3, 5)
    table = StoredTable(spark, f"{tmp_path}/numbers")
    (tmp_path / "numbers" / "data" / "in progress").mkdir()
    assert (
        len(table.unused_folders(versions_kept=2)),
        len(table.unused_folders(versions_kept=1)),
    ) == (0, 1)


def test_only_specified_partitions_are_overwritten_or_cleared(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    before = table.write(
        spark.sql("VALUES ('a/1', 1), ('b', 1), ('c', 1) AS rows (name, n)"),
        split_by="name",
    )
    updates_df = spark.sql("VALUES ('a/1', 2), ('c', 2) AS rows (name, n)")
    after = table.write(updates_df, split_by="name", replacing=["a/1", "b"])
    assert values(table.read(), "name", "n") == {"a/1": 2, "c": 1}
    assert (after.folders["c"], after.built_at["c"]) == (
        before.folders["c"],
        before.built_at["c"],
    )


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


@pytest.mark.parametrize("name", ["plain", "odd [name] {1}"])
def test_last_name_returns_latest_pointer_and_ignores_temp_files(spark, tmp_path, name):
    folder = Folder(spark, str(tmp_path / name))
    assert folder.last_name() is None
    for pointer in ("09", "11", "_draft", "02", "10"):
        folder.create_text(pointer, "")
    assert folder.last_name() == "11"


def test_incomplete_version_never_becomes_current(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with output.replacement() as committed_dir:
        Path(committed_dir).mkdir(parents=True)
    with pytest.raises(RuntimeError), output.replacement() as incomplete_dir:
        Path(incomplete_dir).mkdir()
        raise RuntimeError("stopped halfway")
    assert (output.current(), output.unused_folders()) == (committed_dir, [])


def test_retention_lists_superseded_but_not_in_progress_versions(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    folders = []
    for _ in range(3):
        with output.replacement() as folder:
            Path(folder).mkdir(parents=True)
            assert output.unused_folders(editions_kept=1) == folders[:-1]
        folders.append(folder)
    assert output.unused_folders(editions_kept=0) == folders[:-1]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_export_round_trips_edge_case_strings(spark, tmp_path, separator):
    rows = [(text, number, text) for number, text in enumerate(EDGE_CASE_STRINGS)]
    df = spark.createDataFrame(rows, "first string, n bigint, last string")
    write_delimited(df, f"{tmp_path}/out", separator)
    read_back = (
        read_delimited(spark, f"{tmp_path}/out", df.schema, separator)
        .orderBy("n")
        .collect()
    )
    assert [tuple(row) for row in read_back] == rows

    csv_reader_values = {}
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_reader_values |= {
                int(row["n"]): row["last"]
                for row in csv.DictReader(file, delimiter=separator)
            }
    assert csv_reader_values == {number: text or "" for text, number, _ in rows}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("current", "is_set"),
    [(None, True), ("file:/tmp/1", True), ("hdfs://nn/shared/1", False)],
)
def test_session_checkpoint_config_determines_shared_dir(current, is_set):
    set_dir_calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: current,
        setCheckpointDir=set_dir_calls.append,
        master="yarn",
    )
    get_shared_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://nn/shared/"}
        )
    )
    assert set_dir_calls == (["hdfs://nn/shared/"] if is_set else [])


def test_scale_settings_are_applied_without_overriding_caller_config(tuned, make_data):
    session = tuned({})
    overridden_key = "spark.sql.adaptive.skewJoin.enabled"
    for key in SCALE_SETTINGS:
        session.conf.unset(key)
    session.conf.set(overridden_key, "false")
    with pytest.warns(UserWarning, match=overridden_key):
        jobs.built_area(session, make_data())
    assert {key: session.conf.get(key) for key in SCALE_SETTINGS} == SCALE_SETTINGS | {
        overridden_key: "false"
    }


def test_cli_runs_job_with_typed_options(spark, make_data, tmp_path):
    data_dir = make_data(
        contracts=[
            make_contract(id="old", signed="2026-03-01"),
            make_contract(id="new"),
        ]
    )
    options = [
        "--today",
        "2026-08-04",
        "--no-descending",
        "--page",
        "1",
        "--page-size",
        "1",
    ]
    main(["journey_worklist", data_dir, *options, "--output", f"{tmp_path}/out"])
    assert values(
        spark.read.parquet(f"{tmp_path}/out"), "contract_id", "days_in_stage"
    ) == {"new": 1}
