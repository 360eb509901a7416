from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table
from trowel.llm.arrays import slice_by_bytes, concat_ranges, run_offsets, run_sums
from trowel.llm.buckets import assign_tiles
from trowel.llm.characters import split_words
from trowel.llm.cluster import literal_table, skew_join, stored, sum_over_texts
from trowel.llm.shared_files import (
    create_file,
    read_range,
    require_empty_folder,
    resolve_path,
)
from trowel.session import get_shared_dir

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_skew_join_balances_hot_and_null_keys_without_aqe(tuned):
    skewed_df = (
        tuned(FORCE_SHUFFLE_CONF)
        .range(9000)
        .selectExpr("id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key")
    )
    key_counts = stored(skewed_df.filter("key < 4500").groupBy("key").count())
    joined = (
        skew_join(skewed_df, key_counts, "key", "count", spread="id")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row["count"] for row in joined) == {3000: 3000, 1: 1500, None: 4500}
    assert max(Counter(row.task for row in joined).values()) < 1.2 * 9000 / 8


@pytest.mark.parametrize(
    ("crowd", "known"), [("INT(NULL)", 0), ("IF(id < 70, 1, NULL)", 70), ("id % 2", 0)]
)
def test_large_bucket_is_split_into_tiles_covering_each_candidate_pair_once(
    spark, crowd, known
):
    entries = spark.range(101).selectExpr(
        "id AS node", "IF(id < 100, 7L, 8L) AS bucket", f"{crowd} AS crowd"
    )
    tiles = assign_tiles(entries, chunk_rows=10).collect()
    pairs = [
        frozenset((left.node, right.node))
        for left in tiles
        for right in tiles
        if left.tile == right.tile
        and (left.side < right.side or left.side == 0 and left.node < right.node)
    ]
    assert len(pairs) == len(set(pairs)) == comb(100, 2) - comb(known, 2)
    assert max(Counter(row.tile for row in tiles).values()) < 40


def test_checkpoint_is_read_from_shared_dir(spark):
    [path] = stored(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in path


def test_literal_table_preserves_special_characters_and_64_bit_integers(spark):
    rows = [{"text": 'it\'s \\ "${x}" 屋', "n": -(2**63)}, {"text": None, "n": None}]
    assert [
        row.asDict()
        for row in literal_table(spark, rows, "text string, n long").collect()
    ] == rows


def test_arrays_are_summed_across_partitions(spark):
    def accumulate(acc, texts):
        acc[[0, -1], -1] += len(texts)

    total = sum_over_texts(
        table(spark, [(doc_id, "text") for doc_id in range(50)]),
        accumulate,
        (3, 40_000),
    )
    assert (total[0, -1], total[2, -1], total.sum()) == (50, 50, 100)


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/a b/data.gz"
    require_empty_folder(f"{tmp_path}/a b")
    with pytest.raises(OSError), create_file(uri) as stream:
        stream.write(b"half")
        raise OSError("the executor went away")
    assert not (tmp_path / "a b" / "data.gz").exists()
    for _ in range(2):
        with create_file(uri) as stream:
            stream.write(b"whole")
    assert read_range(uri, 1, 3) == b"hol"
    with pytest.raises(EOFError):
        read_range(uri, 1, 5)
    with pytest.raises(FileExistsError):
        require_empty_folder(f"{tmp_path}/a b")


def test_ragged_array_helpers_handle_empty_runs():
    assert concat_ranges(np.array([5, 9, 0]), np.array([2, 0, 1])).tolist() == [5, 6, 0]
    assert run_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 3, 3])).tolist() == [
        0,
        3,
        4,
        0,
    ]
    assert run_offsets(np.array([])).tolist() == [0]
    slices = slice_by_bytes(pa.array(["ab", None, "x" * 50, "c", ""]), limit=10)
    assert [(part.start, part.stop) for part in slices] == [(0, 3), (3, 5)]


def test_word_hash_is_independent_of_case_and_position():
    words = split_words(
        pa.array(["“Élan”—élan", None, "x" * 2_000_000 + " ÉLAN. elan"])
    )
    assert words.offsets.tolist() == [0, 2, 2, 5]
    assert (words.hashes == words.hashes[0]).tolist() == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_path_without_scheme_resolves_against_default_filesystem(spark):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert resolve_path(spark, "/data/tokens") == "file:/data/tokens"
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", "file:///")
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert resolve_path(spark, "/data/tokens") == "viewfs://cluster/data/tokens"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
