"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import sorted_rows, table, with_conflicting_columns
from tests.results import stored_plans
from trowel.llm import queries
from trowel.llm.prefix_trie import (
    build_trie,
    ending_digests,
    number_turns,
    with_last_turns,
)

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def brute_force(rows: list[tuple], extra_ids: tuple[int, ...] = ()) -> list[tuple]:
    """Build the expected report by inserting turns into an in-memory trie. Tied turns must be identical."""
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in extra_ids})
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    turns_by_conv.pop(None, None)

    child_ids = {}
    nodes = [
        {
            "parent": None,
            "depth": 0,
            "size": 0,
            "members": sorted(turns_by_conv),
            "ends": [],
        }
    ]
    for conv_id in sorted(turns_by_conv):
        idx = 0
        for depth, turn in enumerate(turns_by_conv[conv_id], 1):
            if (idx, turn) not in child_ids:
                child_ids[idx, turn] = len(nodes)
                nodes.append(
                    {
                        "parent": idx,
                        "depth": depth,
                        "size": len(turn[1]),
                        "members": [],
                        "ends": [],
                    }
                )
            idx = child_ids[idx, turn]
            nodes[idx]["members"].append(conv_id)
        nodes[idx]["ends"].append(str(conv_id))

    n_children = Counter(node["parent"] for node in nodes)
    n_leaves = Counter()
    saved_chars = Counter()
    report = []
    for idx, node in reversed(list(enumerate(nodes))):
        parent, conv_ids = node["parent"], node["members"]
        n_leaves[idx] += not n_children[idx]
        saved_chars[idx] += (len(conv_ids) - 1) * node["size"]
        n_leaves[parent] += n_leaves[idx]
        saved_chars[parent] += saved_chars[idx]
        parent_conv_id = None if parent is None else nodes[parent]["members"][0]
        digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        report.append(
            (
                conv_ids[0],
                node["depth"],
                parent_conv_id,
                len(conv_ids),
                n_children[idx],
                n_leaves[idx],
                saved_chars[idx],
                digest,
            )
        )
    return sorted_rows(report)


def make_branching_rows() -> list[tuple]:
    """Generate turn rows where a third of the conversations are identical and the rest diverge at random depths."""
    rng, rows = random.Random(1), []
    for conv_id in range(-20, 130):
        texts = rng.choices(
            ["yes", "no 🏠", "", None], [12, 1, 1, 1], k=rng.randrange(1, 30)
        )
        texts = texts if conv_id % 3 else ["yes"] * 9
        rows += [
            (conv_id, 3 * turn - 10, ["user", "bot"][turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    rows += [
        (500, None, None, "x" * 300_000),
        (500, -(1 << 63), "a", "bc"),
        (501, 7, "", "x" * 300_000),
    ]
    return [
        *rows,
        (501, 8, "ab", "c"),
        (502, 0, "user", "yes"),
        (502, 0, "user", "yes"),
        (None, 0, "user", "lost"),
    ]


@pytest.mark.parametrize(("band_height", "stretch"), [(8, 4096), (3, 5)])
def test_matches_reference_trie_across_band_heights_and_block_sizes(
    spark, band_height, stretch
):
    rows = make_branching_rows()
    extra_ids = (-99, 5, 777)
    turns = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)).selectExpr(
        "*", "1 AS depth", "2 AS stretch"
    )
    trie = build_trie(
        turns,
        table(spark, [(conv_id,) for conv_id in (*extra_ids, None)], TURNS_SCHEMA),
        band_height,
        stretch,
    )
    assert sorted_rows(queries.trie_report(trie)) == brute_force(rows, extra_ids)


def test_deep_trie_builds_in_few_iterations(spark):
    rows = [
        (n, turn, "user", "on" if turn < 1000 * n else "off")
        for n in (1, 4)
        for turn in range(5000)
    ]
    with stored_plans(spark) as plans:
        trie = build_trie(table(spark, rows, TURNS_SCHEMA), band_height=32)
    assert sum("collect_list" in plan for plan in plans) == 3
    assert sorted_rows(queries.trie_report(trie)) == brute_force(rows)


def test_orders_tied_turns_deterministically_and_joins_last_turn_to_nodes(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "bot", "b"),
        (2, None, "bot", "b"),
        (2, None, "user", "a"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA)
    nodes = with_last_turns(build_trie(turns).nodes, turns)
    assert sorted_rows(nodes.select("role", "text", "n_convs")) == [
        ("bot", "b", 2),
        ("user", "a", 2),
        (None, None, 2),
    ]


def test_long_conversation_is_numbered_across_partitions(tuned):
    session = tuned(LARGE_DATA_CONF)
    numbered = number_turns(
        session.range(9000).selectExpr("1L AS conv_id", "2 * id AS turn"),
        [],
        stretch=100,
    )
    rows = numbered.selectExpr("*", "spark_partition_id() AS task").collect()
    assert all((row.depth, row.n_turns) == (row.turn // 2 + 1, 9000) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 9000 / 4


def test_ending_digests_hash_ids_in_numeric_order_across_blocks_and_batches(tuned):
    session = tuned({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    end_nodes = session.range(-500, 2000).selectExpr(
        "id AS conv_id", "named_struct('high', id & 1, 'low', 0L) AS node"
    )
    actual = {
        row.node.high: row.ends_sha256
        for row in ending_digests(end_nodes, stretch=16).collect()
    }
    ids_by_parity = {
        parity: ",".join(map(str, range(parity - 500, 2000, 2))) for parity in (0, 1)
    }
    assert actual == {
        parity: hashlib.sha256(ids.encode()).hexdigest()
        for parity, ids in ids_by_parity.items()
    }


def test_empty_input_returns_no_nodes_and_invalid_band_height_raises(spark):
    assert (
        queries.trie_report(build_trie(table(spark, [], TURNS_SCHEMA))).collect() == []
    )
    with pytest.raises(ValueError, match="two depths"):
        build_trie(table(spark, [], TURNS_SCHEMA), band_height=1)


def test_query_matches_reference_trie(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "conversations")
        .select(*TURNS_SCHEMA.names)
        .collect()
    )
    assert sorted_rows(queries.conversation_trie(spark, sample_dir)) == brute_force(
        rows
    )
