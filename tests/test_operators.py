import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from tests.results import get_query_plan, stored_plans, values
from trowel.functions.expressions import aliased_columns
from trowel.operators.graphs import connected_components, roll_up_chains
from trowel.operators.joins import join_aggregate, fill_gaps, join_null_safe
from trowel.operators.ordering import (
    ValueOrder,
    ScoreOrder,
    histogram_median,
    latest_per_key,
    number_rows,
    running_total,
    rank_with_ties,
    top_n_per_group,
)
from trowel.operators.reshape import derive, derive_once, explode_variants
from trowel.operators.series import block_sums, with_streak

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_scores(size: int = 3000) -> list[tuple]:
    """Generate skewed rows, with about two thirds in one group and most scores tied."""
    rng = random.Random(1)
    teams = ["hot"] * 6 + ["a", "b", None]
    scores = [0.0, 0.0, -0.0, 1.0, 1.001, 7e9, -2.0, 1e-9, -1e-9, None]
    return [
        (rng.choice(teams), str(row_id), rng.choice(scores)) for row_id in range(size)
    ]


@pytest.mark.parametrize("kind", [ScoreOrder, ValueOrder])
@pytest.mark.parametrize("descending", [False, True])
def test_row_numbers_match_python_sort(tuned, kind, descending):
    df = tuned(NO_COALESCE_CONF).createDataFrame(
        make_skewed_scores(), "team string, id string, score double"
    )
    numbered_df = number_rows(df, ["team"], kind("score", "id", descending), "position")
    teams = defaultdict(list)
    sign = -1 if descending else 1
    for team, row_id, _ in sorted(
        make_skewed_scores(),
        key=lambda row: (row[2] is None, sign * (row[2] or 0), row[1]),
    ):
        teams[team].append(row_id)
    assert values(numbered_df, "id", "position") == {
        row_id: n for ids in teams.values() for n, row_id in enumerate(ids, 1)
    }


@pytest.mark.parametrize(
    ("kind", "score", "name"),
    [
        (ScoreOrder, "id / 1000", "STRING(id)"),
        (ScoreOrder, "0", "lpad(id, 4, '0')"),
        (ScoreOrder, "0", "'Territory ' || lpad(id, 4, '0')"),
        (ScoreOrder, "IF(id < 4000, 0.5, 1.5)", "'Territory ' || lpad(id, 4, '0')"),
        (ValueOrder, "0", "'one long prefix ' || lpad(id, 4, '0')"),
        (ValueOrder, "'+250 ' || lpad(id DIV 3000, 4, '0')", "lpad(id, 9, '0')"),
    ],
)
def test_number_rows_lazily_splits_large_group_across_partitions(
    tuned, kind, score, name
):
    session = tuned(NO_COALESCE_CONF)
    df = session.range(8000).selectExpr(
        "'only' AS team", "id", f"{score} AS score", f"{name} AS name"
    )
    with stored_plans(session) as plans:
        numbered_df = number_rows(df, ["team"], kind("score", "name"), "position")
    rows = numbered_df.selectExpr(
        "id", "position", "spark_partition_id() AS task"
    ).collect()
    assert all(row.position == row.id + 1 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 8000 / 4
    assert not plans and "_cuts" not in get_query_plan(numbered_df)


def test_equal_scores_share_a_rank(spark):
    df = spark.sql("SELECT 'a' AS team, explode(array(9, 9, 5, 5, 5, 1)) AS score")
    assert values(rank_with_ties(df, ["team"], "score", "rank"), "score", "rank") == {
        9: 1,
        5: 3,
        1: 6,
    }


def test_histogram_medians_are_exact(tuned):
    rng = random.Random(2)
    samples = {
        size: [rng.randrange(-5, 40) for _ in range(size)]
        for size in (1, 2, 3, 50, 301)
    }
    df = tuned(NO_COALESCE_CONF).createDataFrame(
        [(size, x) for size in samples for x in samples[size]], "size int, x int"
    )
    cumulative_df = running_total(
        df.groupBy("size", "x").count(), ["size"], ScoreOrder("x"), "count"
    )
    medians_df = cumulative_df.groupBy("size").agg(
        *aliased_columns(median=histogram_median("x"))
    )
    assert values(medians_df, "size", "median") == {
        size: statistics.median(sample) for size, sample in samples.items()
    }


def test_top_n_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS team", "id"),
        ["team"],
        [desc("id")],
        2,
        "position",
    )
    assert values(top_df, "id", "position") == {99: 1, 97: 2, 98: 1, 96: 2}
    assert "2, Partial" in get_query_plan(top_df)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.sql(
        "VALUES ('a', 1, 9, 'old'), ('a', 2, NULL, 'tied'), ('a', 2, 1, NULL) AS rows (id, at, n, note)"
    )
    assert tuple(latest_per_key(df, ["id"], ["at", "n"]).first()) == ("a", 2, 1, None)


def test_null_keys_match_only_in_null_safe_join(spark):
    left_df = spark.sql("VALUES ('a'), (NULL) AS rows (key)")
    right_df = spark.sql("VALUES ('a', 1), (NULL, 2) AS rows (key, n)")
    assert values(join_null_safe(left_df, right_df, ["key"], "left"), "key", "n") == {
        "a": 1,
        None: 2,
    }
    assert values(join_aggregate(left_df, right_df, ["key"]), "key", "n") == {
        "a": 1,
        None: None,
    }
    assert values(fill_gaps(left_df, ["key"], right_df), "key", "n") == {
        "a": 1,
        None: 0,
    }


def test_join_aggregate_enables_skew_join_unlike_plain_join(tuned):
    spark = tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(STRING(id)) AS payload"
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        assert joined_df.toArrow().num_rows == 60_000
        return "skew=true" in get_query_plan(joined_df)

    assert uses_skew_join(join_aggregate(skewed_df, counts_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(counts_df, "key", "left"))


def test_join_aggregate_is_pruned_when_its_columns_are_unused(spark):
    df = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS key")
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert "Join" not in get_query_plan(joined_df.select("id"))
    assert [row["count"] for row in joined_df.orderBy("id").collect()] == [
        None,
        2,
        2,
        None,
        2,
        2,
    ]


def test_explode_variants_fills_missing_columns_with_null(spark):
    exploded_df = explode_variants(
        spark.range(5, 6),
        ["id"],
        [{"kind": "'a'", "x": "id + 1"}, {"y": "0.5D", "kind": "'b'"}],
    )
    assert [tuple(row) for row in exploded_df.collect()] == [
        (5, "a", 6, None),
        (5, "b", None, 0.5),
    ]


def test_derive_reads_original_value_of_column_replaced_in_same_call(spark):
    row = derive(spark.range(5, 6), id="id * 10", old="id", doubled="old * 2").first()
    assert row.asDict() == {"id": 50, "old": 5, "doubled": 10}


def test_derive_once_prevents_recomputation_in_filters(spark):
    filtered_df = derive_once(spark.range(9), digest="md5(STRING(id))").filter(
        "digest < '4' OR digest > 'c'"
    )
    assert get_query_plan(filtered_df).count("md5(") == 1


def test_rolling_sums_and_streaks(spark):
    series_df = spark.sql(
        "SELECT 'a' AS key, posexplode(array(TRUE, TRUE, FALSE, TRUE, TRUE, TRUE)) AS (step, flag)"
    )
    sum_exprs = block_sums(["key"], "step", {"now": "step"}, 2) | block_sums(
        ["key"], "step", {"then": "step"}, 2, back=1
    )
    rows = (
        with_streak(derive(series_df, **sum_exprs), ["key"], "step", "flag", "streak")
        .orderBy("step")
        .collect()
    )
    assert [row.streak for row in rows] == [1, 2, 0, 1, 2, 3]
    assert [(row.now, row.then) for row in rows] == [
        (0, None),
        (1, None),
        (3, 0),
        (5, 1),
        (7, 3),
        (9, 5),
    ]


def reference_roll_up_chains(parents: dict, weights: dict) -> dict:
    """Compute the expected ``roll_up_chains`` result by traversing each node's ancestors one at a time."""
    root_and_depth = {}
    subtree_weights = defaultdict(list)
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        has_cycle = parents[chain[-1]] in chain[:-1]
        root_and_depth[node] = (
            (None, None) if has_cycle else (chain[-1], len(chain) - 1)
        )
        for ancestor in chain:
            subtree_weights[ancestor].append(weights[node])
    return {
        node: (
            *root_and_depth[node],
            len(subtree_weights[node]),
            sum(subtree_weights[node]),
        )
        for node in parents
    }


CHAINS = {
    "long line": {node: node + 1 for node in range(130)},
    "star with an own parent": dict.fromkeys(range(50), 0),
    "loops of 2, 8 and 37 with a tail": {
        **{0: 1, 1: 0},
        **{10 + node: 10 + (node + 1) % 8 for node in range(8)},
        **{100 + node: 100 + (node + 5) % 37 for node in range(37)},
        **{node: node + 1 for node in range(80, 100)},
    },
    "random": {
        node: random.Random(node).choice([*range(310), None]) for node in range(300)
    },
}


@pytest.mark.parametrize("shape", CHAINS)
def test_roll_up_chains_matches_reference_implementation(spark, shape):
    parents = CHAINS[shape]
    weights = {node: node % 7 for node in parents}
    nodes_df = spark.createDataFrame(
        [(n, parents[n], weights[n]) for n in parents],
        "node int, parent int, weight int",
    )
    actual = {
        row.node: (row.top, row.depth, row.members, row.total)
        for row in roll_up_chains(nodes_df).collect()
    }
    assert actual == reference_roll_up_chains(parents, weights)


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    path = rng.sample(range(120), 120)
    star_edges = [(999, leaf) for leaf in range(500, 560)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)
    ]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *star_edges,
        *random_edges,
        (700, 700),
        (701, None),
    ]

    components = {node: {node} for edge in edges for node in edge if node is not None}
    for node, other in edges[:-1]:
        merged = components[node] | components[other]
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(spark.createDataFrame(edges, "node int, other int"))
    assert values(roots_df, "node", "root") == {
        node: min(nodes) for node, nodes in components.items() if node != min(nodes)
    }
