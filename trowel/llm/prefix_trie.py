"""Build a prefix trie of conversations to find shared prefixes and estimate the savings from prefix caching.

A node id is the XOR of the 128-bit hashes of the turns in its prefix, each hashed with its depth. As this is a
cumulative aggregate, long conversations are processed in parallel chunks, and no text is ever shuffled.

Subtree totals are rolled up in *bands* of a fixed number of levels. A node is replicated only for its ancestors within
its own band. The band roots form a trie that is shallower by a factor of ``band_height``. That trie is rolled up
recursively, and each root's total is then added to the band above. A node has at most ``band_height`` copies, and the
number of rounds is the base-``band_height`` logarithm of the maximum depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from trowel.functions.aggregates import sum_columns
from trowel.functions.expressions import aliased_columns, named_struct
from trowel.llm.cluster import Columns, skew_join, map_batches, stored
from trowel.operators.reshape import derive, union_by_name

BAND_HEIGHT = 8
# Maximum turn numbers of one conversation per window partition, and maximum conversation ids per collected list.
CHUNK_SIZE = 4096

_HASH_SEEDS = {"high": 1, "low": 2}
_CONTENT_HASH = named_struct(
    **{half: f"xxhash64({seed}, role, text)" for half, seed in _HASH_SEEDS.items()}
)
_DIGEST_TYPE = "struct<high: long, low: long>"
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """The trie's ``nodes`` (see ``build_trie``) and ``endings``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
    stretch: int = CHUNK_SIZE,
) -> PrefixTrie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with one node per distinct prefix.

    Each node has a hash id (``node``), a ``parent``, a ``depth`` (0 for the root) and its last turn's ``content`` hash.
    ``n_convs`` counts the conversations with that prefix, ``conv_id`` is their minimum id, and ``parent_conv_id`` is
    the parent's. ``n_children`` counts direct children, and ``n_leaves`` counts leaves in the subtree, which includes
    the node itself. ``saved_tokens`` is the text saved by storing each subtree node once, measured in code points.

    Turns are ordered by ``turn`` (nulls first), then by content hash. Duplicate rows count as repeated turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. ``conversations`` may supply more
    ids, which end at the root if they have no turns. Extra columns are ignored. With no conversations, the trie is empty.
    """
    if band_height < 2:
        raise ValueError("A band must be two depths high at least.")
    hashed_turns = clean_turns(turns).select(
        "conv_id",
        "turn",
        *aliased_columns(content=_CONTENT_HASH, size="BIGINT(length(text))"),
    )
    numbered_turns = _with_roots(
        number_turns(stored(hashed_turns), ["content"], stretch), conversations
    )
    paths = stored(_with_nodes(stored(numbered_turns), stretch))
    node_aggs = aliased_columns(
        conv_id="min(conv_id)", n_convs="count(*)", is_leaf="bool_and(depth = n_turns)"
    )
    nodes = stored(
        paths.groupBy("node", "parent", "depth", "content", "size").agg(*node_aggs)
    )

    weights = nodes.select(
        "node",
        *aliased_columns(
            n_leaves="BIGINT(is_leaf)", saved_tokens="(n_convs - 1) * size"
        ),
    )
    max_depth = nodes.agg(F.max("depth")).first()[0] or 0
    subtree_totals = _aggregate_subtrees(
        paths, weights.filter("n_leaves + saved_tokens > 0"), band_height, max_depth
    )

    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        *aliased_columns(n_children="count(*)")
    )
    parents = stored(child_counts.join(nodes.select("node", "conv_id"), "node"))
    parent_lookup = parents.selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "n_children AS n_siblings"
    )
    enriched_nodes = (
        skew_join(nodes, parent_lookup, "parent", "n_siblings", spread="node")
        .join(parents.drop("conv_id"), "node", "left")
        .fillna(0, "n_children")
        .join(subtree_totals, "node")
    )
    columns = [
        "node",
        "parent",
        "content",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
    ]
    return PrefixTrie(
        enriched_nodes.select(*columns),
        paths.filter("depth = n_turns").select("conv_id", "node"),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, looked up in ``turns``. Both are null for the root."""
    join_keys = ["conv_id", "content"]
    hashed_turns = clean_turns(turns).select(
        "conv_id", "role", "text", *aliased_columns(content=_CONTENT_HASH)
    )
    last_turns = hashed_turns.join(
        nodes.select(*join_keys), join_keys, "left_semi"
    ).distinct()
    return nodes.join(last_turns, join_keys, "left").select(
        *nodes.columns, "role", "text"
    )


def ending_digests(endings: DataFrame, stretch: int = CHUNK_SIZE) -> DataFrame:
    """Return each terminal ``node`` with ``ends_sha256``, the hash of its sorted, comma-separated conversation ids.

    Digests match across two corpora exactly when they share a group of identical conversations. Partial SHA-256 hashes
    cannot be merged, so ids are sorted and concatenated in bounded blocks, which are hashed incrementally per node.
    """
    sorted_ids = expr(
        "array_join(CAST(array_sort(collect_list(conv_id)) AS array<string>), ',') AS ids"
    )
    blocks = endings.groupBy("node", expr(f"conv_id DIV {stretch} AS block")).agg(
        sorted_ids
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str]]:
        for node, node_blocks in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
        ):
            hasher = hashlib.sha256()
            for block_idx, block in enumerate(node_blocks):
                hasher.update(b"," * bool(block_idx) + block["ids"].encode())
            yield node, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            dict(zip(("node", "ends_sha256"), zip(*chunk)))
            for chunk in batched(iter_digests(batches), CHUNK_SIZE)
        )

    sorted_blocks = (
        blocks.repartition("node").sortWithinPartitions("node", "block").drop("block")
    )
    return map_batches(
        sorted_blocks, hash_partition, f"node {_DIGEST_TYPE}, ends_sha256 string"
    )


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, drop rows with a null ``conv_id``, and replace null ``role`` or ``text`` with ''."""
    string_cols = aliased_columns(
        role="coalesce(STRING(role), '')", text="coalesce(text, '')"
    )
    return turns.select(
        *aliased_columns(conv_id="BIGINT(conv_id)", turn="BIGINT(turn)"), *string_cols
    ).filter("conv_id IS NOT NULL")


def number_turns(
    turns: DataFrame, tiebreakers: Sequence[str], stretch: int = CHUNK_SIZE
) -> DataFrame:
    """Add ``n_turns`` and a one-based ``depth`` per conversation, ordered by ``turn`` (nulls first) and ``tiebreakers``."""
    chunked = derive(turns, stretch=f"coalesce(turn DIV {stretch}, {-(1 << 63)})")
    chunk_offsets = derive(
        chunked.groupBy("conv_id", "stretch").agg(*aliased_columns(n_rows="count(*)")),
        earlier="sum(n_rows) OVER (PARTITION BY conv_id ORDER BY stretch) - n_rows",
        n_turns="sum(n_rows) OVER (PARTITION BY conv_id)",
    )
    row_number = f"row_number() OVER (PARTITION BY conv_id, stretch ORDER BY {', '.join(['turn', *tiebreakers])})"
    return chunked.join(chunk_offsets, ["conv_id", "stretch"]).selectExpr(
        *turns.columns, f"earlier + {row_number} AS depth", "n_turns"
    )


def _with_roots(
    numbered_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Add a root row with depth 0 and null content to every conversation."""
    turn_counts = numbered_turns.select("conv_id", "n_turns")
    if conversations is not None:
        turn_counts = union_by_name(
            turn_counts,
            conversations.selectExpr(
                "BIGINT(conv_id) AS conv_id", "0L AS n_turns"
            ).dropna(),
        )
    roots = turn_counts.groupBy("conv_id").agg(
        *aliased_columns(n_turns="max(n_turns)", depth="0L", size="0L")
    )
    return union_by_name(numbered_turns.drop("turn"), roots)


def _with_nodes(numbered_turns: DataFrame, stretch: int) -> DataFrame:
    """Add ``node`` and ``parent`` ids by combining the cumulative XOR within a chunk with that of preceding chunks."""
    turn_hash = {half: f"xxhash64(depth, content.{half})" for half in _HASH_SEEDS}
    chunked = derive(numbered_turns, stretch=f"depth DIV {stretch}", **turn_hash)
    chunk_hashes = chunked.groupBy("conv_id", "stretch").agg(
        *aliased_columns(**{half: f"bit_xor({half})" for half in _HASH_SEEDS})
    )
    prefix_xor = {
        half: f"bit_xor({half}) OVER (PARTITION BY conv_id ORDER BY stretch) ^ {half}"
        for half in _HASH_SEEDS
    }
    chunk_window = "OVER (PARTITION BY conv_id, stretch ORDER BY depth)"
    parent_hash = named_struct(
        **{half: f"node.{half} ^ {half}" for half in _HASH_SEEDS}
    )
    return (
        chunked.join(
            chunk_hashes.select(
                "conv_id",
                "stretch",
                *aliased_columns(earlier=named_struct(**prefix_xor)),
            ),
            ["conv_id", "stretch"],
        )
        .withColumn(
            "node",
            expr(
                named_struct(
                    **{
                        half: f"earlier.{half} ^ bit_xor({half}) {chunk_window}"
                        for half in turn_hash
                    }
                )
            ),
        )
        .withColumn("parent", expr(f"IF(depth > 0, {parent_hash}, NULL)"))
        .select(*numbered_turns.columns, "node", "parent")
    )


def _aggregate_subtrees(
    paths: DataFrame,
    weights: DataFrame,
    band_height: int,
    max_depth: int,
    stride: int = 1,
) -> DataFrame:
    """Sum ``weights`` over each subtree of the trie formed by nodes whose depth is a multiple of ``stride``."""
    chains = stored(_band_chains(paths, band_height, stride))
    contributions = weights.join(chains.filter("NOT is_below"), "node")
    if max_depth >= band_height * stride:
        contributions = stored(contributions)
        band_totals = contributions.groupBy(expr("chain[0] AS node")).agg(
            *aliased_columns(**sum_columns(_TOTAL_COLUMNS))
        )
        root_totals = _aggregate_subtrees(
            paths, band_totals, band_height, max_depth, band_height * stride
        )
        contributions = union_by_name(
            contributions, root_totals.join(chains.filter("is_below"), "node")
        )
    return (
        contributions.select(explode("chain").alias("node"), *_TOTAL_COLUMNS)
        .groupBy("node")
        .agg(*aliased_columns(**sum_columns(_TOTAL_COLUMNS)))
    )


def _band_chains(paths: DataFrame, band_height: int, stride: int) -> DataFrame:
    """Return each ``node`` with its ``chain``, the path from its band's root down to the node itself.

    Band roots below depth 0 get a second row, flagged ``is_below``, whose chain lists their ancestors in the band above.
    """
    band_span = band_height * stride
    is_below_flags = (
        f"IF(depth % {band_span} = 0 AND depth > 0, array(FALSE, TRUE), array(FALSE))"
    )
    band_window = (
        f"PARTITION BY conv_id, depth DIV {band_span} - INT(is_below) ORDER BY depth"
    )
    return (
        paths.filter(f"depth % {stride} = 0")
        .selectExpr(
            "conv_id", "depth", "node", f"explode({is_below_flags}) AS is_below"
        )
        .selectExpr(
            "node",
            "is_below",
            f"collect_list(IF(is_below, NULL, node)) OVER ({band_window}) AS chain",
        )
        .distinct()
    )
