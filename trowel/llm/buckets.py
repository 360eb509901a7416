"""Group near duplicates from hash buckets, including heavily skewed buckets.

A *node* represents all exact duplicates of one record. Nodes that share a bucket are compared within a task, which
emits only a spanning forest of the matches, so no stage has more rows than there are bucket entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from trowel.llm.arrays import (
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
    slice_by_weight,
)
from trowel.llm.cluster import Columns, skew_join, map_batches, stored
from trowel.operators.graphs import connected_components

# Takes the row indices of candidate pairs and returns the row indices of the matching pairs.
PairFilter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

CHUNK_ROWS = 1024
_PAIR_BATCH_SIZE = 1 << 16


def assign_tiles(entries: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assign ``entries`` (``bucket``, ``node``, ...) to tiles that cover each pair in a bucket exactly once.

    Each bucket is split into chunks of about ``chunk_rows`` rows. A ``tile`` contains one chunk (``side`` 0) or two
    (-1 and 1), which distributes a large bucket across the cluster without dropping pairs. Single-entry buckets get
    no tile.

    The optional ``crowd`` column identifies a group of entries already known to be connected. If a bucket has exactly
    one such group, its members are paired only with non-members, so its cost is linear rather than quadratic.
    """
    crowd_expr = "crowd" if "crowd" in entries.columns else "INT(NULL)"
    count_exprs = count("*").alias("size"), expr(
        f"IF(min({crowd_expr}) = max({crowd_expr}), count({crowd_expr}), 0) AS insiders"
    )
    bucket_sizes = stored(
        entries.groupBy("bucket")
        .agg(*count_exprs)
        .filter("size > greatest(insiders, 1)")
    )
    return (
        skew_join(entries, bucket_sizes, "bucket", "size", spread="node")
        .filter("size IS NOT NULL")
        .selectExpr(
            "*",
            f"{crowd_expr} IS NOT NULL AND insiders > 0 AS is_inside",
            f"ceil((size - insiders) / {chunk_rows}) AS outside",
            f"outside + ceil(insiders / {chunk_rows}) AS chunks",
            "IF(is_inside, outside + pmod(xxhash64(node), chunks - outside), pmod(xxhash64(node), outside)) AS own",
        )
        .selectExpr(
            "*", "explode(sequence(0, IF(is_inside, outside, chunks) - 1)) AS partner"
        )
        .selectExpr(
            *entries.columns,
            "least(own, partner) * chunks + greatest(own, partner) AS tile",
            "TINYINT(signum(own - partner)) AS side",
        )
    )


def linked(
    tiles: DataFrame, make_pair_filter: Callable[[pa.RecordBatch], PairFilter]
) -> DataFrame:
    """Find matching nodes in each tile. ``make_pair_filter`` builds the filter for a batch of complete tiles.

    Returns one row per tile and matched ``node``, with an ``other`` node in the same connected component and the number
    of ``neighbours`` in that tile. Neighbours are weighted by ``copies`` if ``tiles`` has that column.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_tiles(batches):
            filter_pairs = make_pair_filter(batch)
            nodes = batch["node"].to_numpy()
            num_rows = len(batch)
            copies = (
                batch["copies"].to_numpy()
                if "copies" in batch.column_names
                else np.ones(num_rows, np.int64)
            )
            roots = np.arange(num_rows)
            neighbours = np.zeros(num_rows, np.int64)
            for candidates in _candidates(batch):
                left, right = filter_pairs(*candidates)
                np.add.at(neighbours, left, copies[right])
                np.add.at(neighbours, right, copies[left])
                _union_pairs(roots, left, right)
            has_match = neighbours > 0
            yield {
                "node": nodes[has_match],
                "other": nodes[roots[has_match]],
                "neighbours": neighbours[has_match],
            }

    sorted_tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side", "node"
    )
    return map_batches(
        sorted_tiles, compare_tiles, "node long, other long, neighbours long"
    )


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with the minimum over its connected component, as defined by ``edges``."""
    roots = connected_components(edges.select("node", "other"))
    members = stored(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    components = members.groupBy("root").agg(
        F.min("first").alias("group_first"), count("*").alias("nodes")
    )
    return (
        skew_join(
            members,
            stored(components.filter("nodes > 1")),
            "root",
            "nodes",
            spread="node",
        )
        .withColumn("first", coalesce("group_first", "first"))
        .select(*nodes.columns)
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = int(_tile_offsets(combined)[-2])
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _candidates(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs in bounded batches: pairs within a one-chunk tile, or across a tile's two sides."""
    offsets = _tile_offsets(batch)
    side = batch["side"].to_numpy()
    row_indices = np.arange(len(batch))
    tile_ids = offsets_to_run_ids(offsets)
    tile_ends = offsets[1:][tile_ids]
    counts = np.select(
        [side == 0, side < 0],
        [tile_ends - row_indices - 1, run_sums(side > 0, offsets, np.int64)[tile_ids]],
    )
    for part in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(row_indices[part], counts[part]), concat_ranges(
            tile_ends[part] - counts[part], counts[part]
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Vectorized union-find: attach larger roots to smaller ones and compress paths until each pair shares a root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
