"""Group near-duplicate documents by SimHash fingerprint, pruning candidate pairs with a pivot distance table.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
Hamming distance. Pairs whose bound exceeds the threshold are pruned, and the remaining candidates are verified.

Pivots prune pairs but provide no partition key for co-locating candidates. For that, the 64 bits are split into
blocks: fingerprints within distance d differ in at most d blocks, so they share a bucket for some block combination.
Neither step introduces false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from trowel.llm.arrays import mix64
from trowel.llm.buckets import (
    CHUNK_ROWS,
    PairFilter,
    linked,
    assign_tiles,
    propagate_component_min,
)
from trowel.llm.characters import utf8_texts
from trowel.llm.cluster import Columns, document_key, skew_join, per_text, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
NUM_PIVOTS = 32

_COLLISIONS_PER_BUCKET = 32
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_BYTE_OFFSETS = np.arange(8) * 256


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pivots: int = NUM_PIVOTS,
    key_blocks: int | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept`` for each row of ``docs``.

    Documents match when their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint zero and are matched as usual.
    Null ids sort last, so ``component_id`` is null only when all ids in a group are null. ``kept`` flags each group's
    first document and its duplicate rows. Other columns are ignored, and empty input produces empty output.

    Each bucket key uses ``key_blocks`` of the ``max_distance + key_blocks`` blocks. Higher values give smaller buckets
    and more hash tables without changing the result: 2 gives 15 tables with 21-bit keys, and 3 gives 35 with 27-bit
    keys. The default scales with the corpus, using just enough blocks to keep random bucket collisions low.
    """
    return _group_near_duplicates(
        docs, shingle_words, max_distance, pivots, key_blocks, chunk_rows
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "first.document.doc_id AS component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pivots: int = NUM_PIVOTS,
    key_blocks: int | None = None,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``simhash_groups`` group, preserving all columns."""
    canonical = _group_near_duplicates(
        docs, shingle_words, max_distance, pivots, key_blocks, CHUNK_ROWS
    ).filter("kept")
    rows = docs.select(struct("*").alias("row")).withColumn(
        "document", document_key("row")
    )
    return (
        rows.dropDuplicates(["document"])
        .join(canonical.select("document").distinct(), "document")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes, duplicates included.

    Lowercasing and whitespace splitting are ASCII-only. A text with too few words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    # Building a histogram for each of the eight bytes takes an eighth of the work of counting individual bits.
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(), "little"
    )


def compute_pivot_distances(fingerprints: np.ndarray, pivots: int) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each of ``pivots`` fixed, pseudo-random fingerprints."""
    pivot_fingerprints = mix64(np.arange(1, pivots + 1, dtype=np.uint64))
    return np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivot_fingerprints]
    ).view(np.int8)


def _make_distance_filter(
    rows: pa.RecordBatch, max_distance: int, pivots: int
) -> PairFilter:
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    distances = compute_pivot_distances(fingerprints, pivots)

    def filter_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = (
            np.abs(distances.take(left, axis=0) - distances.take(right, axis=0)).max(
                axis=1
            )
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        return left[is_match], right[is_match]

    return filter_pairs


def _choose_key_blocks(n_fingerprints: int, max_distance: int) -> int:
    key_blocks = 2
    while n_fingerprints > _COLLISIONS_PER_BUCKET * 2 ** (
        64 * key_blocks / (max_distance + key_blocks)
    ):
        key_blocks += 1
    return key_blocks


def _key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return the bucket key bitmask for each hash table, as a signed 64-bit integer."""
    n_blocks = max_distance + key_blocks
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _group_near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    pivots: int,
    key_blocks: int | None,
    chunk_rows: int,
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> Columns:
        unsigned = np.array(
            [fingerprint(text, shingle_words) for text in utf8_texts(texts)], np.uint64
        )
        return {"node": unsigned.view(np.int64)}

    fingerprint_col = per_text(docs.sparkSession, compute_fingerprints, "node long")[
        "node"
    ]
    fingerprints = stored(
        docs.select(document_key().alias("document"), fingerprint_col.alias("node"))
    )
    sort_key = expr("struct(document.doc_id IS NULL AS is_unnamed, document)")
    nodes = stored(
        fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )

    masks = _key_masks(
        max_distance, key_blocks or _choose_key_blocks(nodes.count(), max_distance)
    )
    bucket_keys = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    tiles = assign_tiles(
        nodes.select("node", explode(array(*bucket_keys)).alias("bucket")), chunk_rows
    )
    edges = linked(
        tiles, partial(_make_distance_filter, max_distance=max_distance, pivots=pivots)
    )

    grouped = skew_join(
        fingerprints,
        stored(propagate_component_min(nodes, edges)),
        "node",
        "copies",
        spread="document",
    )
    return grouped.withColumn("kept", expr("document = first.document"))
