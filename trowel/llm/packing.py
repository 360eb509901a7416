"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

Pieces are processed longest first, and each is assigned to the open sequence with the smallest remaining capacity
that fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024).

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The packing is therefore
planned from the length histogram, one range of sequences at a time, and each piece looks up its placement by its row
number within its length. The result equals a single best-fit pass, without loading the whole corpus into one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from trowel.llm.arrays import as_binary_array, concat_ranges
from trowel.llm.cluster import Columns, map_batches, stored
from trowel.llm.tokens import END_ID, Encoder

CAPACITY = 4096

# Number of salt buckets for numbering pieces of the same length, since lengths can be heavily skewed.
_NUMBERING_BUCKETS = 4096


class Placement(NamedTuple):
    """An assignment of pieces of ``length``, starting at index ``first_piece``, to consecutive sequences starting at
    ``first_sequence``. Every sequence receives up to ``each`` pieces, beginning at ``offset``.
    """

    length: int
    first_piece: int
    first_sequence: int
    each: int
    offset: int


class OpenSequences:
    """Ranges of consecutive sequence ids, keyed by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs.setdefault(free_space, []).append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequence_ids)``, or return None if nothing fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan a best-fit decreasing packing of ``counts[length]`` pieces for each length from 1 to ``capacity``.

    Pieces are numbered longest first. A sequence remains the best fit after receiving a piece, so it takes as many as
    fit before the next is used. Each length splits at most one range of sequences, into at most three, so the plan
    size depends on ``capacity`` rather than on the counts.
    """
    open_sequences = OpenSequences(capacity)
    plan = []
    n_opened = 0
    n_placed = 0
    for length in sorted(counts, reverse=True):
        n_remaining = counts[length]
        while n_remaining:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequence_ids = best_fit
            else:
                free_space = capacity
                sequence_ids = range(
                    n_opened, n_opened + -(-n_remaining // (capacity // length))
                )
                n_opened = sequence_ids.stop
            pieces_per_sequence = free_space // length
            n_assigned = min(n_remaining, pieces_per_sequence * len(sequence_ids))
            plan.append(
                Placement(
                    length,
                    n_placed,
                    sequence_ids.start,
                    pieces_per_sequence,
                    capacity - free_space,
                )
            )
            n_filled, remainder = divmod(n_assigned, pieces_per_sequence)
            n_used = n_filled + (remainder > 0)
            open_sequences.add(
                free_space - pieces_per_sequence * length, sequence_ids[:n_filled]
            )
            open_sequences.add(
                free_space - remainder * length, sequence_ids[n_filled:n_used]
            )
            open_sequences.add(free_space, sequence_ids[n_used:])
            n_remaining = n_remaining - n_assigned
            n_placed = n_placed + n_assigned
    return plan


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian uint32. Null or empty text yields one piece containing only the end id. Duplicate rows
    and null ids are preserved, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, token_ids, offsets in encoder.encode(batches):
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids": as_binary_array(token_ids, piece_offsets),
            }

    inputs = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(
        inputs,
        split_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, overwriting those columns if present.

    Sequences are numbered from 0 and filled without gaps. Each row is a separate piece, and its other columns are
    preserved. Ties in length are broken by a row hash, so the result does not depend on partitioning. Rows whose
    ``length`` is null or outside 1 to ``capacity`` get nulls in both columns. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashable_cols = [
        pieces[f"`{name}`"] for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    length_col = expr(
        f"IF(length BETWEEN 1 AND {capacity}, BIGINT(length), 0) AS length"
    )
    hashed = stored(
        pieces.select(
            struct("*").alias("row"), length_col, xxhash64(*hashable_cols).alias("draw")
        )
    )
    valid_pieces = hashed.filter("length > 0")
    plan = plan_best_fit(
        dict(valid_pieces.groupBy("length").count().collect()), capacity
    )
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        placements = Placement(*broadcast_plan.value)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            piece_idx = (
                placements.first_piece[np.searchsorted(-placements.length, -lengths)]
                + batch["number"].to_numpy()
            )
            plan_idx = (
                np.searchsorted(placements.first_piece, piece_idx, side="right") - 1
            )
            sequence_idx, slot = np.divmod(
                piece_idx - placements.first_piece[plan_idx], placements.each[plan_idx]
            )
            yield {
                "row": batch["row"],
                "sequence_id": placements.first_sequence[plan_idx] + sequence_idx,
                "offset": placements.offset[plan_idx] + slot * lengths,
            }

    schema = f"row struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    assigned = map_batches(
        _number_rows_by_length(valid_pieces), assign_sequences, schema
    )
    unassigned = hashed.filter("length = 0").select("row")
    return assigned.unionByName(unassigned, allowMissingColumns=True).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of each ``sequence_id``, listing its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _number_rows_by_length(df: DataFrame) -> DataFrame:
    """Assign each ``row`` a zero-based ``number`` within its ``length``, salting and ordering by the ``draw`` hash."""
    df = df.withColumn("part", pmod("draw", lit(_NUMBERING_BUCKETS)))
    bucket_offsets = (
        df.groupBy("length", "part")
        .count()
        .selectExpr(
            "length",
            "part",
            "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS before",
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("draw")
    )
    return df.join(bucket_offsets, ["length", "part"]).select(
        "row", "length", (col("before") + row_number - 1).alias("number")
    )
