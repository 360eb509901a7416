"""Write a corpus as Simple-8b encoded token files sorted by ``doc_id``, and read them back.

A token directory contains ``shard-NNNNNN.s8b`` files, ordered by shard number, and a Parquet index ``segments`` that
is written last and lists their contents. A shard is a sequence of self-contained *segments* of whole documents.
Each segment has this little-endian layout:

    header          magic "S8B1", then as uint32: CRC-32 of the body and the counts of documents, null doc ids, blocks,
                    words and escapes, followed by four padding bytes
    doc_ids         int64 per document; null ids come first and are stored as 0
    words           uint64 per Simple-8b word
    lengths         uint32 per document: its token count, including the end token
    escapes         uint32 per escaped id
    word_offsets    uint32 per block, plus an end offset
    escape_offsets  uint32 per block, plus an end offset
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from trowel.llm import simple8b
from trowel.llm.arrays import as_binary_array, lengths_to_offsets
from trowel.llm.cluster import Columns, map_batches
from trowel.llm.shared_files import (
    create_file,
    read_range,
    require_empty_folder,
    resolve_path,
)
from trowel.llm.tokens import END_ID, Encoder

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4s6I4x")
_SECTION_TYPES = ("<i8", "<u8", "<u4", "<u4", "<u4", "<u4")
_SEGMENT_SCHEMA = "shard int, offset long, bytes long, start_in_shard long, n_tokens long, n_documents long"


class Segment(NamedTuple):
    """A batch of consecutive documents with their encoded token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    coded: simple8b.EncodedBlocks

    def to_bytes(self) -> bytes:
        words, escapes, word_offsets, escape_offsets = self.coded
        sections = (
            self.doc_ids.fill_null(0).to_numpy(),
            words,
            self.lengths,
            escapes,
            word_offsets,
            escape_offsets,
        )
        body = b"".join(
            section.astype(dtype).tobytes()
            for section, dtype in zip(sections, _SECTION_TYPES)
        )
        counts = (
            len(self.doc_ids),
            self.doc_ids.null_count,
            len(word_offsets) - 1,
            len(words),
            len(escapes),
        )
        return _HEADER.pack(_MAGIC, zlib.crc32(body), *counts) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> Segment:
        magic, checksum, n_docs, n_null_ids, n_blocks, n_words, n_escapes = (
            _HEADER.unpack_from(data)
        )
        if magic != _MAGIC or checksum != zlib.crc32(memoryview(data)[_HEADER.size :]):
            raise ValueError("The token segment is damaged.")
        sections, offset = [], _HEADER.size
        for dtype, count in zip(
            _SECTION_TYPES,
            (n_docs, n_words, n_docs, n_escapes, n_blocks + 1, n_blocks + 1),
        ):
            sections.append(np.frombuffer(data, dtype, count, offset))
            offset += sections[-1].nbytes
        doc_ids, words, lengths, *rest = sections
        return cls(
            pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
            lengths,
            simple8b.EncodedBlocks(words, *rest),
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at segment positions ``[start, end)``, decoding only the blocks that contain them."""
        words, escapes, word_offsets, escape_offsets = self.coded
        first = start // simple8b.IDS_PER_BLOCK
        last = -(-end // simple8b.IDS_PER_BLOCK)
        ids = simple8b.decode(
            words[word_offsets[first] : word_offsets[last]],
            escapes[escape_offsets[first] : escape_offsets[last]],
        )
        return ids[start - first * simple8b.IDS_PER_BLOCK :][: end - start]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID
) -> None:
    """Tokenize each document's full ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``folder`` must be new or empty and shared by the executors; each shuffle partition becomes a shard. A null or empty
    text produces only the end token. Every row is written, including duplicates: null ids sort first, and ties are
    broken by text hash. Other columns are ignored, and empty input produces a directory that reads back as empty.
    """
    require_empty_folder(folder := resolve_path(docs.sparkSession, folder))
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        start = 0
        with create_file(_shard_path(folder, shard_id)) as stream:
            for rows, ids, offsets in encoder.encode(chain([first_batch], batches)):
                byte_offset = stream.tell()
                n_bytes = stream.write(
                    Segment(
                        rows["doc_id"], np.diff(offsets), simple8b.encode(ids)
                    ).to_bytes()
                )
                yield {
                    "shard": [shard_id],
                    "offset": [byte_offset],
                    "bytes": [n_bytes],
                    "start_in_shard": [start],
                    "n_tokens": [len(ids)],
                    "n_documents": [len(rows)],
                }
                start += len(ids)

    rows = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("digest"), "text"
    )
    sorted_rows = rows.repartitionByRange("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest"
    )
    map_batches(sorted_rows, write_shard, _SEGMENT_SCHEMA).write.parquet(
        f"{folder}/segments"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    folder = resolve_path(spark, folder)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry, segment in _read_segments(folder, batches):
            offsets = lengths_to_offsets(segment.lengths)
            yield {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": as_binary_array(segment.ids(0, entry["n_tokens"]), offsets),
            }

    return map_batches(
        _read_segment_index(spark, folder),
        decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the token ids at corpus positions ``[start, end)``, as one row of ``start`` and ``ids`` per segment."""
    folder = resolve_path(spark, folder)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry, segment in _read_segments(folder, batches):
            local_start = max(start - entry["start"], 0)
            local_end = min(end - entry["start"], entry["n_tokens"])
            yield {
                "start": [entry["start"] + local_start],
                "ids": [segment.ids(local_start, local_end).tobytes()],
            }

    overlapping = _read_segment_index(spark, folder).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )
    return map_batches(overlapping, decode_range, "start long, ids binary")


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.s8b"


def _read_segment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segment index, add each segment's corpus offset as ``start``, and repartition evenly across tasks."""
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    # This unpartitioned window stays small: it has one row per shard, so at most one per write task.
    shard_offsets = (
        segments.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .selectExpr("shard", "sum(total) OVER (ORDER BY shard) - total AS shard_start")
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        segments.join(shard_offsets, "shard")
        .withColumn("start", expr("shard_start + start_in_shard"))
        .repartition(n_partitions, "shard", "offset")
    )


def _read_segments(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Columns, Segment]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        data = read_range(
            _shard_path(folder, entry["shard"]), entry["offset"], entry["bytes"]
        )
        yield entry, Segment.from_bytes(data)
