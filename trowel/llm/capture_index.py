"""A two-level index of sorted text lines, for finding captures by URL without scanning the archives.

Lines are globally sorted and written as gzip blocks, to one ``.cdx.gz`` shard per partition. Each shard has a sparse
block directory in a sidecar ``.idx`` file, with the offset, length and first line of every block. The Parquet table
``shards``, written last, records each shard's first line. A lookup takes a binary search of the directory, one range
read, and a binary search of the block.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trowel.llm.cluster import Columns, map_batches
from trowel.llm.shared_files import create_file, open_file, read_range

BLOCK_LINES = 1000

_SHARDS_SCHEMA = "first_line string, shard int"


def write_index(lines: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> None:
    """Index the ``line`` column of a materialized table. Lines must be printable ASCII. Duplicates are preserved."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = batched(
            chain.from_iterable(batch["line"].to_pylist() for batch in batches),
            block_lines,
        )
        if (first_block := next(blocks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        with create_file(_path(folder, shard, "cdx.gz")) as data_file, create_file(
            _path(folder, shard, "idx")
        ) as index_file:
            for block in chain([first_block], blocks):
                offset = data_file.tell()
                length = data_file.write(
                    gzip.compress(
                        "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                    )
                )
                index_file.write(f"{offset} {length} {block[0]}\n".encode())
        yield {"first_line": [first_block[0]], "shard": [shard]}

    sorted_lines = (
        lines.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    map_batches(sorted_lines, write_shard, _SHARDS_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def list_index_shards(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Return sorted ``(first_line, shard)`` pairs, one for each task that wrote part of the index."""
    return sorted(
        map(
            tuple,
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards").collect(),
        )
    )


class IndexReader:
    """Looks up lines by prefix within a task. Lookups in sorted order read each directory and block only once."""

    def __init__(self, folder: str, shards: Sequence[tuple[str, int]]):
        self._folder = folder
        self._first_lines = [line for line, _ in shards]
        self._shards = [shard for _, shard in shards]
        self._directory = lru_cache(maxsize=16)(self._read_directory)
        self._block = lru_cache(maxsize=16)(self._read_block)

    def blocks(self, prefix: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(shard, offset, length)`` for each block that may contain a line starting with ``prefix``."""
        for shard in self._shards[_slice_for_prefix(self._first_lines, prefix)]:
            first_lines, block_locations = self._directory(shard)
            yield from block_locations[_slice_for_prefix(first_lines, prefix)]

    def lines_in(self, block: tuple[int, int, int], prefix: str) -> list[str]:
        """Return the lines in ``block`` that start with ``prefix``."""
        lines = self._block(*block)
        return lines[
            bisect_left(lines, prefix) : bisect_left(lines, _prefix_upper_bound(prefix))
        ]

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield all lines that start with ``prefix``."""
        for block in self.blocks(prefix):
            yield from self.lines_in(block, prefix)

    def _read_directory(
        self, shard: int
    ) -> tuple[list[str], list[tuple[int, int, int]]]:
        with open_file(_path(self._folder, shard, "idx")) as stream:
            entries = [
                entry.split(" ", 2) for entry in stream.read().decode().splitlines()
            ]
        return [line for _, _, line in entries], [
            (shard, int(offset), int(length)) for offset, length, _ in entries
        ]

    def _read_block(self, shard: int, offset: int, length: int) -> list[str]:
        return (
            gzip.decompress(
                read_range(_path(self._folder, shard, "cdx.gz"), offset, length)
            )
            .decode()
            .splitlines()
        )


def _path(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:06d}.{extension}"


def _prefix_upper_bound(prefix: str) -> str:
    return prefix + "\x7f"


def _slice_for_prefix(first_lines: Sequence[str], prefix: str) -> slice:
    """Return a slice covering the last shard or block that starts before ``prefix`` and all that start with it."""
    return slice(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_right(first_lines, _prefix_upper_bound(prefix)),
    )
