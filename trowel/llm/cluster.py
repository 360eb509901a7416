"""Spark helpers for the corpus operators: materialization, skew joins, and Python UDFs over bounded Arrow batches."""

from __future__ import annotations

import ctypes
import io
import json
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trowel
from trowel.llm.arrays import SLICE_BYTES, slice_by_bytes, buffer_batches
from trowel.session import get_shared_dir

Columns = dict[str, Any]

# Maximum number of keys that ``skew_join`` broadcasts, and the row count up to which a key is not worth broadcasting.
MAX_HOT_KEYS = 20_000
COLD_KEY_ROWS = 500

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_VALUES = 1 << 13
_TASKS_PER_PARTIAL_SUM = 1024
_contexts_with_library: WeakSet[SparkContext] = WeakSet()
# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared directory and read it back.

    The table survives executor loss and is deleted when the application exits. Unlike a checkpoint, it is compact,
    has a known size, and supports column pruning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "step")
    df.write.parquet(folder)
    fs, path = _get_hadoop_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def literal_table(
    spark: SparkSession, rows: Sequence[Columns], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so reading it does not start a Python worker."""
    rows_literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def document_key(row: str | None = None) -> Column:
    """Build a document key that tolerates null or duplicate ``doc_id``. ``row`` names the enclosing struct, if any."""
    prefix = f"{row}." if row else ""
    # Match the type read back from Parquet, so joining to a materialized table needs no cast or extra shuffle.
    return struct(f"{prefix}doc_id", xxhash64(f"{prefix}text")).cast(
        "struct<doc_id: long, digest: long>"
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, weight: str, spread: str
) -> DataFrame:
    """Left-join ``rows``, which may be heavily skewed on ``key``, to a materialized ``lookup_df`` with one row per key.

    The ``weight`` column of ``lookup_df`` holds each key's row count. Keys with more than ``1 / MAX_HOT_KEYS`` of the
    total weight are broadcast, which limits the broadcast to ``MAX_HOT_KEYS`` keys. Rows with a hot or null key are
    then salted with the ``spread`` column for the shuffle join.
    """
    values = struct(*(column for column in lookup_df.columns if column != key))
    total_weight = lookup_df.agg(F.sum(weight)).first()[0] or 0
    broadcast_df = lookup_df.where(
        col(weight) > max(total_weight / MAX_HOT_KEYS, COLD_KEY_ROWS)
    ).select(key, values.alias("_hot"))
    # One bit of the key's hash adds almost no shuffle cost, whereas a constant would be optimized out of the join keys.
    default_salt = xxhash64(key).bitwiseAND(1)
    shuffle_df = lookup_df.select(
        key, default_salt.alias("_route"), values.alias("_cold")
    )
    is_hot_or_null = col("_hot").isNotNull() | col(key).isNull()
    return (
        rows.join(broadcast(broadcast_df), key, "left")
        .withColumn(
            "_route",
            when(is_hot_or_null, xxhash64(key, spread)).otherwise(default_salt),
        )
        .join(shuffle_df, [key, "_route"], "left")
        .withColumn("_found", coalesce("_hot", "_cold"))
        .select(*rows.columns, "_found.*")
    )


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It must yield dicts of columns matching ``schema``."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _releasing_memory():
            for columns in function(batches):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[tuple, pa.Table], list[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function(key, rows)`` to each group to produce rows matching ``schema``. Groups must fit in memory."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        with _releasing_memory():
            return pa.Table.from_pylist(
                function(tuple(part.as_py() for part in key), rows), arrow_schema
            )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def per_text(
    spark: SparkSession,
    function: Callable[[pa.Array], Columns],
    schema: str,
    text: str = "text",
    at_once: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to text batches of about ``at_once`` bytes, returning a struct column matching ``schema``."""
    _prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _releasing_memory():
            for texts in map(pa.concat_arrays, buffer_batches(batches, at_once)):
                for part in slice_by_bytes(texts, at_once):
                    yield pa.RecordBatch.from_pydict(
                        function(texts[part]), arrow_schema
                    ).to_struct_array()

    return arrow_udf(process_texts, return_type)(text)


def sum_over_texts(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum an array over all texts. ``accumulate(total, texts)`` adds one batch's contribution in place.

    Uses tree aggregation: each task's array is split into chunks, which are summed within groups of tasks and then
    across groups. This limits the fan-in of each task, and only one array is collected to the driver.
    """
    schema = "start long, task long, slab binary"

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            for part in slice_by_bytes(batch["text"]):
                accumulate(total, batch["text"][part])
        for start in range(0, total.size, _CHUNK_VALUES):
            chunk = total.ravel()[start : start + _CHUNK_VALUES]
            if chunk.any():
                yield {
                    "start": [start],
                    "task": [TaskContext.get().partitionId()],
                    "slab": [chunk.tobytes()],
                }

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = {}
        for batch in batches:
            for start, chunk in zip(
                batch["start"].to_pylist(), batch["slab"].to_pylist()
            ):
                chunks[start] = chunks.get(start, 0) + np.frombuffer(chunk)
        yield {
            "start": list(chunks),
            "task": [0] * len(chunks),
            "slab": [chunk.tobytes() for chunk in chunks.values()],
        }

    partials = map_batches(docs.select("text"), compute_partial_sums, schema)
    subtotals = map_batches(
        partials.repartition("start", expr(f"task DIV {_TASKS_PER_PARTIAL_SUM}")),
        merge_sums,
        schema,
    )
    total = np.zeros(shape)
    for start, _, chunk in map_batches(
        subtotals.repartition("start"), merge_sums, schema
    ).collect():
        total.ravel()[start : start + _CHUNK_VALUES] = np.frombuffer(chunk)
    return total


@contextmanager
def _releasing_memory() -> Iterator[None]:
    """Return a worker's freed memory to the OS on entry (from the previous job) and on exit (from this one).

    Spark reuses Python workers, and the Arrow and libc allocators each retain freed memory. Without trimming, a
    worker's footprint would stay at the combined peak usage of all its jobs.
    """
    _trim_heap()
    try:
        yield
    finally:
        _trim_heap()


def _trim_heap() -> None:
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def _get_hadoop_fs_and_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for long texts, and ship this library to executors that may not have it installed."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    if spark.sparkContext not in _contexts_with_library:
        package_dir = Path(trowel.__file__).parent
        archive_uri = new_scratch_path(spark, "trowel") + ".zip"
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.write(module, module.relative_to(package_dir.parent))
        fs, path = _get_hadoop_fs_and_path(spark, archive_uri)
        with closing(fs.create(path, False)) as stream:
            stream.write(buffer.getvalue())
        fs.deleteOnExit(path)
        spark.sparkContext.addPyFile(archive_uri)
        _contexts_with_library.add(spark.sparkContext)
