"""Read source tables as streams and process them in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from trowel.sources.editions import VersionedOutput
from trowel.sources.files import Folder
from trowel.sources.schemas import get_schema_ddl
from trowel.sources.snapshot import Snapshot

DEFAULT_NUM_BATCHES = 3
MAX_BATCH_BYTES = 16 * 1024**3
_FEED_FILE_BYTES = 8 * 1024**2


def open_feed(
    snapshot: Snapshot, table: str, work_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream ``table`` with its declared schema, in ``batches`` or more micro-batches of up to ``MAX_BATCH_BYTES``.

    A directory is streamed in place, and files added later are picked up by the next run. Spark's file source cannot
    split one file across micro-batches, so a single-file table is first range-partitioned into files by arrival time.
    """
    spark, path = snapshot.spark, snapshot.path(table)
    source_df = snapshot.table(table)
    source_folder = Folder(spark, path)
    if not source_folder.exists():
        staging_output = VersionedOutput(spark, f"{work_dir}/deliveries")
        if not staging_output.exists():
            num_files = batches * math.ceil(
                source_folder.size() / (batches * _FEED_FILE_BYTES)
            )
            with staging_output.replacement() as folder:
                source_df.repartitionByRange(
                    num_files, "synced_at", "id"
                ).write.parquet(folder)
        path = staging_output.current()
    batch_bytes = min(Folder(spark, path).size() // batches + 1, MAX_BATCH_BYTES)
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def process_available_batches(
    stream_df: DataFrame, apply_batch: Callable[[DataFrame, int], None], work_dir: str
) -> None:
    """Process all available data with ``apply_batch``, then stop.

    A failed batch is replayed with the same batch ID, so ``apply_batch`` must be idempotent.
    """
    (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{work_dir}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
