"""Hash-bucketed tables whose I/O per batch is roughly proportional to the data the batch affects.

Rows are partitioned by a hash *bucket* of their key, so key lookups benefit from partition pruning. Changed keys are
spread across buckets, so rewriting those buckets would rewrite most of the table. Instead, each batch is appended as a
new *layer*, as in an LSM tree. To limit their number, layers are compacted once newer ones approach an older one in size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from trowel.operators.joins import FEW_KEYS, join_null_safe, prefilter_by_keys
from trowel.operators.ordering import latest_per_key
from trowel.operators.reshape import derive, union_by_name
from trowel.session import in_small_tasks
from trowel.sources.files import Folder
from trowel.sources.store import StoredTable, Version, repartition_for_write

BUCKET_BYTES = 64 << 20
MAX_BUCKETS = 1 << 14
# Up to this bucket count, each task writes a file to every bucket. Above it, those files would be too small.
DEFAULT_NUM_BUCKETS = 32
_MERGE_TASKS_PER_BUCKET = 4


class ClusteredTable:
    """An append-only table bucketed by ``keys`` that allows multiple rows per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.stored = StoredTable(spark, path)
        self.keys = list(keys)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it has no committed version."""
        if not self.stored.version().number:
            self.replace(rows)

    def replace(self, rows: DataFrame, progress: int = -1, **notes: object) -> None:
        """Overwrite the table with ``rows``, recording ``progress`` as the last applied batch ID."""
        self._tidy(self._write(rows, 1, progress=progress, notes=notes))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's ``rows`` in a single commit. Replaying a committed batch is a no-op."""
        if batch_id > self.stored.version().progress:
            self._tidy(self._write(rows, 1, replacing=[], progress=batch_id))

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.stored.version()
        return self._combined([self._layer(name, version) for name in version.folders])

    def matching(self, rows: DataFrame) -> DataFrame:
        """Look up stored rows by the keys in ``rows``, reading only their buckets. ``rows`` must be checkpointed."""
        version, keys_df = self.stored.version(), rows.select(*self.keys)
        counts_by_bucket = dict(
            keys_df.groupBy(expr(self._bucket(MAX_BUCKETS))).count().collect()
        )
        layers = [
            self._layer(name, version, counts_by_bucket) for name in version.folders
        ]
        if sum(counts_by_bucket.values()) <= FEW_KEYS:
            keys_df = broadcast(keys_df)
        else:
            layers = [prefilter_by_keys(layer, keys_df) for layer in layers]
        return self._combined(
            [join_null_safe(layer, keys_df, self.keys, "left_semi") for layer in layers]
        )

    def _combined(self, layers: list[DataFrame]) -> DataFrame:
        return union_by_name(*layers)

    def _bucket(self, buckets: int) -> str:
        """Build the bucket ID expression. Bucket counts are powers of two, so IDs map to any smaller count by modulo."""
        return f"INT(pmod(xxhash64({', '.join(self.keys)}), {buckets}))"

    def _layer(
        self, name: str, version: Version, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        df = self.stored.read([name], version)
        if bucket_ids is not None:
            df = df.filter(
                f"bucket IN ({', '.join({str(bucket_id % _parse_bucket_count(name)) for bucket_id in bucket_ids}) or 'NULL'})"
            )
        return df.drop("bucket")

    def _write(
        self, rows: DataFrame, buckets: int, **commit_options: object
    ) -> Version:
        rows = derive(rows, bucket=self._bucket(buckets))
        layer_name = f"{self.stored.version().number}/{buckets}"
        return self.stored.write(
            rows, piece=layer_name, partition_by=["bucket"], **commit_options
        )

    def _by_bucket(self, layers: list[DataFrame], buckets: int) -> DataFrame:
        """Merge ``layers`` with a single shuffle so that each task holds rows from only a few buckets."""
        return repartition_for_write(
            derive(union_by_name(*layers), bucket=self._bucket(buckets)), "bucket"
        )

    def _tidy(self, version: Version) -> None:
        """Run size-tiered compaction on the newest layers, and rebucket a layer that is too large for its bucket count."""
        layer_names, total_bytes = [], 0
        for name, folder in reversed(version.folders.items()):
            # A large layer is at least half full. Use that lower bound to avoid a slow file listing on every batch.
            if (
                layer_names
                and _parse_bucket_count(name) // 2 * BUCKET_BYTES > total_bytes
            ):
                break
            layer_bytes = Folder(
                self.stored.spark, f"{self.stored.path}/{folder}"
            ).size()
            if layer_names and layer_bytes > 2 * total_bytes:
                break
            layer_names, total_bytes = [name, *layer_names], total_bytes + layer_bytes
        buckets = min(1 << (total_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
        commit_options = {"replacing": layer_names, "progress": version.progress}
        if len(layer_names) > 1 or buckets > DEFAULT_NUM_BUCKETS:
            layers = [self._layer(name, version) for name in layer_names]
            self._write(
                (
                    self._by_bucket(layers, buckets)
                    if buckets > 1
                    else self._combined(layers)
                ),
                buckets,
                **commit_options,
            )
        elif buckets > 1:
            with in_small_tasks(self._layer(layer_names[0], version)) as df:
                self._write(df, buckets, **commit_options)


class KeyedTable(ClusteredTable):
    """A table with one row per key. Each batch is applied as an upsert and must have unique keys."""

    def _combined(self, layers: list[DataFrame]) -> DataFrame:
        """Merge layers by anti-joining on newer layers' keys, so unselected columns are neither read nor shuffled."""
        oldest_layer, *newer_layers = layers
        if not newer_layers:
            return oldest_layer
        newer_keys_df = union_by_name(
            *(layer.select(*self.keys) for layer in newer_layers)
        )
        return union_by_name(
            join_null_safe(oldest_layer, newer_keys_df, self.keys, "left_anti"),
            self._combined(newer_layers),
        )

    def _by_bucket(self, layers: list[DataFrame], buckets: int) -> DataFrame:
        sub_bucket_expr = self._bucket(buckets * _MERGE_TASKS_PER_BUCKET)
        combined_df = union_by_name(
            *(
                derive(layer, _share=sub_bucket_expr, _age=str(index))
                for index, layer in enumerate(layers)
            )
        )
        return latest_per_key(
            combined_df.repartition("_share"), ["_share", *self.keys], ["_age"]
        ).select(*layers[0].columns)


def _parse_bucket_count(layer: str) -> int:
    return int(layer.partition("/")[2])
