"""Versioned Parquet tables with atomic full and partition-level overwrites.

Overwriting a Parquet directory deletes it first, so a failed run would leave readers with no data. Instead, each write
goes to a new directory and is committed by a numbered manifest that maps each partition (``piece``) to its directory::

    <table>/data/<write id>/piece=Rwanda_2026-09/part-....parquet
    <table>/versions/00000002.json

This module never deletes data; ``unused_folders`` lists the directories a retention job can remove. Each table supports
only a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trowel.functions.expressions import is_in
from trowel.operators.reshape import derive
from trowel.session import resolve_job_dir
from trowel.sources.files import Folder

DEFAULT_PARTITION = "whole"


@dataclass(frozen=True)
class Version:
    """The manifest of a committed table version. Version 0 means the table has never been written."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(
        default_factory=dict
    )  # partition name -> directory relative to the table root
    built_at: dict[str, str] = field(
        default_factory=dict
    )  # partition name -> build timestamp
    progress: int = -1  # last input position applied by a streaming job
    notes: dict = field(
        default_factory=dict
    )  # job metadata, carried across versions until overwritten


class StoredTable:
    """A versioned Parquet table with a small number of named partitions, such as country-months, each of any size."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/versions")

    def version(self, number: int | None = None) -> Version:
        """Return version ``number``, or the latest version by default."""
        manifest_name = _manifest_name(number) if number else self._versions.last_name()
        return (
            Version(**json.loads(self._versions.read_text(manifest_name)))
            if manifest_name
            else Version()
        )

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read ``partitions`` (default: all) as of ``version`` (default: the latest)."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        folders = [
            folder
            for name, folder in version.folders.items()
            if partitions is None or name in partitions
        ]
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def write(
        self,
        df: DataFrame,
        *,
        piece: str = DEFAULT_PARTITION,
        partition_by: Sequence[str] = (),
        split_by: str | None = None,
        replacing: Collection[str] | None = None,
        carried: DataFrame | None = None,
        built_at: datetime | None = None,
        progress: int = -1,
        notes: dict | None = None,
    ) -> Version:
        """Write ``df`` as a single partition named ``piece``, or partitioned by the SQL expression ``split_by``.

        If ``replacing`` is given, only those partitions are overwritten, and any that receive no rows are dropped.
        Otherwise the whole table is overwritten. With ``split_by``, ``carried`` supplies additional rows that still
        have the partitioning they were read with, so they are written without a shuffle.
        """
        previous_version = self.version()
        folder = f"data/{uuid.uuid4().hex}"
        if split_by is None:
            df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
            new_folders = {piece: folder}
        else:
            new_folders = self._write_pieces(df, carried, split_by, folder, replacing)

        retained_partitions = (
            []
            if replacing is None
            else [name for name in previous_version.folders if name not in replacing]
        )
        timestamp = (built_at or datetime.now(timezone.utc)).isoformat()
        new_version = Version(
            number=previous_version.number + 1,
            schema=df.schema.jsonValue(),
            folders={
                name: previous_version.folders[name] for name in retained_partitions
            }
            | new_folders,
            built_at={
                name: previous_version.built_at[name] for name in retained_partitions
            }
            | dict.fromkeys(new_folders, timestamp),
            progress=progress,
            notes=previous_version.notes | (notes or {}),
        )
        self._versions.create_text(
            _manifest_name(new_version.number), json.dumps(asdict(new_version))
        )
        return new_version

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """List data directories referenced by older versions but by none of the latest ``versions_kept``.

        Uncommitted directories are excluded because a write may still be in progress.
        """

        def get_write_ids(version_numbers: range) -> set[str]:
            return {
                folder.split("/")[1]
                for number in version_numbers
                for folder in self.version(number).folders.values()
            }

        all_versions = range(1, self.version().number + 1)
        num_retained = max(versions_kept, 1)
        expired_ids = get_write_ids(all_versions[:-num_retained]) - get_write_ids(
            all_versions[-num_retained:]
        )
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in Folder(self.spark, data_dir).names()
            if name in expired_ids
        ]

    def _write_pieces(
        self,
        df: DataFrame,
        carried: DataFrame | None,
        split_by: str,
        folder: str,
        partitions: Collection[str] | None,
    ) -> dict[str, str]:
        def assign_and_filter_partitions(input_df: DataFrame) -> DataFrame:
            input_df = derive(input_df, piece=split_by)
            return (
                input_df
                if partitions is None
                else input_df.filter(is_in("piece", partitions))
            )

        output_df = repartition_for_write(assign_and_filter_partitions(df), "piece")
        output_path = f"{self.path}/{folder}"
        if carried is not None:
            output_df = output_df.unionByName(assign_and_filter_partitions(carried))
        output_df.write.partitionBy("piece").parquet(output_path)
        return {
            unquote(name.removeprefix("piece=")): f"{folder}/{name}"
            for name in Folder(self.spark, output_path).names()
        }


def _manifest_name(number: int) -> str:
    return f"{number:08d}.json"


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so that small partitions get one file each and large ones are split across tasks."""
    return df.hint("rebalance", column)


def country_month_partition(date_column: str) -> str:
    """Build a SQL expression for a row's country-month partition name, such as ``Rwanda_2026-09``."""
    return f"concat(country, '_', date_format({date_column}, 'yyyy-MM'))"


def list_partition_names(df: DataFrame, piece: str) -> list[str]:
    """Return the distinct values of the partition expression ``piece``. Country-months are few enough to collect."""
    return [name for (name,) in df.selectExpr(piece).distinct().collect()]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def materialize(df: DataFrame, name: str, store_dir: str | None) -> DataFrame:
    """Overwrite the stored table ``name`` with ``df`` and return the committed data.

    A view of the same name in the current database is repointed after each commit, so every session reads the latest
    complete version. If the write fails, the view still points to the previous version.
    """
    spark = df.sparkSession
    table = StoredTable(spark, resolve_job_dir(spark, store_dir, name))
    version = table.write(df)
    data_path = (
        Folder(spark, f"{table.path}/{version.folders[DEFAULT_PARTITION]}")
        .qualified()
        .replace("`", "``")
    )
    view_name = f"`{spark.catalog.currentDatabase()}`.`{name}`"
    view_definition = f"VIEW {view_name} AS SELECT * FROM parquet.`{data_path}`"
    try:
        spark.sql(f"CREATE {view_definition}")
    except AnalysisException as error:
        if error.getCondition() not in (
            "TABLE_OR_VIEW_ALREADY_EXISTS",
            "VIEW_ALREADY_EXISTS",
        ):
            raise
        # ALTER VIEW is atomic, whereas replacing the view would briefly drop it.
        spark.sql(f"ALTER {view_definition}")
    return table.read(version=version)
