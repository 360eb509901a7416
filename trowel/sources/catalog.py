"""Register source tables and views so that every session in an application can query them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trowel.functions.calendar import month_of
from trowel.operators.reshape import derive
from trowel.sources.editions import VersionedOutput
from trowel.sources.files import Folder
from trowel.sources.schemas import MONTH_PARTITION_COLUMNS, enforce_schema
from trowel.sources.snapshot import CATALOG_PREFIX
from trowel.sources.store import publish_view

# Spark resolves a partitioned table's files from the catalog on every read, but an unpartitioned table's only when the
# plan is defined. Tables without month partitions get a dummy partition so that existing views see their updates.
_SINGLE_PARTITION = {"part": "0"}


def register_temp_views(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and the global temp view ``global_temp.<name>``, and return it."""
    df.createOrReplaceGlobalTempView(name)
    return publish_view(df, name)


class SourceCatalog:
    """Manages the source tables as external tables in ``database``, stored under ``path``."""

    def __init__(self, spark: SparkSession, database: str, path: str):
        self._spark = spark
        self._database = database
        self._path = Folder(spark, path).qualified()
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

    @property
    def data_dir(self) -> str:
        """The value to pass as a job's ``data_dir`` to read from this catalog."""
        return f"{CATALOG_PREFIX}{self._database}"

    def can_be_followed(self, name: str) -> bool:
        """Return whether the table is partitioned, so existing views see its updates. True for tables from ``load``."""
        return any(
            column.isPartition
            for column in self._spark.catalog.listColumns(f"{self._database}.{name}")
        )

    def load(self, name: str, df: DataFrame) -> None:
        """Replace table ``name`` with ``df``, which must match its schema. Dated tables are partitioned by month.

        Data is written to a staging table in a new directory, then the table is renamed. The previous files are
        retained, and ``VersionedOutput.unused_folders`` lists them for cleanup.
        """
        spark = self._spark
        table = f"{self._database}.{name}"
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is a view or a managed table, which replacing it would destroy"
            )
        partition_exprs = {
            month_column: month_of(date_column)
            for month_column, date_column in MONTH_PARTITION_COLUMNS.get(
                name, {}
            ).items()
        }
        output_df = derive(
            enforce_schema(df, name), **(partition_exprs or _SINGLE_PARTITION)
        )
        if partition_exprs:
            output_df = output_df.hint("rebalance", *partition_exprs)
        staging_table = f"{table}_{uuid.uuid4().hex}"
        with VersionedOutput(
            spark, f"{self._path}/{name}"
        ).replacement() as version_dir:
            output_df.write.partitionBy(
                *(partition_exprs or _SINGLE_PARTITION)
            ).saveAsTable(staging_table, "parquet", path=version_dir)
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
