"""CSV and TSV exports that round-trip special characters, whitespace and nulls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trowel.sources.store import repartition_for_write

# Escape quotes by doubling them for spreadsheets, preserve outer whitespace, and quote empty strings but not nulls.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", split_by: str | None = None
) -> None:
    """Write ``df`` with headers to the new directory ``path``, optionally partitioned by ``split_by``."""
    writer = (
        repartition_for_write(df, split_by).write.partitionBy(split_by)
        if split_by
        else df.write
    )
    writer.csv(path, sep=separator, lineSep="\n", **_CSV_OPTIONS)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read files written by ``write_delimited``, failing on any malformed record."""
    # Unquoted empty fields are always null. A sentinel nullValue stops Spark from reading quoted ones as null too.
    reader = spark.read.schema(schema).options(
        nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, sep=separator, lineSep="\n", **_CSV_OPTIONS).select(
        *schema.names
    )
