"""Access to the source tables as of a given date."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from datetime import date
from functools import wraps

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from trowel.config import SNAPSHOT_DAY
from trowel.functions.expressions import literal
from trowel.session import apply_scale_settings
from trowel.sources.schemas import SCHEMAS, enforce_schema, date_range_predicate

# A data_dir with this prefix refers to a catalog database instead of a directory.
CATALOG_PREFIX = "catalog:"


class Snapshot:
    """The source tables under ``data_dir``, loaded lazily and validated against their schemas on first access.

    Pass ``catalog:<database>`` as ``data_dir`` to read that database's tables or views. Use ``tables`` to override
    some or all of the sources with DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        today: date = SNAPSHOT_DAY,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = apply_scale_settings(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.database = (
            self.data_dir.removeprefix(CATALOG_PREFIX)
            if self.data_dir.startswith(CATALOG_PREFIX)
            else None
        )
        self.today = today
        self._sources = dict(tables or {})
        self._tables = {
            name: enforce_schema(df, name) for name, df in self._sources.items()
        }
        self._plans: dict[Relation, DataFrame] = {}

    def path(self, name: str) -> str:
        if self.database:
            raise ValueError(
                f"This job follows the files of {name}, and needs a data folder instead of a database"
            )
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._sources[name] = (
                self.spark.table(f"{self.database}.{name}")
                if self.database
                else self._files(name)
            )
            self._tables[name] = enforce_schema(self._sources[name], name)
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists. A schema mismatch still raises."""
        try:
            self.table(name)
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return False
        return True

    def partitioned(self, name: str) -> DataFrame:
        """Return the validated table with all source columns, including partition columns."""
        self.table(name)
        return self._sources[name]

    def dated(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Return rows dated from ``start_date`` to ``end_date`` inclusive, pruning partitions for other months."""
        df = self.partitioned(name)
        return enforce_schema(
            df.where(
                date_range_predicate(
                    name, df.columns, literal(start_date), literal(end_date)
                )
            ),
            name,
        )

    def plan(self, relation: Relation, build: Relation) -> DataFrame:
        """Return the memoized query plan for ``relation``, calling ``build`` on first use. No data is cached."""
        if relation not in self._plans:
            self._plans[relation] = build(self)
        return self._plans[relation]

    def replacing(
        self,
        plan_overrides: Mapping[Relation, DataFrame] | None = None,
        **tables: DataFrame,
    ) -> Snapshot:
        """Return a copy of this snapshot with ``tables`` replaced and shared plans seeded from ``plan_overrides``."""
        snapshot = Snapshot(self.spark, self.data_dir, self.today, tables)
        snapshot._sources, snapshot._tables = (
            self._sources | snapshot._sources,
            self._tables | snapshot._tables,
        )
        snapshot._plans |= plan_overrides or {}
        return snapshot

    def _files(self, name: str) -> DataFrame:
        reader = self.spark.read
        footer = _read_local_parquet_footer(self.path(name))
        if footer:
            arrow_schema = pa.schema(
                field
                for field in footer.schema.to_arrow_schema()
                if field.name in SCHEMAS[name]
            )
            reader = reader.schema(
                from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
            )
        return reader.parquet(self.path(name))


Relation = Callable[[Snapshot], DataFrame]


def _read_local_parquet_footer(path: str) -> pq.FileMetaData | None:
    """Read the Parquet footer if ``path`` is a single local file. This avoids a Spark schema inference job."""
    return pq.read_metadata(path) if os.path.isfile(path) else None


def shared_plan(build: Relation) -> Relation:
    """Memoize a relation per snapshot so that multiple steps of a job share one query plan."""

    @wraps(build)
    def wrapper(snapshot: Snapshot) -> DataFrame:
        return snapshot.plan(wrapper, build)

    return wrapper
