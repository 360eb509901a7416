"""Materialized reports, partitioned by country and month, that rebuild only missing or stale partitions."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from trowel.functions.expressions import typed_literal, map_lookup
from trowel.periods import month_start
from trowel.plans.scorecard.grid import Grid
from trowel.session import in_small_tasks
from trowel.sources.snapshot import Snapshot
from trowel.sources.store import StoredTable, Version, country_month_partition

log = logging.getLogger(__name__)

RECENT_MONTHS = 3
RECENT_MAX_AGE = timedelta(minutes=15)
OLDER_MAX_AGE = timedelta(days=1)


class Partition(NamedTuple):
    country: str
    month: date

    @property
    def name(self) -> str:
        return f"{self.country}_{self.month:%Y-%m}"


def read_partitions(
    table: StoredTable, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Read ``partitions`` (default: all) of a stored report, adding each partition's ``built_at`` timestamp."""
    version = table.version()
    df = table.read(
        None if partitions is None else [partition.name for partition in partitions],
        version,
    )
    return df.selectExpr(
        "*",
        f"TIMESTAMP({map_lookup(country_month_partition('month'), version.built_at)}) AS built_at",
    )


def build_refresh_report(
    spark: SparkSession, outcomes: dict[Partition, str]
) -> DataFrame:
    """Convert refresh outcomes to a DataFrame of ``country``, ``month`` and ``outcome``."""
    rows = [
        {**partition._asdict(), "outcome": outcome}
        for partition, outcome in outcomes.items()
    ]
    return spark.sql(
        f"SELECT inline({typed_literal(rows, 'array<struct<country string, month date, outcome string>>')})"
    )


class StoredReport(ABC):
    """A year-to-date report materialized at ``path``. Call ``refresh`` on a schedule to update it incrementally."""

    def __init__(self, snapshot: Snapshot, path: str):
        self.table = StoredTable(snapshot.spark, path)
        self.grid = Grid.year_to_date(snapshot)
        # Safe to collect: known units only belong to configured countries, so the result is small.
        countries = sorted(
            row.country
            for row in self.grid.units.select("country").distinct().collect()
        )
        months = sorted({period.month for period in self.grid.periods})
        self._pieces = [
            Partition(country, month) for country in countries for month in months
        ]

    @abstractmethod
    def build(self, grid: Grid, months: Collection[date]) -> DataFrame:
        """Build the report for the places of ``grid`` in ``months``. Rows returned for other months are ignored."""

    def refresh(self, now: datetime) -> dict[Partition, str]:
        """Rebuild missing or stale partitions. Return every partition's outcome: 'refreshed', 'skipped' or 'failed'."""
        now = now.astimezone(UTC)
        version = self.table.version()
        stale_partitions = [
            partition
            for partition in self._pieces
            if self._is_due(partition, version, now)
        ]
        failed_partitions = self._rebuild_all_possible(stale_partitions, now)
        outcomes = dict.fromkeys(self._pieces, "skipped")
        return (
            outcomes
            | dict.fromkeys(stale_partitions, "refreshed")
            | dict.fromkeys(failed_partitions, "failed")
        )

    def refresh_at(self, run_times: Sequence[datetime]) -> dict[Partition, str]:
        """Refresh once for each of ``run_times`` (the current time if empty) and return the last run's outcomes."""
        return [self.refresh(now) for now in run_times or [datetime.now(UTC)]][-1]

    def _is_due(self, partition: Partition, version: Version, now: datetime) -> bool:
        if partition.name not in version.built_at:
            return True
        is_recent = partition.month > month_start(
            self.grid.snapshot.today, -RECENT_MONTHS
        )
        age = now - datetime.fromisoformat(version.built_at[partition.name])
        return age >= (RECENT_MAX_AGE if is_recent else OLDER_MAX_AGE)

    def _rebuild_all_possible(
        self, partitions: list[Partition], now: datetime
    ) -> list[Partition]:
        """Rebuild ``partitions`` in one pass over the sources and return those that could not be rebuilt.

        If a batch of several partitions fails, each is retried once individually.
        """
        if not partitions or self._rebuild(partitions, now):
            return []
        return (
            partitions
            if len(partitions) == 1
            else [
                partition
                for partition in partitions
                if not self._rebuild([partition], now)
            ]
        )

    def _rebuild(self, partitions: Collection[Partition], now: datetime) -> bool:
        """Rebuild and overwrite ``partitions``, returning whether the write succeeded.

        Analysis errors, such as a missing table or schema mismatch, are not partition-specific and abort the refresh.
        """
        names = [partition.name for partition in partitions]
        countries = {partition.country for partition in partitions}
        grid = (
            replace(self.grid, country=countries.pop())
            if len(countries) == 1
            else self.grid
        )
        try:
            # Facts are small in bytes, but are exploded to places and periods; larger tasks would spill.
            with in_small_tasks(
                self.build(grid, {partition.month for partition in partitions})
            ) as df:
                self.table.write(
                    df,
                    split_by=country_month_partition("month"),
                    replacing=names,
                    built_at=now,
                )
        except AnalysisException:
            raise
        except (PySparkException, Py4JJavaError, OSError):
            log.exception("Could not rebuild %s", ", ".join(names))
            return False
        return True
