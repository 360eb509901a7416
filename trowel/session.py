"""Spark session setup and shared storage for data that must survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from trowel.sources.files import Folder

# Settings required to run reliably on large or skewed data.
SCALE_SETTINGS = {
    # Many-to-one fact-to-dimension joins can be skewed, as one village, seller or plan can hold a large share
    # of the rows. Adaptive execution splits a skewed key across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late-arriving rows can update any past week, so streaming state is as large as the result and must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **SCALE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Rows are exploded across periods after a shuffle, so even a small partition can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a shuffled hash join to avoid sorting when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark regenerates the plan description after every stage, and the scorecard has dozens of stages.
    "spark.sql.ui.explainMode": "simple",
    # The scorecard alone generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}

# Spark sizes tasks by compressed bytes. Use these smaller partition sizes for rows that are much larger in memory.
SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("trowel").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_scale_settings(spark: SparkSession) -> SparkSession:
    """Apply ``SCALE_SETTINGS`` to an existing session. Conflicting values are preserved, with a warning."""
    for key, value in SCALE_SETTINGS.items():
        if (current_value := spark.conf.get(key, None)) is None:
            spark.conf.set(key, value)
        elif current_value.lower() != value.lower():
            warnings.warn(
                f"{key} is {current_value}; on large data the jobs need {value}.",
                stacklevel=2,
            )
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder until it exits. On a cluster the setting is required.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and posixpath.normpath(urlparse(configured_dir).path) not in (
        current_dir or ""
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="trowel-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def resolve_job_dir(spark: SparkSession, store_dir: str | None, job_name: str) -> str:
    """Return the job's output path under ``store_dir``, defaulting to a new shared directory."""
    root = (
        str(store_dir).rstrip("/")
        if store_dir
        else f"{get_shared_dir(spark)}/store-{uuid.uuid4().hex}"
    )
    return f"{root}/{job_name}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is shared by all executors and deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session in the same application with the settings of ``spark`` but not its temp views or functions."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def in_small_tasks(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` in an isolated session with ``SMALL_TASK_SETTINGS``, so other jobs are unaffected."""
    session = create_isolated_session(df.sparkSession)
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in SMALL_TASK_SETTINGS.items():
        session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        yield session.table(f"global_temp.{view_name}")
    finally:
        session.catalog.dropGlobalTempView(view_name)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, materializing it and truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
