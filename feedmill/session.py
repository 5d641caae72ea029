"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Defaults for every session; explicitly configured values take precedence.
PREFERRED_SETTINGS = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A value may hold an entire file or API page, so the default 4096-row batch is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Likewise, a 10,000-row Arrow batch and its output would exhaust a Python worker's memory.
    # Decoding JSON uses about ten times the batch size in memory, in every worker of an executor.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Let sort-merge joins use the existing order of sorted buckets instead of re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# In local mode tasks are cheap, and listing directories on the driver is faster than running a job.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; master, catalog and resources come from `spark-submit`."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("feedmill")
        .config(map=merged_settings)
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC and apply any preferred settings that are not yet set."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in (
        PREFERRED_SETTINGS | (LOCAL_SETTINGS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting jobs on other threads."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in (dict(inherited) | dict(overrides)).items():
        session.conf.set(name, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedmill-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
