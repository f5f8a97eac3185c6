"""Spark session configuration, partition sizing and size threshold checks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages block sizes, which would hide skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge join when build-side partitions fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Running all reports compiles far more stages than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# One task can sort or aggregate this many rows of ids and amounts in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000
# Roughly ROWS_PER_TASK rows, compressed. Spark's defaults would give 4-20x larger partitions.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset when using spark-submit."""
    builder = SparkSession.builder.appName("storelytics")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scaled_partition_sizes(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily size partitions for the given row count, targeting `ROWS_PER_TASK` per task.

    Larger inputs produce more tasks rather than larger ones. Unlike a repartition, this preserves
    map-side aggregation and lets AQE coalesce small shuffle partitions. An initial partition count
    or partition size already set on the session takes precedence.
    """
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    extra = (
        {_INITIAL_PARTITIONS: str(num_tasks)}
        if num_tasks > shuffle_partitions(spark)
        else {}
    )
    return default_settings(spark, _PARTITION_SIZE_SETTINGS | extra)


def fits_one_task(rows: int) -> bool:
    """Return whether the row count fits in one task, so `scaled_partition_sizes` isn't needed."""
    return rows <= ROWS_PER_TASK


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold
