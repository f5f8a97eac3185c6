"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storelytics.sources.files import SharedPath

# The directory that `materialize` created for each scratch table.
_FOLDERS: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()
# The tables that the innermost `scratch_scope` of this thread will release.
_IN_SCOPE: ContextVar[set[DataFrame]] = ContextVar("scratch tables in scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="storelytics-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/storelytics/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Compute `rows` once into a scratch table that lasts until `release` or application exit.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics, so the planner broadcasts the table only if it really is small.
    """
    spark = rows.sparkSession
    scratch_dir = SharedPath(spark, new_scratch_path(spark, "scratch"))
    rows.write.options(**parquet_options).parquet(scratch_dir.location)
    scratch_dir.remove_on_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.location)
    _FOLDERS[materialized_df] = scratch_dir
    _IN_SCOPE.get(set()).add(materialized_df)
    return materialized_df


def release(*tables: DataFrame | None) -> None:
    """Delete the given scratch tables, which must not be read again. Other values are ignored."""
    for table in tables:
        if table in _FOLDERS:
            _FOLDERS.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release the scratch tables that this thread created inside the block.

    Yields a function that retains a table, such as the block's result, past exit and returns it.
    """
    outer_tables = _IN_SCOPE.get(set())
    scoped_tables = set()

    def retain(table: DataFrame) -> DataFrame:
        scoped_tables.remove(table)
        outer_tables.add(table)
        return table

    token = _IN_SCOPE.set(scoped_tables)
    try:
        yield retain
    finally:
        _IN_SCOPE.reset(token)
        release(*scoped_tables)


def materialize_measuring(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and evaluate named aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get
