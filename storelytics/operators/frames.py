"""Helpers for combining DataFrames and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelytics.session import shuffle_partitions

MAX_CONCURRENT_ACTIONS = 8
REPEATS_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Return each table's name in `label_col` and its `row_count`, using a single aggregation."""
    zeros = create_small_df(
        spark, [(name, 0) for name in tables], f"{label_col} string, rows int"
    )
    ones = [
        table.select(lit(name).alias(label_col), lit(1).alias("rows"))
        for name, table in tables.items()
    ]
    return (
        union_all([zeros, *ones])
        .groupBy(label_col)
        .agg(F.sum("rows").alias("row_count"))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row `times` times, numbering the copies from 1 in `index_col`.

    Large repeat counts are split into chunks that are distributed across partitions.
    """
    chunk_starts = sequence(lit(1), times, lit(REPEATS_PER_CHUNK))
    chunks = df.where(times > 0).withColumn("_start", explode(chunk_starts))
    chunks = chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
    indices = sequence("_start", least(col("_start") + REPEATS_PER_CHUNK - 1, times))
    return chunks.withColumn(index_col, explode(indices)).drop("_start")


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
