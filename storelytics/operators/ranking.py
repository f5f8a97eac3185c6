"""Exact ranks, medians and top-k per group, without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from storelytics.functions import ColumnOrName
from storelytics.functions.money import ratio
from storelytics.operators.skew import lookup_join, get_join_salt_plan
from storelytics.sources.scratch import materialize

# Values are ranked within buckets of this width. A bucket holds at most 100,000 distinct monetary
# amounts, and the number of non-empty buckets grows only with the square root of the values' sum.
BUCKET_WIDTH = 1000


def top_per_group(
    df: DataFrame,
    group_col: str,
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
    keep_ties: bool = False,
) -> DataFrame:
    """Return each group's top `k` rows by `order`, ranked from 1 in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so only a large group's
    top candidates reach a single task. With `keep_ties`, tied rows share a rank and are all kept.
    """
    rank_expr = rank() if keep_ties else row_number()
    ranked = df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(group_col).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the distinct values of `value_col`, a count or monetary amount, within each group.

    Returns one row per group and value, with the number of rows that are equal (`ties`), lower
    (`below`) and higher (`above`), and the group size (`population`). Nulls rank lowest. Rows are
    counted per value first, then cumulative counts are computed within and across buckets.
    """
    bucket = struct(*group_cols, floor(col(value_col) / BUCKET_WIDTH).alias("number"))
    histogram = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    histogram = histogram.withColumn("band", bucket)

    group_window = Window.partitionBy(*[f"band.{name}" for name in group_cols])
    buckets = histogram.groupBy("band").agg(F.sum("ties").alias("size"))
    buckets = buckets.select(
        "band",
        (F.sum("size").over(group_window.orderBy("band.number")) - col("size")).alias(
            "before"
        ),
        F.sum("size").over(group_window).alias("population"),
    )

    cumulative_count = col("before") + F.sum("ties").over(
        Window.partitionBy("band").orderBy(value_col)
    )
    return histogram.join(buckets, "band").select(
        *group_cols,
        value_col,
        "ties",
        (cumulative_count - col("ties")).alias("below"),
        (col("population") - cumulative_count).alias("above"),
        "population",
    )


def with_global_rank(
    df: DataFrame, key: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add a rank with gaps, by `value_col` descending with nulls last, to a materialized table."""
    join_key = coalesce(col(value_col).cast("string"), lit("")).alias("_tie")
    ranks = rank_distinct_values(df, value_col).select(
        join_key, (col("above") + 1).alias(rank_col)
    )
    # The rank lookup is no larger than the table's value column, whose size the planner knows.
    salt_plan = get_join_salt_plan(df.select(join_key), df.select(value_col), "_tie")
    return lookup_join(
        df.select("*", join_key), ranks, "_tie", key, salting=salt_plan
    ).drop("_tie")


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add global row numbers from 1 using a range-partitioned sort. `order` must have no ties."""
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(*order))
    # Safe to broadcast: there is only one offset per partition.
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.withColumn(output_col, col("_offset") + local_row_number).drop(
        "_range", "_offset"
    )


def median_per_group(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return the exact median of each group's non-null values, rounded to two decimal places."""
    ranks = rank_distinct_values(
        df.filter(col(value_col).isNotNull()), value_col, group_cols
    )
    middle_values = ranks.filter(2 * greatest("below", "above") <= col("population"))
    return middle_values.groupBy(*group_cols).agg(
        ratio(F.min(value_col) + F.max(value_col), lit(2)).alias(output_col)
    )
