"""Running aggregates over per-key timelines that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from storelytics.functions import zero_if_null
from storelytics.functions.dates import day_number
from storelytics.operators.frames import null_safe_join
from storelytics.sources.scratch import materialize


def with_running(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    owner: str,
    order: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Add the `sum`, `min` or `max` of `value` over preceding rows per `owner`, or null if none.

    `order` starts with a time column, sorted nulls first. With `backwards`, the following rows are
    aggregated instead. Each day is processed separately, seeded with a carry-over row summarizing
    all preceding days, so a window partition holds only one day of an owner, or one row per day.
    """
    day = day_number(order[0])
    return with_running_in_blocks(
        rows, aggregate, {name: value}, owner, day, order, backwards
    )


def with_running_in_blocks(
    rows: DataFrame,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    owner: str,
    block: Column,
    order: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Like `with_running`, for several named values and any `block` non-decreasing in `order`."""
    direction = desc if backwards else asc
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_block": block, **values})
    block_aggs = rows.groupBy(owner, "_block").agg(
        *[aggregate(name).alias(name) for name in values]
    )
    owner_window = preceding.partitionBy(owner).orderBy(direction("_block"))
    carry_over = block_aggs.withColumns(
        {name: aggregate(name).over(owner_window) for name in values}
    )
    carry_over = carry_over.dropna("all", subset=list(values)).withColumn(
        "_carried", lit(True)
    )

    block_window = preceding.partitionBy(owner, "_block").orderBy(
        desc("_carried"), *map(direction, order)
    )
    return (
        rows.unionByName(carry_over, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(block_window) for name in values})
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def with_positions(
    rows: DataFrame, name: str, owner: str, order: Sequence[str]
) -> DataFrame:
    """Add a 0-based row number per `owner`, sorted by `order` nulls first, with a single shuffle.

    Rows are range partitioned evenly, so a large owner spans many tasks. Each partition is numbered
    independently, and only its first owner can need an offset for rows in earlier partitions.
    """

    def add_row_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_owner, next_position = None, 0
        for batch in filter(len, batches):
            starts = np.append(0, pc.run_end_encode(batch[owner]).run_ends)
            positions = np.arange(len(batch)) - np.repeat(starts[:-1], np.diff(starts))
            positions[: starts[1]] += next_position * (batch[owner][0] == last_owner)
            last_owner = batch[owner][-1]
            next_position = positions[-1] + 1
            yield batch.append_column(name, pa.array(positions))

    partitioned = rows.repartitionByRange(owner, *order).sortWithinPartitions(
        owner, *order
    )
    partitioned = partitioned.withColumn("_range", spark_partition_id())
    # Range boundaries come from a sample, so materialize before anything depends on them.
    numbered = materialize(
        partitioned.mapInArrow(
            add_row_numbers, f"{partitioned.schema.toDDL()}, `{name}` long"
        )
    )

    # This has only one row per partition.
    last_rows = numbered.groupBy("_range").agg(F.max(struct(owner, name)).alias("tail"))
    range_window = Window.orderBy("_range")
    offsets = last_rows.select("_range", "tail.*").select(
        lead("_range").over(range_window).alias("_range"),
        owner,
        F.sum(col(name) + 1).over(range_window.partitionBy(owner)).alias("_earlier"),
    )
    joined = null_safe_join(
        numbered, broadcast(materialize(offsets)), ["_range", owner], "left"
    )
    return joined.withColumn(name, col(name) + zero_if_null("_earlier")).drop(
        "_range", "_earlier"
    )
