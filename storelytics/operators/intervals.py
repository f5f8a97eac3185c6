"""Interval overlap join, implemented as an equi-join on time bins.

Joining on the key alone would compare all pairs of periods for a hot key in a single task.
Instead, each hot key's timeline is split into bins with a fixed number of start and end bounds,
regardless of their distribution. A period is replicated to every bin it overlaps, and a pair is
kept only in its first shared bin to avoid duplicates. Every other key uses a single bin.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
)

from storelytics.operators.frames import union_all
from storelytics.operators.ranking import with_row_numbers
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize, materialize_measuring

BOUNDS_PER_BIN = 256


class Period(NamedTuple):
    """A period's start and end columns. The start is inclusive, and null means unbounded."""

    start: str
    end: str
    includes_end: bool = True

    def reaches(self, start_col: str) -> Column:
        """Check that the period hasn't ended as of `start_col`, its own or another period's start."""
        end = col(self.end)
        is_before = col(start_col) <= end if self.includes_end else col(start_col) < end
        return coalesce(is_before, lit(True))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_period: Period,
    right_period: Period,
    bounds_per_bin: int = BOUNDS_PER_BIN,
) -> DataFrame:
    """Join rows that have the same non-null `key` and overlapping periods.

    Bounds may be of any ordered type. The inputs must share no other column names, and should be
    cheap to read twice. A period that ends before it starts matches nothing. The cost is linear in
    the input and output rows as long as a key's periods on the same side rarely overlap each other.
    """
    sides = [
        (left.dropna(subset=key), left_period),
        (right.dropna(subset=key), right_period),
    ]
    bounds = union_all(
        df.select(key, explode(array(*_sortable_bounds(period))).alias("_bound"))
        for df, period in sides
    )
    hot_keys, metrics = materialize_measuring(
        bounds.groupBy(key).count().filter(col("count") > bounds_per_bin).select(key),
        keys=count("*"),
    )
    periods = left_period, right_period
    overlap_conditions = [
        period.reaches(other.start) for period in periods for other in periods
    ]
    if not metrics["keys"]:
        return left.join(right, key).filter(reduce(operator.and_, overlap_conditions))

    distinct_bounds = lookup_join(
        bounds, hot_keys, key, "_bound", "left_semi"
    ).distinct()
    numbered_bounds = with_row_numbers(distinct_bounds, [key, "_bound"], "_number")
    bin_id = floor(col("_number") / bounds_per_bin).alias("_bin")
    bins = materialize(numbered_bounds.select(key, "_bound", bin_id))
    left_binned, right_binned = (
        _explode_to_bins(df, key, period, hot_keys, bins) for df, period in sides
    )
    is_first_shared_bin = col("_opens") | col("_other_opens")
    return (
        left_binned.join(
            right_binned.withColumnRenamed("_opens", "_other_opens"), [key, "_bin"]
        )
        .filter(reduce(operator.and_, overlap_conditions, is_first_shared_bin))
        .drop("_bin", "_opens", "_other_opens")
    )


def _sortable_bounds(period: Period) -> list[Column]:
    """Return sort keys for the start and end, ordering a null start first and a null end last."""
    return [
        struct(
            (isnull(bound).cast("int") * sign).alias("side"), col(bound).alias("value")
        )
        for bound, sign in ((period.start, -1), (period.end, 1))
    ]


def _explode_to_bins(
    df: DataFrame, key: str, period: Period, hot_keys: DataFrame, bins: DataFrame
) -> DataFrame:
    """Replicate each row for every `_bin` it overlaps, flagging its first bin with `_opens`."""
    regular_rows = lookup_join(df, hot_keys, key, period.start, "left_anti")
    hot_rows = lookup_join(df, hot_keys, key, period.start, "left_semi")
    for bound, bin_col in zip(_sortable_bounds(period), ("_first", "_last")):
        binned = hot_rows.withColumn("_bound", bound).join(bins, [key, "_bound"])
        hot_rows = binned.withColumnRenamed("_bin", bin_col).drop("_bound")
    exploded = (
        hot_rows.withColumn(
            "_bin", explode(sequence("_first", greatest("_first", "_last")))
        )
        .withColumn("_opens", col("_bin") == col("_first"))
        .drop("_first", "_last")
    )
    return exploded.unionByName(
        regular_rows.withColumns({"_bin": lit(0), "_opens": lit(True)})
    )
