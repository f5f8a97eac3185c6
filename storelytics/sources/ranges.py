"""Data-skipping filters that limit a scan of a sorted table to the key ranges in a batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    shiftright,
)

from storelytics.session import fits_broadcast

MAX_RANGES = 128
_SHIFTS = range(0, 64, 4)


def build_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate matching every integer `key` value in `df`, with few false positives.

    The predicate is a bounded number of ranges, which Parquet checks against row group and page
    statistics. Keys are bucketed as finely as that limit allows, so a few outliers get their own
    narrow ranges instead of widening one range to cover the whole table.
    """
    keys = df.select(col(key).cast("long")).dropna()
    bucket_counts = keys.agg(
        *[approx_count_distinct(shiftright(key, bits)) for bits in _SHIFTS]
    )
    shift = next(
        bits
        for bits, count in zip(_SHIFTS, bucket_counts.first())
        if count <= MAX_RANGES
    )
    ranges = keys.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    predicates = [
        f"(`{key}` >= {low}L AND `{key}` <= {high}L)" for _, low, high in sorted(ranges)
    ]
    return expr(" OR ".join(predicates) or "false")


def build_key_filter(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a table to roughly the keys in `df`, without a shuffle.

    Range pruning skips little when there are many scattered keys. If the keys are small enough to
    broadcast, a semi join still removes unmatched rows before any downstream join.
    """
    in_range = build_range_predicate(df, key)
    keys = df.select(key)
    if fits_broadcast(keys):
        return lambda table: table.filter(in_range).join(
            broadcast(keys), key, "left_semi"
        )
    return lambda table: table.filter(in_range)
