"""Skew-aware many-to-one joins using key salting.

If the lookup side is small enough for Spark to broadcast, skew is harmless and no salt is added.
Otherwise hot keys are detected from a sample and salted in proportion to their frequency, and only
their lookup rows are replicated. An undetected hot key affects performance, not correctness.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from storelytics.session import estimated_bytes, fits_broadcast, shuffle_partitions

# Minimum sample size, overall and per shuffle partition (enough for hundreds of rows in each).
SAMPLE_BYTES = 4 << 20
SAMPLE_BYTES_PER_PARTITION = 16 << 10
MAX_HOT_KEYS = 500
# Salt buckets per average-sized partition. A key is hot if it exceeds half of such a partition.
SALT_BUCKETS_PER_PARTITION = 8

# Maps each hot key to its number of salt buckets. Null can be a hot key too.
SaltPlan = dict[object, int]


def detect_hot_keys(
    rows: DataFrame, *keys: str, size: int | None = None
) -> list[SaltPlan]:
    """Return a salt plan for each key column, using a bounded top-k sketch of a sample.

    Pass the input `size` in bytes when the planner's estimate is known to be inaccurate.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    target_bytes = max(SAMPLE_BYTES, SAMPLE_BYTES_PER_PARTITION * num_partitions)
    fraction = min(1.0, target_bytes / max(size or estimated_bytes(rows), 1))
    # Sketch error is a few times rows / counters, which must be small relative to a partition.
    num_counters = lit(min(max(32 * num_partitions, 10_000), 1_000_000))
    sketches = [
        call_function("approx_top_k", col(key), lit(MAX_HOT_KEYS), num_counters)
        for key in keys
    ]
    sample = rows.select(*keys).sample(fraction, seed=0)
    sample_count, *top_key_counts = sample.agg(F.count("*"), *sketches).first()
    rows_per_partition = sample_count / num_partitions
    return [
        {
            value: math.ceil(SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
            for value, count in counts
            if count > max(rows_per_partition / 2, 1)
        }
        for counts in top_key_counts
    ]


def get_join_salt_plan(rows: DataFrame, lookup: DataFrame, key: str) -> SaltPlan:
    """Return the salt plan for joining `rows` to `lookup`, which is empty for a broadcast join."""
    return {} if fits_broadcast(lookup) else detect_hot_keys(rows, key)[0]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    salting: SaltPlan | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per `key`, using an inner or any left join.

    `spread_by` names a column that varies within a join key. The salt is a hash of that column
    rather than a random number, so partitioning is deterministic across task retries. Unless
    `salting` is given, `rows` should be cheap to read, since hot key detection scans it.
    """
    if salting is None:
        salting = get_join_salt_plan(rows, lookup, key)
    if how in ("inner", "left_semi"):
        # These joins drop null keys before the shuffle.
        salting = {
            value: num_buckets
            for value, num_buckets in salting.items()
            if value is not None
        }
    if not salting:
        return rows.join(lookup, key, how)
    num_buckets = _salt_bucket_count(rows, key, salting)
    salted = with_salt(rows, key, spread_by, salting)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_salt(
    rows: DataFrame, key: str, spread_by: str, salting: SaltPlan
) -> DataFrame:
    """Add `_salt`: the hash bucket of `spread_by` for a hot `key`, or 0 for any other key."""
    num_buckets = _salt_bucket_count(rows, key, salting)
    return rows.withColumn("_salt", pmod(xxhash64(spread_by), num_buckets).cast("int"))


def _salt_bucket_count(rows: DataFrame, key: str, salting: SaltPlan) -> Column:
    hot_keys = [value for value in salting if value is not None]
    buckets_by_key = map_from_arrays(
        lit(hot_keys).cast(ArrayType(rows.schema[key].dataType)),
        lit([salting[value] for value in hot_keys]).cast("array<int>"),
    )
    # The set membership check is constant time and lets most rows skip the map scan.
    return (
        when(col(key).isin(hot_keys), buckets_by_key[col(key)])
        .when(isnull(key), salting.get(None, 1))
        .otherwise(1)
    )
