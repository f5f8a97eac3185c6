"""Set similarity join on baskets that avoids comparing all pairs.

This is a prefix-filter join (Bayardo et al., "Scaling up all pairs similarity search", 2007) with
a bitmap filter (Sandes et al., 2020). Both prune only pairs that can't qualify, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from storelytics.operators.baskets import Baskets
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize

FINGERPRINT_COLUMNS = ("word0", "word1", "word2", "word3")
# Relax the filters by this margin so that floating-point error can't drop a borderline pair.
EPSILON = 1e-9


def find_similar_baskets(
    baskets: Baskets, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of baskets whose Jaccard similarity is at least `threshold`.

    Baskets with fewer than `min_size` items are ignored. Returns `basket` and `other` (with
    `basket` < `other`), their number of `shared` items and their `similarity`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    relaxed_threshold = threshold - EPSILON
    candidates = _find_candidate_pairs(
        materialize(_select_prefix_items(baskets, relaxed_threshold, min_size)),
        relaxed_threshold,
    )
    overlaps = (
        baskets.join_by_basket(baskets.members, candidates)
        .join(baskets.members.toDF("other", "item"), ["other", "item"], "left_semi")
        .groupBy("basket", "other", "sizes")
        .agg(count("*").alias("shared"))
    )
    return overlaps.select(
        least("basket", "other").alias("basket"),
        greatest("basket", "other").alias("other"),
        "shared",
        (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
    ).filter(col("similarity") >= threshold)


def _select_prefix_items(
    baskets: Baskets, threshold: float, min_size: int
) -> DataFrame:
    """Select each basket's prefix: enough of its rarest items that any similar basket shares one.

    Frequent items sort last, so they rarely generate candidate pairs. Items are ordered by a
    frequency bucket (`grade`) with at most a few thousand values, which bounds the size of each
    basket's window. `indexed` marks the shorter prefix that suffices for matching larger baskets.
    """
    bucket = floor(4 * log2("support")) * 16 + pmod(F.hash("item"), lit(16))
    bucketed_members = baskets.join_by_item(
        baskets.members, baskets.supports.withColumn("grade", bucket)
    )

    bit_index = pmod(xxhash64("item"), lit(64 * len(FINGERPRINT_COLUMNS))).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap_words = {
        word: when(floor(bit_index / 64) == word_index, bitmask).otherwise(0)
        for word_index, word in enumerate(FINGERPRINT_COLUMNS)
    }
    fingerprint_aggs = [bit_xor(word).alias(word) for word in FINGERPRINT_COLUMNS]
    basket_window = Window.partitionBy("basket")
    bucket_stats = (
        bucketed_members.withColumns(bitmap_words)
        .groupBy("basket", "grade")
        .agg(count("*").alias("held"), *fingerprint_aggs)
        .withColumn(
            "from_here", F.sum("held").over(basket_window.orderBy(desc("grade")))
        )
        .withColumn("size", F.sum("held").over(basket_window))
    )

    def get_prefix_cutoff(min_overlap_ratio: float) -> Column:
        return F.max(
            when(col("from_here") >= min_overlap_ratio * col("size"), col("grade"))
        )

    basket_stats = (
        bucket_stats.filter(col("size") >= min_size)
        .groupBy("basket", "size")
        .agg(
            get_prefix_cutoff(threshold).alias("last_probed"),
            get_prefix_cutoff(2 * threshold / (1 + threshold)).alias("last_indexed"),
            *fingerprint_aggs,
        )
    )
    return (
        baskets.join_by_basket(bucketed_members, basket_stats)
        .filter("grade <= last_probed")
        .selectExpr(
            "item",
            "basket",
            "size",
            *FINGERPRINT_COLUMNS,
            "grade <= last_indexed AS indexed",
        )
    )


def _find_candidate_pairs(prefix_items: DataFrame, threshold: float) -> DataFrame:
    """Return basket pairs that share a prefix item and pass the size and bitmap filters.

    Each item flips one bit of a fingerprint, so the Hamming distance between two fingerprints is a
    lower bound on the number of items in which the baskets differ.
    """
    probe_items = prefix_items.select(
        "item", struct("size", "basket", *FINGERPRINT_COLUMNS).alias("other")
    )
    combined_size = col("size") + col("other.size")
    hamming_distance = sum(
        bit_count(col(w).bitwiseXOR(col(f"other.{w}"))) for w in FINGERPRINT_COLUMNS
    )
    return (
        lookup_join(prefix_items.filter("indexed"), probe_items, "item", "basket")
        .filter(col("size") >= threshold * col("other.size"))
        .filter(hamming_distance <= combined_size * (1 - threshold) / (1 + threshold))
        .filter(struct("size", "basket") < struct("other.size", "other.basket"))
        .select(
            "basket", col("other.basket").alias("other"), combined_size.alias("sizes")
        )
        .distinct()
    )
