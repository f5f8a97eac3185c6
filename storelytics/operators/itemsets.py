"""Level-wise frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, posexplode, size, to_json

from storelytics.operators.frames import union_all
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize, materialize_measuring, release


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets in at least `min_count` baskets, as sorted `items` and their `count`.

    Each row of `baskets` represents `count` baskets with the same distinct, sorted `items`. Each
    frequent itemset keeps the basket suffixes after its last item and is extended by every item in
    them. Identical suffixes are merged and rows are partitioned by itemset and suffix, so the work
    shrinks at each level and stays fully parallel even with few distinct items.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("rest"), "count"
    )
    total_count = F.sum("count").alias("count")
    levels = []
    previous_candidates = None
    while True:
        exploded = prefixes.select("*", posexplode("rest").alias("at", "item"))
        candidates = materialize(
            exploded.groupBy(
                array_append("items", col("item")).alias("items"),
                F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
            )
            .agg(total_count)
            .withColumn("name", to_json("items"))
        )
        release(previous_candidates)
        frequent, metrics = materialize_measuring(
            candidates.groupBy("name", "items")
            .agg(total_count)
            .filter(col("count") >= min_count),
            sets=count("*"),
        )
        levels.append(frequent.drop("name"))
        # Apriori property: a frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if metrics["sets"] <= len(levels):
            release(candidates)
            return union_all(levels)
        prefixes = lookup_join(
            candidates, frequent.select("name"), "name", "rest", "left_semi"
        )
        previous_candidates = candidates
