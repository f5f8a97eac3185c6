"""Recommend items that a basket does not already contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    every,
    inline,
    isnotnull,
    struct,
)

from storelytics.operators.baskets import Baskets
from storelytics.operators.frames import repeat_rows
from storelytics.operators.ranking import top_per_group, with_row_numbers
from storelytics.operators.skew import lookup_join
from storelytics.session import shuffle_partitions
from storelytics.sources.scratch import materialize


def recommend_items(baskets: Baskets, partners: DataFrame, k: int) -> DataFrame:
    """Return each basket's top `k` new items as `basket`, `item`, `score` and `place`.

    `partners` lists a few `partner`s per `item`, each with a `weight`. A candidate's score is the
    sum of its weights over the items in the basket; ties are broken by ascending item.
    """
    # Pair each item with itself at a null weight, to filter out items already in the basket.
    self_pairs = baskets.supports.selectExpr(
        "item", "item AS partner", "NULL AS weight"
    )
    item_candidates = materialize(
        partners.select(self_pairs.columns)
        .union(self_pairs)
        .groupBy("item")
        .agg(
            collect_list(struct(col("partner").alias("item"), "weight")).alias("offers")
        )
    )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        scores = (
            candidates.select("basket", inline("offers"))
            .groupBy("basket", "item")
            .agg(
                F.sum("weight").alias("score"),
                every(isnotnull("weight")).alias("is_new"),
            )
        )
        return _top_k_per_basket(scores.filter("is_new").drop("is_new"), k)

    # Narrow baskets are partitioned by basket before their candidates are exploded, so they need
    # no further shuffle. Wide baskets are distributed by candidate instead.
    narrow, wide = (
        baskets.join_by_item(members, item_candidates)
        for members in baskets.narrow_and_wide()
    )
    narrow = narrow.repartition(shuffle_partitions(narrow.sparkSession), "basket")
    return rank_candidates(narrow).union(rank_candidates(wide))


def fill_with_popular(
    baskets: Baskets, recommendations: DataFrame, k: int
) -> DataFrame:
    """Pad `recommend_items` results to `k` items with the most popular ones, at negative scores.

    A basket of n items lacks at least `k` of the n + k most popular, so only those are considered
    and the cost stays linear in the number of basket-item pairs.
    """
    recommendations = materialize(recommendations)
    underfilled = baskets.sizes.join(
        recommendations.filter(col("place") == k), "basket", "left_anti"
    )
    candidate_ranks = materialize(
        repeat_rows(underfilled, col("size") + k, "popularity").drop("size")
    )
    popular_items = with_row_numbers(
        baskets.supports, [desc("support"), "item"], "popularity"
    )
    fallbacks = (
        lookup_join(candidate_ranks, materialize(popular_items), "popularity", "basket")
        .join(baskets.members, ["basket", "item"], "left_anti")
        .select("basket", "item", (-col("popularity")).alias("score"))
    )
    fallbacks = fallbacks.join(recommendations, ["basket", "item"], "left_anti")
    return _top_k_per_basket(recommendations.drop("place").unionByName(fallbacks), k)


def _top_k_per_basket(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, "basket", [desc("score"), "item"], k)
