"""Album recommendations using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, ceil, col

from storelytics.functions import flag
from storelytics.operators.baskets import Baskets, appeal
from storelytics.operators.suggestions import fill_with_popular, recommend_items
from storelytics.plans.activity import CHURN_MONTHS, cutoff_literal
from storelytics.plans.sales import valid_purchases
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, open_store

# Strength of the popularity discount applied to candidates, from 0 (none) to 1 (full).
POPULARITY_DISCOUNT = 0.15


def album_recommendations(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    neighbours: int = 10,
    months: int = CHURN_MONTHS,
) -> DataFrame:
    """Recommend `k` unowned albums per customer as of `months` ago, flagging those bought since.

    The similarity of an owned album to a candidate is the fraction of its owners who also own the
    candidate, discounted by the candidate's popularity (Deshpande and Karypis, 2004). Each owned
    album contributes to the scores of its top `neighbours`, found by exact search over all albums.
    Unscored candidates are ranked last, by number of owners.
    """
    store = open_store(spark, source)
    before_cutoff = col("invoice_date") < cutoff_literal(store, months)
    purchases = materialize(
        valid_purchases(store, "album")
        .groupBy("customer_id", "album_id")
        .agg(
            bool_or(before_cutoff).alias("earlier"),
            bool_or(~before_cutoff).alias("later"),
        )
    )
    baskets = Baskets(purchases.filter("earlier"), "customer_id", "album_id")

    item_pairs = baskets.with_supports(
        baskets.top_partners(neighbours, discount=POPULARITY_DISCOUNT)
    )
    confidence = col("together") / col("support")
    # Use integer weights so that scores and ties don't depend on summation order.
    weight = ceil(confidence * appeal("partner_support", POPULARITY_DISCOUNT))
    top_k = fill_with_popular(
        baskets, recommend_items(baskets, item_pairs.withColumn("weight", weight), k), k
    )
    top_k = top_k.selectExpr(
        "basket AS customer_id", "place AS pick_rank", "item AS album_id"
    )
    return top_k.join(
        purchases.filter("later"), ["customer_id", "album_id"], "left"
    ).select(*top_k.columns, flag(col("later")).alias("bought_later"))
