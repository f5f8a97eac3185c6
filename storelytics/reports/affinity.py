"""Market basket analysis for bundling, cross-selling and joint promotions.

Unless a report says otherwise, a basket is a customer's entire purchase history. Repeat purchases
are deduplicated, prices are ignored, and large baskets are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    size,
    sort_array,
)

from storelytics.functions import zero_if_null
from storelytics.functions.money import share
from storelytics.functions.text import EXACT
from storelytics.operators.baskets import Baskets
from storelytics.operators.centrality import shared_basket_pagerank
from storelytics.operators.components import connected_components
from storelytics.operators.frames import run_concurrently
from storelytics.operators.itemsets import find_frequent_itemsets
from storelytics.operators.similarity import find_similar_baskets
from storelytics.operators.suggestions import recommend_items
from storelytics.operators.top_pairs import top_pairs
from storelytics.plans.catalog import (
    albums_with_artist,
    genre_names,
    get_prefixed_table,
)
from storelytics.plans.labels import (
    normalize_labels,
    with_sort_prefix,
    strip_sort_prefix,
)
from storelytics.plans.sales import (
    valid_purchases,
    genre_purchases,
    join_invoices,
    purchases,
    track_lines,
)
from storelytics.sources.scratch import materialize, materialize_measuring
from storelytics.sources.store import Source, Store, open_store


def genre_affinity(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` pairs of genre names by number of customers who bought both."""
    store = open_store(spark, source)
    pairs = _top_copurchased_pairs(store, get_prefixed_table(store, "genre"), k)
    return pairs.toDF("genre1", "genre2", "times_purchased_together")


def artist_affinity(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` pairs of artist names by number of customers who bought both."""
    store = open_store(spark, source)
    pairs = _top_copurchased_pairs(
        store, albums_with_artist(store).select("album_id", "artist_name"), k
    )
    return pairs.toDF("artist1", "artist2", "pair_count")


def album_affinity(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` pairs of album titles by number of customers who bought both."""
    store = open_store(spark, source)
    pairs = _top_copurchased_pairs(
        store, get_prefixed_table(store, "album").select("album_id", "album_title"), k
    )
    return pairs.toDF("album1", "album2", "pair_count")


def _top_copurchased_pairs(store: Store, name_lookup: DataFrame, k: int) -> DataFrame:
    """Return the top `k` co-purchased pairs. `name_lookup` maps a track's foreign key to a name."""
    join_key = name_lookup.columns[0]
    sales = genre_purchases(store) if join_key == "genre_id" else purchases(store)
    customer_items = sales.select("customer_id", join_key)
    customer_ids = store["store_customer"].select("customer_id")
    if store.collation == EXACT:
        return top_pairs(customer_items, name_lookup, customer_ids, k)
    pairs = top_pairs(
        customer_items, with_sort_prefix(store, name_lookup), customer_ids, k
    )
    return pairs.withColumns(
        {column: strip_sort_prefix(column) for column in ("item", "partner")}
    )


def artist_association_rules(
    spark: SparkSession, source: Source, min_buyers: int = 5
) -> DataFrame:
    """Return association rules for artist pairs with at least `min_buyers` buyers in common.

    Support is the fraction of all buyers who bought both artists. Confidence is the fraction of
    antecedent buyers who did. Lift is confidence divided by the consequent's share of all buyers.
    """
    baskets = _build_customer_baskets(open_store(spark, source), "artist")
    confidence = col("together") / col("support")
    return baskets.with_supports(baskets.pairs(min_buyers)).select(
        col("item").alias("antecedent_id"),
        col("partner").alias("consequent_id"),
        col("together").alias("pair_count"),
        (col("together") / baskets.count).alias("support"),
        confidence.alias("confidence"),
        (confidence * baskets.count / col("partner_support")).alias("lift"),
    )


def same_invoice_track_pairs(
    spark: SparkSession, source: Source, k: int = 3, min_invoices: int = 2
) -> DataFrame:
    """Return the `k` tracks most often on the same invoice as each track, for checkout offers."""
    store = open_store(spark, source)
    lines = join_invoices(store, track_lines(store), store["invoice"])
    pairs = Baskets(lines, "invoice_id", "track_id").top_partners(k, min_invoices)
    return pairs.toDF("track_id", "companion_id", "invoices_together", "companion_rank")


def album_cross_sell(
    spark: SparkSession, source: Source, k: int = 3, partners: int = 10
) -> DataFrame:
    """Recommend `k` albums per customer using item-based collaborative filtering.

    Each purchased album contributes its top `partners` co-purchased albums as candidates, weighted
    by the number of customers who bought both.
    """
    baskets = _build_customer_baskets(open_store(spark, source), "album")
    neighbours = baskets.top_partners(partners).withColumnRenamed("together", "weight")
    return recommend_items(baskets, neighbours, k).toDF(
        "customer_id", "album_id", "score", "pick_rank"
    )


def genre_bundles(
    spark: SparkSession, source: Source, min_percent: int = 5, min_buyers: int = 2
) -> DataFrame:
    """Return frequent itemsets of two or more genre names with at least `min_percent` support.

    Identical baskets are aggregated into one weighted row before the itemsets are mined.
    """
    store = open_store(spark, source)
    genres = normalize_labels(
        store, genre_names(store).filter(isnotnull("genre_name")), "genre_name"
    )
    baskets, metrics = materialize_measuring(
        purchases(store)
        .select("customer_id", "genre_id")
        .distinct()
        .join(genres, "genre_id")
        .groupBy("customer_id")
        .agg(sort_array(collect_set("genre_name")).alias("items"))
        .join(store["store_customer"], "customer_id", "left_semi")
        .groupBy("items")
        .count(),
        buyers=F.sum("count"),
    )
    num_buyers = metrics["buyers"] or 0
    bundles = find_frequent_itemsets(
        baskets, max(min_buyers, -(-num_buyers * min_percent // 100))
    )
    return bundles.filter(size("items") > 1).select(
        col("items").alias("genres"),
        size("items").alias("bundle_size"),
        col("count").alias("buyers"),
        share("count", lit(num_buyers)).alias("support_percent"),
    )


def artist_affinity_clusters(
    spark: SparkSession,
    source: Source,
    min_buyers: int = 3,
    min_overlap_percent: int = 15,
) -> DataFrame:
    """Cluster artists by shared buyers, using each cluster's smallest artist id as its id.

    Two artists are connected if they share at least `min_buyers` buyers and their Jaccard
    similarity is at least `min_overlap_percent`. Isolated artists form singleton clusters.
    """
    baskets = _build_customer_baskets(open_store(spark, source), "artist")
    union_size = col("support") + col("partner_support") - col("together")
    edges = materialize(
        baskets.with_supports(baskets.pairs(min_buyers))
        .filter(100 * col("together") >= min_overlap_percent * union_size)
        .select("item", "partner")
    )
    clusters = connected_components(edges.filter("item < partner")).withColumnRenamed(
        "node", "item"
    )
    return (
        baskets.supports.join(clusters, "item", "left")
        .join(edges.groupBy("item").count(), "item", "left")
        .select(
            col("item").alias("artist_id"),
            coalesce("component", "item").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
            zero_if_null("count").alias("links"),
        )
    )


def artist_centrality(
    spark: SparkSession, source: Source, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by the number of shared buyers."""
    baskets = _build_customer_baskets(open_store(spark, source), "artist")
    degrees, scores = run_concurrently(
        spark,
        [
            lambda: materialize(baskets.neighbour_counts()),
            lambda: shared_basket_pagerank(baskets, damping, tolerance),
        ],
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "artist_id")


def approx_similar_customers(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.5,
    min_albums: int = 5,
) -> DataFrame:
    """Return customer pairs whose albums have a Jaccard similarity of at least `min_similarity`.

    Candidate pruning avoids comparing all pairs without false negatives, so the result is complete.
    """
    baskets = _build_customer_baskets(open_store(spark, source), "album")
    pairs = find_similar_baskets(baskets, min_similarity, min_albums)
    return pairs.toDF("customer1", "customer2", "shared_albums", "similarity")


def _build_customer_baskets(store: Store, dimension: str) -> Baskets:
    return Baskets(valid_purchases(store, dimension), "customer_id", f"{dimension}_id")
