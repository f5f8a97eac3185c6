"""Catalog performance reports: sell-through rates and whole-album sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from storelytics.functions.money import money_sum_or_zero, ratio, share
from storelytics.plans.catalog import genre_names
from storelytics.plans.labels import normalize_labels
from storelytics.plans.sales import join_invoices, track_lines, track_totals
from storelytics.sources.store import Source, open_store


def catalog_sell_through(spark: SparkSession, source: Source) -> DataFrame:
    """Return the track count, tracks sold and revenue per track for each genre name.

    Shows whether a genre's revenue is driven by demand or by catalog size. A track counts as sold
    if its quantity net of refunds is positive. Sorted by sell-through rate, highest first.
    """
    store = open_store(spark, source)
    track_count = count("*")
    sold_count = count_if(col("quantity") > 0)
    track_sales = store["track"].join(
        track_totals(store, store["invoice"]), "track_id", "left"
    )
    return (
        normalize_labels(
            store, track_sales.join(genre_names(store), "genre_id"), "genre_name"
        )
        .groupBy("genre_name")
        .agg(
            track_count.alias("tracks"),
            sold_count.alias("tracks_sold"),
            share(sold_count, track_count).alias("sold_percent"),
            ratio(money_sum_or_zero("revenue"), track_count).alias("revenue_per_track"),
        )
        .orderBy(desc("sold_percent"), store.text_key("genre_name"))
    )


def whole_album_sales(
    spark: SparkSession, source: Source, min_tracks: int = 2
) -> DataFrame:
    """Count, per album, the orders containing any of its tracks and those containing all of them.

    Separates albums worth promoting as a whole from those driven by a single. Includes only lines
    with a positive quantity, and only albums with at least `min_tracks` tracks and one order.
    """
    store = open_store(spark, source)
    # Pre-aggregate orders by number of tracks purchased before joining to album sizes. This avoids
    # skew: even a best-selling album contributes no more rows to the join than it has tracks.
    order_counts = (
        join_invoices(
            store, track_lines(store).filter("quantity > 0"), store["invoice"]
        )
        .groupBy("invoice_id", "album_id")
        .agg(count_distinct("track_id").alias("taken"))
        .groupBy("album_id", "taken")
        .count()
    )
    album_sizes = store["track"].groupBy("album_id").agg(count("*").alias("tracks"))
    total_orders = F.sum("count")
    whole_album_orders = F.sum(
        when(col("taken") == col("tracks"), col("count")).otherwise(0)
    )
    return (
        order_counts.join(album_sizes.filter(col("tracks") >= min_tracks), "album_id")
        .join(store["album"], "album_id")
        .groupBy("album_id", "title", "tracks")
        .agg(
            total_orders.alias("orders"),
            whole_album_orders.alias("whole_album_orders"),
            share(whole_album_orders, total_orders).alias("whole_album_percent"),
        )
    )
