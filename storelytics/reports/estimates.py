"""Approximate reports that use fixed-size, mergeable sketches to avoid shuffling raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from storelytics.plans.labels import normalize_labels
from storelytics.plans.sales import join_invoices, track_lines
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
AUDIENCE_SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_buyers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each genre's distinct buyers per billing country and worldwide, within 5 percent.

    Writes one sketch per genre and country to `<output>/audience_sketches` and merges them for the
    worldwide rows. They can also be merged for any other region without rescanning the sales data.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "audiences")
    invoices = _normalized_invoices(store).filter(isnotnull("customer_id"))
    sketches = (
        join_invoices(
            store,
            track_lines(store, "genre"),
            invoices,
            "customer_id",
            "billing_country",
        )
        .groupBy("genre_id", col("billing_country").alias("country"))
        .agg(hll_sketch_agg("customer_id", AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    by_country = (
        StoredTable(spark, f"{output}/audience_sketches").replace(sketches).read()
    )

    worldwide = by_country.groupBy("genre_id").agg(
        hll_union_agg("audience").alias("audience")
    )
    all_sketches = by_country.withColumn("scope", lit("country")).unionByName(
        worldwide.withColumn("scope", lit("world")), allowMissingColumns=True
    )
    return all_sketches.select(
        "scope",
        "genre_id",
        "country",
        hll_sketch_estimate("audience").alias("approx_buyers"),
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of non-null invoice totals per billing country.

    Each estimate is an actual invoice total whose rank is within `rank_error` of the exact rank.
    """
    quantiles = percentile_approx(
        "total", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        _normalized_invoices(open_store(spark, source))
        .filter(isnotnull("total"))
        .groupBy(col("billing_country").alias("country"))
        .agg(
            count("*").alias("num_invoices"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Estimate counts for tracks on at least `min_share` of each billing country's invoice lines.

    A frequent-items sketch bounds each count's error to 0.25 * `min_share` of the country's lines.
    Filtering estimates at 0.75 * `min_share` therefore includes every qualifying track and
    excludes any whose true share is below 0.5 * `min_share`.
    """
    store = open_store(spark, source)
    share_threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(12 / min_share)
    top_tracks = call_function(
        "approx_top_k", col("track_id"), lit(k), lit(max_tracked)
    )
    return (
        join_invoices(
            store, store["invoice_line"], _normalized_invoices(store), "billing_country"
        )
        .filter(isnotnull("track_id"))
        .groupBy(col("billing_country").alias("country"))
        .agg(count("*").alias("country_lines"), top_tracks.alias("leaders"))
        .select(
            "country",
            "country_lines",
            inline("leaders").alias("track_id", "approx_lines"),
        )
        .filter(col("approx_lines") >= share_threshold * col("country_lines"))
        .select("country", "track_id", "country_lines", "approx_lines")
    )


def _normalized_invoices(store: Store) -> DataFrame:
    return normalize_labels(store, store["invoice"], "billing_country")
