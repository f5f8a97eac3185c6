"""Twelve-month spend forecast per buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2

from storelytics.models.lifetimes import LifetimeModel
from storelytics.models.snapshots import buyer_snapshot
from storelytics.plans.activity import cutoff_literal
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, open_store

# Order count at which a buyer's average order value and the store-wide median get equal weight.
CREDIBILITY_ORDERS = 6
VALUE_BINS_PER_DOUBLING = 16


def lifetime_value_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's predicted and actual spend for the last twelve months, and prior spend.

    The prediction is the buyer's estimated order value times the median order count from a
    `LifetimeModel` fitted to all earlier invoices. It targets absolute error, so it estimates the
    median rather than the mean: summing it over buyers underestimates the expected total.
    """
    store = open_store(spark, source)
    buyers = materialize(buyer_snapshot(store, cutoff_literal(store, 12)))
    smoothed_spend = col("spend").cast(
        "double"
    ) + CREDIBILITY_ORDERS * _approx_median_order_value(buyers)
    order_value = greatest(
        smoothed_spend / (col("orders") + CREDIBILITY_ORDERS), lit(0.0)
    )
    forecast = LifetimeModel(buyers).with_median_orders(365, "coming_orders")
    return forecast.select(
        "customer_id",
        col("year_spend").alias("prior_spend"),
        col("later_spend").alias("actual_spend"),
        (col("coming_orders") * order_value).alias("predicted_spend"),
    )


def _approx_median_order_value(buyers: DataFrame) -> float:
    """Approximate the median of buyers' average order values with an unbounded log histogram."""
    order_value = greatest(col("spend").cast("double") / col("orders"), lit(0.0))
    bin_id = floor(VALUE_BINS_PER_DOUBLING * log2(order_value + 1))
    bins = buyers.groupBy(bin_id).agg(
        F.count("*").alias("buyers"), F.sum("spend"), F.sum("orders")
    )
    bins = sorted(bins.collect())
    remaining_to_median = sum(row["buyers"] for row in bins) / 2
    for _, count, spend, orders in bins:
        remaining_to_median -= count
        if remaining_to_median <= 0:
            return float(spend) / orders
    return 0.0
