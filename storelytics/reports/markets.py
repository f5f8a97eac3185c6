"""Revenue and customer reports by location and time period.

Revenue by location and month uses the invoice header's total and billing address. Customer
reports use the customer's home country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, month, when

from storelytics.functions import zero_if_null
from storelytics.functions.dates import month_name, month_number, month_start
from storelytics.functions.money import (
    to_money,
    money_sum,
    money_sum_or_zero,
    percent,
    ratio,
    share,
)
from storelytics.operators.ranking import rank_distinct_values
from storelytics.plans.activity import (
    billing_activity,
    dated_invoices,
    line_activity,
    filter_buyers,
)
from storelytics.plans.labels import normalize_labels
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, Store, open_store


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per home country, including those with no purchases, highest count first."""
    store = open_store(spark, source)
    return (
        normalize_labels(store, store["store_customer"], "country")
        .groupBy("country")
        .agg(count("*").alias("num_customers"))
        .orderBy(desc("num_customers"), store.text_key("country"))
    )


def revenue_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice count and revenue per billing country, highest revenue first."""
    return _revenue_by_location(open_store(spark, source), "country")


def revenue_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice count and revenue per billing country and state, highest revenue first."""
    return _revenue_by_location(open_store(spark, source), "country", "state")


def revenue_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice count and revenue per billing country, state and city, highest revenue first."""
    return _revenue_by_location(open_store(spark, source), "country", "state", "city")


def _revenue_by_location(store: Store, *levels: str) -> DataFrame:
    return (
        normalize_labels(
            store, store["invoice"], *[f"billing_{level}" for level in levels]
        )
        .groupBy(*[col(f"billing_{level}").alias(level) for level in levels])
        .agg(
            count("*").alias("num_invoices"), money_sum("total").alias("total_revenue")
        )
        .orderBy(desc("total_revenue"), *map(store.text_key, levels))
    )


def monthly_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders and revenue per calendar month across all years, undated invoices first."""
    return (
        open_store(spark, source)["invoice"]
        .groupBy(month("invoice_date").alias("month_of_year"))
        .agg(
            count("*").alias("total_orders"), money_sum("total").alias("total_revenue")
        )
        .orderBy("month_of_year")
        .select(
            month_name("month_of_year").alias("month"), "total_orders", "total_revenue"
        )
    )


def monthly_revenue(store: Store) -> DataFrame:
    """Aggregate orders and revenue by billing `country` and sequential `month` index."""
    keys = col("billing_country").alias("country"), month_number("invoice_date").alias(
        "month"
    )
    return (
        normalize_labels(store, dated_invoices(store), "billing_country")
        .groupBy(*keys)
        .agg(
            count("*").alias("total_orders"),
            money_sum_or_zero("total").alias("total_revenue"),
        )
    )


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per billing country, with a running total and growth rates.

    Month-over-month and year-over-year growth compare calendar months, and are null if the
    baseline month had no revenue.
    """
    window = Window.partitionBy("country").orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        baseline = F.max("total_revenue").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return percent(col("total_revenue") - baseline, baseline)

    return monthly_revenue(open_store(spark, source)).select(
        "country",
        month_start("month").alias("month_start"),
        "total_orders",
        "total_revenue",
        to_money(F.sum("total_revenue").over(window)).alias("running_revenue"),
        compute_growth(1).alias("month_growth_percent"),
        compute_growth(12).alias("year_growth_percent"),
    )


def country_spend_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyer count and mean line spend and tracks per home country, highest spend first."""
    store = open_store(spark, source)
    buyer_count = count("*")
    return (
        normalize_labels(store, filter_buyers(line_activity(store)), "country")
        .groupBy("country")
        .agg(
            buyer_count.alias("total_customers"),
            ratio(F.sum("spend"), buyer_count).alias("avg_spent_per_customer"),
            ratio(F.sum("units"), buyer_count).alias("avg_tracks_per_customer"),
        )
        .orderBy(desc("avg_spent_per_customer"), store.text_key("country"))
    )


def high_spender_countries(
    spark: SparkSession, source: Source, top_percent: int = 10
) -> DataFrame:
    """Return the distribution of high spenders by home country.

    A buyer is a high spender if fewer than `top_percent` percent of all buyers were billed more,
    so buyers with equal spend always get the same classification.
    """
    store = open_store(spark, source)
    buyers = normalize_labels(store, filter_buyers(billing_activity(store)), "country")
    buyers = materialize(
        buyers.select("country", zero_if_null("billed").alias("spend"))
    )
    spend_threshold = (
        rank_distinct_values(buyers, "spend")
        .filter(col("above") * 100 < col("population") * top_percent)
        .agg(F.min("spend"))
        .scalar()
    )
    high_spend = when(col("spend") >= spend_threshold, col("spend"))
    country_stats = (
        buyers.withColumn("high_spend", high_spend)
        .groupBy("country")
        .agg(
            count("*").alias("buyers"),
            count("high_spend").alias("high_spenders"),
            money_sum_or_zero("high_spend").alias("high_spender_revenue"),
        )
    )
    total_high_spenders = F.sum("high_spenders").over(Window.partitionBy())
    return country_stats.withColumn(
        "share_percent", share("high_spenders", total_high_spenders)
    )
