"""Customer purchasing behaviour reports. Invoices with no matching customer are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    floor,
    get,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import DecimalType

from storelytics.functions import zero_if_null
from storelytics.functions.dates import day_number, consecutive_differences
from storelytics.functions.money import to_money, money_sum_or_zero, percent, ratio
from storelytics.operators.ranking import top_per_group, rank_distinct_values
from storelytics.plans.activity import (
    billing_activity,
    cutoff,
    dated_invoices,
    latest_invoice_date,
    aggregate_per_customer,
    filter_buyers,
)
from storelytics.plans.catalog import genre_names, get_prefixed_table
from storelytics.plans.labels import normalize_labels
from storelytics.plans.links import join_parent
from storelytics.plans.sales import pin_purchases, purchases, track_spend
from storelytics.plans.sharing import is_pinned
from storelytics.session import fits_one_task, scaled_partition_sizes
from storelytics.sources.schemas import LINE_TRACK
from storelytics.sources.scratch import materialize, scratch_scope
from storelytics.sources.store import Source, Store, open_store

IDENTITY_COLUMNS = ("customer_id", "first_name", "last_name")


def top_customers_per_country(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return the top `k` customers by billed total in each home country, plus any ties."""
    store = open_store(spark, source)
    buyers = normalize_labels(
        store, filter_buyers(billing_activity(store)), "country"
    ).select(*IDENTITY_COLUMNS, "country", col("billed").alias("total_revenue"))
    ranked = top_per_group(
        buyers, "country", [desc("total_revenue")], k, "rnk", keep_ties=True
    )
    return ranked.orderBy(store.text_key("country"), "rnk", "customer_id")


def top_track_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's top track by spend, including ties, highest spend first."""
    store = open_store(spark, source)
    top_tracks = _max_track_spend(store)
    tracks = get_prefixed_table(store, "track").select("track_id", "track_name")
    return (
        join_parent(
            store,
            LINE_TRACK,
            _with_customer_names(store, top_tracks),
            tracks,
            spread_by="customer_id",
        )
        .orderBy(desc("revenue"), "customer_id", "track_id")
        .select(
            *IDENTITY_COLUMNS,
            "track_name",
            col("revenue").alias("total_spent"),
            col("quantity").alias("total_quantity"),
        )
    )


def _max_track_spend(store: Store) -> DataFrame:
    """Return each customer's highest `track_spend` rows, materialized eagerly for large stores."""

    def get_top_tracks(store: Store) -> DataFrame:
        order_by = [desc("revenue")]
        return top_per_group(
            track_spend(store), "customer_id", order_by, 1, keep_ties=True
        )

    line_count = store["invoice_line"].count()
    if fits_one_task(line_count):
        return get_top_tracks(store)
    with scaled_partition_sizes(store.spark, line_count), scratch_scope() as retain:
        if not is_pinned(store, purchases):
            store = store.copy()
            pin_purchases(store)
        return retain(materialize(get_top_tracks(store)))


def purchase_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's invoice count, highest first."""
    return (
        filter_buyers(billing_activity(open_store(spark, source)))
        .select(*IDENTITY_COLUMNS, col("orders").alias("num_purchases"))
        .orderBy(desc("num_purchases"), "customer_id")
    )


def customer_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's invoice count, spend and mean non-null total, highest spend first."""
    return (
        filter_buyers(billing_activity(open_store(spark, source)))
        .select(
            *IDENTITY_COLUMNS,
            col("orders").alias("num_orders"),
            col("billed").alias("total_spent"),
            ratio("billed", "billed_orders", DecimalType(14, 6)).alias(
                "avg_order_value"
            ),
        )
        .orderBy(desc("total_spent"), "customer_id")
    )


def multi_genre_customers(
    spark: SparkSession, source: Source, min_genres: int = 3
) -> DataFrame:
    """Return customers who bought from at least `min_genres` genre ids, most genres first."""
    store = open_store(spark, source)
    genre_counts = (
        purchases(store)
        .join(genre_names(store), "genre_id", "left_semi")
        .groupBy("customer_id")
        .agg(count_distinct("genre_id").alias("genre_count"))
        .filter(col("genre_count") >= min_genres)
    )
    return (
        _with_customer_names(store, genre_counts)
        .select(*IDENTITY_COLUMNS, "genre_count")
        .orderBy(desc("genre_count"), "customer_id")
    )


def _with_customer_names(store: Store, df: DataFrame) -> DataFrame:
    return df.join(store["store_customer"].select(*IDENTITY_COLUMNS), "customer_id")


def purchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each repeat buyer's mean, median and maximum gap between invoices, in calendar days.

    Only distinct purchase days are collected, so each array is bounded by the date range regardless
    of the invoice count. Each additional invoice on the same day counts as a zero-day gap.
    """
    store = open_store(spark, source)
    buyers = aggregate_per_customer(
        store,
        dated_invoices(store),
        (count("*") - 1).alias("gap_count"),
        sort_array(collect_set(day_number("invoice_date"))).alias("days"),
    )
    gap_count = col("gap_count")
    repeat_buyers = buyers.filter(gap_count > 0).withColumn(
        "waits", sort_array(consecutive_differences("days"))
    )

    def get_sorted_gap(index: Column) -> Column:
        zero_gap_count = gap_count - size("waits")
        nonzero_index = floor(index) - zero_gap_count
        return when(
            nonzero_index >= 0, get("waits", nonzero_index.cast("int"))
        ).otherwise(0)

    middle_gap_sum = get_sorted_gap((gap_count - 1) / 2) + get_sorted_gap(gap_count / 2)
    return repeat_buyers.select(
        "customer_id",
        "gap_count",
        ratio(array_max("days") - array_min("days"), gap_count).alias("avg_gap_days"),
        ratio(middle_gap_sum, lit(2)).alias("median_gap_days"),
        zero_if_null(array_max("waits")).cast("bigint").alias("max_gap_days"),
    )


def rfm_scores(spark: SparkSession, source: Source, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to `levels` on recency, frequency and spend, for targeted marketing.

    Each score is a quantile based on the exact number of buyers ranked strictly lower, so equal
    values get equal scores. To avoid sorting buyers, values are compared with each level's lower
    bound, and only those 3 x `levels` thresholds are collected to the driver.
    """
    store = open_store(spark, source)
    activity = aggregate_per_customer(
        store,
        dated_invoices(store),
        F.max("invoice_date").alias("last_invoice"),
        count("*").alias("frequency"),
        money_sum_or_zero("total").alias("monetary"),
    )
    recency = datediff(latest_invoice_date(store), "last_invoice").cast("bigint")
    buyers = materialize(
        activity.select(
            "customer_id", recency.alias("recency_days"), "frequency", "monetary"
        )
    )

    metrics = {
        "r_score": to_money(-col("recency_days")),
        "f_score": to_money("frequency"),
        "m_score": to_money("monetary"),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    thresholds = (
        rank_distinct_values(values, "merit", ["score"])
        .groupBy("score", expr(f"1 + {levels} * below div population"))
        .agg(F.min("merit"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidates = [
            when(metrics[name] >= bound, level)
            for metric, level, bound in thresholds
            if metric == name
        ]
        return array_max(array(lit(1), *candidates))

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def spending_decline(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Return the decline for customers billed less in the last `months` than the prior period."""
    store = open_store(spark, source)
    invoices = (
        store["invoice"]
        .filter(col("invoice_date") > cutoff(store, 2 * months))
        .withColumn("is_recent", col("invoice_date") > cutoff(store, months))
    )
    spend = aggregate_per_customer(
        store,
        invoices,
        money_sum_or_zero(when(~col("is_recent"), col("total"))).alias("prior_spend"),
        money_sum_or_zero(when(col("is_recent"), col("total"))).alias("recent_spend"),
    )
    prior = col("prior_spend")
    recent = col("recent_spend")
    decline = percent(prior - recent, prior).alias("decline_percent")
    return spend.filter((prior > 0) & (recent < prior)).select(
        "customer_id", "country", prior, recent, decline
    )
