"""Churn, tenure and lifetime value reports.

A customer has churned if their last purchase is strictly before the cutoff, `months` calendar
months before the store's latest invoice. The reports intentionally use different populations:

- `churn_rate` and `inactive_customers` cover all customers and count non-buyers as churned.
- `churn_risk_profile` covers all customers and does not count non-buyers as churned.
- `regional_churn`, `customer_lifetime_value`, `churned_customer_traits` and the tenure reports
  cover buyers only, and ignore invoices that have no lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    isnull,
    lag,
    lead,
    lit,
    stack,
    when,
)

from storelytics.functions import flag, zero_if_null
from storelytics.functions.dates import month_number, month_start
from storelytics.functions.money import (
    money_sum_or_zero,
    percent,
    ratio,
    rounded_mean,
    share,
)
from storelytics.operators.frames import null_safe_join
from storelytics.operators.ranking import median_per_group
from storelytics.plans.activity import (
    CHURN_MONTHS,
    billing_activity,
    cutoff,
    dated_invoices,
    line_activity,
    filter_buyers,
)
from storelytics.plans.labels import normalize_labels
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, Store, open_store

LONG_TERM_YEARS = 3
LONG_TERM, NEW = "Long-Term", "New"


def is_inactive(store: Store, months: int) -> Column:
    """Return whether `last_invoice` is null or before the cutoff."""
    return isnull("last_invoice") | (col("last_invoice") < cutoff(store, months))


def churn_rate(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return the overall count and percentage of customers with no invoice in the last `months`."""
    store = open_store(spark, source)
    customers = billing_activity(store).withColumn(
        "is_churned", flag(is_inactive(store, months))
    )
    return customers.agg(*_churn_counts(), _churn_percent())


def inactive_customers(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return the churned customers from `churn_rate`: non-buyers first, then longest inactive."""
    store = open_store(spark, source)
    return (
        billing_activity(store)
        .filter(is_inactive(store, months))
        .orderBy("last_invoice", "customer_id")
        .select("customer_id", "first_name", "last_name")
    )


def churn_risk_profile(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return churn, orders and spend per home country for all customers, highest churn first.

    Non-buyers count as zero in the average order count and are excluded from the average spend.
    """
    store = open_store(spark, source)
    return (
        normalize_labels(store, line_activity(store), "country")
        .withColumn("is_churned", flag(col("last_invoice") < cutoff(store, months)))
        .groupBy("country")
        .agg(
            *_churn_counts(),
            rounded_mean(zero_if_null("invoices")).alias("avg_orders"),
            rounded_mean("spend").alias("avg_spending"),
            _churn_percent(),
        )
        .orderBy(desc("churn_rate_percent"), store.text_key("country"))
    )


def regional_churn(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return churn, orders and spend per home country for buyers only, highest churn first."""
    store = open_store(spark, source)
    return (
        normalize_labels(store, buyer_lifetimes(store, months), "country")
        .groupBy("country")
        .agg(
            *_churn_counts(),
            _churn_percent(),
            rounded_mean("total_orders").alias("avg_order_count"),
            rounded_mean("total_spent").alias("avg_spending"),
        )
        .orderBy(desc("churn_rate_percent"), store.text_key("country"))
    )


def customer_lifetime_value(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return each buyer's tenure, orders, spend to date and churn flag, highest spend first."""
    lifetimes = buyer_lifetimes(open_store(spark, source), months)
    return lifetimes.orderBy(desc("total_spent"), "customer_id")


def churned_customer_traits(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Compare the tenure, orders and lifetime value of churned and retained buyers per country."""
    store = open_store(spark, source)
    group_cols = ["country", "is_churned"]
    lifetimes = normalize_labels(store, buyer_lifetimes(store, months), "country")
    buyers = materialize(
        lifetimes.select(*group_cols, "tenure_days", "total_orders", "total_spent")
    )
    metrics = buyers.groupBy(*group_cols).agg(
        count("*").alias("customers"),
        rounded_mean("tenure_days").alias("avg_tenure_days"),
        rounded_mean("total_orders").alias("avg_orders"),
        rounded_mean("total_spent").alias("avg_lifetime_value"),
        count_if(col("total_orders") == 1).alias("one_time"),
    )
    medians = median_per_group(
        buyers, "total_spent", group_cols, "median_lifetime_value"
    )
    return (
        null_safe_join(metrics, medians, group_cols, "left")
        .withColumn("one_time_percent", share("one_time", "customers"))
        .drop("one_time")
    )


def buyer_lifetimes(store: Store, months: int) -> DataFrame:
    return filter_buyers(line_activity(store)).select(
        "customer_id",
        "country",
        "first_purchase",
        "last_purchase",
        datediff("last_purchase", "first_purchase").cast("bigint").alias("tenure_days"),
        col("orders").alias("total_orders"),
        col("spend").alias("total_spent"),
        ratio("spend", "orders").alias("avg_order_value"),
        flag(col("last_purchase") < cutoff(store, months)).alias("is_churned"),
    )


def _churn_counts() -> list[Column]:
    return [
        count("*").alias("total_customers"),
        F.sum("is_churned").alias("churned_customers"),
    ]


def _churn_percent() -> Column:
    return share(F.sum("is_churned"), count("*")).alias("churn_rate_percent")


def tenure_cohorts(
    spark: SparkSession, source: Source, years: int = LONG_TERM_YEARS
) -> DataFrame:
    """Compare long-term and new buyers on frequency, spend and basket size at invoice line grain.

    Each line counts as an order, so order value is revenue per line. A buyer is
    long-term if their first purchase was at least `years` before the latest invoice.
    """
    return _compare_tenures(open_store(spark, source), years, orders="line_count")


def tenure_cohorts_by_invoice(
    spark: SparkSession, source: Source, years: int = LONG_TERM_YEARS
) -> DataFrame:
    """Compute `tenure_cohorts` at invoice grain, giving actual order values and basket sizes."""
    return _compare_tenures(open_store(spark, source), years, orders="orders")


def tenure_revenue_uplift(
    spark: SparkSession, source: Source, years: int = LONG_TERM_YEARS
) -> DataFrame:
    """Return one row with the percentage uplift in average spend of long-term over new buyers."""

    def get_avg_spend(cohort: str) -> Column:
        return F.max(when(col("customer_type") == cohort, col("avg_spending")))

    return tenure_cohorts(spark, source, years).agg(
        get_avg_spend(LONG_TERM).alias("long_term_spending"),
        get_avg_spend(NEW).alias("new_spending"),
        percent(
            get_avg_spend(LONG_TERM) - get_avg_spend(NEW), get_avg_spend(NEW)
        ).alias("uplift_percent"),
    )


def _compare_tenures(store: Store, years: int, orders: str) -> DataFrame:
    is_long_term = col("first_purchase") <= cutoff(store, 12 * years)
    buyers = filter_buyers(line_activity(store)).withColumns(
        {
            "customer_type": when(is_long_term, LONG_TERM).otherwise(NEW),
            "order_value": ratio("spend", orders),
            "basket_size": ratio("units", orders),
        }
    )
    return buyers.groupBy("customer_type").agg(
        rounded_mean(orders).alias("avg_order_count"),
        rounded_mean("spend").alias("avg_spending"),
        rounded_mean("order_value").alias("avg_order_value"),
        rounded_mean("basket_size").alias("avg_basket_size"),
    )


def churn_rate_history(
    spark: SparkSession, source: Source, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return the month-end churn rate and new and reactivated buyers for each month with sales.

    A buyer churns `months` after an active month unless they buy again by then, and is reactivated
    by their next invoice. Cumulative sums of these events give each month's totals without
    cross joining customers and months.
    """
    month = col("month")
    buyer_window = Window.partitionBy("customer_id").orderBy("month")
    activity = _active_months(open_store(spark, source)).withColumns(
        {
            "previous": lag("month").over(buyer_window),
            "following": lead("month").over(buyer_window),
        }
    )
    purchase_event = (
        when(isnull("previous"), "first")
        .when(month - col("previous") > months, "return")
        .otherwise("repeat")
    )
    churn_event = when(
        isnull("following") | (col("following") - month > months), "lapse"
    )
    events = activity.select(
        stack(lit(2), month, purchase_event, month + months, churn_event).alias(
            "month", "event"
        )
    )
    monthly_counts = events.groupBy("month").agg(
        *[
            count_if(col("event") == event).alias(event)
            for event in ("first", "return", "repeat", "lapse")
        ]
    )

    # There is only one row per calendar month, so the unpartitioned window is small.
    cumulative_window = Window.orderBy("month")
    running_totals = monthly_counts.withColumns(
        {
            "buyers_to_date": F.sum("first").over(cumulative_window),
            "churned_buyers": F.sum(col("lapse") - col("return")).over(
                cumulative_window
            ),
        }
    )
    return running_totals.filter(
        col("first") + col("return") + col("repeat") > 0
    ).select(
        month_start("month").alias("month_start"),
        "buyers_to_date",
        col("first").alias("new_buyers"),
        "churned_buyers",
        col("return").alias("won_back"),
        share("churned_buyers", "buyers_to_date").alias("churn_rate_percent"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention and cumulative value per customer by first-purchase month."""
    cohort_activity = (
        _active_months(open_store(spark, source))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("billed").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_activity.select(
        month_start("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        share("active_customers", cohort_size).alias("retention_percent"),
        "revenue",
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def _active_months(store: Store) -> DataFrame:
    """Aggregate invoices by known customer and month, bounding the size of per-customer windows."""
    return (
        dated_invoices(store)
        .groupBy("customer_id", month_number("invoice_date").alias("month"))
        .agg(F.sum("total").alias("billed"))
        .join(store["store_customer"].select("customer_id"), "customer_id")
    )
