"""Per-customer summaries of purchase activity.

Each step aggregates before it joins: lines per invoice, then invoices per customer. Every join is
then one-to-one, regardless of the number of invoices per account or lines per invoice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from storelytics.functions.dates import subtract_months
from storelytics.functions.money import money_sum
from storelytics.plans.sales import priced_lines, sales_totals
from storelytics.plans.sharing import shareable
from storelytics.sources.store import Store

# A customer has churned after this many months without a purchase.
CHURN_MONTHS = 3


def latest_invoice_date(store: Store) -> Column:
    """Return the latest invoice date as a scalar subquery, used in place of wall-clock time."""
    return store["invoice"].agg(F.max("invoice_date")).scalar()


def cutoff(store: Store, months: int) -> Column:
    """Return the timestamp `months` calendar months before the latest invoice."""
    return subtract_months(latest_invoice_date(store), months)


def cutoff_literal(store: Store, months: int) -> Column:
    """Evaluate `cutoff` once and return it as a literal, for jobs that run several actions."""
    cutoff_expr = subtract_months(F.max("invoice_date"), months).cast("string")
    return lit(store["invoice"].agg(cutoff_expr).first()[0]).cast("timestamp_ntz")


def dated_invoices(store: Store) -> DataFrame:
    """Return invoices with a non-null date."""
    return store["invoice"].filter(col("invoice_date").isNotNull())


def aggregate_per_customer(
    store: Store, invoices: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate `invoices` per customer and inner join the result to the customer table."""
    summary = invoices.groupBy("customer_id").agg(*aggregates)
    return summary.join(store["store_customer"], "customer_id")


def invoice_line_totals(store: Store) -> DataFrame:
    """Aggregate invoice lines into `line_count`, `revenue` and `quantity` per invoice id."""
    by_invoice = priced_lines(store).groupBy("invoice_id")
    return by_invoice.agg(count("*").alias("line_count"), *sales_totals())


@shareable
def billing_activity(store: Store) -> DataFrame:
    """Return every customer with invoice header metrics, which are null if they have no invoices.

    `orders` counts invoices, `billed` sums their totals, `billed_orders` counts non-null totals.
    """
    summary = (
        store["invoice"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            count("total").alias("billed_orders"),
            money_sum("total").alias("billed"),
            F.max("invoice_date").alias("last_invoice"),
        )
    )
    customers = store["store_customer"].select(
        "customer_id", "first_name", "last_name", "country"
    )
    return customers.join(summary, "customer_id", "left")


@shareable
def line_activity(store: Store) -> DataFrame:
    """Return every customer with invoice line metrics, which are null if they have no invoices.

    `invoices` and `last_invoice` cover all invoices. `orders`, `first_purchase`, `last_purchase`,
    `line_count`, `spend` and `units` cover only those that have lines.
    """
    invoices = store["invoice"].join(invoice_line_totals(store), "invoice_id", "left")
    purchased_at = when(col("line_count").isNotNull(), col("invoice_date"))
    summary = invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        F.max("invoice_date").alias("last_invoice"),
        count("line_count").alias("orders"),
        F.min(purchased_at).alias("first_purchase"),
        F.max(purchased_at).alias("last_purchase"),
        F.sum("line_count").alias("line_count"),
        money_sum("revenue").alias("spend"),
        F.sum("quantity").alias("units"),
    )
    customers = store["store_customer"].select("customer_id", "country")
    return customers.join(summary, "customer_id", "left")


def filter_buyers(activity: DataFrame) -> DataFrame:
    """Filter `billing_activity` or `line_activity` to customers with at least one order."""
    return activity.filter(col("orders") > 0)
