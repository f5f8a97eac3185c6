"""Point-in-time buyer features and subsequent outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when

from storelytics.functions.dates import subtract_months
from storelytics.functions.money import money_sum_or_zero
from storelytics.plans.activity import dated_invoices, aggregate_per_customer
from storelytics.sources.store import Store


def buyer_snapshot(store: Store, cutoff: Column) -> DataFrame:
    """Return one row per customer with an invoice before `cutoff`, including their `country`.

    `later_orders` and `later_spend` are outcomes on or after `cutoff`. All other columns use only
    earlier invoices, so they can be used as features without target leakage.
    """
    date = col("invoice_date")
    before_cutoff = date < cutoff

    def sum_spend(condition: Column) -> Column:
        return money_sum_or_zero(when(condition, col("total")))

    measures = {
        "recency_days": datediff(cutoff, F.max(when(before_cutoff, date))),
        "tenure_days": datediff(cutoff, F.min(date)),
        "orders": count_if(before_cutoff),
        "spend": sum_spend(before_cutoff),
        "year_spend": sum_spend(before_cutoff & (date >= subtract_months(cutoff, 12))),
        "later_orders": count_if(~before_cutoff),
        "later_spend": sum_spend(~before_cutoff),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    buyers = aggregate_per_customer(store, dated_invoices(store), *agg_exprs).filter(
        "orders > 0"
    )
    return buyers.select("customer_id", "country", *measures)
