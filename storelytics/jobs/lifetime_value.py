"""Incrementally update the customer lifetime value table without recomputing its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from storelytics.functions import flag
from storelytics.functions.money import to_money, money_sum
from storelytics.operators.frames import run_concurrently, union_all
from storelytics.plans.activity import CHURN_MONTHS, cutoff_literal
from storelytics.plans.sales import priced_lines
from storelytics.sources.arrivals import IncrementalSource
from storelytics.sources.ranges import build_key_filter
from storelytics.sources.scratch import materialize, new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable


class LifetimeValueTable:
    """Running totals per customer in `<output>/totals`, updated by sequential invoice loads.

    Each load appends per-invoice deltas to `<output>/ledger`, then merges the new entries into the
    totals. Both tables record their last load ID, so the next load recovers from a failure between
    the two steps without double counting.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._ledger = StoredTable(spark, f"{output}/ledger", ordered_by=["invoice_id"])
        self._totals = StoredTable(
            spark, f"{output}/totals", ordered_by=["customer_id"]
        )

    @property
    def exists(self) -> bool:
        return self._ledger.exists

    def read(self) -> DataFrame:
        """Return the per-customer totals, including the `undated_orders` count."""
        return self._totals.read()

    def load(self, store: Store, invoices: DataFrame) -> None:
        """Add `invoices` to the totals using their current lines in `store`.

        Invoices without lines are skipped. Previously loaded invoices add only their revenue delta.
        """
        load_id = self._ledger.notes.get("load", 0) + 1
        entries = self._gains(store, invoices).withColumn("load", lit(load_id))
        self._ledger.append(entries, load=load_id)

        pending_df = self._ledger.read().filter(
            col("load") > self._totals.notes.get("load", 0)
        )
        partial_totals = pending_df.selectExpr(
            "customer_id",
            "invoice_date AS first_purchase",
            "invoice_date AS last_purchase",
            "orders AS total_orders",
            "revenue AS total_spent",
            "IF(invoice_date IS NULL, orders, 0) AS undated_orders",
        )
        if self._totals.exists:
            partial_totals = partial_totals.unionByName(
                self._totals.read_matching(pending_df, "customer_id")
            )
        self._totals.upsert(_add_up(partial_totals), "customer_id", load=load_id)

    def _gains(self, store: Store, invoices: DataFrame) -> DataFrame:
        """Compute the ledger deltas: one order per new invoice, plus any change in revenue."""
        invoices = invoices.select("invoice_id", "customer_id", "invoice_date")
        invoices = invoices.filter(isnotnull("customer_id"))
        lines = priced_lines(store)
        if not self._ledger.exists:
            return invoices.join(_revenue_by_invoice(lines), "invoice_id").withColumn(
                "orders", lit(1)
            )

        invoices = materialize(invoices)
        key_filter = build_key_filter(invoices, "invoice_id")
        ledger_totals = key_filter(self._ledger.read()).groupBy("invoice_id")
        ledger_totals = ledger_totals.agg(
            money_sum("revenue").alias("booked"), count("*").alias("entries")
        )
        is_new = isnull("entries")
        revenue = col("revenue")
        revenue_delta = coalesce(revenue - col("booked"), revenue, -col("booked"))
        return (
            invoices.join(_revenue_by_invoice(key_filter(lines)), "invoice_id")
            .join(ledger_totals, "invoice_id", "left")
            .filter(is_new | ~revenue.eqNullSafe(col("booked")))
            .filter(is_new | isnull("booked") | (revenue_delta != 0))
            .withColumn("revenue", to_money(revenue_delta))
            .withColumn("orders", flag(is_new))
        )


def _revenue_by_invoice(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_id").agg(money_sum("revenue").alias("revenue"))


def _add_up(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("total_orders").alias("total_orders"),
        money_sum("total_spent").alias("total_spent"),
        F.sum("undated_orders").alias("undated_orders"),
    )


def lifetime_value_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months: int = CHURN_MONTHS,
) -> DataFrame:
    """Merge new invoices and late-arriving lines into the lifetime value table and return it.

    The first run loads the history before the churn cutoff, then merges in the last `months`
    months. Later runs read only new files and reprocess the invoice ID ranges they affect, which
    picks up both late-arriving invoices and late-arriving lines. `action` is `kept` for customers
    with only pre-cutoff or undated invoices, `inserted` for those with only later invoices, and
    `updated` for those with both. Like the churn flag, it depends on the cutoff and is therefore
    computed at read time.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "lifetime-value")
    table = LifetimeValueTable(spark, output)
    increments = [
        IncrementalSource(store, name, f"{output}/{name}_files")
        for name in ("invoice", "invoice_line")
    ]
    invoices = store["invoice"]
    invoice_date = col("invoice_date")
    cutoff = cutoff_literal(store, months)
    if table.exists:
        affected_ids = union_all(
            increment.rows.select("invoice_id") for increment in increments
        )
        table.load(
            store, invoices.transform(build_key_filter(affected_ids, "invoice_id"))
        )
    else:
        table.load(
            store, invoices.filter(invoice_date.isNull() | (invoice_date < cutoff))
        )
        table.load(store, invoices.filter(invoice_date >= cutoff))
    run_concurrently(spark, [increment.mark_seen for increment in increments])

    has_history = (col("undated_orders") > 0) | (col("first_purchase") < cutoff)
    upsert_action = when(has_history, "updated").otherwise("inserted")
    action = when(col("last_purchase") >= cutoff, upsert_action).otherwise("kept")
    return (
        table.read()
        .join(store["store_customer"], "customer_id", "left_semi")
        .withColumns(
            {"is_churned": flag(col("last_purchase") < cutoff), "action": action}
        )
        .drop("undated_orders")
    )
