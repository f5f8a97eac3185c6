"""Write a deduplicated copy of the customer, invoice and invoice line tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    when,
)

from storelytics.functions import zero_if_null
from storelytics.functions.money import line_revenue, money_sum
from storelytics.operators.frames import run_concurrently, repeat_rows
from storelytics.operators.skew import lookup_join
from storelytics.plans.sales import lines_checksum
from storelytics.reports.quality import duplicate_customer_groups
from storelytics.sources.schemas import BILLING_ADDRESS
from storelytics.sources.scratch import materialize, new_scratch_path
from storelytics.sources.spreadsheet import ExportFolder
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable


def dedupe_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write deduplicated customers, invoices and lines, and summarize the retained invoices.

    Identical lines are collapsed into one. Each group in `duplicate_customer_groups` keeps its
    master account, and the other accounts' invoices are reassigned to it. Invoices with a non-null
    customer and timestamp are then duplicates if they match on everything but their ID and have
    the same line items. The invoice with the lowest ID is retained.

    The three tables are written to `output`, which must differ from the source and can itself be
    used as a report source. Removed rows are written unchanged, with a `reason`, to
    `quarantine/<table>`. `replacements/<table>` maps each removed customer or invoice ID to the
    retained ID. The job fails unless retained and removed row counts sum to the input count.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "deduplicated-store")
    customers_df = store["store_customer"]
    line_columns = store["invoice_line"].columns
    lines_df = materialize(store["invoice_line"].groupBy(line_columns).count())
    duplicate_customers_df = duplicate_customer_groups(spark, store).filter(
        "customer_id != master_id"
    )
    customer_map_df = materialize(
        duplicate_customers_df.selectExpr("customer_id", "master_id AS replaced_by")
    )
    invoices_df = _mark_duplicate_invoices(store, customer_map_df, lines_df)
    retained_df = invoices_df.filter("replaced_by IS NULL")
    resent_df = invoices_df.filter("replaced_by IS NOT NULL")
    invoice_map_df = materialize(resent_df.select("invoice_id", "replaced_by"))

    def add_reason(reason: str, df: DataFrame, name: str) -> DataFrame:
        return df.select(*store[name].columns, lit(reason).alias("reason"))

    join_resent = partial(
        lookup_join, lines_df, invoice_map_df, "invoice_id", "invoice_line_id"
    )
    duplicate_lines_df = repeat_rows(
        lines_df.filter("count > 1"), col("count") - 1, "copy"
    )
    raw_resent_df = resent_df.withColumn("customer_id", col("former_customer_id"))
    results = {
        "store_customer": (
            customers_df.join(customer_map_df, "customer_id", "left_anti"),
            add_reason(
                "repeated_account",
                customers_df.join(customer_map_df, "customer_id"),
                "store_customer",
            ),
            customer_map_df,
        ),
        "invoice": (
            retained_df,
            add_reason("resent_order", raw_resent_df, "invoice"),
            invoice_map_df,
        ),
        "invoice_line": (
            join_resent("left_anti"),
            add_reason("copied_line", duplicate_lines_df, "invoice_line").union(
                add_reason("resent_order", join_resent("left_semi"), "invoice_line")
            ),
            None,
        ),
    }
    run_concurrently(
        spark,
        [
            partial(_write_and_reconcile, store, output, name, *results[name])
            for name in results
        ],
    )
    id_columns = "invoice_id", "customer_id", "former_customer_id"
    return retained_df.select(*id_columns, "times_sent", "line_count", "line_revenue")


def _mark_duplicate_invoices(
    store: Store, customer_map_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Remap invoices to master customer IDs and set `replaced_by` on duplicate invoices."""
    line_stats_df = lines_df.groupBy("invoice_id").agg(
        count("*").alias("line_count"),
        money_sum(line_revenue()).alias("line_revenue"),
        lines_checksum().alias("digest"),
    )
    customer_id = col("customer_id")
    id_updates = {
        "former_customer_id": customer_id,
        "customer_id": coalesce("replaced_by", customer_id),
    }
    date = col("invoice_date").cast("string")
    key_fields = struct(
        customer_id, date, *BILLING_ADDRESS, "total", *line_stats_df.columns[1:]
    )
    dedupe_key = when(
        customer_id.isNotNull() & date.isNotNull(), sha2(to_json(key_fields), 256)
    )
    invoices_df = materialize(
        lookup_join(
            store["invoice"], customer_map_df, "customer_id", "invoice_id", "left"
        )
        .withColumns(id_updates)
        .join(line_stats_df, "invoice_id", "left")
        .withColumn("order", dedupe_key)
    )
    duplicates_df = (
        invoices_df.filter(isnotnull("order"))
        .groupBy("order")
        .agg(F.min("invoice_id").alias("first_id"), count("*").alias("times_sent"))
        .filter("times_sent > 1")
    )
    return lookup_join(
        invoices_df, materialize(duplicates_df), "order", "invoice_id", "left"
    ).withColumns(
        {
            "replaced_by": nullif("first_id", "invoice_id"),
            "times_sent": coalesce("times_sent", lit(1)),
            "line_count": zero_if_null("line_count"),
        }
    )


def _write_and_reconcile(
    store: Store,
    output: str,
    name: str,
    remaining: DataFrame,
    removed: DataFrame,
    replacements: DataFrame | None,
) -> None:
    spark, source_df = store.spark, store[name]
    target = ExportFolder(spark, f"{output}/{name}.parquet", "parquet")
    target.replace(remaining.select(source_df.columns))
    quarantine = StoredTable(spark, f"{output}/quarantine/{name}").replace(removed)
    if replacements is not None:
        StoredTable(spark, f"{output}/replacements/{name}").replace(replacements)
    num_input = source_df.count()
    num_retained = target.read().count()
    num_removed = quarantine.read().count()
    if num_retained + num_removed != num_input:
        raise RuntimeError(
            f"of {num_input} rows of {name}, {num_retained} remain and {num_removed} were removed"
        )
