"""Optional bucketing of the two largest tables, for stores that are queried repeatedly."""

from __future__ import annotations

from storelytics.session import shuffle_partitions
from storelytics.sources.store import Store


def bucket_sales(store: Store, database: str, num_buckets: int | None = None) -> Store:
    """Save invoices and invoice lines as new tables in `database`, bucketed by invoice id.

    On the returned store, lines are aggregated per invoice and joined to invoices without a
    shuffle. This removes the largest shuffle in the market, churn and lifetime reports. Each bucket
    is read by one task, so avoid this if the lines are heavily skewed toward a single invoice.
    """
    spark = store.spark
    num_buckets = num_buckets or shuffle_partitions(spark)
    tables = {}
    for name in ("invoice", "invoice_line"):
        partitioned_df = store[name].repartition(num_buckets, "invoice_id")
        writer = partitioned_df.write.bucketBy(num_buckets, "invoice_id").sortBy(
            "invoice_id"
        )
        writer.saveAsTable(f"{database}.{name}", format="parquet")
        tables[name] = spark.table(f"{database}.{name}")
    return store.replacing(**tables)
