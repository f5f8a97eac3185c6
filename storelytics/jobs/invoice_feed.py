"""Validate the invoice correction feed and upsert it into the invoice table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, when

from storelytics.functions.text import parse_amount, parse_timestamp
from storelytics.operators.frames import run_concurrently
from storelytics.operators.ranking import top_per_group
from storelytics.sources.arrivals import IncrementalSource
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

STATUS_OK = "ok"


def invoice_feed_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Route each feed record to the `accepted` or `quarantine` table and return its status.

    Accepted records are cast to the invoice column types. Rejected records are stored unchanged,
    with the first validation error: `missing_id`, `bad_date` or `bad_total`. Parsing is strict:
    values are never trimmed or inferred.
    """
    output = output or new_scratch_path(spark, "feed-validation")
    valid_df, invalid_df = split_feed(open_store(spark, source))
    accepted, quarantine = run_concurrently(
        spark,
        [
            partial(
                StoredTable(spark, f"{output}/accepted").replace, valid_df.distinct()
            ),
            partial(
                StoredTable(spark, f"{output}/quarantine").replace,
                invalid_df.distinct(),
            ),
        ],
    )
    id_cols = ["feed_id", "invoice_id", "customer_id"]
    accepted_df = accepted.read().select(
        *id_cols, "invoice_date", "total", lit(STATUS_OK).alias("status")
    )
    return accepted_df.unionByName(
        quarantine.read().select(*id_cols, "status"), allowMissingColumns=True
    )


def invoice_feed_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each invoice's latest valid feed record into the `invoice` table and return the table.

    `action` shows whether an invoice was inserted, updated or kept. Each stored row tracks its
    source `feed_id`, so duplicate or stale feed records have no effect. Only changed invoices and
    those added to the store since the last run are written. Invalid records accumulate in
    `quarantine`.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "feed-upsert")
    valid_df, invalid_df = split_feed(store)
    quarantine = StoredTable(spark, f"{output}/quarantine")
    invoice_table, _ = run_concurrently(
        spark,
        [
            partial(_backfill_invoice_table, store, output),
            partial(quarantine.upsert, invalid_df.distinct(), "feed_id"),
        ],
    )

    latest_df = top_per_group(valid_df, "invoice_id", [desc("feed_id")], 1)
    existing_df = invoice_table.read_matching(valid_df, "invoice_id").withColumnRenamed(
        "feed_id", "applied"
    )
    action = when(col("action") != "inserted", "updated").otherwise("inserted")
    changes_df = (
        latest_df.join(
            existing_df.select("invoice_id", "action", "applied"), "invoice_id", "left"
        )
        .filter(isnull("applied") | (col("feed_id") > col("applied")))
        .withColumn("action", action)
    )
    return invoice_table.upsert(changes_df, "invoice_id").read().drop("feed_id")


def _backfill_invoice_table(store: Store, output: str) -> StoredTable:
    """Backfill `<output>/invoice` with missing invoices from the store and return the table."""
    table = StoredTable(store.spark, f"{output}/invoice")
    increment = IncrementalSource(store, "invoice", f"{output}/invoice_files")
    default_cols = {"action": lit("kept"), "feed_id": lit(None).cast("bigint")}
    if table.exists:
        existing_df = table.read_matching(increment.rows, "invoice_id")
        new_df = increment.rows.join(
            existing_df, "invoice_id", "left_anti"
        ).withColumns(default_cols)
        # If a feed record arrived before its invoice, reclassify the insert as an update.
        updated_df = existing_df.filter("action = 'inserted'").withColumn(
            "action", lit("updated")
        )
        table.upsert(new_df.unionByName(updated_df), "invoice_id")
    else:
        table.replace(store["invoice"].withColumns(default_cols))
    increment.mark_seen()
    return table


def split_feed(store: Store) -> tuple[DataFrame, DataFrame]:
    """Split the feed into parsed valid records and invalid records with their error `status`."""
    parsed_cols = {
        "invoice_date": parse_timestamp("invoice_date"),
        "total": parse_amount("total"),
    }
    status = (
        when(isnull("invoice_id"), "missing_id")
        .when(
            isnotnull("invoice_date") & isnull(parsed_cols["invoice_date"]), "bad_date"
        )
        .when(isnotnull("total") & isnull(parsed_cols["total"]), "bad_total")
        .otherwise(STATUS_OK)
    )
    feed = store["invoice_feed"].withColumn("status", status)
    is_valid = col("status") == STATUS_OK
    return feed.filter(is_valid).drop("status").withColumns(parsed_cols), feed.filter(
        ~is_valid
    )
