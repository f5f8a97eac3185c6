"""Customer tables updated incrementally from streams of invoices and profile edits.

Each batch is pre-aggregated per customer on the map side, so a hot key costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from storelytics.plans.defaults import CUSTOMER_DEFAULTS
from storelytics.plans.spells import (
    MAX_GAP_DAYS,
    invoices_to_spells,
    merge_spells,
    merge_spells_per_period,
)
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Store
from storelytics.sources.tables import StoredTable
from storelytics.streaming.runner import TriggerConfig, merge_stream_into, read_stream


def stream_buying_spells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_gap_days: int = MAX_GAP_DAYS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each customer's invoices into buying spells, stored in `<output>/spells`.

    A spell continues while invoices are at most `max_gap_days` apart. A late invoice can extend a
    spell or merge two, so each batch rewrites all spells of the customers it contains.
    """
    output = output or new_scratch_path(spark, "spells")
    table = StoredTable(spark, f"{output}/spells", ordered_by=["customer_id"])
    invoices = invoices_to_spells(read_stream(spark, source, "invoice", pace))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_spells = merge_spells_per_period(batch_df, max_gap_days)
        if table.exists:
            partial_spells = partial_spells.unionByName(
                table.read_matching(batch_df, "customer_id")
            )
        table.upsert(
            merge_spells(partial_spells, max_gap_days), "customer_id", batch=batch_id
        )

    return merge_stream_into(table, invoices, merge_batch, output, pace)


def stream_customer_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert profile edits and sign-ups into `<output>/customers`, filling nulls with defaults.

    The latest edit wins, with ties broken by highest id; undated edits sort earliest. Spark keeps
    each customer's latest edit as keyed state, so a late edit can't overwrite a newer one and the
    stored table is never read. Edits with a null `customer_id` go to `<output>/quarantine`.
    """
    output = output or new_scratch_path(spark, "customer-edits")
    initial_customers = Store.from_folder(spark, source)["store_customer"]
    initial_customers = initial_customers.withColumn(
        "last_edit_id", lit(None).cast("bigint")
    )
    table = StoredTable(spark, f"{output}/customers")
    table.create_if_absent(initial_customers.fillna(CUSTOMER_DEFAULTS))
    quarantine = StoredTable(spark, f"{output}/quarantine")

    edits = read_stream(spark, source, "customer_edit", pace)
    order_cols = ["edited_at", "edit_id"]
    edit_struct = struct(*order_cols, *edits.drop(*order_cols).columns)
    invalid_edit_id = when(isnull("customer_id"), col("edit_id"))
    latest_edits = edits.groupBy("customer_id", invalid_edit_id).agg(
        F.max(edit_struct).alias("edit")
    )

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        quarantine.upsert(updates.filter(isnull("customer_id")), "edit_id")
        records = updates.filter(isnotnull("customer_id")).fillna(CUSTOMER_DEFAULTS)
        records = records.withColumnRenamed("edit_id", "last_edit_id")
        table.upsert(records, "customer_id", batch=batch_id)

    return merge_stream_into(
        table,
        latest_edits.select("edit.*").select(edits.columns),
        merge_batch,
        output,
        pace,
    )
