"""Join invoice lines to their invoices when the two arrive in separate streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from storelytics.functions.money import line_revenue
from storelytics.operators.skew import lookup_join, get_join_salt_plan
from storelytics.sources.ranges import build_key_filter
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.tables import StoredTable
from storelytics.streaming.runner import (
    TriggerConfig,
    cached,
    is_batch_pending,
    merge_stream_into,
    read_stream,
)

LINE_ID = "invoice_line_id"
LINE_COLUMNS = [LINE_ID, "invoice_id", "track_id", "revenue"]
HEADER_COLUMNS = ["customer_id", "invoice_date", "billing_country"]
SALE_COLUMNS = [LINE_ID, "invoice_id", "track_id", *HEADER_COLUMNS, "revenue"]


def stream_invoice_line_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each line to `<output>/sales` exactly once, when both it and its invoice have arrived.

    Either side may arrive first, with unbounded delay. A stream-stream join would therefore keep
    every line in state indefinitely, and couldn't split a skewed invoice. Instead, headers are
    appended to `<output>/invoices` and lines that precede their header to `<output>/early_lines`.
    All three tables are sorted by invoice, so a batch reads only the id ranges it contains.
    """
    output = output or new_scratch_path(spark, "line-match")
    invoices = StoredTable(spark, f"{output}/invoices", ordered_by=["invoice_id"])
    sales, early_lines = (
        StoredTable(spark, f"{output}/{name}", ordered_by=["invoice_id", LINE_ID])
        for name in ("sales", "early_lines")
    )
    headers = read_stream(spark, source, "invoice", pace).select(
        "invoice_id", *HEADER_COLUMNS
    )
    lines = read_stream(spark, source, "invoice_line", pace).withColumn(
        "revenue", line_revenue()
    )
    combined_stream = lines.select(LINE_COLUMNS).unionByName(
        headers, allowMissingColumns=True
    )
    is_line = isnotnull(LINE_ID)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(invoices, batch_id):
            invoices.append(
                batch_df.filter(~is_line).select(headers.columns), batch=batch_id
            )

        key_filter = build_key_filter(batch_df, "invoice_id")
        stored_headers = key_filter(invoices.read()).withColumn("is_matched", lit(True))
        pending_lines = batch_df.filter(is_line).select(LINE_COLUMNS)
        if early_lines.exists:
            pending_lines = pending_lines.unionByName(key_filter(early_lines.read()))
        salt_plan = get_join_salt_plan(pending_lines, stored_headers, "invoice_id")
        joined = lookup_join(
            pending_lines.distinct(),
            stored_headers,
            "invoice_id",
            LINE_ID,
            "left",
            salt_plan,
        )

        def append_new_lines(table: StoredTable, df: DataFrame) -> None:
            if table.exists:
                df = df.join(key_filter(table.read()), LINE_ID, "left_anti")
            if is_batch_pending(table, batch_id):
                table.append(df, batch=batch_id)

        with cached(joined):
            append_new_lines(sales, joined.filter("is_matched").select(SALE_COLUMNS))
            append_new_lines(
                early_lines, joined.filter(isnull("is_matched")).select(LINE_COLUMNS)
            )

    merge_stream_into(
        early_lines,
        combined_stream.filter(isnotnull("invoice_id")),
        merge_batch,
        output,
        pace,
    )
    return sales.read()
