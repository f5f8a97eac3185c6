"""Sales tables updated incrementally from streams of invoices and invoice lines."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date

from storelytics.functions.money import line_revenue, money_sum
from storelytics.operators.frames import run_concurrently
from storelytics.operators.skew import lookup_join
from storelytics.plans.catalog import tracks_with_parents
from storelytics.plans.sales import HOME_MARKET, market_invoices
from storelytics.reports.products import rank_genres
from storelytics.sources.ranges import build_key_filter
from storelytics.sources.scratch import materialize, new_scratch_path
from storelytics.sources.store import Store
from storelytics.sources.tables import StoredTable
from storelytics.streaming.runner import (
    TriggerConfig,
    is_batch_pending,
    merge_stream_into,
    read_stream,
)

LINE_ID = "invoice_line_id"


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain invoice counts and revenue per billing country and day in `<output>/daily_revenue`.

    The state has one row per country and day, and each batch upserts only the rows it changed.
    """
    output = output or new_scratch_path(spark, "daily-revenue")
    table = StoredTable(spark, f"{output}/daily_revenue")
    country = col("billing_country").alias("country")
    totals = (
        read_stream(spark, source, "invoice", pace)
        .groupBy(country, to_date("invoice_date").alias("sales_day"))
        .agg(
            count("*").alias("num_invoices"), money_sum("total").alias("total_revenue")
        )
        .withColumn("key", struct("country", "sales_day"))
    )

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, "key", batch=batch_id)

    return merge_stream_into(table, totals, merge_batch, output, pace).drop("key")


def stream_market_genre_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    market: str = HOME_MARKET,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a market's genre ranking in `<output>/genre_ranking`, deduplicating by line id.

    Only invoice lines are streamed. The other tables are static, so the market's invoices and the
    track-to-genre lookup are materialized once per run. Counted lines are appended to
    `<output>/counted`. That table and the market's invoices are sorted by invoice, so a batch reads
    only the id ranges it contains.
    """
    store = Store.from_folder(spark, source)
    output = output or new_scratch_path(spark, "genre-ranking")
    ranking = StoredTable(spark, f"{output}/genre_ranking")
    counted_lines = StoredTable(
        spark, f"{output}/counted", ordered_by=["invoice_id", LINE_ID]
    )

    @cache
    def load_static_lookups() -> list[DataFrame]:
        invoices = (
            market_invoices(store, market).select("invoice_id").orderBy("invoice_id")
        )
        genres = tracks_with_parents(store, "genre", "artist").select(
            "track_id", "genre_name"
        )
        return run_concurrently(
            spark, [partial(materialize, df) for df in (invoices, genres)]
        )

    def aggregate_sales(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(
            F.sum("line_count").alias("line_count"),
            money_sum("total_revenue").alias("total_revenue"),
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        invoices, genres = load_static_lookups()
        if is_batch_pending(counted_lines, batch_id):
            key_filter = build_key_filter(batch_df, "invoice_id")
            lines = lookup_join(
                batch_df, key_filter(invoices), "invoice_id", LINE_ID, "left_semi"
            )
            lines = lines.distinct()
            if counted_lines.exists:
                lines = lines.join(
                    key_filter(counted_lines.read()), LINE_ID, "left_anti"
                )
            counted_lines.append(
                lines.withColumn("batch", lit(batch_id)), batch=batch_id
            )

        new_lines = (
            counted_lines.read()
            .filter(col("batch") == batch_id)
            .withColumn("line_count", lit(1))
        )
        sales = aggregate_sales(new_lines, "track_id").join(genres, "track_id")
        if ranking.exists:
            sales = sales.unionByName(ranking.read(), allowMissingColumns=True)
        ranking.replace(
            rank_genres(aggregate_sales(sales, "genre_name")), batch=batch_id
        )

    line_stream = read_stream(spark, source, "invoice_line", pace).select(
        LINE_ID, "invoice_id", "track_id", line_revenue().alias("total_revenue")
    )
    return merge_stream_into(ranking, line_stream, merge_batch, output, pace)
