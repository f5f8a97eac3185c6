"""Weekly genre rankings, published as invoices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, isnotnull, isnull, lit, rank

from storelytics.functions.money import money_sum_or_zero
from storelytics.plans.catalog import genre_names, track_ids
from storelytics.plans.links import join_parent
from storelytics.plans.sales import priced_lines
from storelytics.session import scaled_partition_sizes
from storelytics.sources.ranges import build_key_filter
from storelytics.sources.schemas import LINE_TRACK
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Store
from storelytics.sources.tables import StoredTable
from storelytics.streaming.runner import (
    TriggerConfig,
    append_batch,
    cached,
    merge_stream_into,
    read_stream,
)
from storelytics.streaming.windows import WindowedSums, SlidingWindows


def stream_trending_genres(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    weeks: int = 4,
    grace_days: int = 7,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Rank genre names by revenue, with invoice counts, in windows of `weeks` starting each Monday.

    A window's ranking is appended to `<output>/closed` once an invoice dated more than `grace_days`
    after the window's end arrives, and is immutable there. Late invoices go to `<output>/late`, one
    row per genre and missed window, and undated invoices go to `<output>/quarantine`. Only windows
    in `<output>/open` are updated. Returns the open, closed and late totals, summed and re-ranked.
    """
    store = Store.from_folder(spark, source)
    output = output or new_scratch_path(spark, "genre-charts")
    quarantine = StoredTable(spark, f"{output}/quarantine")
    measure_cols = ["num_invoices", "total_revenue"]
    windows = SlidingWindows(weeks, grace_days)
    genre_totals = WindowedSums(
        spark, output, windows, ["genre_name"], measure_cols, _with_genre_rank
    )
    num_lines = store["invoice_line"].count()

    def merge_batch(invoices: DataFrame, batch_id: int) -> None:
        append_batch(quarantine, invoices.filter(isnull("invoice_date")), batch_id)
        dated_invoices = invoices.select("invoice_id", "invoice_date").filter(
            isnotnull("invoice_date")
        )
        # Micro-batches use the streaming query's cloned session, so configure both sessions.
        with scaled_partition_sizes(spark, num_lines), scaled_partition_sizes(
            invoices.sparkSession, num_lines
        ):
            sales = dated_invoices.join(
                _genre_sales(store, dated_invoices), "invoice_id", "left"
            )
            with cached(sales):
                genre_totals.add(sales, "invoice_date", batch_id)

    merge_stream_into(
        genre_totals.open,
        read_stream(spark, source, "invoice", pace),
        merge_batch,
        output,
        pace,
    )
    return genre_totals.totals()


def _genre_sales(store: Store, invoices: DataFrame) -> DataFrame:
    """Return revenue per invoice and genre name, reading only lines in the invoices' id ranges."""
    lines = priced_lines(store).transform(build_key_filter(invoices, "invoice_id"))
    return (
        join_parent(store, LINE_TRACK, lines, track_ids(store))
        .join(genre_names(store), "genre_id")
        .groupBy("invoice_id", "genre_name")
        .agg(money_sum_or_zero("revenue").alias("total_revenue"))
        .withColumn("num_invoices", lit(1).cast("long"))
    )


def _with_genre_rank(charts: DataFrame) -> DataFrame:
    # Partitions are small: each window has one row per genre.
    by_revenue = Window.partitionBy("window_start").orderBy(desc("total_revenue"))
    return charts.withColumn("genre_rank", rank().over(by_revenue).cast("long"))
