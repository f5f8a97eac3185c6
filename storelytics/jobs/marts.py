"""Data marts for dashboards and marketing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    grouping_id,
    isnotnull,
    row_number,
    struct,
    when,
    year,
)

from storelytics.functions import flag, zero_if_null
from storelytics.functions.money import to_money, money_sum, money_sum_or_zero
from storelytics.plans.activity import CHURN_MONTHS, billing_activity
from storelytics.plans.catalog import genre_names
from storelytics.plans.labels import normalize_labels
from storelytics.plans.sales import join_invoices, sales_totals, track_lines
from storelytics.reports.retention import is_inactive
from storelytics.session import scaled_partition_sizes
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

DIMENSIONS = ["country", "genre_name", "sales_year"]


def dashboard_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return a sales cube by customer country, genre and year, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for country, 2 for
    genre and 1 for year. Invoice and buyer counts are exact. A distinct count would shuffle the
    lines once per grouping set, so each invoice and buyer is instead counted in exactly one cell
    per subtotal, which makes the counts additive.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "dashboards")
    with scaled_partition_sizes(spark, store["invoice_line"].count()):
        cube = _with_subtotals(_cube_cells(store))
        return StoredTable(spark, f"{output}/dashboard_cube").replace(cube).read()


def _with_subtotals(cells: DataFrame) -> DataFrame:
    by_genre = grouping("genre_name") == 0
    by_year = grouping("sales_year") == 0
    invoice_count = when(by_genre, F.sum("invoices")).otherwise(F.sum("invoices_once"))
    buyer_count = (
        when(by_genre & by_year, F.sum("buyers"))
        .when(by_genre, F.sum("buyers_once_per_genre"))
        .when(by_year, F.sum("buyers_once_per_year"))
        .otherwise(F.sum("buyers_once"))
    )
    subtotals = cells.cube(DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        money_sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        invoice_count.alias("num_invoices"),
        buyer_count.alias("num_buyers"),
    )
    return subtotals.select("rolled_up", *subtotals.drop("rolled_up").columns)


def _cube_cells(store: Store) -> DataFrame:
    """Aggregate sales by country, genre and year, with counts additive across genres and years.

    Window partitions stay small: an invoice has at most one row per genre, and a buyer at most one
    per genre and year.
    """
    lines = track_lines(store, how="left").join(genre_names(store), "genre_id", "left")
    invoice_sales = (
        normalize_labels(store, lines, "genre_name")
        .groupBy("invoice_id", "genre_name")
        .agg(*sales_totals())
        .withColumn("once", _first_row_flag("invoice_id", by=["genre_name"]))
        .join(store["invoice"], "invoice_id")
    )
    group_cols = ["genre_name", "sales_year"]
    buyer_flags = {
        "buyers_once": _first_row_flag("customer_id", by=group_cols),
        "buyers_once_per_genre": _first_row_flag(
            "customer_id", "genre_name", by=["sales_year"]
        ),
        "buyers_once_per_year": _first_row_flag(
            "customer_id", "sales_year", by=["genre_name"]
        ),
    }
    buyer_sales = (
        invoice_sales.withColumn("sales_year", year("invoice_date"))
        .groupBy("customer_id", *group_cols)
        .agg(
            *sales_totals(),
            count("*").alias("invoices"),
            F.sum("once").alias("invoices_once"),
        )
        .withColumns(buyer_flags)
        .join(
            normalize_labels(store, store["store_customer"], "country"), "customer_id"
        )
    )
    counts = [
        F.sum(name).alias(name) for name in ("invoices", "invoices_once", *buyer_flags)
    ]
    return buyer_sales.groupBy(DIMENSIONS).agg(
        *sales_totals(), count("*").alias("buyers"), *counts
    )


def _first_row_flag(*partition_cols: str, by: list[str]) -> Column:
    """Return 1 for the first row of each window partition, ordered by `by`, and 0 otherwise."""
    return flag(
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*by)) == 1
    )


def customer_profile_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months: int = CHURN_MONTHS,
) -> DataFrame:
    """Write and return one row per customer with orders, line spend, genres and an inactive flag.

    The favourite genre is the one with the highest spend; ties are broken by the lowest genre ID.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "profiles")
    lines = track_lines(store, "genre", how="left")
    genre_sort_key = struct(-col("spend"), "genre_id", "genre_name")
    genre_stats = (
        join_invoices(store, lines, store["invoice"], "customer_id")
        .groupBy("customer_id", "genre_id")
        .agg(money_sum_or_zero("revenue").alias("spend"))
        .join(genre_names(store), "genre_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("spend").alias("spend"),
            count("genre_id").alias("genres"),
            F.min(when(isnotnull("genre_id"), genre_sort_key)).alias("favourite"),
        )
    )
    profiles = (
        billing_activity(store)
        .join(genre_stats, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            zero_if_null("orders").alias("num_orders"),
            col("last_invoice").alias("last_purchase"),
            to_money(zero_if_null("spend")).alias("total_spent"),
            zero_if_null("genres").alias("genre_count"),
            col("favourite.genre_name").alias("favourite_genre"),
            flag(is_inactive(store, months)).alias("is_inactive"),
        )
    )
    return StoredTable(spark, f"{output}/customer_profiles").replace(profiles).read()
