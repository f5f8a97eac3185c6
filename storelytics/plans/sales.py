"""Sales metrics from invoice lines: revenue is price times quantity, and duplicate lines count.

Lines are the largest table, so only their ids and numeric columns are shuffled. Names are joined
after aggregation.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from storelytics.functions.money import line_revenue, money_sum
from storelytics.operators.skew import with_salt
from storelytics.plans.catalog import genre_names, track_ids, tracks_with_parents
from storelytics.plans.labels import in_market, normalize_labels
from storelytics.plans.links import join_parent, get_foreign_key_salt_plan
from storelytics.plans.sharing import pin, shareable, override_plan
from storelytics.sources.schemas import (
    INVOICE_CUSTOMER,
    LINE_INVOICE,
    LINE_TRACK,
    TRACK_GENRE,
)
from storelytics.sources.store import Store

HOME_MARKET = "USA"


def priced_lines(store: Store) -> DataFrame:
    """Return all invoice lines with a `revenue` column."""
    return store["invoice_line"].withColumn("revenue", line_revenue())


def track_lines(store: Store, *parents: str, how: str = "inner") -> DataFrame:
    """Join priced lines to the id columns of tracks that have the given parents."""
    return join_parent(
        store, LINE_TRACK, priced_lines(store), track_ids(store, *parents), how
    )


def join_invoices(
    store: Store, lines: DataFrame, invoices: DataFrame, *columns: str
) -> DataFrame:
    """Filter `lines` to those matching `invoices` and add the given invoice columns.

    Apply this join last, since it co-locates an invoice's lines for map-side aggregation.
    """
    headers = invoices.select("invoice_id", *columns)
    return join_parent(
        store, LINE_INVOICE, lines, headers, "inner" if columns else "left_semi"
    )


def sales_totals() -> list[Column]:
    """Return aggregate expressions that sum `revenue` and `quantity` over lines or subtotals."""
    return [money_sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")]


def lines_checksum() -> Column:
    """Return an order-independent aggregate checksum of the lines' tracks, prices and quantities."""
    line_json = to_json(struct("track_id", "unit_price", "quantity"))
    return F.sum(xxhash64(line_json).cast("decimal(20)"))


def invoices_for_customers(store: Store, customers: DataFrame) -> DataFrame:
    """Return the invoices of the given customers."""
    customer_ids = customers.select("customer_id")
    return join_parent(
        store, INVOICE_CUSTOMER, store["invoice"], customer_ids, "left_semi"
    )


def market_invoices(store: Store, market: str) -> DataFrame:
    """Return the invoices of customers who live in `market`, regardless of billing address."""
    return invoices_for_customers(
        store, store["store_customer"].filter(in_market(store, market))
    )


def invoices_with_country(store: Store) -> DataFrame:
    """Return invoices that have a matching customer, with the customer's home `country`."""
    customers = store["store_customer"].select("customer_id", "country")
    return join_parent(
        store,
        INVOICE_CUSTOMER,
        store["invoice"],
        normalize_labels(store, customers, "country"),
    )


def track_totals(store: Store, invoices: DataFrame) -> DataFrame:
    """Sum revenue and quantity per track for the given invoices.

    Reports join the catalogue to these totals, where a best-seller is no longer a hot key.
    """
    lines = join_invoices(store, priced_lines(store), invoices)
    return lines.groupBy("track_id").agg(*sales_totals())


@shareable
def genre_lines(store: Store) -> DataFrame:
    """Return sales by invoice and genre for lines with a matching track, possibly pre-aggregated."""
    revenue = line_revenue().alias("revenue")
    lines = _lines_with_track(store)
    return lines.select(
        "invoice_line_id", "invoice_id", "genre_id", revenue, "quantity"
    )


def pin_genre_lines(*stores: Store) -> None:
    """Aggregate and materialize `genre_lines` once for stores with the same lines and tracks."""
    # The line id is only used to salt large invoices, which now have at most one row per genre.
    totals = (
        genre_lines(stores[0]).groupBy("invoice_id", "genre_id").agg(*sales_totals())
    )
    totals = totals.sortWithinPartitions("invoice_id").withColumn(
        "invoice_line_id", lit(0)
    )
    pin(stores[0], genre_lines, rows=totals)
    for store in stores[1:]:
        override_plan(store, genre_lines, rows=genre_lines(stores[0]))


def genre_totals(store: Store, invoices: DataFrame, *columns: str) -> DataFrame:
    """Sum revenue and quantity for `invoices` by genre name and the given invoice columns."""
    lines = join_invoices(store, genre_lines(store), invoices, *columns)
    return aggregate_per_genre_name(store, lines, *columns)


def aggregate_per_genre_name(
    store: Store, sales: DataFrame, *columns: str
) -> DataFrame:
    """Sum revenue and quantity by genre name and `columns`. `sales` must have a `genre_id`."""
    totals_by_id = sales.groupBy(*columns, "genre_id").agg(*sales_totals())
    named_totals = normalize_labels(
        store, totals_by_id.join(genre_names(store), "genre_id"), "genre_name"
    )
    return named_totals.groupBy(*columns, "genre_name").agg(*sales_totals())


@shareable
def genres_abroad(store: Store, market: str) -> DataFrame:
    """Sum revenue and quantity by genre name and non-null home `country`, excluding `market`."""
    international_invoices = invoices_with_country(store).filter(
        ~in_market(store, market)
    )
    return genre_totals(store, international_invoices, "country")


@shareable
def market_lines(store: Store, market: str) -> DataFrame:
    """Return the id, track, revenue and quantity of every line sold in `market`."""
    lines = join_invoices(store, store["invoice_line"], market_invoices(store, market))
    return lines.select(
        "invoice_line_id", "track_id", line_revenue().alias("revenue"), "quantity"
    )


@shareable
def market_track_totals(store: Store, market: str) -> DataFrame:
    """Sum revenue and quantity per track in `market`."""
    return market_lines(store, market).groupBy("track_id").agg(*sales_totals())


@shareable
def market_sales(store: Store, market: str, *parents: str) -> DataFrame:
    """Inner join a market's per-track totals to tracks and the given parent tables."""
    if "genre" in parents:
        # Join genres last, so that reports with and without them share the larger joins.
        sales = market_sales(
            store, market, *[name for name in parents if name != "genre"]
        )
        return join_parent(store, TRACK_GENRE, sales, genre_names(store))
    tracks = tracks_with_parents(store, *parents).drop("composer")
    return market_track_totals(store, market).join(tracks, "track_id")


@shareable
def market_revenue(store: Store, market: str) -> DataFrame:
    """Return partially aggregated market sales `revenue` with `genre_name` and `artist_name`."""
    sales = market_sales(store, market, "genre", "artist")
    return sales.select("genre_name", "artist_name", "revenue")


@shareable
def purchases(store: Store) -> DataFrame:
    """Return purchases from lines with a matching invoice and track, possibly pre-aggregated.

    Customer, album and genre ids may be null or orphaned. It is cheaper to check after aggregating.
    """
    lines = _lines_with_customer(store)
    revenue = line_revenue().alias("revenue")
    return lines.select(
        "customer_id", "track_id", "album_id", "genre_id", revenue, "quantity"
    )


@shareable
def genre_purchases(store: Store) -> DataFrame:
    """Return the `customer_id` and `genre_id` of `purchases`, possibly with duplicates."""
    lines = join_invoices(store, genre_lines(store), store["invoice"], "customer_id")
    return lines.select("customer_id", "genre_id")


@shareable
def track_spend(store: Store) -> DataFrame:
    """Sum the revenue and quantity of `purchases` per customer and track."""
    return purchases(store).groupBy("customer_id", "track_id").agg(*sales_totals())


def pin_purchases(store: Store) -> None:
    """Materialize `purchases` aggregated per customer and track, clustered by customer.

    Downstream per-customer counts and rankings can then reduce their input before the shuffle.
    Customers with very many invoices, or a very large one, are salted across several tasks.
    """
    salt_plan = Counter(get_foreign_key_salt_plan(store, INVOICE_CUSTOMER))
    if hot_invoices := get_foreign_key_salt_plan(store, LINE_INVOICE):
        invoices = store["invoice"].filter(col("invoice_id").isin(list(hot_invoices)))
        for invoice_id, customer_id in (
            invoices.select("invoice_id", "customer_id").distinct().collect()
        ):
            salt_plan[customer_id] += hot_invoices[invoice_id]
    totals = (
        with_salt(_lines_with_customer(store), "customer_id", "track_id", salt_plan)
        .repartition("customer_id", "_salt")
        .withColumn("revenue", line_revenue())
        .groupBy("customer_id", "_salt", "track_id", "album_id", "genre_id")
        .agg(*sales_totals())
    )
    pin(
        store,
        purchases,
        rows=totals.drop("_salt").sortWithinPartitions("customer_id", "track_id"),
    )
    override_plan(
        store, genre_purchases, rows=purchases(store).select("customer_id", "genre_id")
    )
    # A duplicate track id may map to two albums, producing two rows for one customer.
    if store["track"].groupBy("track_id").count().filter("count > 1").isEmpty():
        override_plan(
            store, track_spend, rows=purchases(store).drop("album_id", "genre_id")
        )


def valid_purchases(store: Store, parent: str) -> DataFrame:
    """Return lines with a matching customer, track and track `parent`, including `invoice_date`."""
    invoices = invoices_for_customers(store, store["store_customer"])
    return join_invoices(
        store, track_lines(store, parent), invoices, "customer_id", "invoice_date"
    )


def _lines_with_track(store: Store) -> DataFrame:
    """Return `track_lines` without the revenue, which costs more shuffle bytes than the price."""
    return join_parent(store, LINE_TRACK, store["invoice_line"], track_ids(store))


def _lines_with_customer(store: Store) -> DataFrame:
    return join_invoices(
        store, _lines_with_track(store), store["invoice"], "customer_id"
    )
