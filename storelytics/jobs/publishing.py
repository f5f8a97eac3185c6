"""Publish the store to the catalog for use by all sessions, and maintain the published tables."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit, when

from storelytics.functions.dates import month_number
from storelytics.operators.frames import run_concurrently, create_small_df, union_all
from storelytics.plans.activity import latest_invoice_date
from storelytics.plans.defaults import CUSTOMER_DEFAULTS, TRACK_DEFAULTS
from storelytics.plans.links import join_parent
from storelytics.plans.sales import HOME_MARKET
from storelytics.reports.products import MARKET_SALES_VIEW
from storelytics.sources.catalog import Database, sql_equals, quote_identifier
from storelytics.sources.schemas import LINE_INVOICE, RELEASE_YEAR, STORE_TABLES
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store

DEFAULTS = {"store_customer": CUSTOMER_DEFAULTS, "track": TRACK_DEFAULTS}
# Tables in DEFAULTS are partitioned by whether a row arrived 'complete' or 'incomplete', so a
# repair doesn't rewrite complete rows and readers can still identify the rows that were filled.
DELIVERED = "delivered"

# Pre-join the track dimensions and the market's invoices so that invoice lines need only two joins.
MARKET_SALES_QUERY = """
SELECT invoice_line_id, CAST(unit_price * quantity AS DECIMAL(24, 2)) AS revenue, track_id,
       track_name, genre_name, artist_name
FROM {database}.invoice_line
SEMI JOIN (
    SELECT invoice_id
    FROM {database}.invoice JOIN {database}.store_customer USING (customer_id)
    WHERE {in_market}
) USING (invoice_id)
JOIN (
    SELECT track_id, track.name AS track_name, genre.name AS genre_name, artist.name AS artist_name
    FROM {database}.track
    JOIN {database}.genre USING (genre_id)
    JOIN {database}.album USING (album_id)
    JOIN {database}.artist USING (artist_id)
) USING (track_id)
"""
_SUMMARY_SCHEMA = (
    "object_name string, rows_before long, rows_after long, nulls_before long, nulls_after long, "
    "columns_after int, rows_repaired long"
)


def publish_store_catalog(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str = "published_store",
    market: str = HOME_MARKET,
) -> DataFrame:
    """Publish the store, update it in place, and return before/after statistics for each object.

    The eight tables and the market sales view are first published without the invoice lines of the
    latest month, which is still open. The job then fills missing values, adds `ReleaseYear` to the
    album table and appends those lines. Both sets of statistics are read through the catalog in a
    fresh session. Every run starts from the source and writes new directories under `output`.
    """
    store = open_store(spark, source)
    store.check()
    target_db = Database(spark, database, output or new_scratch_path(spark, "catalog"))
    is_open_month = month_number("invoice_date") == month_number(
        latest_invoice_date(store)
    )
    lines = store["invoice_line"]
    open_month_ids = store["invoice"].filter(is_open_month).select("invoice_id")
    initial_lines = join_parent(store, LINE_INVOICE, lines, open_month_ids, "left_anti")
    open_month_lines = join_parent(
        store, LINE_INVOICE, lines, open_month_ids, "left_semi"
    )

    publish_store(store.replacing(invoice_line=initial_lines), target_db, market)
    stats_before = _profile_database(target_db)
    repaired_counts, *_ = run_concurrently(
        spark,
        [
            partial(repair_store, target_db),
            partial(target_db.add_column, "album", RELEASE_YEAR),
            partial(
                target_db.append_once,
                "invoice_line",
                open_month_lines,
                load="latest_month",
            ),
        ],
    )
    summary_rows = [
        (
            name,
            old.rows,
            new.rows,
            old.nulls,
            new.nulls,
            new.columns,
            repaired_counts.get(name, 0),
        )
        for (name, old), new in zip(
            stats_before.items(), _profile_database(target_db).values()
        )
    ]
    return create_small_df(spark, summary_rows, _SUMMARY_SCHEMA)


def publish_store(store: Store, database: Database, market: str = HOME_MARKET) -> None:
    """Publish the eight tables read by `Store.from_catalog`, and the market sales view.

    The view matches customers to the market using the store's collation, regardless of session.
    """

    def publish_table(name: str) -> None:
        df = store[name]
        partition_by = DELIVERED if name in DEFAULTS else None
        if partition_by:
            completeness = when(_has_fillable_nulls(name), "incomplete").otherwise(
                "complete"
            )
            df = df.withColumn(DELIVERED, completeness)
        database.publish(name, df, partition_by)

    run_concurrently(
        store.spark, [partial(publish_table, name) for name in STORE_TABLES]
    )
    market_filter = sql_equals("country", market, store.collation)
    query = MARKET_SALES_QUERY.format(
        database=quote_identifier(database.name), in_market=market_filter
    )
    database.publish_view(MARKET_SALES_VIEW, query)


def repair_store(database: Database) -> dict[str, int]:
    """Fill nulls in the published customer and track tables and return the updated row counts."""

    def fill_nulls(name: str) -> int:
        defaults = DEFAULTS[name].items()
        assignments = {
            column: coalesce(column, lit(default)) for column, default in defaults
        }
        return database.update(name, assignments, where=_has_fillable_nulls(name))

    counts = run_concurrently(
        database.spark, [partial(fill_nulls, name) for name in DEFAULTS]
    )
    return dict(zip(DEFAULTS, counts))


def _has_fillable_nulls(table_name: str) -> Column:
    return reduce(operator.or_, map(isnull, DEFAULTS[table_name]))


def _profile_database(database: Database) -> dict[str, Row]:
    """Count each object's `rows`, `nulls` and `columns` in a new session, sorted by object name."""
    session = database.spark.newSession()

    def profile_table(name: str) -> DataFrame:
        df = session.table(quote_identifier(database.name, name)).drop(DELIVERED)
        return df.agg(
            lit(name).alias("name"),
            count("*").alias("rows"),
            sum(count_if(isnull(column)) for column in df.columns).alias("nulls"),
            lit(len(df.columns)).alias("columns"),
        )

    stats = union_all(map(profile_table, [*STORE_TABLES, MARKET_SALES_VIEW])).collect()
    return {row.name: row for row in sorted(stats)}
