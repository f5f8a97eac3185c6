"""Measure the impact of invoice corrections and customer edits on the dashboard reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct, when

from storelytics.jobs.analysis import Report
from storelytics.jobs.invoice_feed import split_feed
from storelytics.operators.frames import run_concurrently, create_small_df
from storelytics.operators.ranking import top_per_group
from storelytics.plans.activity import line_activity
from storelytics.plans.defaults import CUSTOMER_DEFAULTS
from storelytics.plans.sales import pin_genre_lines
from storelytics.plans.sharing import pin
from storelytics.reports import affinity, customers, markets, products, retention
from storelytics.session import scaled_partition_sizes
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

# Maps each dashboard report to its unique key columns.
REPORT_KEYS = {
    affinity.genre_affinity: ["genre1", "genre2"],
    products.global_genre_sales: ["genre_name"],
    retention.customer_lifetime_value: ["customer_id"],
    retention.tenure_cohorts: ["customer_type"],
    customers.top_customers_per_country: ["customer_id"],
    markets.revenue_by_country: ["country"],
    markets.country_spend_profile: ["country"],
}
_SUMMARY_SCHEMA = "report_name string, added_rows long, removed_rows long, changed_rows long, unchanged_rows long"


def report_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the invoice feed and customer edits, and count the affected rows in each report.

    Updates follow the same rules as `invoice_feed_upsert` and `stream_customer_upsert`, but are
    reapplied from scratch on every run. Updated tables are written to `tables/<name>` and invalid
    records to `quarantine/<name>`. Each restated report is written to `reports/<name>`, and its
    diff to `changes/<name>` with the `key`, the `change` type, and the `old` and `new` rows.
    """
    old_store = open_store(spark, source).copy()
    output = output or new_scratch_path(spark, "restatement")
    with scaled_partition_sizes(spark, old_store["invoice_line"].count()):
        return _restate_reports(spark, old_store, output)


def _restate_reports(spark: SparkSession, old_store: Store, output: str) -> DataFrame:
    def write(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{output}/{name}").replace(df).read()

    dfs_by_path = _apply_invoice_feed(old_store)
    invoices_df, customers_df, *_ = run_concurrently(
        spark, [partial(write, *item) for item in dfs_by_path.items()]
    )
    new_store = old_store.replacing(invoice=invoices_df, store_customer=customers_df)
    activity_tasks = [
        partial(pin, store, line_activity) for store in (old_store, new_store)
    ]
    run_concurrently(
        spark, [partial(pin_genre_lines, old_store, new_store), *activity_tasks]
    )

    def restate(report: Report, key_cols: list[str]) -> tuple:
        name = report.__name__
        restated_df = write(f"reports/{name}", report(spark, new_store))
        changes_df = write(
            f"changes/{name}",
            _diff_reports(report(spark, old_store), restated_df, key_cols),
        )
        counts = dict(changes_df.groupBy("change").count().collect())
        added, removed, changed = (
            counts.get(kind, 0) for kind in ("added", "removed", "changed")
        )
        return name, added, removed, changed, restated_df.count() - added - changed

    summary_rows = run_concurrently(
        spark, [partial(restate, *item) for item in REPORT_KEYS.items()]
    )
    return create_small_df(spark, summary_rows, _SUMMARY_SCHEMA)


def _apply_invoice_feed(store: Store) -> dict[str, DataFrame]:
    """Return the updated invoices, updated customers and rejected records, keyed by output path."""

    def upsert_latest(
        target_df: DataFrame, updates_df: DataFrame, *order_cols: str
    ) -> DataFrame:
        key = target_df.columns[0]
        latest_df = top_per_group(
            updates_df, key, [desc(name) for name in order_cols], 1
        )
        return target_df.join(latest_df, key, "left_anti").union(
            latest_df.select(target_df.columns)
        )

    valid_df, invalid_df = split_feed(store)
    edits = store["customer_edit"]
    has_customer_id = isnotnull("customer_id")
    customers_df = upsert_latest(
        store["store_customer"], edits.filter(has_customer_id), "edited_at", "edit_id"
    )
    return {
        "tables/invoice": upsert_latest(store["invoice"], valid_df, "feed_id"),
        "tables/store_customer": customers_df.fillna(CUSTOMER_DEFAULTS),
        "quarantine/invoice_feed": invalid_df.distinct(),
        "quarantine/customer_edit": edits.filter(~has_customer_id).distinct(),
    }


def _diff_reports(
    old_df: DataFrame, new_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    def to_keyed_rows(df: DataFrame, alias: str) -> DataFrame:
        # A struct key makes the join null-safe, because null fields compare as equal.
        return df.select(struct(*key_cols).alias("key"), struct("*").alias(alias))

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        to_keyed_rows(old_df, "old")
        .join(to_keyed_rows(new_df, "new"), "key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("key", change_type.alias("change"), "old", "new")
    )
