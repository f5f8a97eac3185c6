"""The whole store analysis from one entry point."""

from __future__ import annotations

import inspect
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit

from storelytics.functions.money import to_money
from storelytics.functions.text import EXACT, fold
from storelytics.jobs.albums import album_catalog
from storelytics.jobs.cleaning import fill_customer_defaults, fill_track_composer
from storelytics.operators.frames import run_concurrently, row_counts, union_all
from storelytics.plans.activity import billing_activity, line_activity
from storelytics.plans.labels import (
    LABELS,
    in_market,
    normalize_labels,
    spelling_variants,
)
from storelytics.plans.sales import (
    HOME_MARKET,
    genres_abroad,
    market_lines,
    market_revenue,
    market_sales,
    market_track_totals,
    aggregate_per_genre_name,
    pin_purchases,
    purchases,
    sales_totals,
)
from storelytics.plans.sharing import pin, override_plan
from storelytics.reports import (
    affinity,
    customers,
    markets,
    products,
    quality,
    retention,
)
from storelytics.session import scaled_partition_sizes
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

Report = Callable[..., DataFrame]

PREPARED_TABLES = {
    "store_customer": fill_customer_defaults,
    "track": fill_track_composer,
    "album": album_catalog,
}

# The longest-running reports come first, so that the short ones fill the cluster around them.
REPORTS = (
    affinity.album_affinity,
    affinity.artist_affinity,
    affinity.genre_affinity,
    customers.top_track_per_customer,
    customers.multi_genre_customers,
    customers.top_customers_per_country,
    customers.purchase_frequency,
    customers.customer_order_value,
    products.top_genres_abroad,
    products.album_promotion_picks,
    products.top_tracks,
    products.top_artists,
    products.genre_sales_share,
    products.genre_sales_rank,
    products.artist_revenue,
    retention.customer_lifetime_value,
    retention.inactive_customers,
    retention.churn_rate,
    retention.churn_risk_profile,
    retention.regional_churn,
    retention.tenure_cohorts,
    markets.country_spend_profile,
    markets.revenue_by_city,
    markets.revenue_by_state,
    markets.revenue_by_country,
    markets.monthly_seasonality,
    markets.customers_by_country,
    quality.root_employees,
    album_catalog,
)
# The reports in which a collation shows most, each with its leading figure.
COLLATION_SUMMARY = {
    markets.customers_by_country: "num_customers",
    markets.revenue_by_city: "total_revenue",
    products.genre_sales_rank: "total_revenue",
    products.top_genres_abroad: "total_revenue",
    products.album_promotion_picks: "revenue",
    retention.regional_churn: "churn_rate_percent",
    affinity.genre_affinity: "times_purchased_together",
    affinity.artist_affinity: "pair_count",
    affinity.album_affinity: "pair_count",
}
_SUMMARY_LABELS = ("label1", "label2", "label3")


def store_analysis_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    market: str = HOME_MARKET,
    run_id: str | None = None,
) -> DataFrame:
    """Check the store, write its repaired tables and all core reports, and count their rows.

    Tables go to `<output>/tables/<name>` and reports to `<output>/reports/<name>`. Each appears
    whole or not at all. Give a `run_id`, such as the date of the extract, and a restart with the
    same id skips what is finished; without one, everything is computed afresh.
    """
    # A copy, so that what this run pins doesn't stay on the caller's store.
    store = open_store(spark, source).copy()
    store.check()
    store.publish_views()
    products.market_track_sales(spark, store, market)

    output = output or new_scratch_path(spark, "analysis")
    run = f"{run_id or uuid.uuid4().hex} for {market}, text {store.collation}"
    steps = {f"reports/{report.__name__}": report for report in REPORTS}
    steps |= {f"tables/{name}": prepare for name, prepare in PREPARED_TABLES.items()}
    tables = {folder: StoredTable(spark, f"{output}/{folder}") for folder in steps}

    def write(folder: str) -> None:
        tables[folder].replace(run_report(steps[folder], store, market), run=run)

    unfinished = [folder for folder in steps if tables[folder].notes.get("run") != run]
    if unfinished:
        with scaled_partition_sizes(spark, store["invoice_line"].count()):
            _cache_common_plans(store, market)
            run_concurrently(spark, [partial(write, folder) for folder in unfinished])

    written = {
        report.__name__: tables[f"reports/{report.__name__}"].read()
        for report in REPORTS
    }
    return row_counts(spark, written, "report_name")


def collated_store_analysis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    market: str = HOME_MARKET,
    run_id: str | None = None,
) -> DataFrame:
    """`store_analysis_run` without regard to case or accents, and the rows of nine of its reports.

    Unless the source is a store with a collation of its own, text is compared folded. The written
    reports show stored spellings. The result has each row's texts as up to three folded labels and
    its leading figure as `amount`, so it is the same however the store spells its names.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "collated-analysis")
    collated = store.collated() if store.collation == EXACT else store
    store_analysis_run(spark, collated, output, market, run_id)

    def summary(report: Report, figure: str) -> DataFrame:
        rows = StoredTable(spark, f"{output}/reports/{report.__name__}").read()
        texts = array(*[name for name, kind in rows.dtypes if kind == "string"])
        labels = [
            get(texts, place).alias(label)
            for place, label in enumerate(_SUMMARY_LABELS)
        ]
        name = lit(report.__name__).alias("report_name")
        return rows.select(name, *labels, to_money(figure).alias("amount"))

    rows = union_all(summary(*one) for one in COLLATION_SUMMARY.items())
    return rows.withColumns({label: fold(label) for label in _SUMMARY_LABELS})


def run_report(report: Report, store: Store, market: str) -> DataFrame:
    """Call a report with its defaults, and with `market` if it is about one."""
    options = (
        {"market": market} if "market" in inspect.signature(report).parameters else {}
    )
    return report(store.spark, store, **options)


def _cache_common_plans(store: Store, market: str) -> None:
    """Compute once what several reports start from, so that none reads the invoice lines."""
    collated_labels = () if store.collation == EXACT else LABELS
    run_concurrently(
        store.spark,
        [
            partial(pin_purchases, store),
            partial(_pin_market, store, market),
            partial(pin, store, line_activity),
            partial(pin, store, billing_activity),
            *[partial(spelling_variants, store, label) for label in collated_labels],
        ],
    )
    homes = normalize_labels(
        store, store["store_customer"].select("customer_id", "country"), "country"
    )
    tastes = purchases(store).groupBy("customer_id", "genre_id").agg(*sales_totals())
    abroad = tastes.join(homes.filter(~in_market(store, market)), "customer_id")
    override_plan(
        store,
        genres_abroad,
        market,
        rows=aggregate_per_genre_name(store, abroad, "country"),
    )


def _pin_market(store: Store, market: str) -> None:
    """Pick out the market's lines once, for its sales view and for its totals per track."""
    pin(store, market_lines, market)
    sales_view = products.market_track_sales(store.spark, store, market)
    by_name = sales_view.groupBy("genre_name", "artist_name").agg(
        F.sum("revenue").alias("revenue")
    )
    pin(store, market_revenue, market, rows=by_name)
    pin(store, market_track_totals, market)
    pin(store, market_sales, market, "artist")
