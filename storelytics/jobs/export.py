"""Hand the tables behind the dashboards to a spreadsheet tool."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, xxhash64

from storelytics.jobs.analysis import Report, run_report
from storelytics.operators.frames import run_concurrently, create_small_df
from storelytics.plans.activity import line_activity
from storelytics.plans.sales import HOME_MARKET
from storelytics.plans.sharing import pin
from storelytics.reports import affinity, customers, markets, products, retention
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.spreadsheet import ExportFolder
from storelytics.sources.store import Source, open_store

DASHBOARD_REPORTS = (
    affinity.genre_affinity,
    products.global_genre_sales,
    retention.customer_lifetime_value,
    retention.tenure_cohorts,
    customers.top_customers_per_country,
    markets.revenue_by_country,
    markets.country_spend_profile,
)


def export_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    reports: Sequence[Report] = DASHBOARD_REPORTS,
    market: str = HOME_MARKET,
    file_format: str = "csv",
) -> DataFrame:
    """Write each report to `<output>/<name>` as CSV, and count the rows and nulls read back.

    The files are compared with the report by a checksum over all values, and the job fails if
    they differ. A second export replaces the first, which is kept under `<output>/_earlier`.
    `file_format` can also be "parquet".
    """
    store = open_store(spark, source).copy()
    output = output or new_scratch_path(spark, "export")
    pin(store, line_activity)

    def export(report: Report) -> tuple[str, int, int]:
        name = report.__name__
        rows = run_report(report, store, market)
        table = ExportFolder(spark, f"{output}/{name}", file_format)
        summary = _validation_aggregates(rows.columns)
        written = Observation()
        found = (
            table.replace(rows.observe(written, *summary)).read().agg(*summary).first()
        )
        if found.asDict() != written.get:
            raise RuntimeError(
                f"{name} was written as {written.get} but reads back as {found}"
            )
        return name, found["rows"], found["nulls"]

    exported = run_concurrently(spark, [partial(export, report) for report in reports])
    return create_small_df(
        spark, exported, "report_name string, row_count long, null_cells long"
    )


def _validation_aggregates(columns: list[str]) -> list[Column]:
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return [
        count("*").alias("rows"),
        sum(count_if(isnull(name)) for name in columns).alias("nulls"),
        F.sum(row_hash.cast("decimal(20,0)")).cast("string").alias("checksum"),
    ]
