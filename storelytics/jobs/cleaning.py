"""Load the store, fill missing values and deduplicate invoice lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, struct

from storelytics.operators.frames import (
    run_concurrently,
    repeat_rows,
    row_counts,
    create_small_df,
)
from storelytics.plans.defaults import CUSTOMER_DEFAULTS, TRACK_DEFAULTS
from storelytics.sources.schemas import STORE_TABLES
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

# A null `reports_to` marks a top-level employee, so these nulls are counted but not filled.
FILL_DEFAULTS = {
    "store_customer": CUSTOMER_DEFAULTS,
    "track": TRACK_DEFAULTS,
    "employee": {"reports_to": None},
}
REPAIR_SUMMARY_SCHEMA = (
    "table_name string, column_name string, fill_value string, row_count bigint, "
    "nulls_before bigint, nulls_after bigint, default_rows bigint"
)


def load_store(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the schemas of the eight tables, register them as views and return row counts."""
    store = open_store(spark, source)
    store.check()
    store.publish_views()
    return row_counts(spark, {name: store[name] for name in STORE_TABLES}, "table_name")


def fill_customer_defaults(
    spark: SparkSession, source: Source, defaults: dict[str, str] = CUSTOMER_DEFAULTS
) -> DataFrame:
    """Return all customers with defaults for a null company, state, postal code, phone or fax."""
    return open_store(spark, source)["store_customer"].fillna(defaults)


def fill_track_composer(
    spark: SparkSession, source: Source, default: str = TRACK_DEFAULTS["composer"]
) -> DataFrame:
    """Return all tracks, filling null composers with a default value."""
    return open_store(spark, source)["track"].fillna({"composer": default})


def clean_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write `store_customer` and `track` with nulls filled and return an audit summary.

    Post-fill counts are read back from the written tables. The job fails if any rows were lost or
    a null was not filled.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "clean-store")
    summaries = run_concurrently(
        spark, [partial(_repair_table, store, name, output) for name in FILL_DEFAULTS]
    )
    return create_small_df(
        spark, [row for rows in summaries for row in rows], REPAIR_SUMMARY_SCHEMA
    )


def _repair_table(store: Store, name: str, output: str) -> list[tuple]:
    fill_values = {
        col: value for col, value in FILL_DEFAULTS[name].items() if value is not None
    }
    stats_before = stats_after = _profile_table(store[name], FILL_DEFAULTS[name])
    if fill_values:
        table = StoredTable(store.spark, f"{output}/{name}").replace(
            store[name].fillna(fill_values)
        )
        stats_after = _profile_table(table.read(), FILL_DEFAULTS[name])

    summary_rows = []
    for (col, value), old, new in zip(
        FILL_DEFAULTS[name].items(), stats_before, stats_after
    ):
        if col in fill_values and tuple(new) != (old.rows, 0, old.defaults + old.nulls):
            raise RuntimeError(f"repairing {name}.{col} turned {old} into {new}")
        summary_rows.append(
            (name, col, value, new.rows, old.nulls, new.nulls, new.defaults)
        )
    return summary_rows


def _profile_table(df: DataFrame, fill_values: dict[str, str | None]) -> Row:
    count_exprs = [
        struct(
            count("*").alias("rows"),
            count_if(isnull(col)).alias("nulls"),
            count_if(F.col(col) == lit(value)).alias("defaults"),
        ).alias(col)
        for col, value in fill_values.items()
    ]
    return df.agg(*count_exprs).first()


def dedupe_invoice_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return a deduplicated `invoice_line` table with a `copies` count per row.

    Removed duplicates are written to `quarantine`, so the two tables together contain exactly the
    input rows. Duplicates match on every column, so quarantined rows are rebuilt from the counts.
    """
    lines_df = open_store(spark, source)["invoice_line"]
    output = output or new_scratch_path(spark, "dedupe-lines")
    counts_df = lines_df.groupBy(lines_df.columns).agg(count("*").alias("copies"))
    deduped_df = StoredTable(spark, f"{output}/invoice_line").replace(counts_df).read()
    duplicates_df = repeat_rows(
        deduped_df.filter("copies > 1"), F.col("copies") - 1, "copy"
    )
    StoredTable(spark, f"{output}/quarantine").replace(
        duplicates_df.select(lines_df.columns)
    )
    return deduped_df
