"""Build an SCD Type 2 customer history with purchase totals for each version."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from storelytics.functions import zero_if_null
from storelytics.functions.money import to_money, money_sum
from storelytics.operators.frames import run_concurrently
from storelytics.plans.versions import customer_versions, is_valid_edit, with_version
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, open_store
from storelytics.sources.tables import StoredTable

_CUSTOMER_KEY = "customer_id"


def customer_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each customer `version` with its validity period, order count and total spend.

    The source record is the first version, followed by edits in timestamp order. For edits with
    the same timestamp, only the highest ID is used. No-op edits do not create a version.
    `valid_from` is inclusive, `valid_to` is exclusive, and null means unbounded.

    Each run writes three tables: `versions`, `invoices` (tagged with the customer version) and
    `quarantine` (edits missing a customer or timestamp). A late-arriving edit can renumber a
    customer's entire history, so all three are fully recomputed.
    """
    store = open_store(spark, source)
    output = output or new_scratch_path(spark, "customer-history")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{output}/{name}").replace(df).read()

    versions_df = write_table("versions", customer_versions(store))
    invalid_edits_df = store["customer_edit"].filter(~is_valid_edit())
    invoices_df, _ = run_concurrently(
        spark,
        [
            partial(write_table, "invoices", with_version(store, versions_df)),
            partial(write_table, "quarantine", invalid_edits_df.distinct()),
        ],
    )
    orders = invoices_df.filter("version IS NOT NULL").groupBy(_CUSTOMER_KEY, "version")
    orders = orders.agg(
        count("*").alias("num_orders"), money_sum("total").alias("total_spent")
    )
    return versions_df.join(orders, [_CUSTOMER_KEY, "version"], "left").withColumns(
        {
            "num_orders": zero_if_null("num_orders"),
            "total_spent": to_money(zero_if_null("total_spent")),
        }
    )
