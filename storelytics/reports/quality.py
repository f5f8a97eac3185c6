"""Data quality audits of the store's raw data, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from storelytics.functions import zero_if_null
from storelytics.functions.money import to_money, money_sum
from storelytics.functions.text import name_key, phone_key
from storelytics.operators.components import connected_components
from storelytics.operators.frames import union_all
from storelytics.operators.hierarchy import resolve_hierarchy
from storelytics.operators.skew import lookup_join, get_join_salt_plan
from storelytics.plans.defaults import CUSTOMER_DEFAULTS
from storelytics.plans.sales import lines_checksum, join_invoices, priced_lines
from storelytics.sources.schemas import (
    BILLING_ADDRESS,
    FOREIGN_KEYS,
    STORE_TABLES,
    ForeignKey,
    get_primary_key,
)
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Source, Store, open_store

PRIMARY_KEYS = {table: [get_primary_key(table)] for table in STORE_TABLES}


def count_nulls(df: DataFrame) -> DataFrame:
    """Return `ordinal`, `column_name`, `data_type`, `row_count` and `null_count` per column."""
    column_stats = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(column_stats).alias("columns")).select(inline("columns"))


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in every column of the store, scanning each table once."""
    store = open_store(spark, source)
    return union_all(
        count_nulls(store[name]).select(
            lit(name).alias("table_name"), "column_name", "row_count", "null_count"
        )
        for name in STORE_TABLES
    )


def duplicate_audit(
    spark: SparkSession,
    source: Source,
    keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS,
) -> DataFrame:
    """Count duplicate groups and surplus rows per table, by key and by non-key columns.

    Comparing the non-key columns detects the same record stored under different ids.
    Pass `keys` to audit other tables or columns, such as `{"album": ["title"]}`.
    """
    store = open_store(spark, source)

    def count_duplicates(table: str, compared_on: str, columns: list[str]) -> DataFrame:
        duplicates = store[table].groupBy(columns).count().filter("count > 1")
        return duplicates.agg(
            lit(table).alias("table_name"),
            lit(compared_on).alias("compared_on"),
            count("*").alias("duplicate_keys"),
            zero_if_null(F.sum(col("count") - 1)).alias("surplus_rows"),
        )

    def audit_table(table: str, key_cols: Sequence[str]) -> DataFrame:
        content_cols = [name for name in store[table].columns if name not in key_cols]
        return count_duplicates(table, "key", list(key_cols)).union(
            count_duplicates(table, "content", content_cols)
        )

    return union_all(audit_table(table, key_cols) for table, key_cols in keys.items())


def resent_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return suspected duplicate invoices, each with the lowest invoice id in its group.

    Duplicates match on non-null customer and timestamp, plus billing address and total.
    `same_lines` is true if they also have the same tracks, prices and quantities, or neither has
    any lines; in that case the revenue reports double-count the order. Re-extracted lines are
    deduplicated before comparison.
    """
    store = open_store(spark, source)
    match_key = to_json(
        struct(
            "customer_id", col("invoice_date").cast("string"), *BILLING_ADDRESS, "total"
        )
    )
    invoices = (
        store["invoice"]
        .filter(isnotnull("customer_id") & isnotnull("invoice_date"))
        .select(
            "invoice_id",
            "customer_id",
            "invoice_date",
            "total",
            match_key.alias("shared"),
        )
    )
    matches = materialize(_find_duplicates(invoices, "invoice_id").drop("shared"))

    lines = (
        join_invoices(store, store["invoice_line"], matches)
        .distinct()
        .groupBy("invoice_id")
    )
    checksums = materialize(lines.agg(lines_checksum().alias("content")))
    duplicates = matches.filter("invoice_id != earliest").join(
        checksums, "invoice_id", "left"
    )
    originals = checksums.toDF("earliest", "original_content")
    salt_plan = get_join_salt_plan(matches, originals, "earliest")
    return lookup_join(
        duplicates, originals, "earliest", "invoice_id", "left", salt_plan
    ).selectExpr(
        "invoice_id",
        "earliest AS original_id",
        "customer_id",
        "invoice_date",
        "total",
        "content <=> original_content AS same_lines",
    )


def _find_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Return rows with a duplicate `shared` value, adding the group's minimum id as `earliest`."""
    duplicate_groups = (
        df.groupBy("shared")
        .agg(F.min(id_col).alias("earliest"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return lookup_join(df, materialize(duplicate_groups.drop("rows")), "shared", id_col)


def reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned foreign keys, which joins silently drop, and unreferenced parents."""
    store = open_store(spark, source)
    return union_all(_audit_foreign_key(store, fk) for fk in FOREIGN_KEYS)


def _audit_foreign_key(store: Store, fk: ForeignKey) -> DataFrame:
    """Check referential integrity by aggregating a union of both tables' ids to avoid join skew."""
    children = store[fk.child].selectExpr(f"{fk.column} AS id", "true AS is_child")
    parents = store[fk.parent].selectExpr(
        f"{get_primary_key(fk.parent)} AS id", "false AS is_child"
    )
    id_stats = (
        children.union(parents)
        .groupBy("id")
        .agg(count_if("is_child").alias("uses"), every("is_child").alias("unmatched"))
    )
    is_orphan = isnotnull("id") & col("unmatched")

    def count_child_rows(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("uses"))))

    return id_stats.agg(
        lit(fk.child).alias("table_name"),
        lit(fk.column).alias("column_name"),
        zero_if_null(F.sum("uses")).alias("row_count"),
        count_child_rows(isnull("id")).alias("null_rows"),
        count_child_rows(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
        count_if(col("uses") == 0).alias("unused_parents"),
    )


def invoice_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices whose header total and line sum differ or can't be compared.

    Some reports sum header totals and others sum lines; these invoices explain the discrepancy.
    """
    store = open_store(spark, source)
    line_totals = (
        priced_lines(store)
        .groupBy("invoice_id")
        .agg(
            count("*").alias("lines"),
            count("revenue").alias("priced"),
            money_sum("revenue").alias("line_revenue"),
        )
    )
    difference = to_money(col("total") - col("line_revenue"))
    finding = (
        when(isnull("lines"), "no_lines")
        .when(isnull("total") | (col("priced") < col("lines")), "missing_amount")
        .when(difference != 0, "mismatch")
    )
    return (
        store["invoice"]
        .join(line_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            "total",
            zero_if_null("lines").alias("line_count"),
            "line_revenue",
            difference.alias("difference"),
            finding.alias("finding"),
        )
        .filter(isnotnull("finding"))
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate customer accounts, each with the lowest customer id in its group.

    Two accounts match if their names are equal, ignoring case and surrounding spaces, and they
    share a phone number or a non-placeholder postal code. Groups are connected components, so
    matching is transitive. Accounts sharing a contact are linked to their lowest id, not pairwise.
    """
    customers = open_store(spark, source)["store_customer"]
    is_placeholder = col("postal_code").isin("", CUSTOMER_DEFAULTS["postal_code"])
    details = array(phone_key("phone"), when(~is_placeholder, col("postal_code")))
    match_key = to_json(struct("first", "last", "kind", "detail")).alias("shared")
    contacts = (
        customers.withColumns(
            {"first": name_key("first_name"), "last": name_key("last_name")}
        )
        .select(
            "customer_id", "first", "last", posexplode(details).alias("kind", "detail")
        )
        .dropna()
        .select("customer_id", match_key)
    )
    edges = _find_duplicates(contacts, "customer_id").select("customer_id", "earliest")
    return connected_components(edges).toDF("customer_id", "master_id", "group_size")


def root_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees without a manager. A null `reports_to` is meaningful and never filled."""
    return open_store(spark, source)["employee"].filter(isnull("reports_to"))


def employee_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's root, depth and subordinate count, or flag a broken chain or cycle."""
    hierarchy = resolve_hierarchy(
        open_store(spark, source)["employee"], "employee_id", "reports_to"
    )
    return hierarchy.toDF("employee_id", "status", "root_id", "depth", "staff_below")
