"""Sessionize each customer's invoices into spells: runs of purchases split by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, make_dt_interval

from storelytics.functions import flag
from storelytics.functions.dates import day_number
from storelytics.functions.money import money_sum

MAX_GAP_DAYS = 90


def invoices_to_spells(invoices: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each invoice with a customer and a date to its own spell, keeping `extra_columns`."""
    return invoices.filter(
        isnotnull("customer_id") & isnotnull("invoice_date")
    ).selectExpr(
        "customer_id",
        *extra_columns,
        "invoice_date AS spell_start",
        "invoice_date AS spell_end",
        "1 AS num_orders",
        "total AS total_spent",
    )


def merge_spells_per_period(
    partial_spells: DataFrame, max_gap_days: int, *group_columns: str
) -> DataFrame:
    """Merge partial spells starting in the same `max_gap_days` period, which always share a spell.

    This leaves at most one row per period for each customer and combination of `group_columns`.
    """
    return _aggregate_spells(
        partial_spells, floor(day_number("spell_start") / max_gap_days), *group_columns
    )


def merge_spells(partial_spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Build complete spells from a bounded number of possibly overlapping ones per customer."""
    window = Window.partitionBy("customer_id").orderBy("spell_start", "spell_end")
    max_prior_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = col("spell_start") > max_prior_end + make_dt_interval(
        lit(max_gap_days)
    )
    flagged = partial_spells.withColumn("starts_anew", flag(is_new_spell))
    return _aggregate_spells(flagged, F.sum("starts_anew").over(window))


def _aggregate_spells(
    partial_spells: DataFrame, spell_id: Column, *group_columns: str
) -> DataFrame:
    return (
        partial_spells.withColumn("spell", spell_id)
        .groupBy("customer_id", *group_columns, "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("num_orders").alias("num_orders"),
            money_sum("total_spent").alias("total_spent"),
        )
        .drop("spell")
    )
