"""Customer journey reports: home country during buying spells, and genre discovery sequences."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    posexplode,
    size,
    sort_array,
    split,
    struct,
)

from storelytics.functions import zero_if_null
from storelytics.functions.money import to_money, money_sum
from storelytics.operators.frames import run_concurrently
from storelytics.operators.intervals import Period, overlap_join
from storelytics.operators.ranking import median_per_group
from storelytics.operators.sequences import find_frequent_sequences
from storelytics.plans.catalog import get_prefixed_table
from storelytics.plans.labels import normalize_labels
from storelytics.plans.sales import valid_purchases
from storelytics.plans.spells import (
    MAX_GAP_DAYS,
    invoices_to_spells,
    merge_spells,
    merge_spells_per_period,
)
from storelytics.plans.versions import customer_versions, with_version
from storelytics.sources.scratch import materialize, materialize_measuring
from storelytics.sources.store import Source, open_store

_SPELL = Period("spell_start", "spell_end")
_VALIDITY = Period("valid_from", "valid_to", includes_end=False)


def spell_version_overlap(
    spark: SparkSession, source: Source, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Split each buying spell (purchase session) by the customer versions that overlap it.

    Attributes active time and spend to the customer's `country` at the time. Versions are defined
    as in `customer_history` and spells as in `stream_buying_spells`. Each overlapping version and
    spell produces a row, even if the overlap is a single instant. Overlaps that contain no
    invoices have zero orders.
    """
    store = open_store(spark, source)
    versions = customer_versions(store).select(
        "customer_id", "version", "country", *_VALIDITY[:2]
    )
    versions = materialize(versions)
    # Each segment aggregates invoices of one version that are guaranteed to be in the same spell.
    segments = invoices_to_spells(with_version(store, versions), "version")
    segments = materialize(merge_spells_per_period(segments, max_gap_days, "version"))
    spells = merge_spells(merge_spells_per_period(segments, max_gap_days), max_gap_days)
    spells = materialize(spells.select("customer_id", *_SPELL[:2]))

    def join_spells(df: DataFrame, period: Period) -> DataFrame:
        return overlap_join(df, spells, "customer_id", period, _SPELL)

    segment_totals = segments.withColumnRenamed("spell_start", "first_order").drop(
        "spell_end"
    )
    instant = Period("first_order", "first_order")
    overlaps, segment_totals = run_concurrently(
        spark,
        [
            partial(join_spells, versions, _VALIDITY),
            partial(join_spells, segment_totals, instant),
        ],
    )
    join_keys = ["customer_id", "version", "spell_start"]
    order_totals = segment_totals.groupBy(join_keys).agg(
        F.sum("num_orders").alias("orders"), money_sum("total_spent").alias("spent")
    )
    return overlaps.join(order_totals, join_keys, "left").select(
        *join_keys,
        "country",
        greatest("valid_from", "spell_start").alias("overlap_start"),
        least("valid_to", "spell_end").alias("overlap_end"),
        zero_if_null("orders").alias("num_orders"),
        to_money(zero_if_null("spent")).alias("total_spent"),
    )


def genre_discovery_paths(
    spark: SparkSession, source: Source, min_percent: int = 1, min_buyers: int = 10
) -> DataFrame:
    """Mine frequent sequences of two or more `genres`, ordered by first purchase.

    A buyer supports a sequence if their first dated purchases of its genre names have strictly
    increasing timestamps; other genres may occur in between. Support must reach both `min_buyers`
    and `min_percent` of all buyers. `confidence` is the fraction of buyers matching the prefix who
    also bought the final genre afterwards, and `median_days` is the median duration of that step.
    """
    store = open_store(spark, source)
    # Genres with the same name use their smallest id as the canonical id.
    genres = normalize_labels(
        store, get_prefixed_table(store, "genre").dropna(), "genre_name"
    )
    canonical_id = F.min("genre_id").over(Window.partitionBy("genre_name"))
    genres = materialize(genres.withColumn("item", canonical_id))
    customer_events, metrics = materialize_measuring(
        valid_purchases(store, "genre")
        .filter(isnotnull("invoice_date"))
        .join(genres, "genre_id")
        .groupBy("customer_id", "item")
        .agg(F.min("invoice_date").alias("time"))
        .groupBy("customer_id")
        .agg(collect_list(struct("time", "item")).alias("events")),
        buyers=count("*"),
    )
    sequences = find_frequent_sequences(
        customer_events, max(min_buyers, -(-metrics["buyers"] * min_percent // 100))
    )

    step_durations = sequences.steps.select(
        "path", datediff("time", "previous").alias("days")
    )
    confidence = (col("followers") / col("parent_followers")).alias("confidence")
    path_items = posexplode(split("path", " ").cast("array<long>")).alias(
        "place", "item"
    )
    ordered_names = sort_array(collect_list(struct("place", "genre_name"))).genre_name
    return (
        sequences.paths.select("path", "followers", confidence, path_items)
        .join(genres.filter("genre_id = item"), "item")
        .groupBy("path", "followers", "confidence")
        .agg(ordered_names.alias("genres"))
        .join(median_per_group(step_durations, "days", ["path"], "median_days"), "path")
        .withColumn("path_length", size("genres"))
        .select("genres", "path_length", "followers", "confidence", "median_days")
    )
