"""Add a release year column to the album table and backfill it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from storelytics.operators.ranking import top_per_group
from storelytics.reports.quality import count_nulls
from storelytics.sources.schemas import RELEASE_YEAR
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable

VALID_YEAR_RANGE = (1000, 9999)


def album_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return all albums with the evolved schema, using null where `ReleaseYear` is missing."""
    return open_store(spark, source).widened("album", RELEASE_YEAR)


def evolve_album_table(store: Store, output: str | None) -> StoredTable:
    """Sync `<output>/album` with the source albums, adding or preserving `ReleaseYear`."""
    output = output or new_scratch_path(store.spark, "albums")
    source_df = store["album"]
    table = StoredTable(store.spark, f"{output}/album")
    if not table.exists:
        return table.replace(source_df).add_column(RELEASE_YEAR)
    target_df = table.add_column(RELEASE_YEAR).read()
    projected_df = target_df.select(source_df.columns)
    if (
        source_df.exceptAll(projected_df)
        .union(projected_df.exceptAll(source_df))
        .isEmpty()
    ):
        return table
    years_df = target_df.select("album_id", RELEASE_YEAR.name)
    return table.replace(source_df.join(years_df, "album_id", "left"))


def add_album_release_year(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add a nullable `ReleaseYear` column to the album table and return null counts per column.

    Adding the column does not rewrite any data. Reruns pick up changes to the source albums and
    preserve the column and its existing values.
    """
    return count_nulls(evolve_album_table(open_store(spark, source), output).read())


def album_release_year_backfill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill `ReleaseYear` from distributor reports and return the album table.

    Use the latest report with a valid year for each album, breaking ties by the earliest year.
    Only albums whose year changes are upserted.
    """
    store = open_store(spark, source)
    album_table = evolve_album_table(store, output)
    reports_df = store["album_release"].filter(
        col("release_year").between(*VALID_YEAR_RANGE)
    )
    latest_df = top_per_group(
        reports_df, "album_id", [desc("reported_at"), "release_year"], 1
    )
    updates_df = (
        album_table.read()
        .join(latest_df, "album_id")
        .filter(~col(RELEASE_YEAR.name).eqNullSafe(col("release_year")))
        .withColumn(RELEASE_YEAR.name, col("release_year"))
    )
    return album_table.upsert(updates_df, "album_id").read()
