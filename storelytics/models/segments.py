"""Customer segmentation by k-means clustering on genre preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from storelytics.operators.clustering import refine_clusters
from storelytics.plans.sales import purchases
from storelytics.sources.scratch import materialize, new_scratch_path
from storelytics.sources.store import Source, Store, open_store
from storelytics.sources.tables import StoredTable


def customer_taste_segments(
    spark: SparkSession, source: Source, output: str | None = None, segments: int = 8
) -> DataFrame:
    """Return each buyer's top genre, assigned segment and distance from the segment centroid.

    A taste vector holds the fraction of a customer's invoice lines in each genre. K-means is
    initialised with one cluster for each of the most common top genres and one for all other
    buyers, so it needs no random seed. Each segment's size and mean share per genre are written to
    `<output>/taste_segments`.
    """
    output = output or new_scratch_path(spark, "segments")
    taste_vectors, dimensions = _build_taste_vectors(open_store(spark, source))
    top_genres = (
        taste_vectors.groupBy("leading_genre_id")
        .count()
        .orderBy(desc("count"), "leading_genre_id")
        .head(segments - 1)
    )
    initial_cluster = _genre_position(
        [row[0] for row in top_genres], col("leading_genre_id")
    )
    clusters = refine_clusters(
        taste_vectors.withColumn("start", initial_cluster), dimensions
    )
    assignments = materialize(clusters.withColumnRenamed("cluster", "segment"))
    StoredTable(spark, f"{output}/taste_segments").replace(
        _summarize_segments(assignments)
    )
    return assignments.select("customer_id", "leading_genre_id", "segment", "distance")


def _build_taste_vectors(store: Store) -> tuple[DataFrame, int]:
    """Return each buyer's sparse taste vector and its dimension, the (small) number of genres."""
    genre_ids = sorted(
        row["genre_id"] for row in store["genre"].select("genre_id").collect()
    )
    count_desc_key = struct(-col("count"), "genre_id", "count")
    buyers = (
        purchases(store)
        .filter(col("genre_id").isin(genre_ids))
        .groupBy("customer_id", "genre_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("lines"),
            sort_array(collect_list(count_desc_key)).alias("genres"),
        )
        .join(store["store_customer"], "customer_id", "left_semi")
    )

    def to_sparse_entry(genre: Column) -> Column:
        return struct(
            genre["genre_id"].alias("genre_id"),
            (_genre_position(genre_ids, genre["genre_id"]) - 1).alias("position"),
            (genre["count"] / col("lines")).alias("value"),
        )

    taste_vectors = buyers.select(
        "customer_id",
        col("genres")[0]["genre_id"].alias("leading_genre_id"),
        transform("genres", to_sparse_entry).alias("vector"),
    )
    return materialize(taste_vectors), len(genre_ids)


def _genre_position(genre_ids: list[int], genre_id: Column) -> Column:
    """Return the 1-based position of `genre_id` in `genre_ids`, or 0 if not found."""
    return array_position(lit(genre_ids).cast("array<bigint>"), genre_id).cast("int")


def _summarize_segments(assignments: DataFrame) -> DataFrame:
    genre_totals = (
        assignments.select("segment", posexplode("vector").alias("entry", "share"))
        .groupBy("segment", "share.genre_id")
        .agg(
            F.sum("share.value").alias("total"),
            count_if(col("entry") == 0).alias("led"),
        )
    )
    size = F.sum("led").over(Window.partitionBy("segment"))
    return genre_totals.select(
        "segment",
        size.alias("customers"),
        "genre_id",
        (col("total") / size).alias("mean_share"),
    )
