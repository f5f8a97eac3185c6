"""K-means initialized from given cluster assignments, which Spark ML's estimator doesn't support."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, posexplode

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 1000
Centroids = dict[int, np.ndarray]


def refine_clusters(
    points: DataFrame, dimensions: int, min_stable_fraction: float = 0.99
) -> DataFrame:
    """Add each point's `cluster` and its `distance` from that cluster's exact centroid.

    `points` must be materialized. Its `vector` is a sparse array of `position` and `value` structs,
    and `start` is the initial cluster. Lloyd's algorithm never increases the within-cluster sum of
    squares, so the result is no worse than the initial assignment. Iteration stops once
    `min_stable_fraction` of the points are nearest to their own centroid. Each iteration computes
    the centroids in a single aggregation.
    """
    previous_centroids: Centroids = {}
    centroids, _ = _update_centroids(
        _assign_clusters(points, dimensions, previous_centroids, previous_centroids),
        dimensions,
    )
    for _ in range(MAX_ITERATIONS):
        next_centroids, stable_fraction = _update_centroids(
            _assign_clusters(points, dimensions, previous_centroids, centroids),
            dimensions,
        )
        if stable_fraction >= min_stable_fraction:
            return _assign_clusters(
                points, dimensions, previous_centroids, centroids
            ).drop("nearest")
        previous_centroids = centroids
        centroids = next_centroids
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} steps")


def _assign_clusters(
    points: DataFrame,
    dimensions: int,
    previous_centroids: Centroids,
    centroids: Centroids,
) -> DataFrame:
    """Assign each point a `cluster` using `previous_centroids`, or `start` if there are none.

    Also adds the `distance` to that cluster's entry in `centroids` and the label of the `nearest`
    entry in `centroids`.
    """

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_dense(batch["vector"], dimensions)
            initial_labels = batch["start"].to_numpy()
            labels = (
                _find_nearest_centroids(vectors, previous_centroids)
                if previous_centroids
                else initial_labels
            )
            distances = np.zeros(len(vectors))
            for label, centroid in centroids.items():
                in_cluster = labels == label
                distances[in_cluster] = np.linalg.norm(
                    vectors[in_cluster] - centroid, axis=1
                )
            new_columns = [
                labels,
                distances,
                (
                    _find_nearest_centroids(vectors, centroids)
                    if centroids
                    else initial_labels
                ),
            ]
            names = [*batch.schema.names, "cluster", "distance", "nearest"]
            yield pa.record_batch([*batch.columns, *new_columns], names=names)

    output_schema = (
        f"{points.schema.toDDL()}, cluster int, distance double, nearest int"
    )
    return points.mapInArrow(assign_batches, output_schema)


def _to_dense(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    coordinates = vectors.flatten()
    indices = (
        vectors.value_parent_indices().to_numpy(),
        coordinates.field("position").to_numpy(),
    )
    dense = np.zeros((len(vectors), dimensions))
    dense[indices] = coordinates.field("value").to_numpy()
    return dense


def _find_nearest_centroids(vectors: np.ndarray, centroids: Centroids) -> np.ndarray:
    labels = np.array(sorted(centroids), np.int32)
    squared_distances = [
        ((vectors - centroids[label]) ** 2).sum(axis=1) for label in labels
    ]
    return labels[np.argmin(squared_distances, axis=0)]


def _update_centroids(
    assignments: DataFrame, dimensions: int
) -> tuple[Centroids, float]:
    """Return the centroids of the `nearest` clusters and the fraction of points not reassigned."""
    sums = (
        assignments.select(
            "cluster", "nearest", posexplode("vector").alias("entry", "coordinate")
        )
        .groupBy("nearest", "coordinate.position")
        .agg(
            F.sum("coordinate.value").alias("total"),
            count_if(expr("entry = 0")).alias("points"),
            count_if(expr("entry = 0 AND cluster != nearest")).alias("moved"),
        )
        .collect()
    )
    cluster_sizes = Counter()
    for row in sums:
        cluster_sizes[row["nearest"]] += row["points"]
    centroids = {label: np.zeros(dimensions) for label in cluster_sizes}
    for row in sums:
        centroids[row["nearest"]][row["position"]] = (
            row["total"] / cluster_sizes[row["nearest"]]
        )
    return centroids, 1 - sum(row["moved"] for row in sums) / max(
        cluster_sizes.total(), 1
    )
