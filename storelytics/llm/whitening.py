"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Vectors are quantized to integers and deduplicated so that duplicates don't bias the components.
Each partition sums its products exactly, so the scatter matrix is independent of partitioning and
centring it causes no catastrophic cancellation, however large the mean. Only that matrix, whose
size doesn't depend on the row count, is collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    covar_pop,
    floor,
    forall,
    lit,
    posexplode,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from storelytics.llm.batches import sizes_to_offsets, parent_indices, concat_ranges
from storelytics.llm.spectrum import MAX_ROWS, leading_eigenpairs
from storelytics.sources.scratch import materialize_measuring, scratch_scope

_LIMB_BITS = 16


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, expressed in quantized units of 1 / `scale`.

    `sums` is the element-wise sum of the `count` distinct training vectors. Each row of
    `components` is a unit vector, with its variance in `variances` and its explained variance ratio
    in `explained`. `identity_error` is the maximum absolute difference between the whitened
    covariance matrix and the identity.
    """

    scale: int
    count: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]
    identity_error: float = 0.0

    def project(self, vector: Column) -> Column:
        """Return the whitened coordinates of a vector produced by `quantize`."""
        mean_int = np.array([total // self.count for total in self.sums], np.int64)
        mean_frac = np.array([total % self.count / self.count for total in self.sums])
        weights = self.components.T / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project_batch(vectors: pa.Array) -> pa.Array:
            matrix = _to_padded_matrix(vectors, len(mean_int))
            # Subtract the high and low 32 bits separately to avoid int64 overflow.
            high = (matrix >> 32) - (mean_int >> 32)
            low = matrix % 2**32 - mean_int % 2**32
            projected = (high * 2.0**32 + low - mean_frac) @ weights
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projected.shape[1]
            return pa.ListArray.from_arrays(offsets, projected.ravel())

        return project_batch(vector)

    def deviation(self, vector: Column) -> Column:
        """Return a quantized vector's squared distance from the mean, times `count` squared.

        The result is an exact integer, or null if it overflows a long.
        """

        def centre(element: Column, total: Column) -> Column:
            scaled = lit(self.count).cast("decimal(17)") * coalesce(element, lit(0))
            return (scaled - total).try_cast("long")

        def add_square(acc: Column, delta: Column) -> Column:
            return try_add(acc, try_multiply(delta, delta))

        sums = lit([str(total) for total in self.sums]).cast("array<decimal(38)>")
        deltas = zip_with(F.slice(vector, 1, len(self.sums)), sums, centre)
        return aggregate(deltas, lit(0).cast("long"), add_square)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each element by `scale` and floor it to a long, saturating on overflow."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def fit_whitening(
    embeddings: DataFrame,
    components: int = 4,
    scale: int = 256,
    column: str = "embedding",
) -> WhiteningModel:
    """Fit a whitening model with the top principal `components` of the distinct valid vectors.

    Zero-variance directions can't be whitened, so rank-deficient input yields fewer components, and
    an empty table or a single vector yields none. Components with equal variance form an arbitrary
    orthonormal basis. Vectors are zero-padded to the length of the longest.
    """
    if components < 1:
        raise ValueError("ask for at least one component")
    vector = embeddings[column]
    valid_embeddings = embeddings.filter(is_valid_vector(vector))
    with scratch_scope():
        quantized, metrics = materialize_measuring(
            valid_embeddings.select(quantize(vector, scale).alias("x")).distinct(),
            dimensions=coalesce(F.max(F.size("x")), lit(0)),
        )
        if metrics["dimensions"] > MAX_ROWS:
            raise ValueError(f"vectors may have at most {MAX_ROWS} dimensions")
        moments = _compute_moments(quantized, metrics["dimensions"])
        count, sums = moments[-1, -1], moments[-1, :-1]
        # The covariance matrix scaled by `count` squared.
        scatter = count * moments[:-1, :-1] - np.outer(sums, sums)
        eigenvalues, eigenvectors = leading_eigenpairs(
            embeddings.sparkSession, scatter, components
        )
        variances = [float(value / count**2) for value in eigenvalues]
        explained = [float(value / scatter.trace()) for value in eigenvalues]
        model = WhiteningModel(
            scale, count, list(sums), eigenvectors, variances, explained
        )
        return replace(model, identity_error=_identity_error(quantized, model))


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Filter to rows with a valid vector and add a `whitened` column. Duplicates are preserved.

    Elements beyond the fitted dimensions are ignored. Empty input returns no rows.
    """
    vector = embeddings[column]
    coordinates = model.project(quantize(vector, model.scale))
    return embeddings.filter(is_valid_vector(vector)).withColumn(
        "whitened", coordinates
    )


def _compute_moments(quantized: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the exact sum of outer products, after appending a constant 1 to each vector."""
    size = dimensions + 1
    cells = (
        quantized.mapInArrow(
            partial(_sum_products, size), "cell long, limbs long, value long"
        )
        .groupBy("cell", "limbs")
        .agg(F.sum(col("value").cast("decimal(28)")))
        .toArrow()
    )
    upper = np.zeros((size, size), object)
    for batch in cells.to_batches():
        for cell, limb_shift, value in zip(*batch.to_pydict().values()):
            upper.flat[cell] += int(value) << _LIMB_BITS * limb_shift
    return upper + np.triu(upper, 1).T


def _sum_products(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's outer products, splitting values into limbs to keep float64 sums exact."""
    sums = defaultdict(partial(np.zeros, (size, size), np.int64))
    for batch in batches:
        remaining = _to_padded_matrix(batch["x"], size)
        limbs = []
        remaining[:, -1] = 1
        while remaining.any():
            limbs.append(remaining.astype(np.int16).astype(float))
            remaining = (remaining >> _LIMB_BITS) + (limbs[-1] < 0)
        for (left_shift, left), (right_shift, right) in product(
            enumerate(limbs), repeat=2
        ):
            sums[left_shift + right_shift] += (left.T @ right).astype(np.int64)
    for shift, products in sums.items():
        cells = np.flatnonzero(np.triu(products))
        shifts = np.full(len(cells), shift)
        yield pa.record_batch(
            {"cell": cells, "limbs": shifts, "value": products.flat[cells]}
        )


def _identity_error(quantized: DataFrame, model: WhiteningModel) -> float:
    covariances = (
        quantized.select(model.project(col("x")).alias("whitened"))
        .select("whitened", posexplode("whitened").alias("row", "one"))
        .select("row", "one", posexplode("whitened").alias("column", "other"))
        .groupBy("row", "column")
        .agg(covar_pop("one", "other").alias("covariance"))
    )
    error = F.abs(col("covariance") - (col("row") == col("column")).cast("int"))
    return covariances.agg(F.max(error)).first()[0] or 0.0


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of longs to matrix rows, truncated or zero-padded to `width`."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=width)), np.int64)
    matrix[parent_indices(sizes_to_offsets(sizes)), concat_ranges(0 * sizes, sizes)] = (
        vectors.flatten().fill_null(0)
    )
    return matrix[:, :width]
