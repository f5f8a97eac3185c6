"""Tests for whitening against a floating-point reference and on inputs needing exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from storelytics.llm.queries import whitened_embeddings
from storelytics.llm.spectrum import (
    characteristic_polynomial,
    largest_roots,
    leading_eigenpairs,
)
from storelytics.llm.whitening import fit_whitening, whiten
from storelytics.operators.frames import create_small_df
from tests.llm.texts import (
    clashing_columns_preserved,
    records,
    table,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def embeddings(spark, vectors):
    df = create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    return (
        with_clashing_columns(df)
        .selectExpr("*", "'old' AS whitened", "0 AS x")
        .coalesce(3)
    )


def faddeev_leverrier(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial in exact integers using Faddeev-LeVerrier."""
    coefficients, power = [1], np.zeros_like(matrix)
    for k in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.identity(len(matrix), object))
        coefficients.append(-power.trace() // k)
    return coefficients


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, sample, tmp_path):
    vectors = [row["embedding"] for row in table(sample, "embeddings")]
    vectors += [vectors[0]] * 200
    embeddings(spark, vectors + INVALID_VECTORS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = whitened_embeddings(spark, str(tmp_path)).toArrow().to_pandas()
    actual = actual.sort_values(["vec_id", "component"])

    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (
        (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-5:-1]
    whitened = actual.whitened.to_numpy().reshape(-1, 4)
    assert actual.vec_id.tolist() == np.repeat(range(len(vectors)), 4).tolist()
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-10
    )
    assert actual.explained[:4].tolist() == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    deviations = ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(
        axis=1
    )
    assert actual.deviation[::4].tolist() == deviations.tolist()
    assert set(actual.n) == {len(unique_points)} and actual.identity_error.max() < 1e-12


@pytest.mark.parametrize(
    "rows, columns, bits", [(1, 1, 3), (3, 9, 2), (20, 7, 62), (9, 12, 1)]
)
def test_characteristic_polynomial_is_exact(spark, rows, columns, bits):
    points = (
        np.random.default_rng(bits).integers(0, 2**bits, (rows, columns)).astype(object)
    )
    points[:, columns // 2 : columns - 2] = 0
    scatter = points.T @ points
    assert characteristic_polynomial(spark, scatter) == faddeev_leverrier(scatter)


def test_distinguishes_repeated_roots_from_close_roots():
    roots = [10**30 + 1, 10**30, 10**30, 8, 8, 8, 1, 0, 0]
    polynomial = faddeev_leverrier(np.diag(np.array(roots, object)))
    actual = [
        (math.ceil(root.value), root.times) for root in largest_roots(polynomial, 20)
    ]
    assert actual == [(10**30 + 1, 1), (10**30, 2), (8, 3), (1, 1)]
    assert [root.times for root in largest_roots(polynomial, 5)] == [1, 2, 2]


def test_resolves_eigenpairs_indistinguishable_in_double_precision(spark):
    eigenvalues, eigenvectors = leading_eigenpairs(
        spark, np.array([[10**30, 1], [1, 10**30]], object), 2
    )
    assert abs(eigenvalues[0] - eigenvalues[1] - 2) < Fraction(1, 10**12)
    assert abs(eigenvectors @ [[1, 1], [1, -1]]) == pytest.approx(
        math.sqrt(2) * np.eye(2), abs=1e-15
    )


def test_equal_variances_yield_orthonormal_components(spark):
    axis_vectors = [row.tolist() for sign in (1, -1) for row in sign * np.eye(6)]
    model = fit_whitening(embeddings(spark, axis_vectors))
    assert model.explained == pytest.approx([1 / 6] * 4)
    assert model.components @ model.components.T == pytest.approx(np.eye(4), abs=1e-15)
    assert model.identity_error < 1e-14


def test_preserves_precision_with_large_mean_and_uneven_scales(spark):
    points = np.random.default_rng(1).integers(-9, 9, (50, 3)) * [2.0**48, 1, 1]
    models = [
        fit_whitening(embeddings(spark, (points + offset).tolist()))
        for offset in (0, -(2.0**51))
    ]
    assert models[0].variances == models[1].variances and len(models[1].variances) == 3
    assert (models[0].components == models[1].components).all()
    assert models[1].identity_error < 1e-12


def test_handles_collinear_ragged_and_extreme_vectors(spark, tmp_path):
    df = embeddings(
        spark, [[], [1.0], [2.0, 0.0, 0.0], [2.0, 0.0, 0.0], *INVALID_VECTORS]
    )
    actual = sorted(
        records(whiten(df, fit_whitening(df))), key=lambda row: row["vec_id"]
    )
    coordinates = [value for row in actual for value in row["whitened"]]
    assert coordinates == pytest.approx(np.array([-1, 0, 1, 1]) * math.sqrt(1.5))
    assert clashing_columns_preserved(actual)

    embeddings(spark, [[1e300], [-1e300]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    extreme_rows = records(whitened_embeddings(spark, str(tmp_path)))
    assert {(row["whitened"], row["deviation"]) for row in extreme_rows} == {
        (1.0, None),
        (-1.0, None),
    }


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.5, 0.25]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
