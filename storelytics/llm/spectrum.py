"""Compute the leading eigenpairs of an integer scatter matrix without floating-point instability.

1. Compute the characteristic polynomial modulo many primes by reduction to Hessenberg form
   (Cohen, 1993, algorithm 2.2.9). The Chinese remainder theorem recovers its exact coefficients.
2. All roots are real, so Descartes' rule of signs gives the exact number above any bound.
   Bisection isolates and refines them, and distinguishes a repeated root from two close ones.
3. Find each root's eigenspace by inverse iteration, at a precision chosen for the matrix.

The primes in step 1 and the roots in step 3 are independent and are distributed across Spark tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Context, Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Limits the size of broadcast matrices. A sum of this many products of two residues fits in int64.
MAX_ROWS = 2048
_PRIME_UPPER_BOUND = 1 << 26
# Root precision in bits. Roots that are equal at this precision count as one repeated root.
ROOT_BITS = 160
_ITERATIONS = 3


class Root(NamedTuple):
    """A tight lower bound (`value`) on a root, and its multiplicity among the requested roots."""

    value: Fraction
    times: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `count` positive eigenvalues, descending, and orthonormal eigenvectors as rows.

    The matrix must contain Python integers and be symmetric positive semi-definite. The
    largest-magnitude entry of each eigenvector is positive.
    """
    if not matrix.any():
        return [], np.zeros((0, len(matrix)))
    roots = list(largest_roots(characteristic_polynomial(spark, matrix), count))
    vectors = np.concatenate(_parallel_map(spark, _null_space, matrix, roots, "double"))
    values = [root.value for root in roots for _ in range(root.times)]
    return values, vectors.reshape(len(values), len(matrix))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(x I - matrix), highest degree first."""
    # The absolute coefficients sum to det(I + matrix), which is bounded by Hadamard's inequality.
    primes = _select_primes(2 * math.prod(1 + entry for entry in matrix.diagonal()))
    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    residues_by_prime = _parallel_map(spark, _polynomial_modulo, matrix, primes, "long")
    for prime, residues in zip(primes, residues_by_prime):
        delta = (residues.astype(object) - coefficients) % prime
        coefficients += delta * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def largest_roots(polynomial: Sequence[int], count: int) -> Iterator[Root]:
    """Yield up to `count` positive roots, descending, of a monic polynomial with all roots >= 0."""
    zero = Fraction(0)
    sum_of_roots = Fraction(-polynomial[1])
    # Each entry is an interval (low, high] with the number of roots above each endpoint.
    intervals = [(zero, sum_of_roots, _count_roots_above(polynomial, zero), 0)]
    while intervals:
        low, high, above_low, above_high = intervals.pop()
        num_roots = min(above_low, count) - above_high
        if num_roots <= 0:
            continue
        if (high - low) * 2**ROOT_BITS <= low:
            yield Root(low, num_roots)
            continue
        mid = (low + high) / 2
        if above_low - above_high == 1:
            # The sign flips at each root, so it shows which half contains an isolated root.
            above_mid = above_high + (
                (-1) ** above_high * next(_scaled_taylor_coefficients(polynomial, mid))
                < 0
            )
        else:
            above_mid = _count_roots_above(polynomial, mid)
        intervals += [
            (low, mid, above_low, above_mid),
            (mid, high, above_mid, above_high),
        ]


def _count_roots_above(polynomial: Sequence[int], bound: Fraction) -> int:
    signs = [
        value > 0 for value in _scaled_taylor_coefficients(polynomial, bound) if value
    ]
    return sum(left != right for left, right in pairwise(signs))


def _scaled_taylor_coefficients(
    polynomial: Sequence[int], point: Fraction
) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at `point`, lowest order first."""
    coeffs = [
        value * point.denominator**power for power, value in enumerate(polynomial)
    ]
    while coeffs:
        coeffs = list(
            accumulate(coeffs, lambda acc, value: acc * point.numerator + value)
        )
        yield coeffs.pop()


def _select_primes(bound: int) -> list[int]:
    """Select the largest usable primes until their product exceeds `bound`."""
    divisors = np.arange(3, math.isqrt(_PRIME_UPPER_BOUND) + 1, 2)
    candidates = (
        n for n in range(_PRIME_UPPER_BOUND - 1, 0, -2) if (n % divisors).all()
    )
    primes, product = [], 1
    while product <= bound:
        primes.append(next(candidates))
        product *= primes[-1]
    return primes


def _polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row k is the characteristic polynomial of the leading k x k submatrix, lowest degree first.
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    subdiagonal_products = np.ones(0, np.int64)
    for k in range(size):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weights = subdiagonal_products * hessenberg[: k + 1, k] % prime
        minors[k + 1] = (np.roll(minors[k], 1) - weights @ minors[: k + 1]) % prime
    return minors[size, ::-1]


def _reduce_to_hessenberg(residues: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix in place to a similar upper Hessenberg matrix modulo `prime`."""
    for row in range(1, len(residues) - 1):
        pivot = row + np.argmax(residues[row:, row - 1])
        if residues[pivot, row - 1]:
            residues[[row, pivot]] = residues[[pivot, row]]
            residues[:, [row, pivot]] = residues[:, [pivot, row]]
            inverse = pow(int(residues[row, row - 1]), -1, prime)
            factors = residues[row + 1 :, row - 1] * inverse % prime
            residues[row + 1 :] = (
                residues[row + 1 :] - np.outer(factors, residues[row])
            ) % prime
            residues[:, row] = (
                residues[:, row] + residues[:, row + 1 :] @ factors
            ) % prime
    return residues


def _null_space(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Return `root.times` orthonormal null vectors of (matrix - root * I) as one flat array."""
    bits = ROOT_BITS + math.ceil(matrix.trace() / root.value).bit_length() + 64
    with localcontext(Context(prec=math.ceil(bits * math.log10(2)))):
        shift = Decimal(root.value.numerator) / root.value.denominator
        solve = _make_lu_solver(matrix - np.identity(len(matrix), object) * shift)
        initial_vectors = np.random.default_rng(0).integers(
            1, 2**62, (root.times, len(matrix))
        )
        basis = initial_vectors.astype(object) * Decimal(1)
        for _ in range(_ITERATIONS):
            for i in range(root.times):
                vector = solve(basis[i])
                for basis_vector in basis[:i]:
                    vector -= basis_vector * (basis_vector @ vector)
                sign = 1 if max(vector, key=abs) > 0 else -1
                basis[i] = vector * sign / (vector @ vector).sqrt()
    return basis.astype(float).ravel()


def _make_lu_solver(factors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a Decimal matrix in place with partial pivoting and return a linear solver."""
    order = np.arange(len(factors))
    for k in range(len(factors)):
        pivot = k + np.argmax(abs(factors[k:, k]))
        factors[[k, pivot]], order[[k, pivot]] = factors[[pivot, k]], order[[pivot, k]]
        factors[k + 1 :, k] /= factors[k, k]
        factors[k + 1 :, k + 1 :] -= np.outer(factors[k + 1 :, k], factors[k, k + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        vector = rhs[order]
        for k in range(len(vector)):
            vector[k + 1 :] -= factors[k + 1 :, k] * vector[k]
        for k in reversed(range(len(vector))):
            vector[k] /= factors[k, k]
            vector[:k] -= factors[:k, k] * vector[k]
        return vector

    return solve


def _parallel_map(
    spark: SparkSession,
    func: Callable,
    matrix: np.ndarray,
    items: Sequence,
    element_type: str,
) -> list[np.ndarray]:
    """Run `func(matrix, item)` for each item on the cluster and return the arrays in item order."""
    broadcast = spark.sparkContext.broadcast((matrix, items))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_matrix, local_items = broadcast.value
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.record_batch(
                    {"id": [i], "result": [func(local_matrix, local_items[i])]}
                )

    num_partitions = min(len(items), spark.sparkContext.defaultParallelism)
    indices_df = spark.range(len(items), numPartitions=num_partitions)
    results = indices_df.mapInArrow(
        map_partition, f"id long, result array<{element_type}>"
    ).toArrow()
    broadcast.destroy()
    return [result.values.to_numpy() for result in results.sort_by("id")["result"]]
