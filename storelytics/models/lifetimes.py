"""Customer lifetime and purchase frequency model for order histories of any length.

Each customer's orders follow a Poisson process until an unobserved dropout (Schmittlein, Morrison
and Colombo, 1987). Purchase and dropout rates are both latent, so the model fits mixture weights
over a grid of their combinations. Rates are per day and independent of the store's age, so a few
months of orders are enough to forecast a year ahead.

Spark aggregates buyers into bins by purchase history. The bins are logarithmic with no upper limit,
so their number is bounded by the length of the history rather than the number of buyers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, log2

from storelytics.operators.frames import create_small_df

BINS_PER_DOUBLING = 4
# The purchase rate grid ranges from one order per this many days to the most frequent buyer's rate.
MAX_PURCHASE_INTERVAL_DAYS = 2000
RATES_PER_DOUBLING = 2
# Grid of mean customer lifetimes (days until dropout).
LIFETIME_DAYS = np.geomspace(120, 7680, 7)
EM_ITERATIONS = 200
_LIFETIME_QUANTILES = (np.arange(16) + 0.5) / 16
_BIN_COLUMNS = ("repeats_band", "active_band", "silent_band")


class LifetimeModel:
    """Customer lifetime model fitted to buyers' `orders`, `tenure_days` and `recency_days`."""

    def __init__(self, buyers: DataFrame):
        features = {
            "repeats": col("orders") - 1,
            "active": col("tenure_days") - col("recency_days"),
            "silent": col("recency_days"),
        }
        self._buyers = buyers.withColumns(
            dict(zip(_BIN_COLUMNS, map(_log_bin, features.values())))
        )
        sums = [F.sum(feature) for feature in features.values()]
        bins = sorted(
            self._buyers.groupBy(*_BIN_COLUMNS).agg(F.count("*"), *sums).collect()
        )
        self._kinds = [row[: len(_BIN_COLUMNS)] for row in bins]
        counts, *sums = (
            np.array([row[len(_BIN_COLUMNS) :] for row in bins], float).reshape(-1, 4).T
        )
        frequency, active_days, recency_days = (
            (total / counts)[:, None, None] for total in sums
        )

        max_rate = max((frequency / (active_days + 1)).max(initial=0), 1)
        steps = np.arange(
            np.log2(max_rate * MAX_PURCHASE_INTERVAL_DAYS) * RATES_PER_DOUBLING + 1
        )
        self._pace = (2 ** (steps / RATES_PER_DOUBLING) / MAX_PURCHASE_INTERVAL_DAYS)[
            :, None
        ]
        self._either = total_rate = self._pace + 1 / LIFETIME_DAYS

        # Since the last order, a customer has either stayed active without ordering or dropped out.
        p_active = np.exp(-total_rate * recency_days)
        p_dropout = (1 - self._pace / total_rate) * (1 - p_active)
        log_likelihood = (
            frequency * np.log(self._pace)
            - total_rate * active_days
            + np.log(p_active + p_dropout)
        )
        likelihood = np.exp(
            log_likelihood - log_likelihood.max(axis=(1, 2), keepdims=True)
        )
        posterior = likelihood * _fit_mixture_weights(likelihood, counts)
        # Per bin, the joint posterior of each (purchase rate, lifetime) and of still being active.
        self._present = (
            posterior
            / posterior.sum(axis=(1, 2), keepdims=True)
            * p_active
            / (p_active + p_dropout)
        )

    def with_chance_of_no_order(self, days: int, output_col: str) -> DataFrame:
        """Add each buyer's probability of placing no orders in the next `days` as `output_col`."""
        p_order = self._pace / self._either * (1 - np.exp(-self._either * days))
        return self._with(
            output_col, (1 - (self._present * p_order).sum(axis=(1, 2))).clip(0, 1)
        )

    def with_median_orders(self, days: int, output_col: str) -> DataFrame:
        """Add each buyer's predicted median order count for the next `days` as `output_col`."""
        active_days = np.minimum(
            -LIFETIME_DAYS[:, None] * np.log(_LIFETIME_QUANTILES), days
        )
        expected = self._pace[..., None] * active_days
        steps = np.arange(np.log2(2 * expected.max() + 2) * 2 * BINS_PER_DOUBLING)
        order_counts = np.unique(np.round(2 ** (steps / (2 * BINS_PER_DOUBLING))))
        tail_probs = np.array(
            [_poisson_tail(expected, int(n)).mean(axis=2) for n in order_counts]
        )
        at_most_median = (
            np.tensordot(self._present, tail_probs, [(1, 2), (1, 2)]) >= 0.5
        )
        return self._with(output_col, (at_most_median * order_counts).max(axis=1))

    def _with(self, output_col: str, values: np.ndarray) -> DataFrame:
        rows = [
            (*bin_key, value)
            for bin_key, value in zip(self._kinds, values.round(9).tolist())
        ]
        schema = (
            ", ".join(f"{column} long" for column in _BIN_COLUMNS)
            + f", {output_col} double"
        )
        lookup = create_small_df(self._buyers.sparkSession, rows, schema)
        return self._buyers.join(broadcast(lookup), list(_BIN_COLUMNS)).drop(
            *_BIN_COLUMNS
        )


def _log_bin(count: Column) -> Column:
    return floor(BINS_PER_DOUBLING * log2(count + 1))


def _fit_mixture_weights(likelihood: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for independent purchase rates and lifetimes by expectation maximisation.

    A pseudocount of one, spread uniformly over the grid, keeps every weight positive.
    """
    weights = uniform = np.full(likelihood.shape[1:], 1 / np.prod(likelihood.shape[1:]))
    for _ in range(EM_ITERATIONS):
        expected_counts = (
            weights
            * np.tensordot(counts / np.tensordot(likelihood, weights), likelihood, 1)
            + uniform
        )
        joint_probs = expected_counts / expected_counts.sum()
        weights = np.outer(joint_probs.sum(axis=1), joint_probs.sum(axis=0))
    return weights


def _poisson_tail(mean: np.ndarray, count: int) -> np.ndarray:
    """Return the Poisson probability of at least `count` events, approximated for large counts."""
    if count > 32:
        return (1 + np.tanh(1.7 * (np.sqrt(mean) - np.sqrt(count - 0.25)))) / 2
    factors = mean[..., None] / np.arange(1, count)
    return 1 - np.exp(
        np.log1p(np.minimum(factors, 1e6).cumprod(axis=-1).sum(axis=-1)) - mean
    )
