"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
computes partial sums of the normal equations, whose size is independent of the data, so every
labelled row is used. Isotonic regression on out-of-fold scores then maps ridge scores to
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from storelytics.llm.batches import map_texts
from storelytics.llm.corpus import materialize_to_storage
from storelytics.llm.text_statistics import STATISTICS, text_statistics
from storelytics.sources.ranges import build_key_filter
from storelytics.sources.scratch import release

FOLDS = 3
# Ridge scores are grouped into bins of width 1 / SCORE_STEPS for calibration.
SCORE_STEPS = 256


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term.

    Statistics are clipped to the range seen in training, because the approximation is only noise
    far from the training examples.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            statistics.clip(self.lowest, self.highest) @ self.frequencies + self.phases
        )
        features = np.cos(angles) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge feature weights and a monotonic calibration curve from scores to probabilities."""

    features: FourierMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """The probability that a text is good. It is 0 for a null text or one without words."""
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        raw_scores = self.features(statistics) @ self.weights
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        calibrated = np.interp(raw_scores, self.ridge_scores, self.probabilities)
        return pa.array(calibrated.round(9) * has_words)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null ids and labels are ignored, and multiple labels for a document are averaged. With no
    training examples, every text with words scores 0.5. Duplicate documents count as separate
    examples. Text is never shuffled, and as long as the labelled ids can be broadcast, statistics
    are computed only for labelled documents.
    """
    labels = materialize_to_storage(
        labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    )
    document_stats = documents.transform(build_key_filter(labels, "doc_id")).select(
        "doc_id",
        pmod(xxhash64("text"), lit(FOLDS)).alias("fold"),
        map_texts(col("text"), _statistics_as_lists, "array<double>").alias(
            "statistics"
        ),
    )
    examples = materialize_to_storage(
        document_stats.join(labels, "doc_id").drop("doc_id")
    )
    mapping = _fit_fourier_map(examples, n_features, seed)

    cells = examples.mapInArrow(
        partial(_accumulate_normal_equations, mapping), "cell long, value double"
    )
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    fold_equations = np.zeros((FOLDS, n_features + 1, n_features + 2))
    fold_equations.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    total = fold_equations.sum(axis=0)

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(n_features + 1), equations[:, -1]
        )

    out_of_fold_weights = np.array([solve(total - fold) for fold in fold_equations])
    scored = examples.mapInArrow(
        partial(_score_out_of_fold, mapping, out_of_fold_weights),
        "step long, label double",
    )
    bins = scored.groupBy("step").agg(F.sum("label"), count("*")).collect()
    release(labels, examples)
    bins, positives, counts = np.array(sorted(bins) or [(0, 0.5, 1)]).T
    return QualityModel(
        mapping,
        solve(total),
        bins / SCORE_STEPS,
        isotonic_regression(positives, counts),
    )


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a quality `score` and a `predicted` label: 1 if `score >= threshold`, otherwise 0."""
    scored = documents.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the documents that `classify_quality` would label 1, without adding columns."""
    return documents.filter(model.score(col("text")) >= threshold)


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to `sums / counts` by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums, counts, pool_sizes = np.array(pools).T
    return np.repeat(sums / counts, pool_sizes.astype(int))


def _fit_fourier_map(examples: DataFrame, n_features: int, seed: int) -> FourierMap:
    """Fit a Fourier feature map over standardised statistics.

    The kernel bandwidth is the typical distance of an example from the mean.
    """
    values = examples.select(posexplode("statistics").alias("statistic", "value"))
    agg_exprs = F.min("value"), F.max("value"), stddev_pop("value")
    summary = np.zeros((len(STATISTICS), len(agg_exprs)))
    for statistic, *agg_values in values.groupBy("statistic").agg(*agg_exprs).collect():
        summary[statistic] = agg_values
    minima, maxima, stddevs = summary.T
    bandwidths = np.where(maxima > minima, stddevs, 1) * np.sqrt(len(STATISTICS))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(STATISTICS), n_features)) / bandwidths[:, None]
    return FourierMap(
        minima, maxima, frequencies, rng.uniform(0, 2 * np.pi, n_features)
    )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())


def _extract_features(mapping: FourierMap, batch: pa.RecordBatch) -> np.ndarray:
    return mapping(
        batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    )


def _accumulate_normal_equations(
    mapping: FourierMap, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate one partition's normal equations, `[X.T @ X | X.T @ y]`, for each fold."""
    n_weights = len(mapping.phases) + 1
    sums = np.zeros((FOLDS, n_weights, n_weights + 1))
    for batch in batches:
        rows = np.column_stack([_extract_features(mapping, batch), batch["label"]])
        for fold in range(FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    cells = np.flatnonzero(sums)
    yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})


def _score_out_of_fold(
    mapping: FourierMap, without_fold: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = (_extract_features(mapping, batch) * without_fold[batch["fold"]]).sum(
            axis=1
        )
        bins = np.rint(scores.clip(-1, 2) * SCORE_STEPS).astype(np.int64)
        yield pa.record_batch({"step": bins, "label": batch["label"]})
