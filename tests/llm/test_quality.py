"""Tests for the quality classifier against held-out labels and reference computations."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storelytics.llm.quality import (
    FOLDS,
    SCORE_STEPS,
    classify_quality,
    drop_low_quality,
    fit_quality,
    isotonic_regression,
)
from storelytics.llm.queries import document_quality
from storelytics.llm.text_statistics import STATISTICS, text_statistics
from storelytics.operators.frames import create_small_df
from tests.llm.texts import (
    documents,
    clashing_columns_preserved,
    generate_prose,
    records,
    table,
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def corrupt_text(text: str) -> str:
    """Corrupt the text to produce a synthetic low-quality example."""
    return text.upper().replace(" ", "$$$ ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    true_labels = {row["doc_id"]: row["quality"] for row in table(sample, "labels")}
    actual = records(document_quality(spark, sample))
    assert len(actual) == len(table(sample, "documents"))
    for row in actual:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row for row in actual if row["held_out"] and row["doc_id"] in true_labels
    ]
    test_set = [(row, true_labels[row["doc_id"]]) for row in held_out]
    assert np.mean([row["predicted"] == label for row, label in test_set]) > 0.95
    brier_score = np.mean([(row["score"] - label) ** 2 for row, label in test_set])
    assert brier_score < np.var([label for _, label in test_set]) / 3


def test_distributed_fit_matches_kernel_ridge_and_scores_edge_cases(spark):
    rng = random.Random(10)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(90)]
    texts = [text if n % 3 else corrupt_text(text) for n, text in enumerate(texts)]
    targets = [int(n % 3 > 0) for n in range(90)]
    edge_cases = [
        (90, None),
        (91, ""),
        (92, "?!"),
        (None, generate_prose(rng, 100_000)),
        (None, corrupt_text(texts[1])),
    ]
    corpus_df = documents(spark, [*enumerate(texts), *edge_cases])
    labels_df = labels(
        spark, [*enumerate(targets), (1, 1), (None, 0), (90, None), (404, 1)]
    )
    model = fit_quality(corpus_df, labels_df, ridge=0.5)

    statistics = text_statistics(pa.array(texts))
    features = model.features(statistics)
    expected_weights = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(257), features.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scaled = statistics / np.maximum(statistics.std(axis=0), 1e-9)
    squared_distances = ((scaled[:, None] - scaled) ** 2).sum(axis=2)
    kernel = np.exp(-squared_distances / 2 / len(STATISTICS))
    assert np.abs(features @ features.T - 1 - kernel).mean() < 0.08

    actual = records(classify_quality(corpus_df, model))
    assert [row["predicted"] for row in actual] == [
        *targets,
        0,
        0,
        0,
        1,
        0,
    ] and clashing_columns_preserved(actual)
    assert [row["score"] for row in actual[90:93]] == [0, 0, 0]
    assert drop_low_quality(corpus_df, model).count() == sum(targets) + 1


def test_calibrated_scores_match_reference_with_duplicate_documents(spark):
    rng = random.Random(11)
    texts = [generate_prose(rng, rng.randint(20, 99)) for _ in range(70)]
    rows = [(n, text if n % 3 else corrupt_text(text)) for n, text in enumerate(texts)]
    rows += rows[:9]
    targets = {n: int((n % 3 > 0) != (n % 8 == 0)) for n in range(70)}
    corpus_df = documents(spark, rows).selectExpr(
        "*", "'old' AS score", "xxhash64(text) AS predicted"
    )
    model = fit_quality(corpus_df, labels(spark, targets.items()))
    actual = records(classify_quality(corpus_df, model))

    x = model.features(text_statistics(pa.array([text for _, text in rows])))
    y = np.array([targets[n] for n, _ in rows])
    folds = np.array([row["predicted"] % FOLDS for row in records(corpus_df)])

    def fit_predict_ridge(train_mask: np.ndarray) -> np.ndarray:
        return x @ np.linalg.solve(
            x[train_mask].T @ x[train_mask] + 0.1 * np.eye(257),
            x[train_mask].T @ y[train_mask],
        )

    out_of_fold = np.choose(
        folds, [fit_predict_ridge(folds != fold) for fold in range(FOLDS)]
    )
    bins, bin_indices = np.unique(
        np.rint(out_of_fold * SCORE_STEPS), return_inverse=True
    )
    calibration_curve = isotonic_regression(
        np.bincount(bin_indices, y), np.bincount(bin_indices)
    )
    expected = np.interp(
        fit_predict_ridge(folds >= 0), bins / SCORE_STEPS, calibration_curve
    )
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-6)
    assert [row["predicted"] for row in actual] == [
        row["score"] >= 0.3 for row in actual
    ]


def test_text_statistics_match_hand_computed_values():
    rows = text_statistics(pa.array(["", "Ab ab, ab ab\nlonger #1", "ab"]))
    actual = dict(zip(STATISTICS, rows[1]))
    assert np.isfinite(rows).all()
    assert actual["log_words"] == np.log1p(6) and actual["log_line_length"] == np.log1p(
        11
    )
    assert (actual["capital_share"], actual["symbol_share"]) == (1 / 14, 1 / 22)
    assert (actual["top_word_share"], actual["repeated_trigram_share"]) == (
        4 / 6,
        1 / 6,
    )
    assert actual["doubled_word_share"] == 3 / 6


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 30)
    sums = rng.binomial(counts, np.linspace(0.1, 0.9, 30))

    def mean(first: int, last: int) -> float:
        return sums[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(mean(a, b) for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    ]
    assert isotonic_regression(sums, counts) == pytest.approx(expected)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality(documents(spark, []), labels(spark, []))
    assert (
        classify_quality(documents(spark, [(1, "Any words.")]), model).first().score
        == 0.5
    )
    assert classify_quality(documents(spark, []), model).collect() == []
