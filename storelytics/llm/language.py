"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each rotated by its position. A text's profile is the sum of its trigram vectors,
and a language's prototype is the sum of its texts' profiles. The predicted language is the one
whose prototype has the highest cosine similarity to the text's profile.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storelytics.llm.batches import (
    characters_up_to,
    code_points,
    map_texts,
    parent_indices,
    wrap_texts,
    iter_text_slices,
)

UNDETERMINED = "und"
# Prototypes are sent to every task, so the number of languages is capped.
MAX_LANGUAGES = 2000
# Training weights are quantized to integers on this scale so that their sums are exact.
_QUANTIZATION_STEPS = 4096
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(examples: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit prototypes on all rows with a non-null `lang` and a `text` that contains letters.

    Rows are weighted equally, regardless of text length.
    """
    examples = examples.select("lang", "text").filter("lang IS NOT NULL")
    language_rows = (
        examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in language_rows)

    partial_sums = examples.mapInArrow(
        partial(_sum_language_vectors, languages, dimensions), "cell long, value long"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((len(languages), dimensions))
    sums.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    nonzero = np.flatnonzero(sums.any(axis=1))
    return LanguageModel(
        tuple(languages[row] for row in nonzero), _normalize_rows(sums[nonzero])
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the cosine similarity clipped to [0, 1].

    A text without letters, or a model without languages, yields "und" and a score of 0. Ties are
    broken alphabetically.
    """
    prediction = map_texts(
        col("text"),
        partial(_predict_languages, model),
        "lang_pred string, score double",
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    label_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        trigrams = _Trigrams(texts)
        shape = len(texts), model.prototypes.shape[1]
        profiles = trigrams.bundle(trigrams.text, np.float32, shape)
        has_letters = np.bincount(trigrams.text, minlength=len(texts)) > 0
        cosines = (
            _normalize_rows(profiles[has_letters].astype(np.float64))
            @ model.prototypes.T
        )
        cosines = cosines.round(9)
        label_ids[has_letters], scores[has_letters] = cosines.argmax(
            axis=1
        ), cosines.max(axis=1).clip(0, 1)
    labels = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _sum_language_vectors(
    languages: list[str], dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(languages), dimensions), np.int64)
    for batch, texts in iter_text_slices(batches):
        trigrams = _Trigrams(texts)
        label_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        sums += trigrams.bundle(
            label_ids[trigrams.text], np.float64, sums.shape
        ).astype(np.int64)
    cells = np.flatnonzero(sums)
    yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


class _Trigrams:
    """Sparse trigram weights as parallel `text`, `trigram` and `weight` arrays, sorted by trigram.

    Non-letters are treated as spaces, and a trigram's middle character must be a letter. Weights
    scale with the square root of the count, so that one repeated word doesn't dominate.
    """

    def __init__(self, texts: pa.Array):
        chars, offsets = code_points(wrap_texts(pc.utf8_lower(texts), " ", " "))
        is_letter = np.strings.isalpha(characters_up_to(chars))
        letters = np.flatnonzero(
            is_letter & (np.bincount(chars, minlength=len(is_letter)) > 0)
        )
        self.alphabet = [" ", *map(chr, letters)]
        char_to_code = np.zeros(len(is_letter), np.int64)
        char_to_code[letters] = np.arange(1, len(self.alphabet))

        codes = char_to_code[chars]
        size = len(self.alphabet)
        trigrams = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
        pair_keys = (trigrams * len(texts) + parent_indices(offsets)[1:-1])[
            codes[1:-1] > 0
        ]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        trigrams, self.text = np.divmod(pair_keys, len(texts))
        is_new = np.diff(trigrams, prepend=-1) > 0
        self.trigram = np.cumsum(is_new) - 1
        self.spelling = np.unravel_index(trigrams[is_new], (size, size, size))
        frequencies = counts / np.bincount(self.text, counts)[self.text]
        self.weight = np.ceil(_QUANTIZATION_STEPS * np.sqrt(frequencies))

    def bundle(
        self, target_rows: np.ndarray, dtype: type, shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum the weighted trigram vectors into their `target_rows` of a new matrix."""
        n_rows, dimensions = shape
        digests = b"".join(
            hashlib.shake_128(c.encode()).digest(dimensions) for c in self.alphabet
        )
        letter_vectors = (
            np.frombuffer(digests, np.int8).reshape(-1, dimensions) >> 7 | 1
        )
        rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]

        sums = np.zeros(shape, dtype)
        for start in range(0, len(self.spelling[0]), _TRIGRAM_BATCH_SIZE):
            batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
            first, middle, last = (
                table[codes[batch]] for table, codes in zip(rotated, self.spelling)
            )
            vectors = (first * middle * last).astype(dtype)
            entries = slice(*np.searchsorted(self.trigram, [batch.start, batch.stop]))
            cells = target_rows[entries] * len(vectors) + self.trigram[entries] - start
            weights = np.bincount(cells, self.weight[entries], n_rows * len(vectors))
            sums += weights.reshape(n_rows, -1).astype(dtype) @ vectors
        return sums
