"""Text quality features that distinguish prose from junk in any language with word separators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storelytics.llm.batches import (
    characters_up_to,
    code_points,
    parent_indices,
    split_words,
)

STATISTICS = (
    "log_words",
    "log_line_length",
    "log_word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "word_variety",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
)
# Common sentence punctuation. Any other non-alphanumeric, non-whitespace character is a symbol.
PUNCTUATION = ".,;:?'\"()-"
SHORT_WORD_LETTERS = 3
_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _SPACE, _BREAK, _PUNCTUATION = _CLASSES = range(7)
# Odd multiplier used to combine consecutive term ids into one hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per full text. All values are finite, even for empty text."""
    counts = _count_char_classes(texts)
    char_count = np.maximum(counts.sum(axis=0), 1)
    letter_count = counts[_SMALL] + counts[_CAPITAL]

    words = split_words(texts)
    text_ids = parent_indices(words.offsets)
    word_count = np.diff(words.offsets)
    word_denom = np.maximum(word_count, 1)
    is_short = np.diff(code_points(words.vocabulary)[1]) <= SHORT_WORD_LETTERS
    _, posting_text_ids, term_freqs = words.postings()
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, posting_text_ids, term_freqs)
    is_doubled = (np.diff(words.terms) == 0) & (np.diff(text_ids) == 0)

    features = {
        "log_words": np.log1p(word_count),
        "log_line_length": np.log1p(char_count / (counts[_BREAK] + 1)),
        "log_word_length": np.log1p((letter_count + counts[_DIGIT]) / word_denom),
        "letter_share": letter_count / char_count,
        "capital_share": counts[_CAPITAL] / np.maximum(letter_count, 1),
        "digit_share": counts[_DIGIT] / char_count,
        "space_share": counts[_SPACE] / char_count,
        "punctuation_share": counts[_PUNCTUATION] / char_count,
        "symbol_share": counts[_SYMBOL] / char_count,
        "short_word_share": np.bincount(text_ids, is_short[words.terms], len(texts))
        / word_denom,
        "word_variety": np.log1p(np.bincount(posting_text_ids, minlength=len(texts)))
        / np.log1p(word_denom),
        "top_word_share": max_term_freq / word_denom,
        "doubled_word_share": np.bincount(text_ids[1:], is_doubled, len(texts))
        / word_denom,
        "repeated_trigram_share": _count_repeated_trigrams(
            words.terms, text_ids, len(texts)
        )
        / word_denom,
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    points, offsets = code_points(texts)
    characters = characters_up_to(points)
    class_masks = {
        _CAPITAL: np.strings.isupper(characters),
        _SMALL: np.strings.isalpha(characters),
        _DIGIT: np.strings.isdigit(characters),
        _BREAK: characters == "\n",
        _SPACE: np.strings.isspace(characters),
        _PUNCTUATION: np.isin(characters, list(PUNCTUATION)),
    }
    class_offsets = np.select(
        list(class_masks.values()), list(class_masks), _SYMBOL
    ) * len(texts)
    bins = class_offsets[points] + parent_indices(offsets)
    return np.bincount(bins, minlength=len(_CLASSES) * len(texts)).reshape(
        len(_CLASSES), -1
    )


def _count_repeated_trigrams(
    terms: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that duplicate an earlier trigram in that text."""
    terms = terms.astype(np.uint64)
    text_bits = num_texts.bit_length()
    hashes = (
        (terms[:-2] * _HASH_MULTIPLIER + terms[1:-1]) * _HASH_MULTIPLIER + terms[2:]
    ) * _HASH_MULTIPLIER
    keys = hashes >> text_bits << text_bits | text_ids[2:].astype(np.uint64)
    keys = np.sort(keys[text_ids[2:] == text_ids[:-2]])
    repeat_text_ids = keys[1:][keys[1:] == keys[:-1]] & (1 << text_bits) - 1
    return np.bincount(repeat_text_ids.astype(np.int64), minlength=num_texts)
