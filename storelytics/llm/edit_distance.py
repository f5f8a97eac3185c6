"""Bounded edit distance checks implemented with built-in Spark SQL functions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    bitwise_not,
    call_function,
    get,
    least,
    length,
    lit,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from storelytics.llm.expressions import let

# The band of 2 * max_edits + 1 diagonals and its carry bit must fit in an integer.
MAX_EDITS = 14
_BINARY_SEARCH_STEPS = [1 << power for power in reversed(range(30))]


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the strings' Levenshtein distance, in code points, is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the number of edits must be from 0 to {MAX_EDITS}")
    pair = struct(left.alias("one"), right.alias("other"))
    trimmed = let(let(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    char_arrays = let(
        trimmed, lambda texts: array(_split_chars(texts.one), _split_chars(texts.other))
    )
    distance = let(
        char_arrays, lambda arrays: _banded_distance(arrays[0], arrays[1], max_edits)
    )
    return when(
        F.abs(length(left) - length(right)) <= max_edits, distance <= max_edits
    ).otherwise(False)


def ngram_parity_sketch(text: Column) -> Column:
    """Build a parity sketch of hashed character unigrams and bigrams for `may_be_within_edits`."""

    def compute_parity(hashes: Column) -> Column:
        def flip_bit(acc: Column, hash_value: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("long"), hash_value)
            )

        return aggregate(hashes, lit(0).cast("long"), flip_bit)

    def build_sketch(code_points: Column) -> Column:
        bigram_hashes = transform(
            code_points, lambda code, i: F.hash(code, get(code_points, i + 1))
        )
        return struct(
            compute_parity(code_points).alias("letters"),
            compute_parity(bigram_hashes).alias("pairs"),
        )

    return let(transform(split(text, ""), lambda char: F.ascii(char)), build_sketch)


def may_be_within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Prefilter on two sketches, returning false only if the edit distance exceeds `max_edits`.

    A single edit flips at most two unigram bits and four bigram bits.
    """
    unigram_diff = bit_count(left["letters"].bitwiseXOR(right["letters"]))
    bigram_diff = bit_count(left["pairs"].bitwiseXOR(right["pairs"]))
    return (unigram_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix in code points, using binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(prefix_len: Column, step: Column) -> Column:
            is_match = left.substr(prefix_len + 1, step) == right.substr(
                prefix_len + 1, step
            )
            return when(
                (prefix_len + step <= min_length) & is_match, prefix_len + step
            ).otherwise(prefix_len)

        return aggregate(lit(_BINARY_SEARCH_STEPS), lit(0), extend_prefix)

    return let(least(length(left), length(right)), binary_search)


def _split_chars(text: Column) -> Column:
    return F.slice(split(text, ""), 1, length(text))


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix and reverse both strings. Both steps preserve the edit distance."""

    def reverse_suffixes(prefix_len: Column) -> Column:
        fields = ("one", "other")
        return struct(
            *[
                reverse(substr(pair[name], prefix_len + 1)).alias(name)
                for name in fields
            ]
        )

    return let(common_prefix_length(pair.one, pair.other), reverse_suffixes)


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays if at most `max_edits`, otherwise some larger value.

    This is Myers's bit-vector algorithm on a band that slides along the diagonal (Hyyrö, 2003).
    In column `j`, bit `b` represents row `j - max_edits + b`. `up` and `down` mark the cells with a
    vertical delta of +1 and -1. The distance is tracked along the diagonal that ends in the last
    cell, where it is non-decreasing.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_first_row = (1 << max_edits) - 1
    length_diff = size(row_chars) - size(col_chars)

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def advance(state: Column, col_idx: Column) -> Column:
        up, down = state.up, state.down
        match_bits = [
            when(
                get(row_chars, col_idx + (bit - max_edits)) == col_chars[col_idx],
                1 << bit,
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        ]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
            return (
                carry_bits.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(band_mask)
            )

        def slide_band(diagonal_zero: Column) -> Column:
            horizontal_up = down.bitwiseOR(bitwise_not(diagonal_zero.bitwiseOR(up)))
            horizontal_down = up.bitwiseAND(diagonal_zero)
            shifted_zero = shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_down.bitwiseOR(
                    bitwise_not(shifted_zero.bitwiseOR(horizontal_up))
                ).bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_up),
                state.distance + 1 - bit_get(diagonal_zero, length_diff + max_edits),
            )

        next_state = let(
            let(reduce(operator.add, match_bits), compute_diagonal_zero), slide_band
        )
        return when(state.distance > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(band_mask - above_first_row), lit(above_first_row), F.abs(length_diff)
    )
    return aggregate(
        transform(col_chars, lambda _, i: i), initial_state, advance
    ).distance
