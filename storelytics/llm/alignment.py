"""Approximate template matching using word-level edit distance."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

NGRAM_SIZE = 3


class Span(NamedTuple):
    """A template match. `similarity` is 1 - edit distance / word count of the longer sequence."""

    first_word: int
    end_word: int
    template: int
    label: str
    similarity: float

    def beats(self, other: Span) -> bool:
        """Return whether this span overlaps most of `other` and is a better match."""
        overlap = min(self.end_word, other.end_word) - max(
            self.first_word, other.first_word
        )
        covers_majority = 2 * overlap > other.end_word - other.first_word
        if self.template != other.template or other.similarity == 1:
            return covers_majority and self.similarity > other.similarity
        # Break ties so that only one alignment of the same match is kept.
        ranks_higher = (-self.similarity, self) < (-other.similarity, other)
        return ranks_higher and (covers_majority or self.end_word == other.end_word)


class Template:
    """A tokenized template and the bounds that any match with `min_similarity` must satisfy.

    A match has at most `drift` edits. Each edit affects at most n n-grams, so a match still shares
    at least `quorum` n-grams of `gram_words` words with the template. The n-gram size is the
    largest, up to `NGRAM_SIZE`, that keeps `quorum` positive.
    """

    def __init__(
        self, number: int, label: str, words: list[str], min_similarity: float
    ):
        self.number = number
        self.label = label
        self.words = words
        self.needed = min_similarity
        self.drift = math.ceil(len(words) / min_similarity) - len(words)
        self._masks: tuple[Counter, Counter] | None = None
        lengths = range(len(words), len(words) + self.drift + 1)
        for size in range(min(len(words), NGRAM_SIZE), 0, -1):
            shared_counts = (
                n - size + 1 - size * math.floor((1 - min_similarity) * n + 1e-9)
                for n in lengths
            )
            self.gram_words = size
            self.quorum = min(shared_counts)
            if self.quorum > 0:
                break

    def spans_in(self, words: list[str], offset: int) -> Iterator[Span]:
        """Yield matches by finding the best one in `words` and recursing on both sides of it.

        Span positions are shifted by `offset`.
        """
        if len(words) + self.drift >= len(self.words) and (
            best := self._best_copy(words)
        ):
            similarity, start, end = best
            yield from self.spans_in(words[:start], offset)
            yield Span(
                offset + start, offset + end, self.number, self.label, similarity
            )
            yield from self.spans_in(words[end:], offset + end)

    def _best_copy(self, words: list[str]) -> tuple[float, int, int] | None:
        """Return the best match as (similarity, start, end), or None if none meets the threshold.

        Ties are broken by shortest length, then earliest position.
        """
        self._masks = self._masks or self._places_as_bits()
        (forward_masks, reverse_masks), length = self._masks, len(self.words)
        min_distances = _edit_distances(
            map(forward_masks.__getitem__, words), length, anchored=False
        )
        best = (-self.needed, math.inf, 0)
        for edits, end in sorted(zip(min_distances, range(1, len(words) + 1))):
            # Upper bound on similarity: assume that every edit is an insertion.
            if 1 - edits / (length + edits) < -best[0]:
                break
            reversed_window = reversed(words[max(end - length - self.drift, 0) : end])
            distances = _edit_distances(
                map(reverse_masks.__getitem__, reversed_window), length, anchored=True
            )
            for width, distance in enumerate(distances, start=1):
                best = min(best, (distance / max(width, length) - 1, width, end))
        score, width, end = best
        return (-score, end - width, end) if end else None

    def _places_as_bits(self) -> tuple[Counter, Counter]:
        """Build each word's position bitmasks for the forward and reversed template."""
        masks = Counter(), Counter()
        for position, (word, reverse_word) in enumerate(
            zip(self.words, reversed(self.words))
        ):
            masks[0][word] |= 1 << position
            masks[1][reverse_word] |= 1 << position
        return masks


def select_best_spans(spans: list[Span]) -> list[Span]:
    """Drop spans superseded by a better overlapping span. `spans` must be distinct and sorted."""
    suppressed, active = set(), []
    for span in spans:
        active = [earlier for earlier in active if earlier.end_word > span.first_word]
        suppressed.update(earlier for earlier in active if span.beats(earlier))
        suppressed.update(span for earlier in active if earlier.beats(span))
        active.append(span)
    return [span for span in spans if span not in suppressed]


def _edit_distances(
    match_masks: Iterable[int], length: int, anchored: bool
) -> Iterator[int]:
    """Yield the edit distance to the template after each input word.

    If `anchored`, the distance is for the whole prefix read so far, otherwise for its best-matching
    suffix. Each word is given as a bitmask of its positions in the template. Uses the bit-parallel
    algorithm of Myers (1999), which encodes each column of the dynamic programming matrix as bit
    vectors of positive and negative deltas.
    """
    full_mask = (1 << length) - 1
    high_bit = length - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = length
    for match_mask in match_masks:
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit) - (horiz_neg >> high_bit)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
        yield distance
