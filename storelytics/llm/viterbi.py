"""Segment a character stream into vocabulary pieces without buffering the whole stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from math import inf

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18

# Maps each next character to (completed piece, piece score, child trie).
Trie = dict[str, tuple[str, float, "Trie"]]
# A survivor path: (current trie node, path score, start offset of its unfinished piece).
Survivor = tuple[Trie, float, int]


class StreamingViterbi:
    """Find the best path through the piece lattice for a unigram or byte-pair (BPE) vocabulary.

    With unigram scores, the best path has the highest total score. BPE scores only rank merges, and
    a sequence is the BPE encoding if and only if every adjacent pair is the encoding of its own
    concatenated text. BPE transitions are therefore either zero-cost or invalid, and only one path
    reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float], byte_pair: bool):
        self._ranks = scores
        self._window = max(map(len, scores), default=1)
        self._unknown = (
            0.0 if byte_pair else min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging) if byte_pair else None
        )
        self._trie: Trie = {}
        for piece in sorted(scores, key=len):
            node = self._trie
            for depth, character in enumerate(piece[:-1]):
                default_score = -inf if depth else self._unknown
                node = node.setdefault(character, (character, default_score, {}))[2]
            node[piece[-1]] = piece, 0.0 if byte_pair else scores[piece], {}

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces shortly after further input can no longer change them.

        A path survives while the characters since its last boundary are a prefix of some piece, so
        lookback is bounded by the longest piece. When the backpointers exceed that window,
        everything up to their convergence point is emitted and dropped from the buffer. In a long
        run of one character they may not converge until the run ends, so traceback is retried only
        each time the buffer doubles. An unknown character is emitted as its own piece.
        """
        root, is_valid_pair = self._trie, self._may_follow
        # `backpointers[n]` is the piece that ends `n` characters after the last emitted piece.
        backpointers, survivors, flush_threshold = [""], [(root, 0.0, 0)], self._window
        for character in characters:
            next_survivors = []
            best_score = -inf
            best_piece = character
            for node, score, start in survivors:
                if character in node:
                    piece, piece_score, children = node[character]
                    if children:
                        next_survivors.append((children, score, start))
                    if score + piece_score > best_score and (
                        not is_valid_pair or is_valid_pair(backpointers[start], piece)
                    ):
                        best_score = score + piece_score
                        best_piece = piece
            if character not in root and survivors[-1][1] + self._unknown > best_score:
                best_score = survivors[-1][1] + self._unknown
                best_piece = character
            next_survivors.append((root, best_score, len(backpointers)))
            backpointers.append(best_piece)
            survivors = next_survivors
            if len(backpointers) > flush_threshold:
                boundary = _find_convergence_point(backpointers, survivors)
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary]
                survivors = [
                    (node, score, start - boundary) for node, score, start in survivors
                ]
                flush_threshold = max(self._window, 2 * len(backpointers))
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE encodes the concatenated text as exactly these two pieces."""
        symbols = list(left + right)
        get_rank = self._ranks.get
        ranks = [
            get_rank(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while ranks and (best_rank := max(ranks)) > -inf:
            i = ranks.index(best_rank)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(symbols[i - 1] + symbols[i], -inf)
            if i < len(ranks):
                ranks[i] = get_rank(symbols[i] + symbols[i + 1], -inf)
        return symbols == ([left, right] if left else [right])


def _find_convergence_point(backpointers: list[str], survivors: list[Survivor]) -> int:
    """Return the latest boundary shared by the backpointer chains of all survivors."""
    convergence_point = len(backpointers) - 1
    for _, _, boundary in survivors:
        while convergence_point and boundary != convergence_point:
            if boundary > convergence_point:
                boundary -= len(backpointers[boundary])
            else:
                convergence_point -= len(backpointers[convergence_point])
    return convergence_point


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(path[-1])
    return path[::-1]
