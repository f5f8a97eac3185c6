"""One shard's BM25 index, searched by block-max WAND (Ding and Suel, 2011).

The cursors of many queries move together, as arrays, over a window of documents at a time:

1. Shallow move. The block maxima of a query's lists are added up per block of documents, and a
   block that can't reach the query's threshold is skipped without reading a posting.
2. Pivots. The longest lists, whose maxima together stay below the threshold, can't make a match by
   themselves. They wait in the tail while the others lead. A document in a leading list is a pivot
   if its score so far and the tail's block maxima reach the threshold.
3. Deep move. The tail's cursors jump to the pivots alone, which completes their scores.

Queries that ask for the same list share its cursor, so a list is read and weighed once for all of
them, and only in the blocks where some query can still reach its threshold.

Scores are whole multiples of 1 / `UNIT`. Their sums are exact in any order, so bounds are safe and
equal documents tie on whichever shards they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from storelytics.llm.batches import sizes_to_offsets, concat_ranges, runs

SCORE_SCALE = 2.0**30
BLOCK_DOCUMENTS = 256
# The tail may claim this share of the threshold. More would turn many documents into pivots.
TAIL_FRACTION = 0.25
# A list that holds this share of the documents is added up by a matrix product.
LONG_LIST_FRACTION = 0.1
# Queries are scored in groups that have about this many scores between them.
GROUP_WORK = 1 << 20
_CONTRIBUTION_DTYPE = np.dtype([("place", np.intp), ("gain", np.float64)])


class Queries(NamedTuple):
    """Distinct terms and their weights, ordered by the number of the query that they belong to."""

    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Hits(NamedTuple):
    """Documents that queries found, with their scores."""

    query: np.ndarray
    document: np.ndarray
    score: np.ndarray

    def ranks(self) -> np.ndarray:
        """Each hit's place from 1 among those of its query, if they are ordered by query."""
        return np.arange(len(self.query)) - np.searchsorted(self.query, self.query) + 1


class _Cursors(NamedTuple):
    """The distinct weighted terms of all queries, longest list first, with weights in units."""

    term: np.ndarray
    weight: np.ndarray


class _QueryCursorPairs(NamedTuple):
    """Which queries use which cursors, ordered by both."""

    query: np.ndarray
    cursor: np.ndarray

    def within(self, members: slice) -> _QueryCursorPairs:
        """Those of a range of queries, which are numbered from zero."""
        rows = slice(*np.searchsorted(self.query, [members.start, members.stop]))
        return _QueryCursorPairs(self.query[rows] - members.start, self.cursor[rows])


class _ScoreContributions:
    """What each cursor adds to some of `width` places, which are blocks or documents."""

    def __init__(
        self,
        sizes: np.ndarray,
        place: np.ndarray,
        gain: np.ndarray,
        long: int,
        width: int,
    ):
        """Cursor `i` has the next `sizes[i]` places. The first `long` cursors become a matrix."""
        offsets = sizes_to_offsets(sizes)
        in_matrix = slice(offsets[long])
        in_lists = slice(offsets[long], None)
        self._matrix = np.zeros((long, width))
        self._matrix[np.repeat(np.arange(long), sizes[:long]), place[in_matrix]] = gain[
            in_matrix
        ]
        # As byte strings, a query's lists are copied whole instead of posting by posting.
        data = np.rec.fromarrays(
            [place[in_lists], gain[in_lists]], _CONTRIBUTION_DTYPE
        ).tobytes()
        edges = (
            (offsets[long:] - offsets[long]) * _CONTRIBUTION_DTYPE.itemsize
        ).tolist()
        self._lists = np.array(
            [data[start:stop] for start, stop in pairwise(edges)], object
        )

    def sums(self, asks: _QueryCursorPairs, count: int) -> np.ndarray:
        """For each of `count` queries and each place, what its cursors add up to."""
        long, width = self._matrix.shape
        is_long = asks.cursor < long
        chosen = np.zeros((count, long))
        chosen[_take_rows(asks, is_long)] = 1
        sums = chosen @ self._matrix

        query, cursor = _take_rows(asks, ~is_long)
        firsts = np.searchsorted(query, np.arange(count + 1))
        lists = self._lists[cursor - long].tolist()
        for row, (start, stop) in zip(sums, pairwise(firsts.tolist())):
            if start < stop:
                gains = np.frombuffer(b"".join(lists[start:stop]), _CONTRIBUTION_DTYPE)
                np.add.at(row, gains["place"], gains["gain"])
        return sums


class BlockMaxIndex:
    """Posting lists with the largest impact of each list and of each block within it."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray):
        """Takes positive impacts ordered by term and document. Terms count up without gaps."""
        self.blocks = int(document.max(initial=0)) // BLOCK_DOCUMENTS + 1
        self.documents = self.blocks * BLOCK_DOCUMENTS
        self.postings = term * self.documents + document
        self.impact = impact

        # An entry is the part of a list that lies in one block.
        starts = np.flatnonzero(np.diff(self.postings // BLOCK_DOCUMENTS, prepend=-1))
        self.entries = self.postings[starts] // BLOCK_DOCUMENTS
        self.entry_start = np.append(starts, len(impact))
        self.entry_max = np.maximum.reduceat(impact, starts)

        firsts = np.flatnonzero(np.diff(term[starts], prepend=-1))
        self.list_start = np.append(firsts, len(starts))
        self.list_max = np.maximum.reduceat(self.entry_max, firsts)
        self.list_length = np.diff(starts[firsts], append=len(impact))
        self.is_long = self.list_length >= LONG_LIST_FRACTION * self.documents

    def above(self, queries: Queries, thresholds: np.ndarray) -> Iterator[Hits]:
        """All documents that share a term with a query and score at least its threshold."""
        needed = np.ceil(thresholds * SCORE_SCALE)
        for hits in self._search(*self._share(queries), needed, 0, self.blocks):
            yield hits._replace(score=hits.score / SCORE_SCALE)

    def top(
        self, queries: Queries, thresholds: np.ndarray, k: int, tie_order: np.ndarray
    ) -> Iterator[Hits]:
        """The `k` best hits of `above` per query, best first. Equal scores go by `tie_order`.

        After each window of documents, a query's threshold rises to its `k`-th best score. The
        first window is short unless most queries come with a threshold.
        """

        def leading(hits: Hits) -> Hits:
            hits = _take_rows(
                hits, np.lexsort((tie_order[hits.document], -hits.score, hits.query))
            )
            return _take_rows(hits, hits.ranks() <= k)

        cursors, asks = self._share(queries)
        needed = np.ceil(thresholds * SCORE_SCALE)
        best = _empty_hits()
        first = 0
        opening = 32 if 2 * np.count_nonzero(needed) > len(needed) else 4
        while first < self.blocks:
            last = min(4 * first + opening, self.blocks)
            found = self._search(cursors, asks, needed, first, last, k)
            best = leading(_concat_hits([best, *map(leading, found)]))
            first = last
            is_last = best.ranks() == k
            needed[best.query[is_last]] = best.score[is_last]
        yield best._replace(score=best.score / SCORE_SCALE)

    def _share(self, queries: Queries) -> tuple[_Cursors, _QueryCursorPairs]:
        """One cursor for each term and weight. Only a term's unusual weights need sorting out."""
        query, term, weight = queries
        is_asked = np.zeros(len(self.list_max), bool)
        is_asked[term] = True
        terms = np.flatnonzero(is_asked)
        number = np.empty(len(is_asked), np.int64)
        number[terms] = np.arange(len(terms))
        number = number[term]
        usual = np.zeros(len(terms))
        usual[number] = weight
        is_odd = weight != usual[number]
        odd, odd_number = np.unique(
            [term[is_odd], weight[is_odd]], axis=1, return_inverse=True
        )
        number[is_odd] = len(terms) + odd_number.ravel()
        cursors = _Cursors(
            np.append(terms, odd[0].astype(int)), np.append(usual, odd[1]) * SCORE_SCALE
        )

        order = np.argsort(-self.list_length[cursors.term])
        base = query.astype(np.int64) * len(order)
        return _take_rows(cursors, order), _QueryCursorPairs(
            query, np.sort(base + order.argsort()[number]) - base
        )

    def _search(
        self,
        cursors: _Cursors,
        asks: _QueryCursorPairs,
        needed: np.ndarray,
        first: int,
        last: int,
        k: int = 0,
    ) -> Iterator[Hits]:
        """The documents of blocks `first` up to `last` that score what a query needs, in groups.

        With `k`, those that can't be among a query's `k` best of these blocks may be left out.
        """
        term, weight = cursors
        width = last - first
        needed = np.maximum(needed, 1)
        long = int(self.is_long[term].sum())
        start, stop = (self._seek(term, block) for block in (first, last))
        entry = concat_ranges(start, stop - start)
        owner = np.repeat(np.arange(len(term)), stop - start)
        block = self.entries[entry] % self.blocks - first
        maxima = np.ceil(weight[owner] * self.entry_max[entry])
        maxima = _ScoreContributions(stop - start, block, maxima, long, width)
        ceilings = np.ceil(weight * self.list_max[term]).astype(np.int64)

        for members in runs(np.full(len(needed), width + long), 2 * GROUP_WORK):
            group = asks.within(members)
            need = needed[members]
            before = sizes_to_offsets(ceilings[group.cursor])
            firsts = np.searchsorted(group.query, np.arange(len(need)))
            in_tail = (
                before[1:] - before[firsts][group.query]
                < (TAIL_FRACTION * need)[group.query]
            )
            lead = _take_rows(group, ~in_tail)
            tail = _take_rows(group, in_tail)

            # Shallow move.
            lacking = need[:, None] - maxima.sums(tail, len(need))
            alive = maxima.sums(lead, len(need)) >= lacking
            goes_on = alive.any(axis=1)
            lead = _filter_query_cursors(lead, goes_on)
            tail = _filter_query_cursors(tail, goes_on)
            query = np.flatnonzero(goes_on)
            need = need[goes_on]
            lacking = lacking[goes_on]

            is_read = (np.bincount(lead.cursor, minlength=len(term)) > 0)[owner]
            is_read &= alive.any(axis=0)[block]
            gains = self._read(cursors, owner[is_read], entry[is_read], first, last)
            for some in runs(
                np.full(len(query), width * BLOCK_DOCUMENTS + long), GROUP_WORK
            ):
                scores = gains.sums(lead.within(some), some.stop - some.start)
                asker, document = _find_pivots(scores, need[some], lacking[some], k)
                pivots = Hits(
                    asker, document + first * BLOCK_DOCUMENTS, scores[asker, document]
                )
                hits = self._deep_move(cursors, tail.within(some), pivots)
                hits = _take_rows(hits, hits.score >= need[some][asker])
                yield hits._replace(query=query[some][hits.query] + members.start)

    def _seek(self, term: np.ndarray, block: int) -> np.ndarray:
        """Each list's first entry at or after a block."""
        if block in (0, self.blocks):
            return self.list_start[term + block // self.blocks]
        return np.searchsorted(self.entries, term * self.blocks + block)

    def _read(
        self,
        cursors: _Cursors,
        owner: np.ndarray,
        entry: np.ndarray,
        first: int,
        last: int,
    ) -> _ScoreContributions:
        """The weighted postings of entries in blocks `first` up to `last`, by their `owner`."""
        start = self.entry_start[entry]
        sizes = self.entry_start[entry + 1] - start
        posting = concat_ranges(start, sizes)
        lengths = np.bincount(owner, sizes, len(cursors.term)).astype(np.int64)
        origin = cursors.term * self.documents + first * BLOCK_DOCUMENTS
        place = self.postings.take(posting) - np.repeat(origin, lengths)
        gain = np.ceil(self.impact.take(posting) * np.repeat(cursors.weight, lengths))
        long = int(self.is_long[cursors.term].sum())
        return _ScoreContributions(
            lengths, place, gain, long, (last - first) * BLOCK_DOCUMENTS
        )

    def _deep_move(
        self, cursors: _Cursors, tail: _QueryCursorPairs, pivots: Hits
    ) -> Hits:
        """The pivots with what the lists in their query's tail add to their scores."""
        start, stop = (
            np.searchsorted(tail.query, pivots.query, end) for end in ("left", "right")
        )
        term, weight = _take_rows(
            cursors, tail.cursor[concat_ranges(start, stop - start)]
        )
        pivot = np.repeat(np.arange(len(start)), stop - start)
        sought = term * self.documents + pivots.document[pivot]
        posting = np.searchsorted(self.postings, sought, "right") - 1
        gains = np.ceil(weight * self.impact[posting]) * (
            self.postings[posting] == sought
        )
        return pivots._replace(
            score=pivots.score + np.bincount(pivot, gains, len(start))
        )


def _find_pivots(
    scores: np.ndarray, needed: np.ndarray, lacking: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The queries and documents whose leading `scores` make up what is `lacking` in their block."""
    by_block = scores.reshape(*lacking.shape, -1)
    is_pivot = by_block >= lacking[:, :, None]
    if k and np.count_nonzero(is_pivot) > 2 * k * len(scores):
        # The tail only adds to a score, so k documents are sure to reach the k-th best so far.
        rise = np.maximum(np.partition(scores, -k)[:, -k] - needed, 0)
        is_pivot = by_block >= (lacking + rise[:, None])[:, :, None]
    return np.divmod(np.flatnonzero(is_pivot), scores.shape[1])


def _filter_query_cursors(
    asks: _QueryCursorPairs, is_kept: np.ndarray
) -> _QueryCursorPairs:
    """The asks of the kept queries, which are numbered from zero."""
    query, cursor = _take_rows(asks, is_kept[asks.query])
    return _QueryCursorPairs((np.cumsum(is_kept) - 1)[query], cursor)


def _take_rows(columns: tuple, rows: np.ndarray | slice) -> tuple:
    return type(columns)(*(column[rows] for column in columns))


def _empty_hits() -> Hits:
    return Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _concat_hits(parts: Iterable[Hits]) -> Hits:
    return Hits(*map(np.concatenate, zip(*parts)))
