"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 inverted index. Its terms are word n-grams, since single words
are weak evidence of copying. Every passage of every document is a query, block-max WAND retrieves
all items that reach their threshold, and each hit is verified by its question and answer overlap.

An item's threshold is a lower bound on the score of any true match, so retrieval drops nothing that
verification would accept. Documents are scanned in their existing partitions, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    reverse,
    substr,
    xxhash64,
)
from xxhash import xxh64_intdigest

from storelytics.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    parent_indices,
    vocabulary_indices,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from storelytics.llm.bm25 import tf_saturation, compute_idf
from storelytics.llm.corpus import document_key, materialize_to_storage
from storelytics.llm.wand import BlockMaxIndex, Queries
from storelytics.operators.frames import union_all
from storelytics.sources.scratch import release

# Passages are sliding windows three strides long. Each item's stride is doubled from this minimum
# until the item fits in it, so a copy of up to twice the item's length falls within one passage.
MIN_STRIDE = 64
PASSAGE_STRIDES = 3
# Approximate text size of each broadcast shard of items. Each shard takes one pass over the corpus.
SHARD_BYTES = 8 << 20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a passage as contaminated by a benchmark item.

    Shared n-grams of `run_words` words must cover `min_overlap` of the question or of the answer,
    and `min_words` words of the two combined, or all words of a shorter item. A single shared
    n-gram of `long_run_words` words also qualifies, regardless of item length. In scripts without
    spaces, such as Chinese or Thai, each character counts as a word.
    """

    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    long_run_words: int = 13


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` and an `answer`, which is its last sentence."""
    text = col("text")
    # Search the reversed text for the last sentence boundary that is followed by a word.
    last_sentence = regexp_extract(
        reverse(text), r"(?sU)^\W*+\w.*?(\s[.?!:]|[。？！：])", 0
    )
    split_pos = length(text) - greatest(length(last_sentence) - 1, lit(0))
    return items.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per contaminated (document, benchmark item) pair.

    `items` has an integer `item_id`, a `question` and an `answer`. The result has the document's
    `key` and `doc_id`, the `item_id`, and the maximum `score`, `question_overlap` and
    `answer_overlap` over the matching passages, all from 0 to 1. The score is BM25, normalized by
    the score of a full copy.

    Matching ignores case and punctuation. A question or answer without words has overlap 0, and
    documents or items without words never match. Duplicate rows count once, and the result is empty
    if either input is.
    """
    spark = documents.sparkSession
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("question", "answer")]
    distinct_items = materialize_to_storage(
        items.select(col("item_id").cast("long"), *text_cols).distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "question", "answer"))
    num_items, text_bytes = distinct_items.agg(F.count("*"), F.sum(item_bytes)).first()
    num_shards = math.ceil((text_bytes or 1) / SHARD_BYTES)
    items = distinct_items.withColumn(
        "shard", pmod(xxhash64(*distinct_items.columns), lit(num_shards))
    )

    postings_schema = "shard long, term long, frequency long"
    postings = materialize_to_storage(
        items.mapInArrow(partial(_emit_postings, rule), postings_schema)
    )
    weights = materialize_to_storage(
        compute_idf(postings.withColumn("holders", lit(1)), num_items)
    )
    mean_length = (postings.agg(F.sum("frequency")).first()[0] or 1) / max(num_items, 1)

    corpus = documents.select(
        document_key(documents), col("doc_id").cast("long"), "text"
    )
    output_schema = corpus.drop("text").schema.toDDL() + ", item_id long, "
    output_schema += ", ".join(f"{metric} double" for metric in _METRIC_COLUMNS)
    shard_matches = []
    for shard in range(num_shards):
        in_shard = col("shard") == shard
        shard_weights = weights.join(postings.filter(in_shard), "term", "left_semi")
        shard_broadcast = spark.sparkContext.broadcast(
            (items.filter(in_shard).toArrow(), shard_weights.toArrow(), mean_length)
        )
        shard_matches.append(
            materialize_to_storage(
                corpus.mapInArrow(partial(_scan, shard_broadcast, rule), output_schema)
            )
        )
        shard_broadcast.destroy()
    release(distinct_items, postings, weights)
    max_metrics = [F.max(metric).alias(metric) for metric in _METRIC_COLUMNS]
    return (
        union_all(shard_matches).groupBy("key", "doc_id", "item_id").agg(*max_metrics)
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`."""
    contaminated_keys = materialize_to_storage(
        find_contamination(documents, items, rule).select("key").distinct()
    )
    return documents.join(
        contaminated_keys,
        document_key(documents) == contaminated_keys["key"],
        "left_anti",
    )


def _emit_postings(
    rule: ContaminationRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = _TokenizedItems(batch, rule)
        columns = (
            batch["shard"].take(items.item),
            items.hashes[items.term],
            items.frequency,
        )
        yield pa.record_batch(list(columns), names=["shard", "term", "frequency"])


def _scan(
    shipped: Broadcast, rule: ContaminationRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items, weights, mean_length = shipped.value
    benchmark = _BenchmarkShard(_TokenizedItems(items, rule), weights, mean_length)
    for batch, texts in iter_text_slices(batches):
        if matches := list(benchmark.leaks_in(texts)):
            row_indices, item_indices, *metrics = map(pa.array, zip(*matches))
            id_columns = {
                name: batch[name].take(row_indices) for name in ("key", "doc_id")
            }
            id_columns["item_id"] = items["item_id"].take(item_indices).combine_chunks()
            yield pa.record_batch(id_columns | dict(zip(_METRIC_COLUMNS, metrics)))


class _TokenizedItems:
    """Tokenized items and their postings, as parallel `term`, `item` and `frequency` arrays.

    Part `2 * i` is item `i`'s question and part `2 * i + 1` is its answer. Its terms are all
    n-grams of `width[i]` words, including those spanning both parts. The terms of a true match
    cover at least `needed[i]` words.
    """

    def __init__(self, items: pa.Table | pa.RecordBatch, rule: ContaminationRule):
        pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        parts = split_words(
            pa.array([part for pair in pairs for part in pair], pa.string())
        )
        self.parts, self.rule = parts, rule
        # The last entry is a placeholder for out-of-vocabulary words.
        vocabulary = [*parts.vocabulary.cast(pa.large_binary()).to_pylist(), b""]
        self._word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)

        shorter_len, longer_len = np.sort(np.diff(parts.offsets).reshape(-1, 2)).T
        self.words = shorter_len + longer_len
        required_words = np.maximum(np.minimum(self.words, rule.min_words), 1)
        # A part shorter than an n-gram, like the answer "a", is looked up only if it can trigger a
        # match by itself. Otherwise it is assumed to be present.
        max_width = min(rule.run_words, rule.long_run_words)
        self.width = np.clip(
            np.where(shorter_len >= required_words, shorter_len, longer_len),
            1,
            max_width,
        )
        assumed_covered = np.where(shorter_len < self.width, shorter_len, 0)
        self.needed = np.minimum(required_words - assumed_covered, rule.long_run_words)

        self.runs = self.words - self.width + 1
        offsets = sizes_to_offsets(self.runs)
        starts = concat_ranges(parts.offsets[:-1:2], self.runs)
        widths = self.width[parent_indices(offsets)]
        hashes = np.zeros(len(starts), np.int64)
        for width in np.unique(widths):
            hashes[widths == width] = self.run_hashes(parts.terms, width)[
                starts[widths == width]
            ]
        self.hashes, terms = np.unique(hashes, return_inverse=True)
        ngrams = TokenizedTexts(terms, offsets, pa.array(self.hashes))
        self.term, self.item, self.frequency = ngrams.postings()

    def run_hashes(self, word_ids: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words at each position. Hashes are stable across shards."""
        padded = self._word_hashes[np.pad(word_ids, (0, width), constant_values=-1)]
        hashes = np.ones(len(word_ids), np.uint64)
        for offset in range(width):
            hashes = hashes * _HASH_BASE + padded[offset : offset + len(word_ids)]
        return hashes.view(np.int64)

    def lowest_scores(self, impact: np.ndarray) -> np.ndarray:
        """Return each item's score lower bound: its lowest-impact terms covering `needed` words."""
        coverage = np.minimum(
            self.frequency * self.width[self.item], self.needed[self.item]
        )
        order = np.lexsort((impact / coverage, self.item))
        item = self.item[order]
        coverage = coverage[order]
        impact = impact[order]
        prefix_sums = sizes_to_offsets(coverage)
        already_covered = prefix_sums[:-1] - prefix_sums[np.searchsorted(item, item)]
        # Allow half a word of tolerance so rounding errors can't change the outcome.
        used_coverage = np.clip(self.needed[item] - 0.5 - already_covered, 0, coverage)
        return np.bincount(item, impact * used_coverage / coverage, len(self.words))

    def verified(self, item: int, passage: list[int]) -> list[float] | None:
        """Return the question and answer overlaps if the passage meets the rule, otherwise None."""
        start, answer_start, end = self.parts.offsets[2 * item : 2 * item + 3]
        parts = (
            self.parts.terms[start:answer_start].tolist(),
            self.parts.terms[answer_start:end].tolist(),
        )
        covered = [_covered_words(part, passage, self.rule.run_words) for part in parts]
        overlaps = [count / max(len(part), 1) for count, part in zip(covered, parts)]
        has_min_words = sum(covered) >= min(self.rule.min_words, end - start)
        if has_min_words and max(overlaps) >= self.rule.min_overlap:
            return overlaps
        long_ngram_coverage = _covered_words(
            parts[0] + parts[1], passage, self.rule.long_run_words
        )
        return overlaps if long_ngram_coverage else None


class _BenchmarkShard:
    """A searchable shard of benchmark items, weighted by BM25 statistics from all shards."""

    def __init__(self, items: _TokenizedItems, weights: pa.Table, mean_length: float):
        term = items.term
        item = items.item
        weights = weights.sort_by("term")
        idf = weights["idf"].to_numpy()[
            np.searchsorted(weights["term"].to_numpy(), items.hashes)
        ]
        impact = idf[term] * tf_saturation(
            items.frequency, items.runs[item], mean_length
        )
        impact /= np.bincount(item, impact)[item]
        self.items = items
        self.thresholds = items.lowest_scores(impact)

        # Normalize by each item's threshold so that every query can use a minimum score of 1.
        impact /= self.thresholds[item]
        doublings = np.ceil(np.log2(np.maximum(items.words / MIN_STRIDE, 1))).astype(
            int
        )
        layouts = np.column_stack([items.width, MIN_STRIDE << doublings])
        self.indexes = []
        for layout in np.unique(layouts[items.words > 0], axis=0):
            mask = (layouts == layout).all(axis=1)[item]
            self.indexes.append(
                _PassageIndex(*layout, term[mask], item[mask], impact[mask])
            )

    def leaks_in(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, float, float, float]]:
        """Yield the row index, item index and metrics for each contaminated passage."""
        tokenized, items = split_words(texts), self.items
        word_ids = vocabulary_indices(tokenized.vocabulary, items.parts.vocabulary)[
            tokenized.terms
        ]
        widths = {index.width for index in self.indexes}
        terms = {
            width: _find_sorted_indices(items.run_hashes(word_ids, width), items.hashes)
            for width in widths
        }
        for index in self.indexes:
            for row, start, end, item, score in index.search(
                terms[index.width], tokenized.offsets
            ):
                if overlaps := items.verified(item, word_ids[start:end].tolist()):
                    yield row, item, min(score * self.thresholds[item], 1.0), *overlaps


class _PassageIndex:
    """An inverted index of the items that share an n-gram `width` and a passage `stride`."""

    def __init__(
        self,
        width: int,
        stride: int,
        term: np.ndarray,
        item: np.ndarray,
        impact: np.ndarray,
    ):
        self.width, self.stride = width, stride
        self.terms, term = np.unique(term, return_inverse=True)
        self.items, item = np.unique(item, return_inverse=True)
        self.index = BlockMaxIndex(term, item, impact)

    def search(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (row, start, end, item, score) for each passage-item pair scoring at least 1.

        `terms` holds the id of the term starting at each word of the texts, or -1 if there is none.
        """
        positions = np.flatnonzero(terms >= 0)
        term = _find_sorted_indices(terms[positions], self.terms)
        positions = positions[term >= 0]
        term = term[term >= 0]

        rows, starts, ends = _passage_bounds(offsets, self.stride)
        first, last = np.searchsorted(positions, [starts, ends - self.width + 1])
        # Skip passages with no indexed terms, since they score zero.
        candidates = np.flatnonzero(last > first)
        sizes = (last - first)[candidates]
        pairs = np.unique(
            parent_indices(sizes_to_offsets(sizes)) << 32
            | term[concat_ranges(first[candidates], sizes)]
        )
        queries = Queries(pairs >> 32, pairs & 0xFFFFFFFF, np.ones(len(pairs)))
        for hits in self.index.above(queries, np.ones(len(candidates))):
            idx = candidates[hits.query]
            yield from zip(
                rows[idx], starts[idx], ends[idx], self.items[hits.document], hits.score
            )


def _find_sorted_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's index in a non-empty sorted array, or -1 if it is absent."""
    idx = np.searchsorted(sorted_values[:-1], values)
    return np.where(sorted_values[idx] == values, idx, -1)


def _passage_bounds(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's row index and its start and end word offsets in the concatenated texts."""
    counts = np.maximum(-(-np.diff(offsets) // stride) - PASSAGE_STRIDES + 1, 1)
    rows = parent_indices(sizes_to_offsets(counts))
    starts = offsets[rows] + concat_ranges(0 * counts, counts) * stride
    return (
        rows,
        starts,
        np.minimum(starts + PASSAGE_STRIDES * stride, offsets[rows + 1]),
    )


def _covered_words(part: list[int], passage: list[int], run_words: int) -> int:
    """Count the words of `part` covered by n-grams that also occur in `passage`."""
    width = min(run_words, len(part))
    passage_ngrams = set(zip(*(passage[offset:] for offset in range(width))))
    part_ngrams = enumerate(zip(*(part[offset:] for offset in range(width))))
    return len(
        {
            pos + step
            for pos, ngram in part_ngrams
            if ngram in passage_ngrams
            for step in range(width)
        }
    )
