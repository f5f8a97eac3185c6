"""Detect license names and notices using n-gram matching and diagonal voting.

Every word n-gram is hashed and joined to its occurrences in the templates. Hits from one template
match share a diagonal: the position in the text minus the position in the template. Inserted or
deleted words shift the diagonal, so hit counts are summed over neighbouring diagonals. The
threshold (`quorum`) is the minimum number of n-grams a valid match shares with its template, so
there are no false negatives. Where it is met, the surrounding text is aligned with the template.

The texts are read once and never shuffled. Only hit counts and excerpts around hits leave a task.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from storelytics.llm.alignment import Span, Template, select_best_spans
from storelytics.llm.batches import map_tuples
from storelytics.llm.corpus import document_key, materialize_to_storage
from storelytics.llm.license_texts import TEMPLATES
from storelytics.operators.frames import repeat_rows, create_small_df

# After lowercasing A-Z, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Shorter templates are treated as license names and require an exact word match.
MIN_FUZZY_WORDS = 12
# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 500_000
# Sentinel n-gram and template ID for the end of a text. Its diagonal is the text's word count.
_END_SENTINEL = -1
_KEY_SCHEMA = "key struct<id: long, digest: long>"
_SPAN_SCHEMA = (
    "first_word int, end_word int, template int, label string, similarity double"
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and the `spans` that match a template.

    `templates` are (label, text) pairs. A span has a zero-based `first_word`, an exclusive
    `end_word`, the `template` index, the `label` and a `similarity`: 1 minus the normalized
    word-level edit distance. Where spans overlap, only the most similar are kept. Spans are sorted,
    and a null or empty text has none. Every input row yields exactly one output row, even if its
    ID is null or duplicated.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    compiled = _compile_templates(templates, min_similarity)
    hit_counts = materialize_to_storage(_count_diagonal_hits(documents, compiled))
    spans = map_tuples(
        _select_candidate_excerpts(hit_counts),
        partial(_verify_candidates, compiled),
        f"{_KEY_SCHEMA}, {_SPAN_SCHEMA}",
    )
    sorted_spans = spans.repartition("key").sortWithinPartitions(spans.columns)
    doc_spans = materialize_to_storage(
        map_tuples(
            sorted_spans,
            _collect_document_spans,
            f"{_KEY_SCHEMA}, spans array<struct<{_SPAN_SCHEMA}>>",
        )
    )

    unique_docs = hit_counts.filter(col("template") == _END_SENTINEL).join(
        doc_spans, "key", "left"
    )
    duplicate_docs = repeat_rows(unique_docs, col("count") - 1, "copy").drop("copy")
    n_words = col("diagonal").cast("long").alias("n_words")
    spans = coalesce("spans", array()).alias("spans")
    return unique_docs.union(duplicate_docs).select("doc_id", n_words, spans)


def _compile_templates(
    templates: Sequence[tuple[str, str]], min_similarity: float
) -> list[Template]:
    word_lists = [
        re.findall(WORD_PATTERN, text.translate(_LOWER_CASE)) for _, text in templates
    ]
    if not word_lists or not all(word_lists):
        raise ValueError("give at least one template, and none without words")
    if sum(map(len, word_lists)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    return [
        Template(
            index, label, words, 1.0 if len(words) < MIN_FUZZY_WORDS else min_similarity
        )
        for index, ((label, _), words) in enumerate(zip(templates, word_lists))
    ]


def _ngram_hash(words_col: str, start_col: str, size: int) -> Column:
    """Hash `size` words starting at `start_col`, or return null if fewer remain."""
    words = [get(words_col, col(start_col) + offset) for offset in range(size)]
    return when(col(start_col) + size <= F.size(words_col), xxhash64(*words))


def _band_start() -> Column:
    """Return the band's first diagonal. A band covers the maximum drift of a valid match."""
    return col("diagonal") - pmod("diagonal", col("drift") + 1)


def _excerpt_start() -> Column:
    """Return the word offset of the excerpt that covers every match with a hit in the band."""
    return greatest(_band_start() - col("drift"), lit(0))


def _count_diagonal_hits(documents: DataFrame, known: list[Template]) -> DataFrame:
    """Count hits per document, template and `diagonal`, and extract each band's `excerpt`."""
    sizes = sorted({template.gram_words for template in known})
    rows = [(t.number, t.words, t.gram_words, t.drift, t.quorum) for t in known]
    schema = "template int, wording array<string>, size int, drift int, quorum int"
    template_ngrams = [
        when(col("size") == n, _ngram_hash("wording", "offset", n)) for n in sizes
    ]
    ngram_index = (
        create_small_df(
            documents.sparkSession, [*rows, (_END_SENTINEL, [""], 0, 0, 0)], schema
        )
        .withColumn("offset", explode(sequence(lit(0), F.size("wording") - 1)))
        .withColumn(
            "gram",
            coalesce(
                *template_ngrams, when(col("template") == _END_SENTINEL, _END_SENTINEL)
            ),
        )
        .withColumn("width", F.size("wording") + 3 * col("drift"))
    )

    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    ngrams = [_ngram_hash("words", "position", n) for n in sizes]
    ngrams[0] = when(col("position") == F.size("words"), _END_SENTINEL).otherwise(
        ngrams[0]
    )
    hits = (
        documents.select("doc_id", document_key(documents), words)
        .withColumn("position", explode_outer(sequence(lit(0), F.size("words"))))
        .withColumn("gram", explode(array(*ngrams)))
        .join(broadcast(ngram_index.drop("wording")), "gram")
        .withColumn("diagonal", col("position") - col("offset"))
    )

    excerpt = array_join(F.slice("words", _excerpt_start() + 1, col("width")), " ")
    vote = struct("diagonal", lit(None).cast("string").alias("excerpt"))
    band = struct(_band_start().alias("diagonal"), excerpt.alias("excerpt"))
    vote_and_band = inline(array(vote, when(col("template") != _END_SENTINEL, band)))
    hit_records = hits.select(
        "doc_id", "key", "template", "drift", "quorum", vote_and_band
    )
    return (
        hit_records.filter("diagonal IS NOT NULL").groupBy(hit_records.columns).count()
    )


def _select_candidate_excerpts(hit_counts: DataFrame) -> DataFrame:
    """Select excerpts of bands where hits on a diagonal and those just after it reach `quorum`."""
    votes = hit_counts.filter(isnull("excerpt") & (col("template") != _END_SENTINEL))
    scaled_diagonal = col("diagonal") / (col("drift") + 0.5)
    drift_window = (
        Window.partitionBy("key", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(0, 1)
    )
    candidates = (
        votes.withColumn("pooled", F.sum("count").over(drift_window))
        .filter("pooled >= quorum")
        .select("key", "template", _band_start().alias("diagonal"))
    )
    excerpts = hit_counts.filter("excerpt IS NOT NULL").join(
        candidates, candidates.columns, "left_semi"
    )
    return excerpts.select(
        "key", "template", _excerpt_start().alias("start"), "excerpt"
    )


def _verify_candidates(
    known: list[Template], excerpts: Iterable[tuple]
) -> Iterator[tuple]:
    for key, template_id, start, excerpt in excerpts:
        for span in known[template_id].spans_in(excerpt.split(" "), start):
            yield key, *span


def _collect_document_spans(spans: Iterable[tuple]) -> Iterator[tuple]:
    for key, rows in groupby(spans, itemgetter(0)):
        yield key, select_best_spans([Span(*row[1:]) for row, _ in groupby(rows)])
