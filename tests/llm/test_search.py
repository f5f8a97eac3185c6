"""Tests for block-max WAND and sharded search against exhaustive scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from storelytics.llm import search, wand
from storelytics.llm.queries import similar_documents
from storelytics.llm.wand import SCORE_SCALE, BlockMaxIndex, Queries
from tests.llm.texts import documents, generate_prose, table
from tests.support import collect_rows, written_plans


def random_search_case(seed: int) -> tuple[BlockMaxIndex, Queries, np.ndarray]:
    """Generate an index with skewed posting lists and many ties, queries, and the score matrix."""
    rng = np.random.default_rng(seed)
    present = rng.random((60, 1500)) < 0.9 / np.arange(1, 61)[:, None]
    impacts = present * rng.integers(1, 4, present.shape) / 3
    weights = (rng.random((25, 60)) < rng.random((25, 1)) / 2) * np.log1p(
        np.arange(1, 61) / 2
    )
    weights[[0, 7, -1]] = 0
    scores = (
        np.ceil(weights[:, :, None] * SCORE_SCALE * impacts).sum(axis=1) / SCORE_SCALE
    )
    index = BlockMaxIndex(*np.nonzero(present), impacts[present])
    return index, Queries(*np.nonzero(weights), weights[weights > 0]), scores


def flatten_hits(groups) -> list[tuple]:
    return sorted(hit for hits in groups for hit in zip(*hits))


@pytest.mark.parametrize("seed", range(4))
def test_pruning_preserves_all_hits(seed, monkeypatch):
    monkeypatch.setattr(wand, "GROUP_WORK", 10_000)
    index, queries, scores = random_search_case(seed)
    thresholds = np.sort(scores, axis=1)[:, -40]
    hits = [(q, d, scores[q, d]) for q, d in zip(*np.nonzero(scores))]
    above_threshold = [hit for hit in hits if hit[2] >= thresholds[hit[0]]]
    assert flatten_hits(index.above(queries, thresholds)) == above_threshold

    ranked = [
        sorted(np.flatnonzero(row), key=lambda d: (-row[d], -d))[:7] for row in scores
    ]
    top_hits = sorted(
        (q, d, scores[q, d]) for q, doc_ids in enumerate(ranked) for d in doc_ids
    )
    assert (
        flatten_hits(index.top(queries, np.zeros(len(scores)), 7, -np.arange(1500)))
        == top_hits
    )


def test_shared_posting_list_supports_per_query_weights():
    index = BlockMaxIndex(np.zeros(600, np.int64), np.arange(600), np.arange(1.0, 601))
    queries = Queries(np.arange(3), np.zeros(3, np.int64), np.array([1.0, 2.0, 1.0]))
    actual = flatten_hits(index.above(queries, np.array([600.0, 1198.0, 601.0])))
    assert actual == [(0, 599, 600), (1, 598, 1198), (1, 599, 1200)]


def test_skips_blocks_below_score_threshold():
    impacts = np.where(np.arange(10_000) < 3, 2.0, 1.0)
    index = BlockMaxIndex(np.zeros(10_000, np.int64), np.arange(10_000), impacts)
    # Truncate the impacts so that reading any posting beyond the first window fails.
    index.impact = impacts[: 4 * wand.BLOCK_DOCUMENTS]
    single_term_query = Queries(np.array([0]), np.array([0]), np.array([1.0]))
    actual = flatten_hits(
        index.top(single_term_query, np.zeros(1), 3, np.arange(10_000))
    )
    assert actual == [(0, 0, 2), (0, 1, 2), (0, 2, 2)]


def test_short_posting_list_is_read_once_across_queries():
    read_sizes = []

    class ReadTrackingArray(np.ndarray):
        def take(self, positions):
            read_sizes.append(len(positions))
            return np.asarray(self).take(positions)

    index = BlockMaxIndex(
        np.zeros(20, np.int64), np.arange(20) * 50, np.arange(1.0, 21)
    )
    index.impact = index.impact.view(ReadTrackingArray)
    queries = Queries(np.arange(3000), np.zeros(3000, np.int64), np.ones(3000))
    actual = flatten_hits(index.top(queries, np.zeros(3000), 1, np.arange(1000)))
    assert actual == [(query, 950, 20) for query in range(3000)]
    assert sum(read_sizes) == 20


def assert_is_top_k(
    result_df, corpus: list[tuple], queries: list[tuple], k: int
) -> None:
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in corpus if doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in doc_terms) / len(doc_terms)
    expected = []
    for query_id, text in sorted({query for query in queries if query[0] is not None}):
        query_terms, scored_docs = count_terms(text), []
        for doc_id, counts in doc_terms:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
            score = sum(
                math.log(
                    1
                    + (len(doc_terms) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                * (counts[term] * 2.2 / (counts[term] + length_norm))
                for term in sorted(query_terms.keys() & counts.keys())
            )
            scored_docs += [(-round(score, 9), doc_id)] * (score > 0)
        top_hits = enumerate(sorted(scored_docs)[:k], start=1)
        expected += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_hits
        ]
    actual = sorted(collect_rows(result_df))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


def test_results_merge_exactly_across_shards_waves_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(search, "BLOCK_TERMS", 100)
    rng = random.Random(2)
    duplicate_text = generate_prose(rng, 20)
    corpus = [
        (n, duplicate_text if n % 3 == 0 else generate_prose(rng, rng.randint(1, 60)))
        for n in range(300)
    ]
    corpus += [
        (None, duplicate_text),
        (300, None),
        (301, ""),
        (302, generate_prose(rng, 30_000)),
        corpus[1],
    ]
    queries = [
        *corpus[:5],
        corpus[1],
        (None, duplicate_text),
        (7, None),
        (8, "unheard-of"),
        (9, "BA ba"),
    ]
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    assert_is_top_k(
        search.top_k_search(documents(spark, corpus), queries_df, 4), corpus, queries, 4
    )


def test_search_combines_separately_written_indexes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 2000)
    rng = random.Random(14)
    corpora = {
        "short": [(n, generate_prose(rng, 10)) for n in range(200)]
        + [(0, None), (None, "ba")],
        "long": [(n, generate_prose(rng, 200)) for n in range(150, 250)],
        "wordless": [(1, "...")],
        "none": [],
    }
    for name, rows in corpora.items():
        search.write_index(documents(spark, rows), f"{tmp_path}/{name}")
    footers = [pq.read_metadata(path) for path in tmp_path.glob("*/*.parquet")]
    assert (
        sum(footer.num_rows for footer in footers)
        == sum(footer.num_row_groups for footer in footers)
        > 50
    )

    corpus = sum(corpora.values(), [])
    queries = [(n, text) for n, (_, text) in enumerate(corpus[::30])]
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    index_df = spark.read.parquet(*[f"{tmp_path}/{name}" for name in corpora])
    assert_is_top_k(search.search_index(index_df, queries_df, 2), corpus, queries, 2)


def test_corpus_is_scanned_once_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 2)
    rng = random.Random(15)
    documents(spark, [(n, generate_prose(rng, 30)) for n in range(50)]).write.parquet(
        f"{tmp_path}/texts"
    )
    queries_df = documents(spark, [(1, "ba be"), (2, "da do")]).withColumnRenamed(
        "doc_id", "query_id"
    )
    with written_plans() as plans:
        search.top_k_search(spark.read.parquet(f"{tmp_path}/texts"), queries_df)
    (indexing_plan,) = [
        plan for plan in plans if "struct<doc_id:bigint,text:string>" in plan
    ]
    assert "Exchange" not in indexing_plan


def test_similar_documents_returns_top_ten_for_every_hundredth_document(spark, sample):
    corpus = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    queries = [row for row in corpus if row[0] % 100 == 0]
    assert_is_top_k(similar_documents(spark, sample), corpus, queries, 10)


@pytest.mark.parametrize(
    "corpus, queries", [([], []), ([(1, None)], [(1, "ba")]), ([(1, "ba")], [])]
)
def test_returns_no_hits_when_corpus_or_queries_have_no_terms(spark, corpus, queries):
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    assert search.top_k_search(documents(spark, corpus), queries_df).isEmpty()
