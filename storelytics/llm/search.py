"""Exact top-k BM25 search of many queries against a whole corpus.

The corpus is scanned once and indexed without a shuffle, into a table with one row per shard. Each
shard stores only local counts, so indexes written separately can be searched together.

Each shard is searched by one task using global statistics, in rounds of increasing size. The merged
top k after each round sets the score thresholds for the next, so later shards prune more and return
only candidates that can still enter the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from storelytics.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    vocabulary_indices,
    split_words,
    iter_text_slices,
)
from storelytics.llm.bm25 import distinct_terms, tf_saturation, compute_idf
from storelytics.llm.corpus import materialize_to_storage
from storelytics.llm.wand import BlockMaxIndex, Queries
from storelytics.operators.frames import create_small_df, union_all
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize, release

SHARD_BYTES = 12 << 20
# Queries are broadcast in blocks of about this many terms, with one index scan per block.
BLOCK_TERMS = 1 << 20
ROUND_GROWTH_FACTOR = 8
# Each shard is hashed to a bucket (the `lot` column), and each round covers a range of buckets.
_SAMPLING_BUCKETS = 1 << 40
# One row group per shard lets tasks load one shard at a time and skip shards of other rounds.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled#postings": "false",
}
# A posting's `document` is an index into its shard's `doc_ids` and `lengths`.
_POSTING_DTYPE = np.dtype([("document", "<i4"), ("frequency", "<i4")])
# Postings are ordered by term, and term `i` has `holders[i]` of them (its document frequency).
# They are stored as binary so that Spark passes them through as a single value.
_SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "terms": pa.list_(pa.string()),
        "holders": pa.list_(pa.int32()),
        "postings": pa.binary(),
    }
)
_HITS_SCHEMA = "query_id long, doc_id long, score double"


def top_k_search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, `rank`, `doc_id` and BM25 `score`.

    `queries` has an integer `query_id` and a `text` whose distinct words are the query terms; rows
    with the same id form one query. Ties are broken by `doc_id`. A document must contain a query
    term, so a query may return fewer than `k` hits, and a null or empty query returns none.
    Duplicate rows count as separate documents. Documents and queries with a null id are ignored.
    """
    index = materialize(_build_shards(documents), **_PARQUET_OPTIONS)
    results = search_index(index, queries, k)
    release(index)
    return results


def write_index(documents: DataFrame, path: str) -> None:
    """Write the documents' inverted index to a new Parquet directory for `search_index`."""
    _build_shards(documents).write.options(**_PARQUET_OPTIONS).parquet(path)


def search_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run `top_k_search` against a prebuilt `index`, read from `write_index` directories."""
    if k < 1:
        raise ValueError("k must be at least 1")
    lengths = index.select(explode("lengths").alias("words"))
    n_documents, mean_words = lengths.agg(count("*"), avg("words")).first()
    doc_freqs = index.select(
        inline(arrays_zip("terms", "holders")).alias("term", "holders")
    )
    idf = materialize_to_storage(compute_idf(doc_freqs, n_documents))

    query_terms = materialize_to_storage(
        distinct_terms(queries.where("query_id IS NOT NULL"), "query_id")
    )
    n_blocks = max(math.ceil(query_terms.count() / BLOCK_TERMS), 1)
    terms = materialize_to_storage(
        lookup_join(query_terms, idf, "term", "query_id")
        .withColumn("block", pmod(xxhash64("query_id"), lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "term")
        .agg(F.max("idf").alias("idf"), collect_list("query_id").alias("askers"))
        .sortWithinPartitions("block")
    )
    rounds = list(_split_into_rounds(index))
    results = [
        _search_block(
            rounds, terms.where(col("block") == block).drop("block"), mean_words, k
        )
        for block in range(n_blocks)
    ]
    release(idf, query_terms, terms)
    return union_all(results).select("query_id", "rank", "doc_id", "score")


def _build_shards(documents: DataFrame) -> DataFrame:
    corpus = documents.select(col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    bucket = pmod(xxhash64(monotonically_increasing_id()), lit(_SAMPLING_BUCKETS))
    return corpus.mapInArrow(
        _index_partition, from_arrow_schema(_SHARD_SCHEMA)
    ).withColumn("lot", bucket)


def _index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch, texts in iter_text_slices(batches, SHARD_BYTES // 8):
        buffer.append(pa.record_batch({"doc_id": batch["doc_id"], "text": texts}))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= SHARD_BYTES:
            yield _build_inverted_index(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_inverted_index(pa.concat_batches(buffer))


def _build_inverted_index(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Build one shard, sorting documents by length to keep the block-max bounds tight."""
    order = pc.array_sort_indices(
        pc.binary_length(documents["text"]), order="descending"
    )
    documents = documents.take(order)
    words = split_words(documents["text"])
    term_idx, doc_idx, term_freqs = words.postings()
    fields = {
        "doc_ids": documents["doc_id"],
        "lengths": np.diff(words.offsets),
        "terms": words.vocabulary,
        "holders": np.bincount(term_idx),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in fields.items()
    }
    row["postings"] = [
        np.rec.fromarrays([doc_idx, term_freqs], _POSTING_DTYPE).tobytes()
    ]
    return pa.record_batch(row).cast(_SHARD_SCHEMA)


def _split_into_rounds(index: DataFrame) -> Iterator[DataFrame]:
    """Split the index into rounds of increasing size, starting with about one shard per core."""
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    start = 0
    end = _SAMPLING_BUCKETS * parallelism // max(index.count(), 1)
    while start < _SAMPLING_BUCKETS:
        yield index.where(col("lot").between(start, end - 1))
        start, end = end, end * ROUND_GROWTH_FACTOR


def _search_block(
    rounds: list[DataFrame], terms: DataFrame, mean_words: float, k: int
) -> DataFrame:
    spark = terms.sparkSession
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    block = spark.sparkContext.broadcast(terms.toArrow())
    top_k = create_small_df(spark, [], f"{_HITS_SCHEMA}, rank int")
    for shards in rounds:
        kth_scores = top_k.where(col("rank") == k).select("query_id", "score").toArrow()
        hits = shards.mapInArrow(
            partial(_search_shards, block, kth_scores, mean_words, k), _HITS_SCHEMA
        )
        hits = hits.union(top_k.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        previous_top_k = top_k
        top_k = materialize_to_storage(hits.where(col("rank") <= k))
        release(previous_top_k)
    block.destroy()
    return top_k


def _search_shards(
    block: Broadcast,
    last_places: pa.Table,
    mean_words: float,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    terms, idf, queries_by_term = (
        block.value[name].combine_chunks() for name in ("term", "idf", "askers")
    )
    order = np.argsort(queries_by_term.flatten().to_numpy(), kind="stable")
    query_ids, query_idx = np.unique(
        queries_by_term.flatten().take(order), return_inverse=True
    )
    term_idx = queries_by_term.value_parent_indices().to_numpy()[order]
    thresholds = np.zeros(len(query_ids))
    thresholds[np.searchsorted(query_ids, last_places["query_id"])] = last_places[
        "score"
    ]

    for shard in (row for batch in batches for row in batch.to_struct_array()):
        doc_ids = shard["doc_ids"].values.to_numpy()
        vocab_idx = vocabulary_indices(terms, shard["terms"].values).astype(np.int64)[
            term_idx
        ]
        in_vocab = vocab_idx >= 0
        queries = Queries(
            query_idx[in_vocab], vocab_idx[in_vocab], idf.to_numpy()[term_idx[in_vocab]]
        )
        for hits in _build_block_max_index(shard, mean_words).top(
            queries, thresholds, k, doc_ids
        ):
            is_kth = hits.ranks() == k
            thresholds[hits.query[is_kth]] = hits.score[is_kth]
            columns = query_ids[hits.query], doc_ids[hits.document], hits.score
            yield pa.record_batch(list(columns), names=["query_id", "doc_id", "score"])


def _build_block_max_index(shard: pa.StructScalar, mean_words: float) -> BlockMaxIndex:
    """Build a shard's block-max index.

    Impacts are computed at query time, as they depend on the mean length of all documents searched.
    """
    lengths, doc_freqs = (
        shard[name].values.to_numpy() for name in ("lengths", "holders")
    )
    postings = np.frombuffer(shard["postings"].as_buffer(), _POSTING_DTYPE)
    impacts = tf_saturation(
        postings["frequency"], lengths[postings["document"]], mean_words
    )
    return BlockMaxIndex(
        parent_indices(sizes_to_offsets(doc_freqs)), postings["document"], impacts
    )
