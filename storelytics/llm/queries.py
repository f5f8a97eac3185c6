"""Queries that run each operator with its default settings over the full tables of a corpus.

The corpus directory contains `documents` and, for some queries, `labels`, `benchmark` or
`embeddings`, each stored as `<name>.parquet`.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from storelytics.llm.corpus import document_key, read_table, materialize_to_storage
from storelytics.llm.decontamination import find_contamination, split_question_answer
from storelytics.llm.language import fit_languages, identify_languages
from storelytics.llm.license_texts import BASE_PHRASES
from storelytics.llm.licenses import scan_licenses
from storelytics.llm.lines import remove_repeated_lines
from storelytics.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from storelytics.llm.pieces import encode_pieces
from storelytics.llm.quality import QualityModel, classify_quality, fit_quality
from storelytics.llm.search import top_k_search
from storelytics.llm.simhash import simhash_groups
from storelytics.llm.token_files import write_token_files
from storelytics.llm.whitening import fit_whitening, quantize, whiten
from storelytics.sources.scratch import new_scratch_path

# Documents whose id is a multiple of this interval are used as search queries.
QUERY_SAMPLE_INTERVAL = 100
# Token id that terminates each document in token files.
EOS_TOKEN_ID = 2


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` summarise the matches of the four base
    phrases and their start positions. `labels` covers all templates, and `score` is the highest
    similarity.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans.label)), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans.first_word).cast("long").alias("first_word"),
        array_max(base_spans.first_word).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans.similarity), lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 100th document, using its full text as the query."""
    documents = read_table(spark, corpus_dir, "documents")
    queries = documents.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_k_search(
        documents, queries.select(col("doc_id").alias("query_id"), "text")
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, matching benchmark items and overlap scores."""
    documents = read_table(spark, corpus_dir, "documents")
    matches = find_contamination(
        documents, split_question_answer(read_table(spark, corpus_dir, "benchmark"))
    )
    metrics = "score", "question_overlap", "answer_overlap"
    match_summary = matches.groupBy("key").agg(
        count("*").alias("n_items"),
        array_join(sort_array(collect_list("item_id")), ",").alias("items"),
        *[F.max(metric).alias(metric) for metric in metrics],
    )
    return (
        documents.select("doc_id", document_key(documents))
        .join(materialize_to_storage(match_summary), "key", "left")
        .select(
            "doc_id",
            isnotnull("items").alias("contaminated"),
            "n_items",
            "items",
            *metrics,
        )
        .fillna({"n_items": 0, "items": "", **dict.fromkeys(metrics, 0.0)})
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that aren't `held_out`."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash `fingerprint` and its near-duplicate group's smallest id."""
    groups = simhash_groups(read_table(spark, corpus_dir, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII `spans` of each document, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and `round_trip` flag."""
    encoded = encode_pieces(read_table(spark, corpus_dir, "documents"))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and count the lines removed per document."""
    cleaned = remove_repeated_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "removed_lines")


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's quality `score` and label, training on those not `held_out`."""
    scored = classify_quality(
        read_table(spark, corpus_dir, "documents"), quality_model(spark, corpus_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit a quality classifier on the corpus labels, holding out one fifth for evaluation."""
    labels = read_table(spark, corpus_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_quality(read_table(spark, corpus_dir, "documents"), labels)


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each valid embedding's `whitened` coordinate on each of the top four components.

    `n` is the number of distinct vectors, `deviation` measures the row's distance from their mean,
    and `explained` is the component's explained variance ratio.
    """
    embeddings = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings)
    deviation = model.deviation(quantize(col("embedding"), model.scale)).alias(
        "deviation"
    )
    return (
        whiten(embeddings, model)
        .select("vec_id", deviation, "whitened")
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def stored_token_checksums(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in `output_dir`, then read them back and checksum them.

    Returns each document's `start` offset, token count `n_tokens`, and `ids_crc32`, the CRC-32 of
    its token ids as little-endian 32-bit integers.
    """

    @arrow_udf("n_tokens long, ids_crc32 long")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            arrays = [
                ids.astype("<u4") for ids in id_lists.to_numpy(zero_copy_only=False)
            ]
            metrics = [
                pa.array(map(func, arrays), pa.int64()) for func in (len, zlib.crc32)
            ]
            yield pa.StructArray.from_arrays(metrics, ["n_tokens", "ids_crc32"])

    documents = read_table(spark, corpus_dir, "documents")
    stored = write_token_files(
        documents, output_dir or new_scratch_path(spark, "tokens"), EOS_TOKEN_ID
    ).read()
    summaries = stored.select(
        "doc_id", "start", summarize("token_ids").alias("summary")
    )
    return summaries.select("doc_id", "start", "summary.*")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
