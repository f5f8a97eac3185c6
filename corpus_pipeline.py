"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which also
contains the `labels` and `benchmark` tables. All stages but the last preserve the input columns.

All stages process full texts of any length, return no rows for empty input, and pass extra columns
through regardless of their names. Duplicate rows are treated identically, and the SimHash stage
collapses them into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from storelytics.llm.corpus import read_table, materialize_to_storage, tables_version
from storelytics.llm.decontamination import drop_contaminated, split_question_answer
from storelytics.llm.lines import remove_repeated_lines
from storelytics.llm.pieces import encode_pieces
from storelytics.llm.quality import drop_low_quality
from storelytics.llm.queries import quality_model
from storelytics.llm.simhash import drop_near_duplicates
from storelytics.sources.scratch import release
from storelytics.sources.tables import StoredTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what a classifier fitted to the folder's labels rejects, and texts without words."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars` and drop documents left null or blank."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = remove_repeated_lines(packed_df).filter(col("text").rlike(r"\S"))
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned_df.select(
        *[
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of SimHash near-duplicates, choosing the smallest ID.

    Documents also match if they were near-duplicates before line deduplication.
    """
    originals_df = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=3, max_distance=2, originals=originals_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the `benchmark` table."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trip` flag for lossless decoding."""
    encoded_df = encode_pieces(docs).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, checkpointing each result to a `StoredTable` at `<output>/<stage>`.

    An interrupted run resumes after the last completed stage. If the input tables have changed,
    all stages are rerun. Use a new `output` after changing the stages or the tokenizer.
    """
    input_version = tables_version(spark, sf_dir, "documents", "labels", "benchmark")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = StoredTable(spark, f"{output}/{name}")
        if checkpoint.notes.get("input") != input_version:
            checkpoint.replace(stage(spark, docs, sf_dir), input=input_version)
        docs = checkpoint.read()
    return docs
