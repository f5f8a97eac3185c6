"""Test that each corpus pipeline stage removes exactly the test data injected for that stage."""

import random

import pytest
from pyspark.sql.functions import concat, length, lit

import corpus_pipeline
from storelytics.llm.pieces import decode_pieces
from storelytics.operators.frames import create_small_df
from storelytics.sources.scratch import materialize
from tests.llm.texts import (
    documents,
    clashing_columns_preserved,
    generate_prose,
    records,
)
from tests.support import stopping_at_publication

# Synthetic data: clean texts, deliberately corrupted texts, a footer and a benchmark item.
_RNG = random.Random(11)
CLEAN_TEXTS = [
    f"{generate_prose(_RNG, _RNG.randint(30, 90))}\n{generate_prose(_RNG, 60)}"
    for _ in range(60)
]
LOW_QUALITY_TEXTS = [
    generate_prose(_RNG, 90).upper().replace(" ", "### ") for _ in range(20)
]
FOOTER = generate_prose(_RNG, 12)
ITEM = generate_prose(_RNG, 30)


def write_corpus(spark, output_dir, doc_rows, label_rows, benchmark_rows) -> str:
    tables = {
        "documents": documents(spark, doc_rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_small_df(spark, label_rows, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, benchmark_rows, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    texts = dict(enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    texts[1] += f"\n{FOOTER}"
    texts[2] += f"\n{FOOTER[:-1]}"
    texts[3] += f" {ITEM}"
    texts |= {
        100: CLEAN_TEXTS[0],
        101: CLEAN_TEXTS[4].replace("\n", " "),
        102: None,
        103: "",
    }
    rows = [
        *texts.items(),
        (5, CLEAN_TEXTS[5]),
        (None, generate_prose(random.Random(12), 100)),
    ]
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)))
        for doc_id in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]
    return write_corpus(spark, tmp_path, rows, labels, [(0, ITEM), (1, None)])


def test_each_stage_drops_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs_df.dtypes
    input_ids = {row.doc_id for row in docs_df.collect()}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, folder))
        output_ids = {row.doc_id for row in docs_df.collect()}
        dropped_by_stage.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_by_stage == [{*range(60, 80), 102, 103}, {100}, {101}, {3}, set()]

    actual = records(docs_df.withColumn("text", decode_pieces(docs_df["token_ids"])))
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert len(actual) == len(texts) == 60 and clashing_columns_preserved(actual)
    assert (texts[0], texts[1], texts[2]) == (
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]}\n{FOOTER}",
        CLEAN_TEXTS[2],
    )
    assert all(
        row["round_trip"] and row["n_chars"] == len(row["text"]) for row in actual
    )


def test_resumes_from_checkpoint_and_restarts_when_input_changes(
    spark, folder, monkeypatch
):
    started_stages = []

    def make_stage(name: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.withColumn("rest", concat("rest", lit(name)))

        return name, stage

    def run_pipeline() -> list[str]:
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, folder, f"{folder}/stages"
        )
        return [row["rest"] for row in records(result_df)]

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    row_count = source_df.count()
    with stopping_at_publication(2):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [
        "restabc"
    ] * row_count and started_stages == list("abbc")

    source_df.limit(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    assert run_pipeline() == ["restabc"] * (row_count + 1) and started_stages == list(
        "abbcabc"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result_df.isEmpty() and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )


def test_drops_remainder_of_long_near_duplicate_after_line_deduplication(
    spark, tmp_path
):
    rng = random.Random(13)
    lines = [generate_prose(rng, 40) for _ in range(2500)]
    edited_lines = [*lines[:700], generate_prose(rng, 9), *lines[701:]]
    rows = [
        *enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS),
        (200, "\n".join(lines)),
        (201, "\n".join(edited_lines)),
    ]
    labels = [(doc_id, int(text not in LOW_QUALITY_TEXTS)) for doc_id, text in rows]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(0, ITEM)])
    actual = {
        row["doc_id"]: row for row in records(corpus_pipeline.run(spark, corpus_dir))
    }
    assert set(actual) == {*range(60), 200} and actual[200]["n_chars"] == len(
        rows[-2][1]
    )

    # Unrelated documents that reuse these IDs must not be affected by the stored corpus.
    unrelated_df = documents(spark, [(200, CLEAN_TEXTS[0]), (201, CLEAN_TEXTS[1])])
    assert (
        corpus_pipeline.deduplicate_documents(spark, unrelated_df, corpus_dir).count()
        == 2
    )
