"""Test language identification on held-out documents and against a NumPy reference."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from storelytics.llm.language import fit_languages, identify_languages
from storelytics.llm.queries import document_languages
from storelytics.operators.frames import create_small_df
from tests.llm.texts import documents, clashing_columns_preserved, records, table

EXAMPLES = [
    ("en", "the weather is rather nice and the water is warm"),
    ("en", "where there is a will there is a way"),
    ("ru", "погода сегодня хорошая и вода тёплая"),
    ("zh", "今天天气很好水也很暖和"),
    ("digits", "12345"),
    (None, "unlabelled"),
    ("fr", None),
]


def fit_model(spark, examples):
    return fit_languages(create_small_df(spark, examples, "lang string, text string"))


def trigram_profile(text: str) -> np.ndarray:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        hash_bytes = np.frombuffer(
            hashlib.shake_128(letter.encode()).digest(2048), np.int8
        )
        return np.roll(np.where(hash_bytes < 0, -1, 1), shift)

    letters = [" ", *(c if c.isalpha() else " " for c in text.lower()), " "]
    counts = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    )
    return sum(
        (count / counts.total()) ** 0.5
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in counts.items()
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample, "documents")}
    actual = records(document_languages(spark, sample))
    assert {row["doc_id"]: row["held_out"] for row in actual} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in actual
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_query_matches_reference_nearest_prototype_classifier(spark, sample, tmp_path):
    short_docs = [
        row for row in table(sample, "documents") if 100 < len(row["text"]) < 400
    ]
    rows = [(row["doc_id"], row["lang"], row["text"]) for row in short_docs]
    corpus_df = create_small_df(spark, rows, "doc_id long, lang string, text string")
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = records(document_languages(spark, str(tmp_path)))

    profiles = {doc_id: trigram_profile(text) for doc_id, _, text in rows}
    prototypes = {}
    for doc_id, lang, _ in rows:
        if zlib.crc32(str(doc_id).encode()) % 3 != 1:
            prototypes[lang] = prototypes.get(lang, 0) + profiles[doc_id]
    assert len(actual) == len(rows) > 30
    for row in actual:
        unit_profile = profiles[row["doc_id"]] / np.linalg.norm(profiles[row["doc_id"]])
        cosines = {
            lang: unit_profile @ prototype / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
        }
        best_score = pytest.approx(max(cosines.values()), abs=2e-3)
        assert cosines[row["lang_pred"]] == best_score and row["score"] == best_score


def test_score_is_cosine_similarity_of_trigram_profiles(spark):
    texts = ["THE water, 42 ways!", "хорошая вода", "天气很好", "the will " * 300_000]
    texts_without_letters = [None, "", "123 ... 🎵"]
    corpus_df = documents(
        spark, [(None, text) for text in texts + texts_without_letters + texts[:1]]
    )
    corpus_df = corpus_df.withColumn("score", lit("to be replaced"))
    actual = records(identify_languages(corpus_df, fit_model(spark, EXAMPLES)))
    assert [row["lang_pred"] for row in actual] == "en ru zh en und und und en".split()
    assert [row["score"] for row in actual[4:7]] == [
        0,
        0,
        0,
    ] and clashing_columns_preserved(actual)

    profile = trigram_profile(texts[0])
    en_prototype = trigram_profile(EXAMPLES[0][1]) + trigram_profile(EXAMPLES[1][1])
    cosine = (
        profile @ en_prototype / np.linalg.norm(profile) / np.linalg.norm(en_prototype)
    )
    assert actual[0]["score"] == actual[-1]["score"] == pytest.approx(cosine, abs=1e-3)


def test_breaks_ties_alphabetically(spark):
    model = fit_model(spark, [("b", "same words"), ("a", "same words")])
    assert (
        identify_languages(documents(spark, [(1, "words")]), model).first().lang_pred
        == "a"
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_model(spark, [])
    assert (
        identify_languages(documents(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
