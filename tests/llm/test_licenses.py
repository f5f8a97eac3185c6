"""Test license scanning against a brute-force phrase search and on edited notices."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from storelytics.llm.alignment import Template
from storelytics.llm.license_texts import BASE_PHRASES, NOTICES
from storelytics.llm.licenses import WORD_PATTERN, scan_licenses
from storelytics.llm.queries import document_licenses
from tests.llm.texts import documents, edit_distance, generate_prose, records, table


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def base_result(doc_id, text) -> tuple:
    words = tokenize(text)
    phrases = [(label, tokenize(phrase)) for label, phrase in BASE_PHRASES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_base_phrase_results_match_brute_force(spark, sample, tmp_path):
    edge_cases = [
        None,
        "",
        "...",
        "cc",
        "CC-BY cc by,CC\nBY by",
        "mit licenses",
        "MİT license",
        "cc é by",
    ]
    edge_cases += [
        "gnu general public gnu general public license",
        "apache x license",
        "cc by " * 20_000,
    ]
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    rows += [(-1, text) for text in edge_cases] + [(None, "MIT License")] * 2
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = records(document_licenses(spark, str(tmp_path)))
    expected = Counter(base_result(*row) for row in rows)
    assert Counter(tuple(row.values())[:6] for row in actual) == expected
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == bool(row["labels"])
    assert "cc-by,cc-by-nc" in {row["labels"] for row in actual}


def test_detects_notices_with_insertions_deletions_and_substitutions(spark):
    rng, notices = random.Random(1), dict(NOTICES)
    mit = tokenize(notices["mit"])
    edited = mit[:9] + ["kindly", "so"] + mit[9:22] + mit[23:35] + ["tweak"] + mit[36:]
    texts = [
        f"{generate_prose(rng, 30)} {' '.join(edited)} {generate_prose(rng, 30)}",
        notices["agpl"],
        f"{notices['bsd']} {notices['bsd']}",
        " ".join(mit[:15]),
        " ".join(mit[25:] + mit[:25]),
    ]
    actual = records(scan_licenses(documents(spark, enumerate(texts))))
    spans = {row["doc_id"]: row["spans"] for row in actual}
    (span,) = spans[0]
    assert (span["label"], span["first_word"], span["end_word"]) == (
        "mit",
        30,
        30 + len(edited),
    )
    assert span["similarity"] == pytest.approx(
        1 - edit_distance(mit, edited) / len(edited)
    )
    assert {span["label"] for span in spans[1]} == {"agpl"}
    assert [span["first_word"] for span in spans[2]] == [
        0,
        len(tokenize(notices["bsd"])),
    ]
    assert spans[3] == spans[4] == []


@pytest.mark.parametrize("min_similarity", [0.7, 0.6])
def test_detects_edited_notices_down_to_similarity_threshold(spark, min_similarity):
    rng = random.Random(2)
    mit = tokenize(dict(NOTICES)["mit"])
    # Synthetic, deliberately corrupted notices.
    variants = [
        mit[:24] + tokenize(generate_prose(rng, n)) + mit[24:] for n in range(36)
    ]
    variants += [mit[:14] + mit[14 + n :] for n in range(22)]
    variants += [mit[:14] + ["other"] * n + mit[14 + n :] for n in range(22)]
    variants.append(mit[:15] + ["more"] * 9 + mit[15:30] + ["more"] * 10 + mit[30:])
    texts = [
        " ".join(["before"] * i + variant + ["after"])
        for i, variant in enumerate(variants)
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), min_similarity=min_similarity
    )
    spans = {row["doc_id"]: row["spans"] for row in records(result_df)}
    for i, variant in enumerate(variants):
        similarity = 1 - edit_distance(mit, variant) / max(len(mit), len(variant))
        expected = (
            [(i, i + len(variant), similarity)] if similarity >= min_similarity else []
        )
        assert [
            (s["first_word"], s["end_word"], s["similarity"]) for s in spans[i]
        ] == expected


def test_adjacent_fragments_and_copies_do_not_affect_span_boundaries(spark):
    rng = random.Random(3)
    mit = tokenize(dict(NOTICES)["mit"])
    # Synthetic data: a license with a repeated phrase, and deliberately corrupted notices.
    long_notice = tokenize(
        " under the terms of this license ".join(
            generate_prose(rng, n) for n in range(5, 45)
        )
    )
    padded_mit = mit[:24] + ["more"] * 8 + mit[24:]
    cases = [
        (mit[:40] + ["more"] * 20 + mit[-4:], [(0, 40)]),
        (mit[:10] + mit + mit[-10:], [(10, 59)]),
        (padded_mit * 3, [(0, 57), (57, 114), (114, 171)]),
        (
            long_notice[:600] + ["more"] * 300 + long_notice[600:],
            [(0, len(long_notice) + 300)],
        ),
    ]
    corpus_df = documents(
        spark, [(i, " ".join(text)) for i, (text, _) in enumerate(cases)]
    )
    for row in records(
        scan_licenses(corpus_df, [*NOTICES, ("long", " ".join(long_notice))])
    ):
        assert [(s["first_word"], s["end_word"]) for s in row["spans"]] == cases[
            row["doc_id"]
        ][1]


def corrupt_words(rng: random.Random, words: list[str], edits: int) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [
            rng.choice(["tweak", "tweak", *words[:1]])
        ] * n_inserted
    return words


def similarity(template: list[str], words: list[str]) -> float:
    return 1 - edit_distance(template, words) / max(len(template), len(words))


@pytest.mark.parametrize(
    "label, min_similarity", [("mit", 0.7), ("bsd", 0.7), ("bsd", 0.45)]
)
def test_random_edits_cause_no_false_negatives(spark, label, min_similarity):
    rng = random.Random(4)
    notice = tokenize(dict(NOTICES)[label])
    variants = [
        corrupt_words(rng, notice, rng.randrange(len(notice) * 2 // 3))
        for _ in range(400)
    ]
    variants.append(
        [
            word
            for start in range(0, len(notice), 3)
            for word in [*notice[start : start + 3], "x"]
        ]
    )
    texts = [
        ["before"] * (i % 40) + variant + ["after"] * 30
        for i, variant in enumerate(variants)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    for row in records(
        scan_licenses(corpus_df, [(label, " ".join(notice))], min_similarity)
    ):
        text, variant_similarity = texts[row["doc_id"]], similarity(
            notice, variants[row["doc_id"]]
        )
        span_similarities = [
            similarity(notice, text[s["first_word"] : s["end_word"]])
            for s in row["spans"]
        ]
        assert span_similarities == [span["similarity"] for span in row["spans"]]
        assert all(value >= min_similarity for value in span_similarities)
        assert (
            variant_similarity < min_similarity
            or max(span_similarities) >= variant_similarity
        )


def test_best_span_matches_brute_force():
    rng = random.Random(5)
    notice = list("abcdabefgabh")
    for _ in range(200):
        text = corrupt_words(rng, list("hb") + notice + list("ad"), 5)
        best_score = max(
            similarity(notice, text[start:end])
            for start, end in combinations(range(len(text) + 1), 2)
        )
        actual = [
            span.similarity for span in Template(0, "", notice, 0.7).spans_in(text, 0)
        ]
        assert actual == [best_score] * (best_score >= 0.7)


def test_detects_thousands_of_edited_notices_in_one_document(spark):
    gpl = tokenize(dict(NOTICES)["gpl"])
    text = " ".join([*gpl[:5], "tweak", *gpl[6:], "and", "also"] * 5000)
    (row,) = records(scan_licenses(documents(spark, [(1, text)]), NOTICES))
    starts = range(0, row["n_words"], len(gpl) + 2)
    assert [(s["first_word"], s["label"]) for s in row["spans"]] == [
        (start, "gpl") for start in starts
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, []), [("zlib", "zlib")]).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="without words"):
        scan_licenses(documents(spark, []), [("none", "...")])
