"""Decontamination detects injected benchmark items at any offset and keeps clean documents."""

import math
import random
import re
from collections import Counter

import pytest

from storelytics.llm import decontamination
from storelytics.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    split_question_answer,
)
from storelytics.llm.queries import benchmark_contamination
from storelytics.operators.frames import create_small_df
from tests.llm.texts import (
    documents,
    clashing_columns_preserved,
    generate_prose,
    records,
    table,
    words,
)
from tests.support import collect_rows

# Synthetic benchmark items.
_RNG = random.Random(3)
BENCHMARK_ITEMS = [
    (i, generate_prose(_RNG, 24), generate_prose(_RNG, 6)) for i in range(80)
]
BENCHMARK_ITEMS += [
    (80, generate_prose(_RNG, 400), generate_prose(_RNG, 100)),
    (None, generate_prose(_RNG, 20), None),
    (82, None, ""),
]


def items(spark, rows=(*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0])):
    return create_small_df(spark, rows, "item_id long, question string, answer string")


def test_detects_contamination_at_any_offset_in_any_shard(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 10_000)
    rng = random.Random(4)
    injected_items = [BENCHMARK_ITEMS[offset % 82] for offset in range(140)]
    corpus = [
        (
            offset,
            f"{generate_prose(rng, offset)} {question} {answer or ''} {generate_prose(rng, offset % 5 * 30)}",
        )
        for offset, (_, question, answer) in enumerate(injected_items)
    ]
    actual = records(
        find_contamination(documents(spark, corpus + corpus[:3]), items(spark))
    )
    assert sorted((row["doc_id"], row["item_id"]) for row in actual) == [
        (offset, item[0]) for offset, item in enumerate(injected_items)
    ]
    for row in actual:
        assert (row["score"], row["question_overlap"]) == (pytest.approx(1), 1)
        assert row["answer_overlap"] == (row["item_id"] is not None)


def test_drops_edited_copies_and_keeps_clean_documents(spark):
    rng = random.Random(5)
    question = BENCHMARK_ITEMS[1][1].split()
    answer = BENCHMARK_ITEMS[1][2].split()
    contaminated = [
        " ,\n".join(question + answer).upper(),
        " ".join(question[:10] + ["other"] + question[11:20] + question[21:] + answer),
        " ".join(question + words(rng, 50)),
        f"{generate_prose(rng, 100_000)} “{' '.join(question)}”",
        " ".join(BENCHMARK_ITEMS[80][1].split()[100:135]),
    ]
    clean = [
        None,
        "",
        generate_prose(rng, 5000),
        " ".join(answer),
        " ".join(question[:6]),
    ]
    clean.append(" ".join(rng.sample(question + answer, 30)))
    corpus = [(1, text) for text in contaminated + clean] + [
        (None, contaminated[0]),
        (None, clean[2]),
    ] * 2
    actual = records(drop_contaminated(documents(spark, corpus), items(spark)))
    assert sorted(str(row["text"]) for row in actual) == sorted(
        map(str, clean + [clean[2]] * 2)
    )
    assert clashing_columns_preserved(actual)


def test_detects_long_ngram_match_anywhere_in_item(spark):
    rng = random.Random(17)
    item = words(rng, 96)
    excerpts = [
        item[start : start + size]
        for size in range(12, 26)
        for start in range(97 - size)
    ]
    texts = [
        " ".join(words(rng, i % 131) + excerpt + ["end"])
        for i, excerpt in enumerate(excerpts)
    ]
    benchmark_df = items(spark, [(0, " ".join(item[:50]), " ".join(item[50:]))])
    actual = records(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    )
    assert {row["doc_id"] for row in actual} == {
        i for i, excerpt in enumerate(excerpts) if excerpt[12:]
    }
    assert all(0 < row["score"] <= 1 for row in actual)


def is_contaminated(
    question: list[str], answer: list[str], text: str, rule: ContaminationRule
) -> bool:
    def count_covered_words(part: list[str], n: int) -> int:
        n = min(n, len(part))
        ngrams = {
            start: " ".join(part[start : start + n])
            for start in range(len(part) - n + 1)
        }
        return len(
            {
                start + i
                for start in ngrams
                if f" {ngrams[start]} " in f" {text} "
                for i in range(n)
            }
        )

    counts = [
        (count_covered_words(part, rule.run_words), len(part))
        for part in (question, answer)
        if part
    ]
    meets_min_words = sum(count for count, _ in counts) >= min(
        rule.min_words, len(question + answer)
    )
    meets_min_overlap = any(count / size >= rule.min_overlap for count, size in counts)
    return (meets_min_words and meets_min_overlap) or count_covered_words(
        question + answer, rule.long_run_words
    ) > 0


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(min_words=2),
        ContaminationRule(run_words=6, long_run_words=5),
    ],
)
def test_partial_contamination_matches_brute_force(spark, rule):
    rng = random.Random(18)
    qa_pairs = [
        (words(rng, q), words(rng, a))
        for q in (1, 3, 9, 18, 70)
        for a in (0, 1, 3, 10, 20)
    ]
    texts = [" ".join(answer) for _, answer in qa_pairs]
    for question, answer in qa_pairs * 20:
        sampled_parts = rng.choices([question, answer, question + answer], k=3)
        excerpts = [
            part[rng.randint(0, len(part) // 2) :][: rng.randint(1, 14)]
            for part in sampled_parts
        ]
        texts.append(" other ".join(map(" ".join, excerpts)))
    benchmark_df = items(
        spark, [(i, *map(" ".join, pair)) for i, pair in enumerate(qa_pairs)]
    )
    actual = records(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df, rule)
    )
    assert {(row["doc_id"], row["item_id"]) for row in actual} == {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, pair in enumerate(qa_pairs)
        if is_contaminated(*pair, text, rule)
    }


def test_bm25_scores_use_statistics_from_all_shards(spark, monkeypatch):
    def count_terms(tokens: list[str]) -> Counter:
        return Counter(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    def bm25(query: Counter, item: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * item.total() / mean_length)
        return sum(
            math.log1p(
                (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (item[term] * 2.2 / (item[term] + length_norm))
            for term in query
        )

    monkeypatch.setattr(decontamination, "SHARD_BYTES", 4_000)
    rng = random.Random(19)
    shared_prefix = words(rng, 6)
    repeated_phrase = words(rng, 5)
    item_words = [
        shared_prefix + words(rng, 30 + 3 * i) + repeated_phrase * (i % 3)
        for i in range(20)
    ]
    term_freqs = [count_terms(item) for item in item_words]
    doc_freqs = Counter(term for item in term_freqs for term in item)
    mean_length = sum(item.total() for item in term_freqs) / len(term_freqs)
    texts = [
        item[: 15 + i] if i % 2 else item[-15 - i :]
        for i, item in enumerate(item_words)
    ]

    benchmark_df = items(
        spark, [(i, " ".join(item), "") for i, item in enumerate(item_words)]
    )
    actual = records(
        find_contamination(
            documents(spark, enumerate(map(" ".join, texts))), benchmark_df
        )
    )
    assert {(row["doc_id"], row["item_id"]): row["score"] for row in actual} == {
        (i, i): pytest.approx(bm25(count_terms(text), item) / bm25(item, item))
        for i, (text, item) in enumerate(zip(texts, term_freqs))
    }


def test_skips_verification_for_passages_below_threshold(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("nothing should have been retrieved")

    monkeypatch.setattr(decontamination, "_covered_words", fail_if_called)
    texts = [" ".join(question.split()[3:8]) for _, question, _ in BENCHMARK_ITEMS[:81]]
    assert find_contamination(
        documents(spark, enumerate(texts)), items(spark)
    ).isEmpty()


def test_copy_padded_to_twice_its_length_has_full_overlap_at_any_offset(spark):
    rng = random.Random(20)
    item = words(rng, 64)
    padded_item = [
        word
        for start in range(0, 64, 4)
        for word in item[start : start + 4] + ["other"] * 4
    ]
    texts = [
        " ".join(["before"] * offset + padded_item + ["after"] * 300)
        for offset in range(200)
    ]
    benchmark_df = items(spark, [(0, " ".join(item[:48]), " ".join(item[48:]))])
    actual = records(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df)
    )
    assert [(row["question_overlap"], row["answer_overlap"]) for row in actual] == [
        (1, 1)
    ] * 200


def test_long_item_is_not_reverified_for_every_passage(spark, monkeypatch):
    rng = random.Random(16)
    call_count = spark.sparkContext.accumulator(0)
    question = generate_prose(rng, 20_000)
    answer = generate_prose(rng, 500)
    original_covered_words = decontamination._covered_words

    def covered_words_spy(*args):
        call_count.add(1)
        return original_covered_words(*args)

    monkeypatch.setattr(decontamination, "_covered_words", covered_words_spy)
    corpus_df = documents(
        spark,
        [
            (
                1,
                f"{generate_prose(rng, 30_001)} {question} {answer} {generate_prose(rng, 77)}",
            )
        ],
    )
    (match,) = records(
        find_contamination(corpus_df, items(spark, [(0, question, answer)]))
    )
    assert (match["question_overlap"], match["answer_overlap"]) == (1, 1)
    assert 0 < call_count.value < 10


def test_flags_exactly_the_sample_documents_containing_an_item(spark, sample):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    benchmark = [
        (row["item_id"], normalize(row["text"])) for row in table(sample, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in table(sample, "documents")
    }
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id, item in benchmark if item in texts[doc_id]
        )
        for doc_id in texts
    }
    actual = records(benchmark_contamination(spark, sample))
    assert {row["doc_id"]: row["items"] for row in actual} == expected
    assert (
        sum(row["contaminated"] for row in actual)
        == sum(map(bool, expected.values()))
        > 0
    )


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["Why? So. Thus it is.\n", "One only.", "Sum of 2.5 and 1: 3.5", "", None]
    split_df = split_question_answer(
        create_small_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert [row[1:] for row in sorted(collect_rows(split_df))] == [
        ("Why? So.", " Thus it is.\n"),
        ("One only.", ""),
        ("Sum of 2.5 and 1:", " 3.5"),
        ("", ""),
        (None, None),
    ]


def test_empty_inputs_return_no_matches(spark):
    assert find_contamination(documents(spark, []), items(spark)).isEmpty()
    assert find_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[0][1])]), items(spark, [])
    ).isEmpty()


def test_detects_items_in_scripts_without_spaces_at_any_offset(spark):
    rng = random.Random(6)
    alphabets = [range(0x4E00, 0x4F00), range(0x3042, 0x3090), range(0x0E01, 0x0E2F)]

    def generate_text(script: int, length: int) -> str:
        """Generate a string of random Chinese, Japanese or Thai characters."""
        return "".join(map(chr, rng.choices(alphabets[script], k=length)))

    texts = [
        f"{generate_text(script, 18)}？{generate_text(script, 6)}。"
        for script in range(3)
    ]
    benchmark_df = split_question_answer(
        create_small_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert [len(answer) for *_, answer in collect_rows(benchmark_df)] == [7] * 3
    excerpts = [texts[i % 3][: 18 + i % 9] for i in range(200)]
    contaminated = [
        generate_text(i % 3, i) + text + generate_text(i % 3, i % 7)
        for i, text in enumerate(excerpts)
    ]
    clean = [generate_text(i % 3, 500) for i in range(30)]
    actual = records(
        find_contamination(
            documents(spark, enumerate(contaminated + clean)), benchmark_df
        )
    )
    pairs = sorted((row["doc_id"], row["item_id"]) for row in actual)
    assert pairs == [(i, i % 3) for i in range(200)]
