"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein

from storelytics.llm import edit_join, lines
from storelytics.llm.edit_distance import (
    ngram_parity_sketch,
    may_be_within_edits,
    within_edits,
)
from storelytics.llm.queries import deduplicated_lines
from storelytics.operators.frames import create_small_df
from tests.llm.texts import (
    documents,
    clashing_columns_preserved,
    generate_prose,
    records,
    table,
)
from tests.support import explain_plan, written_plans


def apply_random_edits(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "🎵"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@cache
def is_within(one: str, other: str, edits: int) -> bool:
    """Check for an edit distance of at most `edits` by trying each edit at the first mismatch."""
    if one == other or not edits or abs(len(one) - len(other)) > edits:
        return one == other
    pos = next(
        (i for i, (a, b) in enumerate(zip(one, other)) if a != b),
        min(len(one), len(other)),
    )
    steps = (1, 1), (1, 0), (0, 1)
    return any(is_within(one[pos + a :], other[pos + b :], edits - 1) for a, b in steps)


def reference_deduplicate(rows: list[tuple], edits: int, min_length: int) -> dict:
    seen, seen_by_length, result = set(), {}, {}
    for doc_id, text in rows:
        retained_lines = []
        for line in (text or "").split("\n"):
            use_fuzzy_match = len(line) >= min_length
            lengths = (
                range(len(line) - edits, len(line) + edits + 1)
                if use_fuzzy_match
                else []
            )
            is_near_duplicate = any(
                is_within(line, candidate, edits)
                for n in lengths
                for candidate in seen_by_length.get(n, [])
            )
            if not line.strip(" \t\r") or not (line in seen or is_near_duplicate):
                retained_lines.append(line)
            seen.add(line)
            if use_fuzzy_match:
                seen_by_length.setdefault(len(line), set()).add(line)
        result[doc_id] = text and "\n".join(retained_lines), (text or "").count(
            "\n"
        ) + 1 - len(retained_lines)
    return result


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("ab🎵", k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1500)
    ]
    rows = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * edits + 2)))
        for text in texts
    ]
    left, right = col("one"), col("other")
    outcomes_df = create_small_df(spark, rows, "one string, other string").select(
        levenshtein(left, right) <= edits,
        within_edits(left, right, edits),
        may_be_within_edits(
            ngram_parity_sketch(left), ngram_parity_sketch(right), edits
        ),
    )
    distinct_outcomes = set(map(tuple, outcomes_df.collect()))
    assert {outcome[:2] for outcome in distinct_outcomes} == {
        (True, True),
        (False, False),
    }
    assert (True, True, False) not in distinct_outcomes


@pytest.mark.parametrize(
    "edits, min_length, tile", [(2, 24, 8), (3, 5, 512), (1, 20, 512)]
)
def test_removes_near_duplicates_of_earlier_lines(
    spark, monkeypatch, edits, min_length, tile
):
    monkeypatch.setattr(edit_join, "TILE_LINES", tile)
    rng = random.Random(edits)
    base_lines = [generate_prose(rng, rng.randint(1, 12)) for _ in range(150)]

    def generate_line() -> str:
        numbered_line = f"Posted in the made-up forum as number {rng.randrange(10**5)}"
        return rng.choice(
            [apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))] * 4
            + [numbered_line, " "]
        )

    rows = [
        (i, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for i in range(200)
    ]
    long_line = generate_prose(rng, 20_000)
    rows += [
        (200, None),
        (201, ""),
        (202, "\n\r\n"),
        (203, long_line),
        (204, "same\n" * 20_000),
    ]
    rows += [(205, f"x{long_line[1:-1]}x"), (None, f"{rows[0][1]}\nonly here")]
    corpus_df = documents(spark, rows[::-1] + rows[:2])
    with written_plans() as plans:
        result_df = lines.remove_repeated_lines(corpus_df, edits, min_length)
    plans.append(explain_plan(result_df))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))

    actual = records(result_df)
    expected = reference_deduplicate(rows, edits, min_length)
    assert Counter(row["doc_id"] for row in actual) == Counter([*expected, 0, 1])
    assert all(
        (row["text"], row["removed_lines"]) == expected[row["doc_id"]] for row in actual
    )
    assert clashing_columns_preserved(actual)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(13)
    comparison_counts = []
    original_matched = edit_join._matched
    template = "This made-up notice is the same for every visitor, and so is its length. Ticket {}."
    texts = [template.format(rng.randbytes(8).hex()) for _ in range(2000)]
    texts.append(template[:40].ljust(len(texts[0]), "x"))
    near_duplicates = [apply_random_edits(rng, text, 2) for text in texts[:300]]

    def matched_spy(probes, *args, every_tile):
        comparison_counts.append(probes.agg(F.sum("members")).first()[0] or 0)
        return original_matched(probes, *args, every_tile=every_tile)

    monkeypatch.setattr(edit_join, "TILE_LINES", 64)
    monkeypatch.setattr(edit_join, "_matched", matched_spy)
    result_df = lines.remove_repeated_lines(
        documents(spark, enumerate(texts + near_duplicates))
    )
    duplicate_ids = sorted(
        row.doc_id for row in result_df.where("removed_lines = 1").collect()
    )
    assert duplicate_ids == list(range(len(texts), len(texts + near_duplicates)))
    # Comparisons per line are bounded by the capacity of three non-skewed buckets.
    assert (
        sum(comparison_counts) < len(texts + near_duplicates) * 3 * edit_join.TILE_LINES
    )


def test_removes_boilerplate_from_sample(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    rows = sorted((row["doc_id"], row["text"]) for row in table(sf_dir, "documents"))
    actual = {
        row.doc_id: row[1:] for row in deduplicated_lines(spark, sf_dir).collect()
    }
    assert actual == reference_deduplicate(rows, 2, 24)


def test_empty_input_returns_no_rows(spark):
    assert lines.remove_repeated_lines(documents(spark, [])).isEmpty()
