"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from storelytics.llm.queries import near_duplicate_groups
from storelytics.llm.simhash import find_similar_pairs, drop_near_duplicates
from storelytics.operators.frames import create_small_df
from tests.llm.texts import (
    documents,
    clashing_columns_preserved,
    generate_prose,
    records,
    table,
)
from tests.support import collect_multiset


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_groups_match_connected_components_of_similar_pairs(spark, sample, tmp_path):
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "One",
        "ONE\x0c",
        "one two",
        "É\xa0é x\x1cy z",
        "a b c " * 30_000,
    ]
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    rows += [
        *enumerate(edge_cases, start=5000),
        rows[0],
        (None, rows[1][1]),
        (None, "alone"),
        (7, "x"),
    ]
    long_text = generate_prose(random.Random(0), 3000)
    rows += [(6000 + n, long_text[20 * n :]) for n in range(40)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = [simhash(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    assert max(map(len, components.values())) > 1
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_doc_ids = {
        fp: min(
            (n for n, doc_fp in docs_with_ids if doc_fp in components[fp]), default=None
        )
        for fp in components
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert collect_multiset(near_duplicate_groups(spark, str(tmp_path))) == Counter(
        expected
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_all_similar_pairs_in_dense_clusters(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, bits: range, max_flips: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {flip_random_bits(centres[0], range(64), 4) for _ in range(500)}
    fingerprints |= {flip_random_bits(centres[1], range(57, 64), 7) for _ in range(200)}
    fingerprints |= {flip_random_bits(centre, range(64), 2) for centre in centres * 4}
    expected = [
        (left - 2**63, right - 2**63)
        for left, right in combinations(sorted(fingerprints), 2)
        if (left ^ right).bit_count() <= distance
    ]
    signed_df = create_small_df(
        spark, [(fp - 2**63,) for fp in fingerprints], "fingerprint long"
    )
    assert collect_multiset(find_similar_pairs(signed_df, distance)) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (
        generate_prose(random.Random(seed), 200) for seed in range(3)
    )
    rows = [
        (4, first),
        (2, first.replace(" ", "\n")),
        (None, first),
        (5, second),
        (5, second),
    ]
    rows += [(None, third), (None, third), (8, None), (9, "")]
    corpus_df = documents(spark, rows)
    result_df = drop_near_duplicates(corpus_df)
    actual = records(result_df)
    assert Counter(row["doc_id"] for row in actual) == Counter([2, 5, None, 8])
    assert result_df.dtypes == corpus_df.dtypes and clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
