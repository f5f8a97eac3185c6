"""Tests for the burst trie against a brute-force prefix table. Chat turns here are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from storelytics.llm import trie
from storelytics.llm.trie import prefix_trie, with_end_digests
from storelytics.operators.frames import create_small_df
from tests.llm.texts import table, with_clashing_columns
from tests.support import collect_multiset, without_broadcasts

Conversations = dict[int, list[tuple[str, str]]]


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    turns_df = with_clashing_columns(create_small_df(spark, rows, schema))
    return turns_df.selectExpr(
        "*", "1 AS position", "2 AS layer", "3 AS steps"
    ).coalesce(2)


def build_trie(spark, conversations: Conversations, **limits):
    items = conversations.items()
    rows = [(n, 3 * i, *turn) for n, turns in items for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids_df = create_small_df(spark, [(n,) for n in conversations], "conv_id long")
    return prefix_trie(create_turns_df(spark, rows), ids_df, **limits)


def all_prefixes(conversations: Conversations) -> Counter:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, bytes_saved = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            bytes_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )

    def build_node(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            bytes_saved[prefix],
        )
        return (
            ids[0],
            len(prefix),
            parent,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(build_node(prefix, ids) for prefix, ids in ids_by_prefix.items())


@pytest.mark.parametrize(
    "container_turns, layer_turns", [(4096, 64), (40, 64), (5, 3), (1, 1)]
)
def test_nodes_are_independent_of_container_and_layer_limits(
    spark, container_turns, layer_turns
):
    rng = random.Random(container_turns)
    messages = [
        ("user", "hi"),
        ("user", "héllo 🎵"),
        ("assistant", "hi"),
        ("userhi", ""),
        ("", ""),
    ]
    ids = [-(2**63), -7, 2**62, *rng.sample(range(100_000), 150)]
    conversations = {
        n: rng.choices(messages, [9, 2, 1, 1, 1], k=rng.randint(0, 9)) for n in ids
    }
    with without_broadcasts(spark):
        limits = {"container_turns": container_turns, "layer_turns": layer_turns}
        result = build_trie(spark, conversations, **limits)
        assert collect_multiset(with_end_digests(result)) == all_prefixes(conversations)

    def find_terminal_node(turns: list) -> tuple[int, int]:
        return min(n for n in ids if conversations[n][: len(turns)] == turns), len(
            turns
        )

    assert collect_multiset(result.ends) == Counter(
        (n, *find_terminal_node(conversations[n])) for n in ids
    )


def test_sample_conversations_with_long_shared_prefixes_and_large_text(spark, sample):
    conversations = defaultdict(list)
    for row in sorted(table(sample, "conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    long_conv = [("user", str(n % 7)) for n in range(300)]
    conversations |= {
        -1: long_conv,
        -2: long_conv[:128],
        -3: long_conv[:200] + long_conv,
        -4: long_conv,
        -5: long_conv[64:],
    }
    conversations |= dict.fromkeys((1000, 1001), [("tool", "ü" * 2_000_000)])
    assert collect_multiset(
        with_end_digests(build_trie(spark, conversations))
    ) == all_prefixes(conversations)


def test_shared_prefix_bursts_into_bounded_containers(spark):
    rows = [
        (n, turn, "user", f"{n * (turn > 1)}") for n in range(600) for turn in range(4)
    ]
    paths_df = trie._paths(trie._build_segments(create_turns_df(spark, rows), None, 64))
    containers = trie._partition_paths(paths_df, 50).groupBy("container")
    sizes_df = containers.agg(count("*"), F.max("heads")).drop("container")
    assert collect_multiset(sizes_df) == {(1, (0, 0, 0)): 600}


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (1, 5, "user", "b"),
        (None, 0, "", ""),
    ]
    expected = {1: [("", ""), ("user", "b"), ("user", "b")], 2**63 - 1: [("", "")]}
    assert collect_multiset(
        with_end_digests(prefix_trie(create_turns_df(spark, rows)))
    ) == all_prefixes(expected)

    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    assert collect_multiset(prefix_trie(create_turns_df(spark, tied_rows)).ends) == {
        (1, 1, 2): 1,
        (2, 1, 2): 1,
    }


@pytest.mark.parametrize("conversations", [{}, {4: [], 3: []}])
def test_trie_without_turns_has_at_most_a_root_node(spark, conversations):
    assert collect_multiset(
        with_end_digests(build_trie(spark, conversations))
    ) == all_prefixes(conversations)
