"""Brute-force checks of the overlap join and sequence mining, and tests for reports using them."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import pytest

from storelytics.jobs.history import customer_history
from storelytics.operators.frames import create_small_df
from storelytics.operators.intervals import Period, overlap_join
from storelytics.operators.sequences import find_frequent_sequences
from storelytics.operators.timelines import with_positions
from storelytics.reports.journeys import genre_discovery_paths, spell_version_overlap
from tests.stores import write_store
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    explain_plan,
    collect_rows,
    without_broadcasts,
)

HALF_OPEN = Period("since", "till", includes_end=False)
CLOSED = Period("first", "last")


@pytest.mark.parametrize("bin_bounds", [1, 12, 10_000])
def test_overlap_join_returns_each_pair_once(spark, bin_bounds):
    rng = random.Random(bin_bounds)

    def generate_periods() -> list[tuple]:
        starts = [rng.randrange(60) for _ in range(120)]
        ends = [rng.choice([n - 2, n, n + 1, n + 25, None]) for n in starts]
        bounds = zip([rng.choice([n] * 9 + [None]) for n in starts], ends)
        rows = [
            (rng.choice([1, 1, 1, 2, None, rng.randrange(20)]), *pair)
            for pair in bounds
        ]
        return rows + rows[:5]

    def expand_period(start, end, includes_end: bool) -> set[int]:
        return set(
            range(
                -9 if start is None else start,
                99 if end is None else end + includes_end,
            )
        )

    left_rows = generate_periods()
    right_rows = generate_periods()
    expected = Counter(
        (*left_row, *right_row[1:])
        for left_row in left_rows
        for right_row in right_rows
        if left_row[0] is not None and left_row[0] == right_row[0]
        if expand_period(*left_row[1:], False) & expand_period(*right_row[1:], True)
    )
    left_df = create_small_df(spark, left_rows, "key int, since int, till int")
    right_df = create_small_df(spark, right_rows, "key int, first int, last int")
    with without_broadcasts(spark):
        assert (
            collect_multiset(
                overlap_join(left_df, right_df, "key", HALF_OPEN, CLOSED, bin_bounds)
            )
            == expected
        )


def test_overlap_join_bins_hot_key_to_avoid_cartesian_product(spark):
    # A cross join would yield ten billion pairs, and the quadratic bounds defeat fixed-width bins.
    bounds = "id * id AS since", "(id + 1) * (id + 1) AS till"
    left_df = spark.range(100_000).selectExpr("id DIV 1000000 AS key", *bounds)
    right_df = left_df.toDF("key", "first", "last")
    joined_df = overlap_join(left_df, right_df, "key", HALF_OPEN, CLOSED)
    assert joined_df.count() == 199_999
    assert "NestedLoop" not in explain_plan(
        joined_df
    ) and "Cartesian" not in explain_plan(joined_df)


def test_overlap_totals_match_history_for_customer_with_many_versions(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2020, 1, 1)
    active_days = [day for day in range(1500) if day % 400 < 280]
    tables = {
        "store_customer": [(1, None, None, "Peru")],
        "customer_edit": [
            (n, 1, start + timedelta(days=rng.randrange(1500)), None, None, f"{n % 7}")
            for n in range(600)
        ],
        "invoice": [
            (
                n,
                1,
                start + timedelta(days=rng.choice(active_days)),
                None,
                None,
                None,
                Decimal(n),
            )
            for n in range(900)
        ],
    }
    folder = write_store(tmp_path, tables)
    overlap_df = spell_version_overlap(spark, folder)
    assert_matches_definition(overlap_df, "spell_version_overlap", folder)
    version_totals_df = (
        overlap_df.filter("num_orders > 0")
        .groupBy("version")
        .sum("num_orders", "total_spent")
    )
    history_df = customer_history(spark, folder).filter("num_orders > 0")
    assert collect_multiset(version_totals_df) == collect_multiset(
        history_df.select("version", "num_orders", "total_spent")
    )


def test_frequent_sequences_match_brute_force_counts(spark):
    rng = random.Random(2)
    timelines = [
        sorted(
            (n + rng.randrange(3), n)
            for n in rng.sample(range(-2, 6), rng.randint(0, 8))
        )
        for _ in range(80)
    ]
    counts = Counter(
        " ".join(str(item) for _, item in events)
        for timeline in timelines
        for length in range(1, 9)
        for events in combinations(timeline, length)
        if all(previous[0] < current[0] for previous, current in pairwise(events))
    )
    frequent = [(path, n) for path, n in counts.items() if n >= 4]
    expected = {
        (path, n, counts.get(path.rpartition(" ")[0])): 1 for path, n in frequent
    }
    timelines_df = create_small_df(
        spark, zip(timelines), "events array<struct<time: int, item: long>>"
    )
    with without_broadcasts(spark):
        result = find_frequent_sequences(timelines_df, 4)
    assert (
        collect_multiset(result.paths) == expected
        and max(path.count(" ") for path, *_ in expected) >= 4
    )
    assert collect_multiset(result.steps.select("path")) == {
        (path,): n for path, n, _ in expected
    }


def test_discovery_paths_match_hand_computed_result(spark, tmp_path):
    # Customer 3 buys both genres at the same time; customer 4 buys Rock under both of its genre IDs.
    purchases = [(1, 1, 1), (1, 3, 2), (2, 2, 1), (2, 3, 5)]
    purchases += [(3, 1, 1), (3, 3, 1), (4, 1, 1), (4, 2, 9)]
    tables = {
        "store_customer": [(n,) for n in range(1, 5)],
        "genre": [(1, "Rock"), (2, "Rock"), (3, "Jazz")],
        "track": [(n, None, None, n) for n in (1, 2, 3)],
        "invoice": [
            (n, buyer, datetime(2024, 1, day))
            for n, (buyer, _, day) in enumerate(purchases)
        ],
        "invoice_line": [(n, n, track) for n, (_, track, _) in enumerate(purchases)],
    }
    paths_df = genre_discovery_paths(spark, write_store(tmp_path, tables), min_buyers=2)
    assert collect_rows(paths_df) == [(("Rock", "Jazz"), 2, 2, 0.5, Decimal("2.50"))]


def test_positions_are_consecutive_when_key_spans_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id < 2990, 0, 1) AS owner", "-id AS step")
    numbered_rows = collect_rows(with_positions(df, "position", "owner", ["step"]))
    assert all(
        position == (2999 if owner else 2989) + step
        for owner, step, position in numbered_rows
    )
    assert len(numbered_rows) == 3000
