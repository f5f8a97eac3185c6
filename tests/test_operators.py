"""Tests comparing ranking, salting, connected components and hierarchies with brute force."""

import random
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    spark_partition_id,
)

from storelytics.operators.components import connected_components
from storelytics.operators.frames import run_concurrently, repeat_rows
from storelytics.operators.hierarchy import resolve_hierarchy
from storelytics.operators.ranking import (
    median_per_group,
    with_global_rank,
    with_row_numbers,
)
from storelytics.operators.skew import lookup_join, get_join_salt_plan
from storelytics.sources.scratch import materialize
from tests.support import (
    collect_multiset,
    collect_rows,
    session_settings,
    without_broadcasts,
)

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def amounts() -> list[tuple]:
    """Return grouped amounts with ties, nulls and values on both sides of many bucket boundaries."""
    rng = random.Random(2)
    cents = [rng.randint(-9, 9) * 50_000 + rng.randint(-1, 1) for _ in range(40)]
    values = [None, *[Decimal(amount) / 100 for amount in cents]]
    return [
        (n, rng.choice([None, "a", "b", "c"]), rng.choice(values)) for n in range(150)
    ]


AMOUNTS_SCHEMA = "id long, team string, amount decimal(24,2)"


def test_global_rank(spark, amounts):
    non_null_amounts = [amount for _, _, amount in amounts if amount is not None]
    expected = [
        (*row, 1 + sum(row[2] is None or other > row[2] for other in non_null_amounts))
        for row in amounts
    ]
    ranked_df = with_global_rank(
        spark.createDataFrame(amounts, AMOUNTS_SCHEMA), "id", "amount", "rank"
    )
    assert collect_multiset(ranked_df) == Counter(expected)


def test_median_per_group(spark, amounts):
    def compute_median(team):
        values = [row[2] for row in amounts if row[1] == team and row[2] is not None]
        return statistics.median(values).quantize(Decimal("0.01"), ROUND_HALF_UP)

    medians_df = median_per_group(
        spark.createDataFrame(amounts, AMOUNTS_SCHEMA), "amount", ["team"], "median"
    )
    assert dict(collect_rows(medians_df)) == {
        team: compute_median(team) for team in (None, "a", "b", "c")
    }


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(spark, NO_COALESCING_CONF):
        numbered_df = with_row_numbers(spark.range(500), [desc("id")], "number")
        assert dict(collect_rows(numbered_df)) == {n: 500 - n for n in range(500)}


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = [("none", 0), ("one", 1), ("many", 200_001)]
    df = spark.createDataFrame(counts, "name string, n long")
    repeated_df = repeat_rows(df, col("n"), "copy")
    summary_df = repeated_df.groupBy("name").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert sorted(collect_rows(summary_df)) == [
        ("many", *[200_001] * 3),
        ("one", 1, 1, 1),
    ]
    assert largest_partition_share(repeated_df) < 0.4


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def largest_partition_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame (one third key 7, one third null keys) and a lookup table."""
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    skewed_df = materialize(spark.range(30_000).withColumn("key", join_key))
    return skewed_df, materialize(
        spark.range(20_000).selectExpr("id AS key", "-id AS found")
    )


def test_keys_are_salted_only_above_broadcast_threshold(spark, skewed):
    assert get_join_salt_plan(*skewed, "key") == {}
    with without_broadcasts(spark):
        assert set(get_join_salt_plan(*skewed, "key")) == {7, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, skewed, how):
    skewed_df, lookup_df = skewed
    with without_broadcasts(spark), session_settings(spark, NO_COALESCING_CONF):
        unsalted_df = skewed_df.join(lookup_df, "key", how)
        salted_df = lookup_join(skewed_df, lookup_df, "key", "id", how)
        assert collect_multiset(salted_df) == collect_multiset(unsalted_df)
        assert (
            largest_partition_share(salted_df)
            < 0.25
            < largest_partition_share(unsalted_df)
        )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, leaf) for leaf in range(-50, 0)] * 2
    edges_df = spark.createDataFrame([*chain, *star, (5000, 5000)], "a long, b long")
    expected = [(n, 0, 301) for n in range(301)] + [
        (n, -50, 51) for n in (1000, *range(-50, 0))
    ]
    # Tiny Arrow batches hold only fragments of a component, forcing many merge iterations.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert collect_multiset(connected_components(edges_df)) == Counter(
            [*expected, (5000, 5000, 1)]
        )


def test_hierarchy_with_deep_chains_missing_parents_and_cycles(spark):
    rng = random.Random(4)
    parents = {0: None, 200: 999, 300: 370, 400: 400, 500: None}
    for chain_start in (0, 200, 300, 400):
        parents |= {n: n - 1 for n in range(chain_start + 1, chain_start + 71)}
    parents |= {n: rng.choice(list(parents)) for n in range(600, 700)}

    expected, descendant_counts = {}, Counter()
    for node in parents:
        path = [node]
        while path[-1] in parents and path.count(path[-1]) == 1:
            path.append(parents[path[-1]])
        if path[-1] is None:
            expected[node] = ("rooted", path[-2], len(path) - 2)
            descendant_counts.update(path[1:])
        else:
            expected[node] = ("loop" if path[-1] in parents else "broken", None, None)

    df = spark.createDataFrame(list(parents.items()), "id long, boss long")
    assert collect_multiset(resolve_hierarchy(df, "id", "boss")) == Counter(
        (node, *row, descendant_counts[node] if row[0] == "rooted" else None)
        for node, row in expected.items()
    )
