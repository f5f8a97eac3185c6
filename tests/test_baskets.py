"""Compare co-purchase counts with brute force, using small partitions to cover every code path."""

import math
import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from storelytics.operators.baskets import Baskets, PartitionConfig
from storelytics.operators.centrality import shared_basket_pagerank
from storelytics.operators.itemsets import find_frequent_itemsets
from storelytics.operators.similarity import find_similar_baskets
from storelytics.operators.suggestions import fill_with_popular, recommend_items
from storelytics.operators.top_pairs import top_pairs
from storelytics.reports.affinity import artist_centrality, genre_bundles
from tests.stores import write_store
from tests.support import (
    collect_multiset,
    connect_duckdb,
    explain_plan,
    collect_rows,
    session_settings,
    without_broadcasts,
    written_plans,
)

PARTITION_CONFIGS = {
    "defaults": PartitionConfig(),
    "blocks and slices": PartitionConfig(block_items=4, slice_stripes=9, giants=0),
    "two giants": PartitionConfig(block_items=6, slice_stripes=12, giants=2),
    "all wide baskets set aside": PartitionConfig(block_items=12, slice_stripes=12),
}


def random_baskets(seed: int) -> dict[int, set]:
    """Generate many small baskets skewed to a few items and four covering much of the catalogue."""
    rng = random.Random(seed)
    small = [
        {int(40 ** rng.random()) - 3 for _ in range(rng.randint(1, 8))}
        for _ in range(70)
    ]
    wide = [set(rng.sample(range(-2, 70), size)) for size in (60, 45, 30, 20)]
    return dict(enumerate([*small, *wide])) | {
        2**61: {2**62},
        2**61 + 1: {2**62 + 1, 2**62 + 2},
    }


def as_baskets(
    spark, contents: dict[int, set], config=PartitionConfig(), item_type="long"
) -> Baskets:
    rows = [(basket, item) for basket, items in contents.items() for item in items]
    rows += [*rows[:9], (None, rows[0][1]), (0, None)]
    return Baskets(
        spark.createDataFrame(rows, f"who long, what {item_type}"),
        "who",
        "what",
        config,
    )


def count_pairs(contents: dict[int, set]) -> Counter:
    return Counter(
        pair for items in contents.values() for pair in permutations(items, 2)
    )


def expected_top_pairs(contents: dict[int, set], k: int) -> list[tuple]:
    ranked = sorted((-n, a, b) for (a, b), n in count_pairs(contents).items() if a < b)
    return [(a, b, -neg_count) for neg_count, a, b in ranked[:k]]


def solve_pagerank(contents: dict[int, set]) -> dict:
    """Return each item's neighbour count, weighted degree and exact PageRank score."""
    pairs = count_pairs(contents)
    items = sorted({item for item, _ in pairs})
    if not items:
        return {}
    weights = np.array([[pairs[a, b] for b in items] for a in items])
    system = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(items), 0.15 / len(items)))
    return dict(zip(items, zip((weights > 0).sum(axis=0), weights.sum(axis=0), scores)))


BASKET_CONTENTS = random_baskets(seed=3)


@pytest.fixture(scope="module", params=PARTITION_CONFIGS)
def baskets(spark, request):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield as_baskets(spark, BASKET_CONTENTS, PARTITION_CONFIGS[request.param])


@pytest.mark.parametrize("min_count", [1, 2, 5])
def test_pairs(baskets, min_count):
    expected = [
        (*pair, n) for pair, n in count_pairs(BASKET_CONTENTS).items() if n >= min_count
    ]
    assert collect_multiset(baskets.pairs(min_count)) == Counter(expected)


@pytest.mark.parametrize("k, min_count", [(4, 1), (3, 2), (2, 5)])
def test_top_partners(baskets, k, min_count):
    expected, ranks = [], Counter()
    for neg_count, partner, item in sorted(
        (-n, b, a) for (a, b), n in count_pairs(BASKET_CONTENTS).items()
    ):
        ranks[item] += 1
        if ranks[item] <= k and -neg_count >= min_count:
            expected.append((item, partner, -neg_count, ranks[item]))
    assert collect_multiset(baskets.top_partners(k, min_count)) == Counter(expected)


def test_top_partners_ranks_by_discounted_weight(baskets):
    support = Counter(item for items in BASKET_CONTENTS.values() for item in items)
    weighted_pairs = [
        (-n * math.ceil(2**30 / support[partner] ** 0.9), partner, item, n)
        for (item, partner), n in count_pairs(BASKET_CONTENTS).items()
    ]
    expected, ranks = [], Counter()
    for _, partner, item, n in sorted(weighted_pairs):
        ranks[item] += 1
        expected += [(item, partner, n, ranks[item])] * (ranks[item] <= 3)
    assert collect_multiset(baskets.top_partners(3, discount=0.9)) == Counter(expected)


def test_many_wide_baskets_use_blockwise_join(spark):
    rng = random.Random(4)
    contents = BASKET_CONTENTS | {
        100 + n: set(rng.sample(range(90), 40)) for n in range(12)
    }
    with without_broadcasts(spark):
        pairs = as_baskets(spark, contents, PartitionConfig(block_items=10)).pairs(2)
        joins = re.findall(
            r"Left keys \[\d\]: (.*)\n.*\nJoin type: Inner", explain_plan(pairs)
        )
        assert collect_multiset(pairs) == Counter(
            (*p, n) for p, n in count_pairs(contents).items() if n > 1
        )
    basket_join_keys = [
        re.findall(r"(\w+)#", keys) for keys in joins if "basket" in keys
    ]
    unsalted = [keys for keys in basket_join_keys if "_salt" not in keys]
    assert unsalted == [["basket", "block", "own_block"]]


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(5)
    transactions = [sorted(rng.sample("abcdefg", rng.randint(0, 4))) for _ in range(80)]
    rows = [(items, 1) for items in transactions] + [(list("abcdef"), 4)]
    counts = Counter()
    for items, count in rows:
        counts.update(
            {itemset: count for n in range(1, 8) for itemset in combinations(items, n)}
        )
    actual = find_frequent_itemsets(
        spark.createDataFrame(rows, "items array<string>, count long"), 4
    )
    assert dict(collect_rows(actual)) == {
        itemset: count for itemset, count in counts.items() if count >= 4
    }


@pytest.mark.parametrize("buyers, bundles", [(60, [(("A", "B"), 2, 3, 5)]), (61, [])])
def test_bundle_requires_at_least_five_percent_support(
    spark, tmp_path, buyers, bundles
):
    tables = {
        "store_customer": [(n,) for n in range(buyers)],
        "invoice": [(n, n) for n in range(buyers)],
        "invoice_line": [(n, n % buyers, n // buyers) for n in range(buyers + 3)],
        "track": [(0, "", None, 0), (1, "", None, 1)],
        "genre": [(0, "A"), (1, "B")],
    }
    assert collect_rows(genre_bundles(spark, write_store(tmp_path, tables))) == bundles


def test_neighbour_counts(baskets):
    expected = Counter(item for item, _ in count_pairs(BASKET_CONTENTS))
    assert collect_multiset(baskets.neighbour_counts()) == Counter(expected.items())


def test_recommends_new_items_by_score_with_popularity_fallback(baskets):
    weights = {pair: n for pair, n in count_pairs(BASKET_CONTENTS).items() if n >= 6}
    support = Counter(item for items in BASKET_CONTENTS.values() for item in items)
    expected = []
    for basket, purchased in BASKET_CONTENTS.items():
        scores = {
            candidate: sum(weights.get((item, candidate), 0) for item in purchased)
            for candidate in support
        }
        fallback = {
            candidate: 0 if scores[candidate] else support[candidate]
            for candidate in support
        }
        ranked = sorted(
            (-scores[candidate], -fallback[candidate], candidate)
            for candidate in set(support) - purchased
        )
        expected += [
            (basket, row[-1], rank) for rank, row in enumerate(ranked[:15], start=1)
        ]
    partners = baskets.pairs(6).withColumnRenamed("together", "weight")
    actual = fill_with_popular(baskets, recommend_items(baskets, partners, 15), 15)
    assert collect_multiset(actual.drop("score")) == Counter(expected)


def top_named_pairs(
    spark, contents, names: dict, basket_ids, k: int, leaders: int
) -> list[tuple]:
    rows = [(basket, item) for basket, items in contents.items() for item in items] * 2
    return collect_rows(
        top_pairs(
            spark.createDataFrame(rows, "who long, what long"),
            spark.createDataFrame(list(names.items()), "what long, name string"),
            spark.createDataFrame([(basket,) for basket in basket_ids], "who long"),
            k,
            leaders,
        )
    )


@pytest.mark.parametrize("k, leaders", [(1, 8), (12, 3), (12, 63)])
def test_top_pairs_groups_items_by_name_and_skips_unselected_baskets(spark, k, leaders):
    names = {item: f"name {item % 25}" for item in range(-2, 50)} | {3: None}
    basket_ids = list(BASKET_CONTENTS)[5:]
    by_name = {
        basket: set(map(names.get, BASKET_CONTENTS[basket])) - {None}
        for basket in basket_ids
    }
    assert top_named_pairs(
        spark, BASKET_CONTENTS, names, basket_ids, k, leaders
    ) == expected_top_pairs(by_name, k)


def test_top_pair_need_not_contain_a_frequent_item(spark):
    contents = dict(enumerate([{0}, {1}, {2}] * 5 + [{0, 1}] + [{3, 4, 5}] * 2))
    names = dict(enumerate(["x", "y", "z", "🎵", "～", ""]))
    actual = top_named_pairs(spark, contents, names, contents, k=3, leaders=3)
    assert actual == [("", "～", 2), ("", "🎵", 2), ("～", "🎵", 2)]


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    """Enumerating every item pair in this basket would take 40 billion steps."""
    size = 200_000
    full_basket = spark.range(size).select(lit(-1).cast("long").alias("who"), "id")
    two_item_baskets = spark.range(1000).select(floor(col("id") / 2).alias("who"), "id")
    baskets = Baskets(full_basket.union(two_item_baskets), "who", "id")
    assert baskets.pairs(2).count() == 1000
    names = spark.range(size).selectExpr("id", "lpad(id, 6, '0')")
    top_pairs_df = top_pairs(baskets.members, names, baskets.sizes.select("basket"), 2)
    assert collect_rows(top_pairs_df) == [
        ("000000", "000001", 2),
        ("000002", "000003", 2),
    ]
    assert collect_rows(baskets.neighbour_counts().groupBy("neighbours").count()) == [
        (size - 1, size)
    ]
    partners = baskets.top_partners(2).filter(col("item").isin(0, 998, size - 1))
    assert sorted(collect_rows(partners.drop("place"))) == [
        *[(0, 1, 2), (0, 2, 1), (998, 0, 1), (998, 999, 2)],
        *[(size - 1, 0, 1), (size - 1, 1, 1)],
    ]


@pytest.mark.parametrize("threshold, min_size", [(0.5, 3), (0.3, 1), (1.0, 1)])
def test_finds_all_basket_pairs_meeting_jaccard_threshold(spark, threshold, min_size):
    contents = BASKET_CONTENTS | {
        100: set(range(900)),
        101: set(range(300, 1200)),
        102: set(range(900)),
    }
    expected = [
        (a, b, len(items_a & items_b))
        for (a, items_a), (b, items_b) in combinations(sorted(contents.items()), 2)
        if min(len(items_a), len(items_b)) >= min_size
        and len(items_a & items_b) / len(items_a | items_b) >= threshold
    ]
    actual = find_similar_baskets(as_baskets(spark, contents), threshold, min_size)
    assert collect_multiset(actual.drop("similarity")) == Counter(expected)


def test_pagerank_converges_on_path_star_and_isolated_components(spark):
    edges = (
        [{n, n + 1} for n in range(8)]
        + [{20, n} for n in range(21, 30)] * 3
        + [{40, 41}, {50}]
    )
    contents = dict(enumerate(edges))
    actual = collect_rows(
        shared_basket_pagerank(as_baskets(spark, contents), 0.85, 0.001)
    )
    expected = {item: score for item, (_, _, score) in solve_pagerank(contents).items()}
    assert {item: score for item, _, score in actual} == pytest.approx(
        expected, rel=0.001
    )


def test_pagerank_iterations_do_not_broadcast_per_basket_data(spark):
    baskets = as_baskets(spark, {n: {n % 3, 3 + n % 2} for n in range(30)})
    with written_plans() as plans:
        shared_basket_pagerank(baskets, 0.85, 0.1)
    broadcasts = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", "".join(plans)
    )
    flow_broadcasts = [columns for columns in broadcasts if "flow#" in columns]
    assert flow_broadcasts and not any(
        "basket#" in columns for columns in flow_broadcasts
    )


def test_pagerank_combines_narrow_and_wide_baskets(spark):
    baskets = as_baskets(spark, BASKET_CONTENTS, PartitionConfig(block_items=6))
    actual = collect_rows(shared_basket_pagerank(baskets, 0.85, 0.001))
    expected = {
        item: score for item, (_, _, score) in solve_pagerank(BASKET_CONTENTS).items()
    }
    assert {item: score for item, _, score in actual} == pytest.approx(
        expected, rel=0.001
    )


def test_artist_centrality_matches_exact_pagerank(spark, any_store):
    sql = """SELECT customer_id, list(DISTINCT artist_id) FROM invoice_line
             JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
             JOIN track USING (track_id) JOIN album USING (album_id) JOIN artist USING (artist_id)
             GROUP BY ALL"""
    expected = solve_pagerank(dict(connect_duckdb(any_store).sql(sql).fetchall()))
    result = artist_centrality(spark, any_store)
    actual = collect_rows(result)
    assert result.columns == ["artist_id", "neighbours", "strength", "score"]
    assert sorted(row[:3] for row in actual) == [
        (item, *row[:2]) for item, row in expected.items()
    ]
    assert all(
        row[3] == pytest.approx(expected[row[0]][2], rel=0.001) for row in actual
    )
