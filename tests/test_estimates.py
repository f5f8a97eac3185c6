"""Test that sketch-based estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from storelytics import StoredTable
from storelytics.reports.estimates import (
    QUANTILES,
    approx_best_sellers,
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from tests.stores import add_file, write_store
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Build a store with enough distinct buyers, totals and tracks to make every sketch lossy."""
    rng = random.Random(5)
    catalog = {
        "genre": [(0, "A"), (1, "B")],
        "track": [(n, "", 1, n % 2) for n in range(60_000)],
    }
    folder = write_store(tmp_path_factory.mktemp("crowded"), catalog)
    for start in range(0, 120_000, 20_000):
        invoices, lines = [], []
        for n in range(start, start + 20_000):
            total = Decimal(int(rng.expovariate(1e-5))) / 100
            invoices.append(
                (n, n // 2, None, rng.choice(["USA", "USA", None]), None, None, total)
            )
            lines.append((n, n, int(60_000 ** rng.random())))
        add_file(folder, "invoice", invoices)
        add_file(folder, "invoice_line", lines)
    return folder


@pytest.fixture(params=["crowded", "sample", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyer_estimates_are_within_five_percent(spark, folder):
    sql = """SELECT if(grouping(billing_country) = 1, 'world', 'country'), genre_id,
                    billing_country, count(DISTINCT customer_id)
             FROM invoice_line JOIN invoice USING (invoice_id)
             JOIN track USING (track_id) JOIN genre USING (genre_id)
             WHERE customer_id IS NOT NULL GROUP BY genre_id, ROLLUP (billing_country)"""
    exact = {row[:3]: row[3] for row in connect_duckdb(folder).sql(sql).fetchall()}
    actual = collect_rows(approx_distinct_buyers(spark, folder))
    assert len(actual) == len(exact) and all(row[3] >= 1 for row in actual)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(exact, rel=0.05, abs=2)


def test_stored_hll_sketches_can_be_merged(spark, crowded, tmp_path):
    approx_distinct_buyers(spark, crowded, str(tmp_path))
    sketches = StoredTable(spark, f"{tmp_path}/audience_sketches").read()
    total_buyers = sketches.agg(hll_sketch_estimate(hll_union_agg("audience"))).first()[
        0
    ]
    assert total_buyers == pytest.approx(60_000, rel=0.05)


def test_quantiles_are_observed_totals_within_rank_error(spark, folder):
    sql = "SELECT billing_country, list(total) FROM invoice WHERE total IS NOT NULL GROUP BY ALL"
    totals = dict(connect_duckdb(folder).sql(sql).fetchall())
    actual = collect_rows(approx_order_value_quantiles(spark, folder))
    assert Counter(row[0] for row in actual) == Counter(list(totals))
    for country, count, *estimates in actual:
        assert count == len(totals[country]) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in totals[country]
            assert (
                sum(total < estimate for total in totals[country])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(total <= estimate for total in totals[country])
                >= (quantile - 0.005) * count
            )


def test_finds_all_best_sellers_with_bounded_count_error(spark, folder):
    sql = """SELECT billing_country, track_id FROM invoice_line JOIN invoice USING (invoice_id)
             WHERE track_id IS NOT NULL"""
    exact = defaultdict(Counter)
    for country, track in connect_duckdb(folder).sql(sql).fetchall():
        exact[country][track] += 1
    actual = collect_rows(approx_best_sellers(spark, folder))
    for country, track, line_count, estimate in actual:
        assert line_count == exact[country].total()
        assert exact[country][track] >= 0.0025 * line_count
        assert abs(estimate - exact[country][track]) <= 0.00125 * line_count
    actual_keys = {row[:2] for row in actual}
    assert len(actual_keys) == len(actual)
    for country, counts in exact.items():
        threshold = 0.005 * counts.total()
        assert all(
            (country, track) in actual_keys
            for track in counts
            if counts[track] >= threshold
        )
