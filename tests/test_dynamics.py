"""Test the revenue bridge against hand-computed values, survival and rank tests against formulas."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from storelytics.definitions import load_sql_definitions
from storelytics.reports.dynamics import (
    TESTED_MEASURES,
    customer_survival,
    regional_significance,
    revenue_bridge,
)
from tests.stores import write_store
from tests.support import connect_duckdb, collect_rows


def load_buyers(folder: str) -> list[dict]:
    sql = load_sql_definitions()["customer_lifetime_value"]
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pylist()


def assert_close(result, expected: dict[tuple, list]) -> None:
    actual = collect_rows(result)
    assert len(actual) == len(expected)
    for row in actual:
        assert list(row[2:]) == pytest.approx(expected[row[:2]], rel=1e-9, abs=1e-10)


def test_revenue_bridge_classifies_each_movement_type(spark, tmp_path):
    orders = [
        (1, 1, 5),
        (1, 4, 8),
        (1, 7, 6),
        (2, 2, 3),
        (2, 8, 4),
        (3, 9, 1),
        (99, 10, 7),
    ]
    invoices = [
        (n, customer, datetime(2023, month, 1), None, None, None, Decimal(total))
        for n, (customer, month, total) in enumerate(orders)
    ]
    store = write_store(
        tmp_path, {"invoice": invoices, "store_customer": [(1,), (2,), (3,)]}
    )
    assert sorted(row[1:] for row in collect_rows(revenue_bridge(spark, store))) == [
        (date(2023, 1, 1), 0, 8, 0, 0, 0, 0, 8),
        (date(2023, 4, 1), 8, 0, 0, 3, 0, -3, 8),
        (date(2023, 7, 1), 8, 1, 4, 0, -2, 0, 11),
        (date(2023, 10, 1), 11, 0, 0, 0, 0, -11, 0),
    ]


def test_survival_matches_kaplan_meier_estimate(spark, any_store):
    buyers = [
        buyer for buyer in load_buyers(any_store) if buyer["tenure_days"] is not None
    ]
    expected = {}
    for country in {buyer["country"] for buyer in buyers}:
        tenures = [
            (b["tenure_days"], b["is_churned"])
            for b in buyers
            if b["country"] == country
        ]
        survival, area, prev_days = 1.0, 0.0, 0
        for days in sorted({days for days, _ in tenures}):
            at_risk = sum(tenure >= days for tenure, _ in tenures)
            churned = tenures.count((days, 1))
            area = area + survival * (days - prev_days)
            prev_days = days
            survival *= 1 - churned / at_risk
            expected[country, days] = [
                at_risk,
                churned,
                tenures.count((days, 0)),
                survival,
                area,
            ]
    assert_close(customer_survival(spark, any_store), expected)


def test_significance_matches_fdr_adjusted_rank_sum_test(spark, any_store):
    expected = {}
    for measure in TESTED_MEASURES:
        buyers = [
            buyer for buyer in load_buyers(any_store) if buyer[measure] is not None
        ]
        ranks = pd.Series([float(buyer[measure]) for buyer in buyers]).rank()
        n = len(buyers)
        country_stats = {}
        for country in {buyer["country"] for buyer in buyers}:
            country_ranks = ranks[[buyer["country"] == country for buyer in buyers]]
            std_error = math.sqrt(
                np.var(ranks)
                * (n - len(country_ranks))
                / (len(country_ranks) * (n - 1))
            )
            z = (country_ranks.mean() - (n + 1) / 2) / std_error
            country_stats[country] = [
                len(country_ranks),
                country_ranks.mean(),
                z,
                math.erfc(abs(z) / math.sqrt(2)),
            ]
        ranked_p_values = list(
            enumerate(sorted(stats[-1] for stats in country_stats.values()), start=1)
        )
        for country, stats in country_stats.items():
            q = min(
                p * len(country_stats) / rank
                for rank, p in ranked_p_values
                if p >= stats[-1]
            )
            expected[measure, country] = [*stats, q]
    assert_close(regional_significance(spark, any_store), expected)


@pytest.mark.parametrize("countries", [["Peru"], ["Peru", "Peru"], ["Peru", None]])
def test_significance_is_null_without_comparison_group_or_variance(
    spark, tmp_path, countries
):
    tables = {
        "store_customer": [
            (n, None, None, country) for n, country in enumerate(countries)
        ],
        "invoice": [(0, 0), (1, 1)],
        "invoice_line": [(0, 0), (1, 1)],
    }
    actual = collect_rows(regional_significance(spark, write_store(tmp_path, tables)))
    assert {row[0] for row in actual} == {"is_churned", "total_orders"}
    assert {row[4:] for row in actual} == {(None, None, None)}
