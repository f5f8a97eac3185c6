"""Test the core reports against hand-computed results on a small store and check their plans."""

import re
from datetime import datetime

import pytest

from storelytics import Store
from storelytics.definitions import discover_queries
from storelytics.jobs.analysis import REPORTS
from storelytics.sources.layout import bucket_sales
from tests.stores import faulty_small_store, write_store
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    explain_plan,
    collect_rows,
    without_broadcasts,
    written_plans,
)

QUERIES = discover_queries()

EXPECTED_RESULTS = [
    # Tracks without an album or genre are excluded, and tracks with the same name are not merged.
    ("top_tracks", {}, "One Rock 3.00 3; One Folk 3.00 1; Two Jazz 2.00 1"),
    ("top_tracks", {"market": "Peru", "k": 1}, "One Rock 2.00 2"),
    # Groups by id and skips the genre join, so the top artist differs from artist_revenue.
    ("top_artists", {}, "Birch 5.00"),
    ("artist_revenue", {}, "Ash 6.00; Birch 2.00"),
    ("genre_sales_share", {}, "Folk 37.50; Rock 37.50; Jazz 25.00"),
    ("genre_sales_rank", {}, "Folk 3.00 1; Rock 3.00 1; Jazz 2.00 3"),
    # Pop is the top genre but has no album.
    ("album_promotion_picks", {}, "Folk Hits Ash 3.00 1; Rock Hits Ash 3.00 1"),
    ("top_genres_abroad", {}, "Peru Jazz 2.00 1; Peru Rock 2.00 1"),
    ("top_genres_abroad", {"market": "Peru"}, "USA Pop 4.00 1"),
    ("revenue_by_country", {}, "Peru 3 12.00; USA 2 8.00; - 2 2.01"),
    (
        "monthly_seasonality",
        {},
        "February 3 12.01; April 1 1.00; May 2 8.00; June 1 1.00",
    ),
    ("country_spend_profile", {}, "USA 2 7.50 4.00; Peru 1 4.00 3.00; - 1 2.01 2.00"),
    ("multi_genre_customers", {}, "1 - - 3"),
    ("multi_genre_customers", {"min_genres": 2}, "1 - - 3; 3 - - 2"),
    # The customer with no purchases has churned; customer 2, exactly at the cutoff, has not.
    ("churn_rate", {}, "5 2 40.00"),
    ("churn_rate", {"months": 1}, "5 4 80.00"),
    ("inactive_customers", {}, "4 - -; 5 - -"),
    # Customer 3's last invoice has no lines: it is ignored in one report and counts in the other.
    (
        "regional_churn",
        {},
        "- 1 1 100.00 2.00 2.01; Peru 1 1 100.00 1.00 4.00; USA 2 0 0.00 1.50 7.50",
    ),
    (
        "churn_risk_profile",
        {},
        "- 1 1 2.00 2.01 100.00; Peru 2 0 1.00 4.00 0.00; USA 2 0 1.50 7.50 0.00",
    ),
    # Customer 1's first purchase was exactly three years ago.
    ("tenure_cohorts", {}, "Long-Term 3.00 8.00 2.67 1.67; New 2.00 4.34 2.17 1.33"),
    (
        "tenure_cohorts_by_invoice",
        {},
        "Long-Term 2.00 8.00 4.00 2.50; New 1.33 4.34 4.00 2.33",
    ),
    ("tenure_revenue_uplift", {}, "8.00 4.34 84.33"),
    ("tenure_revenue_uplift", {"years": 4}, "- 5.25 -"),
    (
        "customer_lifetime_value",
        {},
        "1 USA 2021-05-31 2024-05-31 1096 2 8.00 4.00 0; "
        "2 USA 2024-02-29 2024-02-29 0 1 7.00 7.00 0; "
        "3 Peru 2024-02-28 2024-02-28 0 1 4.00 4.00 1; "
        "5 - 2021-06-01 2022-02-01 245 2 2.01 1.01 1",
    ),
    ("genre_affinity", {}, "Jazz Rock 2; Folk Jazz 1; Folk Rock 1"),
    ("artist_affinity", {}, "Ash Birch 2"),
    ("album_affinity", {}, "Blue Hits 2"),
    (
        "duplicate_audit",
        {"keys": {"album": ["title"]}},
        "album key 1 1; album content 0 0",
    ),
    ("whole_album_sales", {}, "2 Blue 2 3 0 0.00"),
    (
        "genre_market_comparison",
        {},
        "Peru Rock 50.00 25.00 25.00; Peru Jazz 50.00 16.67 33.33; "
        "Peru Folk 0.00 25.00 -25.00; Peru Pop 0.00 33.33 -33.33",
    ),
    (
        "cohort_retention",
        {},
        "2021-05-01 0 1 1 100.00 5.00 5.00; 2021-05-01 36 1 1 100.00 3.00 8.00; "
        "2021-06-01 0 1 1 100.00 1.00 1.00; 2021-06-01 8 1 1 100.00 1.01 2.01; "
        "2024-02-01 0 2 2 100.00 11.00 5.50; 2024-02-01 2 2 1 50.00 1.00 6.00",
    ),
    (
        "purchase_gaps",
        {},
        "1 1 1096.00 1096.00 1096; 3 1 33.00 33.00 33; 5 1 245.00 245.00 245",
    ),
    (
        "genre_yearly_trend",
        {},
        "2021 Rock 4.00 66.67 1 -; 2021 Jazz 2.00 33.33 2 -; 2022 Rock 1.01 100.00 1 0; "
        "2024 Pop 4.00 36.36 1 -; 2024 Folk 3.00 27.27 2 -; "
        "2024 Rock 2.00 18.18 3 -; 2024 Jazz 2.00 18.18 3 -",
    ),
    (
        "top_artist_genres",
        {},
        "2 Birch 5.00 1 Jazz 2.00; 1 Ash 3.00 2 Rock 3.00; 3 Ash 3.00 2 Folk 3.00",
    ),
    ("customers_by_country", {}, "USA 2; Peru 2; - 1"),
    ("purchase_frequency", {}, "1 - - 2; 2 - - 1; 3 - - 2; 5 - - 2"),
    (
        "global_genre_sales",
        {},
        "Rock 7.01 7 1; Jazz 4.00 2 2; Pop 4.00 1 2; Folk 3.00 1 4",
    ),
]

EXPECTED_RESULTS_WITH_FAULTS = {
    "reference_audit": (
        "invoice customer_id 12 0 1 1 5; invoice_line invoice_id 17 0 2 1 3; "
        "invoice_line track_id 17 0 1 1 1; track album_id 6 2 0 0 0; track genre_id 6 1 0 0 0; "
        "album artist_id 3 0 0 0 0; employee reports_to 2 1 0 0 1"
    ),
    "invoice_total_reconciliation": (
        "5 1.00 0 - - no_lines; 8 5.00 3 7.00 -2.00 mismatch; 10 20.00 1 - - missing_amount; "
        "11 - 0 - - no_lines; 12 2.00 0 - - no_lines"
    ),
    # One account matches on phone and one on postal code. The placeholder code never matches.
    "duplicate_customer_groups": "6 6 3; 7 6 3; 8 6 3",
    # Both duplicate the header of invoice 1, but only the first has the same tracks.
    "resent_invoices": "8 1 1 2021-05-31 5.00 True; 9 1 1 2021-05-31 5.00 False",
    "whole_album_sales": "2 Blue 2 5 1 20.00",
    "spending_decline": "3 Peru 20.00 5.00 75.00",
    "catalog_sell_through": (
        "Rock 2 1 50.00 5.01; Jazz 1 1 100.00 10.00; Folk 1 1 100.00 3.00; Pop 1 1 100.00 4.00"
    ),
    "monthly_revenue_trend": (
        "USA 2021-05-01 3 15.00 15.00 - -; USA 2024-05-01 1 3.00 18.00 - -; "
        "Peru 2023-02-01 1 20.00 20.00 - -; Peru 2024-02-01 2 11.00 31.00 - -45.00; "
        "Peru 2024-03-01 1 2.00 33.00 -81.82 -; Peru 2024-04-01 1 1.00 34.00 -50.00 -; "
        "- 2021-06-01 1 1.00 1.00 - -; - 2022-02-01 1 1.01 2.01 - -"
    ),
}


def as_text(value) -> str:
    if isinstance(value, datetime):
        return value.date().isoformat()
    return "-" if value is None else str(value)


def to_sorted_lines(df) -> list[str]:
    return sorted(" ".join(map(as_text, row)) for row in collect_rows(df))


@pytest.mark.parametrize("name, options, expected", EXPECTED_RESULTS)
def test_report_matches_expected(spark, by_hand, name, options, expected):
    assert to_sorted_lines(QUERIES[name](spark, by_hand, **options)) == sorted(
        expected.split("; ")
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS_WITH_FAULTS)
def test_report_matches_expected_on_dirty_data(spark, tmp_path, name):
    result = QUERIES[name](spark, write_store(tmp_path, faulty_small_store()))
    assert to_sorted_lines(result) == sorted(
        EXPECTED_RESULTS_WITH_FAULTS[name].split("; ")
    )


def test_republishing_replaces_sales_view(spark, by_hand):
    for market, line_ids in (("USA", [1, 2, 3]), ("Peru", [6, 7])):
        QUERIES["market_track_sales"](spark, by_hand, market)
        assert (
            sorted(row[0] for row in collect_rows(spark.table("market_track_sales")))
            == line_ids
        )


@pytest.mark.parametrize(
    "name, table",
    [("fill_customer_defaults", "store_customer"), ("fill_track_composer", "track")],
)
def test_filling_defaults_is_idempotent(spark, messy, name, table):
    filled_df = QUERIES[name](spark, messy)
    assert collect_multiset(
        QUERIES[name](spark, Store.from_frames(spark, **{table: filled_df}))
    ) == collect_multiset(filled_df)


@pytest.mark.parametrize("report", REPORTS)
def test_core_reports_avoid_python_udfs_and_large_broadcasts(spark, sample, report):
    with without_broadcasts(spark), written_plans() as plans:
        plans.append(explain_plan(report(spark, sample)))
    plan = "".join(plans)
    assert "/sf0.01/" in plan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|MapInArrow", plan)
    # Only genre lookups may be broadcast; genre_affinity renames their columns.
    broadcasts = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    columns = {
        name for inputs in broadcasts for name in re.findall(r"(\w+)#", inputs)
    } - {"_salt"}
    is_renamed = report.__name__ == "genre_affinity"
    assert columns <= ({"id", "name"} if is_renamed else {"genre_id", "genre_name"})
    assert bool(columns) == ("BroadcastExchange" in plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, by_hand):
    plan = explain_plan(QUERIES["top_tracks"](spark, by_hand))
    assert "EqualTo(country,USA)" in plan and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<customer_id:bigint,country:string>" in plan
    assert "ReadSchema: struct<invoice_id:bigint,customer_id:bigint>" in plan
    assert "composer" not in plan


@pytest.mark.parametrize(
    "name",
    ["top_customers_per_country", "top_track_per_customer", "album_promotion_picks"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, by_hand, name):
    plan = explain_plan(QUERIES[name](spark, by_hand))
    assert re.search(r"(rank|row_number)\(.*Partial", plan)


def test_bucketing_avoids_shuffling_invoice_lines(spark, sample):
    spark.sql("CREATE DATABASE bucketed")
    store = bucket_sales(Store.from_folder(spark, sample), "bucketed")
    invoice_shuffle = "hashpartitioning(invoice_id"
    # A market's invoice ids still need one shuffle after the join to customers.
    expected_shuffles = {
        "customer_lifetime_value": 0,
        "regional_churn": 0,
        "top_tracks": 1,
    }
    with without_broadcasts(spark):
        for name, shuffle_count in expected_shuffles.items():
            assert (
                explain_plan(QUERIES[name](spark, sample)).count(invoice_shuffle) == 2
            )
            result = QUERIES[name](spark, store)
            assert explain_plan(result).count(invoice_shuffle) == shuffle_count
            assert_matches_definition(result, name, sample)
