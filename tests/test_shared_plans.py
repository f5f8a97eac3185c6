"""Test that multi-report jobs join the invoice lines once and reuse the result across reports."""

from storelytics.definitions import discover_queries
from tests.support import assert_matches_definition, written_plans


def capture_job_plans(spark, name: str, folder: str) -> list[str]:
    with written_plans() as plans:
        result = discover_queries()[name](spark, folder)
    assert not result.isEmpty()
    return plans


def count_invoice_line_scans(plans: list[str]) -> int:
    return sum("/invoice_line.parquet" in plan for plan in plans)


def test_collated_analysis_scans_lines_only_for_purchases_market_and_activity(
    spark, by_hand
):
    assert (
        count_invoice_line_scans(
            capture_job_plans(spark, "collated_store_analysis", by_hand)
        )
        == 3
    )


def test_analysis_scans_lines_only_for_purchases_market_and_activity(spark, by_hand):
    assert (
        count_invoice_line_scans(
            capture_job_plans(spark, "store_analysis_run", by_hand)
        )
        == 3
    )
    assert_matches_definition(
        spark.table("market_track_sales"), "market_track_sales", by_hand
    )


def test_restatement_joins_lines_to_tracks_once_for_both_stores(spark, messy):
    plans = capture_job_plans(spark, "report_restatement", messy)
    assert (
        count_invoice_line_scans([plan for plan in plans if "/track.parquet" in plan])
        == 1
    )
