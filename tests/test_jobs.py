"""Tests for batch job outputs, idempotency and recovery after an interruption."""

import csv
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from storelytics import Store, StoredTable
from storelytics.definitions import discover_queries, load_sql_definitions
from storelytics.jobs import albums, cleaning, invoice_feed
from storelytics.jobs.analysis import PREPARED_TABLES, REPORTS, store_analysis_run
from storelytics.jobs.export import DASHBOARD_REPORTS, export_reports
from storelytics.jobs.lifetime_value import LifetimeValueTable, lifetime_value_refresh
from storelytics.reports.markets import revenue_by_country
from storelytics.reports.products import top_artists
from storelytics.sources.spreadsheet import ExportFolder
from tests.stores import add_file, small_store, read_store, write_store
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    connect_duckdb,
    collect_rows,
    stopping_at_publication,
)


def read_stored_table(spark, folder, name: str):
    return StoredTable(spark, f"{folder}/{name}").read()


def snapshot_files(folder) -> dict[Path, bytes]:
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


@pytest.mark.parametrize(
    "name, stop_at",
    [
        ("clean_store", 2),
        ("dedupe_invoice_lines", 2),
        ("add_album_release_year", 2),
        ("album_release_year_backfill", 3),
        ("invoice_feed_validation", 2),
        ("invoice_feed_upsert", 3),
        ("lifetime_value_refresh", 2),
        ("lifetime_value_refresh", 4),
        ("dashboard_cube", 1),
        ("customer_profile_table", 1),
    ],
)
def test_interrupted_job_reruns_idempotently(spark, messy, tmp_path, name, stop_at):
    job = discover_queries()[name]
    source_snapshot = snapshot_files(messy)
    with stopping_at_publication(stop_at):
        job(spark, messy, str(tmp_path))
    for _ in range(2):
        assert_matches_definition(job(spark, messy, str(tmp_path)), name, messy)
    assert snapshot_files(messy) == source_snapshot


def test_interrupted_analysis_resumes_and_writes_complete_reports(
    spark, messy, tmp_path
):
    with stopping_at_publication(12):
        store_analysis_run(spark, messy, str(tmp_path), run_id="may")
    counts = dict(
        collect_rows(store_analysis_run(spark, messy, str(tmp_path), run_id="may"))
    )
    assert len(list(tmp_path.rglob("_versions/*.json"))) == len(REPORTS) + len(
        PREPARED_TABLES
    )
    assert len(counts) == 29
    for name, count in counts.items():
        report_df = read_stored_table(spark, tmp_path, f"reports/{name}")
        expected = (
            connect_duckdb(messy).sql(load_sql_definitions()[name]).to_arrow_table()
        )
        assert collect_multiset(report_df) == collect_multiset(
            expected
        ) and count == len(expected), name
    for name, prepare in PREPARED_TABLES.items():
        table_df = read_stored_table(spark, tmp_path, f"tables/{name}")
        assert_matches_definition(table_df, prepare.__name__, messy)


def test_new_analysis_run_overwrites_previous_run(spark, by_hand, empty, tmp_path):
    counts = dict(collect_rows(store_analysis_run(spark, empty, str(tmp_path))))
    assert {name: count for name, count in counts.items() if count} == {"churn_rate": 1}
    store_analysis_run(spark, by_hand, str(tmp_path), market="Peru")
    assert collect_rows(read_stored_table(spark, tmp_path, "reports/top_artists")) == [
        ("Ash", 2)
    ]
    artist_revenue_df = read_stored_table(spark, tmp_path, "reports/artist_revenue")
    assert dict(collect_rows(artist_revenue_df)) == {"Ash": 2, "Birch": 2}


def test_exported_reports_round_trip(spark, any_store, tmp_path):
    summary = collect_rows(export_reports(spark, any_store, str(tmp_path)))
    assert sorted(row[0] for row in summary) == sorted(
        r.__name__ for r in DASHBOARD_REPORTS
    )
    for name, row_count, null_count in summary:
        expected = (
            connect_duckdb(any_store).sql(load_sql_definitions()[name]).to_arrow_table()
        )
        assert collect_multiset(
            ExportFolder(spark, tmp_path / name).read()
        ) == collect_multiset(expected)
        assert (row_count, null_count) == (
            len(expected),
            sum(column.null_count for column in expected),
        )


def test_second_export_replaces_first_and_writes_plain_csv(
    spark, messy, by_hand, tmp_path
):
    for source in (messy, by_hand):
        export_reports(spark, source, str(tmp_path), [revenue_by_country, top_artists])
    assert spark.read.csv(f"{tmp_path}/revenue_by_country", header=True).count() == 3
    assert len(list(tmp_path.glob("_earlier/revenue_by_country-*/*.csv"))) == 1
    (file,) = (tmp_path / "revenue_by_country").rglob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["country", "num_invoices", "total_revenue"],
        ["Peru", "3", "12.00"],
        ["USA", "2", "8.00"],
        ["", "2", "2.01"],
    ]


def test_cleaning_is_idempotent(spark, messy, tmp_path):
    first_summary = collect_rows(cleaning.clean_store(spark, messy, str(tmp_path)))
    cleaned = {
        name: read_stored_table(spark, tmp_path, name)
        for name in ("store_customer", "track")
    }
    assert_matches_definition(
        cleaned["store_customer"], "fill_customer_defaults", messy
    )
    assert_matches_definition(cleaned["track"], "fill_track_composer", messy)
    second_summary_df = cleaning.clean_store(
        spark, Store.from_folder(spark, messy).replacing(**cleaned)
    )
    assert collect_rows(second_summary_df) == [
        (*row[:4], row[5], *row[5:]) for row in first_summary
    ]


def test_deduplicated_and_quarantined_lines_reconcile_with_input(
    spark, messy, tmp_path
):
    for _ in range(2):
        deduped_df = cleaning.dedupe_invoice_lines(spark, messy, str(tmp_path)).drop(
            "copies"
        )
        quarantine_df = read_stored_table(spark, tmp_path, "quarantine")
        assert collect_multiset(deduped_df) + collect_multiset(
            quarantine_df
        ) == Counter(read_store(messy)["invoice_line"])


def test_adding_release_year_again_preserves_backfilled_years(spark, messy, tmp_path):
    backfilled = collect_multiset(
        albums.album_release_year_backfill(spark, messy, str(tmp_path))
    )
    column_stats = collect_rows(
        albums.add_album_release_year(spark, messy, str(tmp_path))
    )
    null_count = sum(row[-1] is None for row in backfilled)
    assert column_stats[3:] == [
        (4, "ReleaseYear", "int", len(backfilled), null_count)
    ] and null_count < len(backfilled)
    assert collect_multiset(read_stored_table(spark, tmp_path, "album")) == backfilled


@pytest.mark.parametrize(
    "job", [invoice_feed.invoice_feed_validation, invoice_feed.invoice_feed_upsert]
)
def test_invalid_feed_records_are_quarantined_once_and_unchanged(
    spark, messy, tmp_path, job
):
    validated_rows = (
        connect_duckdb(messy)
        .sql(load_sql_definitions()["invoice_feed_validation"])
        .fetchall()
    )
    status_by_id = {row[0]: row[-1] for row in validated_rows}
    feed_rows = {
        (*row, status_by_id[row[0]]) for row in read_store(messy)["invoice_feed"]
    }
    for _ in range(2):
        job(spark, messy, str(tmp_path))
    rejected = collect_multiset(read_stored_table(spark, tmp_path, "quarantine"))
    assert rejected == Counter(row for row in feed_rows if row[-1] != "ok")


def test_upsert_ignores_late_arriving_stale_record(spark, tmp_path):
    def run_upsert(*feed_rows) -> list[tuple]:
        tables = {"invoice": [(1, 10), (2, 10)], "invoice_feed": list(feed_rows)}
        source = write_store(tmp_path / f"source-{feed_rows[0][0]}", tables)
        merged_df = invoice_feed.invoice_feed_upsert(
            spark, source, str(tmp_path / "output")
        )
        return sorted(
            collect_rows(merged_df.select("invoice_id", "customer_id", "action"))
        )

    unchanged_row = (2, 10, "kept")
    assert run_upsert((5, 1, 50), (6, 3, 60)) == [
        (1, 50, "updated"),
        unchanged_row,
        (3, 60, "inserted"),
    ]
    assert run_upsert((4, 1, 40), (7, 3, 70)) == [
        (1, 50, "updated"),
        unchanged_row,
        (3, 70, "inserted"),
    ]


def test_incremental_refresh_adds_only_new_and_backdated_invoices(spark, tmp_path):
    source = write_store(tmp_path / "source", small_store())
    output = str(tmp_path / "output")
    lifetime_value_refresh(spark, source, output)
    add_file(
        source, "invoice", [(8, 5, datetime(2024, 6, 2)), (9, 4, datetime(2023, 6, 2))]
    )
    add_file(
        source, "invoice_line", [(10, 8, 1, Decimal(2), 2), (11, 9, 1, Decimal(1), 1)]
    )
    refreshed_df = lifetime_value_refresh(spark, source, output)
    assert collect_multiset(refreshed_df) == collect_multiset(
        lifetime_value_refresh(spark, source)
    )
    latest_folder = StoredTable(spark, f"{output}/totals").current_folders[-1]
    assert sorted(
        collect_rows(spark.read.parquet(latest_folder).select("customer_id"))
    ) == [(4,), (5,)]


def test_incremental_refresh_adds_late_arriving_lines_to_existing_invoices(
    spark, tmp_path
):
    source = write_store(tmp_path / "source", small_store())
    output = str(tmp_path / "output")
    lifetime_value_refresh(spark, source, output)
    # Invoices 1 and 6 were already counted in the historical load; invoice 5 has no lines yet.
    add_file(source, "invoice_line", [(13, 6, 1, Decimal(1), 1)])
    add_file(source, "invoice_line", [(10, 1, 1, Decimal(100), 1), (11, 5, 1, None, 1)])
    lifetime_value_refresh(spark, source, output)
    add_file(source, "invoice_line", [(12, 5, 1, Decimal(3), 1)])
    refreshed_df = lifetime_value_refresh(spark, source, output)
    assert collect_multiset(refreshed_df) == collect_multiset(
        lifetime_value_refresh(spark, source)
    )
    assert {(1, 2, 108), (3, 2, 7)} < {
        (row[0], *row[3:5]) for row in collect_rows(refreshed_df)
    }


def test_album_reruns_sync_with_source_and_preserve_stored_years(spark, tmp_path):
    def write_source(
        name: str, album_rows: list[tuple], release_rows: list[tuple]
    ) -> str:
        return write_store(
            tmp_path / name, {"album": album_rows, "album_release": release_rows}
        )

    output = str(tmp_path / "output")
    first_source = write_source("first", [(1, "Hits", 1), (2, "Gone", 1)], [(1, 1991)])
    albums.album_release_year_backfill(spark, first_source, output)
    second_source = write_source(
        "second", [(1, "Best", 1), (3, "New", 2), (4, "Newer", 2)], [(3, 2003)]
    )
    column_stats = collect_rows(
        albums.add_album_release_year(spark, second_source, output)
    )
    assert column_stats[-1] == (4, "ReleaseYear", "int", 3, 2)
    backfilled = sorted(
        collect_rows(albums.album_release_year_backfill(spark, second_source, output))
    )
    assert backfilled == [
        (1, "Best", 1, 1991),
        (3, "New", 2, 2003),
        (4, "Newer", 2, None),
    ]


def test_subsequent_upsert_adds_new_invoices_and_preserves_quarantine(spark, tmp_path):
    def run_upsert(
        name: str, invoices: list[tuple], feed_rows: list[tuple]
    ) -> list[tuple]:
        source = write_store(
            tmp_path / name, {"invoice": invoices, "invoice_feed": feed_rows}
        )
        merged_df = invoice_feed.invoice_feed_upsert(
            spark, source, str(tmp_path / "output")
        )
        return sorted(
            collect_rows(merged_df.select("invoice_id", "customer_id", "action"))
        )

    run_upsert("first", [(1, 10)], [(1, 3, 31), (2, None)])
    merged = run_upsert("second", [(1, 10), (2, 20), (3, 30)], [(3, 4, 41), (4, None)])
    assert merged == [
        (1, 10, "kept"),
        (2, 20, "kept"),
        (3, 31, "updated"),
        (4, 41, "inserted"),
    ]
    assert sorted(
        row[0]
        for row in collect_rows(read_stored_table(spark, tmp_path, "output/quarantine"))
    ) == [2, 4]


def test_overlapping_loads_count_each_invoice_once(spark, messy, tmp_path):
    store = Store.from_folder(spark, messy)
    full_table, incremental_table = (
        LifetimeValueTable(spark, f"{tmp_path}/{n}") for n in ("once", "parts")
    )
    full_table.load(store, store["invoice"])
    for predicate in ("invoice_id < 90", "invoice_id > 40", "false"):
        incremental_table.load(store, store["invoice"].filter(predicate))
    totals = [collect_multiset(t.read()) for t in (full_table, incremental_table)]
    assert totals[0] == totals[1]
