"""Test event-time processing of churn alerts and genre charts across incremental runs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from storelytics import StoredTable
from storelytics.streaming import silences
from storelytics.streaming.alerts import stream_churn_alerts
from storelytics.streaming.charts import stream_trending_genres
from tests.stores import add_file, small_store, write_store
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    collect_rows,
    stopping_at_publication,
)


def test_alerts_are_raised_by_timers_and_then_closed_split_or_withdrawn(
    spark, tmp_path
):
    source = write_store(tmp_path / "source", {"store_customer": [(1,), (2,)]})
    output = str(tmp_path / "output")
    invoice_ids = iter(range(99))

    def process_invoices(*invoices: tuple) -> set[tuple]:
        add_file(
            source, "invoice", [(next(invoice_ids), *invoice) for invoice in invoices]
        )
        result = stream_churn_alerts(spark, source, output)
        assert_matches_definition(result, "stream_churn_alerts", source)
        alerts = collect_rows(
            StoredTable(spark, f"{output}/alerts").read().drop("alert_id")
        )
        assert len(set(alerts)) == len(alerts)
        return set(alerts)

    september = datetime(2023, 9, 1)
    leap_day = datetime(2024, 2, 29, 12)
    june = datetime(2024, 6, 1)
    # Both customers go inactive. An invoice with a null customer ID advances event time.
    assert process_invoices(
        (1, september), (2, leap_day), (None, datetime(2024, 5, 30, 23))
    ) == {
        (1, september, None, "open"),
        (2, leap_day, None, "open"),
    }
    # Event time advances, but month-end clamping moves the three-month cutoff earlier on Feb 29.
    assert (2, leap_day, None, "withdrawn") in process_invoices(
        (77, datetime(2024, 5, 31, 1))
    )
    late_event_time = datetime(2024, 1, 1, microsecond=1)
    assert process_invoices(
        (1, june), (1, late_event_time), (2, datetime(1960, 1, 1))
    ) == {
        (1, september, late_event_time, "closed"),
        (1, late_event_time, june, "closed"),
        (2, datetime(1960, 1, 1), leap_day, "closed"),
        (2, leap_day, None, "open"),
    }


def test_crash_before_final_timers_causes_no_missing_or_spurious_alerts(
    spark, tmp_path
):
    source = write_store(tmp_path / "source", small_store())
    output = str(tmp_path)
    with stopping_at_publication(3):
        stream_churn_alerts(spark, source, output)
    assert (
        StoredTable(spark, tmp_path / "alerts")
        .read()
        .filter("status = 'open'")
        .isEmpty()
    )
    # Simulate a crash before the micro-batch that fires the timers was planned.
    for offset_file in tmp_path.glob("progress/offsets/*1*"):
        offset_file.unlink()
    for new_invoices in (
        [],
        [(20, 1, datetime(2024, 7, 1)), (21, None, datetime(2024, 9, 20))],
    ):
        if new_invoices:
            add_file(source, "invoice", new_invoices)
        result = stream_churn_alerts(spark, source, output)
        assert_matches_definition(result, "stream_churn_alerts", source)


def test_customers_in_same_state_group_have_independent_timeouts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(silences, "MIN_GROUPS", 2)
    start = datetime(2024, 1, 1)
    tables = {
        "store_customer": [(n,) for n in range(40)],
        "invoice": [(n, n, start + timedelta(days=5 * n)) for n in range(40)],
    }
    source = write_store(tmp_path / "source", tables)
    output = str(tmp_path / "output")
    for new_invoices in ([], [(50, 3, start + timedelta(days=250))]):
        if new_invoices:
            add_file(source, "invoice", new_invoices)
            # A resumed stream keeps its state group count, even though a new stream would use more.
            monkeypatch.setattr(silences, "MIN_GROUPS", 7)
        result = stream_churn_alerts(spark, source, output)
        assert_matches_definition(result, "stream_churn_alerts", source)
    assert spark.read.format("statestore").load(f"{output}/progress").count() == 2


def test_chart_windows_close_once_and_late_invoices_are_stored_separately(
    spark, tmp_path
):
    lines = [(n, n, 1, Decimal(n), 1) for n in (1, 3, 5)]
    tables = small_store() | {"invoice": [], "invoice_line": lines}
    source = write_store(tmp_path / "source", tables)
    output = tmp_path / "output"
    monday = datetime(2024, 1, 1)

    def process_invoices(*invoices: tuple) -> None:
        add_file(
            source,
            "invoice",
            [(invoice_id, None, event_time) for invoice_id, event_time in invoices],
        )
        result = stream_trending_genres(spark, source, str(output))
        assert_matches_definition(result, "stream_trending_genres", source)

    def read_output(name: str):
        return StoredTable(spark, output / name).read()

    # The first window containing that Monday ends a week later and is still open exactly a week after.
    process_invoices((1, monday), (2, monday + timedelta(days=14)), (9, None))
    assert read_output("closed").isEmpty() and read_output("open").count() == 4
    process_invoices((3, monday), (4, monday + timedelta(days=14, microseconds=1)))
    first_chart = (date(2023, 12, 11), "Rock", 2, 4, 1)
    assert (
        collect_rows(read_output("closed")) == [first_chart]
        and read_output("open").count() == 3
    )

    process_invoices((5, monday), (6, monday), (7, datetime(2030, 1, 1)))
    later_charts = [
        (monday.date() - timedelta(weeks=n), "Rock", 3, 9, 1) for n in range(3)
    ]
    assert sorted(collect_rows(read_output("closed"))) == sorted(
        [first_chart, *later_charts]
    )
    late_rows = collect_multiset(
        read_output("late").select("invoice_id", "window_start", "total_revenue")
    )
    assert late_rows == {(5, first_chart[0], 5): 1, (6, first_chart[0], None): 1}
    assert read_output("open").isEmpty() and collect_rows(
        read_output("quarantine").select("invoice_id")
    ) == [(9,)]
