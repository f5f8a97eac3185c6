"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
import threading
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest

from storelytics import StoredTable
from storelytics.streaming.alerts import stream_churn_alerts
from storelytics.streaming.charts import stream_trending_genres
from storelytics.streaming.customers import stream_buying_spells, stream_customer_upsert
from storelytics.streaming.matching import stream_invoice_line_match
from storelytics.streaming.runner import TriggerConfig
from storelytics.streaming.sales import stream_daily_revenue, stream_market_genre_sales
from tests.stores import add_file, random_dirty_store, write_store
from tests.support import collect_multiset, collect_rows

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)
STREAMED_TABLES = {
    stream_daily_revenue: ["invoice"],
    stream_market_genre_sales: ["invoice_line"],
    stream_buying_spells: ["invoice"],
    stream_churn_alerts: ["invoice"],
    stream_trending_genres: ["invoice"],
    stream_customer_upsert: ["customer_edit"],
    stream_invoice_line_match: ["invoice", "invoice_line"],
}


class StreamingSourceSimulator:
    """A store with dirty data whose streamed tables arrive out of order, in three parts."""

    def __init__(self, folder, streamed_tables: list[str]):
        tables = random_dirty_store(seed=2)
        self.rows = {name: tables.pop(name) for name in streamed_tables}
        self.source = write_store(folder, tables)
        for rows in self.rows.values():
            random.Random(0).shuffle(rows)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            for name, rows in self.rows.items():
                add_file(self.source, name, rows[part::3])


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, job):
    source = write_store(tmp_path, {})
    for name in STREAMED_TABLES[job]:
        next((tmp_path / f"{name}.parquet").iterdir()).unlink()
    assert job(spark, source).isEmpty()


def test_late_invoice_merges_two_purchase_sessions(spark, tmp_path):
    first = datetime(2023, 12, 11, 2, 30)
    middle = first + timedelta(days=90)
    last = first + timedelta(days=180)
    after_gap = last + timedelta(days=90, seconds=1)
    source = write_store(
        tmp_path / "source", {"invoice": [(1, 1, first), (2, 1, last)]}
    )
    output = str(tmp_path / "output")
    assert stream_buying_spells(spark, source, output).count() == 2
    add_file(source, "invoice", [(3, 1, middle), (4, 1, after_gap)])
    sessions = sorted(collect_rows(stream_buying_spells(spark, source, output)))
    assert sessions == [(1, first, last, 3, None), (1, after_gap, after_gap, 1, None)]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = write_store(tmp_path / "source", {"invoice": [(1,)]})
    output = str(tmp_path / "output")
    stream_daily_revenue(spark, source, output)
    add_file(tmp_path / "archive", "invoice", [(2,)])
    (archived,) = tmp_path.glob("archive/*/*.parquet")
    os.utime(archived, (10**9, 10**9))
    archived.rename(f"{source}/invoice.parquet/{archived.name}")
    assert collect_rows(stream_daily_revenue(spark, source, output)) == [
        (None, None, 2, None)
    ]


def test_edits_with_null_customer_id_are_quarantined_once(spark, tmp_path):
    simulator = StreamingSourceSimulator(tmp_path / "source", ["customer_edit"])
    simulator.deliver(0, 1, 2, 0, 1, 2)
    stream_customer_upsert(spark, simulator.source, str(tmp_path), ONE_FILE_PER_BATCH)
    expected = {row for row in simulator.rows["customer_edit"] if row[1] is None}
    assert expected
    assert collect_multiset(
        StoredTable(spark, tmp_path / "quarantine").read()
    ) == Counter(expected)


def test_processing_time_trigger_keeps_output_table_up_to_date(spark, tmp_path):
    source = write_store(tmp_path / "source", {"invoice": [(1,)]})
    output = tmp_path / "output"

    def wait_for_invoices(count: int) -> None:
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            table = StoredTable(spark, output / "daily_revenue")
            if table.exists and table.read().first()["num_invoices"] == count:
                return
            time.sleep(0.2)
        pytest.fail(f"the table never showed {count} invoices")

    job_args = (spark, source, str(output), TriggerConfig(interval="200 milliseconds"))
    job_thread = threading.Thread(target=stream_daily_revenue, args=job_args)
    job_thread.start()
    try:
        wait_for_invoices(1)
        add_file(source, "invoice", [(2,), (3,)])
        wait_for_invoices(3)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
