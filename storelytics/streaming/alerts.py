"""Streaming churn alerts that are opened, closed and withdrawn as invoices arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, datediff, isnull, lit, when

from storelytics.functions.dates import subtract_months
from storelytics.plans.activity import CHURN_MONTHS
from storelytics.sources.scratch import new_scratch_path
from storelytics.sources.store import Store
from storelytics.sources.tables import StoredTable
from storelytics.streaming.runner import (
    TriggerConfig,
    advance_event_time,
    cached,
    get_latest_event_time,
    merge_stream_into,
    read_stream,
)
from storelytics.streaming.silences import (
    num_state_groups,
    track_inactivity,
    read_open_gaps,
)

OPEN = "open"
CLOSED = "closed"
WITHDRAWN = "withdrawn"
_SHORTEST_MONTH, _LONGEST_MONTH = 28, 31
_ALERT_KEY_COLUMNS = ["customer_id", "last_purchase"]


def stream_churn_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: int = CHURN_MONTHS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Record an alert in `<output>/alerts` each time a known customer is inactive for `months`.

    An inactivity gap runs from a purchase to the customer's next one (`returned_at`), or to the
    latest invoice overall if there is none. It raises an alert if the purchase is strictly more
    than `months` calendar months before the gap's end. An alert's `status` is open until the
    customer returns, then closed, or withdrawn if a late invoice invalidates it. Returns the
    alerts that are not withdrawn, with their `silent_days`.

    Month lengths vary, so a customer's timer fires just before the shortest possible span of
    `months`. The gap is then held in the small `<output>/due` table and checked against the exact
    calendar cutoff in each batch, until the longest possible span has elapsed.
    """
    output = output or new_scratch_path(spark, "churn-alerts")
    customers = Store.from_folder(spark, source)["store_customer"]
    alerts = StoredTable(spark, f"{output}/alerts", ordered_by=["customer_id"])
    due = StoredTable(spark, f"{output}/due")
    num_groups = due.notes.get("groups") or num_state_groups(customers.count())

    def merge_batch(changes: DataFrame, batch_id: int) -> None:
        latest_time = advance_event_time(due, changes, "since")
        as_of = lit(latest_time).cast("timestamp_ntz")
        changes = changes.withColumn("key", col("key").try_cast("long"))
        changes = changes.toDF(*_ALERT_KEY_COLUMNS, "returned_at", "holds")
        gaps = changes.join(customers, "customer_id", "left_semi")
        if due.exists:
            gaps = gaps.unionByName(
                due.read().join(changes, _ALERT_KEY_COLUMNS, "left_anti")
            )
        needs_recheck = datediff(as_of, "last_purchase") <= _LONGEST_MONTH * months
        with cached(gaps):
            _upsert_alerts(
                alerts, gaps.withColumn("status", _alert_status(as_of, months))
            )
            due.replace(
                gaps.filter(col("holds") & isnull("returned_at") & needs_recheck),
                batch=batch_id,
                groups=num_groups,
                latest=latest_time,
                timers_lag=latest_time != due.notes.get("latest"),
            )

    invoices = read_stream(spark, source, "invoice", pace)
    min_gap = timedelta(days=_SHORTEST_MONTH * months - 1)
    gap_changes = track_inactivity(
        invoices, "customer_id", "invoice_date", min_gap, num_groups
    )
    merge_stream_into(due, gap_changes, merge_batch, output, pace)
    if due.notes["timers_lag"]:
        # After a restart, Spark does not fire pending timers until another file arrives.
        merge_batch(read_open_gaps(spark, f"{output}/progress"), due.notes["batch"])

    inactive_days = datediff(
        coalesce("returned_at", get_latest_event_time(due)), "last_purchase"
    )
    valid_alerts = alerts.read().filter(col("status") != WITHDRAWN)
    return valid_alerts.select(
        *_ALERT_KEY_COLUMNS,
        "returned_at",
        inactive_days.cast("long").alias("silent_days"),
    )


def _alert_status(as_of: Column, months: int) -> Column:
    exceeds_threshold = col("last_purchase") < subtract_months(
        coalesce("returned_at", as_of), months
    )
    open_or_closed = when(isnull("returned_at"), OPEN).otherwise(CLOSED)
    return when(col("holds") & exceeds_threshold, open_or_closed).otherwise(WITHDRAWN)


def _upsert_alerts(alerts: StoredTable, classified_gaps: DataFrame) -> None:
    """Idempotently upsert open and closed alerts, and apply withdrawals to existing alerts only."""
    is_withdrawn = col("status") == WITHDRAWN
    updates = classified_gaps.filter(~is_withdrawn)
    if alerts.exists:
        withdrawals = classified_gaps.filter(is_withdrawn)
        existing = alerts.read_matching(withdrawals, "customer_id")
        updates = updates.unionByName(
            withdrawals.join(existing, _ALERT_KEY_COLUMNS, "left_semi")
        )
    alert_id = concat_ws(" since ", *_ALERT_KEY_COLUMNS).alias("alert_id")
    alerts.upsert(
        updates.select(alert_id, *_ALERT_KEY_COLUMNS, "returned_at", "status"),
        "alert_id",
    )
