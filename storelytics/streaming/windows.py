"""Watermarked sliding-window sums that retain late data.

Spark's built-in windowed aggregation silently drops late rows, based on the previous batch's
watermark. Here the watermark advances after every batch, and late rows are written to a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

from storelytics.operators.frames import union_all
from storelytics.sources.tables import StoredTable
from storelytics.streaming.runner import (
    advance_event_time,
    append_batch,
    cached,
    get_latest_event_time,
)

# The Unix epoch (1970-01-01) was a Thursday.
_DAYS_TO_FIRST_MONDAY = 4


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive sliding windows of length `weeks`, starting every Monday at 00:00.

    A window closes once an event dated more than `grace_days` after its end has been seen.
    """

    weeks: int
    grace_days: int

    def starts(self, time_col: str) -> Column:
        """Return the start date of each window containing a TIMESTAMP_NTZ, one row per window."""
        window = F.window(
            time_col, f"{self.weeks} weeks", "1 week", f"{_DAYS_TO_FIRST_MONDAY} days"
        )
        return window.start.cast("date")

    def is_closed(self, latest_time: Column) -> Column:
        """Return whether the window at `window_start` is closed by `latest_time` (false if null)."""
        close_offset = make_dt_interval(lit(7 * self.weeks + self.grace_days))
        return (
            col("window_start").cast("timestamp_ntz") + close_offset < latest_time
        ).eqNullSafe(True)


class WindowedSums:
    """Sums of `measure_cols` per `window_start` and `keys`, stored in three tables under `output`.

    `open` is the running state and holds only the few windows that haven't closed. When a window
    closes, its sums are removed, passed through `finalize` and appended to `closed` exactly once.
    An event is written to `late` once for each of its windows that closed before its batch, and is
    aggregated normally in the rest. An event with all-null measures only advances the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        windows: SlidingWindows,
        keys: Sequence[str],
        measure_cols: Sequence[str],
        finalize: Callable[[DataFrame], DataFrame],
    ):
        self.open, self.closed, self.late = (
            StoredTable(spark, f"{output}/{name}")
            for name in ("open", "closed", "late")
        )
        self._windows, self._finish = windows, finalize
        self._groups = ["window_start", *keys]
        self._amounts = measure_cols

    def add(self, events: DataFrame, time_col: str, batch_id: int) -> None:
        """Aggregate a micro-batch. `open` is written last, so a replay sees the same watermark."""
        latest_time = advance_event_time(self.open, events, time_col)
        was_closed = self._windows.is_closed(get_latest_event_time(self.open))
        is_closed = self._windows.is_closed(lit(latest_time).cast("timestamp_ntz"))
        windowed_events = events.withColumn(
            "window_start", self._windows.starts(time_col)
        )
        state = [self.open.read()] if self.open.exists else []
        running_totals = self._add_up(windowed_events.filter(~was_closed), *state)
        with cached(running_totals):
            append_batch(self.late, windowed_events.filter(was_closed), batch_id)
            append_batch(
                self.closed, self._finish(running_totals.filter(is_closed)), batch_id
            )
            self.open.replace(
                running_totals.filter(~is_closed), batch=batch_id, latest=latest_time
            )

    def totals(self) -> DataFrame:
        """Return the totals for all windows, including late events."""
        return self._finish(
            self._add_up(self.open.read(), self.closed.read(), self.late.read())
        )

    def _add_up(self, *dfs: DataFrame) -> DataFrame:
        combined = union_all(df.select(*self._groups, *self._amounts) for df in dfs)
        sums = [
            F.sum(name).cast(combined.schema[name].dataType).alias(name)
            for name in self._amounts
        ]
        return (
            combined.dropna("all", subset=self._amounts)
            .groupBy(self._groups)
            .agg(*sums)
        )
