"""Detect per-key inactivity in a stream using event-time timeouts.

A key's state is its activity intervals (spells), whose number is bounded by the time span rather
than the event count. Its deadline is the end of its last interval plus the inactivity threshold, so
it expires once other keys' events advance the watermark past it, even if this key sends no more.

Passing state to Python costs far more than updating a key. Keys are therefore hashed into groups
that share one state entry and one timeout, which is set to the group's earliest deadline.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    pmod,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS_PER_GROUP = 512
# Leaves room for a stream that starts with few keys to grow.
MIN_GROUPS = 1024

# Spark timeouts require positive timestamps, so times here are microseconds since 0001-01-01.
_MICROSECOND = timedelta(microseconds=1)
_UNIX_EPOCH = (datetime(1970, 1, 1) - datetime.min) // _MICROSECOND
_OPEN_ENDED = -1
_STATE_SCHEMA = "keys array<struct<key string, starts array<long>, ends array<long>, is_silent boolean>>"
_CHANGE_FIELDS = {"key": "string", "since": "long", "until": "long", "holds": "boolean"}
# Merge a hot key's buffered bursts (pre-aggregated intervals) each time this many accumulate.
_MAX_UNMERGED_BURSTS = 1024

# A key's interval starts, interval ends, and whether it has been inactive since the last interval.
_SpellState = tuple[list[int], list[int], bool]


def num_state_groups(keys: int) -> int:
    """Return the number of state groups to use for the given key count."""
    return max(math.ceil(keys / KEYS_PER_GROUP), MIN_GROUPS)


def track_inactivity(
    events: DataFrame,
    key: str,
    time: str,
    threshold: timedelta,
    groups: int = MIN_GROUPS,
) -> DataFrame:
    """Return a change stream of inactivity gaps per `key`, given a TIMESTAMP_NTZ `time` column.

    A gap runs from the event at `since` to the next event at `until`, which is null while the gap
    is open. `holds` is true for a valid gap, and false once a late event invalidates it. An open
    gap becomes valid in the batch after event time passes its deadline. Until then, the key's
    latest event is emitted with `holds` false, as is the event it superseded. Keys are returned as
    strings, with null as the empty string.

    Late events are never dropped. A checkpoint must be resumed with the same `groups`.
    """
    gap = threshold // _MICROSECOND
    keyed_events = events.where(isnotnull(time)).select(
        concat_ws("", key).alias("key"), time
    )
    watermarked = (
        keyed_events.mapInArrow(
            partial(_preaggregate_bursts, gap), "key string, first long, last long"
        )
        .withColumn("clock", timestamp_micros("last"))
        .withWatermark("clock", "0 seconds")
    )
    # Spark drops rows behind the watermark, so null out `clock` once it has advanced the watermark.
    null_event_time = (
        lit(None)
        .cast("timestamp")
        .alias("clock", metadata=watermarked.schema["clock"].metadata)
    )
    group = pmod(xxhash64("key"), lit(groups)).alias("group")
    changes = (
        watermarked.select(group, "key", "first", "last", null_event_time)
        .groupBy("group")
        .applyInPandasWithState(
            partial(_update_group_state, gap),
            ", ".join(map(" ".join, _CHANGE_FIELDS.items())),
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return _with_timestamps(changes)


def read_open_gaps(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the rows `track_inactivity` would emit if all timeouts in its checkpoint fired."""
    state = spark.read.format("statestore").load(checkpoint)
    active_keys = state.select(inline("value.groupState.keys")).where("NOT is_silent")
    return _with_timestamps(
        active_keys.selectExpr("key", "array_max(ends)", f"{_OPEN_ENDED}", "true").toDF(
            *_CHANGE_FIELDS
        )
    )


def _with_timestamps(changes: DataFrame) -> DataFrame:
    def micros_to_timestamp(microseconds: Column) -> Column:
        elapsed = expr("INTERVAL 1 MICROSECOND") * microseconds
        return expr("TIMESTAMP_NTZ '0001-01-01'") + elapsed

    until = nullif("until", lit(_OPEN_ENDED))
    return changes.withColumns(
        {
            "since": micros_to_timestamp(col("since")),
            "until": micros_to_timestamp(until),
        }
    )


def _preaggregate_bursts(
    gap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first and last event time per key and `gap`-sized bucket, before the shuffle."""
    for batch in batches:
        times = batch.column(1).cast(pa.int64()).to_numpy() + _UNIX_EPOCH
        events = pa.table({"key": batch["key"], "period": times // gap, "time": times})
        grouped = events.group_by(["key", "period"], use_threads=False)
        bursts = grouped.aggregate([("time", "min"), ("time", "max")]).drop_columns(
            "period"
        )
        yield from bursts.rename_columns(["key", "first", "last"]).to_batches()


def _update_group_state(
    gap: int, group: tuple[int], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply new bursts and expired deadlines to a group's state, and yield the changed gaps."""
    (stored_entries,) = state.getOption or ([],)
    key_states = {key: key_state for key, *key_state in stored_entries}
    new_intervals = defaultdict(list)
    for bursts in arrivals:
        for key, first, last in zip(
            *(bursts[name].tolist() for name in ("key", "first", "last"))
        ):
            new_intervals[key].append((first, last))
            if len(new_intervals[key]) % _MAX_UNMERGED_BURSTS == 0:
                new_intervals[key] = list(
                    zip(*_merge_intervals(new_intervals[key], gap))
                )

    watermark_ms = state.getCurrentWatermarkMs()
    deadlines_ms = []
    rows = []
    for key in key_states | new_intervals:
        old_state = starts, ends, was_inactive = key_states.get(key, ([], [], False))
        if key in new_intervals:
            starts, ends = _merge_intervals(
                [*zip(starts, ends), *new_intervals[key]], gap
            )
        deadline_ms = max((ends[-1] + gap) // 1000, 1)
        is_inactive = watermark_ms > deadline_ms
        if not is_inactive:
            deadlines_ms.append(deadline_ms)
        if key in new_intervals or is_inactive != was_inactive:
            key_states[key] = starts, ends, is_inactive
            rows += _diff_gaps(key, old_state, key_states[key])

    state.update(([(key, *key_state) for key, key_state in key_states.items()],))
    if deadlines_ms:
        state.setTimeoutTimestamp(min(deadlines_ms))
    yield pd.DataFrame(rows, columns=list(_CHANGE_FIELDS))


def _diff_gaps(key: str, old_state: _SpellState, new_state: _SpellState) -> list[tuple]:
    """Return change rows for a key's changed gaps and for its previous and current latest event."""
    old_gaps = _get_inactivity_gaps(*old_state)
    new_gaps = _get_inactivity_gaps(*new_state)
    latest_times = {ends[-1] for _, ends, _ in (old_state, new_state) if ends}
    changed_starts = {
        since for since, _ in old_gaps.items() ^ new_gaps.items()
    } | latest_times
    return [
        (key, since, new_gaps.get(since, _OPEN_ENDED), since in new_gaps)
        for since in changed_starts
    ]


def _merge_intervals(
    intervals: Iterable[tuple[int, int]], gap: int
) -> tuple[list[int], list[int]]:
    """Merge intervals that are at most `gap` apart, and return the resulting starts and ends."""
    starts, ends = [], []
    for start, end in sorted(intervals):
        if ends and start - ends[-1] <= gap:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _get_inactivity_gaps(
    starts: list[int], ends: list[int], is_inactive: bool
) -> dict[int, int]:
    return dict(zip(ends, [*starts[1:], _OPEN_ENDED] if is_inactive else starts[1:]))
