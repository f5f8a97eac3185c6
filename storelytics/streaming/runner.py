"""Read store tables as streams, and apply each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from storelytics.session import default_settings
from storelytics.sources.files import SharedPath
from storelytics.sources.schemas import SCHEMAS
from storelytics.sources.store import reading, table_path
from storelytics.sources.tables import StoredTable

# State never expires, so use RocksDB to keep it on executor disks instead of the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    `batch_bytes` limits the input size of a micro-batch. With an `interval`, such as "1 minute",
    the job keeps polling for files until its query is stopped.
    """

    batch_bytes: int = 32 << 30
    interval: str | None = None


def read_stream(
    spark: SparkSession, folder: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = table_path(folder, table_name)
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, filename = path.rsplit("/", 1)
        path = f"{parent}/{{{filename}}}"
    # By default the source silently skips files that are a week older than the newest it has seen.
    options = {"maxBytesPerTrigger": trigger_config.batch_bytes, "maxFileAge": "36500d"}
    with reading(table_name):
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(path)
        )


def merge_stream_into(
    table: StoredTable,
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, int], object],
    output: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Call `merge_batch(batch_df, batch_id)` for each uncommitted batch and return `table`'s rows.

    `merge_batch` must finish by writing to `table` with the metadata `batch=batch_id`, which is
    used to skip batches replayed after a restart. The checkpoint is stored in `<output>/progress`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # A stateful query commits its state only if the whole batch is read, even on a replay.
            batch_df.count()
            if is_batch_pending(table, batch_id):
                merge_batch(batch_df, batch_id)

    spark = stream.sparkSession
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query captures the session config at startup, so the settings can be restored afterwards.
    with _QUERY_START_LOCK, default_settings(spark, STATE_SETTINGS):
        query = writer.option("checkpointLocation", f"{output}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        merge_batch(spark.createDataFrame([], stream.schema), -1)
    return table.read()


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to `table`."""
    return "batch" not in table.notes or table.notes["batch"] < batch_id


def append_batch(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append `rows` to `table`, unless the batch was already committed before a restart."""
    if is_batch_pending(table, batch_id):
        table.append(rows, batch=batch_id)


def get_latest_event_time(table: StoredTable) -> Column:
    """Return the `latest` event time from the table's metadata, or null if unset."""
    return lit(table.notes.get("latest")).cast("timestamp_ntz")


def advance_event_time(
    table: StoredTable, batch_df: DataFrame, time_col: str
) -> str | None:
    """Return the later of the table's `latest` event time and the batch's maximum event time."""
    return batch_df.agg(
        greatest(get_latest_event_time(table), F.max(time_col)).cast("string")
    ).first()[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` until the context exits. Lost partitions are recomputed from the source."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
