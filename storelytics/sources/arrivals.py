"""File-based change detection for incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelytics.sources.schemas import SCHEMAS
from storelytics.sources.store import Store
from storelytics.sources.tables import StoredTable

_FILE_KEY_COLUMNS = ["path", "length", "modificationTime"]


class IncrementalSource:
    """Exposes a table's new or modified files as `rows`, tracking processed files at `location`.

    If the store is not a directory of files, every row is treated as new. Delivery is
    at-least-once, so use the rows to decide what to recompute, not as additive deltas.
    """

    def __init__(self, store: Store, name: str, location: str):
        spark, paths = store.spark, store.files_of(name)
        self._seen = StoredTable(spark, location)
        self._files = None
        self.rows: DataFrame = store[name]
        if paths:
            self._files = (
                spark.read.format("binaryFile").load(paths).select(_FILE_KEY_COLUMNS)
            )
        if paths and self._seen.exists:
            changed_files = self._files.join(
                self._seen.read(), _FILE_KEY_COLUMNS, "left_anti"
            )
            paths = [file.path for file in changed_files.select("path").collect()]
            self.rows = spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def mark_seen(self) -> None:
        """Record the source files as processed."""
        if self._files is not None:
            self._seen.replace(self._files)
