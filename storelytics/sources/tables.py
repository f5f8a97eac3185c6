"""Versioned result tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new directory and then commits a small versioned manifest listing the table's current directories,
so readers see either the old table or the new one. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructField, StructType

from storelytics.session import estimated_bytes
from storelytics.sources.files import SharedPath
from storelytics.sources.ranges import build_range_predicate

# Upserts and appends write only their own rows. Compact them at this threshold to keep reads cheap.
MAX_CHANGE_FOLDERS = 16
# A long-running job deletes the directories it wrote once they have been unreferenced for this
# long, which gives readers time to finish. Directories from earlier runs are never deleted.
RETENTION_SECONDS = 24 * 3600


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. `notes` records which input it already includes."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: str | None = None
    appends: int = 0
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A Parquet table in its own directory, as of the latest version when it was opened or written.

    Write methods accept metadata as keyword arguments (`notes`) and commit it atomically with the
    rows. A job that records the batch it applied can then tell after a restart whether to apply it.

    With `ordered_by`, each write is range-partitioned and sorted by those columns, so that a filter
    on the leading column skips most non-matching data.
    """

    def __init__(
        self, spark: SparkSession, location: str, ordered_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._order = ordered_by
        self._root = SharedPath(spark, location)
        self._version = self._latest_version()
        self._own_folders_last_used: dict[str, float] = {}

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def notes(self) -> dict:
        return self._version.notes

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been published in {self._root.location}"
            )
        return StructType.fromJson(self._version.schema)

    @property
    def current_folders(self) -> list[str]:
        """The active data directories. A retention policy may delete the table's older ones."""
        return self._paths(self._version.folders + self._version.changes)

    def read(self) -> DataFrame:
        """Read the current table snapshot."""
        return self._with_changes(self._version.changes, self._version.key)

    def read_matching(self, rows: DataFrame, key: str) -> DataFrame:
        """Read the stored rows whose integer `key` occurs in `rows`, pruning by key range."""
        candidates_df = self.read().filter(build_range_predicate(rows, key))
        return candidates_df.join(rows.select(key).distinct(), key, "left_semi")

    def replace(self, rows: DataFrame, **notes) -> StoredTable:
        """Overwrite the table with `rows`."""
        folder = self._write_folder(rows)
        schema = rows.schema.jsonValue()
        return self._publish(
            notes, schema=schema, folders=[folder], changes=[], appends=0
        )

    def create_if_absent(self, rows: DataFrame, **notes) -> StoredTable:
        """Create the table from `rows` unless it already exists."""
        return self if self.exists else self.replace(rows, **notes)

    def append(self, rows: DataFrame, **notes) -> StoredTable:
        """Append `rows`. Use only on tables that are never upserted.

        Compaction is tiered, so a row is rewritten only a logarithmic number of times.
        """
        if not self.exists:
            return self.replace(rows, **notes)
        folders = [
            *self._version.folders,
            self._write_folder(rows.select(self.schema.names)),
        ]
        append_count = tier_writes = self._version.appends + 1
        while tier_writes % MAX_CHANGE_FOLDERS == 0:
            tier_df = self._scan(folders[-MAX_CHANGE_FOLDERS:])
            folders[-MAX_CHANGE_FOLDERS:] = [self._write_folder(tier_df)]
            tier_writes //= MAX_CHANGE_FOLDERS
        return self._publish(notes, folders=folders, appends=append_count)

    def upsert(self, rows: DataFrame, key: str, **notes) -> StoredTable:
        """Upsert `rows`, replacing all existing rows with the same non-null `key`.

        The table is rewritten only once the changes have grown to a quarter of its size.
        """
        if not self.exists:
            return self.replace(rows, **notes)
        changes = [
            *self._version.changes,
            self._write_folder(rows.select(self.schema.names)),
        ]
        if len(changes) > MAX_CHANGE_FOLDERS:
            base_df = self._scan(self._version.folders)
            if 4 * estimated_bytes(self._scan(changes)) > estimated_bytes(base_df):
                return self.replace(self._with_changes(changes, key), **notes)
            changes = [self._write_folder(self._newest(changes, key))]
        return self._publish(notes, key=key, changes=changes)

    def add_column(self, column: StructField) -> StoredTable:
        """Add a nullable column if missing. No data is rewritten: it is null for existing rows."""
        if column.name in self.schema.names:
            return self
        return self._publish({}, schema=self.schema.add(column).jsonValue())

    def _with_changes(self, changes: list[str], key: str) -> DataFrame:
        base_df = self._scan(self._version.folders)
        if not changes:
            return base_df
        unchanged_df = base_df.join(self._scan(changes), key, "left_anti")
        return self._newest(changes, key).unionByName(unchanged_df)

    def _newest(self, changes: list[str], key: str) -> DataFrame:
        """Return each key's rows from the latest change set containing that key."""
        if len(changes) == 1:
            return self._scan(changes)
        change_dfs = [
            self._scan([folder]).withColumn("_change", lit(number))
            for number, folder in enumerate(changes)
        ]
        recency_rank = rank().over(Window.partitionBy(key).orderBy(desc("_change")))
        ranked_df = reduce(DataFrame.union, change_dfs).withColumn("_age", recency_rank)
        return ranked_df.filter("_age = 1").drop("_change", "_age")

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._paths(folders))

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self._root.location}/{folder}" for folder in folders]

    def _write_folder(self, rows: DataFrame) -> str:
        folder = f"v{self._version.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        if self._order:
            rows = rows.repartitionByRange(*self._order).sortWithinPartitions(
                *self._order
            )
        rows.write.parquet(*self._paths([folder]))
        self._own_folders_last_used[folder] = time.monotonic()
        return folder

    def _publish(self, notes: dict, **updates) -> StoredTable:
        number = self._version.number + 1
        version = dataclasses.replace(
            self._version, number=number, notes=self.notes | notes, **updates
        )
        self._version_file(number).publish_text(json.dumps(dataclasses.asdict(version)))
        self._remove_expired(in_use=[self._version, version])
        self._version = version
        return self

    def _remove_expired(self, in_use: list[TableVersion]) -> None:
        referenced = {
            folder for version in in_use for folder in version.folders + version.changes
        }
        now = time.monotonic()
        for folder, last_used in list(self._own_folders_last_used.items()):
            if folder in referenced:
                self._own_folders_last_used[folder] = now
            elif now - last_used >= RETENTION_SECONDS:
                (self._root / folder).remove()
                del self._own_folders_last_used[folder]

    def _version_file(self, number: int) -> SharedPath:
        return self._root / f"_versions/{number:06d}.json"

    def _latest_version(self) -> TableVersion:
        """Find the latest version by exponential search, as version numbers are contiguous."""
        number, step = 0, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return TableVersion()
        return TableVersion(**json.loads(self._version_file(number).read_text()))
