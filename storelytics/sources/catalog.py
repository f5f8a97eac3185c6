"""Spark catalog tables and views that any session can query by name and update in place.

Parquet tables don't support UPDATE, and overwriting one deletes files that readers may be using.
These tables are therefore external: new files are written to a new directory, then a single DDL
statement points the table or partition at it. Files are never deleted, and an interrupted write
leaves no partial partition.

Catalog entries are persistent with a metastore; otherwise they last until the application ends.
A session that has read a table before it changed needs `REFRESH TABLE`, as with any Spark table.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha1, when
from pyspark.sql.types import StructField

from storelytics.functions.text import (
    EXACT,
    FOLDED,
    build_diacritic_map,
    strip_diacritics,
)
from storelytics.sources.files import SharedPath

# Table property keys. A table without _OWNER wasn't published by this module and is never modified.
_OWNER = "storelytics.published"
_LOAD = "storelytics.load"
_APPENDED = "appended"
# Spark's partition name for null and empty string values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_literal(value: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def quote_identifier(*parts: str) -> str:
    """Quote and escape each part of an optionally qualified Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_equals(column: str, value: str, collation: str = EXACT) -> str:
    """Build a collation-aware string equality predicate that can be used in a persistent view.

    The folding function isn't available in other sessions, so a `FOLDED` predicate inlines the
    diacritic mappings relevant to `value`. It also matches spelling variants inserted later.
    """
    expr = quote_identifier(column)
    if collation == FOLDED:
        pairs = ", ".join(
            quote_literal(c)
            for pair in build_diacritic_map(value).items()
            for c in pair
        )
        chars = rf"regexp_extract_all({expr}, r'\P{{Mn}}', 0)"
        unaccented = (
            f"transform({chars}, c -> coalesce(try_element_at(map({pairs}), c), c))"
        )
        expr, value = (
            f"lower(array_join({unaccented}, ''))",
            strip_diacritics(value).lower(),
        )
    elif collation != EXACT:
        expr = f"collate({expr}, {quote_literal(collation)})"
    return f"{expr} = {quote_literal(value)}"


class _CatalogEntry(NamedTuple):
    location: str
    partition_column: str
    notes: dict[str, str]


class Database:
    """A catalog database with its files under `location`. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.name = spark, name
        self._root = unquote(SharedPath(spark, location).uri)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(self._root)}"
        )

    def publish(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Publish `df` as `table`, replacing any previously published version.

        `partition_by` names a low-cardinality string column. Its empty strings read back as null.
        """
        staging_table = f"{table}_draft"
        output_dir = self._new_folder(table)
        existing = [
            name
            for name in (staging_table, table)
            if self._exists(name) and self._own(name)
        ]
        df.write.partitionBy(*filter(None, [partition_by])).parquet(output_dir)

        if staging_table in existing:
            self.spark.sql(f"DROP TABLE {self._qualified(staging_table)}")
        schema_ddl = ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in df.dtypes
        )
        partitioning = (
            f"PARTITIONED BY ({quote_identifier(partition_by)})" if partition_by else ""
        )
        properties = _tblproperties_clause({_OWNER: "true"})
        self.spark.sql(
            f"CREATE TABLE {self._qualified(staging_table)} ({schema_ddl}) USING parquet {partitioning} "
            f"LOCATION {quote_literal(output_dir)} {properties}"
        )
        if partition_by:
            self._alter(staging_table, "RECOVER PARTITIONS")
        if table in existing:
            self.spark.sql(f"DROP TABLE {self._qualified(table)}")
        self.spark.sql(
            f"ALTER TABLE {self._qualified(staging_table)} RENAME TO {self._qualified(table)}"
        )

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a view. It always reflects the current data in its base tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(view)} AS {query}")

    def add_column(self, table: str, column: StructField) -> None:
        """Add a nullable column if missing. No files are rewritten; existing rows read as null."""
        self._own(table)
        if column.name.lower() not in map(str.lower, self._read(table).columns):
            column_ddl = (
                f"{quote_identifier(column.name)} {column.dataType.simpleString()}"
            )
            self._alter(table, f"ADD COLUMNS ({column_ddl})")

    def update(self, table: str, values: Mapping[str, Column], where: Column) -> int:
        """Set columns to `values` in rows matching `where` and return the number of matched rows.

        Only partitions with matching rows are reread and rewritten, in a single job. They are
        swapped in one at a time, so to be safely retried after a failure, an update needs a
        condition that excludes rows it has already updated.
        """
        df = self._read(table)
        partition_col = self._own(table).partition_column
        if invalid_cols := set(values) - set(df.drop(partition_col).columns):
            raise ValueError(
                f"{table} has no columns {sorted(invalid_cols)} that can be updated"
            )
        partition = (
            coalesce(df[partition_col], lit(_NULL_PARTITION))
            if partition_col
            else lit(_NULL_PARTITION)
        )
        match_counts = dict(df.filter(where).groupBy(partition).count().collect())
        if not match_counts:
            return 0

        assignments = {
            name: when(where, value.cast(df.schema[name].dataType)).otherwise(df[name])
            for name, value in values.items()
        }
        updated = df.filter(partition.isin(*match_counts)).withColumns(assignments)
        output_dir = self._new_folder(table)
        output = updated.withColumn("part_digest", sha1(partition)).drop(partition_col)
        output.write.partitionBy("part_digest").parquet(output_dir)
        for value in match_counts:
            partition_dir = (
                f"{output_dir}/part_digest={hashlib.sha1(value.encode()).hexdigest()}"
            )
            partition_spec = (
                f"PARTITION ({quote_identifier(partition_col)} = {quote_literal(value)})"
                if partition_col
                else ""
            )
            self._alter(
                table, f"{partition_spec} SET LOCATION {quote_literal(partition_dir)}"
            )
        return sum(match_counts.values())

    def append_once(self, table: str, df: DataFrame, load: str) -> None:
        """Append `df` to an unpartitioned table, using `load` as the idempotency key.

        Files are staged, and the staging path is saved as a table property before they are moved
        into the table. After a failure, a retry moves the remaining files without rewriting any.
        """
        (location, partition_col, properties), load_key = (
            self._own(table),
            f"{_LOAD}.{load}",
        )
        if partition_col:
            raise ValueError(f"{table} is partitioned")
        if properties.get(load_key) == _APPENDED:
            return
        if load_key not in properties:
            properties[load_key] = self._new_folder(table)
            df.to(self._read(table).schema).write.parquet(properties[load_key])
            self._alter(
                table, f"SET {_tblproperties_clause({load_key: properties[load_key]})}"
            )
        target = SharedPath(self.spark, location)
        for file in SharedPath(self.spark, properties[load_key]).children():
            if file.name.endswith(".parquet"):
                file.move_to(target / file.name)
        self._alter(table, f"SET {_tblproperties_clause({load_key: _APPENDED})}")

    def _qualified(self, table: str) -> str:
        return quote_identifier(self.name, table)

    def _exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._qualified(table)} {clause}")
        self.spark.catalog.refreshTable(self._qualified(table))

    def _new_folder(self, table: str) -> str:
        return f"{self._root}/{table}/{uuid.uuid4().hex}"

    def _own(self, table: str) -> _CatalogEntry:
        """Return a table's metadata, or raise `PermissionError` if this class didn't publish it."""
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self._qualified(table)} AS JSON"
        )
        metadata = json.loads(description.collect()[0][0])
        if _OWNER not in metadata.get("table_properties", {}):
            raise PermissionError(f"{self.name}.{table} belongs to someone else")
        (partition_col,) = metadata.get("partition_columns", [""])
        return _CatalogEntry(
            unquote(metadata["location"]), partition_col, metadata["table_properties"]
        )


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
