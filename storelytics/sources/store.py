"""Access store tables by name, loading them lazily with their declared schemas."""

from __future__ import annotations

import copy
import os
import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from storelytics.functions import ColumnOrName
from storelytics.functions.text import EXACT, FOLDED, collation_key
from storelytics.session import estimated_bytes
from storelytics.sources.schemas import (
    SCHEMAS,
    STORE_TABLES,
    SchemaError,
    validate_schema,
)

EXCERPT_BYTES = 64 << 30


class Store:
    """A fixed set of tables. `reader` takes a table name and returns its source DataFrame.

    The reader can use any Spark data source. Use `from_folder`, `from_catalog` or `from_frames` for
    the common cases.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]):
        self.spark = spark
        self.collation = EXACT
        self._reader = reader
        self._tables: dict[str, DataFrame] = {}
        # Cache shared by reports on this store: hot keys and pinned intermediate tables.
        self.derived: dict[Hashable, object] = {}

    @staticmethod
    def from_folder(spark: SparkSession, base_dir: str | os.PathLike) -> Store:
        """Create a store from `<base_dir>/<name>.parquet` files or directories."""
        return _ParquetStore(spark, base_dir)

    @staticmethod
    def from_catalog(spark: SparkSession, database: str) -> Store:
        """Create a store from a database in the session's catalog."""
        return Store(spark, lambda name: spark.table(f"{database}.{name}"))

    @staticmethod
    def from_frames(spark: SparkSession, **frames: DataFrame) -> Store:
        """Create a store from DataFrames keyed by table name."""
        return Store(spark, frames.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name, SCHEMAS[name])
        return self._tables[name]

    def widened(self, name: str, column: StructField) -> DataFrame:
        """Read a table with `column` added to its schema, null wherever the source lacks it."""
        return self._load(name, StructType([*SCHEMAS[name], column]))

    def excerpt(self, name: str) -> tuple[DataFrame, int]:
        """Return a cheap, representative table sample for tuning, and its estimated size in bytes.

        Whole files are sampled pseudo-randomly, so Spark skips the others without opening them.
        A table that is small or isn't file-based is returned in full.
        """
        df = self[name]
        size_bytes = estimated_bytes(self[name])
        if size_bytes > EXCERPT_BYTES:
            with suppress(AnalysisException):
                is_sampled = (
                    F.hash("_metadata.file_path") / 2**32 + 0.5
                    < EXCERPT_BYTES / size_bytes
                )
                return df.filter(is_sampled), EXCERPT_BYTES
        return df, size_bytes

    def files_of(self, name: str) -> list[str]:
        """Return the Parquet files that contain exactly the table's rows, or an empty list."""
        return []

    def copy(self) -> Store:
        """Return a shallow copy with an empty cache of derived results."""
        new_store = copy.copy(self)
        new_store.derived = {}
        return new_store

    def replacing(self, **frames: DataFrame) -> Store:
        """Return a new store with the given tables overridden."""
        new_store = Store(
            self.spark, lambda name: frames[name] if name in frames else self[name]
        )
        return new_store.collated(self.collation)

    def collated(self, collation: str = FOLDED) -> Store:
        """Return a copy on which reports filter, group, match and sort strings by `collation`.

        `FOLDED` ignores case and accents but not whitespace. Spark collations, such as
        "UNICODE_CI_AI", "UTF8_LCASE_RTRIM" or "sv_CI", follow their own rules. Grouped values use
        their most frequent stored spelling. Jobs that audit, repair or copy records still compare
        them exactly and preserve their spelling.
        """
        new_store = self.copy()
        new_store.collation = collation
        return new_store

    def text_key(self, text: ColumnOrName) -> Column:
        """Return the key for comparing and sorting `text` under the store's collation."""
        return collation_key(text, self.collation)

    def check(self, names: Iterable[str] = STORE_TABLES) -> None:
        """Raise a `SchemaError` identifying any missing table, missing column or type mismatch."""
        for name in names:
            self._read_checked(name)

    def publish_views(self, names: Iterable[str] = STORE_TABLES) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return self._read_checked(name).to(schema)

    def _read_checked(self, name: str) -> DataFrame:
        with reading(name):
            source_df = self._reader(name)
        validate_schema(name, source_df.schema)
        return source_df


class _ParquetStore(Store):
    """A store that reads Parquet with the declared schemas, avoiding schema inference jobs."""

    def __init__(self, spark: SparkSession, base_dir: str | os.PathLike):
        super().__init__(
            spark, lambda name: spark.read.parquet(table_path(base_dir, name))
        )
        self._folder = base_dir

    def files_of(self, name: str) -> list[str]:
        paths = [unquote(uri) for uri in self[name].inputFiles()]
        # Partition column values are stored in directory names, so the files alone are incomplete.
        return [] if any("=" in path for path in paths) else paths

    def _load(self, name: str, schema: StructType) -> DataFrame:
        with reading(name):
            df = self.spark.read.schema(schema).parquet(table_path(self._folder, name))
        # The scan already fails on a type mismatch, but would read a missing column as null.
        file_columns = _columns_in_first_file(df)
        if file_columns is not None and not file_columns >= {
            column.lower() for column in SCHEMAS[name].names
        }:
            self._read_checked(name)
        return df


def _columns_in_first_file(df: DataFrame) -> set[str] | None:
    """Read lowercase column names from the first Parquet footer without running a Spark job.

    Returns None if there are no input files.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(files[0]))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    columns = footer.getFileMetaData().getSchema().getColumns().toString()
    return set(re.findall(r"\[(\w+)\]", columns.lower()))


Source = Store | str | os.PathLike


@contextmanager
def reading(name: str) -> Iterator[None]:
    """Re-raise a failure to open a table as a `SchemaError` that includes the table name."""
    try:
        yield
    except (AnalysisException, KeyError) as error:
        raise SchemaError(
            f"table '{name}' is missing or unreadable: {error}"
        ) from error


def table_path(base_dir: str | os.PathLike, name: str) -> str:
    """Return the Parquet path of the named table under `base_dir`."""
    return f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet"


def open_store(spark: SparkSession, source: Source) -> Store:
    """Resolve the `source` of a report or job: a directory of Parquet tables or a `Store`."""
    return source if isinstance(source, Store) else Store.from_folder(spark, source)
