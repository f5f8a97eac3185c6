"""Helpers for reading a corpus, keying its documents and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, lit, struct, xxhash64

from storelytics.sources.scratch import materialize

MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table stored at `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(_table_path(base_dir, name))


def tables_version(spark: SparkSession, base_dir: str, *names: str) -> int:
    """Return a fingerprint that changes when a file in these tables is added, rewritten or removed."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([_table_path(base_dir, name) for name in names])
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def document_key(documents: DataFrame) -> Column:
    """Build a `key` column that identifies a document by its id and text.

    The key is never null, and sorts by id with null ids last.
    """
    doc_id = documents["doc_id"].cast("long")
    key = struct(coalesce(doc_id, lit(MAX_ID)), xxhash64(doc_id, documents["text"]))
    # Match the type of a materialized key. A mismatch would add a shuffle when joining the two.
    return key.cast("struct<id: long, digest: long>").alias("key")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select each document's `key` and nest its columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(documents), struct("*").alias("row"))


def unpack_documents(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Reverse `pack_documents`, adding or replacing the columns given in `results`."""
    names = packed_df.schema["row"].dataType.names
    result_cols = {name.lower(): result.alias(name) for name, result in results.items()}
    document_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name)) for name in names
    ]
    return packed_df.select(*document_cols, *result_cols.values())


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, then clean up its shuffle files.

    Spark can split a skewed key when joining a materialized table, but not a fresh aggregate.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
