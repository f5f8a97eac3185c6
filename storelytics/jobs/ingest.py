"""Ingest raw CSV and JSON files into a store and reconcile the record counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    struct,
)

from storelytics.functions import zero_if_null
from storelytics.operators.frames import run_concurrently, create_small_df, union_all
from storelytics.sources.files import SharedPath
from storelytics.sources.raw import (
    HEADER,
    MALFORMED,
    MISTYPED,
    RAW_FORMATS,
    SOUND,
    read_and_validate_records,
)
from storelytics.sources.schemas import STORE_TABLES, SchemaError
from storelytics.sources.scratch import (
    materialize_measuring,
    new_scratch_path,
    release,
    scratch_scope,
)
from storelytics.sources.spreadsheet import ExportFolder
from storelytics.sources.store import table_path

_SUMMARY_SCHEMA = (
    "table_name string, loaded_rows long, malformed_rows long, mistyped_rows long, "
    "null_cells long, text_bytes long"
)


def ingest_store(
    spark: SparkSession,
    delivery: str,
    output: str | None = None,
    announced: Mapping[str, int] = MappingProxyType({}),
) -> DataFrame:
    """Load raw files into a queryable store and quarantine invalid records.

    `delivery` contains each of the eight tables as a `<name>.csv` or `<name>.json` file or
    directory. Valid records are written to `<output>/<name>.parquet`. Invalid records are written
    to `<output>/quarantine` with their `table_name`, `file`, `reason` and raw `record`. Each
    directory is written atomically.

    Returns a per-table summary of the written data: loaded, malformed and mistyped record counts,
    plus the null count and text size in bytes of the loaded records. The job fails unless the three
    record counts sum to the number of records read and to the table's expected count in
    `announced`, if given. It fails before writing if a table is missing or a CSV file has no header.
    """
    output = output or new_scratch_path(spark, "ingest")
    results = run_concurrently(
        spark,
        [partial(_validate_records, spark, delivery, name) for name in STORE_TABLES],
    )
    validated_dfs, input_counts = (
        dict(zip(STORE_TABLES, values)) for values in zip(*results)
    )
    for name, expected_count in announced.items():
        if input_counts[name] != expected_count:
            message = f"{expected_count} records were announced, {input_counts[name]} delivered"
            raise RuntimeError(f"{name}: {message}")

    def write(path: str, df: DataFrame) -> DataFrame:
        return ExportFolder(spark, path, "parquet").replace(df).read()

    status = col("verdict")
    invalid_df = union_all(
        records.filter(status.isin(MALFORMED, MISTYPED)).select(
            lit(name).alias("table_name"), "file", status.alias("reason"), "record"
        )
        for name, records in validated_dfs.items()
    )
    write_tasks = [partial(write, f"{output}/quarantine", invalid_df)] + [
        partial(
            write,
            table_path(output, name),
            records.filter(status == SOUND).select("row.*"),
        )
        for name, records in validated_dfs.items()
    ]
    quarantine_df, *tables = run_concurrently(spark, write_tasks)
    release(*validated_dfs.values())

    counts_by_reason = quarantine_df.groupBy(struct("table_name", "reason")).count()
    rejected_counts = Counter(dict(counts_by_reason.collect()))
    summary_rows = []
    for name, loaded_count, *stats in union_all(
        map(_compute_table_stats, STORE_TABLES, tables)
    ).collect():
        counts = (
            loaded_count,
            rejected_counts[name, MALFORMED],
            rejected_counts[name, MISTYPED],
        )
        if sum(counts) != input_counts[name]:
            raise RuntimeError(
                f"{name}: read {input_counts[name]} records, wrote {sum(counts)}"
            )
        summary_rows.append((name, *counts, *stats))
    return create_small_df(spark, summary_rows, _SUMMARY_SCHEMA)


def _validate_records(
    spark: SparkSession, delivery: str, name: str
) -> tuple[DataFrame, int]:
    """Validate a table's records and return them with the count of non-header records.

    The records are materialized in a scratch table so that they are only parsed once.
    """
    input_dir = SharedPath(spark, delivery)
    formats = [fmt for fmt in RAW_FORMATS if (input_dir / f"{name}.{fmt}").exists()]
    if len(formats) != 1:
        raise SchemaError(
            f"table '{name}' must be delivered as either {name}.csv or {name}.json"
        )
    is_header = col("verdict") == HEADER
    with scratch_scope() as retain:
        records, metrics = materialize_measuring(
            read_and_validate_records(
                spark, f"{delivery}/{name}.{formats[0]}", formats[0], STORE_TABLES[name]
            ),
            records=count_if(~is_header),
        )
        retain(records)
    if formats == ["csv"]:
        files = records.groupBy("file").agg(bool_or(is_header).alias("has_header"))
        if missing_header := files.filter("NOT has_header").first():
            columns = ",".join(STORE_TABLES[name].names)
            raise SchemaError(
                f"table '{name}': {missing_header.file} lacks the header {columns}"
            )
    return records, metrics["records"]


def _compute_table_stats(name: str, table: DataFrame) -> DataFrame:
    null_count = sum(count_if(isnull(column)) for column in table.columns)
    string_cols = [column for column, dtype in table.dtypes if dtype == "string"]
    text_bytes = sum(
        (zero_if_null(F.sum(octet_length(column))) for column in string_cols), lit(0)
    )
    stats_df = table.agg(lit(name), count("*"), null_count, text_bytes)
    return stats_df.toDF("name", "rows", "nulls", "bytes")
