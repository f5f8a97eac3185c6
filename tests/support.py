"""Test helpers for comparing Spark results with their SQL definitions and with each other."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from storelytics.definitions import load_sql_definitions
from storelytics.sources.files import SharedPath
from storelytics.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each store table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as hashable tuples, rounding floats to 12 significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    return [tuple(map(normalize, row.values())) for row in table.to_pylist()]


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows as a multiset for order-insensitive comparison."""
    return Counter(collect_rows(result))


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that schema and rows match the query's SQL, including row order if it has ORDER BY."""
    sql = load_sql_definitions()[query_name]
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, getattr(f.type, "value_type", f.type)) for f in actual.schema] == [
        (f.name, getattr(f.type, "value_type", f.type)) for f in expected.schema
    ]
    unexpected = collect_multiset(actual) - collect_multiset(expected)
    missing = collect_multiset(expected) - collect_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:5]}, missing {list(missing)[:5]}"
    if re.search("^ORDER BY", sql, re.MULTILINE):
        assert collect_rows(actual) == collect_rows(expected)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_broadcasts(spark: SparkSession):
    """Temporarily disable automatic broadcast joins, which enables hot-key salting."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def explain_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def rows_scanned(executed_df: DataFrame) -> int:
    """Return the number of rows scanned by a collected DataFrame whose plan has no shuffles."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).longMetric("numOutputRows").value()
        for n in range(leaves.size())
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_publication(number: int, after: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before, or after, the job's `number`-th table commit."""
    original_publish = SharedPath.publish_text
    attempts = itertools.count(1)

    def publish_or_crash(path: SharedPath, text: str) -> None:
        attempt = next(attempts)
        if attempt < number or (after and attempt == number):
            original_publish(path, text)
        if attempt >= number:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(SharedPath, "publish_text", publish_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
