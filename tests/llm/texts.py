"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storelytics.operators.frames import create_small_df

SYLLABLES = (
    "ba be da do fe fi ga go ka ku la li mo na ne pa ri ro sa su té to vi zü".split()
)
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "lines",
    "kept",
    "words",
    "place",
    "first_key",
    "rest",
    "term",
    "a.b",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random words, grouped into eight-word sentences."""
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    ).coalesce(2)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def clashing_columns_preserved(rows: list[dict]) -> bool:
    """Return whether the `CLASHING_COLUMNS` values are unchanged in every row."""
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def edit_distance(left, right) -> int:
    """Compute the Levenshtein distance between any two sequences by dynamic programming."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
