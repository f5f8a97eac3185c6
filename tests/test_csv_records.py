"""Test that CSV records do not depend on Spark's input split boundaries. All data is synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from storelytics import SchemaError
from storelytics.sources.csv_records import csv_records
from tests.support import session_settings


def use_split_size(spark, split_bytes: int):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    return session_settings(spark, settings)


def read_sequentially(text: str) -> list[tuple[int, str]]:
    """Return numbered, non-empty records parsed sequentially with Python's CSV reader."""
    lines = io.StringIO(text, newline="\n").readlines()
    reader = csv.reader(lines)
    end_lines = [reader.line_num for _ in reader]
    raw_records = [
        "".join(lines[start:end]) for start, end in zip([0, *end_lines], end_lines)
    ]
    records = [text.removesuffix("\n").removesuffix("\r") for text in raw_records]
    return [
        (number, record) for number, record in enumerate(records, start=1) if record
    ]


def read_in_parallel(spark, location: Path) -> list[tuple[str, int, str]]:
    rows = csv_records(spark, str(location)).collect()
    return sorted((Path(row.file).name, row.number, row.record) for row in rows)


@pytest.mark.parametrize("split_bytes", [7, 61, 1 << 20])
def test_parallel_read_matches_sequential_for_mixed_quotes_and_newlines(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = ['"', '"', '""', ',"', ",", "\n", "\n", "\r\n", "a", "é🎵"]
    texts = {f"{n}.csv": "".join(rng.choices(tokens, k=400)) for n in range(4)}
    texts |= {"long.csv": '1,"' + "plain\n" * 40 + '"\n2,x'}
    texts |= {"empty.csv": "", "open.csv": 'a\n"b\nc'}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, *record)
        for name in sorted(texts)
        for record in read_sequentially(texts[name])
    ]
    with use_split_size(spark, split_bytes):
        assert read_in_parallel(spark, tmp_path) == expected


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'1,"x\r\ny"\r\n2,z\r\n'))
    actual = read_in_parallel(spark, tmp_path)
    assert actual == [("a.csv.gz", 1, '1,"x\r\ny"'), ("a.csv.gz", 2, "2,z")]


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert read_in_parallel(spark, tmp_path) == []


def test_oversized_record_from_unclosed_quote_raises_with_location(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("storelytics.sources.csv_records.MAX_RECORD_BYTES", 500)
    (tmp_path / "a.csv").write_text("1,x\n" * 200 + '2,"y\n' + "3,z\n" * 200)
    with use_split_size(spark, 64), pytest.raises(
        SchemaError, match="record 201 of .*a.csv"
    ):
        csv_records(spark, str(tmp_path))
