"""Tests for lossless raw file ingestion. All records are synthetic, some deliberately invalid."""

import csv
import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from storelytics import SchemaError, Store
from storelytics.cli import main
from storelytics.jobs.ingest import ingest_store
from storelytics.sources.raw import read_and_validate_records
from storelytics.sources.schemas import STORE_TABLES
from tests.stores import Tables, random_dirty_store
from tests.support import collect_multiset, collect_rows, stopping_at_publication


def deliver(folder, tables: Tables, json_tables=("invoice_line", "artist")) -> str:
    """Write tables as JSON Lines or CSV (with CRLF line endings) using the standard library."""
    folder.mkdir()
    for name, schema in STORE_TABLES.items():
        rows = tables.get(name, [])
        if name in json_tables:
            lines = [
                json.dumps(dict(zip(schema.names, row)), default=str) + "\n"
                for row in rows
            ]
            (folder / f"{name}.json").write_text("".join(lines))
        else:
            with open(
                folder / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
            ) as file:
                csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
                    [schema.names, *rows]
                )
    return str(folder)


def validate_content(spark, path, content: bytes, table_name: str) -> list[tuple]:
    path.write_bytes(content)
    records = read_and_validate_records(
        spark, str(path), path.suffix[1:], STORE_TABLES[table_name]
    ).collect()
    return [(row.verdict, row.record or tuple(row.row)) for row in records]


def test_rerun_after_interruption_ingests_all_values_losslessly(spark, tmp_path):
    tables = random_dirty_store(seed=3)
    edge_cases = [
        "\x00",
        "￿",
        "\r",
        '"',
        "\\",
        '\\"',
        "null",
        "\n\n",
        " \t",
        'long, "and"\n' * 200_000,
    ]
    for name in ("genre", "artist"):
        tables[name] += list(enumerate(edge_cases, start=100))
    raw_dir = deliver(tmp_path / "raw", tables)
    output = str(tmp_path / "store")
    with open(f"{raw_dir}/album.csv", "a") as file:
        file.write('x7,"two\nlines",1\n8,"t",1,x\n')

    with stopping_at_publication(5):
        ingest_store(spark, raw_dir, output)
    summary_df = ingest_store(
        spark, raw_dir, output, announced={"album": len(tables["album"]) + 2}
    )
    store = Store.from_folder(spark, output)
    for name, *counts in collect_rows(summary_df):
        assert collect_multiset(store[name]) == Counter(tables[name])
        values = [value for row in tables[name] for value in row]
        text_bytes = sum(
            len(value.encode()) for value in values if isinstance(value, str)
        )
        assert counts == [
            len(tables[name]),
            *[name == "album"] * 2,
            values.count(None),
            text_bytes,
        ]
    assert collect_multiset(
        spark.read.parquet(f"{output}/quarantine").drop("file")
    ) == {
        ("album", "mistyped", 'x7,"two\nlines",1'): 1,
        ("album", "malformed", '8,"t",1,x'): 1,
    }


def test_csv_records_are_validated_from_raw_text(spark, tmp_path):
    malformed = ["1,2,3", "1,2,3,4,5,", "alone", '1,2,3,"4"4,5', '1,2,3,4"4,5']
    mistyped = [
        '1,2,3,"1,98",1',
        "1,2,3,1.234,1",
        "1,2,3,123456789,1",
        "1,2,3,NaN,1",
        '1,"",3,1,1',
    ]
    mistyped += ["1.5,2,3,1,1", "1,2,3,1,2147483648", "9223372036854775808,2,3,1,1"]
    header = ",".join(STORE_TABLES["invoice_line"].names).upper()
    lines = [header, *malformed, "", *mistyped, '"-1",,,0.500,', '1,2,3,4,"cut off']
    assert validate_content(
        spark, tmp_path / "lines.csv", "\n".join(lines).encode(), "invoice_line"
    ) == [
        ("header", header),
        *[("malformed", line) for line in malformed],
        *[("mistyped", line) for line in mistyped],
        ("sound", (-1, None, None, Decimal("0.50"), None)),
        ("malformed", lines[-1]),
    ]


def test_non_utf8_csv_records_are_malformed(spark, tmp_path):
    content = "1,Forró\r\n2,Rock\r\n3,Axé music\n".encode("latin-1")
    verdicts = [
        verdict
        for verdict, _ in validate_content(
            spark, tmp_path / "genres.csv", content, "genre"
        )
    ]
    assert verdicts == ["malformed", "sound", "malformed"]


def test_json_records_are_validated_from_raw_text(spark, tmp_path):
    malformed = [
        '{"total": 1',
        "{}{}",
        "{},{}",
        "{} x",
        "[{}]",
        "7",
        "null",
        '{"a": 1, "a": 2}',
    ]
    mistyped = [
        '{"invoice_id": "x1"}',
        '{"invoice_id": true}',
        '{"total": 0.999}',
        '{"total": []}',
    ]
    invalid_timestamps = (
        "2023-02-29 10:00:00",
        "2024-01-01T10:00:00Z",
        "2024",
        "2024-01-01 10:00:00.1234567",
    )
    mistyped += [
        f'{{"invoice_date": "{timestamp}"}}' for timestamp in invalid_timestamps
    ]
    valid_record = '{"total": 99999999.90, "invoice_date": "2024-03-10T02:30:00.5",'
    valid_record += ' "billing_city": "", "unknown": 1}'
    content = (
        "\n".join([*malformed, " ", *mistyped, valid_record]).encode()
        + b'\n{"x": "\xff"}'
    )
    invoice_date = datetime(2024, 3, 10, 2, 30, 0, 500_000)
    assert validate_content(spark, tmp_path / "invoices.json", content, "invoice") == [
        *[("malformed", line) for line in malformed],
        *[("mistyped", line) for line in mistyped],
        ("sound", (None, None, invoice_date, None, None, "", Decimal("99999999.90"))),
        ("malformed", '{"x": "�"}'),
    ]


def test_json_fast_path_skips_full_parser(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "try_parse_json", lambda text: lit(None).cast("variant"))
    content = (
        b'{"invoice_id":7,"total":1.50}\n{"customer_id": null, "billing_city": ""}'
    )
    assert validate_content(spark, tmp_path / "invoices.json", content, "invoice") == [
        ("sound", (7, None, None, None, None, None, Decimal("1.50"))),
        ("sound", (None, None, None, None, None, "", None)),
    ]


def test_json_fast_path_matches_full_parser(spark, tmp_path):
    values = "0 -0 01 +1 1. 1.0 1.50 1.505 -0.00 100.000 1e2 null true nul".split()
    values += [
        "9" * 18,
        "9" * 19,
        '""',
        '"7"',
        '" 7"',
        '"null"',
        '"$1, é}"',
        '"a\\"b"',
        '"a\tb"',
    ]
    values += ['"2024-01-01 10:00:00"', "1,", '1,"total":2', '1"total":2', "1}", ""]
    lines = [
        f'{{"{name}":{value}}}'
        for name in STORE_TABLES["invoice"].names
        for value in values
    ]

    def validate_lines(filename: str, indent: str) -> list[tuple]:
        content = "\n".join(indent + line for line in lines).encode()
        results = validate_content(spark, tmp_path / filename, content, "invoice")
        return [
            (verdict, row if verdict == "sound" else None) for verdict, row in results
        ]

    # Leading whitespace forces a record through the full parser.
    assert validate_lines("plain.json", "") == validate_lines("indented.json", " ")


def test_invalid_input_is_rejected_before_any_write(spark, tmp_path, capsys):
    raw_dir = deliver(tmp_path / "raw", {"genre": [(1, "Rock")]})
    output = tmp_path / "store"
    with pytest.raises(RuntimeError, match="2 records were announced, 1 delivered"):
        ingest_store(spark, raw_dir, str(output), announced={"genre": 2})
    (tmp_path / "raw/album.csv").write_text("artist_id,title,album_id\n1,Hits,2\n")
    with pytest.raises(SchemaError, match="album.csv lacks the header"):
        ingest_store(spark, raw_dir, str(output))
    with pytest.raises(SystemExit):
        main(["ingest_store", str(tmp_path), "--output", str(output)])
    assert "store_customer.csv" in capsys.readouterr().err and not output.exists()
