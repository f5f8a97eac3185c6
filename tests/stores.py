"""Small store datasets for tests. All names, numbers and invalid values are synthetic."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storelytics.sources.schemas import SCHEMAS

Tables = dict[str, list[tuple]]


def add_file(data_dir, table_name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table. Omitted trailing columns default to null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_store(data_dir, tables: Tables) -> str:
    """Write a store dataset to `data_dir`. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def small_store() -> Tables:
    """Return a dataset small enough to verify by hand. The latest invoice is dated 2024-05-31."""
    invoices = [
        (1, 1, "2021-05-31", "USA", "5.00"),
        (2, 1, "2024-05-31", "USA", "3.00"),
        (3, 2, "2024-02-29", "Peru", "7.00"),
        (4, 3, "2024-02-28", "Peru", "4.00"),
        (5, 3, "2024-04-01", "Peru", "1.00"),
        (6, 5, "2021-06-01", None, "1.00"),
        (7, 5, "2022-02-01", None, "1.01"),
    ]
    invoice_lines = [
        (1, 1, 1, "1.00", 3),
        (2, 1, 2, "2.00", 1),
        (3, 2, 3, "3.00", 1),
        (4, 3, 4, "4.00", 1),
        (5, 3, 5, "1.50", 2),
        (6, 4, 1, "1.00", 2),
        (7, 4, 2, "2.00", 1),
        (8, 6, 1, "1.00", 1),
        (9, 7, 1, "1.01", 1),
    ]
    countries = ["USA", "USA", "Peru", "Peru", None]
    return {
        "store_customer": [
            (n, None, None, country) for n, country in enumerate(countries, start=1)
        ],
        "genre": [(1, "Rock"), (2, "Jazz"), (3, "Folk"), (4, "Pop")],
        "artist": [(1, "Ash"), (2, "Birch"), (3, "Ash")],
        "album": [(1, "Hits", 1), (2, "Blue", 2), (3, "Hits", 3)],
        "track": [
            (1, "One", 1, 1, "X"),
            (2, "Two", 2, 2, None),
            (3, "One", 3, 3, ""),
            (4, "Four", None, 4, None),
            (5, "Five", 2, None, "Y"),
        ],
        "employee": [(1, None, None), (2, None, 1)],
        "invoice": [
            (
                n,
                customer_id,
                datetime.fromisoformat(day),
                country,
                None,
                None,
                Decimal(total),
            )
            for n, customer_id, day, country, total in invoices
        ],
        "invoice_line": [
            (*ids, Decimal(price), quantity) for *ids, price, quantity in invoice_lines
        ],
    }


def faulty_small_store() -> Tables:
    """Return `small_store` plus duplicate customers and invoices, invalid lines and orphan rows."""
    duplicate_fields = (1, datetime(2021, 5, 31), "USA", None, None, Decimal(5))
    extra_rows = {
        "store_customer": [
            (6, "Ann", "Lee", None, None, None, "123", "+1 555"),
            (7, " ann", "LEE ", None, None, None, "00000", "1-555"),
            (8, "Ann", "Lee", None, None, None, "123"),
            (9, "Ann", "Lee", None, None, None, "00000"),
        ],
        "track": [(6, "Six", None, 1)],
        "invoice": [
            (8, *duplicate_fields),
            (9, *duplicate_fields),
            (10, 3, datetime(2023, 2, 15), "Peru", None, None, Decimal(20)),
            (11, 77),
            (12, 2, datetime(2024, 3, 10), "Peru", None, None, Decimal(2)),
        ],
        "invoice_line": [
            *[(10, 8, 2, Decimal(2), 1)] * 2,
            (11, 8, 1, Decimal(1), 3),
            (12, 9, 2, Decimal(2), 1),
            (13, 9, 5, Decimal(3), 1),
            (14, 10, 99, None, 1),
            *[(15, 404, 1, Decimal(1), 1)] * 2,
        ],
    }
    return {
        name: rows + extra_rows.get(name, []) for name, rows in small_store().items()
    }


NAMES = [
    "Ash",
    "ash",
    " Ash ",
    "Åsh",
    "Åsh",
    "",
    'a,"b"\\',
    "two\r\nlines",
    "～",
    "🎵",
]
COUNTRIES = ["USA"] * 6 + ["usa", "USA ", "ÚSA", "", "Peru", "Peru", "Chad"]
LATEST_INVOICE_DATE = datetime(2024, 5, 31, 21, 30)
# Lookback cutoffs for 3 months and 1, 2 and 3 years, plus a time in some time zones' DST gap.
BOUNDARY_DATES = [
    datetime(2024, 2, 29, 21, 30),
    *[LATEST_INVOICE_DATE.replace(year=year) for year in (2023, 2022, 2021)],
    datetime(2024, 3, 10, 2, 30),
]
FEED_DATES = [
    "2024-02-29 13:05:00",
    "2024-03-10 02:30:00",
    "1000-01-01 00:00:00",
] * 5 + [
    "9999-12-31 23:59:59",
    "1582-10-10 00:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "0999-01-01 00:00:00",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-01-01",
    "",
]
FEED_TOTALS = ["12.87", "9.9", "10", "-0.5", "-0", "00000007", "99999999.99"] * 3 + [
    *[
        "123456789",
        "1.234",
        "1.",
        ".5",
        "+1",
        "1e3",
        "NaN",
        "1,98",
        " 1",
        "1\n",
        "١٢",
        "",
    ]
]


def random_dirty_store(seed: int, customers: int = 40) -> Tables:
    """Generate a store with nulls, ties, duplicate names and rows, orphans and boundary dates."""
    rng = random.Random(seed)

    def choose(values, null_rate=0.08):
        return None if rng.random() < null_rate else rng.choice(values)

    def generate_ids(count):
        return [-3, 0, 2**62 + 1, 2**62 + 2, *range(1, count - 3)]

    def random_fk(parent_ids):
        """Return a skewed foreign key: about a third are one hot key, and a few are unmatched."""
        return (
            parent_ids[0]
            if rng.random() < 0.3
            else choose([*parent_ids, 777_777], null_rate=0.04)
        )

    def random_timestamp():
        if rng.random() < 0.25:
            return rng.choice(BOUNDARY_DATES) + timedelta(
                seconds=rng.choice([-1, 0, 0, 1])
            )
        age = timedelta(days=rng.randrange(0, 1500, 15), hours=rng.choice([0, 22]))
        return choose([LATEST_INVOICE_DATE - age])

    def random_customer_fields():
        phones = ["555-01", "(555) 01", "555-02", "555-03", "Missing", ""]
        postal_codes = ["00000", "", "01234", "1234", "55501"]
        first_name = choose(NAMES[:6])
        last_name = choose(["Oak", "OAK ", " "])
        contact_fields = [
            choose(values, 0.3)
            for values in (["N/A", ""], NAMES, postal_codes, phones, phones)
        ]
        return first_name, last_name, choose(COUNTRIES), *contact_fields

    def random_address():
        return choose(COUNTRIES), choose(["North", ""], 0.3), choose(NAMES[:3])

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    amounts = [
        Decimal(text) for text in ("0", "0.99", "0.99", "1", "1.01", "-1", "1500.25")
    ]
    customer_ids = generate_ids(customers)
    invoice_ids = generate_ids(customers * 4)
    employee_ids = generate_ids(25)
    genre_ids = generate_ids(7)
    artist_ids = generate_ids(9)
    album_ids = generate_ids(14)
    track_ids = generate_ids(30)
    edit_times = BOUNDARY_DATES[:2]
    return {
        "store_customer": [(n, *random_customer_fields()) for n in customer_ids],
        "invoice": [
            (
                n,
                random_fk(customer_ids),
                random_timestamp(),
                *random_address(),
                choose(amounts),
            )
            for n in invoice_ids
        ]
        + [(555_555, None, LATEST_INVOICE_DATE, *random_address(), None)],
        "invoice_line": with_duplicates(
            [
                (
                    n,
                    random_fk(invoice_ids),
                    random_fk(track_ids),
                    choose(amounts),
                    choose([1, 1, 1, 2, 0, -1]),
                )
                for n in generate_ids(customers * 14)
            ]
        ),
        "track": [
            (
                n,
                choose(NAMES),
                random_fk(album_ids),
                random_fk(genre_ids),
                choose(NAMES, 0.3),
            )
            for n in track_ids
        ],
        "genre": [(n, choose(NAMES, 0.15)) for n in genre_ids],
        "album": [(n, choose(NAMES), random_fk(artist_ids)) for n in album_ids],
        "artist": [(n, choose(NAMES)) for n in artist_ids],
        "employee": [
            (n, choose(NAMES), choose([*employee_ids, 777_777], 0.15))
            for n in employee_ids
        ],
        "invoice_feed": with_duplicates(
            [
                (
                    n,
                    random_fk(generate_ids(customers * 6)),
                    random_fk(customer_ids),
                    choose(FEED_DATES),
                )
                + (*random_address(), choose(FEED_TOTALS))
                for n in generate_ids(customers * 5)
            ]
        ),
        "customer_edit": with_duplicates(
            [
                (
                    n,
                    random_fk(generate_ids(customers + 9)),
                    choose(edit_times, 0.3),
                    *random_customer_fields(),
                )
                for n in generate_ids(70)
            ]
        ),
        "album_release": with_duplicates(
            [
                (
                    random_fk(album_ids),
                    choose([0, 999, 1000, 1999, 2001, 9999, 20015]),
                    choose(edit_times, 0.3),
                )
                for _ in range(30)
            ]
        ),
    }


def read_store(data_dir) -> Tables:
    """Read a store dataset into lists of rows that tests can modify."""
    tables = {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet") for name in SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in t.to_pylist()]
        for name, t in tables.items()
    }
