"""Test edge cases of the rounding, date and text expressions."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import DecimalType

from storelytics.functions.dates import subtract_months
from storelytics.functions.money import ratio
from storelytics.functions.text import (
    fold,
    name_key,
    parse_amount,
    parse_timestamp,
    phone_key,
)
from tests.support import collect_rows


def apply(spark, function, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", function("value").alias("result"))))


@pytest.mark.parametrize("places", [2, 6])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, places):
    rng = random.Random(0)
    cents = [(201, 200), (-201, 200), (201, -200), (230_000, 16_000), (0, 5)]
    # Quotients just below the midpoint, where double rounding would incorrectly round up.
    cents += [(10**20 * 1005 - 1, 10**23), (10**16 * 10_000_005 - 1, 10**23)]
    cents += [
        (rng.randint(-(10**15), 10**15), rng.randint(1, 10**digits))
        for digits in range(20)
    ]
    pairs = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    df = spark.createDataFrame(pairs, "a decimal(24,2), b decimal(24,2)")
    for a, b, actual in collect_rows(
        df.withColumn("q", ratio("a", "b", DecimalType(24, places)))
    ):
        exact = Fraction(a) / Fraction(b) * 10**places
        magnitude = math.floor(abs(exact) + Fraction(1, 2))
        assert actual.scaleb(places) == (magnitude if exact > 0 else -magnitude)


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "a long, b long")
    assert collect_rows(df.select(ratio("a", "b"))) == [(None,)] * 3


def test_subtract_months_clamps_day_and_preserves_time(spark):
    expected = {
        datetime(2024, 5, 31, 21, 30): datetime(2024, 2, 29, 21, 30),
        datetime(2023, 5, 31): datetime(2023, 2, 28),
        datetime(2024, 6, 10, 2, 30): datetime(2024, 3, 10, 2, 30),
    }
    actual = apply(
        spark, lambda value: subtract_months(value, 3), expected, "timestamp_ntz"
    )
    assert actual == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            fold,
            {
                "ÅSH": "ash",
                "Åsh ": "ash ",
                "İ": "i",
                "ΟΔΌΣ": "οδος",
                "ß": "ß",
                None: None,
            },
        ),
        (fold, {None: None}),
        (name_key, {" Åsh ": "åsh", "\tAsh": "\tash", "ΟΔΟΣ": "οδος", "  ": None}),
        (phone_key, {"+1 (555) 01": "155501", "Missing": None, "١٢": None}),
        (
            parse_amount,
            {"-9.9": Decimal("-9.9"), "99999999.99": Decimal("99999999.99")}
            | dict.fromkeys(["", "1\n", " 1", "1.", "1.234", "1e3", "123456789", "١٢"]),
        ),
        (
            parse_timestamp,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
            | dict.fromkeys(["2023-02-29 10:00:00", "2024-01-01 24:00:00"])
            | dict.fromkeys(
                ["2024-01-01 10:00:00\n", "2024-01-01T10:00:00", "2024-01-01"]
            ),
        ),
    ],
)
def test_text_functions(spark, function, expected):
    # The malformed values and phone numbers are synthetic test data.
    assert apply(spark, function, expected) == expected
