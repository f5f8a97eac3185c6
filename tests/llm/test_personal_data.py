"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from storelytics.llm.personal_data import (
    IBAN_COUNTRIES_BY_LENGTH,
    find_personal_data,
    redact,
)
from storelytics.llm.queries import personal_data_spans
from tests.llm.texts import documents, clashing_columns_preserved, records, table
from tests.support import collect_multiset, explain_plan


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    reversed_digits = digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(digits(match)) <= 15,
    ),
}


def base_result(doc_id, text) -> tuple:
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, sample, tmp_path):
    rng = random.Random(6)
    parts = [
        "a@b.c",
        "x",
        "@",
        ".",
        "_",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3.4",
        "\n",
    ]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-0199", "🎵", "é", "99999999999", "﻿"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)),
    ]
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    rows += [(None, text) for text in texts] + rows[:5]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", explain_plan(result_df))
    actual = collect_multiset(result_df.toArrow().drop(["spans", "score"]))
    assert sorted(actual.elements(), key=str) == sorted(
        (base_result(*row) for row in rows), key=str
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111-1111-1111-1111": ("<CARD>", [0.7]),
        "4111-1111-1111-1112": ("4111-1111-1111-1112", []),
        "🎵 VISA 4111111111111111 é": ("🎵 VISA <CARD> é", [1.0]),
        "version 10.0.0.1": ("version <IP>", [0.4]),
        "to GB82 WEST 1234 5698 7654 32.": ("to <IBAN>.", [0.7]),
        "to GB83 WEST 1234 5698 7654 32.": ("to GB83 WEST 1234 5698 7654 32.", []),
        "amex 3782 822463 10005": ("amex <SHORT_CARD>", [0.6]),
        "3782 822463 10005": ("3782 822463 10005", []),
        "SSN 123-45-6789 or 000-12-3456": ("SSN <SSN> or 000-12-3456", [0.6]),
        "(555) 010-0199 is my phone": ("<LOCAL_PHONE> is my phone", [0.5]),
        "call +1 (555) 010-0199": ("call <PHONE>", [0.9]),
        "﻿a@10.0.0.1 b@example.com": ("﻿<EMAIL> <EMAIL>", [0.8, 0.8, 0.6]),
        "a" * 300_000
        + " "
        + "1 " * 150_000: ("a" * 300_000 + " " + "1 " * 150_000, []),
        "é a@example.com" * 5000: ("é <EMAIL>" * 5000, [0.8] * 5000),
        "": ("", []),
        None: (None, []),
    }
    actual = find_personal_data(documents(spark, enumerate(cases)))
    actual = records(
        actual.withColumn("masked", redact(actual["text"], actual["spans"]))
    )
    assert len(actual) == len(cases) and clashing_columns_preserved(actual)
    for row in actual:
        assert (row["masked"], [span["score"] for span in row["spans"]]) == cases[
            row["text"]
        ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_detects_iban_regardless_of_country_or_trailing_text(spark):
    def make_iban(country: str, length: int) -> str:
        """Build a synthetic IBAN with valid check digits."""
        account = "WEST12345698765432109876543210"[: length - 4]
        number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
        return f"{country}{98 - number % 97:02d}{account}"

    ibans = [
        make_iban(code, length)
        for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
        for code in codes.split()
    ]
    ibans += [" ".join(re.findall(".{1,4}", iban)) for iban in ibans]
    suffixes = "", " BIC ABCDEFGH", " EUR 20", "."
    cases = [(iban, suffix) for iban in ibans for suffix in suffixes]
    cases.append((make_iban("ZZ", 26), " is unlisted"))
    rows = [(len(iban), f"To {iban}{suffix}") for iban, suffix in cases]
    for row in records(find_personal_data(documents(spark, rows))):
        spans = [
            (span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] == "iban"
        ]
        assert spans == [(3, 3 + row["doc_id"])], row["text"]
