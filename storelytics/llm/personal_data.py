"""Detect and redact personal data (PII) using native Spark functions, without a shuffle.

For each PII type, a regex finds candidate spans, a validator filters them, and nearby context words
raise or lower their score.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from storelytics.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """A PII rule: regex `pattern`, `confirm` validator, base `score` and boosting `context`."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN, in uppercase and without spaces, has valid check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        as_digit = remainder * 10 + code - ord("0")
        as_letter = remainder * 100 + code - ord("A") + 10
        return when(code <= ord("9"), as_digit).otherwise(as_letter) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & passes_luhn(digits)

    return lambda match: let(_extract_digits(match), is_valid)


def _is_ip(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return F.length(iban).between(15, 34) & passes_mod97(iban)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Match each country's exact IBAN length to avoid consuming a following uppercase word.
_IBAN_PATTERNS = [
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
] + ["[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "credit",
    "debit",
    "mastercard",
    "payment",
    "visa",
)
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# The lookbehinds and possessive quantifiers in the first three patterns don't change what they
# match. They keep matching linear and avoid stack overflows on very long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.8,
        ("contact", "email", "mail", "mailto", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        ("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, _PHONE_CONTEXT_WORDS
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        _is_iban,
        0.7,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][ -])\b[3-6](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.4,
) -> DataFrame:
    """Add a `spans` column with the PII detected in each document's text.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `score`. Spans are
    ordered by recognizer and then by start. Each recognizer takes leftmost non-overlapping matches
    and doesn't rescan a match that fails validation; spans of different kinds may overlap. A null
    or empty text has no spans, and an empty input yields no rows.

    At the default `min_score`, validated spans from the first five recognizers are always kept,
    while the lower-confidence recognizers need a context word nearby.
    """
    text = coalesce("text", lit(""))
    spans = concat(*[_find_spans(text, recognizer) for recognizer in recognizers])
    return documents.withColumn(
        "spans", F.filter(spans, lambda span: span.score >= min_score)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, like `<EMAIL>`. A null text stays null.

    Overlapping spans share the placeholder of the earliest span, with ties going to the longest.
    """

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("<"), upper(span.kind), lit(">"))
            return when(
                span.start >= start,
                concat(_slice_utf32(utf32, start, span.start), placeholder),
            )

        suffix = substr(text, coalesce(array_max(max_ends), lit(0)) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def to_sort_key(span: Column) -> Column:
        return struct(
            span.start.alias("start"),
            (-span.end).alias("minus_end"),
            span.kind.alias("kind"),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            transform(sorted_spans, lambda span: -span.minus_end), greatest
        )
        return let(
            _encode_utf32(text),
            lambda utf32: let(
                max_ends, lambda ends: rebuild_text(utf32, sorted_spans, ends)
            ),
        )

    return let(sort_array(transform(spans, to_sort_key)), redact_sorted)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    def add_end_offsets(matches: Column) -> Column:
        """Pair each match with its end offset, the cumulative length of the matches and gaps."""
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return zip_with(
            matches,
            prefix_scan(lengths, operator.add),
            lambda match, end: struct(match.alias("match"), end.alias("end")),
        )

    def score_match(utf32: Column, hit: Column) -> Column:
        start = hit.end - F.length(hit.match)
        before = _slice_utf32(utf32, greatest(start - CONTEXT_CHARS, lit(0)), start)
        context = concat_ws(
            " ", before, _slice_utf32(utf32, hit.end, hit.end + CONTEXT_CHARS)
        )
        score = let(context, lambda context_text: _score(context_text, recognizer))
        return struct(lit(recognizer.kind), start, hit.end, score)

    def build_spans(matches: Column) -> Column:
        valid_hits = F.filter(
            add_end_offsets(matches), lambda hit: recognizer.confirm(hit.match)
        )
        result = let(
            _encode_utf32(text),
            lambda utf32: transform(valid_hits, lambda hit: score_match(utf32, hit)),
        )
        return when(size(matches) > 0, result.cast(_SPANS_TYPE)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans)


def _score(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(map(re.escape, words))
        return (
            context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")
            if words
            else lit(0)
        )

    boosted = recognizer.score + CONTEXT_BONUS * contains_any(recognizer.context)
    return F.round(
        least(
            boosted - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS), lit(1.0)
        ),
        6,
    )


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so it can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
    segment = utf32.substr(4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")
