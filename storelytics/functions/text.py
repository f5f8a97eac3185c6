"""Text normalisation for matching, and strict parsing of raw input values."""

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from storelytics.functions import ColumnOrName, column

# Custom collations: EXACT compares raw code points, and FOLDED compares them after applying `fold`.
EXACT, FOLDED = "exact", "folded"

# The only accepted formats. \z is used because $ would allow a trailing newline.
TIMESTAMP_PATTERN = (
    r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
AMOUNT_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, or return null if invalid."""
    return when(
        column(text).rlike(TIMESTAMP_PATTERN), column(text).try_cast("timestamp_ntz")
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal with up to 8 integer and 2 fractional digits; null if invalid."""
    return when(
        column(text).rlike(AMOUNT_PATTERN), column(text).try_cast("decimal(10,2)")
    )


def name_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def phone_key(phone: ColumnOrName) -> Column:
    """Strip non-digit characters from a phone number, returning null if the result is empty."""
    return nullif(regexp_replace(phone, "[^0-9]", ""), lit(""))


def strip_diacritics(value: str) -> str:
    """Apply Unicode NFD normalisation and remove non-spacing marks."""
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


def build_diacritic_map(value: str) -> dict[str, str]:
    """Map composed characters that may occur in variants of `value` to their unaccented forms."""
    folded_value = strip_diacritics(value).casefold()
    chars = map(chr, range(sys.maxunicode + 1))
    base_forms = {
        c: strip_diacritics(c) for c in chars if not unicodedata.is_normalized("NFD", c)
    }
    return {
        c: base for c, base in base_forms.items() if base.casefold() in folded_value
    }


def fold(text: ColumnOrName) -> Column:
    """Strip diacritics and lowercase text for case- and accent-insensitive comparison.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Each distinct value is folded
    once per batch.
    """

    @pandas_udf("string")
    def fold_batch(values: pd.Series) -> pd.Series:
        folded = {
            value: strip_diacritics(value).lower() for value in set(values.dropna())
        }
        return values.map(folded.get)

    return fold_batch(column(text))


def collation_key(text: ColumnOrName, collation: str) -> Column:
    """Return the comparison and sort key for text under `EXACT`, `FOLDED` or a Spark collation."""
    if collation == EXACT:
        return column(text)
    return fold(text) if collation == FOLDED else collate(column(text), collation)
