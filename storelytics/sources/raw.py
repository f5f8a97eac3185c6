"""Read raw CSV and JSON files without dropping or altering records, or accepting invalid ones.

By default, Spark's readers round amounts with too many digits, drop the comma in `1,98`, read `""`
as null and ignore trailing content after a JSON object. To avoid this, files are first split into
raw records, and each record's text is then validated against the declared schema.
"""

from __future__ import annotations

import operator
import re
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from storelytics.sources.csv_records import csv_records

RAW_FORMATS = ("csv", "json")
SOUND = "sound"
MALFORMED = "malformed"
MISTYPED = "mistyped"
HEADER = "header"

# An RFC 4180 field: quoted with embedded quotes doubled, or unquoted with no special characters.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_TIMESTAMP_PATTERN = r"[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6}0*)?"
# JSON literals that need no decoding: no escapes, no exponent, and bounded length.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1F]{0,65536}+"'
_SIMPLE_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_SIMPLE_DECIMAL_PATTERN = rf"{_SIMPLE_INTEGER_PATTERN}(?:\.[0-9]{{1,18}}+)?+"


def read_and_validate_records(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read each UTF-8 `record` in a file or directory, with its `file`, `verdict` and typed `row`.

    A record is `malformed` unless it is one JSON object on a line, or a CSV record with exactly the
    schema's number of fields. It is `mistyped` if a value can't be cast losslessly to its column's
    type. A CSV record that lists the column names in order is a `header`, and blank lines are
    skipped. Only valid (`sound`) records have a `row`, and only the others retain their raw text.

    Empty CSV fields and missing JSON fields are null, while `""` is an empty string. JSON fields
    not in the schema are ignored. A record that isn't valid UTF-8 is malformed. Large files in
    either format are read in parallel, unless their compression codec isn't splittable.
    """
    parse_records = {"csv": _parse_csv_records, "json": _parse_json_records}[
        file_format
    ]
    raw_values = [get("texts", index) for index in range(len(schema))]
    cast_exprs = [
        _try_cast_exact(text, field.dataType).alias(field.name)
        for text, field in zip(raw_values, schema)
    ]
    typed_values = [col("row")[name] for name in schema.names]
    cast_failures = [
        text.isNotNull() & value.isNull()
        for text, value in zip(raw_values, typed_values)
    ]
    status = coalesce(
        "verdict", when(reduce(operator.or_, cast_failures), MISTYPED).otherwise(SOUND)
    )
    is_valid = col("verdict") == SOUND
    return (
        parse_records(spark, location, schema)
        .withColumn("row", struct(*cast_exprs))
        .withColumn("verdict", status)
        .select(
            "file",
            "verdict",
            when(~is_valid, col("record")).alias("record"),
            when(is_valid, col("row")).alias("row"),
        )
    )


def _parse_csv_records(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    record, names = col("record"), schema.names

    def unquote_field(field: Column) -> Column:
        content = field.substr(lit(2), length(field) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CSV_FIELD}),"), 1)
    is_well_formed = record.rlike(
        rf"\A(?:{_CSV_FIELD},){{{len(names) - 1}}}{_CSV_FIELD}\z"
    )
    is_header = record.rlike(
        r"(?i)\A" + ",".join(f'"?{name}"?' for name in names) + r"\z"
    )
    is_malformed = ~(is_valid_utf8(record) & is_well_formed)
    return (
        csv_records(spark, location)
        .withColumn("fields", fields)
        .withColumn(
            "texts",
            array(*[unquote_field(get("fields", n)) for n in range(len(names))]),
        )
        .withColumn("verdict", when(is_malformed, MALFORMED).when(is_header, HEADER))
        .withColumn("record", make_valid_utf8(record))
    )


def _parse_json_records(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Parse simple objects with a regex fast path, falling back to the slower full JSON parser."""
    line = col("value")
    is_simple = size("fields") > 1
    # The line is wrapped in an array, so requiring a single element rejects trailing content.
    is_parsed_object = (
        line.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
        & isnotnull("parsed")
        & try_variant_get("parsed", "$[1]", "variant").isNull()
    )
    is_object = is_valid_utf8(line) & (is_simple | is_parsed_object)

    def extract_field(index: int, name: str) -> Column:
        field = get("fields", index)
        simple_value = when(field != "", replace(field, lit('"')))
        parsed_value = try_variant_get("parsed", f"$[0].{name}", "string")
        return when(is_simple, simple_value).otherwise(parsed_value)

    # Input lines contain no newlines, so only those that match the pattern are split.
    replacement = "".join(f"\n${index + 1}" for index in range(len(schema)))
    parsed = try_parse_json(concat(lit("["), line, lit("]")))
    return (
        spark.read.text(location)
        .filter(line.startswith("{") | line.rlike(r"\S"))
        .select(col("_metadata.file_path").alias("file"), line)
        .withColumn(
            "fields",
            split(
                regexp_replace(line, _simple_object_pattern(schema), replacement), "\n"
            ),
        )
        .withColumn("parsed", when(~is_simple, parsed))
        .select(
            "file",
            make_valid_utf8(line).alias("record"),
            array(*starmap(extract_field, enumerate(schema.names, start=1))).alias(
                "texts"
            ),
            when(~is_object, MALFORMED).alias("verdict"),
        )
    )


def _simple_object_pattern(schema: StructType) -> str:
    """Build a regex for simple JSON objects, with an optional group per column in schema order."""

    def build_field_pattern(field: StructField) -> str:
        alternatives = [_SIMPLE_STRING_PATTERN]
        if isinstance(field.dataType, IntegralType):
            alternatives.insert(0, _SIMPLE_INTEGER_PATTERN)
        elif isinstance(field.dataType, DecimalType):
            alternatives.insert(0, _SIMPLE_DECIMAL_PATTERN)
        value_pattern = "|".join(alternatives)
        return rf'(?:"{re.escape(field.name)}": *+(?:({value_pattern})|null)(?:, *+(?=")|(?=\}})))?'

    return r"\A\{" + "".join(map(build_field_pattern, schema)) + r"\}\z"


def _try_cast_exact(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if the cast is invalid or lossy."""
    if isinstance(data_type, DecimalType):
        text = when(
            text.rlike(rf"\A-?[0-9]+(\.[0-9]{{0,{data_type.scale}}}0*)?\z"), text
        )
    elif isinstance(data_type, TimestampNTZType):
        text = when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text)
    return text.try_cast(data_type)
