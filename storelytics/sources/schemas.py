"""Table schemas and foreign key definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIMESTAMP = TimestampNTZType()
_PRICE = DecimalType(10, 2)
_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())

CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "country",
    "company",
    "state",
    "postal_code",
    "phone",
    "fax",
)
BILLING_ADDRESS = ("billing_country", "billing_state", "billing_city")
RELEASE_YEAR = StructField("ReleaseYear", _INT)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DETAILS = dict.fromkeys(CUSTOMER_DETAILS, _TEXT)
_ADDRESS = dict.fromkeys(BILLING_ADDRESS, _TEXT)

# Core store tables. The first column of each is its key; invoice lines may contain duplicates.
STORE_TABLES = {
    "store_customer": _schema(customer_id=_ID, **_DETAILS),
    "invoice": _schema(
        invoice_id=_ID,
        customer_id=_ID,
        invoice_date=_TIMESTAMP,
        **_ADDRESS,
        total=_PRICE,
    ),
    "invoice_line": _schema(
        invoice_line_id=_ID,
        invoice_id=_ID,
        track_id=_ID,
        unit_price=_PRICE,
        quantity=_INT,
    ),
    "track": _schema(
        track_id=_ID, name=_TEXT, album_id=_ID, genre_id=_ID, composer=_TEXT
    ),
    "genre": _schema(genre_id=_ID, name=_TEXT),
    "album": _schema(album_id=_ID, title=_TEXT, artist_id=_ID),
    "artist": _schema(artist_id=_ID, name=_TEXT),
    "employee": _schema(employee_id=_ID, name=_TEXT, reports_to=_ID),
}

# Incoming change feeds that have not yet been validated or applied.
CHANGE_TABLES = {
    "invoice_feed": _schema(
        feed_id=_ID,
        invoice_id=_ID,
        customer_id=_ID,
        invoice_date=_TEXT,
        **_ADDRESS,
        total=_TEXT,
    ),
    "customer_edit": _schema(
        edit_id=_ID, customer_id=_ID, edited_at=_TIMESTAMP, **_DETAILS
    ),
    "album_release": _schema(album_id=_ID, release_year=_INT, reported_at=_TIMESTAMP),
}

SCHEMAS = STORE_TABLES | CHANGE_TABLES


def get_primary_key(table: str) -> str:
    """Return the name of a table's primary key column."""
    return SCHEMAS[table].names[0]


@dataclass(frozen=True)
class ForeignKey:
    """A column of `child` that references the key of `parent`. Values may be null or orphaned."""

    child: str
    column: str
    parent: str


INVOICE_CUSTOMER = ForeignKey("invoice", "customer_id", "store_customer")
LINE_INVOICE = ForeignKey("invoice_line", "invoice_id", "invoice")
LINE_TRACK = ForeignKey("invoice_line", "track_id", "track")
TRACK_ALBUM = ForeignKey("track", "album_id", "album")
TRACK_GENRE = ForeignKey("track", "genre_id", "genre")
ALBUM_ARTIST = ForeignKey("album", "artist_id", "artist")
EMPLOYEE_MANAGER = ForeignKey("employee", "reports_to", "employee")
FOREIGN_KEYS = (
    INVOICE_CUSTOMER,
    LINE_INVOICE,
    LINE_TRACK,
    TRACK_ALBUM,
    TRACK_GENRE,
    ALBUM_ARTIST,
    EMPLOYEE_MANAGER,
)


class SchemaError(ValueError):
    """A table is missing or does not match its declared schema."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise unless `actual_schema` has every declared column, in a type that casts losslessly."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column '{field.name}' is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column '{field.name}' is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"table '{table}': " + "; ".join(errors))


def _can_upcast(source: DataType, target: DataType) -> bool:
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) <= _INTEGERS_BY_WIDTH.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return source == target
