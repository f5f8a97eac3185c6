"""Column expressions for money, dates and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    lit,
    nullif,
    when,
)

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace nulls with zero."""
    return coalesce(col, lit(0))


def bitmask_for(col: ColumnOrName, values: list) -> Column:
    """Return `1 << index` for the value's index in `values` (at most 63 items), or 0 if absent."""
    if not values:
        return lit(0)
    position = nullif(array_position(lit(values), column(col)), lit(0))
    return zero_if_null(
        call_function("shiftleft", lit(1).cast("long"), position.cast("int") - 1)
    )
