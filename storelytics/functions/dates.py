"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    floor,
    lit,
    make_date,
    make_ym_interval,
    month,
    pmod,
    size,
    unix_date,
    year,
    zip_with,
)

from storelytics.functions import ColumnOrName, column


def subtract_months(timestamp: ColumnOrName, months: int) -> Column:
    """Subtract calendar months, clamping to the end of the month and preserving the time of day."""
    return column(timestamp) - make_ym_interval(lit(0), lit(months))


def day_number(timestamp: ColumnOrName) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return unix_date(column(timestamp).cast("date"))


def month_number(timestamp: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    month_index = column(month_index)
    return make_date(floor(month_index / 12), pmod(month_index, lit(12)) + 1, lit(1))


def month_name(month_of_year: ColumnOrName) -> Column:
    """Return the full English name for a month from 1 to 12."""
    return date_format(make_date(lit(2000), month_of_year, lit(15)), "MMMM")


def consecutive_differences(sorted_array: ColumnOrName) -> Column:
    """Return the differences between adjacent elements of a sorted, non-empty array."""
    count = size(sorted_array) - 1
    return zip_with(
        F.slice(sorted_array, 1, count),
        F.slice(sorted_array, 2, count),
        lambda x, y: y - x,
    )
