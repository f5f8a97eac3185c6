"""Exact decimal arithmetic, so that sums and ties never depend on partition order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from storelytics.functions import ColumnOrName, column, zero_if_null

MONEY = DecimalType(24, 2)
SHARE = DecimalType(5, 2)
_OPERAND_TYPE = DecimalType(28, 2)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the `MONEY` type used by all reports."""
    return column(amount).cast(MONEY)


def line_revenue() -> Column:
    """Return the revenue of an invoice line, or null if its price or quantity is null."""
    return to_money(F.col("unit_price") * F.col("quantity"))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return to_money(F.sum(amount))


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return to_money(zero_if_null(F.sum(amount)))


def ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, dtype: DecimalType = MONEY
) -> Column:
    """Divide and round once, half away from zero. Return null if the divisor is zero.

    Spark rounds a decimal quotient to an intermediate scale, and double rounding can be off by one
    in the last digit. Subtracting the remainder first truncates the quotient exactly, one digit
    beyond the target scale, so the final cast is the only rounding step.
    """
    scale = dtype.scale + 1
    numer = column(dividend).cast(_OPERAND_TYPE) * 10**scale
    denom = column(divisor).cast(_OPERAND_TYPE)
    truncated = try_divide(numer - try_mod(numer, denom), denom).cast(
        DecimalType(30, 0)
    )
    return (truncated * lit(Decimal(1).scaleb(-scale))).cast(dtype)


def percent(amount: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `amount` as a percentage of `total`. Refunds can make it negative or exceed 100."""
    return ratio(to_money(amount) * 100, total)


def share(count: ColumnOrName, total_count: ColumnOrName) -> Column:
    """Return a subset's count as a percentage of the total count, from 0 to 100."""
    return percent(count, total_count).cast(SHARE)


def rounded_mean(col: ColumnOrName) -> Column:
    """Average the non-null values in a group, rounding once to two decimal places."""
    return ratio(F.sum(col), F.count(col))
