"""Helpers for building row-level expressions from native Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` or its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(n log n). `combine` must be associative."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, index: when(index < stride, total).otherwise(
                combine(get(totals, index - stride), total)
            ),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return let(values, scan)
