"""Cache intermediate tables so that a job running many reports computes them only once."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from storelytics.sources.scratch import materialize
from storelytics.sources.store import Store

Plan = Callable[..., DataFrame]


def shareable(build: Plan) -> Plan:
    """Decorate a plan `build(store, *arguments)` to reuse the store's pinned result, if any."""

    @wraps(build)
    def wrapper(store: Store, *arguments) -> DataFrame:
        cached = store.derived.get((wrapper, *arguments))
        return build(store, *arguments) if cached is None else cached

    return wrapper


def pin(store: Store, plan: Plan, *arguments, rows: DataFrame | None = None) -> None:
    """Materialize a shareable plan's result, or equivalent `rows`, for reuse on this store."""
    result = plan(store, *arguments) if rows is None else rows
    override_plan(store, plan, *arguments, rows=materialize(result, compression="zstd"))


def override_plan(store: Store, plan: Plan, *arguments, rows: DataFrame) -> None:
    """Override a shareable plan on this store with equivalent `rows`, without materializing them."""
    store.derived[(plan, *arguments)] = rows


def is_pinned(store: Store, plan: Plan, *arguments) -> bool:
    """Return whether a shareable plan has been pinned or overridden on this store."""
    return (plan, *arguments) in store.derived
