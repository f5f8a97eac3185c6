"""Foreign key joins between the store's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelytics.operators.skew import SaltPlan, detect_hot_keys, lookup_join
from storelytics.session import fits_broadcast
from storelytics.sources.schemas import FOREIGN_KEYS, ForeignKey, get_primary_key
from storelytics.sources.store import Store


def join_parent(
    store: Store,
    foreign_key: ForeignKey,
    child_df: DataFrame,
    parent_df: DataFrame,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join child rows to parent rows on a foreign key.

    Foreign keys are prone to skew: a single promoted at checkout on a tenth of all lines, or a guest
    account with millions of invoices. Unless the parent table is small enough to broadcast, hot keys
    are salted by `spread_by`, which defaults to the child's primary key. Hot keys are detected once
    per store and child table.
    """
    parent_table = store[foreign_key.parent]
    if fits_broadcast(
        parent_table.select(
            [name for name in parent_table.columns if name in parent_df.columns]
        )
    ):
        return child_df.join(parent_df, foreign_key.column, how)
    spread_by = spread_by or get_primary_key(foreign_key.child)
    return lookup_join(
        child_df,
        parent_df,
        foreign_key.column,
        spread_by,
        how,
        get_foreign_key_salt_plan(store, foreign_key),
    )


def get_foreign_key_salt_plan(store: Store, foreign_key: ForeignKey) -> SaltPlan:
    """Return the number of salt buckets for each hot value of a foreign key."""
    if foreign_key not in store.derived:
        child_fks = [fk for fk in FOREIGN_KEYS if fk.child == foreign_key.child]
        sample, size = store.excerpt(foreign_key.child)
        salt_plans = detect_hot_keys(
            sample, *[fk.column for fk in child_fks], size=size
        )
        store.derived.update(zip(child_fks, salt_plans))
    return store.derived[foreign_key]
