"""Collation-aware filtering, grouping and sorting of report labels.

Reports filter with `in_market`, group after `normalize_labels`, and break ties by `Store.text_key`.
Normalization maps all strings that compare equal to one canonical spelling, so aggregations,
windows and joins can use binary comparison, and all reports of a store spell a country or an artist
the same way. Under the exact collation, none of this changes the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    first,
    lit,
    lpad,
    substr,
    xxhash64,
)

from storelytics.functions.text import EXACT
from storelytics.operators.ranking import with_row_numbers
from storelytics.operators.skew import lookup_join
from storelytics.sources.schemas import BILLING_ADDRESS
from storelytics.sources.scratch import materialize
from storelytics.sources.store import Store

# Source table and column for each label that reports group by.
LABELS = {
    "country": ("store_customer", "country"),
    **{name: ("invoice", name) for name in BILLING_ADDRESS},
    "genre_name": ("genre", "name"),
    "artist_name": ("artist", "name"),
    "album_title": ("album", "title"),
}
_PREFIX_DIGITS = 19


def in_market(store: Store, market: str) -> Column:
    """Test whether `country` equals `market`. A null country gives null, even when negated."""
    return store.text_key("country") == store.text_key(lit(market))


def normalize_labels(store: Store, rows: DataFrame, *labels: str) -> DataFrame:
    """Replace values in the given `LABELS` columns with their canonical spelling."""
    if store.collation == EXACT:
        return rows
    for label in labels:
        hashed = rows.withColumn("_spread", xxhash64(*rows.columns))
        joined = lookup_join(
            hashed, spelling_variants(store, label), label, "_spread", "left"
        )
        rows = joined.withColumn(label, coalesce("_standard", label)).select(
            rows.columns
        )
    return rows


def spelling_variants(store: Store, label: str) -> DataFrame:
    """Return a lookup table from a label's non-canonical spellings to their canonical form.

    Among spellings that compare equal, the most frequent is canonical, with ties going to the
    smallest. Only distinct spellings are compared, once per store, and only non-canonical ones are
    kept, so the table is usually small enough to broadcast.
    """
    if (spelling_variants, label) not in store.derived:
        table, column = LABELS[label]
        spelling_counts = store[table].groupBy(col(column).alias(label)).count()
        window = Window.partitionBy(store.text_key(label)).orderBy(desc("count"), label)
        mapping = spelling_counts.select(
            label, first(label).over(window).alias("_standard")
        )
        variants = materialize(mapping.filter(col(label) != col("_standard")))
        store.derived[spelling_variants, label] = variants
    return store.derived[spelling_variants, label]


def with_sort_prefix(store: Store, names: DataFrame) -> DataFrame:
    """Return ids and normalized labels, rank-prefixed so binary order matches collation order."""
    id_column, label = names.columns
    names = normalize_labels(store, names.dropna(), label)
    sort_keys = names.select(label).distinct().withColumn("_key", store.text_key(label))
    ranks = materialize(with_row_numbers(sort_keys, ["_key"], "_place").drop("_key"))
    prefixed = concat(lpad(col("_place").cast("string"), _PREFIX_DIGITS, "0"), label)
    return materialize(
        lookup_join(names, ranks, label, id_column).select(
            id_column, prefixed.alias(label)
        )
    )


def strip_sort_prefix(label: str) -> Column:
    """Remove the rank prefix added by `with_sort_prefix`."""
    return substr(label, lit(_PREFIX_DIGITS + 1))
