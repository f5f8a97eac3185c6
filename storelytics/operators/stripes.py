"""Count item co-occurrences with the stripes pattern, avoiding a row per pair and basket.

A stripe is one item with the array of items it co-occurs with in one basket. Stripes are
partitioned by item; each task counts them with vectorized operations and emits only what the caller
needs, such as the top ten partners. The stripes of a very frequent item are salted into several
slices, whose partial counts are summed afterwards.

Stripes have the columns `item`, `slice`, `slices` and `partners`. The bitmasks `mask` and `masks`
record which set-aside baskets (those counted by bitmask instead of by stripe) contain the item and
each partner; `masks` is omitted if there are none. The optional `appeals` column weights the
partners' counts for ranking.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storelytics.session import shuffle_partitions

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_cooccurrences(
    stripes: DataFrame, min_count: int, k: int | None = None
) -> DataFrame:
    """Return `item`, `partner` and their shared basket count `together`, if at least `min_count`.

    With `k`, the result contains each item's top `k` partners and possibly more.
    """

    def select_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(_PartnerCounts, _align_batches_to_slices(batches)):
            totals = counts.counted + counts.set_aside
            selected = totals >= min_count
            if k is not None:
                selected &= counts.places(selected * totals * counts.appeal) < k
            yield counts.emit(
                selected | counts.partial, counts.counted, counts.set_aside
            )

    return (
        _map_slices(stripes, select_partners, "counted long, set_aside long")
        .groupBy("item", "partner")
        .agg((F.sum("counted") + F.max("set_aside")).alias("together"))
        .filter(col("together") >= min_count)
    )


def count_neighbours(stripes: DataFrame) -> DataFrame:
    """Count each `item`'s distinct `neighbours`, excluding any it shares a set-aside basket with."""

    def count_slice_neighbours(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in map(_PartnerCounts, _align_batches_to_slices(batches)):
            is_new = counts.set_aside == 0
            slice_totals = np.bincount(counts.slice, weights=is_new).astype(np.int64)
            # Emit one total per unsalted item. Slices can overlap, so emit their partners to dedupe.
            selected = is_new & (counts.partial | (counts.places(is_new) == 0))
            yield counts.emit(
                selected, np.where(counts.partial, 1, slice_totals[counts.slice])
            )

    return (
        _map_slices(stripes, count_slice_neighbours, "neighbours long")
        .distinct()
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _map_slices(stripes: DataFrame, map_func, measures_ddl: str) -> DataFrame:
    item_type = stripes.schema["item"].dataType.simpleString()
    return (
        stripes.repartition(shuffle_partitions(stripes.sparkSession), "item", "slice")
        .sortWithinPartitions("item", "slice")
        .mapInArrow(map_func, f"item {item_type}, partner {item_type}, {measures_ddl}")
    )


def _slice_starts(stripes: pa.Table) -> np.ndarray:
    items = stripes["item"]
    slice_ids = stripes["slice"]
    changes = pc.or_(
        pc.not_equal(items[1:], items[:-1]), pc.not_equal(slice_ids[1:], slice_ids[:-1])
    )
    return np.concatenate([[True], changes.to_numpy()])


def _align_batches_to_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no slice spans a batch boundary."""
    pending = []
    for batch in batches:
        stripes = pa.Table.from_batches([*pending, batch])
        last_start = np.flatnonzero(_slice_starts(stripes))[-1]
        if last_start:
            yield stripes.slice(0, last_start)
        pending = stripes.slice(last_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


class _PartnerCounts:
    """Parallel arrays with one entry per slice and partner, ordered by slice, then partner."""

    def __init__(self, stripes: pa.Table):
        is_start = _slice_starts(stripes)
        first_rows = stripes.select(["item", "mask", "slices"]).filter(is_start)
        self._items = first_rows["item"].combine_chunks()

        encoded = (
            pc.list_flatten(stripes["partners"]).combine_chunks().dictionary_encode()
        )
        sort_order = pc.sort_indices(encoded.dictionary)
        self._partners = encoded.dictionary.take(sort_order)
        codes = np.argsort(sort_order.to_numpy())[encoded.indices.to_numpy()]
        num_partners = len(self._partners)
        masks = np.zeros(num_partners, np.int16)
        weights = np.ones(num_partners, np.int64)
        for name, partner_values in (("masks", masks), ("appeals", weights)):
            if name in stripes.column_names:
                partner_values[codes] = pc.list_flatten(stripes[name]).to_numpy()

        lengths = pc.list_value_length(stripes["partners"]).to_numpy()
        flat_indices = (
            np.repeat((np.cumsum(is_start) - 1) * num_partners, lengths) + codes
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        slices, codes = np.divmod(flat_indices, num_partners)
        not_self = (
            codes
            != pc.index_in(self._items, self._partners).fill_null(-1).to_numpy()[slices]
        )

        self.slice = slices[not_self]
        self._codes = codes[not_self]
        self.counted = counts[not_self]
        shared_bits = first_rows["mask"].to_numpy()[self.slice] & masks[self._codes]
        self.set_aside = np.bitwise_count(shared_bits).astype(np.int64)
        self.appeal = weights[self._codes]
        self.partial = (first_rows["slices"].to_numpy() > 1)[self.slice]

    def places(self, score: np.ndarray) -> np.ndarray:
        """Return each entry's 0-based rank in its slice, by score descending, then partner."""
        order = np.argsort(
            self.slice * (int(score.max(initial=0)) + 1) - score, kind="stable"
        )
        sizes = np.bincount(self.slice)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[self.slice]
        return ranks

    def emit(self, selected: np.ndarray, *measures: np.ndarray) -> pa.RecordBatch:
        """Build a record batch of item, partner and measures for the selected entries."""
        columns = [
            self._items.take(self.slice[selected]),
            self._partners.take(self._codes[selected]),
        ]
        columns += [measure[selected] for measure in measures]
        return pa.record_batch(
            columns, names=[str(position) for position in range(len(columns))]
        )
