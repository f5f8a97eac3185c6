"""Item co-occurrence in baskets. All counts are exact and no basket is dropped or truncated.

Generating all pairs in a basket is quadratic, and a shared account can contain the whole catalogue.
Two techniques bound the cost:

- The few largest ("giant") baskets are excluded from pair generation. Each item has a bitmask of
  the giant baskets that contain it, from which their contribution to any count is derived.
- All other baskets are shuffled as bounded-length arrays and aggregated per item, see `stripes`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from storelytics.functions import bitmask_for
from storelytics.operators.frames import run_concurrently
from storelytics.operators.ranking import top_per_group
from storelytics.operators.skew import SaltPlan, lookup_join, get_join_salt_plan
from storelytics.operators.stripes import count_neighbours, count_cooccurrences
from storelytics.session import shuffle_partitions
from storelytics.sources.scratch import materialize, materialize_measuring


def appeal(support_col: str, discount: float) -> Column:
    """Return an integer weight proportional to an item's support to the power of `-discount`."""
    return ceil(2**30 / F.pow(support_col, discount)).cast("int")


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These affect performance only, not results.

    A basket is hashed into blocks of about `block_items` items, a task counts about `slice_stripes`
    stripes of one item at a time, and up to `giants` baskets (at most 15) are handled by bitmask.
    """

    block_items: int = 512
    slice_stripes: int = 16_384
    giants: int = 8


class Baskets:
    """Basket-item memberships, materialized once for reuse.

    `members` has the distinct, non-null pairs of `basket` and `item`, `sizes` each basket's `size`
    and `supports` each item's `support` (its number of baskets). `count` is the total basket count.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        config: PartitionConfig = PartitionConfig(),
    ):
        pairs = rows.filter(isnotnull(basket_col) & isnotnull(item_col)).select(
            basket_col, item_col
        )
        self.members = materialize(pairs.toDF("basket", "item").distinct())
        sizes = self.members.groupBy("basket").agg(count("*").alias("size"))
        supports = self.members.groupBy("item").agg(count("*").alias("support"))
        metric_exprs = {
            "baskets": count("*"),
            "wide": count_if(col("size") > config.block_items),
        }
        (self.sizes, metrics), self.supports = run_concurrently(
            rows.sparkSession,
            [
                partial(materialize_measuring, sizes, **metric_exprs),
                partial(materialize, supports),
            ],
        )
        self.count = metrics["baskets"]
        # A wide basket needs more than one block. Giant baskets are the largest wide baskets.
        self._wide_count = metrics["wide"]
        self._work = config

    def join_by_item(self, members: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join memberships to a lookup table on `item`, salting the most frequent items."""
        return lookup_join(members, lookup, "item", "basket", salting=self._hot_items)

    def join_by_basket(
        self, members: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join memberships to a lookup table on `basket`, salting the largest baskets."""
        return lookup_join(members, lookup, "basket", "item", how, self._hot_baskets)

    def narrow_and_wide(self) -> tuple[DataFrame, DataFrame]:
        """Split the memberships into single-block (narrow) and multi-block (wide) baskets."""
        members = self._members_with_blocks
        return members.filter("blocks = 1"), members.filter("blocks > 1")

    def with_supports(self, pairs: DataFrame) -> DataFrame:
        """Add `support` and `partner_support` to rows with an `item` and a `partner`."""
        pairs = lookup_join(
            pairs, self.supports, "item", "partner", salting=self._hot_items
        )
        partner_supports = self.supports.toDF("partner", "partner_support")
        return lookup_join(
            pairs, partner_supports, "partner", "item", salting=self._hot_items
        )

    def pairs(self, min_count: int) -> DataFrame:
        """Return `item`, `partner` and `together` for pairs in at least `min_count` baskets.

        Each pair appears in both directions.
        """
        # Fewer than min_count giant baskets can't qualify a pair on their own, so skip expanding them.
        return count_cooccurrences(
            self._stripes(min_count, self._giants[: min_count - 1]), min_count
        )

    def top_partners(
        self, k: int, min_count: int = 1, discount: float = 0.0
    ) -> DataFrame:
        """Return each item's `k` most frequent partners, with their rank in `place`.

        Ties are broken by ascending `partner`. With a `discount`, partners are ranked by their
        co-occurrence count times their `appeal` weight.
        """
        pairs = count_cooccurrences(
            self._stripes(min_count, self._giants, discount), min_count, k
        )
        if len(self._giants) >= min_count:
            pairs = (
                pairs.unionByName(self._best_partners_in_giants(k, min_count, discount))
                .groupBy("item", "partner")
                .agg(F.max("together").alias("together"))
            )
        candidates, score = pairs, col("together")
        if discount:
            candidates = self.with_supports(pairs)
            score = score.cast("decimal(20)") * appeal("partner_support", discount)
        top_pairs = top_per_group(candidates, "item", [score.desc(), "partner"], k)
        return top_pairs.select(*pairs.columns, "place")

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (`neighbours`) of each `item` that has any."""
        counts = count_neighbours(self._stripes(1, self._giants))
        if not self._giants:
            return counts
        mask_counts = (
            self._for_each_mask(self._items.groupBy("mask").count(), min_count=1)
            .groupBy("mask")
            .agg((F.sum("count") - 1).alias("neighbours"))
        )
        # Safe to broadcast: there is only one row per mask.
        giant_counts = self._items.join(broadcast(mask_counts), "mask").select(
            "item", "neighbours"
        )
        return (
            counts.union(giant_counts)
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    @cached_property
    def _giants(self) -> list:
        limit = min(self._wide_count, self._work.giants)
        largest = (
            self.sizes.orderBy(desc("size"), "basket").head(limit) if limit else []
        )
        return [row["basket"] for row in largest]

    @cached_property
    def _hot_items(self) -> SaltPlan:
        return get_join_salt_plan(self.members, self.supports, "item")

    @cached_property
    def _hot_baskets(self) -> SaltPlan:
        return get_join_salt_plan(self.members, self.sizes, "basket")

    @cached_property
    def _members_with_blocks(self) -> DataFrame:
        """The memberships, with the number of `blocks` that each basket is split into."""
        if not self._wide_count:
            return self.members.withColumn("blocks", lit(1))
        num_blocks = ceil(col("size") / self._work.block_items).alias("blocks")
        wide_baskets = self.sizes.select("basket", num_blocks).filter("blocks > 1")
        return self.join_by_basket(self.members, wide_baskets, "left").fillna(
            {"blocks": 1}
        )

    @cached_property
    def _items(self) -> DataFrame:
        """Each item's `support`, giant-basket bitmask (`mask`) and number of stripe `slices`."""

        def count_slices(num_stripes: Column) -> Column:
            return (
                ceil(num_stripes / self._work.slice_stripes).cast("int").alias("slices")
            )

        if not self._wide_count:
            return self.supports.select(
                "*", lit(0).alias("mask"), count_slices(col("support"))
            )
        giant_bit = bitmask_for("basket", self._giants)
        return materialize(
            self._members_with_blocks.groupBy("item").agg(
                count("*").alias("support"),
                bit_or(giant_bit).alias("mask"),
                count_slices(F.sum(when(giant_bit == 0, col("blocks")).otherwise(1))),
            )
        )

    def _stripes(
        self, min_count: int, excluded_baskets: list, discount: float = 0.0
    ) -> DataFrame:
        """Build stripes, skipping `excluded_baskets` and items with support below `min_count`."""
        members = self._members_with_blocks.filter(
            ~col("basket").isin(excluded_baskets)
        )
        members = self.join_by_item(
            members, self._items.filter(col("support") >= min_count)
        )
        mask = (
            col("mask")
            .bitwiseAND(2 ** len(excluded_baskets) - 1)
            .cast("short")
            .alias("mask")
        )
        entry_fields = ["item", mask, "slices"]
        partner_cols = {"partners": col("entries.item")}
        if excluded_baskets:
            partner_cols["masks"] = col("entries.mask")
        if discount:
            entry_fields.append(appeal("support", discount).alias("appeal"))
            partner_cols["appeals"] = col("entries.appeal")

        block = pmod(xxhash64("item"), "blocks").alias("block")
        blocks = members.groupBy("basket", "blocks", block).agg(
            collect_list(struct(*entry_fields)).alias("entries")
        )
        block_pairs = blocks.filter("blocks = 1 AND size(entries) > 1").withColumn(
            "own", col("entries")
        )
        if self._wide_count > len(excluded_baskets):
            block_pairs = block_pairs.unionByName(
                _block_pairs(blocks.filter("blocks > 1"))
            )
        stripes = block_pairs.withColumns(partner_cols).select(
            xxhash64("basket", "block").alias("slice"), *partner_cols, "own"
        )
        stripes = stripes.select("slice", *partner_cols, inline("own"))
        return stripes.withColumn("slice", pmod("slice", "slices"))

    def _for_each_mask(self, rows: DataFrame, min_count: int) -> DataFrame:
        """Replicate each row for every `mask` it shares at least `min_count` giant baskets with.

        `together` holds the number of shared giant baskets.
        """
        all_masks = explode(sequence(lit(1), lit(2 ** len(self._giants) - 1)))
        return (
            rows.withColumnRenamed("mask", "offered")
            .withColumn("mask", all_masks)
            .withColumn("together", bit_count(col("mask").bitwiseAND(col("offered"))))
            .filter(col("together") >= min_count)
        )

    def _best_partners_in_giants(
        self, k: int, min_count: int, discount: float
    ) -> DataFrame:
        """Return each item's top-`k` partner candidates based on giant baskets alone.

        Partners with the same mask rank in the same order for every item, so only the top `k` are
        needed, plus one in case the item itself is among them. That leaves at most k + 1 rows per
        mask to broadcast.
        """
        items = self._items.filter("mask != 0").select(
            "mask",
            col("item").alias("partner"),
            appeal("support", discount).alias("appeal"),
        )
        top_items = top_per_group(
            items, "mask", [desc("appeal"), "partner"], k + 1
        ).drop("place")
        score = col("together").cast("long") * col("appeal")
        candidates = self._for_each_mask(top_items, min_count)
        top_candidates = top_per_group(
            candidates, "mask", [score.desc(), "partner"], k + 1
        )
        pairs = self._items.join(broadcast(top_candidates), "mask").filter(
            "item != partner"
        )
        return pairs.select("item", "partner", "together")


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Self-join each wide basket's blocks, returning every block pair as `entries` and `own`.

    Both sides are replicated before the join, so each block pair has its own join key.
    """
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    join_keys = ["basket", "block", "own_block"]
    num_partitions = shuffle_partitions(blocks.sparkSession)
    own_blocks = blocks.withColumnsRenamed({"block": "own_block", "entries": "own"})
    own_blocks = (
        own_blocks.withColumn("block", block_ids)
        .drop("blocks")
        .repartition(num_partitions, *join_keys)
    )
    partner_blocks = blocks.withColumn("own_block", block_ids).repartition(
        num_partitions, *join_keys
    )
    return partner_blocks.join(own_blocks, join_keys).drop("own_block")
