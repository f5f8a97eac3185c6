"""The pairs of names that most baskets hold, found without counting all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    get,
    getbit,
    isnotnull,
    lit,
    posexplode,
)

from storelytics.functions import bitmask_for
from storelytics.operators.baskets import Baskets
from storelytics.operators.skew import lookup_join, get_join_salt_plan
from storelytics.sources.scratch import materialize

NUM_TOP_ITEMS = 32


def top_pairs(
    rows: DataFrame,
    names: DataFrame,
    counted: DataFrame,
    k: int,
    leaders: int = NUM_TOP_ITEMS,
) -> DataFrame:
    """The `k` commonest pairs as `item`, `partner` and `together`; ties go to the smaller names.

    `rows` has a basket and an item id, in any number of copies, `names` has each item id and its
    name, and `counted` has the baskets that count. Items of the same name are one item.

    A pair is in no more baskets than its rarer item. So the pairs among the `leaders` commonest
    names are counted first, and if the k-th of them beats the next name's support, the answer is
    final. If not, its count still rules out all rarer names, and the rest are counted in full.
    """
    rows = rows.toDF("basket", "id")
    counted = counted.toDF("basket")
    names = names.toDF("id", "name").filter(isnotnull("name"))

    def best(pairs: DataFrame) -> DataFrame:
        once = pairs.filter("item < partner").select("item", "partner", "together")
        return once.orderBy(desc("together"), "item", "partner").limit(k)

    listed = [row["name"] for row in names.head(leaders + 1)]
    if len(listed) <= leaders:
        return best(
            _count_pairs_with_bitsets(
                rows.join(broadcast(names), "id"), counted, sorted(set(listed))
            )
        )

    members = materialize(rows.distinct())
    # A basket can hold several ids of one name, so this support is an upper bound.
    by_id = members.groupBy("id").count().join(names, "id")
    supports = by_id.groupBy("name").agg(F.sum("count").alias("support"))
    ranked = supports.orderBy(desc("support")).head(leaders + 1)
    leading = [row["name"] for row in ranked[:leaders]]
    # Stored, so that the planner sees how few ids these are and needn't shuffle the members.
    leading_ids = materialize(names.filter(col("name").isin(leading)))
    named = lookup_join(members, leading_ids, "id", "basket")
    top = materialize(best(_count_pairs_with_bitsets(named, counted, leading)))

    counts = [row["together"] for row in top.collect()]
    to_beat = min(counts, default=1) if len(counts) == k else 1
    if len(ranked) <= leaders or ranked[leaders]["support"] < to_beat:
        return best(top)
    contenders = names.join(
        supports.filter(col("support") >= to_beat), "name", "left_semi"
    )
    hot_baskets = get_join_salt_plan(members, counted, "basket")
    named = lookup_join(members, contenders, "id", "basket")
    named = lookup_join(named, counted, "basket", "id", "left_semi", hot_baskets)
    return best(Baskets(named, "basket", "name").top_partners(k, min_count=to_beat))


def _count_pairs_with_bitsets(
    named: DataFrame, counted: DataFrame, names: list[str]
) -> DataFrame:
    """Exact pair counts for up to 63 names, from one bit set per basket."""
    patterns = (
        named.groupBy("basket")
        .agg(bit_or(bitmask_for("name", names)).alias("bits"))
        .join(counted, "basket", "left_semi")
        .groupBy("bits")
        .count()
    )
    by_bit = lit(names).cast("array<string>")
    per_partner = ", ".join(
        f"sum(getbit(bits, {bit}) * count)" for bit in range(len(names))
    )
    return (
        patterns.select("bits", "count", posexplode(by_bit).alias("bit", "item"))
        .filter(getbit("bits", "bit") == 1)
        .groupBy("item")
        .agg(expr(f"array({per_partner})").cast("array<bigint>").alias("counts"))
        .select("item", posexplode("counts").alias("bit", "together"))
        .filter("together > 0")
        .withColumn("partner", get(by_bit, "bit"))
    )
