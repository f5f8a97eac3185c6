"""Resolve parent pointers to roots, depths and subtree sizes by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from storelytics.functions import zero_if_null
from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize_measuring

ROOTED, BROKEN, LOOP = "rooted", "broken", "loop"


def resolve_hierarchy(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each `node`'s `status` and, if it is rooted, its `root`, `depth` and `descendants`.

    A chain is rooted if it ends at a null parent, broken if it reaches an unknown node, and a loop
    if it enters a cycle. Each iteration doubles the distance that the pointers span, so a depth of
    d takes about log2(d) iterations, each with one row per node. Once an iteration resolves no new
    nodes, only loops remain.
    """
    is_root = isnull(parent_col)
    state = df.select(
        col(node_col).alias("node"),
        col(parent_col).alias("ancestor"),
        when(is_root, ROOTED).alias("status"),
        when(is_root, col(node_col)).alias("root"),
        when(is_root, 0).alias("depth"),
        lit(1).cast("bigint").alias("within_span"),
    )
    span, unresolved_count = 1, None
    while True:
        state, metrics = materialize_measuring(
            _jump_pointers(state, span), open=count("ancestor")
        )
        if metrics["open"] in (0, unresolved_count):
            break
        span, unresolved_count = 2 * span, metrics["open"]
    return state.select(
        "node",
        coalesce("status", lit(LOOP)).alias("status"),
        "root",
        "depth",
        when(col("status") == ROOTED, col("within_span") - 1).alias("descendants"),
    )


def _jump_pointers(state: DataFrame, span: int) -> DataFrame:
    """Run one pointer-doubling iteration.

    `ancestor` is `span` levels up, or null once a node is resolved. `within_span` counts the node
    and its descendants fewer than `span` levels down. Adding the counts of the nodes exactly `span`
    levels down doubles the depth that it covers.
    """
    unresolved = state.filter(isnotnull("ancestor"))
    ancestors = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "status", "root", "depth").alias("up"),
    )
    updated = lookup_join(unresolved, ancestors, "ancestor", "node", "left").select(
        "node",
        "up.ancestor",
        when(isnull("up"), BROKEN).otherwise(col("up.status")).alias("status"),
        "up.root",
        (col("up.depth") + span).alias("depth"),
        "within_span",
    )
    descendant_counts = unresolved.groupBy(col("ancestor").alias("node")).agg(
        F.sum("within_span").alias("deeper")
    )
    return (
        state.filter(isnull("ancestor"))
        .unionByName(updated)
        .join(descendant_counts, "node", "left")
        .withColumn("within_span", col("within_span") + zero_if_null("deeper"))
        .drop("deeper")
    )
