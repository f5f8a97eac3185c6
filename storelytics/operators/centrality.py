"""Weighted PageRank on the item co-occurrence graph."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from storelytics.operators.baskets import Baskets
from storelytics.session import ROWS_PER_TASK, fits_broadcast, shuffle_partitions
from storelytics.sources.scratch import materialize, materialize_measuring, release

MAX_ITERATIONS = 200

# Maps the `flow` that each `item` sends to each of its baskets to the total `flow` it receives.
Inflow = Callable[[DataFrame], DataFrame]


def shared_basket_pagerank(
    baskets: Baskets, damping: float, tolerance: float
) -> DataFrame:
    """Return `item`, `strength` and PageRank `score` for items that share a basket with another.

    An edge's weight is the number of baskets that contain both items, and `strength` is an item's
    weighted degree. The edge list is never built: rank propagates from items to their baskets and
    back, so each iteration is linear in the number of memberships. Memberships are partitioned by
    basket once, so per-basket sums need no shuffle. Only wide baskets span multiple partitions.

    Iteration stops when no score changes by more than `tolerance` times the teleport term, which
    bounds the relative error of every score by `tolerance`.
    """
    nodes, totals = materialize_measuring(
        baskets.join_by_basket(baskets.members, baskets.sizes)
        .groupBy("item")
        .agg(F.sum(col("size") - 1).alias("strength"), count("*").alias("support"))
        .filter("strength > 0"),
        nodes=count("*"),
        strength=F.sum("strength"),
    )
    if not totals["nodes"]:
        return nodes.select("item", "strength", lit(0.0).alias("score"))

    narrow, wide = (
        members.select("basket", "item") for members in baskets.narrow_and_wide()
    )
    num_partitions = max(
        shuffle_partitions(nodes.sparkSession), math.ceil(baskets.count / ROWS_PER_TASK)
    )
    narrow = narrow.repartition(num_partitions, "basket").persist()
    wide = materialize(wide)
    try:
        return _iterate_until_converged(
            nodes,
            totals,
            partial(_compute_inflow, baskets, narrow, wide),
            damping,
            tolerance,
        )
    finally:
        narrow.unpersist()
        release(wide)


def _iterate_until_converged(
    nodes: DataFrame, totals: dict, inflow_fn: Inflow, damping: float, tolerance: float
) -> DataFrame:
    teleport = (1 - damping) / totals["nodes"]
    estimate = teleport + damping * col("strength") / totals["strength"]
    state = nodes.withColumns({"guess": estimate, "previous": estimate})
    extrapolation_factor = 1.0
    previous_delta = math.inf
    previous_state = nodes
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_measuring(
            _update_scores(state, inflow_fn, damping, teleport),
            change=F.max(F.abs(col("score") - col("guess"))),
        )
        release(previous_state)
        previous_state = state
        if metrics["change"] <= tolerance * teleport:
            return state.select("item", "strength", "score")
        if metrics["change"] > 0.6 * previous_delta:
            # Loosely connected graphs converge slowly; Chebyshev extrapolation speeds them up.
            extrapolation_factor = 2 / (1 + math.sqrt(1 - damping**2))
        previous_delta = metrics["change"]
        estimate = col("previous") + extrapolation_factor * (
            col("score") - col("previous")
        )
        state = state.withColumns({"guess": estimate, "previous": col("guess")})
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} steps"
    )


def _update_scores(
    state: DataFrame, inflow_fn: Inflow, damping: float, teleport: float
) -> DataFrame:
    """Run one PageRank iteration, computing `score` from the current estimates in `guess`."""
    outflow = col("guess") / col("strength")
    inflows = inflow_fn(state.select("item", outflow.alias("flow")))
    score = teleport + damping * (col("flow") - col("support") * outflow)
    return (
        state.join(inflows.hint("shuffle_hash"), "item")
        .withColumn("score", score)
        .drop("flow")
    )


def _compute_inflow(
    baskets: Baskets, narrow: DataFrame, wide: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute each item's inflow by summing `flows` per basket, then basket totals per item."""
    if fits_broadcast(baskets.supports):
        # Like the supports, flows has one value per item, but the planner estimates its size from
        # the full state, so it needs an explicit broadcast hint.
        flows = broadcast(flows)

    def sum_by_basket(members: DataFrame) -> DataFrame:
        contributions = baskets.join_by_item(members, flows)
        return contributions.groupBy("basket").agg(F.sum("flow").alias("flow"))

    # Both sides are already partitioned by basket. A broadcast would collect every basket to the driver.
    inflows = narrow.join(sum_by_basket(narrow).hint("shuffle_hash"), "basket")
    inflows = inflows.unionByName(baskets.join_by_basket(wide, sum_by_basket(wide)))
    return inflows.groupBy("item").agg(F.sum("flow").alias("flow"))
