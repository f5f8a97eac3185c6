"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from storelytics.operators.skew import lookup_join
from storelytics.sources.scratch import materialize, materialize_measuring, release

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component` and the component's `size`.

    A component's ID is its smallest node. In each iteration, every node merges into the node with
    the lowest hash among its neighbours and any nodes reachable within the same batch of edges.
    This removes a constant fraction of the nodes even from a long chain, so the graph shrinks
    geometrically and the number of iterations is logarithmic.
    """
    edges = materialize(edges.toDF("one", "other"))
    mappings = []
    has_edges = True
    while has_edges:
        mappings.append(materialize(_choose_targets(edges, seed=len(mappings))))
        contracted_edges, metrics = materialize_measuring(
            _contract_edges(edges, mappings[-1]), edges=count("*")
        )
        release(edges)
        edges = contracted_edges
        has_edges = metrics["edges"] > 0

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup_join(
            mapping, labels.toDF("target", "final"), "target", "node", "left"
        )
        labels = labels.select("node", coalesce("final", "target").alias("target"))
    if mappings:
        labels = materialize(labels)
    components = materialize(
        labels.groupBy("target").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
    )
    return lookup_join(labels, components, "target", "node").drop("target")


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col).alias(f"{node_col}_luck")

    return (
        edges.select("one", "other", hash_node("one"), hash_node("other"))
        .mapInArrow(_find_min_hash_targets, "node long, target long")
        .groupBy("node")
        .agg(min_by("target", hash_node("target")).alias("target"))
    )


def _find_min_hash_targets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node reachable within the same batch of edges."""
    for batch in batches:
        endpoints = np.concatenate([batch["one"], batch["other"]])
        hashes = np.concatenate([batch["one_luck"], batch["other_luck"]])
        _, first_indices, inverse_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        edges = inverse_indices.reshape(2, -1)
        target = np.arange(len(nodes))
        while (target[edges[0]] != target[edges[1]]).any():
            np.minimum.at(target, target[edges].max(axis=0), target[edges].min(axis=0))
            while (target != target[target]).any():
                target = target[target]
        yield pa.record_batch([nodes, nodes[target]], names=["node", "target"])


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    edges = lookup_join(edges, targets.toDF("one", "first"), "one", "other")
    edges = lookup_join(edges, targets.toDF("other", "second"), "other", "one")
    endpoints = least("first", "second").alias("one"), greatest(
        "first", "second"
    ).alias("other")
    return edges.filter(col("first") != col("second")).select(*endpoints).distinct()
