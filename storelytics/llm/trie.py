"""Build a burst trie (Heinz, Zobel and Williams, 2002) of shared conversation prefixes.

Turns are hashed to ids, and identical conversations are deduplicated into one weighted path. All
paths start in the root's container. An oversized container bursts: its node becomes an internal
node (a head), and its paths are split into one container per next turn id. The final containers
are partitioned into shards, where they are sorted and swept to produce nodes. Each shard also
emits partial aggregates for the heads above its containers.

To bound row size for very long conversations, the trie is built in fixed-depth layers that are
processed in parallel. A conversation has one segment per layer, keyed by an anchor: a hash of all
preceding turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    count_if,
    floor,
    get,
    left,
    length,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from storelytics.functions import zero_if_null
from storelytics.llm.batches import map_tuples
from storelytics.llm.corpus import MAX_ID, materialize_to_storage
from storelytics.llm.trie_sweep import SWEEP_SCHEMA, Path, sweep
from storelytics.operators.frames import union_all
from storelytics.operators.skew import lookup_join
from storelytics.operators.timelines import with_positions, with_running_in_blocks
from storelytics.sources.scratch import materialize_measuring, scratch_scope

CONTAINER_TURNS = 4096
LAYER_TURNS = 64
# Block size, in layers, for cumulative sums over a conversation's segments.
_BLOCK_LAYERS = 4096
# Conversations ending at a node are bucketed into runs of ids differing only in this many low bits.
_RUN_BITS = 14
_NODE_KEY = ["conv_id", "depth"]


class PrefixTrie(NamedTuple):
    """The `nodes` of a trie and the terminal node of each conversation (`ends`).

    A node represents a prefix of `depth` turns, and its members are the `n_convs` conversations
    with that prefix. It is keyed by `depth` and its minimum member id, `conv_id`, from which the
    prefix can be recovered. Its parent is `parent_conv_id`, one level up. `n_children` counts its
    children and `n_leaves` the leaves of its subtree. `saved_bytes` is the amount of text in its
    subtree that need not be reprocessed for additional members. A subtree includes its root.

    `ends` maps each `conv_id` to the `node_conv_id` and `depth` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_turns: int = CONTAINER_TURNS,
    layer_turns: int = LAYER_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from rows with `conv_id`, `turn`, `role` and `text` columns.

    `conversations` can supply additional `conv_id`s, which belong to the root even without turns.
    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by a
    hash of role and text, and duplicate rows count as separate turns. A null `conv_id` is replaced
    by the maximum long. Other columns are ignored. With no conversations, the trie has no root.

    A container bursts when it exceeds `container_turns`, and each layer is `layer_turns` deep.
    Neither setting affects the result.
    """
    if min(container_turns, layer_turns) < 1:
        raise ValueError("containers and layers must hold at least one turn")

    def build_nodes(df: DataFrame) -> DataFrame:
        shards = _partition_paths(
            materialize_to_storage(_paths(df)), container_turns
        ).repartition("container")
        sorted_df = shards.sortWithinPartitions("anchor", "steps").select(*Path._fields)
        return materialize_to_storage(
            map_tuples(sorted_df, partial(sweep, layer_turns), SWEEP_SCHEMA)
        )

    with scratch_scope() as retain:
        segments, metrics = materialize_measuring(
            _build_segments(turns, conversations, layer_turns),
            deepest=zero_if_null(F.max("layer")),
        )
        if metrics["deepest"]:
            is_short = (col("layer") == 0) & (F.size("steps") < layer_turns)
            long_convs = materialize_to_storage(
                _with_prefix_hashes(segments.filter(~is_short))
            )
            long_convs = materialize_to_storage(
                _with_descendant_totals(
                    long_convs, build_nodes(long_convs.filter("layer > 0"))
                )
            )
            segments = segments.filter(is_short).unionByName(long_convs)
        nodes = retain(
            materialize_to_storage(_merge_partial_nodes(build_nodes(segments)))
        )
        last_segments = segments.filter(F.size("steps") < layer_turns).select(
            "conv_id", _path_key()
        )
        terminal_nodes = nodes.filter("path IS NOT NULL")
        terminal_nodes = terminal_nodes.selectExpr(
            "path", "conv_id AS node_conv_id", "depth"
        )
        ends = retain(
            materialize_to_storage(
                lookup_join(last_segments, terminal_nodes, "path", "conv_id").drop(
                    "path"
                )
            )
        )
    return PrefixTrie(nodes.drop("path"), ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the sorted, comma-joined ids ending there.

    SHA-256 is sequential, so a single task streams through each node's ids. The runs of ids are
    sorted and serialized in parallel, and that task holds only one run at a time.
    """
    joined_ids = array_join(sort_array(collect_list("conv_id")), ",").alias("ids")
    id_runs = (
        trie.ends.groupBy(
            "node_conv_id", "depth", shiftright("conv_id", _RUN_BITS).alias("run")
        )
        .agg(joined_ids)
        .repartition("node_conv_id", "depth")
        .sortWithinPartitions("node_conv_id", "depth", "run")
    )
    digests = map_tuples(
        id_runs, _digest_runs, "conv_id long, depth long, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, _NODE_KEY, "left").fillna(
        {"ends_sha256": empty_digest}
    )


def _digest(*cols: Column) -> Column:
    """Return a 128-bit hash of the concatenated binary columns."""
    return unhex(left(sha2(concat(*cols), 256), lit(32)))


def _path_key() -> Column:
    return sha2(to_json(struct("anchor", "steps")), 256).substr(1, 32).alias("path")


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, layer_turns: int
) -> DataFrame:
    """Collect the turn ids (`steps`) and text `sizes` for each conversation and layer.

    Descendant totals start at zero. A conversation's last segment is never full, so it may be
    empty.
    """
    conv_id = coalesce(col("conv_id").cast("long"), lit(MAX_ID)).alias("conv_id")
    role, text = (coalesce(name, lit("")).cast("binary") for name in ("role", "text"))
    step = _digest(_digest(role), text).alias("step")
    size = length(text).alias("size")
    steps = materialize_to_storage(turns.select(conv_id, "turn", step, size))
    steps = with_positions(steps, "position", "conv_id", ["turn", "step"])

    position = col("position")
    layer = floor(position / layer_turns)
    layer_steps = steps.select(
        "conv_id", layer.alias("layer"), struct(position, "step", "size")
    )
    is_layer_end = (position + 1) % layer_turns == 0
    placeholders = steps.filter(is_layer_end).select(
        "conv_id", (layer + 1).alias("layer")
    )
    if conversations is not None:
        placeholders = placeholders.union(conversations.select(conv_id, lit(0)))
    return (
        layer_steps.toDF("conv_id", "layer", "at")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("conv_id", "layer")
        .agg(sort_array(collect_list("at")).alias("at"))
        .selectExpr(
            "conv_id",
            "layer",
            "at.step AS steps",
            "at.size AS sizes",
            "X'' AS anchor",
            "0L AS leaves_below",
            "0L AS saved_below",
        )
    )


def _with_cumulative_sums(
    segments: DataFrame, backwards: bool = False, **values: Column
) -> DataFrame:
    """Add sums of `values` over a conversation's earlier layers, or later ones if `backwards`."""
    block = floor(col("layer") / _BLOCK_LAYERS)
    return with_running_in_blocks(
        segments, F.sum, values, "conv_id", block, ["layer"], backwards
    )


def _with_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Set each segment's `anchor` from the summed (layer, steps) hashes of preceding segments."""
    hex_hash = sha2(to_json(struct("layer", "steps")), 256)
    high, low = (
        conv(hex_hash.substr(pos, 16), 16, 10).cast("decimal(20)") for pos in (1, 17)
    )
    anchor = _digest(to_json(struct("layer", "high", "low")).cast("binary"))
    return (
        _with_cumulative_sums(segments, high=high, low=low)
        .withColumn("anchor", when(col("layer") > 0, anchor).otherwise(col("anchor")))
        .drop("high", "low")
    )


def _with_descendant_totals(segments: DataFrame, deep_nodes: DataFrame) -> DataFrame:
    """Add the leaf count and saved bytes of deeper nodes keyed by each segment's `conv_id`.

    Every node is keyed by one of its members, so summing these totals over a node's members
    counts each deeper node in its subtree exactly once.
    """
    layer_totals = deep_nodes.groupBy("conv_id", "layer").agg(
        count_if("is_leaf").alias("leaves"), F.sum("own_saved").alias("saved")
    )
    segments = segments.join(layer_totals, ["conv_id", "layer"], "left")
    totals = {"leaves_below": col("leaves"), "saved_below": col("saved")}
    return (
        _with_cumulative_sums(segments, backwards=True, **totals)
        .fillna(0)
        .drop("leaves", "saved")
    )


def _paths(segments: DataFrame) -> DataFrame:
    """Deduplicate segments into weighted paths and assign each to its anchor's container."""
    sums = [F.sum(name).alias(name) for name in ("leaves_below", "saved_below")]
    return (
        segments.groupBy("anchor", "layer", "steps", "sizes")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"), *sums)
        .select("*", _path_key(), F.hex("anchor").alias("container"))
        .withColumn("heads", array().cast("array<long>"))
    )


def _partition_paths(paths: DataFrame, container_turns: int) -> DataFrame:
    """Split paths into bounded containers, recording each burst node's minimum id in `heads`."""
    level, finalized = F.size("heads"), []
    while True:
        oversized, metrics = materialize_measuring(
            paths.groupBy("container")
            .agg(
                F.sum(F.size("steps") - level).alias("turns"),
                F.min("conv_id").alias("head"),
            )
            .filter(col("turns") > container_turns)
            .drop("turns"),
            containers=count("*"),
        )
        if not metrics["containers"]:
            return union_all([*finalized, paths])
        joined = lookup_join(paths, oversized, "container", "conv_id", "left")
        finalized.append(joined.filter("head IS NULL").drop("head"))
        # A path that ends at the head has no next turn, so it gets its own container.
        next_step = coalesce(get("steps", level), lit(b""))
        updates = {
            "container": F.hex(_digest(unhex("container"), next_step)),
            "heads": array_append("heads", col("head")),
        }
        paths = materialize_to_storage(
            joined.filter("head IS NOT NULL").withColumns(updates).drop("head")
        )


def _merge_partial_nodes(nodes: DataFrame) -> DataFrame:
    """Merge partial aggregates from different shards or layers into one row per node."""
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    merged = (
        nodes.filter("is_part")
        .groupBy(_NODE_KEY)
        .agg(
            F.max("parent_conv_id").alias("parent_conv_id"),
            *[F.sum(name).alias(name) for name in count_cols],
            F.max("path").alias("path"),
        )
    )
    return merged.unionByName(nodes.filter("NOT is_part").select(merged.columns))


def _digest_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
    for node_key, id_runs in groupby(rows, itemgetter(0, 1)):
        digest = hashlib.sha256()
        for i, (*_, ids) in enumerate(id_runs):
            digest.update(f",{ids}".encode() if i else ids.encode())
        yield *node_key, digest.hexdigest()
