"""Build burst trie nodes in a single pass over one shard's sorted containers.

Only the nodes on the current path are kept on the stack. When the next path diverges, the nodes
below the branch point are complete and are aggregated into their parents.

The conversations under a head (a burst node) span many shards, so each shard emits a partial
aggregate. To avoid double counting, only the shard with the head's minimum `conv_id` counts the
head as a child and accounts for the first copy of its text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

SWEEP_SCHEMA = (
    "parent_conv_id long, conv_id long, depth long, layer long, is_part boolean, path string, "
    "is_leaf boolean, own_saved long, n_children long, n_convs long, n_leaves long, "
    "saved_bytes long"
)


class Path(NamedTuple):
    """The turn ids below an anchor shared by `n_convs` conversations with minimum id `conv_id`.

    `heads` lists the ids of the burst nodes on the path, from the anchor down. `leaves_below` and
    `saved_below` are its conversations' totals from deeper layers, and `path` is its key.
    """

    anchor: bytes
    layer: int
    steps: list[bytes]
    sizes: list[int]
    heads: list[int]
    conv_id: int
    n_convs: int
    leaves_below: int
    saved_below: int
    path: str


class _Node:
    """A node on the stack, with running totals for its subtree."""

    def __init__(self, path: Path, level: int):
        self.head = path.heads[level] if level < len(path.heads) else None
        self.size = path.sizes[level - 1] if level else 0
        self.smallest, self.path = path.conv_id, None
        self.convs = self.children = self.leaves = self.saved = 0
        # Buffer child rows until this node's id is known. The container size bounds the buffer.
        self.waiting: list[tuple] = []

    def add(
        self, min_conv_id: int, n_convs: int, n_leaves: int, saved_bytes: int
    ) -> None:
        self.smallest = min(self.smallest, min_conv_id)
        self.convs += n_convs
        self.leaves += n_leaves
        self.saved += saved_bytes


def sweep(layer_turns: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield node rows matching `SWEEP_SCHEMA` from paths sorted by anchor and steps."""
    for (_, layer), paths in groupby(
        map(Path._make, rows), attrgetter("anchor", "layer")
    ):
        stack: list[_Node] = []
        previous_steps: list[bytes] = []
        for path in paths:
            prefix_length = _common_prefix_length(previous_steps, path.steps)
            while len(stack) > prefix_length + 1:
                yield from _close_node(stack, layer, layer_turns)
            stack += [
                _Node(path, level) for level in range(len(stack), len(path.steps) + 1)
            ]
            stack[-1].add(
                path.conv_id, path.n_convs, path.leaves_below, path.saved_below
            )
            if len(path.steps) < layer_turns:
                stack[-1].path = path.path
            previous_steps = path.steps
        while stack:
            yield from _close_node(stack, layer, layer_turns)


def _close_node(stack: list[_Node], layer: int, layer_turns: int) -> Iterator[tuple]:
    """Pop and finalize the deepest node, and yield the rows whose parent id is now known."""
    node = stack.pop()
    level, is_head = len(stack), node.head is not None
    node_id = node.head if is_head else node.smallest
    is_owner_shard = node.smallest == node_id
    # At a layer boundary, the upper layer counts the node's members and the lower its children.
    is_bottom = level == layer_turns
    is_top = level == 0 and layer > 0
    is_leaf = not (is_head or is_bottom or node.children)
    own_saved = (node.convs - is_owner_shard) * node.size
    totals = node.convs, node.leaves + is_leaf, node.saved + own_saved

    metadata = (
        node_id,
        layer * layer_turns + level,
        layer,
        is_head or is_bottom or is_top,
        node.path,
    )
    row = (
        *metadata,
        is_leaf,
        own_saved,
        node.children,
        *((0, 0, 0) if is_top else totals),
    )
    for child in node.waiting:
        yield node_id, *child
    if not stack:
        yield None, *row
        return
    parent = stack[-1]
    parent.add(node.smallest, *totals)
    parent.children += is_owner_shard
    if parent.head is None:
        parent.waiting.append(row)
    else:
        yield parent.head, *row


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
