"""A tree as NumPy arrays, so that a task can send thousands of rows down it at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Nodes are numbered from the root, and the children of node n are 2n and 2n + 1.
ROOT_NODE_ID = 1


class Split(NamedTuple):
    """Rows whose value of the feature with this index is above `cut` go right."""

    feature: int
    cut: int | float


class FlatTree(NamedTuple):
    """Arrays with an entry per node. A right child follows its `left` sibling; a leaf leads to itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int


def build_flat_tree(
    values: Mapping[int, float],
    splits: Mapping[int, Split],
    ceiling: np.generic,
    elsewhere=0.0,
) -> FlatTree:
    """Routes along these `splits` to the `values` of some nodes, both given by node number.

    `ceiling` has the type of the cuts, and no row's value exceeds it. Other nodes lead to `elsewhere`.
    """
    nodes = sorted(
        {ROOT_NODE_ID, *(2 * node + side for node in splits for side in (0, 1))}
    )
    entries = {node: entry for entry, node in enumerate(nodes)}
    feature, cut = zip(*[splits.get(node, Split(0, ceiling)) for node in nodes])
    left = [entries[2 * node if node in splits else node] for node in nodes]
    value = [values.get(node, elsewhere) for node in nodes]
    depth = nodes[-1].bit_length() - 1
    return FlatTree(
        np.array(feature),
        np.array(cut, ceiling.dtype),
        np.array(left),
        np.array(value),
        depth,
    )


def predict_tree(routes: FlatTree, inputs: np.ndarray) -> np.ndarray:
    """The value at which each row arrives. `inputs` has a line per feature and a column per row."""
    rows = np.arange(inputs.shape[1])
    line_starts = routes.feature * len(rows)
    entry = np.zeros_like(rows)
    for _ in range(routes.depth):
        goes_right = inputs.take(line_starts.take(entry) + rows) > routes.cut.take(
            entry
        )
        entry = routes.left.take(entry) + goes_right
    return routes.value.take(entry)


def add_tree_scores(
    score: np.ndarray | float, trees: Sequence[FlatTree], inputs: np.ndarray
) -> np.ndarray:
    """The scores with the leaves of further trees added."""
    return sum((predict_tree(tree, inputs) for tree in trees), score)
