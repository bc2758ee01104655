"""Brute-force reference implementations of the operators, for data that fits in memory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np

from partyframe.models.trees import Node


def filter_finite(values: Iterable[float | None]) -> list[float]:
    return [value for value in values if value is not None and math.isfinite(value)]


def exact_quantiles(values: Iterable[float | None], n_bins: int) -> list[Fraction]:
    sorted_values = sorted(map(Fraction, filter_finite(values)))
    positions = (
        [
            Fraction(index * (len(sorted_values) - 1), n_bins)
            for index in range(n_bins + 1)
        ]
        if sorted_values
        else []
    )
    return [
        sorted_values[math.floor(pos)] * (1 - pos % 1)
        + sorted_values[math.ceil(pos)] * (pos % 1)
        for pos in positions
    ]


def is_approx_quantile(
    values: Sequence[float], point: float, probability: float, relative_error: float
) -> bool:
    """Return whether `point` is the quantile at `probability`, within a rank tolerance of `relative_error`."""
    array, n = np.asarray(values), len(values)
    return (array < point).sum() <= (probability + relative_error) * n + 1 and (
        array <= point
    ).sum() >= (probability - relative_error) * n - 1


def auc_and_ks(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[float | None, float | None]:
    """Compute AUC over all positive-negative pairs and the KS statistic over all thresholds."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None, None
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    return auc, max(
        abs((positives >= score).mean() - (negatives >= score).mean())
        for score in set(scores)
    )


def inflation_factors(matrix: np.ndarray) -> list[float]:
    """Compute variance inflation factors, 1 / (1 - R^2), from a least-squares fit of each column on the others."""
    factors = []
    for index, target in enumerate(matrix.T):
        design_matrix = np.column_stack(
            [np.delete(matrix, index, axis=1), np.ones(len(matrix))]
        )
        residuals = target - design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
        factors.append(target.var() / residuals.var())
    return factors


def logistic(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))


def clipped_line(scores: np.ndarray) -> np.ndarray:
    return np.clip(0.5 + scores / 4, 0, 1)


def log_loss(labels: np.ndarray, scores: np.ndarray) -> float:
    return -np.mean(np.log(np.where(labels == 1, logistic(scores), logistic(-scores))))


def run_gradient_descent(
    features,
    labels,
    epochs=5,
    rate=0.3,
    link=clipped_line,
    pull=lambda weights: 0.1 * weights,
) -> np.ndarray:
    """Run full-batch gradient descent and return the weights followed by the bias."""
    weights, bias = np.zeros(features.shape[1]), 0.0
    for _ in range(epochs):
        errors = link(features @ weights + bias) - labels
        weights = weights - rate * (errors @ features / len(labels) + pull(weights))
        bias = bias - rate * errors.mean()
    return np.append(weights, bias)


def gradients_and_hessians(
    labels: np.ndarray, scores: np.ndarray, objective: str
) -> tuple[np.ndarray, np.ndarray]:
    if objective == "linear":
        return scores - labels, np.ones(len(labels))
    return logistic(scores) - labels, logistic(scores) * logistic(-scores)


def compute_node_masks(
    tree: Iterable[Node], columns: dict[str, np.ndarray]
) -> dict[Node, np.ndarray]:
    """Map each node of a tree to a boolean mask of the rows that reach it."""
    pending_masks = {1: np.ones(len(next(iter(columns.values()))), bool)}
    node_masks = {}
    for node in sorted(tree, key=lambda node: node.node):
        node_masks[node] = pending_masks.pop(node.node)
        if node.feature is not None:
            goes_left = columns[node.feature] <= node.threshold
            pending_masks |= {
                2 * node.node: node_masks[node] & goes_left,
                2 * node.node + 1: node_masks[node] & ~goes_left,
            }
    assert not pending_masks, "a split lacks a child"
    return node_masks


def tree_scores(
    nodes: Sequence[Node], columns: dict[str, np.ndarray], start: float = 0.0
) -> np.ndarray:
    trees = [
        compute_node_masks([node for node in nodes if node.tree == tree], columns)
        for tree in {node.tree for node in nodes}
    ]
    return start + sum(
        mask * node.leaf_value
        for tree in trees
        for node, mask in tree.items()
        if node.feature is None
    )


def assert_leaves_fit(
    nodes, columns, labels, objective="logistic", start=0.0
) -> np.ndarray:
    """Assert that each tree's row counts and leaf values match the training data, and return the final scores."""
    scores = start + np.zeros(len(labels))
    for tree in sorted({node.tree for node in nodes}):
        gradients, hessians = gradients_and_hessians(labels, scores, objective)
        for node, mask in compute_node_masks(
            [node for node in nodes if node.tree == tree], columns
        ).items():
            assert node.n_rows == mask.sum() > 0
            if node.feature is None:
                expected = -0.3 * gradients[mask].sum() / (hessians[mask].sum() + 0.1)
                assert math.isclose(
                    node.leaf_value, expected, rel_tol=1e-7, abs_tol=1e-9
                )
                scores = scores + mask * node.leaf_value
    return scores


def train_reference_trees(
    columns, labels, trees=10, depth=5, objective="logistic", start=0.0
) -> list[Node]:
    """Train second-order boosted trees, evaluating splits on 32 quantile bins per feature at every node."""
    splits = [
        (name, threshold)
        for name, x in columns.items()
        for threshold in np.unique(np.nanquantile(x, np.arange(1, 32) / 32))
    ]
    goes_left = np.array([columns[name] <= threshold for name, threshold in splits])
    nodes, scores = [], start + np.zeros(len(labels))
    for tree in range(trees):
        gradients, hessians = gradients_and_hessians(labels, scores, objective)
        pending_nodes = [(1, np.arange(len(labels)))]
        while pending_nodes:
            node, rows = pending_nodes.pop()
            g = gradients[rows]
            h = hessians[rows]
            left_masks = goes_left[:, rows]
            split_scores = (left_masks @ g) ** 2 / (left_masks @ h + 0.1) + (
                ~left_masks @ g
            ) ** 2 / (~left_masks @ h + 0.1)
            best = split_scores.argmax()
            if node < 2 ** depth and split_scores[best] > g.sum() ** 2 / (
                h.sum() + 0.1
            ) * (1 + 1e-9):
                nodes.append(Node(tree, node, *splits[best]))
                pending_nodes += [
                    (2 * node, rows[left_masks[best]]),
                    (2 * node + 1, rows[~left_masks[best]]),
                ]
            else:
                nodes.append(
                    Node(tree, node, leaf_value=-0.3 * g.sum() / (h.sum() + 0.1))
                )
                scores[rows] += nodes[-1].leaf_value
    return nodes
