"""Executor-side boosting logic: route a block's rows through the trees and aggregate their gradients.

A block has four arrays: `bins`, with shape (features, rows), and the per-row `label`, current
`score` and `draw`, a hash used for row subsampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from partyframe.functions.sigmoids import sigmoid_numpy
from partyframe.models.routes import FlatTree, add_tree_scores, predict_tree

# Indices of the three statistics stored in each histogram bin.
GRADIENT, HESSIAN, ROWS = range(3)


class TreeSample(NamedTuple):
    """Per-tree sampling settings: the feature subset, the row fraction (`share`) and an odd 64-bit hash `multiplier`."""

    features: Sequence[int]
    share: float
    multiplier: int


def gradient_histograms(
    bins: np.ndarray,
    label: np.ndarray,
    score: np.ndarray,
    draw: np.ndarray,
    *,
    recent: Sequence[FlatTree],
    targets: FlatTree,
    sample: TreeSample,
    objective: str,
    shape: tuple[int, int, int, int],
) -> np.ndarray:
    """Sum gradient statistics by target node, sampled feature and bin. `score` does not yet include `recent` trees.

    `targets` maps each row to the index of its target node, or to -1 if the row should be skipped.
    """
    node_indices = predict_tree(targets, bins)
    row_mask = node_indices >= 0
    if sample.share < 1:
        row_mask &= draw * np.uint64(sample.multiplier) < sample.share * 2.0**64
    row_indices = np.flatnonzero(row_mask)
    bins = bins.take(row_indices, axis=1)

    predictions = add_tree_scores(score.take(row_indices), recent, bins)
    hessian = None
    if objective == "logistic":
        predictions = sigmoid_numpy(predictions)
        hessian = predictions * (1 - predictions)
    weights = {
        GRADIENT: predictions - label.take(row_indices),
        HESSIAN: hessian,
        ROWS: None,
    }

    n_targets, _, n_bins, _ = shape
    node_offsets = node_indices.take(row_indices) * n_bins
    histograms = np.empty(shape)
    for index, feature in enumerate(sample.features):
        flat_bins = node_offsets + bins[feature]
        for stat, weight in weights.items():
            histograms[:, index, :, stat] = np.bincount(
                flat_bins, weight, n_targets * n_bins
            ).reshape(n_targets, n_bins)
    return histograms
