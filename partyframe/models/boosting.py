"""Train gradient-boosted trees from second-order histograms (Chen and Guestrin 2016).

Features are quantile-binned once, reducing each value to a byte. For each tree level, one
distributed pass aggregates gradients by node, feature and bin. The best splits are selected from
these histograms, whose size is independent of the row count. Only the smaller child of each split
is aggregated; its sibling's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from partyframe.functions.columns import require_columns
from partyframe.functions.numbers import number_sql
from partyframe.models.histograms import (
    GRADIENT,
    HESSIAN,
    ROWS,
    TreeSample,
    gradient_histograms,
)
from partyframe.models.objectives import (
    OBJECTIVES,
    SCORE,
    EmptyTrainingSetError,
    TrainingParams,
    sampling_hash_sql,
    filter_labelled_rows,
)
from partyframe.models.routes import (
    ROOT_NODE_ID,
    FlatTree,
    Split,
    add_tree_scores,
    build_flat_tree,
)
from partyframe.models.trees import Node, TreeModel
from partyframe.plans.blocks import GROUP_COLUMN, Blocks, cached_blocks, pack_blocks
from partyframe.plans.quantiles import quantile_points
from partyframe.plans.storage import cached

MAX_DEPTH = 30
MAX_BINS = 1024
HISTOGRAM_BINS_PER_PASS = 1 << 20

# Trade-off: each pass evaluates all trees since the last checkpoint, but each checkpoint rewrites all scores.
TREES_PER_CHECKPOINT = 5

# Gains within this relative tolerance are ties, so summation order cannot affect split selection.
_GAIN_TOLERANCE = 1e-10
_MISSING_BIN = np.uint16(MAX_BINS + 1)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingParams(TrainingParams):
    """Boosting hyperparameters. `num_boost_round` is the total tree count, including any warm-start trees."""

    num_boost_round: int = 10
    max_depth: int = 5
    learning_rate: float = 0.3
    objective: str = "logistic"
    reg_lambda: float = 0.1
    subsample: float = 1.0
    colsample_by_tree: float = 1.0
    base_score: float = 0.0
    seed: int = 42
    max_bins: int = 32

    def __post_init__(self) -> None:
        self._require_count("num_boost_round")
        self._require_number(
            "max_depth",
            f"from 1 to {MAX_DEPTH}",
            lambda value: 1 <= value <= MAX_DEPTH,
            whole=True,
        )
        self._require_number(
            "max_bins",
            f"from 2 to {MAX_BINS}",
            lambda value: 2 <= value <= MAX_BINS,
            whole=True,
        )
        self._require_number("learning_rate", "above 0", lambda value: value > 0)
        self._require_number("reg_lambda", "0 or more", lambda value: value >= 0)
        for name in ("subsample", "colsample_by_tree"):
            self._require_number(
                name, "above 0 and at most 1", lambda value: 0 < value <= 1
            )
        self._require_number("base_score", "a number", lambda value: True)
        self._require_number("seed", "a whole number", lambda value: True, whole=True)
        self._require_choice("objective", OBJECTIVES)


def train_trees(
    frame: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
    row_key: Sequence[str] = (),
    start: TreeModel | None = None,
    on_tree: Callable[[Sequence[Node]], None] | None = None,
) -> TreeModel:
    """Train gradient-boosted trees on rows with a valid label. Missing feature values are allowed.

    Training resumes from the `start` model, if given, and calls `on_tree` with each completed tree.
    Rows are sampled by a hash of their `row_key` and values, so reruns and resumed runs are
    reproducible regardless of row order and partitioning.
    """
    require_columns(frame, row_key)
    labelled_df = filter_labelled_rows(frame, features, label, params.objective)
    model = start or TreeModel(
        list(features), [], 0, params.base_score, params.objective
    )
    if (list(model.features), model.objective) != (list(features), params.objective):
        raise ValueError("the model to extend has other features or another objective")
    if model.num_trees >= params.num_boost_round:
        return model

    blocks_df, bin_edges = _build_binned_blocks(
        labelled_df, model, label, row_key, params
    )
    if blocks_df.select(GROUP_COLUMN).isEmpty():
        raise EmptyTrainingSetError("no row has a usable label")

    nodes = list(model.nodes)
    for tree_indices in batched(
        range(model.num_trees, params.num_boost_round), TREES_PER_CHECKPOINT
    ):
        with cached_blocks(blocks_df) as blocks:
            recent_trees: list[FlatTree] = []
            for tree_index in tree_indices:
                tree = _TreeBuilder(tree_index, features, bin_edges, params)
                tree.grow(blocks, recent_trees)
                _log.info(
                    "tree %d of %d has %d nodes",
                    tree_index + 1,
                    params.num_boost_round,
                    len(tree.nodes),
                )
                if on_tree:
                    on_tree(tree.nodes)
                nodes += tree.nodes
                recent_trees.append(tree.routes())
            if tree_indices[-1] + 1 < params.num_boost_round:
                blocks_df = _update_scores(blocks, recent_trees)
    return replace(model, nodes=nodes, num_trees=params.num_boost_round)


def _build_binned_blocks(
    rows: DataFrame,
    model: TreeModel,
    label: str,
    row_key: Sequence[str],
    params: BoostingParams,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the checkpointed training blocks and the bin edges for each feature.

    Edge i is the upper bound of bin i. Missing values go in a separate bin above all edges.
    """
    feature_cols = [f"x{index}" for index in range(len(model.features))]
    training_df = model.with_score(rows, SCORE).selectExpr(
        f"{number_sql(label)} as label",
        SCORE,
        f"{sampling_hash_sql(row_key, model.features, label)} as draw",
        *[
            f"{number_sql(name)} as {alias}"
            for name, alias in zip(model.features, feature_cols)
        ],
    )
    bin_dtype = np.min_scalar_type(params.max_bins)
    label_dtype = np.int8 if params.objective == "logistic" else np.float64
    is_sampled = params.subsample < 1

    with cached(training_df):
        quantiles = quantile_points(
            training_df,
            feature_cols,
            params.max_bins,
            rank_error=0.25 / params.max_bins,
        )
        bin_edges = [
            np.unique(np.array(quantiles[name][1:], float)) for name in feature_cols
        ]

        def encode_block(
            labels: np.ndarray,
            scores: np.ndarray,
            hashes: np.ndarray,
            *columns: np.ndarray,
        ) -> tuple:
            bins = np.array(
                [
                    np.searchsorted(edges, values)
                    for edges, values in zip(bin_edges, columns)
                ],
                bin_dtype,
            )
            return (
                bins,
                labels.astype(label_dtype),
                scores,
                (hashes if is_sampled else hashes[:0]).view(np.uint64),
            )

        return (
            pack_blocks(
                training_df.selectExpr("*", f"0 as {GROUP_COLUMN}"), encode_block
            ),
            bin_edges,
        )


def _update_scores(blocks: Blocks, trees: Sequence[FlatTree]) -> DataFrame:
    return blocks.map(
        lambda bins, label, score, hashes: (
            bins,
            label,
            add_tree_scores(score, trees, bins),
            hashes,
        )
    )


class _TreeBuilder:
    """Builds a single tree from gradient histograms."""

    def __init__(
        self,
        tree_index: int,
        features: Sequence[str],
        bin_edges: Sequence[np.ndarray],
        params: BoostingParams,
    ):
        self.nodes: list[Node] = []
        self._number = tree_index
        self._features = features
        self._edges = bin_edges
        self._params = params
        self._splits: dict[int, Split] = {}
        # Pending nodes: the smaller child of each expandable split, paired with its parent's histogram.
        self._waiting: list[tuple[int, np.ndarray]] = []

        rng = random.Random(f"{params.seed}/{tree_index}")
        sampled_features = rng.sample(
            range(len(features)),
            max(1, round(len(features) * params.colsample_by_tree)),
        )
        self._sample = TreeSample(
            sorted(sampled_features), params.subsample, rng.getrandbits(64) | 1
        )

    def grow(self, blocks: Blocks, recent: Sequence[FlatTree]) -> None:
        """Split nodes while the loss decreases. `recent` holds trees not yet included in the blocks' scores."""
        n_features = len(self._sample.features)
        n_bins = 1 + max(map(len, self._edges))
        nodes_per_pass = max(1, HISTOGRAM_BINS_PER_PASS // (n_features * n_bins))
        histogram_fn = partial(
            gradient_histograms,
            recent=recent,
            sample=self._sample,
            objective=self._params.objective,
        )

        def compute_histograms(node_ids: Sequence[int]) -> np.ndarray:
            node_to_index = {node: index for index, node in enumerate(node_ids)}
            targets = build_flat_tree(
                node_to_index, self._splits, _MISSING_BIN, elsewhere=-1
            )
            shape = (len(node_ids), n_features, n_bins, 3)
            return blocks.sum(
                partial(histogram_fn, targets=targets, shape=shape), shape
            )

        self._add_node(ROOT_NODE_ID, compute_histograms([ROOT_NODE_ID])[0])
        while self._waiting:
            # LIFO order bounds the number of pending histograms, even for deep trees.
            children, parent_histograms = zip(*self._waiting[-nodes_per_pass:])
            del self._waiting[-nodes_per_pass:]
            for child, parent_histogram, histogram in zip(
                children, parent_histograms, compute_histograms(children)
            ):
                self._add_node(child, histogram)
                self._add_node(child ^ 1, parent_histogram - histogram)
        self.nodes.sort(key=lambda node: node.node)

    def routes(self) -> FlatTree:
        leaves = {
            node.node: node.leaf_value for node in self.nodes if node.feature is None
        }
        return build_flat_tree(leaves, self._splits, _MISSING_BIN)

    def _add_node(self, node: int, histogram: np.ndarray) -> None:
        sums = histogram[0].sum(axis=0)
        best_split = _find_best_split(histogram, self._params.reg_lambda)
        if best_split is None:
            self._add_leaf(node, sums)
            return
        feature = self._sample.features[best_split.feature]
        threshold = float(self._edges[feature][best_split.cut])
        self._splits[node] = Split(feature, best_split.cut)
        self.nodes.append(
            Node(
                self._number,
                node,
                self._features[feature],
                threshold,
                n_rows=int(sums[ROWS]),
            )
        )

        left, right = (
            side.sum(axis=0)
            for side in np.split(histogram[best_split.feature], [best_split.cut + 1])
        )
        if node.bit_length() == self._params.max_depth:
            self._add_leaf(2 * node, left)
            self._add_leaf(2 * node + 1, right)
        else:
            self._waiting.append((2 * node + int(right[ROWS] < left[ROWS]), histogram))

    def _add_leaf(self, node: int, sums: np.ndarray) -> None:
        regularized_hessian = sums[HESSIAN] + self._params.reg_lambda
        value = (
            -self._params.learning_rate * sums[GRADIENT] / regularized_hessian
            if regularized_hessian > 0
            else 0.0
        )
        self.nodes.append(
            Node(self._number, node, leaf_value=float(value), n_rows=int(sums[ROWS]))
        )


def _find_best_split(histogram: np.ndarray, reg_lambda: float) -> Split | None:
    """Return the histogram row and bin with the highest gain (first on ties), or None if no split reduces the loss."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        regularized_hessian = sums[..., HESSIAN] + reg_lambda
        return sums[..., GRADIENT] ** 2 / np.where(
            regularized_hessian > 0, regularized_hessian, np.inf
        )

    split_scores = np.where(
        (left[..., ROWS] > 0) & (right[..., ROWS] > 0),
        score_node(left) + score_node(right),
        0.0,
    )
    score_threshold = split_scores.max() * (1 - _GAIN_TOLERANCE)
    if score_threshold <= score_node(left[0, -1]):
        return None
    return Split(*np.argwhere(split_scores >= score_threshold)[0].tolist())
