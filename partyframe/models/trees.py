"""Gradient-boosted tree model and scoring."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from partyframe.functions.columns import literal_sql, require_numeric
from partyframe.functions.numbers import finite_or_null, number_sql
from partyframe.models.objectives import SCORE, with_predictions
from partyframe.models.routes import (
    ROOT_NODE_ID,
    FlatTree,
    Split,
    add_tree_scores,
    build_flat_tree,
)

# Models with up to this many nodes are scored with a SQL expression. NumPy is much faster for larger ones.
MAX_EXPRESSION_NODES = 1000

NODE_SCHEMA = "tree int, node int, feature string, threshold double, leaf_value double, n_rows bigint"


class Node(NamedTuple):
    """A split node, or a leaf if `feature` is None.

    Node n routes values <= `threshold` to node 2n and all others, including missing values, to 2n + 1.
    `n_rows` is the number of training rows that reached the node, if known.
    """

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    leaf_value: float | None = None
    n_rows: int | None = None


# The nodes of one tree, keyed by node ID.
Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of trees, indexed from 0, plus a base score. Produces a prediction for every row."""

    model_type: ClassVar[str] = "boost"

    features: Sequence[str]
    nodes: Sequence[Node]
    num_trees: int
    base_score: float = 0.0
    objective: str = "logistic"

    def __post_init__(self) -> None:
        node_keys = {(node.tree, node.node) for node in self.nodes}
        if len(node_keys) < len(self.nodes) or any(None in key for key in node_keys):
            raise ValueError(
                "the model is incomplete: a node has no number or occurs twice"
            )
        trees = self._trees()
        for tree_id in sorted({*range(self.num_trees), *trees}):
            if not self._is_whole(trees.get(tree_id, {}), ROOT_NODE_ID):
                raise ValueError(
                    f"the model is incomplete: tree {tree_id} is missing or damaged"
                )

    def with_score(self, frame: DataFrame, name: str) -> DataFrame:
        """Add the raw score as column `name`: the base score plus each tree's leaf value, before any sigmoid."""
        require_numeric(frame, self.features)
        if len(self.nodes) > MAX_EXPRESSION_NODES:
            return frame.withColumn(name, self._score_in_numpy())
        used_features = {node.feature for node in self.nodes}
        aliases = {
            feature: f"_input{index}"
            for index, feature in enumerate(self.features)
            if feature in used_features
        }
        prepared_df = frame.withColumns(
            {alias: finite_or_null(feature) for feature, alias in aliases.items()}
        )
        return prepared_df.withColumn(name, self._score_in_sql(aliases)).drop(
            *aliases.values()
        )

    def predict(self, frame: DataFrame) -> DataFrame:
        """Add `probability` and `prediction`, or `predicted_value` for the linear objective."""
        return with_predictions(self.with_score(frame, SCORE), self.objective)

    def _trees(self) -> dict[int, Tree]:
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree][node.node] = node
        return dict(sorted(trees.items()))

    def _is_whole(self, tree: Tree, place: int) -> bool:
        node = tree.get(place)
        if node is None or node.feature is None:
            return node is not None and node.leaf_value is not None
        is_valid_split = node.feature in self.features and node.threshold is not None
        return (
            is_valid_split
            and self._is_whole(tree, 2 * place)
            and self._is_whole(tree, 2 * place + 1)
        )

    def _score_in_sql(self, aliases: Mapping[str, str]) -> Column:
        def build_tree_sql(tree: Tree, place: int) -> str:
            node = tree[place]
            if node.feature is None:
                return literal_sql(float(node.leaf_value))
            goes_left = (
                f"{aliases[node.feature]} <= {literal_sql(float(node.threshold))}"
            )
            return f"if({goes_left}, {build_tree_sql(tree, 2 * place)}, {build_tree_sql(tree, 2 * place + 1)})"

        base_score_sql = literal_sql(float(self.base_score))
        tree_exprs = [
            build_tree_sql(tree, ROOT_NODE_ID) for tree in self._trees().values()
        ]
        # Summing ten trees with `+` generates a method too large to JIT-compile, which is slower than `aggregate`.
        return expr(
            f"aggregate(array({', '.join(tree_exprs)})::array<double>, {base_score_sql}, (total, leaf) -> total + leaf)"
        )

    def _score_in_numpy(self) -> Column:
        base_score = self.base_score
        flat_trees = list(map(self._routes, self._trees().values()))

        @arrow_udf("double")
        def tree_score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                add_tree_scores(
                    base_score,
                    flat_trees,
                    np.stack([values.to_numpy() for values in columns]),
                )
            )

        return tree_score(
            *[
                expr(f"coalesce({number_sql(feature)}, double('inf'))")
                for feature in self.features
            ]
        )

    def _routes(self, tree: Tree) -> FlatTree:
        # Missing values are encoded as infinity, so cap thresholds at the largest finite float.
        splits = {
            node_id: Split(
                self.features.index(node.feature),
                np.fmin(node.threshold, np.finfo(float).max),
            )
            for node_id, node in tree.items()
            if node.feature is not None
        }
        leaf_values = {
            node_id: node.leaf_value
            for node_id, node in tree.items()
            if node_id not in splits
        }
        return build_flat_tree(leaf_values, splits, ceiling=np.float64(np.inf))
