import numpy as np
import pytest

from partyframe.models import boosting, trees
from partyframe.models.boosting import BoostingParams, train_trees
from partyframe.models.objectives import EmptyTrainingSetError
from partyframe.models.trees import Node, TreeModel
from tests.brute_force import (
    assert_leaves_fit,
    train_reference_trees,
    log_loss,
    tree_scores,
)
from tests.support import INF, NAN, assert_rows, make_column_df, table, collect_column

FEATURES = ["a", "b", "c.d"]
SAMPLED = {"subsample": 0.7, "colsample_by_tree": 0.67, "max_depth": 2}
STUMP = [
    Node(0, 3, leaf_value=10.0),
    Node(0, 1, "x", 2.0),
    Node(0, 2, leaf_value=-10.0),
]


def train(frame, label="label", start=None, on_tree=None, **params):
    params = BoostingParams(**{"num_boost_round": 6, "max_depth": 3} | params)
    return train_trees(frame, FEATURES, label, params, ["id"], start, on_tree)


@pytest.fixture(scope="module")
def model(sample):
    return train(sample.frame)


@pytest.fixture(
    params=[trees.MAX_EXPRESSION_NODES, 0], ids=["small model", "large model"]
)
def either_way_of_scoring(request, monkeypatch):
    monkeypatch.setattr(trees, "MAX_EXPRESSION_NODES", request.param)


def test_classification_loss_is_comparable_to_greedy_boosting(sample, model):
    scores = assert_leaves_fit(model.nodes, sample.columns, sample.labels)
    reference_scores = tree_scores(
        train_reference_trees(sample.columns, sample.labels, trees=6, depth=3),
        sample.columns,
    )
    assert (
        log_loss(sample.labels, scores)
        < log_loss(sample.labels, reference_scores) + 0.01
    )
    assert {node.tree for node in model.nodes} == set(range(6)) and max(
        node.node for node in model.nodes
    ) < 16


def test_regression_trees_fit_training_data_from_base_score(sample):
    nodes = train(sample.frame, "amount", objective="linear", base_score=20.0).nodes
    predictions = assert_leaves_fit(
        nodes, sample.columns, sample.amounts, "linear", start=20.0
    )
    assert np.mean((predictions - sample.amounts) ** 2) < 0.35 * sample.amounts.var()


def test_spark_scores_match_reference_tree_traversal(
    sample, model, either_way_of_scoring
):
    scored_df = model.with_score(sample.frame.filter("id >= 0"), "z")
    assert collect_column(scored_df, "z") == pytest.approx(
        tree_scores(model.nodes, sample.columns)
    )


def test_values_at_threshold_go_left_and_missing_values_go_right(
    spark, either_way_of_scoring
):
    scored_df = TreeModel(["x"], STUMP, 1, base_score=1.0).with_score(
        make_column_df(spark, [2.0, 2.1, None, NAN, -INF]), "z"
    )
    assert collect_column(scored_df, "z") == [-9, 11, 11, 11, 11]


def test_splits_on_missing_values(spark):
    df = table(
        spark,
        "x double, empty double, label int",
        [(1.0, None, 0), (2.0, None, 0), (None, None, 1)],
    )
    nodes = train_trees(
        df, ["empty", "x"], "label", BoostingParams(num_boost_round=1)
    ).nodes
    assert [(node.feature, node.n_rows) for node in nodes] == [
        ("x", 3),
        (None, 2),
        (None, 1),
    ]


def test_trees_do_not_depend_on_partitions_passes_or_checkpoints(
    sample, model, monkeypatch
):
    monkeypatch.setattr(boosting, "HISTOGRAM_BINS_PER_PASS", 1)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert_rows(train(sample.frame.repartition(7)).nodes, model.nodes)


def test_training_is_unaffected_by_cache_eviction(spark, sample, model):
    assert_rows(
        train(sample.frame, on_tree=lambda nodes: spark.catalog.clearCache()).nodes,
        model.nodes,
    )


def test_resumed_training_matches_uninterrupted_training(sample):
    full_model = train(sample.frame, **SAMPLED)
    partial_model = train(sample.frame.repartition(2), num_boost_round=2, **SAMPLED)
    assert_rows(
        train(sample.frame.repartition(5), start=partial_model, **SAMPLED).nodes,
        full_model.nodes,
    )


def test_subsamples_rows_and_features_per_tree_using_seed(sample):
    nodes, other_nodes = (
        train(sample.frame, seed=seed, **SAMPLED).nodes for seed in (1, 2)
    )
    sample_sizes, other_sample_sizes = (
        [node.n_rows for node in ensemble if node.node == 1]
        for ensemble in (nodes, other_nodes)
    )
    assert (
        sample_sizes == pytest.approx([630] * 6, abs=50)
        and len(set(sample_sizes)) > 1
        and sample_sizes != other_sample_sizes
    )
    assert all(
        len({node.feature for node in nodes if node.tree == tree} - {None}) <= 2
        for tree in range(6)
    )


def test_rejects_unlabelled_training_data(sample):
    with pytest.raises(EmptyTrainingSetError):
        train(sample.frame.filter("id < 0"))


def test_rejects_resuming_with_different_objective(sample, model):
    with pytest.raises(ValueError, match="another objective"):
        train(sample.frame, start=model, objective="linear")


@pytest.mark.parametrize(
    "nodes",
    [[], STUMP[:2], STUMP * 2, [*STUMP[:2], Node(0, 2)], [*STUMP, Node(None, 1)]],
)
def test_rejects_malformed_model(nodes):
    with pytest.raises(ValueError, match="incomplete"):
        TreeModel(["x"], nodes, 1)


@pytest.mark.parametrize(
    "params",
    [{"max_depth": 0}, {"subsample": 0}, {"objective": "rank"}, {"trees": 1}],
    ids=str,
)
def test_validation_error_names_invalid_parameter(params):
    with pytest.raises(ValueError, match=next(iter(params))):
        BoostingParams.from_mapping(params)
