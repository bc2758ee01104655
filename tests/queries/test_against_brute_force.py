"""Check queries with no SQL equivalent against brute-force implementations or their stated error bounds."""

from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest

from partyframe.models.registry import load_registered_model
from partyframe.models.trees import Node
from partyframe.queries import (
    evaluation,
    intersection,
    modelling,
    party_files,
    preparation,
    statistics,
    workflows,
)
from partyframe.queries.dataset import (
    KEYS,
    MODEL_FEATURES,
    PARTIES,
    PROFILE_COLUMNS,
    USAGE_COLUMNS,
    Dataset,
)
from partyframe.queries.evaluation_sql import CLASSIFIER_METRICS_SQL
from partyframe.queries.party_files_sql import JOINT_TABLE_SQL
from tests import brute_force
from tests.brute_force import (
    assert_leaves_fit,
    train_reference_trees,
    is_approx_quantile,
    log_loss,
    logistic,
    tree_scores,
)
from tests.support import INF, assert_rows, database


@pytest.fixture(scope="module")
def joint(tables) -> pd.DataFrame:
    """Return the joint table with missing and infinite numeric values replaced by NaN."""
    joint_df = database(tables).sql(JOINT_TABLE_SQL).df()
    return joint_df.astype(
        dict.fromkeys(joint_df.select_dtypes("number"), float)
    ).replace([INF, -INF], np.nan)


@pytest.fixture(scope="module")
def labelled(joint) -> pd.DataFrame:
    return joint[joint["label"].isin([0, 1])]


@pytest.fixture
def run(spark, tables):
    return lambda query: query(spark, str(tables)).collect()


def to_features_and_labels(rows, label_column="label"):
    return {name: rows[name].to_numpy() for name in rows.select_dtypes("number")}, rows[
        label_column
    ].to_numpy()


def finite_values(tables, party, column):
    return (
        database(tables)
        .sql(f"select {column} from {party} where isfinite({column}::double)")
        .fetchnumpy()[column]
    )


def coefficients(rows):
    weights = {row.feature: row.weight for row in rows}
    return np.array([weights[name] for name in [*MODEL_FEATURES, "bias"]])


def test_custom_function_preserves_other_columns(spark, tables):
    result_df = party_files.party_custom_function(spark, str(tables)).drop(
        "city", "debt"
    )
    expected_sql = f"select * exclude (city), if(income >= 0, ln(income + 1), null) from ({JOINT_TABLE_SQL})"
    assert_rows(result_df, database(tables).sql(expected_sql).fetchall())


def test_intersection_size_estimates(run, tables):
    keys = {
        name: set(database(tables).sql(f"select {KEYS[name]} from {name}").fetchall())
        for name in PARTIES
    }
    keys = {name: party_keys - {(None,)} for name, party_keys in keys.items()}
    estimates = {row[:2]: row[2:] for row in run(intersection.psi_size_estimate)}
    for x, y in combinations(PARTIES, 2):
        assert estimates[x, y] == pytest.approx(
            (len(keys[x]), len(keys[y]), len(keys[x] & keys[y])), rel=0.03
        )


def test_approximate_bins(run, tables):
    rows = sorted(run(preparation.quantile_binning_approx))
    assert {row.column_name for row in rows} == set(USAGE_COLUMNS)
    for name, group in groupby(rows, lambda row: row.column_name):
        bins, values = list(group), finite_values(tables, "party_c", name)
        edges = [bins[0].lower_edge, *(row.upper_edge for row in bins)]
        assert (edges[0], edges[-1]) == (values.min(), values.max())
        assert all(
            any(is_approx_quantile(values, edge, decile / 10, 0.001) for edge in edges)
            for decile in range(1, 10)
        )
        assert [row.n_rows for row in bins] == list(
            np.bincount(np.searchsorted(edges[1:], values))
        )


def test_approximate_quartiles(run, tables):
    rows = run(statistics.table_quartiles_approx)
    assert len(rows) == 23
    for row in rows:
        values = finite_values(tables, row.party, row.column_name)
        assert row.value_count == len(values)
        for quartile, estimate in enumerate(row[3:]):
            assert (
                is_approx_quantile(values, estimate, quartile / 4, 0.001)
                if len(values)
                else estimate is None
            )


def test_approximate_auc_and_ks(run, tables):
    exact = database(tables).sql(
        f"select model_name, tp + fn, fp + tn, auc, ks from ({CLASSIFIER_METRICS_SQL})"
    )
    assert_rows(run(evaluation.binary_eval_approx), exact.fetchall(), tolerance=0.002)


def test_variance_inflation_factors(run, joint):
    complete_df = joint[[*PROFILE_COLUMNS, *MODEL_FEATURES]].dropna()
    expected = zip(complete_df, brute_force.inflation_factors(complete_df.to_numpy()))
    assert_rows([row[:2] for row in run(statistics.vif_job)], expected, tolerance=1e-7)


@pytest.mark.parametrize(
    "query", [modelling.lr_train_minibatch, modelling.lr_train_small_batches]
)
def test_minibatch_gradient_descent_approaches_optimum(run, labelled, query):
    train_df = labelled.dropna(subset=MODEL_FEATURES)
    rows = run(query)
    optimum = brute_force.run_gradient_descent(
        train_df[MODEL_FEATURES].to_numpy(), train_df["label"].to_numpy(), epochs=1000
    )
    assert abs(coefficients(rows) - optimum).max() < 0.2 and {
        row.n_rows for row in rows
    } == {len(train_df)}


def test_gradient_is_near_zero_at_convergence(run, labelled):
    train_df = labelled.dropna(subset=MODEL_FEATURES)
    rows = run(modelling.lr_train_converged)
    features = train_df[MODEL_FEATURES].assign(bias=1).to_numpy()
    labels = train_df["label"].to_numpy()
    scores = features @ coefficients(rows)
    assert abs((logistic(scores) - labels) @ features / len(labels)).max() < 1e-6
    assert rows[0].final_loss == pytest.approx(log_loss(labels, scores))


def test_classification_trees(run, labelled):
    columns, labels = to_features_and_labels(labelled)
    scores = assert_leaves_fit(
        [Node(*row) for row in run(modelling.gbt_train_job)], columns, labels
    )
    reference = train_reference_trees(
        {name: columns[name] for name in MODEL_FEATURES}, labels
    )
    assert (
        log_loss(labels, scores)
        < log_loss(labels, tree_scores(reference, columns)) + 0.02
    )


def test_regression_trees(run, joint):
    columns, spend = to_features_and_labels(joint.dropna(subset="spend"), "spend")
    fitted = assert_leaves_fit(
        [Node(*row) for row in run(modelling.gbt_train_linear)],
        columns,
        spend,
        "linear",
    )
    reference = train_reference_trees(
        {name: columns[name] for name in MODEL_FEATURES}, spend, objective="linear"
    )
    assert (
        np.mean((fitted - spend) ** 2)
        < np.mean((tree_scores(reference, columns) - spend) ** 2) + 0.02 * spend.var()
    )


def test_trees_with_row_subsampling(run, labelled):
    (columns, labels), nodes = to_features_and_labels(labelled), [
        Node(*row) for row in run(modelling.gbt_train_subsample)
    ]
    assert [
        node.n_rows / len(labels) for node in nodes if node.node == 1
    ] == pytest.approx([0.8] * 10, abs=0.04)
    reference = train_reference_trees(
        {name: columns[name] for name in MODEL_FEATURES}, labels
    )
    assert (
        log_loss(labels, tree_scores(nodes, columns))
        < log_loss(labels, tree_scores(reference, columns)) + 0.04
    )


def test_boosting_resumes_from_saved_model(spark, tables, run, labelled):
    saved = load_registered_model(
        Dataset(spark, str(tables)).table("saved_models"), "gbt_main", "boost"
    ).model
    (columns, labels), nodes = to_features_and_labels(labelled), [
        Node(*row) for row in run(modelling.gbt_train_resume)
    ]
    base_scores = tree_scores(saved.nodes, columns, saved.base_score)
    scores = assert_leaves_fit(nodes, columns, labels, start=base_scores)
    reference = train_reference_trees(
        {name: columns[name] for name in saved.features},
        labels,
        trees=5,
        start=base_scores,
    )
    assert {node.tree for node in nodes} == set(range(10, 15))
    assert (
        log_loss(labels, scores)
        < log_loss(labels, tree_scores(reference, columns, base_scores)) + 0.02
    )


def test_trees_generalize_to_held_out_months(run, labelled):
    is_test = labelled["a_month"].isin(workflows.TEST_MONTHS)
    (x_train, y_train), (x_test, y_test) = to_features_and_labels(
        labelled[~is_test]
    ), to_features_and_labels(labelled[is_test])
    reference = train_reference_trees(
        {name: x_train[name] for name in MODEL_FEATURES}, y_train
    )
    uids, labels, probabilities, _ = map(
        np.array, zip(*run(workflows.workflow_gbt_test_data))
    )
    assert sorted(uids) == sorted(labelled[is_test]["uid"])
    reference_auc, _ = brute_force.auc_and_ks(y_test, tree_scores(reference, x_test))
    assert brute_force.auc_and_ks(labels, probabilities)[0] > reference_auc - 0.02
