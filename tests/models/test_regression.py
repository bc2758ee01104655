import math

import numpy as np
import pytest

from partyframe.functions.columns import quoted
from partyframe.functions.numbers import all_finite
from partyframe.models.linear import LinearModel
from partyframe.models.objectives import EmptyTrainingSetError, sampling_hash_sql
from partyframe.models.regression import RegressionParams, train_regression
from partyframe.plans import blocks
from tests.brute_force import clipped_line, run_gradient_descent, log_loss, logistic
from tests.support import INF, assert_rows, make_column_df, table

FEATURES = ["a", "b", "c.d"]
NEWTON = {"solver": "newton", "sig_type": "real", "penalty": "none"}
PENALTY_GRADIENTS = {
    "none": np.zeros_like,
    "l1": lambda weights: 0.1 * np.sign(weights),
    "l2": lambda weights: 0.1 * weights,
}


@pytest.fixture(scope="module")
def complete(sample):
    """Return the feature matrix, labels and amounts for rows with no missing features."""
    inputs = np.column_stack(list(sample.columns.values()))
    is_complete = ~np.isnan(inputs).any(axis=1)
    return inputs[is_complete], sample.labels[is_complete], sample.amounts[is_complete]


def coefficients(frame, label="label", features=FEATURES, **params):
    model = train_regression(
        frame, features, label, RegressionParams(**params), ["id"]
    ).model
    return np.append(model.weights, model.bias)


@pytest.mark.parametrize("penalty", PENALTY_GRADIENTS)
def test_logistic_gradient_descent_matches_numpy(sample, complete, penalty):
    inputs, labels, _ = complete
    assert coefficients(sample.frame, penalty=penalty) == pytest.approx(
        run_gradient_descent(inputs, labels, pull=PENALTY_GRADIENTS[penalty])
    )


def test_training_reports_row_count_and_loss(sample, complete):
    inputs, labels, _ = complete
    result = train_regression(
        sample.frame, FEATURES, "label", RegressionParams(sig_type="real")
    )
    *weights, bias = run_gradient_descent(inputs, labels, link=logistic)
    assert result.n_rows == len(labels)
    assert result.final_loss == pytest.approx(log_loss(labels, inputs @ weights + bias))


@pytest.mark.parametrize("batches", [None, 1], ids=["from moments", "by passes"])
def test_linear_gradient_descent_matches_numpy(sample, complete, batches):
    inputs, _, amounts = complete
    result = train_regression(
        sample.frame,
        FEATURES,
        "amount",
        RegressionParams(reg_type="linear", batches=batches),
    )
    *weights, bias = run_gradient_descent(inputs, amounts, link=np.positive)
    assert [*result.model.weights, result.model.bias] == pytest.approx([*weights, bias])
    assert result.final_loss == pytest.approx(
        np.mean((inputs @ weights + bias - amounts) ** 2)
    )


@pytest.mark.parametrize(
    "params",
    [{"batches": 8}, {"batch_size": 32}, {"batch_size": 130, "shard_rows": 1000}],
    ids=str,
)
def test_minibatch_training_approaches_optimum_regardless_of_partitioning(
    sample, complete, monkeypatch, params
):
    # Reduce the default shard size to about 125 rows.
    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 1250)
    optimum = run_gradient_descent(*complete[:2], epochs=500)
    coefs, repartitioned_coefs = (
        coefficients(sample.frame.repartition(n_partitions), **params)
        for n_partitions in (1, 5)
    )
    assert coefs == pytest.approx(repartitioned_coefs, abs=1e-12)
    assert (
        abs(coefs - optimum).max()
        < 0.2
        < abs(run_gradient_descent(*complete[:2]) - optimum).max()
    )


@pytest.mark.parametrize("batch_size", [16, 125, 126, 400])
def test_batch_size_is_consistent_below_and_above_shard_size(
    sample, monkeypatch, batch_size
):
    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 1250)
    hash_expr = sampling_hash_sql(["id"], FEATURES, "label")
    valid_df = sample.frame.filter(all_finite(FEATURES)).filter("label in (0, 1)")
    rows = sorted(
        valid_df.selectExpr(hash_expr, *map(quoted, FEATURES), "label").collect()
    )
    n_shards = math.ceil(len(rows) / 125)
    shards = [
        np.array([row[1:] for row in rows if row[0] % n_shards == shard])
        for shard in range(n_shards)
    ]

    def train_on_shard(coefs, shard):
        for batch in np.split(shard, range(batch_size, len(shard), batch_size)):
            inputs = np.column_stack([batch[:, :-1], np.ones(len(batch))])
            gradient = (
                (clipped_line(inputs @ coefs) - batch[:, -1])
                @ inputs
                / min(batch_size, len(shard))
            )
            coefs = coefs - 0.3 * (
                gradient + np.append(PENALTY_GRADIENTS["l2"](coefs[:-1]), 0)
            )
        return coefs

    expected = np.zeros(4)
    for _ in range(2):
        expected = sum(
            len(shard) * train_on_shard(expected, shard) for shard in shards
        ) / len(rows)
    assert n_shards > 3 and coefficients(
        sample.frame, batch_size=batch_size, epochs=2
    ) == pytest.approx(expected)


def test_batch_size_above_row_count_matches_full_batch(sample, complete):
    assert coefficients(sample.frame, batch_size=5000) == pytest.approx(
        run_gradient_descent(*complete[:2])
    )


@pytest.mark.parametrize("penalty", ["none", "l2"])
def test_newton_converges_on_unscaled_collinear_and_constant_features(
    sample, complete, penalty
):
    inputs, labels, _ = complete
    df = sample.frame.selectExpr(
        "id", "label", "a * 1000 as a", "b", "b * 2 as twin", "0D as zero"
    )
    inputs = np.column_stack(
        [
            inputs[:, :2] * [1000, 1],
            inputs[:, 1] * 2,
            np.zeros(len(labels)),
            np.ones(len(labels)),
        ]
    )
    coefs = coefficients(
        df, features=["a", "b", "twin", "zero"], **NEWTON | {"penalty": penalty}
    )
    gradient = (logistic(inputs @ coefs) - labels) @ inputs / len(labels) + np.append(
        PENALTY_GRADIENTS[penalty](coefs[:-1]), 0
    )
    assert abs(gradient).max() < 1e-7


def test_newton_terminates_on_perfectly_separable_classes(sample):
    df = sample.frame.selectExpr("a", "int(a > 0.3) as label")
    assert (
        train_regression(df, ["a"], "label", RegressionParams(**NEWTON)).final_loss
        < 1e-4
    )


@pytest.mark.parametrize(
    "params", [{}, {"batch_size": 32}, {"reg_type": "linear"}, NEWTON], ids=str
)
def test_rejects_training_data_without_valid_rows(sample, params):
    with pytest.raises(EmptyTrainingSetError):
        coefficients(sample.frame.filter("id < 0"), **params)


def test_newton_requires_both_classes(sample):
    with pytest.raises(EmptyTrainingSetError, match="both labels"):
        coefficients(sample.frame.filter("label = 1"), **NEWTON)


def test_raises_when_training_diverges(sample):
    with pytest.raises(ValueError, match="diverged"):
        coefficients(
            sample.frame, "amount", reg_type="linear", learning_rate=1e3, epochs=200
        )


@pytest.mark.parametrize(
    "params",
    [
        {"epoch": 3},
        {"epochs": 0},
        {"epochs": 2.5},
        {"learning_rate": "0.1"},
        {"sig_type": "t7"},
        {"solver": "newton"},
    ],
    ids=str,
)
def test_validation_error_names_invalid_parameter(params):
    with pytest.raises(ValueError, match=next(iter(params))):
        RegressionParams.from_mapping(params)


def test_prediction_is_null_when_feature_is_missing(spark):
    df = make_column_df(spark, [1.0, -9.0, None, INF])
    expected = [(float(clipped_line(1.5)), 1), (0.0, 0), (None, None), (None, None)]
    assert_rows(
        LinearModel(["x"], [2.0], -0.5).predict(df).select("probability", "prediction"),
        expected,
    )
    assert LinearModel(["x"], [2.0], -0.5, "linear").predict(df).columns == [
        "id",
        "x",
        "predicted_value",
    ]


def test_scoring_supports_1000_features(spark):
    feature_names = [f"x{index}" for index in range(1000)]
    wide_df = table(
        spark, ", ".join(f"{name} int" for name in feature_names), [range(1000)]
    )
    assert (
        LinearModel(feature_names, [0.5] * 1000, 1.0).with_score(wide_df, "z").first().z
        == 1 + sum(range(1000)) / 2
    )
