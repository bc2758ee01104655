"""Queries for model training on the joint table, prediction with saved models, and model export and import."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from partyframe.functions.sigmoids import SIGMOIDS, sigmoid
from partyframe.jobs.tables import deliver_tables
from partyframe.models.linear import LinearModel
from partyframe.models.objectives import EmptyTrainingSetError
from partyframe.models.registry import (
    export_models,
    import_models,
    load_registered_model,
)
from partyframe.models.store import SavedModel, load_model
from partyframe.models.trees import NODE_SCHEMA, TreeModel
from partyframe.queries.dataset import LABEL_PARTY, MODEL_FEATURES, Dataset
from partyframe.session import local_frame
from partyframe.sources.delivery import OutputCommitter

WEIGHTS = LinearModel.model_type
TREES = TreeModel.model_type
_TRAINING_JOBS = {WEIGHTS: "ss_lr", TREES: "ss_xgb"}


def lr_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on ten features from two parties, save it, and return its weights."""
    return _train_weights(Dataset(spark, data_dir), "label")


def linreg_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear regression to predict `spend`."""
    return _train_weights(Dataset(spark, data_dir), "spend", reg_type="linear")


def lr_train_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression with L1 regularization, which shrinks weak features' weights towards zero."""
    return _train_weights(Dataset(spark, data_dir), "label", penalty="l1")


def lr_train_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression with eight mini-batches per epoch."""
    return _train_weights(Dataset(spark, data_dir), "label", batches=8)


def lr_train_small_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression with a batch size of 32, processing shards in parallel."""
    return _train_weights(Dataset(spark, data_dir), "label", batch_size=32)


def lr_train_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unregularized logistic regression to convergence and report its final loss."""
    params = {"solver": "newton", "sig_type": "real", "penalty": "none"}
    return _train_weights(
        Dataset(spark, data_dir), "label", metrics=["final_loss", "n_rows"], **params
    )


def lr_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the matched entities with a saved logistic model. Only the label owner receives the predictions."""
    data = Dataset(spark, data_dir)
    return predict(data, WEIGHTS, **data.registered("lr_main"))


def lr_sigmoid_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the matched entities with the exact sigmoid and each polynomial approximation, for comparison."""
    data = Dataset(spark, data_dir)
    scored_df = load_registered_model(
        data.table("saved_models"), "lr_cubic", WEIGHTS
    ).model.with_score(data.joint().frame, "z")
    return scored_df.select(
        "uid",
        "z",
        *[sigmoid(col("z"), variant).alias(f"p_{variant}") for variant in SIGMOIDS],
    )


def lr_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and re-import the registry's linear models, with a validation result for every model."""
    data = Dataset(spark, data_dir)
    validation_df = export_models(
        data.table("saved_models"), WEIGHTS, data.output("models")
    )
    imported_df = import_models(spark, data.output("models"), WEIGHTS)
    columns = ["objective", "sig_type", "label_party", "bias", "features", "weights"]
    return validation_df.join(
        imported_df.select("model_id", *columns), "model_id", "left"
    )


def gbt_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ten-tree GBT classifier on ten features from two parties, save it, and return its nodes."""
    return _tree_nodes_frame(spark, train(Dataset(spark, data_dir), TREES, "label"))


def gbt_train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ten-tree GBT regressor to predict `spend`."""
    return _tree_nodes_frame(
        spark,
        train(Dataset(spark, data_dir), TREES, "spend", params={"objective": "linear"}),
    )


def gbt_train_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ten-tree GBT classifier with seeded 80% row and feature subsampling per tree."""
    params = {"subsample": 0.8, "colsample_by_tree": 0.8, "seed": 42}
    return _tree_nodes_frame(
        spark, train(Dataset(spark, data_dir), TREES, "label", params=params)
    )


def gbt_train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training a saved model for five more trees, checkpointing after each, and return the new nodes."""
    data = Dataset(spark, data_dir)
    base_model = load_registered_model(
        data.table("saved_models"), "gbt_main", TREES
    ).model
    settings = {
        **data.registered("gbt_main"),
        "features": base_model.features,
        "progress_path": data.output("progress"),
    }
    extended_model = train(
        data,
        TREES,
        "label",
        params={"num_boost_round": base_model.num_trees + 5},
        **settings,
    )
    return _tree_nodes_frame(spark, extended_model).filter(
        col("tree") >= base_model.num_trees
    )


def gbt_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the matched entities with a saved GBT model. Only the label owner receives the predictions."""
    data = Dataset(spark, data_dir)
    return predict(data, TREES, **data.registered("gbt_main"))


def gbt_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and re-import the registry's valid tree models, and return the imported nodes."""
    data = Dataset(spark, data_dir)
    export_models(data.table("saved_models"), TREES, data.output("models"))
    imported_df = import_models(spark, data.output("models"), TREES)
    return imported_df.selectExpr(
        "model_id", "inline(nodes)", "objective", "bias as base_score"
    )


def regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict `spend` for each matched entity with both a saved linear model and a saved GBT model."""
    data = Dataset(spark, data_dir)
    registry_df = data.table("saved_models")
    paths = data.outputs("predictions", [LABEL_PARTY])
    scored_df = load_registered_model(
        registry_df, "lr_spend", WEIGHTS
    ).model.with_score(data.joint().frame, "linear_value")
    scored_df = load_registered_model(registry_df, "gbt_spend", TREES).model.with_score(
        scored_df, "tree_value"
    )
    with OutputCommitter(spark) as committer:
        deliver_tables(
            committer,
            {LABEL_PARTY: scored_df.select("uid", "linear_value", "tree_value")},
            paths,
        )
    return data.delivered(paths)


def train(
    data: Dataset, model_type: str, label: str, **settings: Any
) -> SavedModel | None:
    """Run a training job and return the saved model, or None if the training set is empty."""
    defaults = {
        "train_data": data.inputs(),
        "features": MODEL_FEATURES,
        "model_output": data.outputs("model"),
    }
    try:
        result = data.run(
            _TRAINING_JOBS[model_type],
            label=label,
            label_party=LABEL_PARTY,
            **defaults | settings,
        )
    except EmptyTrainingSetError:
        return None
    return load_model(data.spark, result["model_paths"][LABEL_PARTY], model_type)


def predict(data: Dataset, model_type: str, **settings: Any) -> DataFrame:
    """Run a prediction job and read the receiver's output file."""
    defaults = {
        "predict_data": data.inputs(),
        "output_path": data.outputs("predictions"),
    }
    result = data.run(f"{_TRAINING_JOBS[model_type]}_predict", **defaults | settings)
    return data.delivered(result["output_path"])


def _train_weights(
    data: Dataset, label: str, metrics: Sequence[str] = ("n_rows",), **params: Any
) -> DataFrame:
    rows = []
    if saved := train(data, WEIGHTS, label, params=params):
        weights = [
            *zip(saved.model.features, saved.model.weights),
            ("bias", saved.model.bias),
        ]
        rows = [
            (
                *pair,
                saved.training_metrics["final_loss"],
                saved.training_metrics["n_rows"],
            )
            for pair in weights
        ]
    weights_df = local_frame(
        data.spark,
        rows,
        "feature string, weight double, final_loss double, n_rows bigint",
    )
    return weights_df.select("feature", "weight", *metrics)


def _tree_nodes_frame(spark: SparkSession, saved: SavedModel | None) -> DataFrame:
    return local_frame(spark, saved.model.nodes if saved else [], NODE_SCHEMA)
