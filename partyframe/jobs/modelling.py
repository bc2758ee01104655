"""Model training and prediction jobs.

Training requires `train_data`, `features`, `label`, `label_party` and `model_output`. Hyperparameters
can be set in `params` or at the top level of the config. Every party in `model_output` gets a full
copy of the model. If `test_data` is set, the trained model scores it and the predictions are written
to the `prediction_output` path of the `prediction_receiver`.

Prediction requires a saved model, `predict_data` and `output_path`. Output is written only for the
`receiver_party` and includes the keys and any `keep_columns`, which the receiver must own. The job
result exposes only the prediction count, never the values. In both cases the receiver defaults to
the label party.

Specify a saved model with `model_path` (one path per party), or with `model_registry` and `model_id`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, fields
from typing import Any

from pyspark.sql import SparkSession

from partyframe.functions.columns import column, require_numeric
from partyframe.jobs.config import JobConfig
from partyframe.jobs.tables import (
    deliver_tables,
    identifying_columns,
    output_format,
    read_joint_table,
)
from partyframe.models.boosting import BoostingParams, train_trees
from partyframe.models.linear import LinearModel
from partyframe.models.objectives import TrainingParams, prediction_columns
from partyframe.models.registry import load_registered_model
from partyframe.models.regression import RegressionParams, train_regression
from partyframe.models.store import (
    Model,
    SavedModel,
    TreeCheckpointStore,
    load_model,
    save_model,
)
from partyframe.models.trees import TreeModel
from partyframe.operators.alignment import JointTable
from partyframe.sources.delivery import OutputCommitter
from partyframe.sources.tables import read_table

# Takes the joint table, feature columns and label column; returns the model and its training metrics.
Trainer = Callable[[JointTable, list[str], str], tuple[Model, dict[str, Any]]]

# Included in results so that callers do not assume anything was encrypted.
_PLAINTEXT_FLAGS = {"secure_mode": False, "weights_encrypted": False}

# Training can only resume from a checkpoint if these fields and the params match the original request.
_TRAINING_LINEAGE_FIELDS = (
    "train_data",
    "keys",
    "row_order",
    "features",
    "label",
    "model_path",
    "model_registry",
    "model_id",
)


def run_regression_training(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Train a logistic or linear regression model. See `RegressionParams` for the supported `params`."""
    params = _parse_training_params(config, RegressionParams)

    def train(
        joint: JointTable, features: list[str], label: str
    ) -> tuple[Model, dict[str, Any]]:
        fit_result = train_regression(joint.frame, features, label, params, joint.keys)
        return fit_result.model, {
            "n_rows": fit_result.n_rows,
            "epochs": params.epochs,
            "final_loss": fit_result.final_loss,
        }

    result = _run_training(spark, config, train, asdict(params))
    return result | {"model_path": result["model_paths"], "params": asdict(params)}


def run_tree_training(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Train a boosted tree model. See `BoostingParams` for the supported `params`.

    If the request specifies a saved model, training warm-starts from it. If `progress_path` is set,
    each completed tree is checkpointed there, and rerunning the same request resumes from the latest
    checkpoint.
    """
    params = _parse_training_params(config, BoostingParams)
    base_model = (
        _load_saved_model(spark, config, TreeModel.model_type).model
        if _model_sources(config)
        else None
    )

    def train(
        joint: JointTable, features: list[str], label: str
    ) -> tuple[Model, dict[str, Any]]:
        initial_model = base_model or TreeModel(
            features, [], 0, params.base_score, params.objective
        )
        on_tree = None
        if config.has("progress_path"):
            lineage = {name: config.optional(name) for name in _TRAINING_LINEAGE_FIELDS}
            settings = lineage | asdict(params) | {"num_boost_round": None}
            checkpoint_store = TreeCheckpointStore(
                spark, config.text("progress_path"), settings
            )
            initial_model = checkpoint_store.extend(
                initial_model, params.num_boost_round
            )
            on_tree = checkpoint_store.record
        model = train_trees(
            joint.frame, features, label, params, joint.keys, initial_model, on_tree
        )
        return model, {"num_trees": model.num_trees}

    result = _run_training(spark, config, train, asdict(params))
    num_trees = result["training_metrics"]["num_trees"]
    return result | {
        "model_output": result["model_paths"],
        "num_trees": num_trees,
        "training_params": asdict(params),
    }


def run_regression_prediction(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Predict with a saved logistic or linear regression model."""
    return _run_prediction(spark, config, LinearModel.model_type)


def run_tree_prediction(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Predict with a saved boosted tree model."""
    return _run_prediction(spark, config, TreeModel.model_type)


class _PredictionRequest:
    """The input rows and output path for scoring, validated up front without needing a model."""

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        data: str,
        output: str,
        receiver: str,
        features: list[str],
    ):
        self._receiver = receiver
        self._paths = config.paths(output)
        self._format = output_format(config)
        if receiver not in list(self._paths):
            raise ValueError(f"{output} has no path for the receiver {receiver!r}")
        joint = read_joint_table(spark, config, data, features, keep_order=True)
        require_numeric(joint.frame, features)

        keep_columns = (
            config.names("keep_columns") if config.has("keep_columns") else []
        )
        if disallowed_columns := [
            name for name in keep_columns if joint.owners.get(name) != receiver
        ]:
            raise ValueError(
                f"keep_columns may only name the receiver's own columns, not {disallowed_columns}"
            )
        id_columns = joint.keys or sorted(identifying_columns(config, joint))
        receiver_aliases = {
            joint_name: party_name
            for party_name, joint_name in joint.layouts.get(receiver, {}).items()
        }
        self._rows = joint.frame
        self._kept = [
            column(name).alias(receiver_aliases.get(name, name))
            for name in dict.fromkeys([*id_columns, *keep_columns])
        ]

    def deliver(self, model: Model, committer: OutputCommitter) -> dict[str, Any]:
        predictions_df = model.predict(self._rows).select(
            *self._kept, *prediction_columns(model.objective)
        )
        row_counts = deliver_tables(
            committer, {self._receiver: predictions_df}, self._paths, self._format
        )
        return {
            "output_path": {self._receiver: self._paths[self._receiver]},
            "receiver_party": self._receiver,
            "num_predictions": row_counts[self._receiver],
        }


def _parse_training_params[T: TrainingParams](
    config: JobConfig, params_cls: type[T]
) -> T:
    nested = config.mapping("params")
    top_level = {
        field.name: config.required(field.name)
        for field in fields(params_cls)
        if config.has(field.name)
    }
    if conflicts := [
        name for name, value in top_level.items() if nested.get(name, value) != value
    ]:
        raise ValueError(f"{conflicts} have one value in params and another beside it")
    return params_cls.from_mapping({**top_level, **nested})


def _run_training(
    spark: SparkSession, config: JobConfig, train: Trainer, params: dict[str, Any]
) -> dict[str, Any]:
    inputs = config.paths("train_data")
    features = config.names("features")
    label = config.text("label")
    label_party = config.text("label_party")
    outputs = config.paths("model_output")
    if label_party not in inputs:
        raise ValueError(
            f"label_party {label_party!r} is not one of the parties {list(inputs)}"
        )
    joint = read_joint_table(spark, config, "train_data", [*features, label])
    test_request = None
    source_paths = list(inputs.values())
    if config.has("test_data"):
        receiver = config.optional("prediction_receiver", default=label_party)
        test_request = _PredictionRequest(
            spark, config, "test_data", "prediction_output", receiver, features
        )
        source_paths += config.paths("test_data").values()

    with OutputCommitter(spark, source_paths) as committer:
        staging_paths = [
            committer.draft(path) for path in dict.fromkeys(outputs.values())
        ]
        model, metrics = train(joint, features, label)
        saved_model = SavedModel(
            model, label, label_party, list(inputs), params, metrics
        )
        for staging_path in staging_paths:
            save_model(spark, saved_model, staging_path)
        test_result = test_request.deliver(model, committer) if test_request else {}
    result = {
        "model_paths": outputs,
        "parties": list(inputs),
        "features": features,
        "label": label,
    }
    prediction_path = (
        test_result["output_path"][test_result["receiver_party"]]
        if test_result
        else None
    )
    training_summary = {
        "model_saved": True,
        "training_metrics": metrics,
        "prediction_output": prediction_path,
    }
    return result | training_summary | test_result | _PLAINTEXT_FLAGS


def _run_prediction(
    spark: SparkSession, config: JobConfig, model_type: str
) -> dict[str, Any]:
    source_paths = [*_model_sources(config), *config.paths("predict_data").values()]
    saved_model = _load_saved_model(spark, config, model_type)
    receiver = config.optional("receiver_party", default=saved_model.label_party)
    request = _PredictionRequest(
        spark,
        config,
        "predict_data",
        "output_path",
        receiver,
        list(saved_model.model.features),
    )
    with OutputCommitter(spark, source_paths) as committer:
        return request.deliver(saved_model.model, committer) | _PLAINTEXT_FLAGS


def _model_sources(config: JobConfig) -> list[str]:
    """Return the paths to load a saved model from, or an empty list if no model is specified."""
    if config.has("model_registry"):
        return [config.text("model_registry")]
    return list(config.paths("model_path").values()) if config.has("model_path") else []


def _load_saved_model(
    spark: SparkSession, config: JobConfig, model_type: str
) -> SavedModel:
    if config.has("model_registry"):
        return load_registered_model(
            read_table(spark, config.text("model_registry")),
            config.text("model_id"),
            model_type,
        )
    first, *copies = (
        load_model(spark, path, model_type)
        for path in config.paths("model_path").values()
    )
    if any(copy.model != first.model for copy in copies):
        raise ValueError("the parties' copies in model_path are not the same model")
    return first
