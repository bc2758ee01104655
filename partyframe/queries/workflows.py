"""End-to-end workflows in which each step consumes the previous step's output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from partyframe.functions.csv_text import is_number
from partyframe.functions.numbers import all_finite
from partyframe.jobs.config import JobConfig
from partyframe.jobs.evaluation import summarize_binary_evaluation
from partyframe.jobs.preparation import prepare
from partyframe.jobs.recipes import load_recipe, save_recipe
from partyframe.jobs.tables import deliver_tables
from partyframe.jobs.uploads import quarantine_records
from partyframe.models.registry import load_registered_model
from partyframe.models.store import SavedModel
from partyframe.operators.alignment import JointTable, align_parties
from partyframe.operators.binning import fit_equal_width_bins
from partyframe.operators.encoding import fit_label_encoder
from partyframe.operators.evaluation import evaluate_binary
from partyframe.operators.filling import fit_filler
from partyframe.operators.fitted import TransformerPipeline
from partyframe.operators.intersection import intersect
from partyframe.operators.parties import Party
from partyframe.operators.scaling import fit_minmax_scaler, fit_standard_scaler
from partyframe.operators.statistics import numeric_moments
from partyframe.plans.storage import cached
from partyframe.queries.dataset import (
    LABEL_PARTY,
    MODEL_FEATURES,
    PROFILE_COLUMNS,
    Dataset,
    union_with_source,
)
from partyframe.queries.modelling import TREES, WEIGHTS, predict, train
from partyframe.session import run_concurrently, map_concurrently, local_frame
from partyframe.sources.csv_records import get_valid_records
from partyframe.sources.delivery import OutputCommitter, commit_json
from partyframe.sources.file_order import FILE_ORDER

TEST_MONTHS = ("2025-10", "2025-11", "2025-12")

# File name in `party_lines` and schema of each party's export. The label is read as a string so that
# a non-numeric label does not invalidate the record.
EXPORTS = {
    "party_a": (
        "export_a.csv",
        {
            "uid": "string",
            "age": "double",
            "income": "double",
            "branch": "string",
            "remark": "string",
        },
    ),
    "party_b": (
        "export_b.csv",
        {
            "uid": "string",
            "education_years": "double",
            "work_years": "double",
            "label": "string",
        },
    ),
}

_PROFILE_TRAINING = {
    "features": PROFILE_COLUMNS,
    "params": {"epochs": 3, "learning_rate": 0.1},
}


def workflow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect, standardize, profile, train, predict and evaluate, then return a one-row summary.

    The parties are aligned once and the joint table is reused across steps. Per-party files are side outputs.
    """
    data = Dataset(spark, data_dir)
    joint = data.joint()
    paths = data.outputs("scaled")

    def train_and_evaluate(
        scaled: JointTable,
    ) -> tuple[int, float | None, float | None, float | None]:
        aligned = dict.fromkeys(["train_data", "predict_data"], scaled)
        saved_model = train(
            data,
            WEIGHTS,
            "label",
            train_data=paths,
            aligned=aligned,
            **_PROFILE_TRAINING,
        )
        if saved_model is None:
            return 0, None, None, None
        _predict_with_saved_model(data, WEIGHTS, paths, "label", aligned=aligned)
        metrics = _evaluate_classes(data)
        return (
            saved_model.training_metrics["n_rows"],
            saved_model.model.bias,
            metrics["auc"],
            metrics["accuracy"],
        )

    with cached(joint.frame) as joint_df:
        scaled = replace(
            joint,
            frame=fit_standard_scaler(joint_df, PROFILE_COLUMNS).transform(joint_df),
        )
        psi_settings = {
            "input_paths": data.inputs(),
            "output_paths": data.outputs("common"),
            "output_format": "parquet",
        }
        actions = [
            partial(train_and_evaluate, scaled),
            partial(_write_party_outputs, joint, scaled.frame, paths),
            partial(_describe_profile, data, scaled, paths),
            partial(data.run, "psi", **psi_settings),
        ]
        summary, row_counts, *_ = run_concurrently(spark, actions)
    schema = "aligned_rows bigint, kept_rows bigint, bias double, auc double, accuracy double"
    return local_frame(spark, [(row_counts[LABEL_PARTY], *summary)], schema)


def workflow_plain_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest external CSV exports, quarantine malformed records, then intersect, preprocess, train and predict."""
    data = Dataset(spark, data_dir)
    records = data.csv_files(EXPORTS)
    paths = data.outputs("ready")
    prediction_paths = data.outputs("predictions", [LABEL_PARTY])
    commit_json(
        spark,
        data.output("quarantined.json"),
        quarantine_records(spark, records, data.outputs("quarantine")),
    )
    parties = {
        party: Party(get_valid_records(df), ["uid"], FILE_ORDER)
        for party, df in records.items()
    }
    with OutputCommitter(spark) as committer:
        matched_dfs = map_concurrently(
            spark, parties, lambda party: intersect(parties, party).drop(FILE_ORDER)
        )
        deliver_tables(committer, matched_dfs, data.outputs("common"))

    joint = align_parties(parties)
    with cached(joint.frame) as joint_df:
        pipeline = TransformerPipeline(
            [
                fit_standard_scaler(joint_df, PROFILE_COLUMNS),
                fit_label_encoder(joint_df, ["branch"]),
            ]
        )
        label = when(is_number(col("label")), col("label").try_cast("double"))
        prepared = replace(
            joint, frame=pipeline.transform(joint_df).withColumn("label", label)
        )

        def train_and_evaluate() -> SavedModel | None:
            inputs = dict.fromkeys(["train_data", "test_data"], paths)
            test_settings = {
                "prediction_output": prediction_paths,
                "keep_columns": ["label"],
                "aligned": dict.fromkeys(inputs, prepared),
            }
            if saved_model := train(
                data, WEIGHTS, "label", **inputs, **test_settings, **_PROFILE_TRAINING
            ):
                _evaluate_classes(data)
            return saved_model

        write_outputs = partial(
            _write_party_outputs, joint, pipeline.transform(joint_df), paths, "csv"
        )
        saved_model, *_ = run_concurrently(
            spark,
            [
                train_and_evaluate,
                write_outputs,
                partial(_describe_profile, data, prepared, paths),
            ],
        )

    prepared_df = data.delivered(paths).select(
        "uid", "remark", col("branch").alias("branch_code"), *PROFILE_COLUMNS
    )
    if saved_model is None:
        return prepared_df.withColumn("probability", lit(None).cast("double"))
    return prepared_df.join(
        data.delivered(prediction_paths).select("uid", "probability"), "uid"
    )


def workflow_apply_saved_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a preprocessing recipe on the training months, then load it and apply it to the last quarter."""
    data = Dataset(spark, data_dir)
    joint = data.joint()
    recipe_path = data.output("recipe")
    paths = data.outputs("ready")
    steps = [
        ("fill_mean", ["income"]),
        ("standard_scaler", ["income"]),
        ("minmax_scaler", ["debt_ratio"]),
        ("label_encoder", ["employer"]),
    ]
    columns = ["income", "debt_ratio", "employer"]
    with cached(joint.frame.filter(~_is_test_month()).select(*columns)) as train_df:
        save_recipe(train_df, steps, recipe_path)
    load_recipe(spark, recipe_path).deliver(
        replace(joint, frame=joint.frame.filter(_is_test_month())), paths
    )
    return data.delivered(paths).select("uid", *columns)


def workflow_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute four columns, then scale, bin or encode them, and write a training-ready file for each party."""

    def fit_pipeline(df: DataFrame, columns: list[str]) -> TransformerPipeline:
        imputer_fits = [
            lambda: fit_filler(df, ["income"], "median"),
            lambda: fit_filler(df, ["debt_ratio"], "mean"),
            lambda: fit_filler(df, ["work_years"], "constant", 0),
            lambda: fit_filler(df, ["occupation"], "mode"),
        ]
        imputer = TransformerPipeline(run_concurrently(spark, imputer_fits))
        imputed_df = imputer.transform(df.select(*columns))
        transformer_fits = [
            lambda: fit_standard_scaler(imputed_df, ["income"]),
            lambda: fit_minmax_scaler(imputed_df, ["debt_ratio"]),
            lambda: fit_equal_width_bins(imputed_df, ["work_years"]),
            # Nulls remain only if there was no value to impute from. They are not encoded.
            lambda: fit_label_encoder(
                imputed_df.filter("occupation is not null"), ["occupation"]
            ),
        ]
        return TransformerPipeline(
            [imputer, *run_concurrently(spark, transformer_fits)]
        )

    data = Dataset(spark, data_dir)
    columns = ["income", "debt_ratio", "work_years", "occupation"]
    paths = {"input_data": data.inputs(), "output_data": data.outputs("ready")}
    prepare(
        spark,
        JobConfig({**data.matching(), **paths, "columns": columns}),
        fit_pipeline,
        "prepared_columns",
    )
    return data.delivered(paths["output_data"]).select("uid", *columns)


def workflow_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize features for entities with a finite spend, then train and evaluate a linear model."""
    data = Dataset(spark, data_dir)
    features = ["age", "income", "f0", "f2", "f7"]
    joint = _select_and_filter(
        data.joint(), [*features, "spend"], all_finite(["spend"])
    )
    paths = data.outputs("ready")
    with cached(joint.frame) as joint_df:
        imputed_df = fit_filler(joint_df, features, "mean").transform(joint_df)
        scaled_df = (
            fit_standard_scaler(imputed_df, features)
            .transform(imputed_df)
            .fillna(0.0, features)
        )
        _write_party_outputs(joint, scaled_df, paths)

    summary = (0, None, None, None)
    params = {"reg_type": "linear", "epochs": 10, "penalty": "none"}
    if train(
        data, WEIGHTS, "spend", train_data=paths, features=features, params=params
    ):
        _predict_with_saved_model(data, WEIGHTS, paths, "spend")
        metrics = _evaluate(data, "regression_eval", "spend", "predicted_value")
        summary = tuple(metrics[name] for name in ("n_rows", "rmse", "mae", "r2_score"))
    return local_frame(
        spark, [summary], "n_rows bigint, rmse double, mae double, r2_score double"
    )


def workflow_gbt_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training months, then score and evaluate the held-out last quarter."""
    data = Dataset(spark, data_dir)
    train_paths, test_paths = _split_by_month(data)
    if not train(data, TREES, "label", train_data=train_paths):
        # With no trees, the base score of 0 corresponds to a probability of 0.5.
        return data.delivered(test_paths).selectExpr(
            "uid", "label", "0.5D as probability", "1 as prediction"
        )
    predictions_df = _predict_with_saved_model(data, TREES, test_paths, "label")
    _evaluate_classes(data)
    return predictions_df


def workflow_lr_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training months and score the last quarter in the same job, then evaluate."""
    data = Dataset(spark, data_dir)
    (train_paths, test_paths), prediction_paths = _split_by_month(data), data.outputs(
        "predictions", [LABEL_PARTY]
    )
    test_settings = {
        "test_data": test_paths,
        "prediction_output": prediction_paths,
        "keep_columns": ["label"],
    }
    if not train(data, WEIGHTS, "label", train_data=train_paths, **test_settings):
        return local_frame(
            spark, [], "uid string, label int, probability double, prediction int"
        )
    _evaluate_classes(data)
    return data.delivered(prediction_paths)


def workflow_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved logistic regression and gradient-boosted tree models on the same labelled entities."""
    data = Dataset(spark, data_dir)
    registry_df = data.table("saved_models")
    model_types = {"lr_exact": WEIGHTS, "gbt_main": TREES}
    models = {
        name: load_registered_model(registry_df, name, model_type).model
        for name, model_type in model_types.items()
    }
    features = sorted(
        {feature for model in models.values() for feature in model.features}
    )
    labelled_df = data.joint().frame.filter(
        col("label").isin(0, 1) & all_finite(features)
    )
    for name, model in models.items():
        labelled_df = model.with_score(labelled_df, name)

    scores_df = labelled_df.unpivot("label", list(models), "model_id", "score")
    evaluation_df = summarize_binary_evaluation(
        evaluate_binary(scores_df, "label", "score", ["model_id"], threshold=0.0)
    )
    reports = {
        name: {"model_id": name, "metrics": {}, "buckets": []} for name in models
    }
    reports |= {
        row.model_id: row.asDict(recursive=True) for row in evaluation_df.collect()
    }
    summary = []
    for name, report in reports.items():
        commit_json(spark, data.output(f"{name}.json"), report)
        metrics = report["metrics"]
        n_rows = sum(metrics.get("confusion_matrix", {}).values())
        summary.append((name, n_rows, metrics.get("auc"), metrics.get("accuracy")))
    return local_frame(
        spark, summary, "model_id string, n_rows bigint, auc double, accuracy double"
    )


def workflow_intersection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lender's columns before and after a three-party intersection to show the distribution shift."""
    parties = Dataset(spark, data_dir).parties()
    columns = ["age", "income", "debt_ratio", "overdue_count"]
    populations = {
        "all": parties["party_a"].frame,
        "matched": intersect(parties, "party_a"),
    }
    profiles_df = union_with_source(
        {name: numeric_moments(df, columns) for name, df in populations.items()},
        "population",
    )
    stat_columns = [
        "value_count",
        "missing_count",
        "mean",
        "std",
        "min_value",
        "max_value",
    ]
    return profiles_df.select("population", "column_name", *stat_columns)


def _select_and_filter(
    joint: JointTable, columns: Sequence[str], condition: Column
) -> JointTable:
    projected = joint.select(["a_row", "b_row", *columns])
    return replace(projected, frame=projected.frame.filter(condition))


def _write_party_outputs(
    joint: JointTable,
    rows: DataFrame,
    paths: Mapping[str, str],
    file_format: str = "parquet",
) -> dict[str, int]:
    """Write each party's columns of `rows` to its output path. `rows` must have the joint table's columns."""
    party_dfs = {party: replace(joint, frame=rows).part(party) for party in paths}
    with OutputCommitter(rows.sparkSession) as committer:
        return deliver_tables(committer, party_dfs, paths, file_format)


def _describe_profile(
    data: Dataset, joint: JointTable, paths: Mapping[str, str]
) -> None:
    settings = {
        "input_data": paths,
        "columns": PROFILE_COLUMNS,
        "output_report": data.output("statistics.json"),
    }
    data.run("table_statistics", aligned={"input_data": joint}, **settings)


def _is_test_month() -> Column:
    return col("a_month").isin(*TEST_MONTHS).eqNullSafe(True)


def _split_by_month(data: Dataset) -> tuple[dict[str, str], dict[str, str]]:
    """Split the labelled entities by month, write per-party training and test files, and return their paths."""
    joint = _select_and_filter(
        data.joint(), [*MODEL_FEATURES, "label", "a_month"], col("label").isin(0, 1)
    )
    train_paths = data.outputs("train")
    test_paths = data.outputs("test")
    with cached(joint.frame) as joint_df:
        splits = [
            (joint_df.filter(~_is_test_month()), train_paths),
            (joint_df.filter(_is_test_month()), test_paths),
        ]
        run_concurrently(
            data.spark,
            [partial(_write_party_outputs, joint, *split) for split in splits],
        )
    return train_paths, test_paths


def _predict_with_saved_model(
    data: Dataset,
    model_type: str,
    input_paths: Mapping[str, str],
    label: str,
    **settings: Any,
) -> DataFrame:
    """Score with the workflow's saved model and write the predictions and labels to the label party's output."""
    settings |= {
        "model_path": data.outputs("model"),
        "predict_data": input_paths,
        "keep_columns": [label],
    }
    return predict(data, model_type, **settings)


def _evaluate_classes(data: Dataset) -> dict[str, Any]:
    return _evaluate(data, "biclassification_eval", "label", "probability")


def _evaluate(
    data: Dataset, task_type: str, label: str, prediction: str
) -> dict[str, Any]:
    """Evaluate the saved predictions, write the report, and return its metrics."""
    result = data.run(
        task_type,
        parties=(),
        prediction_data=data.outputs("predictions", [LABEL_PARTY]),
        label_column=label,
        prediction_column=prediction,
        output_report=data.output("evaluation.json"),
    )
    return result["metrics"]
