"""Model evaluation queries over scored datasets, grouped by `model_name`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from partyframe.jobs.evaluation import BINARY_RATES, CONFUSION_NAMES
from partyframe.operators.evaluation import (
    estimate_auc_and_ks,
    evaluate_binary,
    roc_points,
)
from partyframe.plans.joins import lookup_join
from partyframe.queries.dataset import LABEL_PARTY, Dataset

_BY_MODEL = ["model_name"]


def binary_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, KS, threshold metrics and the confusion matrix for each classifier, and write the report."""
    data = Dataset(spark, data_dir)
    rate_fields = ", ".join(f"{name} double" for name in BINARY_RATES)
    schema = f"{rate_fields}, confusion_matrix map<string, bigint>"
    columns = {"label_column": "label", "prediction_column": "probability"}
    metrics_df = _run_evaluation(
        data, "biclassification_eval", "class_scores", schema, **columns
    )
    confusion_exprs = [
        f"confusion_matrix.{name} as {alias}" for alias, name in CONFUSION_NAMES.items()
    ]
    return metrics_df.selectExpr("model_name", *BINARY_RATES, *confusion_exprs)


def regression_eval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics, R-squared and explained variance for each regression model, and write the report."""
    schema = "n_rows long, mse double, rmse double, mae double, mape double, r2_score double, explained_variance double"
    columns = {"label_column": "actual_value", "prediction_column": "predicted_value"}
    return _run_evaluation(
        Dataset(spark, data_dir), "regression_eval", "value_scores", schema, **columns
    )


def binary_eval_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's AUC and KS from sketches, without sorting its scores."""
    return estimate_auc_and_ks(
        Dataset(spark, data_dir).table("class_scores"),
        "label",
        "probability",
        _BY_MODEL,
    )


def eval_score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative rates and lift over ten equal-frequency score buckets for each classifier."""
    return evaluate_binary(
        Dataset(spark, data_dir).table("class_scores"),
        "label",
        "probability",
        _BY_MODEL,
    ).buckets()


def eval_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true and false positive rates at each distinct score, for threshold selection."""
    return roc_points(
        Dataset(spark, data_dir).table("class_scores"),
        "label",
        "probability",
        _BY_MODEL,
    )


def eval_across_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate one party's scores against another party's labels."""
    data = Dataset(spark, data_dir)
    scores_df = data.table("class_scores").select("model_name", "uid", "probability")
    labels_df = data.party(LABEL_PARTY).first_rows().select("uid", "label")
    labelled_df = lookup_join(
        scores_df.filter("uid is not null"), labels_df, ["uid"], "inner"
    )
    metrics_df = evaluate_binary(
        labelled_df, "label", "probability", _BY_MODEL
    ).metrics()
    confusion_cols = ["tp", "fp", "tn", "fn"]
    counts_df = scores_df.groupBy("model_name").agg(count("*").alias("scored_rows"))
    report_df = counts_df.join(metrics_df, "model_name", "left").fillna(
        0, confusion_cols
    )
    return report_df.selectExpr(
        "model_name",
        "scored_rows",
        "tp + fp + tn + fn as usable_rows",
        *confusion_cols,
        "auc",
    )


def _run_evaluation(
    data: Dataset, task_type: str, table_name: str, metrics_schema: str, **columns: str
) -> DataFrame:
    """Run an evaluation job grouped by model and read the metrics from its report."""
    paths = {
        "prediction_data": data.inputs([table_name]),
        "output_report": data.output("evaluation"),
    }
    result = data.run(
        task_type, parties=(), group_column="model_name", **paths, **columns
    )
    report_df = data.spark.read.json(
        result["output_report"], f"group string, metrics struct<{metrics_schema}>"
    )
    return report_df.selectExpr("group as model_name", "metrics.*")
