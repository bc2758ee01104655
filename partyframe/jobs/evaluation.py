"""Jobs that evaluate the `prediction_column` of `prediction_data` against its `label_column`.

The `output_report` is a single JSON document containing the `metrics`, the effective config and the parties.
With a `group_column`, such as the model name, it is instead a directory of JSON Lines files with one
document per `group`. Spark writes these files, so the number of groups is not limited.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, first, lit, sort_array, struct

from partyframe.functions.columns import column, to_columns, require_columns
from partyframe.functions.sigmoids import DECISION_THRESHOLD
from partyframe.jobs.config import JobConfig
from partyframe.jobs.tables import read_joint_table
from partyframe.operators.evaluation import (
    DEFAULT_BUCKETS,
    BinaryEvaluation,
    evaluate_binary,
    evaluate_regression,
)
from partyframe.sources.delivery import OutputCommitter, commit_json

BINARY_RATES = ("auc", "ks", "precision", "recall", "f1_score", "accuracy")
CONFUSION_NAMES = {
    "tp": "true_positive",
    "fp": "false_positive",
    "tn": "true_negative",
    "fn": "false_negative",
}

# Takes a DataFrame and its label, prediction and grouping columns; returns one row of results per group.
Evaluator = Callable[[DataFrame, str, str, list[str]], DataFrame]


def run_binary_evaluation(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Evaluate a binary classifier: AUC, KS, threshold metrics and `bucket_size` equal-frequency score buckets."""
    num_buckets = config.optional("bucket_size", default=DEFAULT_BUCKETS)

    def compute_metrics(
        df: DataFrame, label_col: str, score_col: str, group_cols: list[str]
    ) -> DataFrame:
        return summarize_binary_evaluation(
            evaluate_binary(df, label_col, score_col, group_cols, buckets=num_buckets)
        )

    return _run_evaluation(
        spark,
        config,
        compute_metrics,
        {"bucket_size": num_buckets, "threshold": DECISION_THRESHOLD},
    )


def run_regression_evaluation(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Evaluate regression predictions: error metrics, R-squared and explained variance."""

    def compute_metrics(
        df: DataFrame, label_col: str, prediction_col: str, group_cols: list[str]
    ) -> DataFrame:
        metrics_df = evaluate_regression(df, label_col, prediction_col, group_cols)
        return metrics_df.select(
            *group_cols, struct(*metrics_df.columns[len(group_cols) :]).alias("metrics")
        )

    return _run_evaluation(spark, config, compute_metrics, {})


def summarize_binary_evaluation(evaluation: BinaryEvaluation) -> DataFrame:
    """Return one row per group with a `metrics` struct and a `buckets` array."""
    group_cols = to_columns(evaluation.by)
    buckets_df = evaluation.buckets()
    confusion_matrix = struct(
        *[col(short_name).alias(name) for short_name, name in CONFUSION_NAMES.items()]
    )
    metrics = struct(*BINARY_RATES, confusion_matrix.alias("confusion_matrix")).alias(
        "metrics"
    )
    bucket = struct(*buckets_df.columns[len(group_cols) :]).alias("bucket")
    combined_df = (
        evaluation.metrics()
        .select(*group_cols, metrics)
        .unionByName(buckets_df.select(*group_cols, bucket), allowMissingColumns=True)
    )
    return combined_df.groupBy(*group_cols).agg(
        first("metrics", ignorenulls=True).alias("metrics"),
        sort_array(collect_list("bucket")).alias("buckets"),
    )


def _run_evaluation(
    spark: SparkSession,
    config: JobConfig,
    evaluate: Evaluator,
    settings: Mapping[str, Any],
) -> dict[str, Any]:
    input_paths = config.paths("prediction_data")
    report_path = config.text("output_report")
    label_col = config.text("label_column")
    prediction_col = config.text("prediction_column")
    effective_config = {
        "label_column": label_col,
        "prediction_column": prediction_col,
        **settings,
    }
    df = read_joint_table(
        spark, config, "prediction_data", [label_col, prediction_col]
    ).frame
    result = {"output_report": report_path, "parties": list(input_paths)}

    if not config.has("group_column"):
        summary = (
            evaluate(df, label_col, prediction_col, []).first().asDict(recursive=True)
        )
        commit_json(
            spark,
            report_path,
            summary | {"config": effective_config, "parties": list(input_paths)},
            input_paths.values(),
        )
        return result | {"metrics": summary["metrics"]}

    effective_config["group_column"] = config.text("group_column")
    require_columns(df, [effective_config["group_column"]])
    summary = evaluate(
        df.withColumn("_group", column(effective_config["group_column"])),
        label_col,
        prediction_col,
        ["_group"],
    )
    report_df = summary.withColumnRenamed("_group", "group").withColumns(
        {
            "config": struct(
                *[lit(value).alias(name) for name, value in effective_config.items()]
            ),
            "parties": lit([*input_paths]),
        }
    )
    with OutputCommitter(spark, input_paths.values()) as committer:
        report_df.write.json(committer.draft(report_path), ignoreNullFields=False)
    return result
