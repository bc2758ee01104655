"""Jobs that profile the joint table built from `input_data` and write a JSON report to `output_report`."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from partyframe.functions.columns import numeric_columns, select_columns
from partyframe.jobs.config import JobConfig
from partyframe.jobs.tables import (
    identifying_columns,
    read_joint_table,
    materialize_if_needed,
)
from partyframe.operators.correlation import (
    CorrelationMatrix,
    classify_collinearity,
    compute_correlations,
)
from partyframe.operators.statistics import numeric_statistics, text_statistics
from partyframe.sources.delivery import commit_json


def run_table_statistics(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Compute summary statistics for `columns` of `input_data` (default: all non-identifier columns).

    The report has the form `{column: {statistic: value}}`.
    """
    writer = _ReportWriter(spark, config)
    columns = config.names("columns") if config.has("columns") else None
    joint = read_joint_table(spark, config, "input_data", columns)
    if columns is None:
        candidates = (
            numeric_columns(joint.frame)
            if config.flag("numeric_only")
            else joint.frame.columns
        )
        columns = [
            name
            for name in candidates
            if name not in identifying_columns(config, joint)
        ]

    with materialize_if_needed(joint, select_columns(joint.frame, columns)) as df:
        statistics = _statistics_by_column(df)
    return writer.deliver(statistics) | {
        "num_columns": len(columns),
        "columns": columns,
        "statistics": statistics,
    }


def run_pearson_correlation(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Compute the Pearson correlation matrix for `columns` of `input_data` (default: all numeric columns).

    The report has the form `{column: {column: coefficient}}`.
    """
    writer = _ReportWriter(spark, config)
    correlations = _compute_correlations(
        spark, config, config.names("columns") if config.has("columns") else None
    )
    matrix = correlations.by_name()
    return (
        writer.deliver(matrix)
        | _correlation_metadata(correlations)
        | {"correlation_matrix": matrix}
    )


def run_vif(spark: SparkSession, config: JobConfig) -> dict[str, Any]:
    """Compute variance inflation factors for `columns` of `input_data` and classify their collinearity."""
    writer = _ReportWriter(spark, config)
    correlations = _compute_correlations(spark, config, config.names("columns"))
    vif_values = correlations.inflation_factors()
    result = {
        "vif_values": vif_values,
        "diagnosis": {
            name: classify_collinearity(vif) for name, vif in vif_values.items()
        },
    }
    return (
        writer.deliver(
            result | {"columns": correlations.columns, "parties": writer.parties}
        )
        | _correlation_metadata(correlations)
        | result
    )


class _ReportWriter:
    """Writes a job's report to `output_report`. The setting is validated before any computation starts."""

    def __init__(self, spark: SparkSession, config: JobConfig):
        self._spark = spark
        self._inputs = config.paths("input_data")
        self._path = config.text("output_report")
        self.parties = list(self._inputs)

    def deliver(self, report: dict[str, Any]) -> dict[str, Any]:
        commit_json(self._spark, self._path, report, self._inputs.values())
        return {"output_report": self._path, "parties": self.parties}


def _statistics_by_column(df: DataFrame) -> dict[str, dict[str, Any]]:
    numeric_names = numeric_columns(df)
    non_numeric_names = [name for name in df.columns if name not in numeric_names]
    rows = numeric_statistics(df, numeric_names).collect() if numeric_names else []
    rows += (
        text_statistics(df, non_numeric_names).collect() if non_numeric_names else []
    )
    statistics = {name: {"data_type": data_type} for name, data_type in df.dtypes}
    for row in rows:
        column_stats = row.asDict()
        statistics[column_stats.pop("column_name")] |= column_stats
    return statistics


def _compute_correlations(
    spark: SparkSession, config: JobConfig, columns: list[str] | None
) -> CorrelationMatrix:
    joint = read_joint_table(spark, config, "input_data", columns)
    return compute_correlations(
        joint.frame,
        columns or numeric_columns(joint.frame, identifying_columns(config, joint)),
    )


def _correlation_metadata(correlations: CorrelationMatrix) -> dict[str, Any]:
    return {
        "num_columns": len(correlations.columns),
        "columns": correlations.columns,
        "n_rows": correlations.n_rows,
    }
