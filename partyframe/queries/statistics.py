"""Descriptive statistics, correlation and multicollinearity queries for the parties' columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from partyframe.functions.columns import numeric_columns
from partyframe.operators.statistics import (
    approximate_quartiles,
    missing_values,
    text_statistics,
)
from partyframe.queries.dataset import (
    MODEL_FEATURES,
    PROFILE_COLUMNS,
    Dataset,
    union_with_source,
)
from partyframe.session import local_frame


def table_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the joined table, including exact quartiles, and write the report."""
    data = Dataset(spark, data_dir)
    report_path = data.output("statistics.json")
    result = data.run(
        "table_statistics",
        input_data=data.inputs(),
        numeric_only=True,
        output_report=report_path,
    )
    schema = StructType.fromDDL(
        "column_name string, data_type string, value_count bigint, missing_count bigint, min_value double,"
        " max_value double, mean double, variance double, std double, skewness double, kurtosis double,"
        " q1 double, median double, q3 double"
    )
    rows = [
        (name, *map(stats.get, schema.names[1:]))
        for name, stats in result["statistics"].items()
    ]
    return local_frame(spark, rows, schema)


def table_statistics_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and min/max values (in code point order) for every party's string columns."""
    party_dfs = {
        name: party.frame for name, party in Dataset(spark, data_dir).parties().items()
    }
    return union_with_source(
        {
            name: text_statistics(
                df, [column for column, data_type in df.dtypes if data_type == "string"]
            )
            for name, df in party_dfs.items()
        }
    )


def table_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each party's numeric columns in one scan, using approximate quartiles with bounded rank error."""
    return union_with_source(
        {
            name: approximate_quartiles(
                party.frame, numeric_columns(party.frame, exclude=[party.order])
            )
            for name, party in Dataset(spark, data_dir).parties().items()
        }
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of every party."""
    return union_with_source(
        {
            name: missing_values(party.frame)
            for name, party in Dataset(spark, data_dir).parties().items()
        }
    )


def pearson_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix for fifteen columns across two parties and write the report."""
    data = Dataset(spark, data_dir)
    columns = [*PROFILE_COLUMNS, "fee_rate", *MODEL_FEATURES]
    report_path = data.output("correlation.json")
    result = data.run(
        "pearson_correlation",
        input_data=data.inputs(),
        columns=columns,
        output_report=report_path,
    )
    rows = [
        (x, y, r, result["n_rows"])
        for x, row in result["correlation_matrix"].items()
        for y, r in row.items()
    ]
    return local_frame(
        spark,
        rows,
        "column_x string, column_y string, correlation double, n_rows bigint",
    )


def vif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a variance inflation factor (VIF) report to detect multicollinearity within and across parties."""
    data = Dataset(spark, data_dir)
    columns = [*PROFILE_COLUMNS, *MODEL_FEATURES]
    result = data.run(
        "vif",
        input_data=data.inputs(),
        columns=columns,
        output_report=data.output("vif.json"),
    )
    rows = [
        (name, result["vif_values"][name], result["diagnosis"][name])
        for name in columns
    ]
    return local_frame(spark, rows, "column_name string, vif double, verdict string")
