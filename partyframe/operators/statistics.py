"""Descriptive statistics, with one result row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    isnull,
    kurtosis,
    skewness,
    try_divide,
    var_samp,
)

from partyframe.functions.columns import literal_sql, require_columns, require_numeric
from partyframe.functions.numbers import null_if_missing_sql, unpivot_numeric
from partyframe.plans.quantiles import quantile_points
from partyframe.plans.sketches import approximate_quantiles
from partyframe.session import local_frame

QUARTILES = ("q1", "median", "q3")


def numeric_moments(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return type, counts, min, max, mean, sample variance and standard deviation, skewness and excess kurtosis.

    Skewness and kurtosis use the population formulas and are null for constant columns.
    """
    require_numeric(frame, columns)
    stats = (
        unpivot_numeric(frame, columns)
        .groupBy("column_no")
        .agg(
            count("value").alias("value_count"),
            count_if(isnull("value")).alias("missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            var_samp("value").alias("variance"),
            skewness("value").alias("skewness"),
            kurtosis("value").alias("kurtosis"),
        )
    )
    # Floating-point error from merging partial aggregates gives constant columns slightly nonzero moments.
    variance = "if(min_value = max_value and value_count > 1, 0D, variance)"
    return _with_column_metadata(frame, columns, stats).selectExpr(
        "column_name",
        "data_type",
        "coalesce(value_count, 0) as value_count",
        "coalesce(missing_count, 0) as missing_count",
        "min_value",
        "max_value",
        "if(min_value = max_value, min_value, mean) as mean",
        f"{variance} as variance",
        f"sqrt({variance}) as std",
        "if(min_value < max_value, skewness, null) as skewness",
        "if(min_value < max_value, kurtosis, null) as kurtosis",
    )


def numeric_statistics(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `numeric_moments` plus exact quartiles. This takes multiple scans, so cache expensive inputs."""
    moments = numeric_moments(frame, columns)
    rows = [
        (name, *map(float, quantiles[1:4]))
        for name, quantiles in quantile_points(frame, columns, 4).items()
        if quantiles
    ]
    quartiles = local_frame(
        frame.sparkSession,
        rows,
        "column_name string, q1 double, median double, q3 double",
    )
    return moments.join(quartiles, "column_name", "left")


def approximate_quartiles(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max, plus quartiles within 0.1% rank error, in a single scan."""
    require_numeric(frame, columns)
    stats = approximate_quantiles(frame, columns, [0.25, 0.5, 0.75])
    return _with_column_metadata(frame, columns, stats).selectExpr(
        "column_name",
        "coalesce(value_count, 0) as value_count",
        "min_value",
        *[f"quantiles[{index}] as {name}" for index, name in enumerate(QUARTILES)],
        "max_value",
    )


def text_statistics(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, plus min and max cast to string, for non-numeric columns."""
    counts_sql = "count({x}) as value_count, count(*) - count({x}) as missing_count"
    return _aggregate_per_column(
        frame,
        columns,
        counts_sql + ", string(min({x})) as min_value, string(max({x})) as max_value",
    )


def missing_values(frame: DataFrame) -> DataFrame:
    """Return the count and fraction of missing values per column. Empty strings do not count as missing."""
    counts = _aggregate_per_column(
        frame,
        frame.columns,
        "count(*) as row_count, count(*) - count({x}) as missing_count",
    )
    return counts.withColumn("missing_share", try_divide("missing_count", "row_count"))


def _aggregate_per_column(
    frame: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Aggregate mixed-type columns, substituting each for `{x}` in the template, then unpivot to one row each."""
    require_columns(frame, columns)
    agg_exprs = {
        name: agg_template.format(x=null_if_missing_sql(frame, name))
        for name in columns
    }
    structs_sql = ", ".join(
        f"struct({literal_sql(name)} as column_name, {sql})"
        for name, sql in agg_exprs.items()
    )
    return frame.selectExpr(f"array({structs_sql}) as rows").selectExpr("inline(rows)")


def _with_column_metadata(
    frame: DataFrame, columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Join column names and types to `stats` on `column_no`, returning a row per column even for empty input."""
    rows = [
        (index, name, frame.schema[name].dataType.simpleString())
        for index, name in enumerate(columns)
    ]
    metadata = local_frame(
        frame.sparkSession, rows, "column_no int, column_name string, data_type string"
    )
    return metadata.join(stats, "column_no", "left")
