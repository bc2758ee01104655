"""Approximate quantiles in a single scan, using KLL sketches (Karnin, Lang and Liberty 2016)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from partyframe.functions.columns import to_columns, literal_sql, quoted, select_columns
from partyframe.functions.numbers import number_sql

# At this size the rank error is within 0.0002 at 99% confidence, a fifth of the guaranteed 0.001.
SKETCH_SIZE = 16384
MERGE_SHARDS = 1024


def merge_shard() -> Column:
    """Return a grouping column for merging sketches in two stages, so that no single task merges them all."""
    return (spark_partition_id() % MERGE_SHARDS).alias("_shard")


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate `quantiles` and exact `value_count`, `min_value` and `max_value` per group and `column_no`.

    `quantiles` holds one of the column's values for each of `probabilities`, or is null if there are no values.
    """
    summaries = ", ".join(
        f"struct(kll_sketch_agg_double({value}, {SKETCH_SIZE}) as sketch, count({value}) as size,"
        f" min({value}) as low, max({value}) as high, {index} as column_no)"
        for index, value in enumerate(map(number_sql, columns))
    )
    shards = (
        select_columns(df, [*group_by, *columns])
        .select("*", merge_shard())
        .groupBy(*to_columns(group_by), "_shard")
        .agg(expr(f"array({summaries}) as _summaries"))
        .selectExpr(*map(quoted, group_by), "inline(_summaries)")
    )
    ranks = ", ".join(literal_sql(float(probability)) for probability in probabilities)
    quantiles = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {SKETCH_SIZE}), array({ranks}))"
    return shards.groupBy(*to_columns(group_by), "column_no").agg(
        F.sum("size").alias("value_count"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        expr(f"if(sum(size) > 0, {quantiles}, null) as quantiles"),
    )
