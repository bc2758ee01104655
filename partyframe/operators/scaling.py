"""Standard and min-max scaling. Scaled columns are doubles, and missing values become null."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from partyframe.functions.columns import literal_sql
from partyframe.functions.numbers import number_sql
from partyframe.operators.fitted import (
    ExpressionTransformer,
    ColumnStats,
    compute_column_stats,
)


def fit_standard_scaler(
    frame: DataFrame,
    columns: Sequence[str],
    with_mean: bool = True,
    with_std: bool = True,
) -> ExpressionTransformer:
    """Fit a scaler that subtracts the mean and divides by the population standard deviation (1 if constant)."""
    return standard_scaler_of(compute_column_stats(frame, columns), with_mean, with_std)


def standard_scaler_of(
    fitted: Mapping[str, ColumnStats], with_mean: bool = True, with_std: bool = True
) -> ExpressionTransformer:
    """Build a standard scaler from column statistics. Columns with no values at fit time become null."""
    expressions = {}
    for name, stats in fitted.items():
        center = stats.mean if with_mean or stats.mean is None else 0.0
        scale = stats.deviation if with_std and stats.deviation else 1.0
        expressions[name] = expr(
            f"({number_sql(name)} - {literal_sql(center)}) / {literal_sql(scale)}"
        )
    return ExpressionTransformer(expressions)


def fit_minmax_scaler(
    frame: DataFrame, columns: Sequence[str], feature_range: Sequence[float] = (0, 1)
) -> ExpressionTransformer:
    """Fit a scaler that rescales each column to `feature_range`. Constant columns map to the lower bound."""
    bounds = _validate_feature_range(feature_range)
    return minmax_scaler_of(compute_column_stats(frame, columns), bounds)


def minmax_scaler_of(
    fitted: Mapping[str, ColumnStats], feature_range: Sequence[float] = (0, 1)
) -> ExpressionTransformer:
    """Build a min-max scaler (no clipping) from column statistics. Columns with no values at fit time become null."""
    lower, upper = map(literal_sql, _validate_feature_range(feature_range))
    expressions = {}
    for name, stats in fitted.items():
        # Halve before subtracting to avoid overflow for values near the maximum double.
        half_range = (stats.high or 0) / 2 - (stats.low or 0) / 2
        normalized = f"({number_sql(name)} / 2 - double({literal_sql(stats.low)}) / 2) / {literal_sql(half_range or 0.5)}"
        expressions[name] = expr(
            f"if({normalized} = 1, {upper}, {lower} + {normalized} * ({upper} - {lower}))"
        )
    return ExpressionTransformer(expressions)


def _validate_feature_range(feature_range: object) -> tuple[float, float]:
    bounds = feature_range if isinstance(feature_range, (list, tuple)) else ()
    all_finite_numbers = all(
        isinstance(bound, (int, float))
        and not isinstance(bound, bool)
        and math.isfinite(bound)
        for bound in bounds
    )
    if len(bounds) != 2 or not all_finite_numbers or bounds[0] >= bounds[1]:
        raise ValueError(
            f"feature_range must be two numbers, the first below the second, not {feature_range!r}"
        )
    return float(bounds[0]), float(bounds[1])
