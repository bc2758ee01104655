"""Missing value imputation using a column's mean, median or mode, or a constant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.types import DataType, IntegralType, NumericType

from partyframe.functions.columns import literal_sql, require_columns, require_numeric
from partyframe.functions.numbers import number_sql, null_if_missing_sql
from partyframe.operators.fitted import (
    ExpressionTransformer,
    ColumnStats,
    compute_column_stats,
)
from partyframe.plans.quantiles import quantile_points

FILL_STRATEGIES = ("mean", "median", "mode", "constant")


def fit_filler(
    frame: DataFrame,
    columns: Sequence[str],
    strategy: str = "mean",
    fill_value: Any = None,
) -> ExpressionTransformer:
    """Fit an imputer that replaces null, NaN and infinite values in each column.

    `mean` and `median` produce doubles; `mode` and `constant` preserve the type. A column with no
    valid values stays null, except with `constant`. `fill_value` is a scalar or a per-column mapping.
    """
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"strategy must be one of {FILL_STRATEGIES}, not {strategy!r}")
    require_columns(frame, columns)
    if strategy == "mean":
        return mean_filler_of(compute_column_stats(frame, columns))
    if strategy == "median":
        return _build_numeric_imputer(_compute_medians(frame, columns))
    fill_literals = (
        _compute_modes(frame, columns)
        if strategy == "mode"
        else _build_fill_literals(frame, columns, fill_value)
    )
    return ExpressionTransformer(
        {
            name: coalesce(expr(null_if_missing_sql(frame, name)), fill_literals[name])
            for name in columns
        }
    )


def mean_filler_of(fitted: Mapping[str, ColumnStats]) -> ExpressionTransformer:
    """Build a mean imputer from precomputed column statistics."""
    return _build_numeric_imputer({name: stats.mean for name, stats in fitted.items()})


def _build_numeric_imputer(
    fill_values: Mapping[str, float | None],
) -> ExpressionTransformer:
    return ExpressionTransformer(
        {
            name: expr(
                f"coalesce({number_sql(name)}, {literal_sql(fill_values[name])})"
            )
            for name in fill_values
        }
    )


def _compute_medians(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    require_numeric(frame, columns)
    return {
        name: float(quantiles[1]) if quantiles else None
        for name, quantiles in quantile_points(frame, columns, 2).items()
    }


def _compute_modes(frame: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Compute the mode of every column in a single scan, breaking ties by the smallest value."""
    if not columns:
        return {}
    types = {name: frame.schema[name].dataType for name in columns}
    # Unpivot mixed-type columns into one DataFrame with a separate value field for each data type.
    field_by_type = {
        data_type: f"slot{index}"
        for index, data_type in enumerate(dict.fromkeys(types.values()))
    }

    def build_struct_sql(index: int, name: str) -> str:
        values = dict.fromkeys(field_by_type.values(), "null") | {
            field_by_type[types[name]]: null_if_missing_sql(frame, name)
        }
        return f"({index} as column_no, {', '.join(f'{value} as {field}' for field, value in values.items())})"

    unpivoted = frame.selectExpr(
        f"inline(array({', '.join(build_struct_sql(*entry) for entry in enumerate(columns))}))"
    )
    non_null_rows = unpivoted.filter(
        " or ".join(f"{field} is not null" for field in field_by_type.values())
    )
    counts = non_null_rows.groupBy("column_no", *field_by_type.values()).count()
    modes = dict(
        counts.groupBy("column_no")
        .agg(F.min(struct(-col("count"), *field_by_type.values())))
        .collect()
    )
    return {
        name: lit(
            modes[index][field_by_type[types[name]]] if index in modes else None
        ).cast(types[name].simpleString())
        for index, name in enumerate(columns)
    }


def _build_fill_literals(
    frame: DataFrame, columns: Sequence[str], fill_value: Any
) -> dict[str, Column]:
    values = (
        fill_value
        if isinstance(fill_value, Mapping)
        else dict.fromkeys(columns, fill_value)
    )
    return {
        name: _build_fill_literal(name, frame.schema[name].dataType, values.get(name))
        for name in columns
    }


def _build_fill_literal(name: str, data_type: DataType, value: Any) -> Column:
    if value is None:
        raise ValueError(
            f"the constant strategy needs a fill_value for column {name!r}"
        )
    if isinstance(data_type, NumericType) and (
        isinstance(value, bool) or not isinstance(value, (int, float))
    ):
        raise ValueError(
            f"fill_value {value!r} does not fit the numeric column {name!r}"
        )
    if isinstance(data_type, IntegralType) and value % 1:
        # Let the column widen to double to avoid truncating a fractional fill value.
        return lit(value)
    return lit(value).cast(data_type.simpleString())
