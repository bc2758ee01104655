"""Numeric expressions. NaN and infinite values are treated as missing throughout the library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    format_number,
    greatest,
    least,
    lit,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from partyframe.functions.columns import literal_sql, quoted


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that checks whether a numeric column is finite."""
    # Spark sorts NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return f"abs(double({quoted(name)})) < double('inf')"


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing non-finite values with null."""
    return f"if({is_finite_sql(name)}, double({quoted(name)}), null)"


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return expr(number_sql(name))


def all_finite(names: Sequence[str]) -> Column:
    """Check whether all the given numeric columns are non-null and finite."""
    # Chaining `and` would nest the expression one level per column and overflow the JVM stack on wide tables.
    abs_values_sql = ", ".join(
        f"coalesce(abs(double({quoted(name)})), double('inf'))" for name in names
    )
    return expr(f"greatest(0D, {abs_values_sql}) < double('inf')")


def null_if_missing_sql(df: DataFrame, name: str) -> str:
    """Return SQL that replaces missing values with null in any column, preserving its data type."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"if({is_finite_sql(name)}, {quoted(name)}, null)"
    return quoted(name)


def unpivot_numeric(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the `id_cols`, `column_no` (an index into `value_cols`) and `value`.

    Aggregating in long format keeps the query plan small regardless of the number of columns.
    """
    values_sql = ", ".join(map(number_sql, value_cols))
    return df.selectExpr(
        *map(quoted, id_cols),
        f"posexplode(array({values_sql})::array<double>) as (column_no, value)",
    )


def bin_index_sql(value_sql: str, edges: Sequence[int | float]) -> str:
    """Return SQL that uses binary search to count the ascending `edges` strictly below a value."""

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({value_sql} <= {literal_sql(edges[mid])}, {search(low, mid)}, {search(mid + 1, high)})"

    return search(0, len(edges))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip values to the range [`low`, `high`], preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` decimal places, with exact ties rounded to even.

    `bround` rounds a double's decimal string representation, which can produce false ties;
    `format_number` rounds the exact binary value, matching Python.
    """
    return replace(format_number(value, decimals), lit(",")).try_cast("double") + 0.0
