"""Helpers for referencing columns by exact name and validating them before any job starts.

Every operation on a `Column` object costs about a dozen calls into the JVM, which adds up to many
seconds on a table with hundreds of columns. Per-column expressions are therefore built as SQL
strings by the `*_sql` functions.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any special characters."""
    identifier = "`" + name.replace("`", "``") + "`"
    # Spark substitutes `${...}` with a config value or environment variable, even inside backticks.
    return f"identifier({literal_sql(identifier)})" if "${" in name else identifier


def literal_sql(value: int | float | str | None) -> str:
    """Render a value as a lossless SQL literal that needs no escaping."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return f"string(x'{value.encode().hex()}')"
    if isinstance(value, int):
        return f"{value}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_sql(values: Iterable[int | float | str], element_type: str) -> str:
    """Render values as a typed SQL array literal."""
    return f"array({', '.join(map(literal_sql, values))})::array<{element_type}>"


def hash_sql(names: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of the given columns."""
    return f"xxhash64({', '.join(map(quoted, names))})"


def column(name: str) -> Column:
    """Return a column by exact name, treating dots literally rather than as struct field access."""
    return expr(quoted(name))


def to_columns(names: Iterable[str]) -> list[Column]:
    """Convert exact column names to `Column` objects."""
    return [column(name) for name in names]


def select_columns(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return frame.selectExpr(*map(quoted, names))


def numeric_columns(frame: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def require_columns(frame: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any of the given columns that are missing from the DataFrame."""
    existing_cols = set(frame.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"unknown columns: {missing_cols}")


def require_numeric(frame: DataFrame, names: Collection[str]) -> None:
    """Raise a ValueError listing any of the given columns that are missing or non-numeric."""
    require_columns(frame, names)
    numeric_cols = set(numeric_columns(frame))
    non_numeric_cols = [name for name in names if name not in numeric_cols]
    if non_numeric_cols:
        raise ValueError(f"columns are not numeric: {non_numeric_cols}")
