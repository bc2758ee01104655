"""Shared fit/transform building blocks for the preprocessing operators.

A fitted transformer updates whichever of its columns are present and passes the rest through. It
can therefore be fitted on a joined table and applied to each party's columns, or to new data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from partyframe.functions.columns import quoted, require_numeric
from partyframe.functions.numbers import number_sql


class Transformer(Protocol):
    """A fitted preprocessing step."""

    def transform(self, frame: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class ExpressionTransformer:
    """Replaces columns with expressions that embed the fitted statistics as literals."""

    rules: Mapping[str, Column]

    def transform(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {name: self.rules[name] for name in frame.columns if name in self.rules}
        )


@dataclass(frozen=True)
class TransformerPipeline:
    """Applies a sequence of fitted transformers in order."""

    steps: Sequence[Transformer]

    def transform(self, frame: DataFrame) -> DataFrame:
        return reduce(lambda acc, step: step.transform(acc), self.steps, frame)


class ColumnStats(NamedTuple):
    """A column's min, max, mean and population standard deviation. All are None if it has no values.

    For integral columns, min and max are stored as integers so they remain exact.
    """

    low: int | float | None = None
    high: int | float | None = None
    mean: float | None = None
    deviation: float | None = None


def compute_column_stats(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute `ColumnStats` for the given numeric columns in a single scan."""
    require_numeric(frame, columns)
    if not columns:
        return {}
    integral_columns = {
        field.name: quoted(field.name)
        for field in frame.schema
        if isinstance(field.dataType, IntegralType)
    }
    structs_sql = ", ".join(
        f"({number_sql(name)} as x, bigint({integral_columns.get(name, 'null')}) as whole)"
        for name in columns
    )
    unpivoted = frame.selectExpr(
        f"posexplode(array({structs_sql})) as (column_no, cell)"
    )
    summary_sql = "struct(min(cell.x), max(cell.x), avg(cell.x), stddev_pop(cell.x), min(cell.whole), max(cell.whole))"
    summaries = unpivoted.groupBy("column_no").agg(expr(summary_sql)).collect()

    stats = dict.fromkeys(columns, ColumnStats())
    for index, (low, high, mean, stddev, *integral_range) in summaries:
        if low == high:
            # Floating-point error gives a constant column a slightly inexact mean and a nonzero standard deviation.
            mean, stddev = low, None if low is None else 0.0
        stats[columns[index]] = ColumnStats(
            *(integral_range if columns[index] in integral_columns else (low, high)),
            mean,
            stddev,
        )
    return stats
