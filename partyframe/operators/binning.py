"""Equal-width and equal-frequency binning.

A value's bin index is the number of inner edges strictly below it. Bins are therefore zero-based, a
value on an edge falls into the lower bin, and values outside the fitted range go to the first or last bin.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from partyframe.functions.columns import literal_sql, quoted, require_numeric
from partyframe.functions.numbers import bin_index_sql, is_finite_sql, unpivot_numeric
from partyframe.operators.fitted import compute_column_stats
from partyframe.plans.quantiles import quantile_points
from partyframe.plans.sketches import approximate_quantiles
from partyframe.session import local_frame

DEFAULT_BINS = 5


@dataclass(frozen=True)
class Bins:
    """Distinct bin edges per column, including the outer edges, and the bin index for constant columns."""

    edges: Mapping[str, Sequence[Fraction]]
    constant_bin: int | None = None

    def transform(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {
                name: self._bin(frame, name)
                for name in frame.columns
                if name in self.edges
            }
        )

    def sizes(self, binned: DataFrame) -> DataFrame:
        """Return `column_name`, `bin`, both edges and `n_rows` per bin of a transformed table, including empty bins."""
        intervals = [
            (column_index, name, bin_index, float(lower), float(upper))
            for column_index, (name, edges) in enumerate(self.edges.items())
            for bin_index, (lower, upper) in enumerate(pairwise(edges))
        ]
        schema = "column_no int, column_name string, bin int, lower_edge double, upper_edge double"
        unpivoted = unpivot_numeric(binned, list(self.edges))
        counts = unpivoted.groupBy(
            "column_no", col("value").cast("int").alias("bin")
        ).count()
        joined = local_frame(binned.sparkSession, intervals, schema).join(
            counts, ["column_no", "bin"], "left"
        )
        return joined.selectExpr(
            "column_name",
            "bin",
            "lower_edge",
            "upper_edge",
            "coalesce(count, 0) as n_rows",
        )

    def _bin(self, frame: DataFrame, name: str) -> Column:
        edges = self.edges[name]
        if len(edges) < 2:
            bin_sql = literal_sql(self.constant_bin if edges else None)
        elif isinstance(frame.schema[name].dataType, IntegralType):
            bin_sql = bin_index_sql(
                quoted(name), [math.floor(edge) for edge in edges[1:-1]]
            )
        else:
            bin_sql = bin_index_sql(
                f"double({quoted(name)})",
                [_floor_to_double(edge) for edge in edges[1:-1]],
            )
        return expr(f"int(if({is_finite_sql(name)}, {bin_sql}, null))")


def fit_equal_width_bins(
    frame: DataFrame, columns: Sequence[str], n_bins: int = DEFAULT_BINS
) -> Bins:
    """Split each column's range into `n_bins` equal-width intervals. Constant columns use the middle bin."""
    _check_bin_count(n_bins)
    edges = {}
    for name, stats in compute_column_stats(frame, columns).items():
        if stats.low is None:
            edges[name] = []
            continue
        # Use each double's decimal representation so that 0.2 falls exactly on the edge at 1/5.
        low, high = Fraction(str(stats.low)), Fraction(str(stats.high))
        points = (
            [low + (high - low) * index / n_bins for index in range(n_bins + 1)]
            if low < high
            else [low]
        )
        edges[name] = (
            points
            if isinstance(stats.low, int)
            else [Fraction(float(point)) for point in points]
        )
    return Bins(edges, constant_bin=(n_bins - 1) // 2)


def fit_quantile_bins(
    frame: DataFrame,
    columns: Sequence[str],
    n_bins: int = DEFAULT_BINS,
    approximate: bool = False,
) -> Bins:
    """Split each column at its quantiles. Duplicate edges are dropped, and constant columns have no bins.

    Exact edges require two to four scans. Approximate edges require one, with a rank error of at most 0.1%.
    """
    _check_bin_count(n_bins)
    require_numeric(frame, columns)
    points = (
        _approximate_quantile_points(frame, columns, n_bins)
        if approximate
        else quantile_points(frame, columns, n_bins)
    )
    return Bins({name: sorted(set(points.get(name, ()))) for name in columns})


def _approximate_quantile_points(
    frame: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[Fraction]]:
    summaries = approximate_quantiles(
        frame, columns, [index / n_bins for index in range(n_bins + 1)]
    )
    return {
        columns[row.column_no]: [
            Fraction(point)
            for point in (row.min_value, *row.quantiles[1:-1], row.max_value)
        ]
        for row in summaries.filter("value_count > 0").collect()
    }


def _floor_to_double(edge: Fraction) -> float:
    """Return the largest double that is at most `edge`, so that `value > edge` comparisons stay exact."""
    nearest = float(edge)
    return nearest if nearest <= edge else math.nextafter(nearest, -math.inf)


def _check_bin_count(n_bins: object) -> None:
    if isinstance(n_bins, bool) or not isinstance(n_bins, int) or n_bins < 1:
        raise ValueError(f"n_bins must be a positive whole number, not {n_bins!r}")
