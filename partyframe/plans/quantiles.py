"""Exact quantiles of many columns at once, using iterative histogram refinement instead of sorting.

The first scan counts each column's values in logarithmic bands. Only the few buckets that contain
a target rank are kept, and each further scan splits those into finer buckets, until the rank falls
on a bucket's minimum or maximum. Every scan is a plain aggregation with a map-side combine, so
ties and skew add no cost. Two scans resolve most columns; a trillion distinct doubles take four.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from partyframe.functions.numbers import unpivot_numeric
from partyframe.session import local_frame

# 128 bands per factor of e; the offset keeps tiny values from colliding with the band for zero.
_BAND_SQL = (
    "coalesce(int(signum(value) * (floor(ln(abs(value)) * 128) + 100000)), 0) as band"
)
_BUCKET_SCHEMA = "column_no int, band int, low double, high double, first_rank long, size long, total long"
CUTS_PER_SCAN = 1 << 16


class _Bucket(NamedTuple):
    """A histogram bucket of `size` consecutive values, from `low` to `high`, among a column's `total` sorted values."""

    column_no: int
    band: int
    low: float
    high: float
    first_rank: int
    size: int
    total: int

    def hides_a_wanted_rank(self, n_bins: int) -> bool:
        """Return whether a quantile depends on one of the bucket's interior values, which are still unknown."""
        if self.low == self.high or self.size <= 2:
            return False
        next_quantile = self.first_rank * n_bins // (self.total - 1) + 1
        return (
            next_quantile * (self.total - 1)
            < (self.first_rank + self.size - 1) * n_bins
        )


def quantile_points(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    rank_error: float = 0.0,
    cuts_per_scan: int = CUTS_PER_SCAN,
) -> dict[str, list[Fraction]]:
    """Return the `n_bins + 1` equal-frequency bin edges of each column, including the minimum and maximum.

    Edge i lies at sorted position `i * (n - 1) / n_bins`, interpolated linearly in exact
    arithmetic. Missing values are ignored, and a column without values gets an empty list.

    A nonzero `rank_error` lets interior edges be off by that fraction of the value count, which saves
    scans. Unlike with a sketch, the results remain deterministic and independent of row order.
    """
    values = (
        unpivot_numeric(df, columns)
        .filter("value is not null")
        .selectExpr("*", _BAND_SQL)
    )
    resolved: dict[int, list[_Bucket]] = defaultdict(list)
    buckets = (
        _collect_quantile_buckets(_build_coarse_buckets(values), n_bins)
        if columns
        else []
    )
    while buckets:
        unresolved = []
        for bucket in buckets:
            needs_refinement = (
                bucket.size > rank_error * bucket.total
                and bucket.hides_a_wanted_rank(n_bins)
            )
            (unresolved if needs_refinement else resolved[bucket.column_no]).append(
                bucket
            )
        buckets = (
            _collect_quantile_buckets(
                _refine_buckets(values, unresolved, cuts_per_scan), n_bins
            )
            if unresolved
            else []
        )
    return {
        name: _interpolate(resolved[index], n_bins)
        for index, name in enumerate(columns)
    }


def _build_histogram(values: DataFrame, *keys: str) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )


def _build_coarse_buckets(values: DataFrame) -> DataFrame:
    column_window = Window.partitionBy("column_no")
    return _build_histogram(values, "column_no", "band").withColumns(
        {
            "first_rank": F.sum("size").over(column_window.orderBy("low"))
            - col("size"),
            "total": F.sum("size").over(column_window),
        }
    )


def _refine_buckets(
    values: DataFrame, buckets: list[_Bucket], n_splits: int
) -> DataFrame:
    # Safe to broadcast: there are at most two buckets per column and quantile, regardless of table size.
    coarse_buckets = broadcast(
        local_frame(values.sparkSession, buckets, _BUCKET_SCHEMA)
    )
    in_range_df = values.join(coarse_buckets, ["column_no", "band"]).filter(
        "value between low and high"
    )
    bucketed_df = in_range_df.selectExpr(
        "*", f"floor((value - low) / (high - low) * {n_splits}) as cut"
    )
    rank_offset = F.sum("size").over(
        Window.partitionBy("column_no", "first_rank").orderBy("cut")
    ) - col("size")
    refined_buckets = _build_histogram(
        bucketed_df, "column_no", "band", "first_rank", "total", "cut"
    )
    return refined_buckets.withColumn("first_rank", col("first_rank") + rank_offset)


def _collect_quantile_buckets(buckets: DataFrame, n_bins: int) -> list[_Bucket]:
    """Collect the buckets that are less than one rank away from any quantile position."""
    next_quantile = f"((first_rank - 1) * {n_bins} div greatest(total - 1, 1) + 1)"
    target_buckets = buckets.filter(
        f"first_rank = 0 or {next_quantile} * (total - 1) < (first_rank + size) * {n_bins}"
    )
    return [_Bucket(*row) for row in target_buckets.select(*_Bucket._fields).collect()]


def _interpolate(buckets: list[_Bucket], n_bins: int) -> list[Fraction]:
    if not buckets:
        return []
    buckets = sorted(buckets, key=lambda bucket: bucket.first_rank)

    def value_at(rank: int) -> Fraction:
        bucket = buckets[
            bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
        ]
        return Fraction(bucket.low if rank == bucket.first_rank else bucket.high)

    quantiles = []
    for index in range(n_bins + 1):
        position = Fraction(index * (buckets[0].total - 1), n_bins)
        lower = value_at(math.floor(position))
        upper = value_at(math.ceil(position))
        quantiles.append(lower + (upper - lower) * (position % 1))
    return quantiles
