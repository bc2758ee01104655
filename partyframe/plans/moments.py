"""Compute the means and covariance matrix of many columns in a single scan.

As SQL aggregates, k columns would need k^2 expressions. Each task multiplies matrices instead, and
the results are merged pairwise (Chan, Golub and LeVeque 1979). Values are centered on local means
first, so large offsets do not cause precision loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from partyframe.plans.reduction import reduce_to_array

# Row layout of a summary array: four per-column statistics, then the centered cross-product matrix.
_COUNT, _MEAN, _LOW, _HIGH = range(4)
_PRODUCTS = slice(4, None)


@dataclass(frozen=True)
class Moments:
    """First and second moments, in the DataFrame's column order."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    is_constant: np.ndarray

    @property
    def mean_products(self) -> np.ndarray:
        """The mean of x * y for every pair of columns."""
        return self.covariance + np.outer(self.mean, self.mean)


def compute_joint_moments(df: DataFrame) -> Moments:
    """Compute the population moments of non-null double columns. All moments are zero for empty input."""
    n_columns = len(df.columns)
    summary = reduce_to_array(
        df, _summarize_batches, (_PRODUCTS.start + n_columns, n_columns), _merge_moments
    )
    count = int(summary[_COUNT, 0])
    return Moments(
        count,
        summary[_MEAN],
        summary[_PRODUCTS] / max(count, 1),
        summary[_LOW] == summary[_HIGH],
    )


def _summarize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        columns = np.stack([values.to_numpy() for values in batch.columns])
        means = columns.mean(axis=1)
        deviations = columns - means[:, None]
        counts = np.full(len(columns), len(batch))
        yield np.vstack(
            [
                counts,
                means,
                columns.min(axis=1),
                columns.max(axis=1),
                deviations @ deviations.T,
            ]
        )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_left = left[_COUNT, 0]
    n_right = right[_COUNT, 0]
    if not n_left or not n_right:
        return left + right
    delta = right[_MEAN] - left[_MEAN]
    right_weight = n_right / (n_left + n_right)
    return np.vstack(
        [
            left[_COUNT] + right[_COUNT],
            left[_MEAN] + delta * right_weight,
            np.minimum(left[_LOW], right[_LOW]),
            np.maximum(left[_HIGH], right[_HIGH]),
            left[_PRODUCTS]
            + right[_PRODUCTS]
            + np.outer(delta, delta) * n_left * right_weight,
        ]
    )
