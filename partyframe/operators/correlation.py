"""Pearson correlation and variance inflation factors (VIF), over rows where all selected columns are finite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from partyframe.functions.columns import quoted, require_numeric
from partyframe.functions.numbers import all_finite
from partyframe.plans.moments import compute_joint_moments

# VIFs above these thresholds indicate severe and moderate collinearity.
SEVERE_VIF_THRESHOLD = 10
MODERATE_VIF_THRESHOLD = 5

# Eigenvalues below this are indistinguishable from zero after double-precision summation.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CorrelationMatrix:
    """A correlation matrix. Entries for constant columns are NaN, including on the diagonal."""

    columns: Sequence[str]
    matrix: np.ndarray
    n_rows: int

    def by_name(self) -> dict[str, dict[str, float | None]]:
        """Return the matrix as nested dictionaries keyed by column name, with None for undefined values."""
        return {
            x: {
                y: None if np.isnan(value) else float(value)
                for y, value in zip(self.columns, row)
            }
            for x, row in zip(self.columns, self.matrix)
        }

    def inflation_factors(self) -> dict[str, float | None]:
        """Return each column's VIF, taken from the diagonal of the inverse correlation matrix.

        This equals 1 / (1 - R^2) from regressing the column on the others.
        All values are None if the matrix is undefined or singular.
        """
        if (
            np.isnan(self.matrix).any()
            or np.linalg.eigvalsh(self.matrix)[0] < _SINGULARITY_TOLERANCE
        ):
            return dict.fromkeys(self.columns)
        return dict(
            zip(
                self.columns,
                np.maximum(np.diag(np.linalg.inv(self.matrix)), 1.0).tolist(),
            )
        )


def compute_correlations(frame: DataFrame, columns: Sequence[str]) -> CorrelationMatrix:
    """Compute the Pearson correlation of every pair of columns in a single scan."""
    if not columns:
        raise ValueError("a correlation needs at least one column")
    require_numeric(frame, columns)
    complete_rows = frame.filter(all_finite(columns))
    moments = compute_joint_moments(
        complete_rows.selectExpr(
            *[f"double({quoted(name)}) x{i}" for i, name in enumerate(columns)]
        )
    )
    variance = np.diag(moments.covariance)
    stddev = np.sqrt(np.where(moments.is_constant | (variance <= 0), np.nan, variance))
    matrix = np.clip(moments.covariance / np.outer(stddev, stddev), -1.0, 1.0)
    np.fill_diagonal(matrix, stddev / stddev)
    return CorrelationMatrix(list(columns), matrix, moments.count)


def classify_collinearity(vif: float | None) -> str:
    """Classify the severity of a column's collinearity from its variance inflation factor."""
    if vif is None:
        return "not computable"
    if vif > SEVERE_VIF_THRESHOLD:
        return "severe"
    return "moderate" if vif > MODERATE_VIF_THRESHOLD else "none"
