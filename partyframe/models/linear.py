"""Model weights and scoring for logistic and linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partyframe.functions.columns import literal_sql, require_numeric
from partyframe.functions.numbers import number_sql
from partyframe.models.objectives import SCORE, with_predictions

DEFAULT_SIGMOID = "t1"


def weighted_sum(
    bias: float, weights: Sequence[float], sql_exprs: Sequence[str]
) -> Column:
    """Return a column that computes the bias plus the weighted sum of the given SQL expressions."""
    terms = [
        f"{literal_sql(float(weight))} * {expr}"
        for weight, expr in zip(weights, sql_exprs, strict=True)
    ]
    # Sum pairwise to keep the expression tree shallow enough for the analyzer with thousands of features.
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[index : index + 2])})"
            for index in range(0, len(terms), 2)
        ]
    return F.expr(" + ".join([literal_sql(float(bias)), *terms]))


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight per feature and a bias. Rows with a missing feature get no prediction."""

    model_type: ClassVar[str] = "sgd"

    features: Sequence[str]
    weights: Sequence[float]
    bias: float
    objective: str = "logistic"
    sig_type: str = DEFAULT_SIGMOID

    def __post_init__(self) -> None:
        if (
            not self.features
            or len(self.features) != len(self.weights)
            or None in (*self.features, *self.weights)
        ):
            raise ValueError(
                f"the model is incomplete: it lacks a weight for each of its features {self.features}"
            )

    def with_score(self, frame: DataFrame, output_col: str) -> DataFrame:
        """Add the raw score (the weighted sum before any sigmoid) as `output_col`."""
        require_numeric(frame, self.features)
        return frame.withColumn(
            output_col,
            weighted_sum(self.bias, self.weights, list(map(number_sql, self.features))),
        )

    def predict(self, frame: DataFrame) -> DataFrame:
        return with_predictions(
            self.with_score(frame, SCORE), self.objective, self.sig_type
        )
