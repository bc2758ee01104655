"""Objectives, parameter validation and prediction columns shared by linear and tree models."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import fields
from typing import Any, Self

from pyspark.sql import DataFrame

from partyframe.functions.columns import column, hash_sql, require_numeric
from partyframe.functions.numbers import all_finite
from partyframe.functions.sigmoids import predicted_class, sigmoid

OBJECTIVES = ("logistic", "linear")
SCORE = "_raw_score"


class EmptyTrainingSetError(ValueError):
    """Raised when the input has no valid training rows."""


class TrainingParams:
    """Base class for hyperparameter dataclasses. Rejects unknown names and invalid values."""

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        unknown = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown:
            raise ValueError(f"unknown parameters: {unknown}")
        return cls(**values)

    def _require_choice(self, name: str, choices: Collection) -> None:
        if getattr(self, name) not in choices:
            raise ValueError(
                f"{name} must be one of {choices}, not {getattr(self, name)!r}"
            )

    def _require_number(
        self,
        name: str,
        expected: str,
        predicate: Callable[[float], bool],
        whole: bool = False,
    ) -> None:
        value = getattr(self, name)
        is_number = isinstance(
            value, int if whole else (int, float)
        ) and not isinstance(value, bool)
        if not (is_number and math.isfinite(value) and predicate(value)):
            raise ValueError(f"{name} must be {expected}, not {value!r}")

    def _require_count(self, name: str) -> None:
        self._require_number(
            name, "a positive whole number", lambda value: value > 0, whole=True
        )


def filter_labelled_rows(
    df: DataFrame, features: Sequence[str], label: str, objective: str
) -> DataFrame:
    """Return rows with a valid label for the objective: 0 or 1 for logistic, any finite number for linear."""
    if not features:
        raise ValueError("a model needs at least one feature")
    require_numeric(df, [*features, label])
    return df.filter(
        column(label).isin(0, 1) if objective == "logistic" else all_finite([label])
    )


def sampling_hash_sql(
    row_key: Sequence[str], features: Sequence[str], label: str
) -> str:
    """Return the SQL hash expression that assigns rows to samples and batches.

    The hash is independent of row order and partitioning, so reruns are reproducible. It includes the
    feature and label values so that rows sharing a hot key are not all sampled together.
    """
    return hash_sql([*row_key, *features, label])


def with_predictions(
    scored_df: DataFrame, objective: str, sig_type: str = "real"
) -> DataFrame:
    """Replace the `SCORE` column with `probability` and `prediction` (logistic) or `predicted_value` (linear)."""
    if objective == "linear":
        return scored_df.withColumn("predicted_value", column(SCORE)).drop(SCORE)
    probabilities_df = scored_df.withColumn(
        "probability", sigmoid(column(SCORE), sig_type)
    ).drop(SCORE)
    return probabilities_df.withColumn(
        "prediction", predicted_class(column("probability"))
    )


def prediction_columns(objective: str) -> list[str]:
    """Return the names of the columns added by `with_predictions`."""
    return (
        ["predicted_value"] if objective == "linear" else ["probability", "prediction"]
    )
