"""The logistic function and its Taylor polynomials of degree 1, 3 and 5 around zero."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

from partyframe.functions.numbers import clip

SIGMOIDS = ("t1", "t3", "t5", "real")

# Probabilities at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.5


def sigmoid(z: Column, sig_type: str = "real") -> Column:
    """Convert a logit to a probability, preserving nulls. Taylor approximations are clipped to [0, 1]."""
    if sig_type not in SIGMOIDS:
        raise ValueError(f"sig_type must be one of {SIGMOIDS}, not {sig_type!r}")
    return (
        1 / (1 + exp(-z))
        if sig_type == "real"
        else clip(_polynomial(z, sig_type), 0.0, 1.0)
    )


def sigmoid_numpy(z: np.ndarray, sig_type: str = "real") -> np.ndarray:
    """Compute `sigmoid` on a NumPy array, for use during training."""
    with np.errstate(over="ignore"):
        return (
            1 / (1 + np.exp(-z))
            if sig_type == "real"
            else np.clip(_polynomial(z, sig_type), 0.0, 1.0)
        )


def predicted_class(probability: Column) -> Column:
    """Return 1 at or above the decision threshold and 0 below it, preserving nulls."""
    return (probability >= DECISION_THRESHOLD).cast("int")


def _polynomial(z: Column | np.ndarray, sig_type: str) -> Column | np.ndarray:
    value = 0.5 + z / 4
    if sig_type in ("t3", "t5"):
        value = value - z * z * z / 48
    if sig_type == "t5":
        value = value + z * z * z * z * z / 480
    return value
