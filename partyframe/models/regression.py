"""Train logistic and linear regression models.

Each pass is one distributed sum that returns only a few values per feature to the driver. Weights
are initialized to zero. The bias is the last coefficient and is never regularized.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from partyframe.functions.columns import quoted, require_columns
from partyframe.functions.numbers import all_finite
from partyframe.functions.sigmoids import SIGMOIDS, sigmoid_numpy
from partyframe.models.linear import DEFAULT_SIGMOID, LinearModel
from partyframe.models.objectives import (
    OBJECTIVES,
    EmptyTrainingSetError,
    TrainingParams,
    sampling_hash_sql,
    filter_labelled_rows,
)
from partyframe.plans.blocks import (
    GROUP_COLUMN,
    cached_blocks,
    pack_blocks,
    rows_per_block,
)
from partyframe.plans.moments import compute_joint_moments
from partyframe.plans.storage import cached

PENALTIES = ("none", "l1", "l2")
SOLVERS = ("gradient", "newton")

# A relative loss increase below this is floating-point summation error, not an overshooting step.
_LOSS_TOLERANCE = 1e-13
_MIN_STEP_SIZE = 2.0**-40

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegressionParams(TrainingParams):
    """Regression hyperparameters. `l2_norm` is the regularization strength for both L1 and L2.

    By default, each epoch is one full-batch update. Two options enable mini-batch updates:

    - `batches` sets the number of mini-batches. They run sequentially, each on the whole cluster.
    - `batch_size` sets any number of rows per update within a shard. Rows are hash-partitioned into
      shards of about `shard_rows` rows (default: 2 MB of values). Shards train in parallel, and
      their weights are averaged after each epoch (McDonald, Hall and Mann 2010). An epoch is
      always one pass. Batches cannot span shards, so increase `shard_rows` for very large batches.

    The `newton` solver ignores these options, `epochs` and `learning_rate`. It iterates until no
    gradient component exceeds `tolerance` in magnitude, and requires the exact sigmoid.
    """

    epochs: int = 5
    learning_rate: float = 0.3
    batch_size: int | None = None
    shard_rows: int | None = None
    batches: int | None = None
    sig_type: str = DEFAULT_SIGMOID
    reg_type: str = "logistic"
    penalty: str = "l2"
    l2_norm: float = 0.1
    solver: str = "gradient"
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        self._require_count("epochs")
        for name in ("batch_size", "shard_rows", "batches"):
            if getattr(self, name) is not None:
                self._require_count(name)
        self._require_number("learning_rate", "above 0", lambda value: value > 0)
        self._require_number("tolerance", "above 0", lambda value: value > 0)
        self._require_number("l2_norm", "0 or more", lambda value: value >= 0)
        self._require_choice("sig_type", SIGMOIDS)
        self._require_choice("reg_type", OBJECTIVES)
        self._require_choice("penalty", PENALTIES)
        self._require_choice("solver", SOLVERS)
        if self.batches and self.batch_size:
            raise ValueError("give either batches or batch_size, not both")
        if self.solver == "newton" and (
            self.reg_type != "logistic"
            or self.sig_type != "real"
            or self.penalty == "l1"
        ):
            raise ValueError(
                "the newton solver needs reg_type 'logistic', sig_type 'real' and no l1 penalty"
            )


@dataclass(frozen=True)
class TrainedRegression:
    """A fitted model with its training row count and mean unregularized training loss.

    The loss is squared error for linear regression, or log loss with the exact sigmoid for logistic.
    """

    model: LinearModel
    n_rows: int
    final_loss: float


class _FitResult(NamedTuple):
    coefficients: np.ndarray
    n_rows: int
    loss: float


def train_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: RegressionParams = RegressionParams(),
    row_key: Sequence[str] = (),
) -> TrainedRegression:
    """Train on rows with a valid label and all features finite. Features should be on a similar scale.

    Rows are assigned to batches by hashing their `row_key` and values, so results are reproducible
    regardless of row order and partitioning.
    """
    require_columns(df, row_key)
    valid_df = filter_labelled_rows(df, features, label, params.reg_type).filter(
        all_finite(features)
    )
    rows = valid_df.selectExpr(
        f"double({quoted(label)}) as y",
        *[f"double({quoted(name)}) as x{index}" for index, name in enumerate(features)],
        f"{sampling_hash_sql(row_key, features, label)} as draw",
    )
    if params.solver == "newton":
        solve = _fit_newton
    elif params.batch_size:
        solve = _fit_sharded
    elif params.reg_type == "linear" and not params.batches:
        solve = _fit_from_moments
    else:
        solve = partial(_fit_minibatch, batches=params.batches or 1)

    with np.errstate(over="ignore", invalid="ignore"):
        result = solve(rows, np.zeros(len(features) + 1), params)
    if not np.isfinite(result.coefficients).all():
        raise ValueError(
            "training diverged; scale the features or lower the learning_rate"
        )
    _log.info("trained on %d rows to a mean loss of %g", result.n_rows, result.loss)
    *weights, bias = result.coefficients.tolist()
    model = LinearModel(list(features), weights, bias, params.reg_type, params.sig_type)
    return TrainedRegression(model, result.n_rows, float(result.loss))


def _fit_minibatch(
    rows: DataFrame, point: np.ndarray, params: RegressionParams, batches: int
) -> _FitResult:
    """Run gradient descent with one pass per update. Each pass reads only the current batch's blocks."""
    batched_df = rows.selectExpr(
        "* except (draw)", f"pmod(draw, {batches}) as {GROUP_COLUMN}"
    )
    with cached_blocks(
        pack_blocks(
            (
                batched_df.sortWithinPartitions(GROUP_COLUMN)
                if batches > 1
                else batched_df
            ),
            _as_matrix,
        )
    ) as blocks:
        batch_sizes = blocks.group_sizes()
        n_rows = _validate_row_count(sum(batch_sizes.values()))
        for batch in sorted(batch_sizes) * params.epochs:
            gradient = blocks.sum(
                partial(_gradient_sum, point=point, params=params), point.shape, batch
            )
            point = _apply_gradient_step(point, gradient / batch_sizes[batch], params)
        return _FitResult(
            point,
            n_rows,
            blocks.sum(partial(_loss_sum, point=point, params=params), ()) / n_rows,
        )


def _fit_sharded(
    rows: DataFrame, point: np.ndarray, params: RegressionParams
) -> _FitResult:
    """Descent in small batches with one pass per epoch. Each shard is one block, in the order of its draws."""
    with cached(rows):
        n_rows = _validate_row_count(rows.count())
        shard_size = params.shard_rows or max(rows_per_block(len(rows.columns)) // 2, 1)
        sharded_df = rows.selectExpr(
            "*", f"pmod(draw, {math.ceil(n_rows / shard_size)}) as {GROUP_COLUMN}"
        ).repartition(GROUP_COLUMN)
        sorted_df = sharded_df.sortWithinPartitions(
            GROUP_COLUMN, "draw", *rows.columns[:-1]
        ).drop("draw")
        with cached_blocks(
            pack_blocks(sorted_df, _as_matrix, whole_groups=True)
        ) as blocks:
            for _ in range(params.epochs):
                point = (
                    blocks.sum(
                        partial(_train_shard_epoch, point=point, params=params),
                        point.shape,
                    )
                    / n_rows
                )
            return _FitResult(
                point,
                n_rows,
                blocks.sum(partial(_loss_sum, point=point, params=params), ()) / n_rows,
            )


def _fit_from_moments(
    rows: DataFrame, point: np.ndarray, params: RegressionParams
) -> _FitResult:
    """Fit from joint moments. The squared-error gradient is linear in the weights, so one pass covers all epochs."""
    moments = compute_joint_moments(rows.selectExpr("* except (draw)", "1D as one"))
    n_rows = _validate_row_count(moments.count)
    for _ in range(params.epochs):
        # A row's residual is the dot product of [label, *features, 1] and [-1, *coefficients].
        point = _apply_gradient_step(
            point, moments.mean_products[1:] @ np.append(-1, point), params
        )
    residual_coefs = np.append(-1, point)
    return _FitResult(
        point,
        n_rows,
        max(residual_coefs @ moments.covariance @ residual_coefs, 0.0)
        + (residual_coefs @ moments.mean) ** 2,
    )


def _fit_newton(
    rows: DataFrame, point: np.ndarray, params: RegressionParams
) -> _FitResult:
    """Run Newton's method with backtracking line search. Typically converges in about six passes."""
    ridge = np.diag(_penalty_gradient(np.ones_like(point), params))
    with cached_blocks(
        pack_blocks(
            rows.selectExpr("* except (draw)", f"0 as {GROUP_COLUMN}"), _as_matrix
        )
    ) as blocks:
        n_rows, n_positives = blocks.sum(
            lambda _, labels: np.array([len(labels), labels.sum()]), [2]
        )
        if not 0 < n_positives < n_rows:
            raise EmptyTrainingSetError(
                "the loss has no minimum unless both labels occur"
            )

        def evaluate_objective(
            candidate: np.ndarray,
        ) -> tuple[float, np.ndarray, np.ndarray]:
            derivatives = partial(_log_loss_derivatives, point=candidate, params=params)
            means = blocks.sum(derivatives, [len(candidate) + 1] * 2) / n_rows
            return (
                means[-1, -1] + candidate @ ridge @ candidate / 2,
                means[-1, :-1] + ridge @ candidate,
                means[:-1, :-1] + ridge,
            )

        (loss, gradient, hessian), step_size = evaluate_objective(point), 1.0
        while np.abs(gradient).max() > params.tolerance:
            if step_size < _MIN_STEP_SIZE:
                raise ValueError(
                    "the gradient stays above the tolerance; scale the features or raise the tolerance"
                )
            candidate = point - step_size * _newton_step(gradient, hessian)
            new_loss, new_gradient, new_hessian = evaluate_objective(candidate)
            loss_improved = new_loss < loss * (1 - _LOSS_TOLERANCE)
            gradient_improved = (
                new_loss <= loss * (1 + _LOSS_TOLERANCE)
                and np.abs(new_gradient).max() < np.abs(gradient).max()
            )
            if loss_improved or gradient_improved:
                point, loss, gradient, hessian, step_size = (
                    candidate,
                    new_loss,
                    new_gradient,
                    new_hessian,
                    1.0,
                )
            else:
                step_size /= 2
    return _FitResult(point, int(n_rows), loss - point @ ridge @ point / 2)


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step. Diagonal scaling and least squares handle unscaled and collinear features."""
    scale = np.sqrt(np.diag(hessian))
    scale = np.where(scale > 0, scale, 1.0)
    return (
        np.linalg.lstsq(
            hessian / np.outer(scale, scale), gradient / scale, rcond=1e-14
        )[0]
        / scale
    )


def _validate_row_count(n_rows: int) -> int:
    if not n_rows:
        raise EmptyTrainingSetError("no row has a usable label and all features")
    return n_rows


def _penalty_gradient(point: np.ndarray, params: RegressionParams) -> np.ndarray:
    weights = point[:-1]
    gradient = {"none": np.zeros_like, "l1": np.sign, "l2": np.positive}[
        params.penalty
    ](weights)
    return np.append(params.l2_norm * gradient, 0.0)


def _apply_gradient_step(
    point: np.ndarray, mean_gradient: np.ndarray, params: RegressionParams
) -> np.ndarray:
    return point - params.learning_rate * (
        mean_gradient + _penalty_gradient(point, params)
    )


def _as_matrix(
    labels: np.ndarray, *features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an `(inputs, labels)` block. `inputs` has one row per feature plus a row of ones for the bias."""
    return np.stack([*features, np.ones_like(labels)]), labels


def _gradient_sum(
    inputs: np.ndarray, labels: np.ndarray, point: np.ndarray, params: RegressionParams
) -> np.ndarray:
    scores = point @ inputs
    predictions = (
        sigmoid_numpy(scores, params.sig_type)
        if params.reg_type == "logistic"
        else scores
    )
    return inputs @ (predictions - labels)


def _loss_sum(
    inputs: np.ndarray, labels: np.ndarray, point: np.ndarray, params: RegressionParams
) -> np.ndarray:
    scores = point @ inputs
    if params.reg_type == "linear":
        return np.sum((scores - labels) ** 2)
    return np.sum(np.logaddexp(0, np.where(labels == 1, -scores, scores)))


def _train_shard_epoch(
    inputs: np.ndarray, labels: np.ndarray, point: np.ndarray, params: RegressionParams
) -> np.ndarray:
    """Train one epoch on a shard and return the coefficients weighted by its row count."""
    for start in range(0, len(labels), params.batch_size):
        batch = slice(start, start + params.batch_size)
        # Divide by the full batch size so that a partial final batch is not overweighted.
        gradient = _gradient_sum(inputs[:, batch], labels[batch], point, params) / min(
            params.batch_size, len(labels)
        )
        point = _apply_gradient_step(point, gradient, params)
    return point * len(labels)


def _log_loss_derivatives(
    inputs: np.ndarray, labels: np.ndarray, point: np.ndarray, params: RegressionParams
) -> np.ndarray:
    """Pack a block's sums into one matrix: the Hessian at top left and `[*gradient, loss]` in the last row."""
    probabilities = sigmoid_numpy(point @ inputs)
    sums = np.zeros((len(point) + 1, len(point) + 1))
    sums[:-1, :-1] = (inputs * (probabilities * (1 - probabilities))) @ inputs.T
    sums[-1] = *(inputs @ (probabilities - labels)), _loss_sum(
        inputs, labels, point, params
    )
    return sums
