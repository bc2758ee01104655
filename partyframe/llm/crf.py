"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Adam optimizer hyperparameters (Kingma and Ba 2015).
_STEPS = 200
_STEP_SIZE = 0.2
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.99


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with emission score `features @ weights` for label 1 and zero for label 0.

    Each pair of adjacent labels adds the transition score `transitions[previous, current]`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, scores: Sequence[float]) -> list[bool]:
        """Decode the most likely label sequence from the emission scores for label 1. Ties resolve to label 1."""
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on equal-length sequences. Return label 1 marginals and expected transition counts."""
        scores = np.clip(features @ self.weights, -50, 50).T
        potentials = np.stack([np.ones_like(scores), np.exp(scores)], axis=-1)
        trans_potentials = np.exp(self.transitions)
        forward = _normalised(potentials)
        backward = np.ones_like(potentials)
        for t in range(1, len(scores)):
            forward[t] = _normalised(forward[t - 1] @ trans_potentials * potentials[t])
            backward[-t - 1] = _normalised(
                (backward[-t] * potentials[-t]) @ trans_potentials.T
            )
        left_messages = forward[:-1].reshape(-1, 2)
        right_messages = (potentials * backward)[1:].reshape(-1, 2)
        normalisers = (left_messages @ trans_potentials * right_messages) @ np.ones(
            (2, 1)
        )
        return (
            _normalised(forward * backward)[..., 1].T,
            (left_messages / normalisers).T @ right_messages * trans_potentials,
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    prior_std: float = 3.0,
) -> LinearChainCRF:
    """Fit the MAP estimate under a Gaussian prior centred on `prior`. Return `prior` if there is no training data.

    `features` has shape (sequences, positions, features) and `labels` has shape (sequences, positions).
    """
    if not labels.size:
        return prior
    labels = labels.astype(int)
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    prior_mean = np.append(prior.weights, prior.transitions)
    params = prior_mean.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        marginals, expected_counts = _model_from_vector(params).expectations(features)
        nll_gradient = np.append(
            np.tensordot(marginals - labels, features),
            expected_counts.ravel() - observed_counts,
        )
        gradient = nll_gradient + (params - prior_mean) / prior_std**2
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SCALE_MOMENTUM * second_moment + (1 - _SCALE_MOMENTUM) * gradient**2
        )
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-8)
        )
        params -= _STEP_SIZE * (1 - step / _STEPS) * direction
    return _model_from_vector(params)


def _model_from_vector(point: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(point[:-4], point[-4:].reshape(2, 2))


def _normalised(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
