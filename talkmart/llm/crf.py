"""A linear-chain conditional random field (CRF) with binary labels.

Sequences are concatenated into one array and delimited by offsets. Forward-backward runs as a
prefix scan of 2x2 matrices, so one long sequence costs no more than many short ones.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from talkmart.llm.arrays import prefix_scan

# Clip scores to avoid overflow in products. Probabilities are already saturated at this value.
_MAX_SCORE = 100.0
_MAX_ITERATIONS = 200
_MIN_IMPROVEMENT = 1e-5
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``weights`` are the emission weights for label 1, and ``transitions[a, b]`` is the score for
    label ``b`` following label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2: float
    ) -> Self:
        """Maximize the conditional log-likelihood minus ``l2 / 2`` times the squared norm."""
        has_previous = _has_predecessor(offsets)
        pair_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
        )
        observed = np.concatenate((labels @ features, pair_counts))

        def to_model(params: np.ndarray) -> Self:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            posterior, log_normalizer = to_model(params)._forward_backward(
                features, has_previous
            )
            expected_pairs = (posterior @ has_previous).ravel()
            expected = np.concatenate(
                (posterior[:, 1].sum(axis=0) @ features, expected_pairs)
            )
            value = log_normalizer - observed @ params + l2 / 2 * params @ params
            return value, expected - observed + l2 * params

        return to_model(_minimize(loss, np.zeros(len(observed))))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        posterior, _log_normalizer = self._forward_backward(
            features, _has_predecessor(offsets)
        )
        return posterior[:, 1].sum(axis=0)

    def _forward_backward(
        self, features: np.ndarray, has_previous: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return posteriors indexed by (previous label, label, position) and the log normalizer."""
        # A sequence's first position has no transition, making it independent of the previous one.
        potentials = np.where(has_previous, np.exp(self.transitions)[:, :, None], 1.0)
        potentials[:, 1] *= np.exp(
            np.clip(features @ self.weights, -_MAX_SCORE, _MAX_SCORE)
        )

        alpha, beta = np.full((2, 2, len(features)), 0.5)
        forward = prefix_scan(potentials, _scaled_product)[0, :, :-1]
        alpha[:, 1:] = forward / forward.sum(axis=0)
        backward = prefix_scan(potentials.swapaxes(0, 1)[..., ::-1], _scaled_product)
        beta[:, :-1] = backward.sum(axis=0)[:, -2::-1]

        pair_alpha = alpha[:, None] * potentials
        posterior = pair_alpha * beta
        return (
            posterior / posterior.sum(axis=(0, 1)),
            np.log(pair_alpha.sum(axis=(0, 1))).sum(),
        )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is False at the start of each sequence and True elsewhere."""
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]


def _scaled_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))


def _minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex ``loss`` that returns its value and gradient."""
    value, gradient = loss(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = loss(params + step)
        while not new_value <= value + 1e-4 * gradient @ step:
            step /= 2
            new_value, new_gradient = loss(params + step)
        params = params + step
        if value - new_value <= _MIN_IMPROVEMENT * abs(value):
            break
        history.append((step, new_gradient - gradient))
        value, gradient = new_value, new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
