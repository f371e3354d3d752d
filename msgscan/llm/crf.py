"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated into flat arrays, and the boolean mask `starts` marks the first position of each.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Probabilities saturate beyond this score, and clipping keeps products of potentials within floating-point range.
_MAX_SCORE = 60.0


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores `features @ weights` for each label 1, plus `coupling` per pair of equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given the full sequence."""
        return _forward_backward(features @ self.weights, self.coupling, starts)[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        starts: np.ndarray,
        l2: float = 1.0,
        iterations: int = 80,
    ) -> "ChainCrf":
        """Maximise the conditional likelihood of the labels, with an L2 penalty."""

        def regularised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[:-1], params[-1]).loss(features, labels, starts)
            return loss + l2 * params @ params / 2, gradient + l2 * params

        best_params = _minimise(
            regularised_loss, np.zeros(features.shape[1] + 1), iterations
        )
        return cls(best_params[:-1], float(best_params[-1]))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, starts: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then coupling)."""
        scores = np.clip(features @ self.weights, -_MAX_SCORE, _MAX_SCORE)
        marginals, expected_equal_pairs, log_partition = _forward_backward(
            scores, self.coupling, starts
        )
        equal_pairs = np.count_nonzero((labels[1:] == labels[:-1]) & ~starts[1:])
        gradient = np.append(
            (marginals - labels) @ features, expected_equal_pairs - equal_pairs
        )
        return log_partition - scores @ labels - self.coupling * equal_pairs, gradient


def _forward_backward(
    scores: np.ndarray, coupling: float, starts: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the label 1 marginals, the expected count of equal adjacent pairs, and the log partition function."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    self_transition = np.exp(coupling)
    forward = _forward_odds(odds, self_transition, starts)
    backward = _forward_odds(odds[::-1], self_transition, np.roll(starts, -1)[::-1])[
        ::-1
    ]
    posterior = forward * backward / odds

    non_starts = np.flatnonzero(~starts)
    left_odds = forward[non_starts - 1]
    right_odds = backward[non_starts]
    equal_mass = self_transition * (1 + left_odds * right_odds)
    normalisers = (
        self_transition
        + left_odds
        + odds[non_starts] * (1 + self_transition * left_odds)
    ) / (1 + left_odds)
    log_partition = np.log1p(odds[starts]).sum() + np.log(normalisers).sum()
    return (
        posterior / (1 + posterior),
        (equal_mass / (equal_mass + left_odds + right_odds)).sum(),
        log_partition,
    )


def _forward_odds(
    odds: np.ndarray, self_transition: float, starts: np.ndarray
) -> np.ndarray:
    """Return the odds of label 1 given the sequence up to each position.

    A prefix scan multiplies the 2 x 2 transition matrices, so a sequence of length n takes log n array operations.
    """
    diagonal = np.where(starts, 1.0, self_transition)
    products = np.stack([diagonal, odds, np.ones(len(odds)), diagonal * odds])
    positions = np.arange(len(odds))
    sequence_positions = positions - np.maximum.accumulate(
        np.where(starts, positions, 0)
    )
    stride = 1
    while len(positions := positions[sequence_positions[positions] >= stride]):
        (a, b, c, d), (e, f, g, h) = (
            products[:, positions - stride],
            products[:, positions],
        )
        combined = np.stack(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        products[:, positions] = combined / combined.sum(axis=0)
        stride *= 2
    return products[1] / products[0]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        step = direction / max(1.0, np.abs(direction).max())
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step = step / 2
        if loss - trial[0] <= 1e-7 * abs(loss):
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
