"""A linear-chain conditional random field with two labels, over hashed features.

Sequences are concatenated into one chain, with no transition score at the start of each sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0


class Posterior(NamedTuple):
    """Per-token P(y[t] = 1), P(y[t-1] = y[t] = 1) and contribution to log Z."""

    single: np.ndarray
    pair: np.ndarray
    log_partition: np.ndarray


def forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> Posterior:
    """Compute the exact marginals of a chain.

    A labelling scores `emissions[t]` for every token t with label 1, plus `transitions[t]` if the
    previous token also has label 1.
    """
    unary, pairwise = np.exp(np.clip([emissions, transitions], -_MAX_SCORE, _MAX_SCORE))
    ones = np.ones_like(unary)
    forward = _solve_recurrence(unary * pairwise, unary, ones)
    backward = _solve_recurrence(
        (unary * np.roll(pairwise, -1))[::-1], unary[::-1], ones
    )[::-1]
    odds = forward * backward / unary
    prev_forward = np.append(0, forward)[:-1]
    joint = prev_forward * backward * pairwise
    return Posterior(
        odds / (1 + odds),
        joint / (1 + prev_forward + backward + joint),
        np.log1p(forward),
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute the odds along a chain: `x = (a[t] x + b[t]) / (c[t] x + 1)`, starting at x = 0.

    Two steps compose into one of the same form, so recursive halving avoids a per-token loop.
    """
    if len(b) < 2:
        return b
    (a1, b1, c1), (a2, b2, c2) = (
        (a[idx], b[idx], c[idx]) for idx in (np.s_[:-1:2], np.s_[1::2])
    )
    scale = 1 / (c2 * b1 + 1)
    x = b.copy()
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def lookup_indices(vocab: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the sorted `vocab`, or `len(vocab)` if it is missing."""
    indices = np.searchsorted(vocab, values)
    return np.where(
        np.append(vocab, vocab.dtype.type(0))[indices] == values, indices, len(vocab)
    )


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: sorted features, their weights, the label 1 bias and the 1 -> 1 weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        sample_weight: np.ndarray,
        l2: float = 0.1,
    ) -> ChainCrf:
        """Maximise the likelihood of labelled tokens. Only features seen with label 1 get a weight.

        Args:
            features: A row of feature hashes for each token.
            is_start: Marks the first token of each sequence.
            sample_weight: The weight of each token's sequence in the loss.
        """
        vocab = np.unique(features[labels])
        indices = lookup_indices(vocab, features)
        has_prev = ~is_start
        positive_pairs = labels & np.roll(labels, 1) & has_prev

        def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
            weights, (bias, transition) = np.append(theta[:-2], 0), theta[-2:]
            emissions = np.clip(
                weights[indices].sum(axis=1) + bias, -_MAX_SCORE, _MAX_SCORE
            )
            transition = np.clip(transition, -_MAX_SCORE, _MAX_SCORE)
            posterior = forward_backward(emissions, transition * has_prev)
            token_loss = (
                posterior.log_partition
                - labels * emissions
                - positive_pairs * transition
            )
            residuals = sample_weight * (posterior.single - labels)
            feature_grad = sum(
                np.bincount(column, residuals, len(weights)) for column in indices.T
            )
            transition_grad = np.sum(
                sample_weight * (posterior.pair * has_prev - positive_pairs)
            )
            gradient = np.append(feature_grad[:-1], [residuals.sum(), transition_grad])
            return np.sum(sample_weight * token_loss), gradient

        initial_theta = np.zeros(len(vocab) + 2)
        initial_theta[-2] = np.log(
            (sample_weight[labels].sum() + 1) / (sample_weight.sum() + 1)
        )
        theta = minimise(objective, initial_theta, l2)
        return cls(vocab, theta[:-2], *theta[-2:])

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the label 1 emission score for each row of feature hashes."""
        weights = np.append(self.weights, 0)[lookup_indices(self.features, features)]
        return weights.sum(axis=1) + self.bias

    def marginals(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of label 1, given its whole sequence."""
        return forward_backward(emissions, self.transition * ~is_start).single


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    l2: float,
    max_steps: int = 80,
) -> np.ndarray:
    """Minimise a convex objective, which returns (value, gradient), plus an L2 penalty by L-BFGS."""

    def penalised_objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(x)
        return value + l2 / 2 * (x @ x), gradient + l2 * x

    x, (value, gradient) = x0, penalised_objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := penalised_objective(x + step))[0] > value + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step /= 2
        if value - trial[0] <= 1e-5 * (1 + abs(value)):
            break
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
