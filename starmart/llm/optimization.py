"""Numerical routines for fitting small convex models to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8
TOLERANCE = 1e-5
MAX_BACKTRACKING_STEPS = 30
SUFFICIENT_DECREASE = 1e-4

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose threading overhead dominates at these sizes."""
    return float((left * right).sum())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_loss(
    log_odds: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's cross-entropy against its target probability, and the derivative."""
    return np.logaddexp(0, log_odds) - targets * log_odds, sigmoid(log_odds) - targets


def minimize(
    objective: Objective, initial_params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` returns the loss and its gradient."""
    params = initial_params
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_estimate_newton_step(gradient, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + SUFFICIENT_DECREASE * dot(step, gradient):
                break
            step /= 2
        else:
            break
        grad_delta = next_gradient - gradient
        if dot(step, grad_delta) > 0:
            history.append((step, grad_delta))
        has_converged = loss - next_loss <= TOLERANCE * abs(loss)
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if has_converged:
            break
    return params


def _estimate_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    estimate, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(dot(step, estimate) / dot(step, grad_delta))
        estimate -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    estimate *= dot(step, grad_delta) / dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        estimate += (alpha - dot(grad_delta, estimate) / dot(step, grad_delta)) * step
    return estimate
