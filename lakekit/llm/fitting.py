"""Numerical helpers for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 12
_MAX_LINE_SEARCH_STEPS = 40


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def minimize(
    objective: Objective, num_weights: int, max_iterations: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Return the weights that minimize a smooth convex function, using L-BFGS starting from zero.

    `objective` returns the loss and its gradient. Optimization stops after `max_iterations`, or
    when the relative improvement in loss is at most `tolerance`.
    """
    weights = np.zeros(num_weights)
    loss, gradient = objective(weights)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_compute_quasi_newton_step(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return weights


def _compute_quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction
