"""OWL-QN / L-BFGS optimiser for models fitted on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 30


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    max_steps: int = 300,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Return the ``x`` that minimises a smooth ``objective`` plus the L1 penalty ``sum(l1 * abs(x))``.

    ``objective`` returns its value and gradient. Uses orthant-wise limited-memory BFGS (Andrew and Gao, 2007),
    which reduces to plain L-BFGS where ``l1`` is zero.
    """

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(x)
        return loss + np.sum(l1 * np.abs(x)), gradient

    x, l1_mask, history = (
        x0,
        np.broadcast_to(l1, x0.shape) > 0,
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    loss, gradient = evaluate(x)
    for _ in range(max_steps):
        pseudo_gradient = np.where(
            x,
            gradient + l1 * np.sign(x),
            np.sign(gradient) * np.maximum(abs(gradient) - l1, 0),
        )
        direction = -_precondition(pseudo_gradient, history)
        orthant = np.where(x, np.sign(x), -np.sign(pseudo_gradient))
        for n_backtracks in range(_MAX_BACKTRACKING_STEPS):
            trial_x = x + direction / 2**n_backtracks
            trial_x[l1_mask & (np.sign(trial_x) != orthant)] = 0
            trial_loss, trial_gradient = evaluate(trial_x)
            if trial_loss <= loss + 1e-4 * min(pseudo_gradient @ (trial_x - x), 0):
                break
        else:
            return x
        delta_x = trial_x - x
        delta_grad = trial_gradient - gradient
        improvement = loss - trial_loss
        if delta_x @ delta_grad > 1e-12:
            history.append((delta_x, delta_grad))
        x, loss, gradient = trial_x, trial_loss, trial_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return x


def _precondition(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (alpha - delta_grad @ result / (delta_x @ delta_grad)) * delta_x
    return result
