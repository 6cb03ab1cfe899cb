"""Orthant-wise L-BFGS optimiser for fitting small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

_HISTORY_SIZE = 10
_MAX_HALVINGS = 30
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history` (the L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    step, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step


def minimise(
    objective: Objective,
    x0: np.ndarray,
    max_steps: int,
    l1: np.ndarray | float = 0.0,
    non_negative: bool = False,
) -> np.ndarray:
    """Minimise a smooth `objective`, which returns its value and gradient, plus an `l1` penalty on each coordinate.

    Uses L-BFGS restricted to one orthant per step (OWL-QN; Andrew and Gao, 2007). `non_negative` also constrains
    the penalised coordinates to be at least 0.
    """
    l1 = np.broadcast_to(l1, x0.shape)
    penalised = l1 > 0
    history = deque(maxlen=_HISTORY_SIZE)

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray]:
        smooth_value, gradient = objective(point)
        return smooth_value + l1 @ np.abs(point), gradient

    x, (value, gradient) = x0, evaluate(x0)
    for _ in range(max_steps):
        gradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        gradient_at_zero[penalised & non_negative & (gradient_at_zero > 0)] = 0
        pseudo_gradient = np.where(x == 0, gradient_at_zero, gradient + l1 * np.sign(x))
        if not pseudo_gradient.any():
            break
        orthant = np.sign(np.where(x == 0, -pseudo_gradient, x))
        step = _newton_step(pseudo_gradient, history)
        for halvings in range(_MAX_HALVINGS):
            new_x = x - step / 2**halvings
            new_x[penalised & (np.sign(new_x) != orthant)] = 0
            new_value, new_gradient = evaluate(new_x)
            if new_value <= value + _SUFFICIENT_DECREASE * (
                pseudo_gradient @ (new_x - x)
            ):
                break
        else:
            break
        delta_x = new_x - x
        improvement = value - new_value
        delta_grad = (new_gradient - gradient) * (delta_x != 0)
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        x, value, gradient = new_x, new_value, new_gradient
        if improvement <= _TOLERANCE * abs(value):
            break
    return x
