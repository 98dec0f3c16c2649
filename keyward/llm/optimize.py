"""L-BFGS minimisation of smooth functions, used to fit small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search. It must return `(value, gradient)`."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        new_value, new_gradient = objective(x + direction)
        while not new_value <= value + _SUFFICIENT_DECREASE * step_size * _dot(
            gradient, direction
        ):
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x
            new_value, new_gradient = objective(x + step_size * direction)
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if _dot(delta_x, delta_grad) > 0:
            history.append((delta_x, delta_grad))
        if value - new_value <= tolerance * abs(value):
            return x + delta_x
        x = x + delta_x
        value = new_value
        gradient = new_gradient
    return x


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product with einsum to avoid BLAS thread pool overhead on small inputs."""
    return float(np.einsum("i,i", a, b))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.sqrt(_dot(gradient, gradient)))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(_dot(delta_x, result) / _dot(delta_x, delta_grad))
        result -= alphas[-1] * delta_grad
    last_delta_x, last_delta_grad = history[-1]
    result *= _dot(last_delta_x, last_delta_grad) / _dot(
        last_delta_grad, last_delta_grad
    )
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - _dot(delta_grad, result) / _dot(delta_x, delta_grad)
        ) * delta_x
    return result
