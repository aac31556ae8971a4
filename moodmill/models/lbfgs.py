"""Limited-memory BFGS as a coroutine, so that multiple optimisers can share each data pass."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator

import numpy as np

Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def minimise(
    point: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    max_iterations: int,
    tolerance: float,
    preconditioner_updates: list[Callable] | None = None,
) -> Search:
    """Minimise a convex loss: yield points, receive ``(loss, gradient)``, return the minimiser.

    ``precondition`` applies an approximate inverse Hessian. The search converges when the predicted
    decrease in loss is at most ``tolerance`` times the current loss. The caller may append better
    preconditioners to ``preconditioner_updates`` while the search runs.
    """
    loss, gradient = yield point
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        if preconditioner_updates:
            precondition = preconditioner_updates[-1]
            preconditioner_updates.clear()
        direction = -_apply_inverse_hessian(gradient, history, precondition)
        slope = _dot(direction, gradient)
        if -slope <= tolerance * loss:
            break
        step = 1.0
        while True:
            new_loss, new_gradient = yield point + step * direction
            if new_loss <= loss + _SUFFICIENT_DECREASE * step * slope:
                break
            parabola_minimum = -slope * step / (2 * (new_loss - loss - slope * step))
            step *= (
                min(max(parabola_minimum, 0.1), 0.5) if np.isfinite(new_loss) else 0.1
            )
            if step < _MIN_STEP_SIZE:
                return point
        point_delta = step * direction
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(point_delta, gradient_delta)) > 0:
            history.append((point_delta, gradient_delta, curvature))
        point = point + point_delta
        loss = new_loss
        gradient = new_gradient
    return point


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the inner product without ``np.vdot``, whose BLAS threads compete with local tasks."""
    return float(np.einsum("ij,ij->", left, right))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    result = gradient.copy()
    alphas = []
    for point_delta, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(point_delta, result) / curvature)
        result -= alphas[-1] * gradient_delta
    result = precondition(result)
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / _dot(gradient_delta, precondition(gradient_delta))
    for (point_delta, gradient_delta, curvature), alpha in zip(
        history, reversed(alphas)
    ):
        result += (alpha - _dot(gradient_delta, result) / curvature) * point_delta
    return result
