"""L-BFGS for several independent problems that share each pass over the data."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Convergence threshold on every problem's estimated distance from its optimum.
TOLERANCE = 0.005
MAX_PASSES = 200

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4

# Maps a point to its per-column loss and a gradient with the same shape as the point.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _CorrectionPair(NamedTuple):
    """The step ``move`` (s), gradient ``change`` (y) and ``inverse`` of their dot product (rho)."""

    move: np.ndarray
    change: np.ndarray
    inverse: np.ndarray


def minimize(
    objective: Objective, point: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Minimize over each column of ``point`` independently, using a backtracking line search.

    ``curvature`` is a low estimate of the Hessian diagonal. It preconditions the steps and converts
    the gradient into an estimated distance from the optimum.
    """
    loss, gradient = objective(point)
    history: deque[_CorrectionPair] = deque(maxlen=_HISTORY_SIZE)
    step_size = np.ones_like(loss)
    scale = np.full_like(loss, 0.25)
    for _ in range(MAX_PASSES):
        is_active = np.linalg.norm(gradient / curvature, axis=0) > TOLERANCE
        if not is_active.any():
            return point
        step = (
            _search_direction(gradient, history, scale / curvature)
            * step_size
            * is_active
        )
        new_loss, new_gradient = objective(point + step)
        is_accepted = is_active & (
            new_loss <= loss + _SUFFICIENT_DECREASE * _columnwise_dot(gradient, step)
        )
        step_size = np.where(is_accepted, 1, step_size / 4)

        step = step * is_accepted
        grad_diff = (new_gradient - gradient) * is_accepted
        point = point + step
        gradient = gradient + grad_diff
        loss = np.where(is_accepted, new_loss, loss)
        s_dot_y = _columnwise_dot(step, grad_diff)
        rho = np.divide(1, s_dot_y, out=np.zeros_like(loss), where=s_dot_y > 0)
        history.append(_CorrectionPair(step, grad_diff, rho))
        np.divide(
            s_dot_y,
            _columnwise_dot(grad_diff, grad_diff / curvature),
            out=scale,
            where=s_dot_y > 0,
        )
    raise RuntimeError(f"the linear model did not converge in {MAX_PASSES} passes")


def _search_direction(
    gradient: np.ndarray, history: Sequence[_CorrectionPair], scale: np.ndarray
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for pair in reversed(history):
        alphas.append(pair.inverse * _columnwise_dot(pair.move, direction))
        direction -= alphas[-1] * pair.change
    direction *= scale
    for pair in history:
        direction += pair.move * (
            alphas.pop() - pair.inverse * _columnwise_dot(pair.change, direction)
        )
    return direction


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)
