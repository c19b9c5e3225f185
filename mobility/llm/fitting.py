"""Shared training utilities: deterministic sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by content hash, so the result is reproducible across runs."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    tolerance: float = 1e-6,
    history_size: int = 10,
) -> np.ndarray:
    """Minimise a non-negative loss using L-BFGS with backtracking line search.

    ``objective`` returns the loss and its gradient. Iteration stops once the total improvement
    over the last ``history_size`` steps is at most ``tolerance * max(loss, 1)``.
    """
    params = initial_params
    history = deque(maxlen=history_size)
    loss, gradient = objective(params)
    losses = deque([np.inf], maxlen=history_size)
    while gradient.any() and losses[0] - loss > tolerance * max(loss, 1):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        losses.append(loss)
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
