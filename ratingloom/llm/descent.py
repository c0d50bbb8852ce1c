"""A gradient descent optimizer for small linear models."""

from collections.abc import Callable

import numpy as np

MOMENTUM = 0.9
LEARNING_RATE = 0.3


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    l1: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimize a convex loss with an L1 penalty of strength `l1` by proximal gradient descent.

    Each weight has an adaptive step size, as in Adam, because features differ in frequency by
    orders of magnitude. The L1 penalty uses soft thresholding, so unneeded weights become zero.
    """
    weights = initial_weights.astype(float)
    first_moment = np.zeros(initial_weights.shape)
    second_moment = np.zeros(initial_weights.shape)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(weights)
        first_moment += (grad - first_moment) * max(1 - MOMENTUM, 1 / step)
        second_moment += (grad * grad - second_moment) * max(1 - MOMENTUM, 1 / step)
        step_size = (
            LEARNING_RATE * (1 - step / (n_steps + 1)) / (np.sqrt(second_moment) + 1e-6)
        )
        updated_weights = weights - step_size * first_moment
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * l1, 0
        )
    return weights
