"""The Adam optimizer (Kingma and Ba, 2015), used to train small networks on sampled data."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize random weights scaled by fan-in, the size of the second-to-last axis."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


def minimize(
    weights: Weights, grad_fn: Callable[[], Weights], num_steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam, calling ``grad_fn`` once per step.

    The learning rate starts at ``rate`` and decays linearly toward zero over the second half.
    """
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        learning_rate = rate * min(1, 2 * (1 - step / (num_steps + 1)))
        for name, gradient in grad_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
