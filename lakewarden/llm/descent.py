"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def minimise_with_adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    n_steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> Parameters:
    """Run Adam with L2 regularisation and a learning rate that decays linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in initial_params.items()
    }
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(params).items():
            grad = grad + l2_penalty * params[name]
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            params[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return params
