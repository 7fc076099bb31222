"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """In-place Adam optimiser. The learning rate decays linearly to zero over the second half of ``steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.done = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self.rate * min(1, 2 * (1 - self.done / self.steps))
        self.done += 1
        step_size *= (1 - 0.99**self.done) ** 0.5 / (1 - 0.9**self.done)
        for param, mean, mean_square, grad in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_square += 0.01 * (grad**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
