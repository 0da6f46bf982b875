"""Numerical helpers shared by the classifiers."""

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class AdaGrad:
    """Per-parameter step sizes that decay with the accumulated squared gradients."""

    def __init__(
        self, shape: tuple[int, ...], lr: float, initial_accumulator: float = 1.0
    ):
        self._squares = np.full(shape, initial_accumulator)
        self._rate = lr

    def step_sizes(self, squared_gradient: np.ndarray) -> np.ndarray:
        self._squares += squared_gradient
        return self._rate / np.sqrt(self._squares)
