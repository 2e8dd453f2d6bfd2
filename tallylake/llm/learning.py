"""Numerical utilities shared by the trained models."""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = steps
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._taken = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one update. The learning rate decays linearly toward zero over the configured steps."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._taken)
            second_moment = self._squares[name] / (1 - 0.999**self._taken)
            self._weights[name] -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-8)
                + self._decay * self._weights[name]
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
