"""Turn the outputs of a trained classifier into probabilities that can be trusted."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The number to divide logits by so that held-back ``classes`` are likeliest; 1 without any."""
    if not len(classes):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(classes))
    losses = [-np.log(softmax(logits / t)[rows, classes] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


class Adam:
    """Adaptive step sizes for a list of parameter arrays, changed in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, m, s in zip(self.parameters, slopes, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8)
