"""Calibrate a classifier's raw scores into probabilities that generalise to unseen examples.

Temperature scaling and Platt scaling both use Platt's smoothed targets here, so perfectly
separable examples produce high confidence rather than probabilities of exactly 0 or 1.
"""

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 321)
_NEWTON_STEPS = 50


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy. Return 1 for empty input."""
    num_examples, num_classes = logits.shape
    if num_examples == 0:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept of ``sigmoid(slope * margin + intercept)``."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Weak L2 regularisation towards the identity mapping resolves underdetermined fits.
    identity_params, l2 = np.array([1.0, 0.0]), 0.1
    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ params)
        gradient = inputs.T @ (probabilities - targets) + l2 * (
            params - identity_params
        )
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + l2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max())
    return float(params[0]), float(params[1])
