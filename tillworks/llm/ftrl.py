"""Multinomial logistic regression trained by follow-the-regularised-leader with elastic net.

Implements FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Each weight has its own learning rate and stays exactly zero until its accumulated gradient
exceeds the L1 penalty.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.calibration import log_softmax
from tillworks.llm.tfidf import SparseRows


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser. The default hyperparameters assume L2-normalized examples."""

    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        examples: SparseRows,
        labels: np.ndarray,
        num_classes: int,
        num_features: int,
    ) -> np.ndarray:
        """Train on the examples in input order and return the weights, one row per class."""
        grad_sums = np.zeros((num_features, num_classes), np.float32)
        grad_norms = np.zeros((num_features, num_classes), np.float32)
        for _ in range(self.epochs):
            for label, start, stop in zip(
                labels, examples.offsets, examples.offsets[1:]
            ):
                features = examples.features[start:stop]
                values = examples.values[start:stop]
                grad_sum = grad_sums.take(features, axis=0)
                grad_norm = grad_norms.take(features, axis=0)
                weights = self._leader(grad_sum, grad_norm)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradients = np.outer(values, errors)
                new_grad_norm = np.sqrt(grad_norm * grad_norm + gradients * gradients)
                proximal_term = (
                    (new_grad_norm - grad_norm) / self.learning_rate * weights
                )
                grad_sums[features], grad_norms[features] = (
                    grad_sum + gradients - proximal_term,
                    new_grad_norm,
                )
        return np.ascontiguousarray(self._leader(grad_sums, grad_norms).T)

    def _leader(self, grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised FTRL objective, in closed form."""
        soft_thresholded = grad_sum.clip(-self.l1, self.l1) - grad_sum
        return soft_thresholded / (
            (self.smoothing + grad_norm) / self.learning_rate + self.l2
        )
