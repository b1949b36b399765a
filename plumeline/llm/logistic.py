"""Logistic regression on a bounded sample, also used for score calibration."""

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Logistic:
    """A linear model of the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds, summed per row so that rounding does not depend on other rows."""
        return np.einsum("ij,j->i", features, self.weights) + self.bias

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Minimise log loss plus `penalty / 2` times the squared weights, using Newton's method."""
        means = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
        design = np.ones((len(features), features.shape[1] + 1), np.float32)
        np.subtract(features, means.astype(np.float32), out=design[:, 1:])
        ridge = np.append(1e-3, np.full(features.shape[1], penalty)).astype(np.float32)
        targets, coefs = targets.astype(np.float32), np.zeros(len(ridge), np.float32)

        def compute_loss(params: np.ndarray) -> float:
            logits = (design @ params).astype(np.float64)
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + ridge @ params**2 / 2
            )

        for _ in range(40):
            probs = sigmoid(design @ coefs)
            gradient = (probs - targets) @ design + ridge * coefs
            step = _newton_step(design, probs * (1 - probs), ridge, gradient)
            if gradient @ step < 1e-3:
                break
            current_loss = compute_loss(coefs)
            while compute_loss(coefs - step) > current_loss:
                step /= 2
            coefs = coefs - step
        weights = coefs[1:].astype(np.float64)
        return cls(weights, float(coefs[0] - means @ weights))

    @classmethod
    def calibration(cls, scores: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling on one or more score columns. Soft targets keep the weights finite."""
        n_positive = np.sum(labels == 1)
        n_negative = np.sum(labels == 0)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return cls.fit(scores, targets, penalty=0.1)


def _newton_step(
    design: np.ndarray, curvature: np.ndarray, ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve `Hessian @ step = gradient` with preconditioned conjugate gradients."""
    preconditioner = 1 / (np.einsum("ij,ij,i->j", design, design, curvature) + ridge)
    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = preconditioner * residual
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(50):
        if sq_norm <= 1e-3 * initial_sq_norm:
            break
        hessian_product = (
            curvature * (design @ direction)
        ) @ design + ridge * direction
        step_size = sq_norm / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        sq_norm, prev_sq_norm = residual @ (preconditioner * residual), sq_norm
        direction = preconditioner * residual + sq_norm / prev_sq_norm * direction
    return step
