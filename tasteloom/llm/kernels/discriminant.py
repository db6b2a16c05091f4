"""Regularised quadratic discriminant analysis (Friedman 1989) for two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prevents a feature that was constant in training from dominating the prediction.
_MIN_VARIANCE = 1e-4

# Far from both classes, the one with the larger variance would be predicted. Capping the squared
# Mahalanobis distance to class 0 at this value assigns such outliers to class 0 instead.
_OUTLIER_DISTANCE = 1000.0


def moments_of(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of products as one matrix that is additive across batches."""
    augmented = np.c_[np.ones(len(points)), points]
    return augmented.T @ augmented


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian with a precomputed Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(
        self, points: np.ndarray, max_distance: float = np.inf
    ) -> np.ndarray:
        """Return the log density, up to an additive constant shared by both classes."""
        whitened = (points - self.mean).T.copy()
        for row, factors in enumerate(self.cholesky):
            whitened[row] = (whitened[row] - factors[:row] @ whitened[:row]) / factors[
                row
            ]
        distances = np.square(whitened).sum(axis=0).clip(max=max_distance)
        return -0.5 * distances - np.log(np.diag(self.cholesky)).sum()


class Discriminant:
    """Predicts the probability of class 1, given the ``moments_of`` matrices of classes 0 and 1.

    Each covariance is shrunk toward the pooled covariance by ``pooling``, then toward the diagonal of
    the overall covariance by ``shrinkage``. If either class has no training points, every prediction
    is the smoothed prior of class 1.
    """

    def __init__(self, moments: np.ndarray, pooling: float, shrinkage: float):
        counts = moments[:, 0, 0]
        self._log_odds = np.log((counts[1] + 1) / (counts[0] + 1))
        self._classes: list[_Gaussian] = []
        if counts.all():
            means, covariances = zip(*map(_mean_and_covariance, moments))
            pooled_cov = np.average(covariances, axis=0, weights=counts)
            _, overall_cov = _mean_and_covariance(moments.sum(axis=0))
            shrinkage_target = np.diag(np.diag(overall_cov).clip(min=_MIN_VARIANCE))
            for mean, class_cov in zip(means, covariances):
                blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
                shrunk_cov = (
                    1 - shrinkage
                ) * blended_cov + shrinkage * shrinkage_target
                self._classes.append(_Gaussian(mean, np.linalg.cholesky(shrunk_cov)))

    def chance(self, points: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(points), self._log_odds)
        if self._classes:
            negative, positive = self._classes
            log_odds += positive.log_density(points) - negative.log_density(
                points, _OUTLIER_DISTANCE
            )
        return np.exp(-np.logaddexp(0, -log_odds))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
