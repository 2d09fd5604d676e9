"""Loss functions for linear classifiers, defined on a row's signed margin ``y * margin``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Coefficients are preconditioned by the inverse square root of their curvature, so the pass count does not grow with
# the row count. Near the optimum only a small fraction of the curvature at margin 0 remains, especially for rare words.
CURVATURE_FRACTION = 1 / 32

N_BISECTIONS = 100


@dataclass(frozen=True)
class Loss:
    """A smooth, convex, non-increasing loss, with its curvature at margin 0 and its weight in the objective."""

    unweighted: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    curvature: float
    penalizes_intercept: bool
    weight: float = 1.0

    def at(self, signed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted loss and its derivative at each signed margin."""
        loss, derivative = self.unweighted(signed)
        return self.weight * loss, self.weight * derivative

    def stretch(self, signed: np.ndarray, smoothing: np.ndarray) -> np.ndarray:
        """Find by bisection the proximal step ``d`` that minimizes ``loss(signed + d) + d**2 / (2 * smoothing)``."""
        low = np.zeros(len(signed))
        high = -smoothing * self.at(signed)[1]
        for _ in range(N_BISECTIONS):
            mid = (low + high) / 2
            is_below_root = mid < -smoothing * self.at(signed + mid)[1]
            low = np.where(is_below_root, mid, low)
            high = np.where(is_below_root, high, mid)
        return high

    def scale(self, sum_of_squares: np.ndarray) -> np.ndarray:
        """Return the preconditioning factor for each feature's coefficient, given its centred sum of squares."""
        return 1 / np.sqrt(1 + CURVATURE_FRACTION * self.stiffness * sum_of_squares)

    @property
    def stiffness(self) -> float:
        """The weighted curvature at margin 0."""
        return self.weight * self.curvature


def _logistic(signed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    loss = np.logaddexp(0, -signed)
    return loss, np.expm1(-loss)


def _squared_hinge(signed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - signed, 0)
    return hinge * hinge, -2 * hinge


LOGISTIC = Loss(_logistic, curvature=0.25, penalizes_intercept=False)
SQUARED_HINGE = Loss(_squared_hinge, curvature=2.0, penalizes_intercept=True)
