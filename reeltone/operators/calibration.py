"""Platt scaling: convert a model's margins to probabilities with a sigmoid fitted to human labels.

See Platt, "Probabilistic outputs for support vector machines" (1999). The optimizer follows Lin, Lin and Weng,
"A note on Platt's probabilistic outputs for support vector machines" (2007).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.model import Calibration, ClassSizes
from reeltone.solver.problem import NotConverged
from reeltone.storage import held_with_totals

# The fit has converged when a step changes no labelled row's log-odds by more than this. Newton's method
# converges quadratically, so the remaining error is roughly the square of this value.
STEP_TOLERANCE = 1e-4
SUFFICIENT_DECREASE = 1e-4
MAX_PASSES = 200


class _LossDerivatives(NamedTuple):
    """The cross-entropy loss, gradient and Hessian at a given parameter vector."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_calibration(scored: DataFrame) -> Calibration:
    """Fit the calibration sigmoid to equally weighted rows with a ``margin`` and a 0/1 ``label``.

    Targets use add-one (Laplace) smoothing, so the slope stays finite even if the margins perfectly separate
    the classes. Each Newton iteration runs one aggregation over all rows. Raises an error if a class is
    missing or all margins are equal.
    """
    margin_stats = F.min("margin"), F.max("margin"), F.avg("margin")
    with held_with_totals(
        scored.select("margin", "label"), *ClassSizes.counts(), *margin_stats
    ) as (df, totals):
        (n_neg, n_pos), (min_margin, max_margin, mean_margin) = (
            ClassSizes(*totals[:2]).require_both(),
            totals[2:],
        )
        if min_margin == max_margin:
            raise ValueError(
                "All labelled reviews have the same margin, so margins say nothing about their labels."
            )
        target = F.when(F.col("label") == 1, (n_pos + 1) / (n_pos + 2)).otherwise(
            1 / (n_neg + 2)
        )
        df = df.select(
            ((F.col("margin") - mean_margin) / (max_margin - min_margin)).alias("x"),
            target.alias("target"),
        )
        scaled_slope, intercept = _minimize(
            df, np.array([0.0, np.log((n_pos + 1) / (n_neg + 1))])
        )
    slope = scaled_slope / (max_margin - min_margin)
    return Calibration(slope, intercept - slope * mean_margin)


def _minimize(df: DataFrame, params: np.ndarray) -> list[float]:
    current = _compute_loss_derivatives(df, params)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        direction = -np.linalg.solve(current.hessian, current.gradient)
        if step_size * np.abs(direction).sum() <= STEP_TOLERANCE:
            return (params + step_size * direction).tolist()
        candidate = _compute_loss_derivatives(df, params + step_size * direction)
        if (
            candidate.loss
            <= current.loss
            + SUFFICIENT_DECREASE * step_size * current.gradient @ direction
        ):
            params = params + step_size * direction
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise NotConverged(f"The calibration has not settled after {MAX_PASSES} passes.")


def _compute_loss_derivatives(df: DataFrame, params: np.ndarray) -> _LossDerivatives:
    x = F.col("x")
    target = F.col("target")
    logit = F.col("x") * params[0].item() + params[1].item()
    exp_term = F.exp(-F.abs(logit))
    loss = F.greatest(logit, F.lit(0.0)) + F.log1p(exp_term) - target * logit
    residual = F.when(logit > 0, 1.0).otherwise(exp_term) / (1 + exp_term) - target
    curvature = exp_term / (1 + exp_term) ** 2
    row_terms: list[Column] = [
        loss,
        residual * x,
        residual,
        curvature * x * x,
        curvature * x,
        curvature,
    ]
    total_loss, *gradient, h_slope, h_cross, h_intercept = df.agg(
        *map(F.sum, row_terms)
    ).first()
    return _LossDerivatives(
        total_loss,
        np.array(gradient),
        np.array([[h_slope, h_cross], [h_cross, h_intercept]]),
    )
