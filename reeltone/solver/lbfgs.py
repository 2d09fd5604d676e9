"""Limited-memory BFGS (L-BFGS), which chooses the point at which each Spark pass evaluates the objective.

:class:`Search` is vector-free: a fixed number of model-sized vectors are stored in column slabs, local or
distributed, and it uses only their inner products. See Chen, Wang and Zhou, "Large-scale L-BFGS using
MapReduce" (2014), and for the method of multipliers Nocedal and Wright, "Numerical Optimization" (2006).
"""

from __future__ import annotations

import json
import logging
from collections import deque
from typing import NamedTuple

import numpy as np

from reeltone.solver.blocks import RowSums
from reeltone.solver.losses import Loss
from reeltone.solver.problem import Goal, NotConverged

logger = logging.getLogger(__name__)

HISTORY_SIZE = 20

# Steps are expressed in a basis made up of the gradients of the intercept and of the objective, followed by one
# curvature pair (step, gradient change) per slot. One extra slot beyond the history holds the trial step.
INTERCEPT, GRADIENT = 0, 1
N_BASIS = 2 * (HISTORY_SIZE + 2)
HISTORY_SLOTS = range(2, N_BASIS, 2)
N_VECTORS = 5 + N_BASIS

# Armijo condition: a step must achieve this fraction of the decrease predicted by the directional derivative.
# If the values differ only by rounding error, the decrease is estimated from the derivatives at both endpoints.
SUFFICIENT_DECREASE = 1e-4
ROUNDING_TOLERANCE = 1e-11

# Abort a fit if neither its objective nor its duality gap has improved in this many passes.
MAX_STALLED_PASSES = 500

# Update the high-norm rows' multipliers once the gap's gradient term, relative to their change, is below this ratio.
# Updating early saves passes but can cycle, so the ratio decays whenever the change fails to shrink.
INITIAL_MULTIPLIER_UPDATE_RATIO = 300.0
RATIO_DECAY = 0.25


class TrialStep(NamedTuple):
    """The updates to apply to each slab before a pass.

    Slabs apply the accepted step in slot ``taken``, if any, and update the multipliers if ``renew`` is set. The
    trial step is a linear combination of the leading basis vectors with weights ``mix``, and is stored in ``slot``.
    """

    taken: int | None
    renew: bool
    slot: int
    mix: np.ndarray


class Slab:
    """The optimizer's state vectors for a range of columns, stored as the rows of one array.

    Features are implicitly centred and scaled to speed up convergence. The coefficient of a high-norm
    row's auxiliary column is that row's Lagrange multiplier, which stays fixed between multiplier updates.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self._basis = vectors[-N_BASIS:]
        self._scale, self._point, self._own_scale, self._multipliers, self._renewed = (
            vectors[:-N_BASIS]
        )

    @classmethod
    def start(
        cls,
        loss: Loss,
        moments: np.ndarray,
        first_column: int,
        n_rows: int,
        n_features: int,
    ) -> Slab:
        """Initialize a slab with zero coefficients from the per-column sum and sum of squares of clipped weights."""
        (sums, sums_of_squares), slab = moments, cls(
            np.zeros((N_VECTORS, moments.shape[1]))
        )
        offset_from_intercept = first_column + np.arange(len(sums)) - n_features
        means = sums / n_rows
        slab._scale[:] = (offset_from_intercept < 0) * loss.scale(
            np.maximum(sums_of_squares - means * sums, 0.0)
        )
        slab._own_scale[:] = (offset_from_intercept > 0) / loss.stiffness
        slab._basis[INTERCEPT] = (offset_from_intercept == 0) * loss.scale(
            n_rows
        ) - means * slab._scale
        return slab

    def propose(self, trial: TrialStep) -> np.ndarray:
        """Apply the updates in ``trial`` and return the coefficients to evaluate."""
        if trial.taken is not None:
            self._point += self._basis[trial.taken]
            self._basis[GRADIENT] += self._basis[trial.taken + 1]
        if trial.renew:
            self._multipliers[:] = self._renewed
        self._basis[trial.slot] = _dot(self._basis[: len(trial.mix)].T, trial.mix)
        return self._penalized(trial) + self._multipliers

    def absorb(
        self, trial: TrialStep, loss_gradient: np.ndarray, intercept_gradient: float
    ) -> np.ndarray:
        """Update the slab from a pass's gradient, and return its partial squared norms and inner products."""
        coefs = self._penalized(trial)
        basis = self._basis[: len(trial.mix)]
        gradient = (self._scale > 0) * loss_gradient + coefs
        scaled_gradient = self._scale * gradient + intercept_gradient * basis[INTERCEPT]
        basis[trial.slot + 1] = scaled_gradient - basis[GRADIENT]
        self._renewed[:] = self._own_scale * loss_gradient
        squared_norms = [
            _dot(vector, vector)
            for vector in (
                coefs,
                gradient,
                self._renewed - self._multipliers,
                scaled_gradient,
            )
        ]
        trial_vectors = basis[trial.slot], basis[trial.slot + 1], scaled_gradient
        return np.concatenate(
            [squared_norms, *(_dot(basis, vector) for vector in trial_vectors)]
        )

    def _penalized(self, trial: TrialStep) -> np.ndarray:
        return self._scale * (self._point + self._basis[trial.slot])


def _dot(array: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a dot product without BLAS, whose threads would compete with Spark tasks."""
    return np.einsum("...i,i", array, vector)


class Search:
    """An L-BFGS optimizer that advances one pass at a time, so that several fits can share a pass.

    It converges and sets ``finished`` once the duality gap at ``trial``, relative to the dual value, is within
    the spec's tolerance. The gap is a guaranteed bound if the intercept is penalized, and an estimate otherwise.
    """

    def __init__(self, spec: Goal) -> None:
        self.goal = spec
        self.finished = False
        self.n_passes = 0
        self._products = np.zeros((N_BASIS, N_BASIS))
        self._moves: deque[int] = deque(maxlen=HISTORY_SIZE)
        self._best_value: float | None = None
        self._best_intercept = 0.0
        self._records = np.full(2, np.inf)
        self._last_record = 0
        self._renewal_ratio = INITIAL_MULTIPLIER_UPDATE_RATIO
        self._least_move = np.inf
        self._try(np.zeros(N_BASIS))

    def to_json(self) -> str:
        """Serialize the optimizer state to JSON losslessly, excluding the fit spec."""
        state = {name: value for name, value in vars(self).items() if name != "goal"}
        return json.dumps(state, default=lambda values: np.asarray(values).tolist())

    @classmethod
    def from_json(cls, spec: Goal, state_json: bytes | str) -> Search:
        """Restore an optimizer from the output of :meth:`to_json`."""
        optimizer = cls(spec)
        state = json.loads(state_json)
        *trial_fields, basis_weights = state.pop("trial")
        optimizer.trial = TrialStep(*trial_fields, np.array(basis_weights))
        optimizer._moves.extend(state.pop("_moves"))
        for name, value in state.items():
            setattr(
                optimizer, name, np.array(value) if isinstance(value, list) else value
            )
        return optimizer

    def intercept_gradient(self, row_sums: RowSums) -> float:
        """Return the derivative of the objective with respect to the intercept at the trial point."""
        return (
            row_sums.intercept_slope
            + self.goal.loss.penalizes_intercept * self.intercept
        )

    def advance(self, row_sums: RowSums, slab_sums: np.ndarray) -> None:
        """Evaluate the trial step from the sums over all rows and slabs, then finish or choose the next step."""
        self.n_passes += 1
        penalty, gradient_gap, multiplier_change = slab_sums[:3] / 2
        penalty += self.goal.loss.penalizes_intercept * self.intercept**2 / 2
        gradient_gap += self.intercept_gradient(row_sums) ** 2 / 2
        objective = row_sums.loss + penalty
        gap = gradient_gap + row_sums.gap
        if gap <= self.goal.tolerance * (objective - gap):
            logger.info(
                "The fit converged after %d passes, at %.6g.", self.n_passes, objective
            )
            self.finished, self._best_intercept = True, self.intercept
            self._try(np.zeros(N_BASIS), self.trial.slot)
            return

        self._require_progress(np.array([objective, gap]))
        accepted_slot = self._judge_step(
            row_sums.softened_loss + penalty, slab_sums[3], slab_sums[4:].reshape(3, -1)
        )
        if self.n_passes == self.goal.max_passes:
            logger.warning(
                "The fit stopped after %d passes without converging.", self.n_passes
            )
            self.finished = True
            self._try(np.zeros(N_BASIS), accepted_slot)
        elif accepted_slot is None:
            self._try(self._step)
        elif (
            gradient_gap
            < self._renewal_ratio * self.goal.loss.stiffness * multiplier_change
        ):
            if multiplier_change >= self._least_move:
                self._renewal_ratio *= RATIO_DECAY
            self._best_value, self._least_move = None, min(
                self._least_move, multiplier_change
            )
            self._try(np.zeros(N_BASIS), accepted_slot, renew=True)
        else:
            self._try(self._quasi_newton_step(), accepted_slot)

    def _require_progress(self, metrics: np.ndarray) -> None:
        if (metrics < self._records * (1 - self.goal.tolerance)).any():
            self._records, self._last_record = (
                np.minimum(self._records, metrics),
                self.n_passes,
            )
        elif (
            self.n_passes - self._last_record > MAX_STALLED_PASSES
            and not self.goal.max_passes
        ):
            raise NotConverged(
                f"The fit is stuck short of its goal after {self.n_passes} passes."
            )

    def _try(
        self, step: np.ndarray, accepted_slot: int | None = None, renew: bool = False
    ) -> None:
        slot = next(slot for slot in HISTORY_SLOTS if slot not in self._moves)
        self._step, self.trial = step, TrialStep(
            accepted_slot, renew, slot, step[: max([slot, *self._moves]) + 2]
        )
        self.intercept = float(self._best_intercept + self._products[INTERCEPT] @ step)

    def _judge_step(
        self, objective: float, gradient_norm_sq: float, trial_products: np.ndarray
    ) -> int | None:
        """Accept the step and return its slot if it meets the Armijo condition; otherwise backtrack and return None."""
        slot, (step_products, gradient_change_products, gradient_products) = (
            self.trial.slot,
            trial_products,
        )
        if self._best_value is not None:
            predicted_change = step_products[GRADIENT]
            actual_change = objective - self._best_value
            if abs(actual_change) <= ROUNDING_TOLERANCE * self._best_value:
                actual_change = (predicted_change + gradient_products[slot]) / 2
            if actual_change > SUFFICIENT_DECREASE * predicted_change:
                self._step = self._step * np.clip(
                    predicted_change / (2 * (predicted_change - actual_change)),
                    0.1,
                    0.5,
                )
                return None
        for row, products in (
            (slot, step_products),
            (slot + 1, gradient_change_products),
            (GRADIENT, gradient_products),
        ):
            self._products[row, : len(products)] = self._products[
                : len(products), row
            ] = products
        self._products[GRADIENT, GRADIENT] = gradient_norm_sq
        if step_products[slot + 1] > 0:
            self._moves.append(slot)
        self._best_value, self._best_intercept = objective, self.intercept
        return slot

    def _quasi_newton_step(self) -> np.ndarray:
        """Apply the two-loop recursion. With no history, cap the step so the predicted objective is non-negative."""
        products = self._products
        step = -np.eye(N_BASIS)[GRADIENT]
        if not self._moves:
            return step * min(1.0, self._best_value / products[GRADIENT, GRADIENT])
        alphas = {}
        for slot in reversed(self._moves):
            alphas[slot] = products[slot] @ step / products[slot, slot + 1]
            step[slot + 1] -= alphas[slot]
        latest_slot = self._moves[-1]
        step *= (
            products[latest_slot, latest_slot + 1]
            / products[latest_slot + 1, latest_slot + 1]
        )
        for slot in self._moves:
            step[slot] += (
                alphas[slot] - products[slot + 1] @ step / products[slot, slot + 1]
            )
        return step
