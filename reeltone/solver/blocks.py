"""Sparse blocks of training rows, with per-block moment, loss and gradient computation."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltone.solver.losses import Loss

# Weights are stored as float32 because block transfer dominates the cost of a pass. Sums use float64.
BLOCK_TYPES = {
    "signs": np.int8,
    "is_long": bool,
    "sizes": np.int32,
    "indices": np.int32,
    "weights": np.float32,
}
BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in BLOCK_TYPES)

# Weights are clipped to this value for centring and scaling, so that one text repeating a word many times
# cannot dominate that feature's scale. This affects the optimization path, but not the optimum.
MAX_TYPICAL_WEIGHT = 2.0


class RowSums(NamedTuple):
    """Scalar aggregates computed over the rows in a pass, alongside the feature gradient.

    ``softened_loss`` is the smoothed loss that the optimizer minimizes. ``gap`` is the high-norm
    rows' contribution to the duality gap.
    """

    loss: float
    softened_loss: float
    gap: float
    intercept_slope: float


class Block(NamedTuple):
    """Sparse rows: a label sign, high-norm flag and entry count per row, plus flattened indices and weights."""

    signs: np.ndarray
    is_long: np.ndarray
    sizes: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_features: int) -> Block:
        """Build a block from an Arrow batch of training rows."""
        indices = batch["indices"].flatten().to_numpy()
        is_long = np.zeros(len(batch), bool)
        is_long[
            batch["indices"].value_parent_indices().to_numpy()[indices > n_features]
        ] = True
        sizes = batch["indices"].value_lengths().to_numpy()
        weights = batch["weights"].flatten().to_numpy()
        return cls(2 * batch["label"].to_numpy() - 1, is_long, sizes, indices, weights)

    def packed(self) -> dict[str, list[bytes]]:
        """Serialize the block as a single row of binary columns."""
        return {
            name: [getattr(self, name).astype(dtype).tobytes()]
            for name, dtype in BLOCK_TYPES.items()
        }

    @classmethod
    def unpacked(cls, fields: Iterable[bytes]) -> Block:
        """Deserialize a block from its binary columns."""
        *per_row_arrays, indices, weights = map(
            np.frombuffer, fields, BLOCK_TYPES.values()
        )
        return cls(*per_row_arrays, indices.astype(np.intp), weights.astype(np.float64))

    def add_moments(self, moments: np.ndarray) -> None:
        """Add each column's clipped weights to ``moments[0]``, and their squares to ``moments[1]``."""
        clipped = np.minimum(self.weights, MAX_TYPICAL_WEIGHT)
        np.add.at(moments[0], self.indices, clipped)
        np.add.at(moments[1], self.indices, clipped * clipped)

    def add_gradient(
        self, gradient: np.ndarray, loss: Loss, coefs: np.ndarray, intercept: float
    ) -> RowSums:
        """Add the gradient of the block's smoothed loss to ``gradient`` in place, and return the row sums."""
        row_ends = np.cumsum(self.sizes)
        has_terms = self.sizes > 0
        products = self.weights * coefs.take(self.indices)
        margins = np.full(len(self.signs), intercept)
        margins[has_terms] += np.add.reduceat(
            products, (row_ends - self.sizes)[has_terms]
        )
        signed_margins = self.signs * margins
        is_long = self.is_long
        losses, derivatives = loss.at(signed_margins)
        sums = np.array([1.0, 1.0, 0.0]) * losses[~is_long].sum()
        if is_long.any():
            aux_positions = row_ends[is_long] - 1
            shifts = self.signs[is_long] * products[aux_positions]
            smoothing = self.weights[aux_positions] ** 2 / loss.stiffness
            derivatives[is_long], *long_row_terms = _smooth_loss(
                loss, signed_margins[is_long], shifts, smoothing
            )
            sums += np.sum(long_row_terms, axis=1)
        margin_gradients = self.signs * derivatives
        np.add.at(
            gradient,
            self.indices,
            self.weights * np.repeat(margin_gradients, self.sizes),
        )
        return RowSums(*sums, margin_gradients.sum())


def _smooth_loss(
    loss: Loss, shifted_margins: np.ndarray, shifts: np.ndarray, smoothing: np.ndarray
) -> list[np.ndarray]:
    """Return the smoothed derivative, original loss, smoothed loss and duality gap term of each high-norm row."""
    prox_step = loss.stretch(shifted_margins, smoothing)
    derivative = -prox_step / smoothing
    prox_loss = loss.at(shifted_margins + prox_step)[0]
    original_loss = loss.at(shifted_margins - shifts)[0]
    return [
        derivative,
        original_loss,
        prox_loss - derivative * prox_step / 2,
        original_loss - prox_loss + derivative * (prox_step + shifts),
    ]
