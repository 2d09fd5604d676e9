"""Input and output types for the solvers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.ranking import with_sorted_row_numbers
from reeltone.solver.losses import Loss

# A row is "long" (high-norm) if its squared L2 norm exceeds this factor times the row count.
LONG_ROW_FACTOR = 2


class TrainingMatrix(NamedTuple):
    """Materialized sparse rows (0/1 ``label``, ``indices``, ``weights``), their dimensions and summed row digests.

    The feature columns are followed by an intercept column and one auxiliary column for each of the
    ``n_long`` high-norm rows.
    """

    vectors: DataFrame
    n_rows: int
    n_features: int
    n_cells: int
    digest: int
    n_long: int = 0

    @property
    def width(self) -> int:
        """The total number of feature, intercept and auxiliary columns."""
        return self.n_features + 1 + self.n_long

    def with_long_rows_softened(self, max_squared_norm: float) -> TrainingMatrix:
        """Append to each high-norm row an entry in its own auxiliary column, whose weight controls loss smoothing."""
        threshold = LONG_ROW_FACTOR * self.n_rows
        if max_squared_norm <= threshold:
            return self
        long_rows_df = with_sorted_row_numbers(
            self.vectors.filter(squared_norm() > threshold),
            [row_digest()],
            "own",
            self.n_features + 1,
        )
        extended_columns = {
            "indices": F.array_append("indices", F.col("own").cast("int")),
            "weights": F.array_append("weights", F.sqrt(squared_norm() / threshold)),
        }
        vectors_df = self.vectors.filter(squared_norm() <= threshold).unionByName(
            long_rows_df.withColumns(extended_columns).drop("own")
        )
        return self._replace(vectors=vectors_df, n_long=long_rows_df.count())


def squared_norm() -> Column:
    """Return the squared L2 norm of a row's ``weights``."""
    return F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight * weight)


def row_digest() -> Column:
    """Hash a row, ignoring entry order and the rounding differences it causes. Digests can be summed."""
    hashed_entries = F.zip_with(
        "indices", "weights", lambda index, weight: weight * F.hash(index) / 2**31
    )
    projection = F.aggregate(hashed_entries, F.lit(0.0), lambda acc, entry: acc + entry)
    return F.xxhash64("label", F.rint(projection * 2**16).cast("long")).cast(
        "decimal(28)"
    )


class Goal(NamedTuple):
    """The loss and stopping criteria for a fit.

    The objective must come within the relative ``tolerance`` of its minimum, unless ``max_passes`` is reached first.
    """

    loss: Loss
    tolerance: float
    max_passes: int | None = None


class Solution(NamedTuple):
    """A fitted linear model: its ``(term_index, coef)`` rows and its intercept."""

    coefs: DataFrame
    intercept: float


class NotConverged(ArithmeticError):
    """Raised when a fit stalls before reaching its tolerance."""
