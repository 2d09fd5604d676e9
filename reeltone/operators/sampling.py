"""Reproducible random samples and holdout splits of an exact size.

Rows are ranked by a seeded hash of their unique id, so a sample does not depend on input order
or partitioning. To avoid a global sort, a histogram of the hashes locates the cutoff row, and
the sample is selected with a filter. The input is read twice, so pass a stored or
materialized table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reeltone.storage import materialize_with_totals

HASH_BITS = 64

# Each histogram pass resolves this many more bits of the hash, so it has at most 4,096 bins.
HISTOGRAM_BITS = 12

# Histograms are refined until the bin containing the cutoff has at most this many rows.
MAX_BOUNDARY_ROWS = 50_000


def is_sample_size(size: int | None) -> bool:
    """Return whether ``size`` enables sampling. ``None`` or a non-positive value means all rows."""
    return size is not None and size > 0


def is_holdout_fraction(fraction: float | None) -> bool:
    """Return whether ``fraction`` is strictly between 0 and 1, which enables a holdout."""
    return fraction is not None and 0 < fraction < 1


def holdout_size(n_rows: int, fraction: float | None) -> int:
    """Return ``ceil(fraction * n_rows)`` without floating-point error, or 0 if there is no holdout."""
    return (
        math.ceil(Fraction(str(fraction)) * n_rows)
        if is_holdout_fraction(fraction)
        else 0
    )


def sample_rows(
    df: DataFrame, size: int | None, seed: int = 42, id_column: str = "review_id"
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are at most ``size``."""
    if not is_sample_size(size):
        return df
    return df.filter(
        _build_sample_filter(df, id_column, f"sample:{seed}", lambda _: size)
    )


def with_holdout(
    df: DataFrame, fraction: float | None, seed: int = 42, id_column: str = "review_id"
) -> DataFrame:
    """Add a ``held_out`` flag that is true for :func:`holdout_size` random rows. The split is not stratified."""
    if not is_holdout_fraction(fraction):
        return df.withColumn("held_out", F.lit(False))
    is_held_out = _build_sample_filter(
        df, id_column, f"holdout:{seed}", lambda n_rows: holdout_size(n_rows, fraction)
    )
    return df.withColumn("held_out", is_held_out)


def _build_sample_filter(
    df: DataFrame, id_column: str, salt: str, get_sample_size: Callable[[int], int]
) -> Column:
    """Return a predicate that selects the ``get_sample_size(row count)`` rows with the lowest hashes."""
    row_id = F.col(id_column)
    row_hash = F.xxhash64(F.lit(salt), row_id)
    hashes_df = df.select(row_hash.alias("ticket"), row_id.alias("id"))
    candidates_df, (n_rows,) = materialize_with_totals(hashes_df, F.count("*"))
    cutoff_rank = get_sample_size(n_rows)
    if cutoff_rank >= n_rows:
        return F.lit(True)
    for shift in range(HASH_BITS - HISTOGRAM_BITS, 0, -HISTOGRAM_BITS):
        prefix = F.shiftright("ticket", shift)
        bins = sorted(candidates_df.groupBy(prefix.alias("prefix")).count().collect())
        cutoff_bin, cutoff_rank = _find_bin_for_rank(bins, cutoff_rank)
        candidates_df = candidates_df.filter(prefix == cutoff_bin["prefix"])
        if cutoff_bin["count"] <= MAX_BOUNDARY_ROWS:
            break
    cutoff_row = candidates_df.orderBy("ticket", "id").offset(cutoff_rank - 1).first()
    return (row_hash < cutoff_row.ticket) | (
        (row_hash == cutoff_row.ticket) & (row_id <= cutoff_row.id)
    )


def _find_bin_for_rank(bins: list[Row], rank: int) -> tuple[Row, int]:
    """Return the bin containing the row at ``rank``, and that row's rank within the bin."""
    for hash_bin in bins:
        if rank <= hash_bin["count"]:
            return hash_bin, rank
        rank -= hash_bin["count"]
    raise RuntimeError("The rows changed while they were being sampled.")
