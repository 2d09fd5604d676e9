"""Solver for models whose coefficients are small enough to broadcast.

This is the only module that uses the RDD API: each task accumulates its rows into one dense gradient,
and the gradients are summed with ``treeReduce``. With DataFrames, every pass would shuffle all rows twice.
"""

from __future__ import annotations

import gc
import logging
import math
import operator
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import cached_property, partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reeltone.session import create_local_df
from reeltone.solver.blocks import BLOCK_SCHEMA, Block, RowSums
from reeltone.solver.lbfgs import N_VECTORS, Slab
from reeltone.solver.losses import Loss
from reeltone.solver.problem import Goal, Solution, TrainingMatrix
from reeltone.solver.progress import Progress, read_slab, write_slab

logger = logging.getLogger(__name__)

# Limits on the number and total size of gradients merged by a single task or by the final reduce step.
MAX_FAN_IN = 16
MAX_FAN_IN_BYTES = 64 * 2**20

# The L-BFGS history is dozens of times larger than the model, so it is stored on disk and
# memory-mapped one slab (column range) at a time.
SLAB_COLUMNS = 2**15

# On each pass, every task receives all coefficients and returns a full gradient. To amortize that
# overhead, a task should process a minimum number of non-zero entries, both in total and per feature.
MIN_CELLS_PER_TASK = 250_000
MIN_CELLS_PER_FEATURE = 5

# Checkpoint after every pass, unless passes are so short that it would exceed this fraction of the runtime.
MAX_SAVING_SHARE = 0.02

VECTORS_PER_BLOCK = 1024
COEFFICIENTS_PER_ROW = 8192
N_ROW_SUMS = len(RowSums._fields)


def solve(blocks: Blocks, specs: Sequence[Goal]) -> list[Solution]:
    """Fit one model per spec, sharing each pass over the data among all active fits."""
    with ExitStack() as stack:
        checkpoints = (
            stack.enter_context(Progress(blocks.matrix, spec, SLAB_COLUMNS))
            for spec in specs
        )
        fits = [
            _FitState(blocks, ckpt, stack.enter_context(tempfile.TemporaryFile()))
            for ckpt in checkpoints
        ]
        next_checkpoint_time = time.monotonic()
        while active_fits := [fit for fit in fits if not fit.search.finished]:
            trials = [
                (fit.search.goal.loss, fit.search.intercept) for fit in active_fits
            ]
            try:
                totals = blocks.gradients_and_losses(
                    np.stack([fit.coefs for fit in active_fits]), trials
                )
            except BaseException:
                _save_checkpoint(fits)
                raise
            for fit, sums in zip(active_fits, totals):
                fit.advance(sums[:-N_ROW_SUMS], RowSums(*sums[-N_ROW_SUMS:]))
            if time.monotonic() >= next_checkpoint_time:
                next_checkpoint_time = _save_checkpoint(fits)
    n_features = blocks.matrix.n_features
    return [
        Solution(
            _coefs_to_df(blocks.spark, fit.coefs[:n_features]), fit.search.intercept
        )
        for fit in fits
    ]


class _FitState:
    """Optimizer state for one fit, with its slabs stored in a local file.

    ``coefs`` holds the coefficients to evaluate on the next pass, or the final ones once the fit has finished.
    """

    def __init__(self, blocks: Blocks, checkpoint: Progress, file: BinaryIO) -> None:
        matrix = blocks.matrix
        loss = checkpoint.search.goal.loss
        self._file = file
        self.coefs = np.zeros(matrix.width)
        file.truncate(N_VECTORS * self.coefs.nbytes)
        if not checkpoint.resume(self._read):
            for cols, slab in self._slabs():
                initial_slab = Slab.start(
                    loss,
                    blocks.moments[:, cols],
                    cols.start,
                    matrix.n_rows,
                    matrix.n_features,
                )
                slab.vectors[:] = initial_slab.vectors
        self.progress = checkpoint
        self.search = checkpoint.search
        self._propose()

    def advance(self, gradient: np.ndarray, rows: RowSums) -> None:
        trial = self.search.trial
        bias_grad = self.search.intercept_gradient(rows)
        self.search.advance(
            rows,
            sum(
                slab.absorb(trial, gradient[cols], bias_grad)
                for cols, slab in self._slabs()
            ),
        )
        self._propose()

    def write(self, folder: str) -> None:
        for slab_index, (_, slab) in enumerate(self._slabs()):
            write_slab(folder, slab_index, slab)

    def _propose(self) -> None:
        for cols, slab in self._slabs():
            self.coefs[cols] = slab.propose(self.search.trial)
        # The trial's update has been applied to the slabs. Clear it so it is not reapplied on resume.
        self.search.trial = self.search.trial._replace(taken=None, renew=False)

    def _read(self, folder: str) -> None:
        for slab_index, (_, slab) in enumerate(self._slabs()):
            slab.vectors[:] = read_slab(folder, slab_index).vectors

    def _slabs(self) -> Iterator[tuple[slice, Slab]]:
        """Yield each column slice with its slab, which is memory-mapped only while in use."""
        for start in range(0, len(self.coefs), SLAB_COLUMNS):
            cols = slice(start, start + SLAB_COLUMNS)
            offset = N_VECTORS * self.coefs[:start].nbytes
            mapped = np.memmap(
                self._file, float, "r+", offset, (N_VECTORS, len(self.coefs[cols]))
            )
            yield cols, Slab(np.asarray(mapped))


def _save_checkpoint(fits: Sequence[_FitState]) -> float:
    """Checkpoint all fits and return the monotonic time at which the next checkpoint is due.

    A failure is not fatal because each fit keeps a local copy of its state.
    """
    start_time = time.monotonic()
    try:
        for fit in fits:
            fit.progress.save(fit.write)
    except Exception:
        logger.warning(
            "The fit cannot be saved, so it would start anew after a stop.",
            exc_info=True,
        )
        return math.inf
    return start_time + (time.monotonic() - start_time) / MAX_SAVING_SHARE


class Blocks(AbstractContextManager):
    """Labelled vectors packed into blocks and cached. Lost blocks are recomputed from the stored vectors."""

    def __init__(self, matrix: TrainingMatrix) -> None:
        self.spark = matrix.vectors.sparkSession
        self.matrix = matrix
        n_partitions = (
            matrix.n_cells
            // max(MIN_CELLS_PER_TASK, MIN_CELLS_PER_FEATURE * matrix.n_features)
            + 1
        )
        vectors_df = matrix.vectors.select("label", "indices", "weights").coalesce(
            n_partitions
        )
        packed_df = vectors_df.mapInArrow(
            partial(_pack_blocks, matrix.n_features), BLOCK_SCHEMA
        )
        self._blocks = packed_df.rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    @cached_property
    def moments(self) -> np.ndarray:
        """Per-column sum and sum of squares of the typical weights."""
        return self._sum(
            partial(_compute_moments, self.matrix.width), 2 * self.matrix.width
        )

    def gradients_and_losses(
        self, coefs: np.ndarray, trials: Sequence[tuple[Loss, float]]
    ) -> np.ndarray:
        """Return the gradient followed by the row sums for each row of ``coefs`` and its (loss, intercept) pair."""
        broadcast_coefs = self.spark.sparkContext.broadcast(coefs)
        try:
            return self._sum(
                partial(_compute_gradients_and_losses, broadcast_coefs, trials),
                coefs.size,
            )
        finally:
            broadcast_coefs.destroy()

    def _sum(
        self, partition_func: Callable[[Iterable[Block]], np.ndarray], n_values: int
    ) -> np.ndarray:
        def aggregate_partition(rows: Iterable[Row]) -> list[np.ndarray]:
            # Python workers run garbage collection after each task. Freezing excludes the imported
            # modules from collection, which saves more time than a small task takes to run.
            if not gc.get_freeze_count():
                gc.freeze()
            return [partition_func(map(Block.unpacked, rows))]

        fan_in = min(MAX_FAN_IN, max(2, MAX_FAN_IN_BYTES // (8 * n_values)))
        depth = max(1, math.ceil(math.log(self._blocks.getNumPartitions(), fan_in)))
        return self._blocks.mapPartitions(aggregate_partition).treeReduce(
            operator.add, depth
        )


def _coefs_to_df(spark: SparkSession, coefs: np.ndarray) -> DataFrame:
    chunks = (
        {"start": start, "coefs": coefs[start : start + COEFFICIENTS_PER_ROW]}
        for start in range(0, len(coefs), COEFFICIENTS_PER_ROW)
    )
    return (
        create_local_df(spark, chunks, "start int, coefs array<double>")
        .select("start", F.posexplode("coefs").alias("offset", "coef"))
        .select((F.col("start") + F.col("offset")).alias("term_index"), "coef")
    )


def _pack_blocks(
    n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_BLOCK):
            yield pa.record_batch(
                Block.of(batch.slice(start, VECTORS_PER_BLOCK), n_features).packed()
            )


def _compute_moments(width: int, blocks: Iterable[Block]) -> np.ndarray:
    moments = np.zeros((2, width))
    for block in blocks:
        block.add_moments(moments)
    return moments


def _compute_gradients_and_losses(
    shared: Broadcast, trials: Sequence[tuple[Loss, float]], blocks: Iterable[Block]
) -> np.ndarray:
    """Compute one partition's partial sums for :meth:`Blocks.gradients_and_losses`."""
    totals = np.zeros((len(trials), shared.value.shape[1] + N_ROW_SUMS))
    for block in blocks:
        for coefs, (loss, intercept), sums in zip(shared.value, trials, totals):
            sums[-N_ROW_SUMS:] += block.add_gradient(sums, loss, coefs, intercept)
    return totals
