"""Join-based solver for models too wide to fit on one machine.

Columns are partitioned into slabs and training rows into blocks. Routes record which columns of each slab a
block uses. In each pass, slabs send only those coefficients to the blocks, and blocks send their gradients back.
Only these messages are shuffled; slabs and blocks stay in place. Each slab, including the L-BFGS history for its
columns, is stored as a file in the latest checkpoint and read by the task that processes its messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone.solver.blocks import BLOCK_SCHEMA, BLOCK_TYPES, Block, RowSums
from reeltone.solver.lbfgs import Slab, TrialStep
from reeltone.solver.losses import Loss
from reeltone.solver.problem import Goal, Solution, TrainingMatrix
from reeltone.solver.progress import Progress, read_slab, write_slab
from reeltone.storage import held, held_with_totals, materialize, releasing_shuffles

SLAB_COLUMNS = 2**14

# A message between a slab and a block holds values for the columns at the given offsets in the slab.
MESSAGE_SCHEMA = "slab int, block long, offsets binary, values binary"

# Sentinel slab ID that lets row sums be aggregated in the same way as gradients.
ROW_SUMS = -1

PACKED_SCHEMA = (
    f"block long, {BLOCK_SCHEMA}, routes array<struct<slab int, offsets binary>>"
)

Rows = Iterator[dict]


def solve(blocks: RoutedBlocks, spec: Goal) -> Solution:
    """Fit a single model. Each pass's intermediate and shuffle data is cleaned up by the end of the next pass."""
    with Progress(blocks.matrix, spec, SLAB_COLUMNS) as checkpoint, releasing_shuffles(
        blocks.spark
    ):
        if not checkpoint.resume(
            lambda folder: checkpoint.save(partial(_copy_slabs, blocks, folder))
        ):
            checkpoint.save(partial(_initialize_slabs, blocks, spec.loss))
        while not checkpoint.search.finished:
            checkpoint.save(partial(_run_pass, blocks, checkpoint))
        list_coefs = partial(_list_coefs, checkpoint.folder, checkpoint.search.trial)
        coefs_df = _map_rows(blocks.slabs, list_coefs, "slab int, coefs array<double>")
        coefs_df = coefs_df.select("slab", F.posexplode("coefs"))
        coefs_df = coefs_df.selectExpr(
            f"slab * {SLAB_COLUMNS} + pos AS term_index", "col AS coef"
        )
        coefs_df = materialize(
            coefs_df.where(F.col("term_index") < blocks.matrix.n_features)
        )
    return Solution(coefs_df, checkpoint.search.intercept)


class RoutedBlocks(AbstractContextManager):
    """Cached blocks with block-local column indices, partitioned by block, and their routes, partitioned by slab.

    Both are recomputed from shared storage if they are lost.
    """

    def __init__(self, matrix: TrainingMatrix) -> None:
        self.spark = matrix.vectors.sparkSession
        self.matrix = matrix
        self._resources = ExitStack()
        n_slabs = math.ceil(matrix.width / SLAB_COLUMNS)
        self.slabs = self.spark.range(n_slabs).selectExpr("int(id) AS slab")
        # A slab is far larger than its messages, so AQE must not coalesce their partitions by size.
        self._n_slab_tasks = min(
            n_slabs, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        pack_blocks = partial(
            _pack_blocks,
            matrix.n_features,
            to_arrow_schema(StructType.fromDDL(PACKED_SCHEMA)),
        )
        vectors_df = matrix.vectors.select("label", "indices", "weights")
        packed_df = self._resources.enter_context(
            held(vectors_df.mapInArrow(pack_blocks, PACKED_SCHEMA))
        )
        self._blocks = self._cached(
            packed_df.repartition("block").sortWithinPartitions("block")
        )
        self._routes = self._cached(
            self._by_slab(packed_df.select("block", F.inline("routes")))
        )

    def __exit__(self, *_: object) -> None:
        self._resources.close()

    def moments(self) -> DataFrame:
        """Return each slab's per-column sum and sum of squares of the clipped weights, as ``values``."""
        return self._added_up(_map_rows(self._blocks, _emit_moments, MESSAGE_SCHEMA), 2)

    def gradients(
        self, folder: str, trial: TrialStep, loss: Loss, intercept: float
    ) -> DataFrame:
        """Evaluate a trial step on the slabs in ``folder``. Return per-slab gradients and row sums as ``values``."""
        coefs_df = _map_partitions(
            self._routes,
            partial(_emit_coefs, folder, trial),
            "slab int, block long, values binary",
        )
        block_coefs_df = coefs_df.groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("slab", "values"))).alias("inbox")
        )
        joined_df = self._blocks.join(block_coefs_df.hint("merge"), "block")
        return self._added_up(
            _map_rows(
                joined_df, partial(_emit_gradient, loss, intercept), MESSAGE_SCHEMA
            ),
            1,
        )

    def _added_up(self, messages: DataFrame, n_rows: int) -> DataFrame:
        """Sum messages by slab in a deterministic order. Slabs with no messages get zeros."""
        partitioned_df = self._by_slab(
            self.slabs.unionByName(messages, allowMissingColumns=True)
        )
        return _map_partitions(
            partitioned_df,
            partial(_sum_messages_by_slab, self.matrix.width, n_rows),
            "slab int, values array<double>",
        )

    def _by_slab(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._n_slab_tasks, "slab").sortWithinPartitions(
            "slab", "block"
        )

    def _cached(self, rows: DataFrame) -> DataFrame:
        self._resources.callback(rows.unpersist)
        return rows.persist()


def _initialize_slabs(blocks: RoutedBlocks, loss: Loss, target: str) -> None:
    n_rows = blocks.matrix.n_rows
    n_features = blocks.matrix.n_features

    def initialize_slab(row: dict) -> list[dict]:
        moments = np.reshape(row["values"], (2, -1))
        first_column = row["slab"] * SLAB_COLUMNS
        write_slab(
            target,
            row["slab"],
            Slab.start(loss, moments, first_column, n_rows, n_features),
        )
        return []

    _map_rows(blocks.moments(), initialize_slab, "slab int").count()


def _copy_slabs(blocks: RoutedBlocks, source: str, target: str) -> None:
    def copy_slab(row: dict) -> list[dict]:
        try:
            write_slab(target, row["slab"], read_slab(source, row["slab"]))
        except FileNotFoundError:
            return [row]
        return []

    if n_missing := _map_rows(blocks.slabs, copy_slab, "slab int").count():
        raise FileNotFoundError(f"{source} lacks {n_missing} slab(s).")


def _run_pass(blocks: RoutedBlocks, progress: Progress, target: str) -> None:
    """Evaluate the current trial step, write the updated slabs to ``target``, and advance the optimizer."""
    optimizer = progress.search
    source = progress.folder
    trial = progress.search.trial
    gradients_df = blocks.gradients(
        source, trial, optimizer.goal.loss, optimizer.intercept
    )
    is_slab = F.col("slab") != ROW_SUMS
    row_sum_exprs = (
        F.sum(F.when(~is_slab, F.col("values")[index]))
        for index in range(len(RowSums._fields))
    )
    with held_with_totals(gradients_df, *row_sum_exprs) as (gradients_df, totals):
        row_sums = RowSums(*totals)
        intercept_gradient = optimizer.intercept_gradient(row_sums)

        def update_slab(row: dict) -> list[dict]:
            slab = read_slab(source, row["slab"])
            slab.propose(trial)
            partial_sums = slab.absorb(
                trial, np.array(row["values"]), intercept_gradient
            )
            write_slab(target, row["slab"], slab)
            return [{"sums": partial_sums}]

        partial_sums_df = _map_rows(
            gradients_df.where(is_slab), update_slab, "sums array<double>"
        )
        slab_sums = (
            partial_sums_df.select(F.posexplode("sums"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
    optimizer.advance(row_sums, np.array([total for _, total in sorted(slab_sums)]))


def _map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows. Intended for DataFrames with a small number of large rows."""
    return _map_partitions(
        df, lambda rows: chain.from_iterable(map(func, rows)), schema
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Rows], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in func(chain.from_iterable(batch.to_pylist() for batch in batches)):
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _pack_blocks(
    n_features: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate(
        batches, start=TaskContext.get().partitionId() << 32
    ):
        block = Block.of(batch, n_features)
        # Include the intercept column so that a block with no entries still has a route and survives the join.
        columns = np.unique(np.append(block.indices, n_features)).astype(np.int32)
        slab_ids, starts = np.unique(columns // SLAB_COLUMNS, return_index=True)
        slab_offsets = zip(
            slab_ids.tolist(), np.split(columns % SLAB_COLUMNS, starts[1:])
        )
        routes = [
            {"slab": slab_id, "offsets": offsets.tobytes()}
            for slab_id, offsets in slab_offsets
        ]
        reindexed_block = block._replace(
            indices=np.searchsorted(columns, block.indices)
        )
        yield pa.record_batch(
            {"block": [block_id], **reindexed_block.packed(), "routes": [routes]},
            schema=schema,
        )


def _decode_offsets(route: dict) -> np.ndarray:
    return np.frombuffer(route["offsets"], np.int32)


def _build_messages(block: int, routes: list[dict], values: np.ndarray) -> list[dict]:
    """Split a block's per-column ``values`` along the last axis into one message per route."""
    chunks = np.split(
        values, np.cumsum([len(_decode_offsets(route)) for route in routes]), axis=-1
    )
    return [
        route | {"block": block, "values": chunk.tobytes()}
        for route, chunk in zip(routes, chunks)
    ]


def _sum_messages_by_slab(width: int, n_rows: int, messages: Rows) -> Rows:
    for slab_id, slab_messages in groupby(messages, key=itemgetter("slab")):
        n_columns = (
            len(RowSums._fields)
            if slab_id == ROW_SUMS
            else min(SLAB_COLUMNS, width - slab_id * SLAB_COLUMNS)
        )
        totals = np.zeros((n_rows, n_columns))
        for message in filter(itemgetter("values"), slab_messages):
            totals[:, _decode_offsets(message)] += np.frombuffer(
                message["values"]
            ).reshape(n_rows, -1)
        yield {"slab": slab_id, "values": totals.ravel()}


def _emit_moments(row: dict) -> list[dict]:
    moments = np.zeros((2, sum(len(_decode_offsets(route)) for route in row["routes"])))
    Block.unpacked(map(row.get, BLOCK_TYPES)).add_moments(moments)
    return _build_messages(row["block"], row["routes"], moments)


def _emit_coefs(folder: str, trial: TrialStep, routes: Rows) -> Rows:
    for slab_id, slab_routes in groupby(routes, key=itemgetter("slab")):
        coefs = read_slab(folder, slab_id).propose(trial)
        yield from (
            route | {"values": coefs[_decode_offsets(route)].tobytes()}
            for route in slab_routes
        )


def _emit_gradient(loss: Loss, intercept: float, row: dict) -> list[dict]:
    coefs = np.frombuffer(b"".join(message["values"] for message in row["inbox"]))
    gradient = np.zeros(len(coefs))
    row_sums = Block.unpacked(map(row.get, BLOCK_TYPES)).add_gradient(
        gradient, loss, coefs, intercept
    )
    row_sums_route = {
        "slab": ROW_SUMS,
        "offsets": np.arange(len(row_sums), dtype=np.int32).tobytes(),
    }
    return _build_messages(
        row["block"], [*row["routes"], row_sums_route], np.append(gradient, row_sums)
    )


def _list_coefs(folder: str, trial: TrialStep, row: dict) -> list[dict]:
    return [row | {"coefs": read_slab(folder, row["slab"]).propose(trial)}]
