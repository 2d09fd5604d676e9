"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.llm.frames import salted_lookup_join, materialize_parquet
from reeltone.storage import (
    held_with_totals,
    materialize,
    releasing_shuffles,
    scratch_folder,
)

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000

# Most edges may point to a single root. Salts are hash-partitioned, so many are needed to balance the partitions.
SALTS_PER_PARTITION = 16

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes have no row of their own.

    Each iteration contracts the edges of each partition into stars, then applies pointer jumping, which halves
    long chains. Edges are always distributed over multiple tasks, and iteration stops when every node has a single
    edge pointing to a root. Each iteration deletes the previous one's intermediate data.
    """
    spark = edges.sparkSession
    min_tasks = max(2, spark.sparkContext.defaultParallelism)
    with releasing_shuffles(spark), ExitStack() as stack:
        forest, (n_edges,) = stack.enter_context(
            held_with_totals(edges.select("node", "root"), F.count("*"))
        )
        while n_edges:
            partitioned = forest.repartition(
                max(min_tasks, math.ceil(n_edges / edges_per_task)), "node"
            )
            contracted = partitioned.mapInArrow(_contract_partition, EDGE_SCHEMA)
            with scratch_folder(spark) as folder:
                # A checkpoint would retain Spark's size estimate, whose digit count multiplies with every self-join.
                stars = materialize_parquet(
                    contracted.withColumn("serial", F.monotonically_increasing_id()),
                    folder,
                )
                stack.close()
                parents = (
                    stars.groupBy("node")
                    .agg(F.min("root").alias("above"))
                    .toDF("root", "above")
                )
                # Every task may emit the same edge, so salt by serial rather than node to avoid skew.
                joined = salted_lookup_join(
                    stars, parents, ["root"], "serial", SALTS_PER_PARTITION
                ).drop("serial")
                materialization = held_with_totals(
                    joined, F.count("*"), F.count("above")
                )
                with_grandparents, (n_edges, n_jumps) = stack.enter_context(
                    materialization
                )
            forest = with_grandparents.select(
                "node", F.coalesce("above", "root").alias("root")
            )
            if not n_jumps and forest.select("node").distinct().count() == n_edges:
                break
        return materialize(forest)


def contract_edge_stream(chunks: Iterable[Edges]) -> Edges:
    """Incrementally reduce a stream of edges to one per non-root node, pointing to its component's smallest node."""
    buffered = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    n_pending = 0
    for chunk in chunks:
        buffered.append(chunk)
        n_pending += len(chunk[0])
        if n_pending > max(EDGES_PER_TASK, len(buffered[0][0])):
            buffered = [_contract_to_stars(buffered)]
            n_pending = 0
    return _contract_to_stars(buffered)


def _contract_to_stars(chunks: list[Edges]) -> Edges:
    nodes, endpoints = np.unique(
        np.concatenate(chunks, axis=1).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stars = contract_edge_stream(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )
    yield pa.record_batch(list(stars), ["node", "root"])
