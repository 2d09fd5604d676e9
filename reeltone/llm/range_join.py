"""Near-duplicate detection for embeddings using an exact metric range join over pivot-based Voronoi cells.

The triangle inequality serves two purposes. It prunes the cells a vector must be replicated to, and it guarantees
that all vectors within half the radius of a point match each other. Matches within the core of a large cluster
can therefore be counted without pairwise comparisons. Only nearby border points are compared with the core.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.batches import lengths_to_offsets
from reeltone.llm.components import Edges, connected_components, contract_edge_stream
from reeltone.llm.frames import (
    assign_cross_join_tiles,
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
)
from reeltone.storage import materialize

MIN_PIVOTS = 4
STRIP_ROWS = 4096
BLOCK_ROWS = 256
CELL = ["group", "length", "cell"]

# Sample size for choosing pivots and centroids. These affect partitioning only, never the result.
SAMPLE_ROWS = 1024
MIN_SAMPLED_CORE = 8

# Tolerance on every geometric bound, so floating-point error can add a candidate but never drop one.
SLACK = 1e-6


def find_similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    min_cosine: float = 0.98,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Cluster similar vectors and return ``n_links``, ``component_id`` and a ``kept`` flag for each ID.

    Vectors with the same group and dimension match if their cosine similarity is at least ``min_cosine``, which
    is equivalent to a distance threshold on the unit sphere. Each vector is assigned to its nearest pivot's cell
    (its home cell) and replicated to cells whose boundary is within half that distance. Cells are then joined
    independently, large ones in tiles of ``strip_rows`` rows per side, and each match is found exactly once.
    Identical vectors are deduplicated first, and the cores of large clusters need no internal comparisons.
    Each connected component is identified by its smallest ID, which is the one kept.

    A vector has no matches if its group is null, or if it is null, empty, all zeros, or contains a null or
    non-finite value. Rows with a null ID are dropped. For duplicate IDs, the row with the smallest
    (group, vector) is used. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    group = F.col(group_column) if group_column else F.lit(0)
    point = F.struct(group.alias("group"), F.col(vector_column).alias("vector"))
    points = vectors.select(
        F.col(id_column).cast("long").alias("id"), point.alias("point")
    ).dropna()
    digest = F.when(
        _is_valid_point(F.col("point")), F.unhex(F.sha2(F.to_json("point"), 256))
    )
    rows = materialize(
        points.groupBy("id")
        .agg(F.min("point").alias("point"))
        .select("id", "point.*", digest.alias("digest"))
    )
    nodes = materialize(
        rows.dropna(subset="digest")
        .groupBy("digest", "group", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("n_copies"))
    )

    matches = materialize(_join_cells(nodes.drop("digest"), min_cosine, strip_rows))
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    roots = connected_components(matches.filter(F.col("node") != F.col("root")))
    enriched_nodes = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    node_results = enriched_nodes.select(
        "digest",
        (F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    component = F.coalesce("root", "id")
    return salted_lookup_join(
        rows.select("id", "digest"), node_results, ["digest"], spread_by="id"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def assign_points_to_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a boolean mask of the cells it must be replicated to.

    A bisecting hyperplane separates the cells of two pivots. By the triangle inequality, if two points on opposite
    sides are within ``radius`` of each other, at least one is within ``radius / 2`` of it and is replicated across.
    """
    distances = _pairwise_distances(points, pivots)
    home_cells = distances.argmin(axis=1)
    squared_distance_gap = distances**2 - distances.min(axis=1, keepdims=True) ** 2
    return (
        home_cells,
        squared_distance_gap
        <= radius * _pairwise_distances(pivots[home_cells], pivots) + SLACK,
    )


def assign_cell_tiles(assignments: DataFrame, strip_rows: int) -> DataFrame:
    """Split each large cell into tiles of one or two row strips, adding ``tile`` and ``side`` columns.

    The cell's home vectors fill the first strips, and replicas from other cells fill the rest. Replicas are never
    compared with each other, so each is copied once per home strip, regardless of the number of replicas.
    """
    is_home = F.col("home") == F.col("cell")
    n_home_strips = F.col("n_host_strips")
    n_replica_strips = F.col("n_guest_strips")
    strip_counts = assignments.groupBy(*CELL).agg(
        F.ceil(F.count_if(is_home) / strip_rows).alias("n_host_strips"),
        F.ceil(F.count_if(~is_home) / strip_rows).alias("n_guest_strips"),
    )
    with_counts = lookup_join(
        assignments,
        strip_counts.filter(n_home_strips + n_replica_strips > 2),
        CELL,
        "node",
    )
    with_counts = with_counts.fillna({"n_host_strips": 1, "n_guest_strips": 0}).filter(
        n_home_strips > 0
    )
    in_replica_strip = ~is_home & (n_replica_strips > 0)
    n_strips = n_home_strips + n_replica_strips
    node_hash = F.xxhash64("node")
    strip = F.when(
        in_replica_strip, n_home_strips + F.pmod(node_hash, n_replica_strips)
    ).otherwise(F.pmod(node_hash, n_home_strips))
    partner_strips = F.sequence(
        F.lit(0), F.when(in_replica_strip, n_home_strips).otherwise(n_strips) - 1
    )
    strip_pairs = with_counts.select(
        "*", strip.alias("strip"), F.explode(partner_strips).alias("partner")
    )
    tile = F.least("strip", "partner") * n_strips + F.greatest("strip", "partner")
    return strip_pairs.withColumns(
        {"tile": tile, "side": F.signum(F.col("strip") - F.col("partner")).cast("byte")}
    )


def find_cluster_centroids(sample: np.ndarray, radius: float) -> np.ndarray:
    """Return centroids of the sample's dense clusters, spaced so that points in different cores cannot match."""
    adjacency = _pairwise_distances(sample, sample) <= radius
    centres = sample[:0]
    degrees = adjacency.sum(axis=1)
    for row in np.argsort(-degrees, kind="stable")[
        : np.count_nonzero(degrees >= MIN_SAMPLED_CORE)
    ]:
        centre = sample[adjacency[row]].mean(axis=0, keepdims=True)
        is_separated = (
            _pairwise_distances(centres, centre) > 2 * (radius + SLACK)
        ).all()
        if (
            is_separated
            and assign_points_to_clusters(sample, centre, radius)[0].sum()
            >= MIN_SAMPLED_CORE
        ):
            centres = np.vstack([centres, centre])
    return centres


def assign_points_to_clusters(
    points: np.ndarray, centres: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each point is in a cluster core, and a boolean mask of the cores it may match."""
    distances = _pairwise_distances(points, centres)
    return (distances <= radius / 2 - SLACK).any(
        axis=1
    ), distances <= 1.5 * radius + SLACK


def _is_valid_point(point: Column) -> Column:
    is_finite = F.forall(
        point["vector"], lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return (
        point["group"].isNotNull()
        & is_finite
        & F.exists(point["vector"], lambda value: value != 0)
    )


def _join_cells(nodes: DataFrame, min_cosine: float, strip_rows: int) -> DataFrame:
    """Return each matched ``node``, its ``n_links`` and its smallest reachable node, per tile or cluster core.

    Cluster cells are numbered after pivot cells. Core vectors are not replicated to other cells.
    """
    radius = math.sqrt(2 - 2 * min_cosine)
    pivots, centres = _choose_landmarks(nodes, radius)
    schema = f"{nodes.schema.toDDL()}, home int, in_core boolean, cells array<int>"
    with_cells = nodes.mapInArrow(
        partial(_assign_cells, pivots, centres, radius), schema
    )
    assignments = with_cells.select(
        "*", F.size("vector").alias("length"), F.explode("cells").alias("cell")
    )
    assignments = assignments.withColumn(
        "cells",
        F.when(F.col("cell") == F.col("home"), F.col("cells")).otherwise(F.array()),
    )
    matches = _join_tiles(
        assign_cell_tiles(assignments.filter(F.col("cell") < len(pivots)), strip_rows),
        min_cosine,
    )
    if not len(centres):
        return matches
    return matches.union(
        _join_clusters(
            materialize(assignments.filter(F.col("cell") >= len(pivots))),
            min_cosine,
            strip_rows,
        )
    )


def _join_clusters(members: DataFrame, min_cosine: float, strip_rows: int) -> DataFrame:
    """Derive matches within each core from aggregates, and compare core points with border points pairwise."""
    in_core = F.col("in_core")
    cluster_stats = members.groupBy(*CELL).agg(
        F.min(F.when(in_core, F.col("node"))).alias("root"),
        F.sum(F.when(in_core, F.col("n_copies"))).alias("core_size"),
        F.ceil(F.count_if(in_core) / strip_rows).alias("n_left"),
        F.ceil(F.count_if(~in_core) / strip_rows).alias("n_right"),
    )
    with_stats = lookup_join(
        members.withColumn("home", F.col("cell")), cluster_stats, CELL, "node"
    )
    core_matches = with_stats.filter(in_core).select(
        "node", (F.col("core_size") - F.col("n_copies")).alias("n_links"), "root"
    )
    return core_matches.union(
        _join_tiles(assign_cross_join_tiles(with_stats, in_core, "node"), min_cosine)
    )


def _join_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    projected = tiles.select(
        *CELL, "tile", "side", "home", "cells", "node", "n_copies", "vector"
    )
    repartitioned = projected.repartition(
        get_shuffle_partitions(tiles.sparkSession), *CELL, "tile"
    )
    return repartitioned.groupBy(*CELL, "tile").applyInArrow(
        lambda tile: _join_tile(tile, min_cosine), "node long, n_links long, root long"
    )


def _choose_landmarks(nodes: DataFrame, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return pivots and cluster centroids from a deterministic sample.

    More pivots mean more replication, so the pivot count grows slowly until more are needed to fit each cell's
    home vectors in one strip. A cluster contributes only its centroid as a pivot.
    """
    max_group_size = nodes.groupBy("group").count().agg(F.max("count")).first()[0]
    if not max_group_size:
        return np.ones((1, 1)), np.ones((0, 1))
    sample_table = (
        nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").toArrow()
    )
    sample = _normalize_vectors(sample_table["vector"].combine_chunks())
    centres = find_cluster_centroids(sample, radius)
    unclustered = sample[
        ~assign_points_to_clusters(sample, centres, radius)[1].any(axis=1)
    ]
    n_pivots = max(
        MIN_PIVOTS, math.isqrt(max_group_size) // 8, 2 * max_group_size // STRIP_ROWS
    )
    return np.vstack([unclustered, centres])[-n_pivots:], centres


def _normalize_vectors(vectors: pa.ListArray, n_dims: int | None = None) -> np.ndarray:
    """L2-normalize vectors, then zero-pad or truncate to ``n_dims``. Resizing never increases pairwise distances."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), n_dims or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :n_dims]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(min=0))


def _assign_cells(
    pivots: np.ndarray,
    centres: np.ndarray,
    radius: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_dims = pivots.shape[1]
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            points = _normalize_vectors(block["vector"], n_dims)
            (home_cells, cell_mask), (in_core, cluster_mask) = assign_points_to_cells(
                points, pivots, radius
            ), assign_points_to_clusters(points, centres, radius)
            # Exclude truncated vectors from cores: their distance to a centroid may be underestimated.
            in_core &= block["vector"].value_lengths().to_numpy() <= n_dims
            cell_mask = np.hstack([cell_mask & ~in_core[:, None], cluster_mask])
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(cell_mask.sum(axis=1)),
                cell_mask.nonzero()[1].astype(np.int32),
            )
            new_columns = {
                "home": pa.array(home_cells, pa.int32()),
                "in_core": pa.array(in_core),
                "cells": cells,
            }
            yield pa.record_batch(
                [*block.columns, *new_columns.values()],
                [*block.schema.names, *new_columns],
            )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    points = _normalize_vectors(tile["vector"].combine_chunks())
    nodes, n_copies, sides, home_cells = (
        tile[name].to_numpy() for name in ("node", "n_copies", "side", "home")
    )
    is_home = home_cells == tile["cell"].to_numpy()
    cells = tile["cells"].combine_chunks()
    row_cell_keys = (
        cells.value_parent_indices().to_numpy() << 32 | cells.flatten().to_numpy()
    )
    n_links = np.zeros(len(tile), np.int64)

    def count_and_yield_edges() -> Iterator[Edges]:
        for left, right in _find_close_pairs(points, is_home, sides, min_cosine):
            # Vectors replicated to each other's cells match in both. Count the pair only in the lower-numbered cell.
            keep_mask = (home_cells[left] <= home_cells[right]) | ~np.isin(
                left << 32 | home_cells[right], row_cell_keys
            )
            left, right = left[keep_mask], right[keep_mask]
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            yield left, right

    node_indices, root_indices = contract_edge_stream(count_and_yield_edges())
    roots = nodes.copy()
    roots[node_indices] = nodes[root_indices]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _find_close_pairs(
    points: np.ndarray, is_home: np.ndarray, sides: np.ndarray, min_cosine: float
) -> Iterator[Edges]:
    """Yield unique matches across opposite sides (or within side 0) where at least one point is in its home cell."""
    for side in np.unique(sides):
        home_indices = np.flatnonzero(is_home & (sides == side))
        candidate_indices = np.flatnonzero(sides == -side)
        candidate_matrix = points[candidate_indices].T
        for start in range(0, len(home_indices), BLOCK_ROWS):
            block = home_indices[start : start + BLOCK_ROWS]
            row, column = np.nonzero(points[block] @ candidate_matrix >= min_cosine)
            left = block[row]
            right = candidate_indices[column]
            keep_mask = ~is_home[right] | (left < right)
            yield left[keep_mask], right[keep_mask]
