"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards. No Python runs on executors.

At each level, every child gets an exponentially distributed score derived from a hash of the row key and the
child's name, with a rate equal to the child's weight. The row is routed to the lowest-scoring child. Scores are
independent across children, so a row only moves into or out of a subtree whose weight changed.

A shard can be reserved rather than open. Its rack and region then get a score penalty equal to the gap between
their best open shard and their best shard overall. The exponential distribution is memoryless, so open shards still
receive rows in proportion to their weights. Opening a shard moves rows evenly from all others, only to that shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.frames import lookup_join

N_LEVELS = 3
UNIFORM_BITS = 52

# Slots are numbered in 2**SLICE_BITS slices per shard, so that no task has to sort a whole shard.
SLICE_BITS = 10


class Shard(NamedTuple):
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    region: int
    rack: int
    number: int
    weight: float = 1.0
    is_open: bool = True


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Fill racks and regions in order with equal-weight shards, padding the last region with reserved shards.

    For any shard count, adding a shard moves rows only to the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    shard_ids = range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    return [
        Shard(n // shards_per_region, n // shards_per_rack, n, is_open=n < n_shards)
        for n in shard_ids
    ]


def shard_of(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the number of the open shard that a key hashes to. Zero-weight shards receive no rows."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Every shard needs a number of its own.")
    leaves = sorted(shard for shard in tree if shard.weight)
    if not all(0 < shard.weight < math.inf for shard in leaves) or not any(
        shard.is_open for shard in leaves
    ):
        raise ValueError(
            "Weights must be finite and not negative, and an open shard must have some."
        )
    hashed = F.xxhash64(F.lit(seed), key)
    levels, penalties = [], {
        index: F.lit(math.inf)
        for index, shard in enumerate(leaves)
        if not shard.is_open
    }
    for depth in reversed(range(N_LEVELS)):
        child_groups, score_fn = _children_by_node(leaves, depth), partial(
            _rendezvous_score, hashed, penalties
        )
        levels.append((F.array(*(children for _, children in child_groups)), score_fn))
        penalties = {
            parent: _select_child(children, score_fn)["time"]
            - _select_child(children, partial(_rendezvous_score, hashed, {}))["time"]
            for parent, (child_indices, children) in enumerate(child_groups)
            if penalties.keys() & child_indices
        }
    index = F.lit(0)
    for children_by_parent, score_fn in reversed(levels):
        index = _select_child(children_by_parent[index], score_fn)["place"]
    return F.expr(f"array({', '.join(str(shard.number) for shard in leaves)})")[index]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based index within the shard in hash order.

    Assignment depends only on the key, so other columns are unrestricted. Null keys are hashed like any other.
    Rows with the same key get the same shard and adjacent slots. Empty input produces empty output.
    """
    key = F.col(key_column)
    sort_hash = F.xxhash64(F.lit("slot"), F.lit(seed), key)
    sharded = df.select(
        F.struct("*").alias("row"),
        shard_of(key, tree, seed).alias("shard"),
        F.shiftright(sort_hash, 64 - SLICE_BITS).alias("slice"),
        sort_hash.alias("order"),
        key.alias("key"),
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = (
        sharded.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order", "key")
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    with_offsets = lookup_join(
        sharded, slice_offsets, ["shard", "slice"], spread_by="order"
    )
    return (
        with_offsets.withColumn("slot", F.col("start") + row_number - 1)
        .select(row.alias("row"))
        .select("row.*")
    )


def _children_by_node(leaves: list[Shard], depth: int) -> list[tuple[set[int], Column]]:
    """For each node at ``depth``, return its children's indices in the next level and their names and weights."""
    children_by_parent: dict[tuple, dict[int, str]] = {}
    for index, (path, shards) in enumerate(
        groupby(leaves, key=lambda shard: shard[: depth + 1])
    ):
        name = "/".join(f"{segment:d}" for segment in path)
        weight = math.fsum(shard.weight for shard in shards)
        child = (
            f"named_struct('name', '{name}', 'weight', {weight!r}D, 'place', {index})"
        )
        children_by_parent.setdefault(path[:-1], {})[index] = child
    return [
        (set(children), F.expr(f"array({', '.join(children.values())})"))
        for children in children_by_parent.values()
    ]


def _rendezvous_score(
    hashed: Column, delays: dict[int, Column], child: Column
) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(hashed, child["name"]), 64 - UNIFORM_BITS)
    penalty = F.coalesce(
        *(F.when(child["place"] == index, delay) for index, delay in delays.items()),
        F.lit(0.0),
    )
    return penalty - F.log((bits + 0.5) / 2.0**UNIFORM_BITS) / child["weight"]


def _select_child(children: Column, score_fn: Callable[[Column], Column]) -> Column:
    scores = F.transform(
        children,
        lambda child: F.struct(
            score_fn(child).alias("time"), child["place"].alias("place")
        ),
    )
    return F.array_min(scores)
