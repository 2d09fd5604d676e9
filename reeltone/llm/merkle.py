"""Merkle manifest: a single root hash for a whole dataset, with a short inclusion proof for each row.

Each group has its own tree, whose leaves are the group's rows ordered by id. The roots of these trees (``forest``),
ordered by group, are the leaves of the top-level tree (``crown``). A node is the SHA-256 of its two children, or of
its only child, with all digests encoded as lower-case hex.

Trees are stored as postorder logs, so nodes appear in the order they are computed. A log is written in segments, each
built from an aligned block of leaves. The roots of those blocks are the inputs of the next tier.
Nodes store no pointers: a sibling's offset in a segment is derived from the sizes of the preceding subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm.frames import (
    find_oversized_cells,
    lookup_join,
    null_safe_key,
    salted_lookup_join,
    limit_arrow_batch_size,
    materialize_parquet,
)
from reeltone.operators.ranking import with_sorted_row_numbers
from reeltone.session import create_local_df
from reeltone.storage import held, join_path, materialize

# Tree levels per segment. With 10 levels, a segment has 1,024 input nodes and is about 130 kB.
BLOCK_LEVELS = 10

# Approximate rows per salt bucket during verification. Rows with a duplicate id may all join to the same leaf.
STRIP_ROWS = 2**14

HEADER_SCHEMA = "id_column string, fields array<string>, block_levels int, forest int, crown int, root string"
SEGMENT_SCHEMA = "tree long, block long, n_leaves long, n_inputs long, height long, nodes array<string>"


def write_manifest(
    rows: DataFrame,
    folder: str,
    fields: Sequence[str],
    id_column: str = "doc_id",
    group_column: str | None = None,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Write a manifest covering the id and ``fields`` of every row to a new ``folder``, and return it.

    Each text is read once and hashed in full, and only digests are shuffled. Groups can be any size. Digests are
    independent of row order, partitioning and ``block_levels``.

    Null is distinct from every value, including the empty string, and null ids and groups sort first. Rows with the
    same id are ordered by digest, and each duplicate row gets its own leaf. Empty input gives a manifest with no root.
    """
    spark = rows.sparkSession
    group = F.col(group_column) if group_column else F.lit(None).cast("string")
    digests = rows.select(
        F.col(id_column).alias("id"),
        group.alias("group"),
        leaf_digest(id_column, *fields),
    )
    with held(digests.withColumn("tie", F.monotonically_increasing_id())) as digests:
        ranked = with_sorted_row_numbers(
            digests, ["group", "id", "digest", "tie"], "rank", 0
        )

    group_ranges = ranked.groupBy("group").agg(
        F.min("rank").alias("first"), F.count("*").alias("n_leaves")
    )
    trees = materialize_parquet(
        with_sorted_row_numbers(group_ranges, ["first"], "tree", 0),
        join_path(folder, "trees"),
    )
    join_key = null_safe_key("group").alias("key")
    joined = lookup_join(
        ranked.select("*", join_key),
        trees.select("tree", "first", "n_leaves", join_key),
        ["key"],
        "rank",
    )
    leaves = joined.select(
        "id",
        "tree",
        "n_leaves",
        (F.col("rank") - F.col("first")).alias("index"),
        "digest",
    )
    leaves = materialize_parquet(leaves, join_path(folder, "leaves"))

    n_trees, max_leaves = trees.agg(
        F.count("*"), F.coalesce(F.max("n_leaves"), F.lit(0))
    ).first()
    subroots, n_forest_tiers = _write_log(
        leaves, max_leaves, join_path(folder, "forest"), block_levels
    )
    subroots = subroots.selectExpr(
        "0L AS tree", f"{n_trees}L AS n_leaves", "tree AS index", "digest"
    )
    root_df, n_crown_tiers = _write_log(
        subroots, n_trees, join_path(folder, "crown"), block_levels
    )

    header = {
        "id_column": id_column,
        "fields": list(fields),
        "block_levels": block_levels,
    }
    header |= {
        "forest": n_forest_tiers,
        "crown": n_crown_tiers,
        "root": root_df.first()["digest"] if n_trees else None,
    }
    # Write the header last so that a partially written manifest cannot be opened.
    create_local_df(spark, [header], HEADER_SCHEMA).write.parquet(
        join_path(folder, "header")
    )
    return Manifest(spark, folder)


class Manifest:
    """A stored Merkle manifest. ``root`` is the digest to publish or sign."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._header = self._read("header").first()
        self.root: str | None = self._header["root"]

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row, optionally filtered to ``ids``.

        A proof has one step per level up to the root. Each step holds the ``sibling`` digest (null if there is none)
        and ``on_left``, which is true if the sibling is the left child.
        """
        leaves = self._read("leaves")
        if ids is not None:
            leaves = leaves.join(
                ids.select(F.col(self._header["id_column"]).alias("id")),
                "id",
                "left_semi",
            )
        return self._proven(
            leaves.select("id", F.col("digest").alias("leaf"), "tree", "index")
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify rows against the root, returning the :meth:`proofs` columns plus ``folded_root`` and ``verified``.

        Each row is rehashed and combined with the stored siblings to recompute the root. If several leaves have its
        id, one with a matching digest is used, falling back to the first. Rows with an unknown id get nulls and fail
        verification. Any number of duplicate or null ids is supported. Only :meth:`changes` detects deleted rows and
        extra copies.
        """
        leaves = self._read("leaves")
        first_leaf = F.min(F.struct("tree", "index", F.col("digest").alias("leaf")))
        leaf_by_digest = leaves.groupBy("digest").agg(first_leaf.alias("equal"))
        leaf_by_id = leaves.groupBy(null_safe_key("id").alias("key")).agg(
            first_leaf.alias("first")
        )
        current_digests = _salt_skewed_keys(
            self._digests(rows).withColumn("key", null_safe_key("id"))
        )
        with_leaves = (
            _salted_left_join(
                _salted_left_join(current_digests, leaf_by_digest, ["digest"]),
                leaf_by_id,
                ["key"],
            )
            .withColumn("place", F.coalesce("equal", "first"))
            .select(*current_digests.drop("key").columns, "place.*")
            .withColumnRenamed("digest", "present")
        )
        # Rows without a leaf match no segment. Give them an arbitrary index to avoid null-key skew in the join.
        with_proofs = self._proven(
            with_leaves.withColumn("index", F.coalesce("index", F.xxhash64("present")))
        ).drop("strip")
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("present"), F.col("proof"))
        ).drop("present")
        return with_roots.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def changes(self, rows: DataFrame) -> DataFrame:
        """Return ``n_added`` and ``n_removed`` for each id, including null, whose rows differ from the manifest.

        A modified row counts as one addition and one removal, and duplicates are counted individually. The result is
        empty if and only if the rows match the stored leaves. The leaves themselves are not verified.
        """
        stored = self._read("leaves").select("id", "digest", F.lit(-1).alias("n"))
        combined = stored.union(self._digests(rows).withColumn("n", F.lit(1)))
        unmatched = (
            combined.groupBy("id", "digest")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") != 0)
        )
        added, removed = (
            F.sum(F.greatest(sign * F.col("n"), F.lit(0))) for sign in (1, -1)
        )
        changes_by_id = unmatched.groupBy("id").agg(
            added.alias("n_added"), removed.alias("n_removed")
        )
        return changes_by_id.withColumnRenamed("id", self._header["id_column"])

    def log(self) -> DataFrame:
        """Return the nodes of each group's tree: ``group``, postorder ``position``, ``level`` and ``digest``."""
        tier_logs = (
            self._log_of(tier, segments)
            for tier, segments in enumerate(self._tiers("forest"))
        )
        nodes = reduce(lambda left, right: left.union(right), tier_logs)
        return lookup_join(
            nodes, self._read("trees").select("tree", "group"), ["tree"], "position"
        ).select("group", "position", "level", "digest")

    def _digests(self, rows: DataFrame) -> DataFrame:
        id_column = self._header["id_column"]
        return rows.select(
            F.col(id_column).alias("id"),
            leaf_digest(id_column, *self._header["fields"]),
        )

    def _log_of(self, tier: int, segments: DataFrame) -> DataFrame:
        block_levels = self._header["block_levels"]

        def build_node(level: Column, index: Column) -> Column:
            tree_coords = (
                tier * block_levels + level,
                _shift_left(F.col("block"), block_levels - level) + index,
            )
            position = postorder_position(*tree_coords, F.col("n_leaves")).alias(
                "position"
            )
            return F.struct(
                position,
                tree_coords[0].alias("level"),
                _node_at(level, index).alias("digest"),
            )

        def build_level_nodes(level: Column) -> Column:
            last_index = F.call_function("shiftright", F.col("n_inputs") - 1, level)
            return F.transform(
                F.sequence(F.lit(0), last_index), lambda index: build_node(level, index)
            )

        levels = F.sequence(F.lit(0), F.col("height").cast("int"))
        nodes = segments.select(
            "tree", F.inline(F.flatten(F.transform(levels, build_level_nodes)))
        )
        # Skip the input nodes of higher tiers, since the tier below already emitted them.
        return nodes.filter(F.col("level") > tier * block_levels) if tier else nodes

    def _proven(self, leaves: DataFrame) -> DataFrame:
        """Replace each leaf's ``tree`` and ``index`` with its inclusion proof, built top-down from the root."""
        block_levels = self._header["block_levels"]
        crown_tiers = self._tiers("crown")
        forest_tiers = self._tiers("forest")
        root_segment = crown_tiers[-1].withColumns(
            {"proof": F.array(), "root": F.element_at("nodes", -1)}
        )
        subroots = self._read("trees").selectExpr("0L AS tree", "tree AS index")
        subroots = _attach_proofs(
            subroots, [*crown_tiers[:-1], root_segment], block_levels
        )
        subroot_segments = forest_tiers[-1].join(
            subroots.select(F.col("index").alias("tree"), "root", "proof"), "tree"
        )
        subroot_segments = subroot_segments.withColumn(
            "subroot", F.element_at("nodes", -1)
        )
        with_proofs = _attach_proofs(
            leaves, [*forest_tiers[:-1], subroot_segments], block_levels
        )
        extra_columns = (
            name for name in leaves.columns if name not in ("id", "tree", "index")
        )
        return with_proofs.select(
            F.col("id").alias(self._header["id_column"]),
            *extra_columns,
            "subroot",
            "root",
            "proof",
        )

    def _tiers(self, part: str) -> list[DataFrame]:
        reader = self._spark.read.schema(SEGMENT_SCHEMA)
        return [
            reader.parquet(join_path(self._folder, part, f"tier-{tier}"))
            for tier in range(self._header[part])
        ]

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(join_path(self._folder, name))


def leaf_digest(*columns: str) -> Column:
    """Return the SHA-256 of the columns as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in columns)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256).alias("digest")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof. Does not require the manifest."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        children = F.when(step["on_left"], F.concat(step["sibling"], node))
        return F.sha2(children.otherwise(F.concat_ws("", node, step["sibling"])), 256)

    return F.aggregate(proof, leaf, hash_with_sibling)


def postorder_position(level: Column, index: Column, n_leaves: Column) -> Column:
    """Return a node's position in the postorder log of its tree.

    The node's last leaf is preceded by one perfect subtree per set bit of that leaf's index, and a subtree with
    ``k`` leaves has ``2k - 1`` nodes. The leaf is followed by the ancestors it completes, one per level.
    """
    last_leaf = F.least(_shift_left(index + 1, level), n_leaves) - 1
    return 2 * last_leaf - F.bit_count(last_leaf) + level


def iter_postorder_nodes(digests: Sequence[str], height: int) -> Iterator[str]:
    """Yield the input digests and their ancestors up to ``height``, in postorder."""
    stack = []
    for index, node in enumerate(digests):
        yield node
        for level in range(height):
            is_right = index >> level & 1
            if not is_right and index < len(digests) - 1:
                break
            node = hashlib.sha256(
                (stack.pop() + node if is_right else node).encode()
            ).hexdigest()
            yield node
        stack.append(node)


def _write_log(
    nodes: DataFrame, max_leaves: int, folder: str, block_levels: int
) -> tuple[DataFrame, int]:
    """Write tiers of segments until every tree is reduced to its root. Return the roots and the number of tiers."""
    for tier in count():
        blocks = nodes.groupBy(
            "tree", F.shiftright("index", block_levels).alias("block"), "n_leaves"
        )
        inputs = blocks.agg(
            F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"].alias(
                "inputs"
            )
        )
        with limit_arrow_batch_size(nodes.sparkSession):
            segments = inputs.mapInArrow(
                partial(_build_segments, tier, block_levels), SEGMENT_SCHEMA
            )
            segments = materialize_parquet(segments, join_path(folder, f"tier-{tier}"))
        nodes = segments.selectExpr(
            "tree", "n_leaves", "block AS index", "element_at(nodes, -1) AS digest"
        )
        if max_leaves <= 1 << (tier + 1) * block_levels:
            return nodes, tier + 1


def _build_segments(
    tier: int, block_levels: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            inputs = block.pop("inputs")
            height = min(
                block_levels,
                ((block["n_leaves"] - 1) >> tier * block_levels).bit_length(),
            )
            segment = {
                "n_inputs": len(inputs),
                "height": height,
                "nodes": list(iter_postorder_nodes(inputs, height)),
            }
            yield pa.RecordBatch.from_pylist([block | segment])


def _attach_proofs(
    nodes: DataFrame, tiers: Sequence[DataFrame], block_levels: int
) -> DataFrame:
    """Add ``proof``, and any extra columns of the highest tier, to the input nodes of the lowest tier.

    The upper part of the proof is joined once per segment rather than once per input, which avoids hot join keys.
    """
    segments, *upper_tiers = tiers
    if upper_tiers:
        upper_proofs = _attach_proofs(
            segments.selectExpr("tree", "block AS index"), upper_tiers, block_levels
        )
        segments = segments.join(
            upper_proofs.withColumnRenamed("index", "block"), ["tree", "block"]
        )
    steps = []
    for level in range(block_levels):
        node_index = F.shiftright(F.col("index") % 2**block_levels, level)
        sibling_index = node_index.bitwiseXOR(1)
        sibling = F.when(
            F.shiftleft(sibling_index, level) < F.col("n_inputs"),
            _node_at(F.lit(level), sibling_index),
        )
        steps.append(
            F.struct(
                sibling.alias("sibling"), (sibling_index < node_index).alias("on_left")
            )
        )
    proof = F.concat(F.slice(F.array(*steps), 1, F.col("height").cast("int")), "proof")
    joined = _salted_left_join(
        nodes.withColumn("block", F.shiftright("index", block_levels)),
        segments,
        ["tree", "block"],
    )
    return joined.withColumn("proof", proof).drop(
        "block", "n_leaves", "n_inputs", "height", "nodes"
    )


def _salt_skewed_keys(rows: DataFrame) -> DataFrame:
    """Materialize rows and, if any ``key`` is skewed, add the salt column ``strip``. Other keys get salt 0."""
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    skewed_keys = materialize(find_oversized_cells(rows, ["key"], STRIP_ROWS))
    if skewed_keys.isEmpty():
        return rows.drop("row")
    salt = F.zeroifnull(F.pmod(F.xxhash64("row"), "n_strips"))
    return (
        lookup_join(rows, skewed_keys, ["key"], "row")
        .withColumn("strip", salt)
        .drop("row", "n_strips")
    )


def _salted_left_join(
    rows: DataFrame, table: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key. If ``rows`` is salted, replicate the lookup row for each salt."""
    if "strip" in rows.columns:
        return salted_lookup_join(
            materialize(rows),
            table,
            join_keys,
            spread_by="strip",
            salts_per_partition=4,
        )
    return rows.join(table, join_keys, "left")


def _node_at(level: Column, index: Column) -> Column:
    """Look up a node's digest in a segment, which is itself the postorder log of a subtree."""
    return F.get(
        "nodes", postorder_position(level, index, F.col("n_inputs")).cast("int")
    )


def _shift_left(value: Column, times: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), times)
