"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    contract_edge_stream,
)
from reeltone.llm.frames import (
    assign_self_join_tiles,
    find_oversized_cells,
    lookup_join,
    salted_lookup_join,
    limit_arrow_batch_size,
    text_or_empty,
)
from reeltone.storage import materialize, materialize_with_totals

BITS = 64
SEED = 42
SHINGLES_PER_STEP = 2**15

# More blocks produce more bucket keys per fingerprint, but each key is more selective. That is worth the
# cost once random collisions would put more than this many rows in a bucket.
CHANCE_BUCKET_ROWS = 64
MAX_MATCHING_BLOCKS = 6

# Buckets are self-joined in tiles of two strips. A bucket with more than MAX_STRIPS strips is split further.
STRIP_ROWS = 512
MAX_STRIPS = 16
BUCKET = ["mask", "bits"]


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id`` and ``kept`` flag for each document id.

    Two fingerprints match if their Hamming distance is at most ``max_distance``. Each connected component is
    identified by its smallest id, which is the document kept. No match is missed: identical fingerprints share
    a node, oversized buckets are split on their remaining bits, and each tile emits one edge per node.

    Texts are never truncated. Null, empty and blank texts get fingerprint 0, which is matched like any other.
    Rows with a null id are dropped. Rows with the same id are treated as one document with their minimum
    fingerprint. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= BITS // 4:
        raise ValueError(
            f"Shingles need a word or more, and the distance must be 0 to {BITS // 4} bits."
        )
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    ).dropna()
    hashed = texts.mapInArrow(
        partial(_fingerprint_texts, shingle_words), "id long, fingerprint long"
    )
    with limit_arrow_batch_size(documents.sparkSession):
        fingerprints = materialize(
            hashed.groupBy("id").agg(F.min("fingerprint").alias("fingerprint"))
        )
    nodes, (n_nodes,) = materialize_with_totals(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("node")), F.count("*")
    )
    roots = connected_components(
        _find_edges(
            nodes, build_block_masks(n_nodes, max_distance), max_distance, strip_rows
        )
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return salted_lookup_join(
        fingerprints, components, ["fingerprint"], spread_by="id"
    ).select(
        F.col("id").alias(id_column),
        "fingerprint",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise strict majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A short text forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(digests, SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints are equal under at least one mask.

    When split into ``max_distance + k`` blocks, matching fingerprints agree on at least ``k`` blocks. Each
    combination of ``k`` blocks gets a mask, and ``k`` grows with the corpus to keep random collisions rare.
    """
    for n_matching in range(2, MAX_MATCHING_BLOCKS + 1):
        n_blocks = max_distance + n_matching
        if n_fingerprints <= CHANCE_BUCKET_ROWS * 2 ** (BITS * n_matching / n_blocks):
            break
    boundaries = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_edges(
    nodes: DataFrame, masks: list[int], max_distance: int, strip_rows: int
) -> DataFrame:
    """Self-join fingerprints within each bucket and filter the candidate pairs by Hamming distance."""
    bucketed = _assign_buckets(nodes, F.lit(masks).cast("array<long>"))
    final_buckets = []
    needs_split = (F.zeroifnull("n_strips") > MAX_STRIPS) & (
        F.bit_count("mask") + max_distance < BITS
    )
    while True:
        bucket_sizes = materialize(find_oversized_cells(bucketed, BUCKET, strip_rows))
        with_sizes = lookup_join(bucketed, bucket_sizes, BUCKET, spread_by="node")
        final_buckets.append(with_sizes.filter(~needs_split))
        if bucket_sizes.filter(needs_split).isEmpty():
            break
        bucketed = materialize(
            _assign_buckets(
                with_sizes.filter(needs_split),
                _finer_masks(F.col("mask"), max_distance),
            )
        )
    tiles = (
        assign_self_join_tiles(
            reduce(lambda left, right: left.unionByName(right), final_buckets), "node"
        )
        .repartition(*BUCKET, "tile")
        .groupBy(*BUCKET, "tile")
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
    )
    candidates = tiles.filter(F.size("members") > 1).select("members")
    return candidates.mapInArrow(partial(_find_tile_edges, max_distance), EDGE_SCHEMA)


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    exploded = nodes.select("node", "fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _finer_masks(mask: Column, max_distance: int) -> Column:
    """Split the bits outside ``mask`` into ``max_distance + 1`` blocks and return one extended mask per block."""
    n_blocks = max_distance + 1
    bits = F.expr(f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))")
    free_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block_index: Column) -> Column:
        block = F.filter(free_bits, lambda _, i: i % n_blocks == block_index)
        return F.aggregate(block, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), extend_mask)


def _fingerprint_texts(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield pa.record_batch([batch["id"], fingerprints], ["id", "fingerprint"])


def _find_tile_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        star_edges = contract_edge_stream(
            _find_close_pairs(batch["members"], max_distance)
        )
        yield pa.record_batch(list(star_edges), ["node", "root"])


def _find_close_pairs(tiles: pa.ListArray, max_distance: int) -> Iterator[Edges]:
    """Yield the matching pairs in each tile, vectorized across tiles by comparing members at offset 1, 2, etc."""
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    nodes = members.field("node").to_numpy()
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(nodes))
    for offset in count(1):
        left = left[left + offset < tile_ends[left]]
        if not len(left):
            return
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        yield nodes[matches], nodes[matches + offset]
