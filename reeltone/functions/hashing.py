"""Feature hashing with standard MurmurHash3 (x86, 32 bits, seed 0).

Spark's ``hash`` and ``HashingTF`` hard-code the seed to 42, so their buckets differ from those of other
feature-hashing tools. This is therefore the only text function that runs in Python, vectorized
over the distinct terms of each Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)

# MurmurHash3_x86_32 constants.
BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
STATE_INCREMENT = 0xE6546B64
FINAL_FACTORS = (0x85EBCA6B, 0xC2B2AE35)


def hash_buckets(terms: Column, n_buckets: int) -> Column:
    """Map an array of terms to bucket indices, computed as ``abs(signed hash) % n_buckets``."""

    def compute_buckets(batch: pa.Array) -> pa.Array:
        encoded = batch.flatten().dictionary_encode()
        dictionary_buckets = (
            np.abs(murmur3(encoded.dictionary).astype(np.int64)) % n_buckets
        )
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        values = dictionary_buckets.astype(np.int32)[encoded.indices.to_numpy()]
        return pa.ListArray.from_arrays(offsets, values)

    return F.arrow_udf(compute_buckets, ArrayType(IntegerType()))(terms)


def murmur3(strings: pa.Array) -> np.ndarray:
    """Return the signed 32-bit hashes of the UTF-8 bytes of non-null strings."""
    if len(strings) == 0:
        return np.zeros(0, np.int32)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    data = np.concatenate((np.frombuffer(data_buffer, np.uint8), np.zeros(4, np.uint8)))
    blocks_by_offset = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)

    state = np.zeros(len(strings), np.uint32)
    active_indices = np.flatnonzero(lengths >= 4)
    block_offset = 0
    while len(active_indices):
        mixed = state[active_indices] ^ _mix_blocks(
            blocks_by_offset[starts[active_indices] + block_offset]
        )
        state[active_indices] = _rotate_left(mixed, 13) * np.uint32(5) + np.uint32(
            STATE_INCREMENT
        )
        block_offset += 4
        active_indices = active_indices[lengths[active_indices] >= block_offset + 4]

    tail_lengths = lengths % 4
    tail_mask = ((1 << 8 * tail_lengths) - 1).astype(np.uint32)
    state ^= _mix_blocks(
        blocks_by_offset[starts + lengths - tail_lengths] & tail_mask
    ) ^ lengths.astype(np.uint32)
    state = (state ^ state >> 16) * np.uint32(FINAL_FACTORS[0])
    state = (state ^ state >> 13) * np.uint32(FINAL_FACTORS[1])
    return (state ^ state >> 16).view(np.int32)


def _mix_blocks(blocks: np.ndarray) -> np.ndarray:
    return _rotate_left(blocks * np.uint32(BLOCK_FACTORS[0]), 15) * np.uint32(
        BLOCK_FACTORS[1]
    )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (32 - bits)
