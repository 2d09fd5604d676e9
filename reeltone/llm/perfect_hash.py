"""Minimal perfect hashing using hash-and-displace: maps ``n`` fingerprints to the slots ``0..n-1``.

Fingerprints are hashed into buckets with an average size of two. Each bucket stores a pilot: a seed that maps its
fingerprints to slots without collisions or, for a singleton bucket, the bitwise complement of its slot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from reeltone.llm.batches import lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


def n_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket of each 64-bit fingerprint."""
    return _hash(fingerprints, np.array([-1]), n_buckets(n_keys))


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its bucket's pilot. Unknown fingerprints get an arbitrary valid slot."""
    return np.where(pilots < 0, ~pilots, _hash(fingerprints, pilots, n_keys))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, largest first. The seed search is vectorized across buckets of the same size."""
    n_keys = len(fingerprints)
    if not np.diff(np.sort(fingerprints)).all():
        raise ValueError("A perfect hash function needs distinct fingerprints.")
    buckets = compute_buckets(fingerprints, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=n_buckets(n_keys))
    by_bucket = fingerprints[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)
    slot_owners = np.zeros(n_keys, np.int64)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        seeds = count()
        while len(pending):
            pilots[pending] = next(seeds)
            slots = compute_slots(
                by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            owner_ids = np.arange(len(candidates) * size).reshape(-1, size)
            slot_owners[slots[candidates]] = owner_ids
            assigned = candidates[
                (slot_owners[slots[candidates]] == owner_ids).all(axis=1)
            ]
            is_free[slots[assigned]] = False
            pending = np.delete(pending, assigned)
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


def _hash(fingerprints: np.ndarray, seeds: np.ndarray, modulus: int) -> np.ndarray:
    increment, first_multiplier, second_multiplier = SPLITMIX
    state = fingerprints.astype(np.uint64) + seeds.astype(np.uint64) * increment
    state = (state ^ (state >> 30)) * first_multiplier
    state = (state ^ (state >> 27)) * second_multiplier
    return ((state ^ (state >> 31)) % np.uint64(modulus)).astype(np.int64)
