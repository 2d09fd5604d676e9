"""Serialization, aggregation and smoothing of sorted n-gram counts within a task.

An n-gram is encoded as one integer key, with ``ID_BITS`` per word id. The predicted word is in the lowest bits and its
context is above it. A trigram's middle word is in the highest bits, so sorting groups n-grams by shard.

Only frequent words have ids that fit in ``ID_BITS``. A rare word's id is its hash, made negative. An n-gram containing
a rare word is also keyed by a negative hash, and its word ids are stored alongside it in :class:`RareNgramWordIds`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from reeltone.llm.batches import run_starts

ID_BITS = 21
ID_MASK = 2**ID_BITS - 1
MERGE_ROWS = 2**20

SIGN_BIT = np.int64(-(2**63))

# Odd multiplier with well-distributed bits, used to combine word hashes into a trigram hash.
HASH_MIXER = np.uint64(0x9E3779B97F4A7C15)

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

Counts = tuple[np.ndarray, np.ndarray]
WordIds = tuple[np.ndarray, np.ndarray, np.ndarray]


class CountStats(NamedTuple):
    """Counts of counts for frequencies 1 to 4, plus the number of n-grams and the sum of their counts."""

    n_once: int
    n_twice: int
    n_thrice: int
    n_four_times: int
    n_grams: int
    total: int

    @classmethod
    def of(cls, counts: np.ndarray) -> CountStats:
        """Compute the statistics of an array of counts. They are additive across shards."""
        return cls(
            *(int(np.count_nonzero(counts == count)) for count in range(1, 5)),
            len(counts),
            int(counts.sum()),
        )

    def withheld(self, discounts: np.ndarray) -> float:
        """Return the total count mass removed by discounting."""
        return float(
            discounts[1:]
            @ [self.n_once, self.n_twice, self.n_grams - self.n_once - self.n_twice]
        )


class RareNgramWordIds(NamedTuple):
    """Sorted keys of the n-grams that contain a rare word, and their word ids as a ``(3, n)`` array."""

    keys: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(
        cls, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> RareNgramWordIds:
        """Build the lookup for n-grams whose word ids cannot be decoded from their keys."""
        rare_indices = np.flatnonzero((first | middle | last) < 0)
        ids = np.stack([first[rare_indices], middle[rare_indices], last[rare_indices]])
        keys, unique_indices = np.unique(trigram_keys(*ids), return_index=True)
        return cls(keys, ids[:, unique_indices])

    def of_rare(self, keys: np.ndarray) -> np.ndarray:
        """Return the word ids for the negative (hashed) entries of ``keys``."""
        return self.ids[:, np.searchsorted(self.keys, keys[keys < 0])]


class Ngrams(NamedTuple):
    """Sorted n-gram keys, a small integer value for each, and the word ids of the hashed keys (``spellings``)."""

    keys: np.ndarray
    values: np.ndarray
    spellings: RareNgramWordIds

    @classmethod
    def counted(cls, first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> Ngrams:
        """Count n-grams from arrays of word ids."""
        return cls(
            *np.unique(trigram_keys(first, middle, last), return_counts=True),
            RareNgramWordIds.of(first, middle, last),
        )

    @classmethod
    def added_up(cls, chunks: Iterable[Ngrams]) -> Ngrams:
        """Sum counts with :func:`sum_by_key`, preserving the word ids of hashed keys."""
        ids = [np.empty((3, 0), np.int64)]

        def iter_counts() -> Iterator[Counts]:
            for chunk in chunks:
                ids.append(chunk.spellings.ids)
                yield chunk.keys, chunk.values

        return cls(*sum_by_key(iter_counts()), RareNgramWordIds.of(*np.hstack(ids)))

    def words(self) -> WordIds:
        """Decode the keys into word ids. Inverse of :func:`trigram_keys`."""
        word_ids = (
            self.keys >> ID_BITS & ID_MASK,
            self.keys >> 2 * ID_BITS,
            self.keys & ID_MASK,
        )
        for ids, rare_ids in zip(word_ids, self.spellings.of_rare(self.keys)):
            ids[: len(rare_ids)] = rare_ids
        return word_ids

    def packed(self) -> bytes:
        """Serialize with :func:`pack_counts` and append the word ids of hashed keys."""
        packed_counts = pack_counts(self.keys, self.values)
        ids = self.spellings.of_rare(self.keys).astype("<i8")
        return (
            len(packed_counts).to_bytes(8, "little")
            + packed_counts
            + zstandard.compress(ids.tobytes(), 1)
        )

    @classmethod
    def unpacked(cls, packed: bytes) -> Ngrams:
        """Deserialize the output of :meth:`packed`."""
        counts_end = 8 + int.from_bytes(packed[:8], "little")
        ids = np.frombuffer(zstandard.decompress(packed[counts_end:]), "<i8").reshape(
            3, -1
        )
        return cls(*unpack_counts(packed[8:counts_end]), RareNgramWordIds.of(*ids))


def trigram_keys(first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Encode 64-bit word ids as trigram keys."""
    keys = (middle << 2 * ID_BITS) | (first << ID_BITS) | last
    rare_indices = np.flatnonzero((first | middle | last) < 0)
    hashes = np.zeros(len(rare_indices), np.uint64)
    for ids in (first, middle, last):
        hashes = (hashes + ids[rare_indices].view(np.uint64)) * HASH_MIXER
        hashes = (hashes ^ hashes >> 32) * HASH_MIXER
    keys[rare_indices] = hashes.view(np.int64) | SIGN_BIT
    return keys


def context_keys(first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return each n-gram's context key, shared by all n-grams that differ only in the predicted word."""
    return trigram_keys(first, middle, np.zeros_like(last))


def drop_first_word(first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> WordIds:
    """Drop the first word of each trigram or bigram."""
    return middle, np.zeros_like(first), last


def pack_counts(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Compress sorted keys and their small integer values to a few bytes per pair.

    Keys are delta-encoded. Both arrays are split into byte planes, and each plane is compressed in its own block.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj(16 * len(keys))
    blocks = []
    for column in (np.diff(keys, prepend=0), values):
        for plane in column.astype("<i8").view(np.uint8).reshape(-1, 8).T:
            blocks += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*blocks, compressor.flush()])


def unpack_counts(packed: bytes) -> Counts:
    """Deserialize the output of :func:`pack_counts`."""
    columns = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(2, 8, -1)
    deltas, values = (
        np.stack(planes, axis=1).view("<i8").ravel() for planes in columns
    )
    return np.cumsum(deltas, out=deltas), values


def sum_by_key(chunks: Iterable[Counts]) -> Counts:
    """Sum a stream of counts by key, using little more memory than the result. Output keys are sorted."""
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    n_unmerged = 0
    for chunk in chunks:
        buffer.append(chunk)
        n_unmerged += len(chunk[0])
        if n_unmerged > max(MERGE_ROWS, len(buffer[0][0])):
            buffer, n_unmerged = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


def _merge_counts(chunks: list[Counts]) -> Counts:
    """Sum counts by key. Clears ``chunks`` in place to avoid holding two copies in memory."""
    keys, counts = map(np.concatenate, zip(*chunks))
    chunks.clear()
    counts = counts[np.argsort(keys)]
    keys.sort()
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray | None:
    """Estimate Chen and Goodman's discounts for counts of 0, 1, 2 and 3+. Return None if there is no valid estimate."""
    if not all(counts_of_counts):
        return None
    n = np.array(counts_of_counts, float)
    count = np.arange(1, 4)
    discounts = count - (count + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.array([0, *discounts]) if (discounts > 0).all() else None


class SmoothedNgrams:
    """One order of an interpolated n-gram model. The counts must be complete for every context they include.

    All unigrams share a single context, so a shard of unigrams also needs ``global_stats``.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        discounts: np.ndarray,
        global_stats: CountStats | None = None,
    ) -> None:
        contexts = context_keys(*ngrams.words())
        context_order = (
            np.argsort(contexts, kind="stable")
            if len(ngrams.spellings.keys)
            else slice(None)
        )
        contexts = contexts[context_order]
        counts = ngrams.values[context_order]
        starts = run_starts(contexts)
        ngram_discounts = discounts.astype(np.float32).take(counts, mode="clip")
        totals = np.add.reduceat(counts, starts).astype(np.float32)
        backoff_mass = np.add.reduceat(ngram_discounts, starts)
        if global_stats and global_stats.n_grams > len(counts):
            totals[:], backoff_mass[:] = global_stats.total, global_stats.withheld(
                discounts
            )
        self._keys = ngrams.keys
        self._contexts = contexts[starts]
        self._spare = backoff_mass / totals
        self._own = np.empty(len(counts), np.float32)
        context_sizes = np.diff(starts, append=len(counts))
        self._own[context_order] = (
            counts.astype(np.float32) - ngram_discounts
        ) / np.repeat(totals, context_sizes)

    def shares(self, word_ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight for the lower order."""
        discounted_probs = lookup_sorted(
            self._keys, self._own, trigram_keys(*word_ids), 0.0
        )
        return discounted_probs, lookup_sorted(
            self._contexts, self._spare, context_keys(*word_ids), 1.0
        )


def lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    """Look up the values of ``query_keys`` in the sorted ``keys``, using ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
