"""Task-side text processing on Arrow batches, handling each distinct word once with bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
MAX_CACHE_BYTES = 48 * 2**20

ID_LIST_TYPE = pa.list_(pa.int32())


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of a text column. Individual texts are never split."""
    release_memory()
    for batch in batches:
        for batch_slice in slice_batch(batch, column, slice_bytes):
            yield batch_slice
            release_memory()


def slice_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries, about every ``slice_bytes`` of a text or binary column."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    return (
        batch.slice(start, end - start)
        for start, end in runs(np.cumsum(sizes) // slice_bytes)
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks, and allocators would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end of each run of equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``i`` is ``distinct[uses[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_positions = np.flatnonzero(
        indices == pc.index(encoded.dictionary, "").as_py()
    )
    return WordBatch(
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


class WordEncoder:
    """Encodes texts by concatenating the token ids of their words, caching recently encoded words.

    New entries are appended as a chunk, so the cache is never copied or duplicated in memory.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        cache_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._forget()

    def __call__(self, words: WordBatch) -> pa.ListArray:
        if self._memory.nbytes > self._cache_bytes:
            self._forget()
        distinct = words.distinct.cast(pa.string())
        # Build the hash table on the batch's words and probe it with the cached words to keep it small.
        matches = pc.index_in(self._memory["word"], distinct)
        positions = np.full(len(distinct), -1, np.int32)
        ids = self._memory["ids"].filter(matches.is_valid()).combine_chunks()
        positions[matches.drop_null().to_numpy()] = np.arange(len(ids))
        misses = np.flatnonzero(positions < 0)
        if len(misses):
            positions[misses] = len(ids) + np.arange(len(misses))
            new_entries = pa.table(
                {
                    "word": distinct.take(misses),
                    "ids": self._encode_words(distinct.take(misses)),
                }
            )
            self._memory = pa.concat_tables([self._memory, new_entries])
            ids = pa.concat_arrays([ids, *new_entries["ids"].chunks])
        ids_per_word = ids.take(positions[words.uses])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _forget(self) -> None:
        self._memory = pa.schema(
            {"word": pa.string(), "ids": ID_LIST_TYPE}
        ).empty_table()
