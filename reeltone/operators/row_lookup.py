"""Arrow helpers for looking up batches of words in a broadcast model or dictionary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Token processing needs dozens of times the input size in memory, and workers retain their peak allocation.
SLICE_BYTES = 2**21


def slice_batch(rows: Rows) -> Iterator[Rows]:
    """Split a batch into row slices averaging ``SLICE_BYTES``. An empty batch yields one empty slice."""
    rows_per_slice = max(1, len(rows) * SLICE_BYTES // max(rows.nbytes, 1))
    return (
        rows.slice(start, rows_per_slice)
        for start in range(0, max(len(rows), 1), rows_per_slice)
    )


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that calls it per :func:`slice_batch` slice, regardless of Spark's batch size."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                func(pa.concat_arrays([batch_slice]))
                for batch_slice in slice_batch(batch)
            ]
        )
        pa.default_memory_pool().release_unused()
        return results

    return apply_to_slices


def find_key_indices(words: pa.Array, keys: pa.ChunkedArray) -> pa.Array:
    """Return each word's index in the distinct ``keys``, or null if the word is missing or null.

    The hash table is built on the smaller side, so a small batch (e.g. in streaming) avoids building one
    for a large model.
    """
    if len(keys) <= len(words):
        return pc.index_in(words, keys, skip_nulls=True)
    encoded = words.dictionary_encode()
    matches = pc.index_in(keys, encoded.dictionary)
    key_indices = np.full(len(encoded.dictionary), -1, np.int32)
    key_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return pa.array(key_indices, mask=key_indices < 0).take(encoded.indices)
