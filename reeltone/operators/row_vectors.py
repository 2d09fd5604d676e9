"""Shuffle-free vectorization for vocabularies whose measured size is small enough to broadcast.

A join needs one row per vector entry, and Spark has to sort them all to reassemble the vectors. Here each task
looks up the terms in a broadcast copy of the vocabulary instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reeltone.operators.row_lookup import find_key_indices, slice_batch
from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)

VECTOR_SCHEMA = "indices array<int>, weights array<double>"


class Weighting(NamedTuple):
    """Options for converting term counts to weights: sublinear TF, IDF and L2 normalization."""

    sublinear: bool
    use_idf: bool
    unit_length: bool


def encode(
    terms_df: DataFrame, vocab_df: DataFrame | None, weighting: Weighting
) -> DataFrame:
    """Replace ``terms`` with ``indices`` and ``weights``. Without a vocabulary, terms are used directly as indices."""
    vocab_bc = None
    if vocab_df is not None:
        vocab_bc = terms_df.sparkSession.sparkContext.broadcast(
            vocab_df.select("term", "term_index", "idf").toArrow()
        )
    schema = StructType(
        [*terms_df.drop("terms").schema, *StructType.fromDDL(VECTOR_SCHEMA)]
    )
    return terms_df.mapInArrow(partial(_encode_batches, vocab_bc, weighting), schema)


def _encode_batches(
    shared: Broadcast | None, weighting: Weighting, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_batch(batch):
            indices, weights = _build_sparse_vectors(
                rows["terms"], shared.value if shared else None, weighting
            )
            passthrough = rows.drop_columns("terms")
            yield pa.record_batch(
                [*passthrough.columns, indices, weights],
                [*passthrough.column_names, "indices", "weights"],
            )


def _build_sparse_vectors(
    term_lists: pa.ListArray, vocab: pa.Table | None, weighting: Weighting
) -> list[pa.ListArray]:
    term_indices = (
        term_lists.flatten()
        if vocab is None
        else find_key_indices(term_lists.flatten(), vocab["term"])
    )
    row_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().fill_null(0).to_numpy()
    )
    row_indices = row_indices[term_indices.is_valid().to_numpy(zero_copy_only=False)]
    packed_keys, term_counts = np.unique(
        row_indices << 32 | term_indices.drop_null().to_numpy(), return_counts=True
    )
    row_indices, indices = packed_keys >> 32, packed_keys & 2**32 - 1
    weights = (
        1 + np.log(term_counts) if weighting.sublinear else term_counts.astype(float)
    )
    if vocab is not None:
        if weighting.use_idf:
            weights *= vocab["idf"].to_numpy()[indices]
        indices = vocab["term_index"].to_numpy()[indices]
    if weighting.unit_length:
        weights /= np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]
    offsets = np.searchsorted(row_indices, np.arange(len(term_lists) + 1))
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (indices.astype(np.int32), weights)
    ]
