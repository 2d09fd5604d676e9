"""Deduplicate redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Keep one arbitrary row per ``key``. Rows with the same key are assumed to be exact duplicates.

    Only the keys are stored in state. They never expire, since a duplicate may arrive at any time. Unlike
    batch deduplication, Spark's streaming deduplication shuffles every duplicate, so each Arrow batch is
    deduplicated locally first. Otherwise a burst of redeliveries would skew the load onto one task.
    """
    locally_deduplicated_df = stream.mapInArrow(
        partial(_deduplicate_batches, key=list(key)), stream.schema
    )
    return locally_deduplicated_df.dropDuplicates(list(key))


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(key)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())
