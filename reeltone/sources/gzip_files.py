"""Decompress gzip files once up front so their contents can be processed in parallel."""

from __future__ import annotations

import gzip
import shutil
import zlib
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession

from reeltone import files
from reeltone.session import register_pickle_by_value, create_local_df

register_pickle_by_value(__name__)

# File sizes vary, so use several tasks per core to balance the load.
TASKS_PER_CORE = 4


def decompress_files(
    spark: SparkSession, sources: Mapping[str, str], folder: str
) -> set[str]:
    """Decompress each gzip file into ``folder``, named by its key in ``sources``. Return the keys of corrupt files.

    Gzip is not splittable, so each file is decompressed by a single task, in constant memory and with no other
    processing. A file that is truncated or fails its checksum leaves no output.
    """
    rows = ({"name": name, "uri": uri} for name, uri in sources.items())
    files_df = create_local_df(spark, rows, "name string, uri string")
    tasks_df = files_df.repartition(
        min(len(sources), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    return {
        row.name
        for row in tasks_df.mapInArrow(
            partial(_decompress_partition, folder), "name string"
        ).collect()
    }


def _decompress_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            target_path = files.join_path(folder, file["name"])
            try:
                with files.open_file(file["uri"]) as compressed, files.published(
                    target_path
                ) as output:
                    shutil.copyfileobj(
                        gzip.GzipFile(fileobj=compressed, mode="rb"),
                        output,
                        files.BUFFER_BYTES,
                    )
            except (gzip.BadGzipFile, EOFError, zlib.error):
                yield pa.record_batch({"name": [file["name"]]})
