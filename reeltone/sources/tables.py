"""Read a folder of Parquet tables, each stored as a file or folder named ``<name>.parquet``."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone import storage
from reeltone.operators.context_lemmas import CONTEXT_SCHEMA
from reeltone.operators.language import Language
from reeltone.sources.outputs import write_table
from reeltone.storage import StoredSize

SCHEMAS = {
    "train_reviews": "review_id long, review string, sentiment string, title_id long",
    "test_reviews": "review_id long, review string, sentiment string, title_id long",
    "review_feed": (
        "event_id long, review_id long, title_id long, platform string, "
        "posted_at timestamp, received_at timestamp, review string"
    ),
    "feed_labels": "review_id long, sentiment string, labelled_at timestamp",
    "review_files": "file_id long, file_name string, content string",
    "stop_words": "word string, list_name string",
    "lexicon_lemmas": "lemma string, word_class string",
    "irregular_forms": "form string, word_class string, lemma string",
    "token_tags": "token string, tag string",
    "saved_models": (
        "classifier string, intercept double, cleaner string, stop_words array<string>, "
        "vectorizer string, loss_weight double, model_name string"
    ),
    "model_terms": "term string, idf double, coef double, model_name string",
    "model_contexts": f"{CONTEXT_SCHEMA}, model_name string",
}

# Batch jobs validate the columns of these tables, and an explicit schema would mask a missing column.
READ_AS_STORED = ("train_reviews", "test_reviews")

# Text processing costs far more per byte than scanning. Below this size per core, a table has too few
# row groups to use all cores, and is cheap to shuffle.
SPREAD_BELOW_BYTES_PER_CORE = 16 * 2**20

# File size bounds used when splitting a table for replay as a stream.
MIN_REPLAY_FILE_BYTES = 2**18
MAX_REPLAY_FILE_BYTES = 2**27

# Cap the micro-batch size regardless of the backlog, so that an interruption loses little work.
MAX_BATCH_FILES_PER_CORE = 4


class Tables:
    """Reads the tables in a folder by name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return storage.join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        reader = self.spark.read
        if name in SCHEMAS and name not in READ_AS_STORED:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def read_texts(self, name: str, id_column: str | None = "review_id") -> DataFrame:
        """Read a table for text processing, distributed across all cores by :func:`spread`."""
        return spread(self.read(name), self.size(name), id_column)

    def size(self, name: str) -> StoredSize:
        """Return the stored size of a table."""
        return storage.stored_size(self.spark, self.path(name))

    @cached_property
    def language(self) -> Language:
        """The stop word lists and lexicon stored in this folder."""
        return Language(self.read)

    def watch(self, name: str) -> DataFrame:
        """Stream the files that land in a table's folder, starting with the existing ones."""
        return self._stream(name, self.path(name))

    def replay(self, name: str, landing_folder: str, n_batches: int = 3) -> DataFrame:
        """Replay a stored table as a stream of about ``n_batches`` micro-batches, e.g. for a backfill.

        A table with enough files is streamed in place. Otherwise it is first repartitioned into
        ``landing_folder``. This happens only once, so that a restarted stream sees the same files.
        """
        source, n_files = self.path(name), self.size(name).n_files
        if n_files < max(n_batches, 2):
            source = storage.join_path(landing_folder, name)
            if not storage.exists(self.spark, storage.join_path(source, "_SUCCESS")):
                n_partitions = n_batches * self._files_per_batch(
                    self.size(name).n_bytes / n_batches
                )
                write_table(self.read(name).repartition(n_partitions), source)
            n_files = sum(
                file.startswith("part-")
                for file in storage.list_names(self.spark, source)
            )
        return self._stream(name, source, math.ceil(n_files / n_batches))

    def partitions_for(self, name: str) -> int:
        """Return the partition count for streaming a table: one per core, or a few per core if it is large."""
        partitions_by_size = math.ceil(self.size(name).n_bytes / MAX_REPLAY_FILE_BYTES)
        return min(
            max(self._cores, partitions_by_size), self._cores * MAX_BATCH_FILES_PER_CORE
        )

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _stream(
        self, name: str, folder: str, files_per_batch: float = math.inf
    ) -> DataFrame:
        max_files = min(files_per_batch, self._cores * MAX_BATCH_FILES_PER_CORE)
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files)
            .parquet(folder)
        )

    def _files_per_batch(self, batch_bytes: float) -> int:
        files_for_parallelism = min(
            self._cores, math.ceil(batch_bytes / MIN_REPLAY_FILE_BYTES)
        )
        return max(
            1, files_for_parallelism, math.ceil(batch_bytes / MAX_REPLAY_FILE_BYTES)
        )


def spread(table: DataFrame, size: StoredSize, id_column: str | None) -> DataFrame:
    """Repartition a stored table across all cores, unless its scan already has enough parallelism.

    Rows are partitioned by their unique id, if present, so that later per-row steps avoid a shuffle.
    """
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    is_large = size.n_bytes >= n_cores * SPREAD_BELOW_BYTES_PER_CORE
    if is_large and (
        size.n_files > n_cores or _count_nonempty_partitions(table) >= n_cores
    ):
        return table
    return (
        table.repartition(n_cores, id_column)
        if id_column in table.columns
        else table.repartition(n_cores)
    )


def _count_nonempty_partitions(table: DataFrame) -> int:
    """Count the partitions that contain rows. Files split only at row groups, and even large ones may have few."""
    return table.select(F.spark_partition_id()).distinct().count()
