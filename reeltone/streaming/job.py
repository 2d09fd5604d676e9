"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltone.session import run_concurrently, configured
from reeltone.sources.batches import BatchTables, TableSpec
from reeltone.sources.tables import Tables
from reeltone.storage import held, join_path

# Use RocksDB because deduplication keeps every id in state, which would not fit in the executor heaps.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With this format, a join needs one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class StreamJob(ABC):
    """A streaming query that reads the ``SOURCES`` tables and incrementally updates ``TABLES`` in a folder.

    After a restart, Spark replays the unfinished micro-batch with the same batch id, and the tables
    skip ids that they have already applied. Restarting a job on the same folder therefore
    never loses or double-counts data.
    """

    SOURCES: ClassVar[tuple[str, ...]] = ("review_feed",)
    TABLES: ClassVar[Mapping[str, TableSpec]]
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.tables = BatchTables(spark, folder, self.TABLES)
        self._held_for_batch = ExitStack()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the sources into one stream and apply any stateful transformations."""
        (stream,) = streams
        return stream

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows that one micro-batch adds to each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result, merged across all applied micro-batches."""

    def start(
        self, *streams: DataFrame, n_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query with one stream per source and a trigger such as ``processingTime="1 minute"``.

        ``n_partitions`` is the number of state partitions and is fixed on the first start. It defaults to the
        session's shuffle partitions.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply_batch)
            .outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", join_path(self.folder, "_checkpoint"))
        )
        partition_config = (
            {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}
        )
        # The query copies the session config on start, so the overrides can be reverted afterwards.
        with configured(self.spark, {**STATE_STORE_CONFIG, **partition_config}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame, n_partitions: int | None = None) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(
            *streams, n_partitions=n_partitions, availableNow=True
        ).awaitTermination()

    def backfill(self, reader: Tables) -> None:
        """Replay stored tables through the job in several micro-batches."""
        landing_folder = join_path(self.folder, "_landing")
        streams = run_concurrently(
            self.spark,
            [partial(reader.replay, name, landing_folder) for name in self.SOURCES],
        )
        self.catch_up(
            *streams, n_partitions=max(map(reader.partitions_for, self.SOURCES))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently write the changes from one micro-batch."""
        if str(batch_id) in self.tables.applied_batches():
            # This batch is already applied, but Spark updates its state store only if the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self._held_for_batch:
                self.tables.apply(str(batch_id), self.changes(batch_df))

    def hold(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame that :meth:`changes` reuses, keeping it until the micro-batch is applied."""
        return self._held_for_batch.enter_context(held(df))


def merge_by_sum(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for running counts that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        aggregates = (
            F.sum(name).alias(name) for name in df.columns if name not in keys
        )
        return df.groupBy(*keys).agg(*aggregates)

    return merge
