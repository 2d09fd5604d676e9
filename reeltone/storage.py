"""Shared storage for intermediate results, and file system utilities for jobs.

Paths go through the Hadoop FileSystem API, so they may refer to HDFS, an object store or a local disk.
This module never deletes a caller-supplied path, only the scratch folders and checkpoints that it creates.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reeltone.session import configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StoredSize(NamedTuple):
    """The total size in bytes and the number of files at a path."""

    n_bytes: int
    n_files: int


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode the setting is optional
    and defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="reeltone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path in shared storage for the outputs of one run."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


class ScratchFolder(AbstractContextManager):
    """A uniquely named temporary folder in ``parent``, deleted by :meth:`remove` or on exiting a ``with`` block."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")

    @property
    def path(self) -> str:
        """The folder's path. The folder itself is created on the first write."""
        return self._path

    def remove(self) -> None:
        """Delete the folder and its contents."""
        _remove(self._spark, self._path)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_: object) -> None:
        self.remove()


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a new scratch folder in shared storage."""
    return ScratchFolder(spark, shared_folder(spark), "scratch")


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark cleans up each job's shuffle files as soon as the job ends."""
    return configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so that later steps survive executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_totals(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``frame``, and compute aggregates over all its rows in the same pass.

    The aggregates are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metrics = (
        aggregate.alias(f"total_{index}") for index, aggregate in enumerate(aggregates)
    )
    return materialize(frame.observe(observation, *metrics)), list(
        observation.get.values()
    )


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``frame`` and delete the checkpoint on exit. Dependent actions must finish inside the block."""
    with _checkpoint_cleanup(materialize(frame)) as checkpointed_df:
        yield checkpointed_df


@contextmanager
def held_with_totals(
    frame: DataFrame, *aggregates: Column
) -> Iterator[tuple[DataFrame, list]]:
    """Like :func:`materialize_with_totals`, but delete the checkpoint on exit."""
    checkpointed_df, totals = materialize_with_totals(frame, *aggregates)
    with _checkpoint_cleanup(checkpointed_df):
        yield checkpointed_df, totals


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the absolute, percent-encoded URI that Spark uses in file listings."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, an empty list for a missing path, or the file name for a file."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.rpartition("/")[2] for path in _paths_to_strings(spark, paths))


def input_files(frame: DataFrame) -> list[str]:
    """Return the same paths as ``inputFiles``, without a JVM call per file."""
    return _paths_to_strings(frame.sparkSession, frame._jdf.inputFiles())


def stored_size(spark: SparkSession, path: str) -> StoredSize:
    """Return the total size and file count of a file, or of everything under a folder."""
    fs, hadoop_path = _locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StoredSize(summary.getLength(), summary.getFileCount())


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


@contextmanager
def _checkpoint_cleanup(stored: DataFrame) -> Iterator[DataFrame]:
    """Delete the checkpoint on exit. Spark's own cleanup is opt-in and runs only after garbage collection."""
    path = stored._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    try:
        yield stored
    finally:
        _remove(stored.sparkSession, path)


def _paths_to_strings(spark: SparkSession, paths) -> list[str]:
    """Fetch a JVM array of paths in a single transfer, delimited by NUL, which no path can contain."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def _remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
