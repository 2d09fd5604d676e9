"""Incrementally updated Parquet tables with exactly-once batch commits.

A batch writes one new folder per table and then a commit marker, which makes them all visible
atomically. Uncommitted data is never read, and a committed batch is never applied again. The cost
of an update therefore scales with the size of the batch, not the size of the table.

To keep reads cheap, every 32 batches are compacted into one folder, every 32 of those into
another, and so on. After a million batches there are about a hundred folders to read, and no row
has been rewritten more than four times.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltone import storage
from reeltone.session import run_concurrently, create_local_df

# Commit markers are stored in numbered subfolders. A full subfolder is immutable, so its listing is cached.
MARKER_FOLDER = "_commits"
MARKERS_PER_FOLDER = 500

FOLDERS_PER_COMPACTION = 32


class TableSpec(NamedTuple):
    """A table's schema and, unless it is append-only, a function that merges rows with the same key.

    ``merge`` must preserve the schema and be commutative and associative.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None


class _Commit(NamedTuple):
    """Names a commit's marker and data folders. A commit adds a ``batch`` or compacts the last ``n_compacted``."""

    number: int
    attempt: str
    n_compacted: int
    batch: str

    @classmethod
    def named(cls, name: str) -> _Commit:
        commit_number, attempt_id, n_compacted, batch_name = name.split("_", 3)
        return cls(int(commit_number), attempt_id, int(n_compacted), batch_name)

    @property
    def name(self) -> str:
        return f"{self.number:010d}_{self.attempt}_{self.n_compacted}_{self.batch}"


class BatchTables:
    """A group of tables under one folder, updated atomically by a single writer."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, TableSpec]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._tables = tables
        self._in_full_folders: list[_Commit] = []

    def applied_batches(self) -> list[str]:
        """Return the names of the applied batches, oldest first."""
        return [commit.batch for commit in self._commits() if not commit.n_compacted]

    def apply(self, batch_name: str, changes: Mapping[str, DataFrame]) -> None:
        """Append a batch's rows to every table, unless a batch with this name was already applied."""
        applied = self.applied_batches()
        if batch_name in applied:
            return
        self._commit(changes, batch_name)
        n_commits_at_level = len(applied) + 1
        while n_commits_at_level % FOLDERS_PER_COMPACTION == 0:
            to_compact = self._current()[-FOLDERS_PER_COMPACTION:]
            self._commit(
                {name: self._read(name, to_compact) for name in self._tables},
                n_compacted=len(to_compact),
            )
            n_commits_at_level //= FOLDERS_PER_COMPACTION

    def read(self, name: str) -> DataFrame:
        """Return a table as of the last applied batch."""
        return self._read(name, self._current())

    def _read(self, name: str, commits: list[_Commit]) -> DataFrame:
        schema, merge = self._tables[name]
        if not commits:
            return create_local_df(self._spark, [], schema)
        folders = [
            storage.join_path(self._folder, name, commit.name) for commit in commits
        ]
        df = self._spark.read.schema(schema).parquet(*folders)
        return merge(df) if merge else df

    def _commit(
        self,
        changes: Mapping[str, DataFrame],
        batch_name: str = "",
        n_compacted: int = 0,
    ) -> None:
        commit = _Commit(
            len(self._commits()), uuid.uuid4().hex[:12], n_compacted, batch_name
        )

        def write_changes(name: str) -> None:
            df = changes[name].to(StructType.fromDDL(self._tables[name].schema))
            df.write.parquet(storage.join_path(self._folder, name, commit.name))

        run_concurrently(
            self._spark, [partial(write_changes, name) for name in self._tables]
        )
        storage.create_marker(
            self._spark,
            storage.join_path(self._marker_folder(commit.number), commit.name),
        )

    def _current(self) -> list[_Commit]:
        """Return the commits that have not been superseded by a compaction."""
        active_commits: list[_Commit] = []
        for commit in self._commits():
            active_commits[len(active_commits) - commit.n_compacted :] = [commit]
        return active_commits

    def _commits(self) -> list[_Commit]:
        commits = self._in_full_folders
        while True:
            marker_names = storage.list_names(
                self._spark, self._marker_folder(len(commits))
            )
            commits = [*commits, *map(_Commit.named, marker_names)]
            if len(marker_names) < MARKERS_PER_FOLDER:
                return commits
            self._in_full_folders = commits

    def _marker_folder(self, commit_number: int) -> str:
        return storage.join_path(
            self._folder, MARKER_FOLDER, str(commit_number // MARKERS_PER_FOLDER)
        )
