"""Crash-safe output writers. A rerun replaces the existing output without deleting previous versions.

A rerun writes to a staging folder next to the existing output. If the write fails or yields the same rows, the staged
files are discarded. Otherwise two renames swap it in: the existing output moves to the sibling ``_replaced`` folder,
then the staged one to the output path. Both folders share a version ID, so a restart that finds both but no output
knows the staged data is complete and finishes the swap. This requires a file system with atomic folder renames.
"""

from __future__ import annotations

import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone import storage
from reeltone.session import run_concurrently

logger = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"
STAGED_PREFIX = "_staged-"
VERSION_PATTERN = re.compile(r"(?P<output>.+)-\d{8}T\d{12}-[0-9a-f]{32}")

# Spark config key for the maximum number of replaced versions per output. At the limit, further overwrites fail.
MAX_KEPT_VERSIONS_KEY = "spark.reeltone.maxKeptVersions"

# RFC 4180 quoting. Spark's defaults escape with backslashes, trim padding and split on line breaks.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table partitioned by ``partition_by``, and read it back."""
    spark = frame.sparkSession
    _publish(
        spark,
        path,
        frame.write.partitionBy(*partition_by).parquet,
        {"format": "parquet"},
    )
    return spark.read.schema(frame.schema).parquet(path).to(frame.schema.toNullable())


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header, and read them back. Empty strings are read back as null."""
    spark = frame.sparkSession
    _publish(
        spark,
        path,
        frame.write.options(**CSV_DIALECT, quoteAll=True).csv,
        {"format": "csv", **CSV_DIALECT},
    )
    return spark.read.schema(frame.schema).options(**CSV_DIALECT).csv(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a short, one-column report as a single text file."""
    _publish(
        lines.sparkSession,
        path,
        lines.coalesce(1).write.text,
        {"format": "text", "wholetext": True},
    )


def safe_folder_name(prefix: str, name: str) -> str:
    """Return ``<prefix>_<name>``, with ``name`` percent-encoded so the result is a single safe folder name."""
    return f"{prefix}_{quote(name, safe=' ()')}"


def recover_interrupted_swaps(
    spark: SparkSession, folder: str, output_name: str | None = None
) -> list[str]:
    """Complete any swaps in a folder that were interrupted between the two renames, and return the output paths."""
    if not storage.exists(spark, storage.join_path(folder, REPLACED_FOLDER)):
        return []
    recovered_paths = []
    for name in reversed(storage.list_names(spark, folder)):
        version = name.startswith(STAGED_PREFIX) and VERSION_PATTERN.fullmatch(
            name.removeprefix(STAGED_PREFIX)
        )
        if version and output_name in (None, output := unquote(version["output"])):
            path = storage.join_path(folder, output)
            backup = storage.join_path(folder, REPLACED_FOLDER, version[0])
            if storage.exists(spark, backup) and not storage.exists(spark, path):
                storage.move(spark, storage.join_path(folder, name), path)
                logger.warning("Finished the interrupted replacement of %s.", path)
                recovered_paths.append(path)
    return recovered_paths


def list_replaced_versions(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each output name in a folder to the paths of its replaced versions, newest first."""
    versions = defaultdict(list)
    for name in reversed(
        storage.list_names(spark, storage.join_path(folder, REPLACED_FOLDER))
    ):
        if version := VERSION_PATTERN.fullmatch(name):
            versions[unquote(version["output"])].append(
                storage.join_path(folder, REPLACED_FOLDER, name)
            )
    return dict(versions)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether an output exists at ``path``, completing its swap if that was interrupted."""
    return storage.exists(spark, path) or bool(
        recover_interrupted_swaps(spark, *_split_path(path))
    )


def _publish(
    spark: SparkSession, path: str, write: Callable[[str], None], read_options: dict
) -> None:
    if not is_published(spark, path):
        write(path)
        return
    folder, name = _split_path(path)
    _require_replaceable(spark, path)
    prefix = f"{STAGED_PREFIX}{quote(name, safe=' ()')}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    staging = storage.ScratchFolder(spark, folder, prefix)
    backup = storage.join_path(
        folder,
        REPLACED_FOLDER,
        posixpath.basename(staging.path).removeprefix(STAGED_PREFIX),
    )
    try:
        write(staging.path)
        if not _have_same_rows(spark, [path, staging.path], read_options):
            storage.move(spark, path, backup)
            storage.move(spark, staging.path, path)
    finally:
        if not storage.exists(spark, path):
            storage.move(spark, backup, path)
        staging.remove()


def _split_path(path: str) -> tuple[str, str]:
    folder, name = posixpath.split(path.rstrip("/"))
    return folder or ".", name


def _require_replaceable(spark: SparkSession, path: str) -> None:
    if not all(map(_is_written_by_spark, storage.list_names(spark, path))):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another path."
        )
    (folder, name), limit = _split_path(path), spark.conf.get(
        MAX_KEPT_VERSIONS_KEY, None
    )
    if limit and (
        n_versions := len(list_replaced_versions(spark, folder).get(name, []))
    ) >= int(limit):
        raise FileExistsError(
            f"{path} has {n_versions} replaced version(s), and {MAX_KEPT_VERSIONS_KEY} allows no more. "
            f"Expire some of those in {storage.join_path(folder, REPLACED_FOLDER)}."
        )


def _is_written_by_spark(name: str) -> bool:
    return name.startswith(("part-", "_SUCCESS", "_temporary")) or "=" in name


def _have_same_rows(
    spark: SparkSession, paths: Sequence[str], read_options: dict
) -> bool:
    """Compare two outputs by partition layout, schema, row count and a sum of 128-bit row hashes."""

    def compute_fingerprint(path: str) -> tuple:
        df = spark.read.load(path, **read_options)
        row_json = F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS)
        hash_sums = (
            F.sum(F.xxhash64(F.lit(salt), row_json).cast("decimal(28)"))
            for salt in range(2)
        )
        layout = [
            name
            for name in storage.list_names(spark, path)
            if not name.startswith("part-")
        ]
        return layout, df.dtypes, tuple(df.agg(F.count("*"), *hash_sums).first())

    try:
        first, second = run_concurrently(
            spark, [partial(compute_fingerprint, path) for path in paths]
        )
    except (PySparkException, Py4JJavaError):
        # Treat an unreadable existing output as different so that it gets replaced.
        return False
    return first == second
