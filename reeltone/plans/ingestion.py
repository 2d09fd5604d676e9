"""Incremental ingestion of fetched CSV files into the raw review table and the training corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.files import join_path, write_if_absent
from reeltone.functions.text import fingerprint
from reeltone.operators.fetched_files import (
    LABELLED,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    FILE_STATUS_SCHEMA,
    get_first_fetches,
    validate_fetches,
    read_records,
    get_rejected_files,
)
from reeltone.operators.rows import deduplicate_by_text
from reeltone.sources.batches import BatchTables, TableSpec
from reeltone.storage import create_folder, materialize_with_totals

CORPUS_SCHEMA = "origin string, source_id long, record_no long, review string, sentiment string, digest binary"
INITIAL_BATCH = "start"

# Landed file names start with the file id in hex. The sign bit is flipped so that names sort in id order.
ID_DIGITS = 16
SIGN_BIT = -(2**63)
MAX_NAME_CHARS = 80


def land_files(fetches: DataFrame, folder: str) -> None:
    """Write the first fetch of each file name, unmodified, as a UTF-8 file. Existing files are skipped."""
    hex_id = F.lpad(F.hex(F.col("file_id").bitwiseXOR(SIGN_BIT)), ID_DIGITS, "0")
    stem = F.substring(
        F.regexp_replace("file_name", r"\.csv\z|[^\w.-]", ""), 1, MAX_NAME_CHARS
    )
    landing_files = fetches.join(
        get_first_fetches(fetches), "file_id", "left_semi"
    ).select(
        F.format_string("%s-%s.csv", hex_id, stem).alias("name"),
        F.col("content").cast("binary"),
    )
    create_folder(fetches.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                write_if_absent(join_path(folder, name), content.as_buffer())
            yield batch.select(["name"])

    landing_files.mapInArrow(write_partition, "name string").count()


def parse_landed_file_id(file_name: Column) -> Column:
    """Parse the file id from a file name generated by :func:`land_files`."""
    return (
        F.conv(F.substring(file_name, 1, ID_DIGITS), 16, 10).cast("decimal(20)")
        + SIGN_BIT
    ).cast("long")


class RawReviews:
    """Raw records from all valid files fetched so far, plus the validation status of each file.

    Each load commits its records, file statuses and rejected files atomically, so a restart or
    rerun only needs to load the files that have no status yet.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table_specs = {
            "records": TableSpec(f"{RECORD_SCHEMA}, status string"),
            "verdicts": TableSpec(FILE_STATUS_SCHEMA),
            "quarantine": TableSpec(QUARANTINE_SCHEMA),
        }
        self._tables = BatchTables(spark, folder, table_specs)

    def load(self, files: DataFrame) -> None:
        """Validate and load the files that have no status yet. Each file name is loaded at most once."""
        existing_statuses = self.verdicts()
        new_files = files.join(existing_statuses, "file_id", "left_anti")
        validated, (n_files,) = materialize_with_totals(
            validate_fetches(new_files, existing_statuses), F.count("*")
        )
        if n_files == 0:
            return
        records = read_records(validated, "status")
        changes = {
            "records": records,
            "verdicts": validated,
            "quarantine": get_rejected_files(validated),
        }
        self._tables.apply(f"load-{len(self._tables.applied_batches())}", changes)

    def records(self) -> DataFrame:
        """Return the raw review table, one row per data record."""
        return self._tables.read("records").drop("status")

    def labelled_records(self) -> DataFrame:
        """Return the records from files that have a ``sentiment`` column."""
        return (
            self._tables.read("records")
            .filter(F.col("status") == LABELLED)
            .drop("status")
        )

    def verdicts(self) -> DataFrame:
        """Return the validation status of every file processed so far."""
        return self._tables.read("verdicts")

    def quarantine(self) -> DataFrame:
        """Return the rejected files with their status and content."""
        return self._tables.read("quarantine")


class TrainingCorpus:
    """An append-only corpus table, deduplicated by review text.

    Each row stores a digest of its text as the join key, so a merge scans only that narrow column.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = BatchTables(spark, folder, {"corpus": TableSpec(CORPUS_SCHEMA)})

    def start_with(self, reviews: DataFrame) -> None:
        """Initialize the corpus with the first row per text in ``reviews``. No-op if already initialized."""
        if self._tables.applied_batches():
            return
        deduplicated = deduplicate_by_text(
            reviews.select("review_id", "review", "sentiment")
        )
        lineage_columns = {
            "origin": F.lit("corpus"),
            "source_id": F.col("review_id"),
            "record_no": F.lit(0),
        }
        self._tables.apply(
            INITIAL_BATCH,
            {"corpus": _with_digest(deduplicated.withColumns(lineage_columns))},
        )

    def merge(self, records: DataFrame) -> None:
        """Insert the first file record for each text not yet in the corpus. Labels are not updated."""
        incoming = _with_digest(
            deduplicate_by_text(records, order_by=("file_id", "record_no"))
        )
        unmatched = incoming.join(self._tables.read("corpus"), "digest", "left_anti")
        inserts, (n_inserts,) = materialize_with_totals(unmatched, F.count("*"))
        if n_inserts == 0:
            return
        rows = inserts.withColumns(
            {"origin": F.lit("file"), "source_id": F.col("file_id")}
        )
        self._tables.apply(
            f"merge-{len(self._tables.applied_batches())}", {"corpus": rows}
        )

    def rows(self) -> DataFrame:
        """Return the corpus as of the last completed merge."""
        return self._tables.read("corpus").drop("digest")


def _with_digest(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("digest", fingerprint(F.col("review")))
