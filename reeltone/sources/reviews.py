"""Read reviews from CSV files, Parquet or a catalog table."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone import storage
from reeltone.operators.fetched_files import (
    LABELLED,
    READ_COLUMNS,
    UNLABELLED,
    is_usable,
)
from reeltone.operators.ranking import with_row_numbers
from reeltone.operators.rows import get_columns_except, require_columns
from reeltone.sources.csv_files import ORIGIN, CsvFiles
from reeltone.sources.outputs import write_table
from reeltone.sources.tables import spread

logger = logging.getLogger(__name__)

CATALOG_PREFIX = "table:"
CSV_SUFFIXES = (".csv", ".csv.gz")
MAX_FILES_IN_MESSAGE = 10


class UnreadableFilesError(ValueError):
    """Raised when CSV files are empty, malformed or missing the review column."""


def read_reviews(
    spark: SparkSession,
    source: str,
    labelled: bool = False,
    quarantine: str | None = None,
    renumber: bool = False,
    with_origin: bool = False,
) -> DataFrame:
    """Read reviews, requiring a ``review`` column and, if ``labelled``, a ``sentiment`` column.

    ``source`` is a CSV file with a header, a folder of them (read recursively), a Parquet path, or ``table:<name>``.
    A ``review_id`` column must contain unique integers. If any file lacks it, or ``renumber`` is set,
    rows are numbered from 1, ordered by file path and position in the file.

    CSV files are never partially read. An unreadable file raises an error that names it, unless
    ``quarantine`` gives the path of a table to record such files in. If ``labelled``, unlabelled files are
    skipped. ``with_origin`` adds the :meth:`origin <.CsvFiles.rows>` column to CSV rows.
    """
    required_columns = READ_COLUMNS if labelled else ("review",)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
        return _with_ids(require_columns(df, *required_columns), renumber)
    if not storage.exists(spark, source):
        raise FileNotFoundError(f"There are no reviews at {source}.")
    if _is_csv(spark, source):
        df = _read_csv(spark, source, required_columns, quarantine, renumber)
        df = df if with_origin else df.drop(ORIGIN)
    else:
        df = _with_ids(
            require_columns(spark.read.parquet(source), *required_columns), renumber
        )
    return spread(df, storage.stored_size(spark, source), "review_id")


def _is_csv(spark: SparkSession, source: str) -> bool:
    """Return whether a path is an empty folder or contains a CSV file. Lists subfolders only when necessary."""

    def has_csv(names: Iterable[str]) -> bool:
        return any(name.lower().endswith(CSV_SUFFIXES) for name in names)

    names = storage.list_names(spark, source)
    if not names or has_csv(names):
        return True
    return has_csv(
        storage.input_files(spark.read.text(source, recursiveFileLookup=True))
    )


def _read_csv(
    spark: SparkSession,
    source: str,
    required_columns: tuple[str, ...],
    quarantine: str | None,
    renumber: bool,
) -> DataFrame:
    files = CsvFiles(spark, source)
    status_counts = dict(files.verdicts.groupBy("status").count().collect())
    unreadable_df = files.verdicts.filter(~is_usable()).select("file", "status")
    if n_unreadable := sum(
        n for status, n in status_counts.items() if status not in (LABELLED, UNLABELLED)
    ):
        sample_rows = unreadable_df.orderBy("file").take(MAX_FILES_IN_MESSAGE)
        details = ", ".join(f"{file} ({status})" for file, status in sample_rows)
        if not quarantine:
            raise UnreadableFilesError(
                f"{n_unreadable} file(s) at {source} cannot be read: {details}."
            )
        logger.warning(
            "Set %d unreadable file(s) aside in %s: %s.",
            n_unreadable,
            quarantine,
            details,
        )
    if quarantine:
        write_table(unreadable_df, quarantine)

    statuses = [LABELLED] if "sentiment" in required_columns else [LABELLED, UNLABELLED]
    if UNLABELLED in status_counts.keys() - statuses:
        if LABELLED not in status_counts:
            raise ValueError(
                f"No file at {source} has the required column 'sentiment'."
            )
        logger.warning(
            "Passed over %d file(s) without a sentiment column.",
            status_counts[UNLABELLED],
        )

    columns = (
        dict.fromkeys(required_columns, 0)
        if status_counts.keys().isdisjoint(statuses)
        else files.column_names(statuses)
    )
    has_ids = not renumber and columns.get("review_id") == columns["review"]
    preserved_names = [*READ_COLUMNS, "review_id"] if has_ids else READ_COLUMNS
    df = files.rows(statuses, list(columns)).toDF(
        ORIGIN, *_disambiguate_names(columns, preserved_names)
    )
    return (
        _with_validated_ids(df)
        if has_ids
        else df.select(df[ORIGIN].row_no.alias("review_id"), "*")
    )


def _disambiguate_names(
    names: Iterable[str], preserved_names: Iterable[str]
) -> list[str]:
    """Append underscores to column names that would collide under Spark's case-insensitive resolution."""
    used_names = {ORIGIN, "review_id", *READ_COLUMNS}
    unique_names = []
    for name in names:
        while name not in preserved_names and name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def _with_ids(df: DataFrame, renumber: bool) -> DataFrame:
    if "review_id" in df.columns and not renumber:
        return _with_validated_ids(df)
    origin_columns = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    numbered_df = with_row_numbers(
        df, F.format_string("%s %020d %010d", *origin_columns), "review_id"
    )
    return numbered_df.select("review_id", *get_columns_except(df, "review_id"))


def _with_validated_ids(df: DataFrame) -> DataFrame:
    """Cast ``review_id`` to long and reject null or duplicate ids, since scoring would merge those reviews."""
    review_id = F.col("review_id")
    df = df.withColumn("review_id", review_id.try_cast("long"))
    violation = (
        df.groupBy(review_id)
        .count()
        .filter(review_id.isNull() | (F.col("count") > 1))
        .first()
    )
    if violation is None:
        return df
    if violation.review_id is None:
        raise ValueError(
            f"The review_id of {violation['count']} row(s) is missing or not a whole number."
        )
    raise ValueError(
        f"The review_id must be unique, but {violation['count']} rows have {violation.review_id}."
    )
