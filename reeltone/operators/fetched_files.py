"""Validation and parsing of fetched CSV files, given as rows of ``file_id``, ``file_name``, ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions import csv_text

MISSING = "missing"
SKIPPED = "skipped"
EMPTY = "empty"
MALFORMED = "malformed"
NO_REVIEW_COLUMN = "no_review_column"
UNLABELLED = "unlabelled"
LABELLED = "labelled"

READ_COLUMNS = ("review", "sentiment")

FILE_STATUS_SCHEMA = "file_id long, file_name string, status string, n_records long"
QUARANTINE_SCHEMA = "file_id long, file_name string, status string, content string"
RECORD_SCHEMA = (
    "file_id long, record_no long, file_name string, review string, sentiment string"
)


def is_usable() -> Column:
    """Return whether a file's ``status`` is ``labelled`` or ``unlabelled``, so its records can be read."""
    return F.col("status").isin(LABELLED, UNLABELLED)


def get_header_status() -> Column:
    """Return the status of a well-formed file based on its ``header``."""
    label_status = F.when(_get_header_index("sentiment") < 0, UNLABELLED).otherwise(
        LABELLED
    )
    return F.when(_get_header_index("review") < 0, NO_REVIEW_COLUMN).otherwise(
        label_status
    )


def get_first_fetches(files_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the first fetch with non-null content for each ``file_name``."""
    return (
        files_df.filter(F.isnotnull("content"))
        .groupBy("file_name")
        .agg(F.min("file_id").alias("file_id"))
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Parse each file once and assign it a ``status``. Invalid content never raises an error.

    The status is the first match among ``missing`` (null content), ``empty`` (no header),
    ``malformed`` (invalid quoting, or a record with more fields than the header), ``no_review_column``,
    ``unlabelled`` and ``labelled``. Usable files get ``n_records`` and ``records``; rejected files
    keep their ``content``.
    """
    lines, header = F.col("lines"), F.col("header")
    status = (
        F.when(F.col("content").isNull(), MISSING)
        .when(~csv_text.is_well_quoted(F.col("text")), MALFORMED)
        .when(F.size(lines) == 0, EMPTY)
        .when(
            F.exists(lines, lambda fields: F.size(fields) > F.size(header)), MALFORMED
        )
        .otherwise(get_header_status())
    )
    return (
        files_df.withColumn("text", csv_text.strip_byte_order_mark(F.col("content")))
        .withColumn(
            "lines", F.transform(csv_text.records(F.col("text")), csv_text.raw_fields)
        )
        .withColumn("header", F.transform(F.get(lines, 0), csv_text.field_value))
        .withColumn("status", status)
        .select(
            "file_id",
            "file_name",
            "status",
            F.when(is_usable(), F.size(lines) - 1).cast("long").alias("n_records"),
            F.when(
                is_usable(),
                F.transform(F.slice(lines, 2, F.size(lines)), _extract_record),
            ).alias("records"),
            F.when(~is_usable(), F.col("content")).alias("content"),
        )
    )


def validate_fetches(
    files_df: DataFrame, previous_statuses_df: DataFrame | None = None
) -> DataFrame:
    """Run :func:`validate_files` and mark duplicate fetches of a file name as ``skipped``.

    The first fetch with non-null content is kept, whether it is in ``files_df`` or
    ``previous_statuses_df``. The join key is the unique id, so frequently repeated names cause no skew.
    The join follows parsing, so no content is shuffled when the caller selects only the statuses.
    """
    first_fetches_df = get_first_fetches(files_df)
    if previous_statuses_df is not None:
        seen_df = previous_statuses_df.filter(~F.col("status").isin(MISSING, SKIPPED))
        first_fetches_df = first_fetches_df.join(seen_df, "file_name", "left_anti")
    flags_df = first_fetches_df.select("file_id", F.lit(True).alias("is_first"))
    is_first_or_missing = F.col("is_first").isNotNull() | (F.col("status") == MISSING)
    updated_columns = {
        "status": F.when(is_first_or_missing, F.col("status")).otherwise(SKIPPED),
        "n_records": F.when(is_first_or_missing, F.col("n_records")),
        "records": F.when(is_first_or_missing, F.col("records")),
    }
    return (
        validate_files(files_df)
        .join(flags_df, "file_id", "left")
        .withColumns(updated_columns)
        .drop("is_first")
    )


def read_records(validated_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per data record in the usable files, numbered from 1 within each file."""
    records_df = validated_df.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    record_no = (F.col("position") + 1).cast("long").alias("record_no")
    return records_df.filter(F.col("position") >= 0).select(
        "file_id", record_no, "file_name", "record.*", *file_columns
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the unusable files, each with its ``status`` and any invalid ``content``."""
    return validated_df.filter(~is_usable()).select(
        "file_id", "file_name", "status", "content"
    )


def _extract_record(fields: Column) -> Column:
    """Extract :data:`READ_COLUMNS` by header name, using the first match if a name is duplicated."""
    return F.struct(
        *(
            csv_text.field_value(F.get(fields, _get_header_index(name))).alias(name)
            for name in READ_COLUMNS
        )
    )


def _get_header_index(name: str) -> Column:
    """Return the zero-based index of a column in the header, or -1 if it is absent."""
    return (F.array_position("header", name) - 1).cast("int")
