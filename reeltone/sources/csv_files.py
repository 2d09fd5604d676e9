"""Strict CSV reader that honors each file's own header and line endings and parses each file in parallel.

Spark divides files into input splits ("pieces") at line feeds, which may fall inside a quoted field. The first
pass tracks the quote state through every split from both possible entry states. Chaining the results gives each
split its actual entry state and the number of preceding records. The second pass then parses the records.
See Ge et al., "Speculative distributed CSV data parsing for big data analytics" (2019).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltone.operators.fetched_files import EMPTY, MALFORMED, get_header_status
from reeltone.operators.lookup import Lookup
from reeltone.session import configured, create_local_df
from reeltone.sources import csv_pieces
from reeltone.sources.csv_pieces import OUTSIDE
from reeltone.sources.gzip_files import decompress_files
from reeltone.storage import (
    input_files,
    materialize,
    materialize_with_totals,
    scratch_folder,
    to_uri,
)

GZIP_SUFFIX = ".gz"
ORIGIN = "origin"

# If unset, Spark sizes splits by the cores currently available, but both passes need identical splits.
MIN_PIECES_SETTING = "spark.sql.files.minPartitionNum"


class CsvFiles:
    """Reads a CSV file, or a folder recursively, using the rules of :mod:`reeltone.operators.fetched_files`.

    ``verdicts`` has one row per ``file`` (its path relative to the folder) with its ``status``, ``header`` and
    ``n_records``. A file with invalid UTF-8 or a corrupt gzip stream is malformed. Files and folders whose names
    start with ``_`` or ``.`` are ignored, as elsewhere in Spark. Only one row per file goes through a single
    process, which is less data than Spark's own file listing.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        min_partitions = spark.conf.get(
            MIN_PIECES_SETTING, str(spark.sparkContext.defaultParallelism)
        )
        with scratch_folder(spark) as folder, configured(
            spark, {MIN_PIECES_SETTING: min_partitions}
        ):
            files_df, lines = _scan_files(spark, source, folder)
            chains = materialize(_compute_piece_entry_states(lines))
            self._records = _records(lines, chains.filter("is_well_quoted"))

        file_stats_df = self._records.groupBy("file").agg(
            F.get(
                F.collect_list(F.when(F.col("record_no") == 0, F.col("fields"))), 0
            ).alias("header"),
            F.max("record_no").alias("n_records"),
            F.max(F.array_size("fields")).alias("widest"),
            F.bool_or(F.isnull("fields")).alias("has_fault"),
        )
        is_malformed = F.expr(
            "is_damaged OR NOT is_well_quoted OR has_fault OR widest > array_size(header)"
        )
        status = (
            F.when(is_malformed, MALFORMED)
            .when(F.isnull("header"), EMPTY)
            .otherwise(get_header_status())
        )
        joined_df = files_df.join(chains, "file", "left").join(
            file_stats_df, "file", "left"
        )
        header = F.transform(
            "header", lambda name, index: F.coalesce(name, F.concat(F.lit("_c"), index))
        )
        status_df = joined_df.select(
            "file", "name", status.alias("status"), header.alias("header"), "n_records"
        )
        self._verdicts = materialize(status_df)
        self.verdicts = self._verdicts.drop("file").withColumnRenamed("name", "file")

    def column_names(self, statuses: Sequence[str]) -> dict[str, int]:
        """Return the file count per column name, in order of first appearance, for files with these statuses."""
        headers_df = self.verdicts.filter(F.col("status").isin(*statuses))
        columns_df = headers_df.select(
            "file", F.posexplode(F.array_distinct("header")).alias("position", "name")
        )
        counts_df = columns_df.groupBy("name").agg(
            F.min(F.struct("file", "position")).alias("first"), F.count("*")
        )
        return {
            name: n_files
            for name, _, n_files in sorted(counts_df.collect(), key=itemgetter("first"))
        }

    def rows(self, statuses: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Return the records of files with these statuses, as an ``origin`` struct followed by the given columns.

        ``origin`` holds ``file``, ``status``, ``record_no`` and ``row_no``, a running row number across files
        sorted by name. Columns missing from a file or a short record are null.
        """
        index_cols = [f"at_{index}" for index in range(len(columns))]
        layouts_df = self._verdicts.filter(F.col("status").isin(*statuses)).select(
            "file",
            "name",
            "status",
            (
                F.sum("n_records").over(Window.orderBy("name")) - F.col("n_records")
            ).alias("n_before"),
            *(
                (F.array_position("header", name) - 1).cast("int").alias(col)
                for name, col in zip(columns, index_cols)
            ),
        )
        row_no = (F.col("n_before") + F.col("record_no")).alias("row_no")
        df = Lookup.of(layouts_df, "file").attach_to(
            self._records.filter("record_no > 0"), ["record_no"], "inner"
        )
        return df.select(
            F.struct(F.col("name").alias("file"), "status", "record_no", row_no).alias(
                ORIGIN
            ),
            *(
                F.get("fields", col).alias(name)
                for name, col in zip(columns, index_cols)
            ),
        )


def _scan_files(
    spark: SparkSession, source: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``name`` of each scanned ``file``, and all lines. Gzip files are first decompressed to ``folder``."""
    text_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True)
    run_id = uuid.uuid4().hex
    # Normalize URIs without a host: scans report them with one slash, file listings with three.
    root, *input_uris = (
        uri.replace(":///", ":/", 1)
        for uri in (to_uri(spark, source), *input_files(text_df))
    )
    name_start = (
        root.rindex("/") if input_uris == [root] else len(root.rstrip("/"))
    ) + 1
    uris = {uri[name_start:]: uri for uri in input_uris}
    copies = {
        file: f"{run_id}-{index}.csv"
        for index, file in enumerate(uris)
        if file.endswith(GZIP_SUFFIX)
    }
    corrupt = (
        decompress_files(
            spark, {copy: uris[file] for file, copy in copies.items()}, folder
        )
        if copies
        else set()
    )
    base_name = F.col("_metadata.file_name")
    relative_path = F.substr("_metadata.file_path", F.lit(name_start + 1))
    lines = _read_lines(text_df.filter(~base_name.endswith(GZIP_SUFFIX)), relative_path)
    if len(copies) > len(corrupt):
        lines = lines.union(
            _read_lines(spark.read.text(folder, lineSep="\n"), base_name)
        )
    source_names = {copies.get(file, file): unquote(file) for file in uris}
    file_rows = (
        {"file": file, "name": name, "is_damaged": file in corrupt}
        for file, name in source_names.items()
    )
    return (
        create_local_df(
            spark, file_rows, "file string, name string, is_damaged boolean"
        ),
        lines,
    )


def _read_lines(text_df: DataFrame, file: Column) -> DataFrame:
    """Return each ``line`` with its split's metadata. Every line gets a line feed, even an unterminated last one."""
    return text_df.select(
        file.alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )


def _compute_piece_entry_states(lines: DataFrame) -> DataFrame:
    """Return each file's splits (``pieces``) and the quote state and record count before each split (``entries``)."""
    summaries_df = lines.mapInArrow(csv_pieces.follow_quotes, csv_pieces.SUMMARY_SCHEMA)

    def build_entry(state: Column, n_before: Column) -> Column:
        return F.struct(
            state.cast("long").alias("state"), n_before.cast("long").alias("n_before")
        )

    def append_entry(acc: Column, split: Column) -> Column:
        last = F.element_at(acc, -1)
        return F.array_append(
            acc,
            build_entry(
                split.exits[last.state], last.n_before + split.n_begun[last.state]
            ),
        )

    # Spark strips the three-byte byte-order mark, if any, from the first line.
    size_diff = F.sum("n_bytes") - F.max("file_size")
    return (
        summaries_df.groupBy("file")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "n_lines", "exits", "n_begun"))
            ).alias("pieces"),
            size_diff.isin(1, -2).alias("lacks_last_line_feed"),
        )
        .withColumn(
            "entries",
            F.aggregate(
                "pieces", F.array(build_entry(F.lit(OUTSIDE), F.lit(0))), append_entry
            ),
        )
        .withColumn("is_well_quoted", F.element_at("entries", -1).state == OUTSIDE)
    )


def _records(lines: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the ``fields`` of every record, keyed by ``file`` and ``record_no`` (0 for the header)."""
    join_key = F.concat_ws(" ", "start", "file").alias("piece")
    split_index = F.col("number")
    is_unterminated = F.col("lacks_last_line_feed") & (
        split_index == F.size("pieces") - 1
    )
    splits_df = chains.select(
        "*", F.posexplode("pieces").alias("number", "one")
    ).select("*", "one.start")
    n_terminated = (F.col("one.n_lines") - is_unterminated.cast("int")).alias(
        "n_terminated"
    )
    entries_df = splits_df.select(
        join_key, F.col("entries")[split_index].alias("entry"), n_terminated
    )
    lookup = Lookup.of(entries_df.select("piece", "entry.*", "n_terminated"), "piece")

    numbered_df = lines.select(
        "*", join_key, F.monotonically_increasing_id().alias("serial")
    )
    joined_df = lookup.attach_to(numbered_df, ["start"], "inner")
    if not lookup.is_small:
        joined_df = joined_df.repartition("piece").sortWithinPartitions(
            "piece", "serial"
        )
    parsed_df = joined_df.drop("piece", "serial", "file_size").mapInArrow(
        csv_pieces.parse, csv_pieces.PART_SCHEMA
    )
    parsed_df, (n_parts,) = materialize_with_totals(parsed_df, F.count("part"))
    complete_df = parsed_df.filter(F.isnull("part")).select(
        "file", "record_no", "fields"
    )
    if not n_parts:
        return complete_df
    parts = F.sort_array(
        F.collect_list(
            F.struct("start", "line_no", F.col("part").cast("string").alias("part"))
        )
    )
    by_record = parsed_df.dropna(subset="part").groupBy("file", "record_no")
    reassembled_df = by_record.agg(F.array_join(parts.part, "").alias("part"))
    return complete_df.union(
        materialize(
            reassembled_df.mapInArrow(csv_pieces.parse_mended, csv_pieces.RECORD_SCHEMA)
        )
    )
