"""Exact deduplication by 128-bit content hash, verified by byte comparison. No Python runs on the executors."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.frames import (
    broadcast_if_small,
    salted_lookup_join,
    text_or_empty,
    add_salt,
)
from reeltone.storage import materialize


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 hash of a column."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] | None = None,
    keep_largest: bool = False,
    content_hash: Callable[[Column], Column] = md5_bytes,
    measures: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and content ``hash`` of each row.

    Rows are grouped by the hash of their normalized text. The smallest id in each group is kept, or the largest
    with ``keep_largest``. Only rows that share a hash are re-read and compared byte for byte, so a hash collision
    never merges different texts. Aggregation is salted to handle groups of any size. ``measures`` adds columns
    computed from the normalized bytes without an extra scan of the texts.

    Null text is treated as an empty string, and texts are compared in full regardless of length. Rows with a null
    id are omitted. Repeated rows are each counted and get the same decision. Empty input produces empty output.
    """
    keep_agg = F.max if keep_largest else F.min
    content = (normalize(F.col("text")) if normalize else F.col("text")).cast("binary")
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    ).dropna()

    measures = measures or {}
    measure_aliases = [f"measure_{index}" for index in range(len(measures))]

    def build_measure_columns(content: Column) -> list[Column]:
        return [
            measure(content).alias(alias)
            for alias, measure in zip(measure_aliases, measures.values())
        ]

    hashes = materialize(
        texts.select(
            "id", content_hash(content).alias("hash"), *build_measure_columns(content)
        )
    )
    duplicate_hashes = (
        hashes.groupBy("hash")
        .agg(F.count("*").alias("n_sharing"))
        .filter(F.col("n_sharing") > 1)
    )
    with_counts = materialize(
        salted_lookup_join(hashes, duplicate_hashes, ["hash"], spread_by="id")
    )
    unique_rows = with_counts.filter(F.isnull("n_sharing")).select(
        "id",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        "hash",
        *measure_aliases,
    )

    candidates = broadcast_if_small(
        with_counts.filter(F.isnotnull("n_sharing")).select("id", "hash").distinct()
    )
    candidate_texts = texts.join(candidates, "id").select(
        "id", "hash", content.alias("content")
    )
    salted = add_salt(
        candidate_texts.filter(
            _hashes_match(content_hash(F.col("content")), F.col("hash"))
        ),
        "id",
    )
    salted_keys = ["hash", "content", "salt"]
    window = Window.partitionBy("hash", "content")
    partial_aggs = salted.groupBy(*salted_keys).agg(
        keep_agg("id").alias("first_id"), F.count("*").alias("n")
    )
    totals = partial_aggs.select(
        *salted_keys,
        keep_agg("first_id").over(window).alias("keep_id"),
        F.sum("n").over(window).alias("group_size"),
    )
    totals = totals.select("*", *build_measure_columns(F.col("content")))
    verified = salted.join(totals.hint("merge"), salted_keys).select(
        *unique_rows.columns
    )

    is_kept = (F.col("id") == F.col("keep_id")).alias("kept")
    measure_columns = (
        F.col(alias).alias(name) for alias, name in zip(measure_aliases, measures)
    )
    return unique_rows.union(verified).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        is_kept,
        "hash",
        *measure_columns,
    )


def _hashes_match(computed: Column, expected: Column) -> Column:
    """Compare hashes without ``==``, which Spark would turn into a join key, hashing every text a second time."""
    return computed.startswith(expected)
