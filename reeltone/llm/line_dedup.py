"""Line-level deduplication of boilerplate that appears in many documents. No Python runs on the executors.

Only line hashes and positions are shuffled. The texts are read a second time to drop the lines at those positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.exact_dedup import lower_ascii, md5_bytes
from reeltone.llm.frames import broadcast_if_small, lookup_join, text_or_empty
from reeltone.storage import held

WHITE_SPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 3,
    min_length: int = 20,
    keeper: Callable[[str], Column] | None = F.min,
) -> DataFrame:
    """Return each row's id, deduplicated text, original ``n_lines`` and the positions of its ``dropped`` lines.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. If a
    key has at least ``min_length`` code points and appears in at least ``min_documents`` documents, its lines are
    kept only in the document whose id the ``keeper`` aggregate selects. If ``keeper`` is None, all are dropped.

    A null or empty text counts as one empty line, and a text with every line dropped becomes empty. Long texts and
    lines are not truncated. Rows that share an id count as one document, but each gets its own output row. Rows with
    a null id are not counted and keep all their lines. Empty input gives an empty result.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    # Line positions are specific to a text, so use the text hash to distinguish rows that share an id.
    texts = texts.withColumn("version", F.xxhash64("text"))
    with held(_hash_lines(texts.dropna(), min_length)) as line_hashes:
        docs_by_hash = line_hashes.select("hash", "id").distinct().groupBy("hash")
        doc_counts = docs_by_hash.agg(
            F.count("*").alias("n_documents"), (keeper or F.min)("id").alias("keep_id")
        )
        flagged_lines = lookup_join(
            line_hashes,
            doc_counts.filter(F.col("n_documents") >= min_documents),
            ["hash"],
            spread_by="id",
        )
        duplicates = flagged_lines.filter(
            F.col("keep_id") != F.col("id") if keeper else F.isnotnull("keep_id")
        )
        dropped_positions = F.sort_array(F.collect_set("position")).alias("dropped")
        lines_to_drop = broadcast_if_small(
            duplicates.groupBy("id", "version").agg(dropped_positions)
        )

    joined = texts.join(lines_to_drop, ["id", "version"], "left").select(
        "id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return joined.select(
        F.col("id").alias(id_column),
        deduped_text.alias(text_column),
        F.size("lines").cast("long").alias("n_lines"),
        "dropped",
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and 128-bit ``hash`` of each normalized line of at least ``min_length`` code points."""
    lines = texts.select(
        "id", "version", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    return stripped.select(
        "id", "version", "position", md5_bytes(lower_ascii(F.col("line"))).alias("hash")
    )
