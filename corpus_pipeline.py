"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` unchanged, preserving
extra columns regardless of name. Empty input produces empty output, and long texts are never truncated.
Filter decisions are keyed by ``doc_id``, so rows with a null ``doc_id`` pass through all three filters.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from reeltone.llm import queries
from reeltone.llm.frames import (
    limit_arrow_batch_size,
    materialize_parquet,
    drop_rejected,
    deduplicate_by_id_and_text,
)
from reeltone.llm.quality import classify_quality
from reeltone.llm.sentence_pieces import encode_pieces
from reeltone.llm.simhash import find_near_duplicates
from reeltone.sources.tables import Tables
from reeltone.storage import new_run_folder, scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, or with a low likelihood for their language under a model of trusted text.

    Languages with no trusted text are not filtered. Raises an error if there is too little trusted text overall.
    """
    return drop_rejected(
        docs, classify_quality(docs, queries.load_trusted_ids(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_rejected(
        deduplicate_by_id_and_text(docs), queries.find_case_insensitive_duplicates(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_rejected(
        deduplicate_by_id_and_text(docs),
        find_near_duplicates(docs, shingle_words=4, max_distance=4),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source, including null, meets its target."""
    return queries.build_weighted_mix(docs).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write SentencePiece token ids and a round-trip check result for every row, including duplicates."""
    with limit_arrow_batch_size(spark):
        encoded_df = encode_pieces(
            docs, queries.get_tokenizer_path(queries.PIECE_MODEL)
        )
        return materialize_parquet(encoded_df, new_run_folder(spark, "sentencepiece"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays in shared storage until the next is written."""
    docs = Tables(spark, sf_dir).read_texts("documents", "doc_id")
    *intermediate_stages, (_, last_stage) = STAGES
    with limit_arrow_batch_size(spark), ExitStack() as cleanup_stack:
        for _, stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = materialize_parquet(
                    stage(spark, docs, sf_dir),
                    cleanup_stack.enter_context(scratch_folder(spark)),
                )
        return last_stage(spark, docs, sf_dir)
