"""Corpus queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm import language_id, mixing, sharding, warc
from reeltone.llm.alignment import align_tokenizers
from reeltone.llm.exact_dedup import find_exact_duplicates, lower_ascii
from reeltone.llm.frames import text_or_empty
from reeltone.llm.line_dedup import drop_repeated_lines
from reeltone.llm.merkle import Manifest, write_manifest
from reeltone.llm.quality import classify_quality
from reeltone.llm.range_join import find_similar_vectors
from reeltone.llm.sentence_pieces import encode_pieces
from reeltone.llm.simhash import find_near_duplicates
from reeltone.llm.token_store import write_token_store
from reeltone.sources.tables import Tables
from reeltone.storage import join_path, new_run_folder, scratch_folder

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
N_SHARDS, ROW_OVERHEAD_BYTES = 24, 8
SOURCE_WEIGHTS = (1, 2, 3)
MANIFEST_FIELDS = ("source", "lang", "n_chars", "text")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return join_path(folder or os.environ["TOKENIZER_DIR"], name)


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents that annotators labeled high quality and did not flag as toxic."""
    labels = Tables(spark, data_dir).read("labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def find_case_insensitive_duplicates(
    documents: DataFrame, **measures: Callable[[Column], Column]
) -> DataFrame:
    """Find exact duplicates ignoring ASCII case, marking the latest document (largest ID) as kept."""
    return find_exact_duplicates(
        documents, normalize=lower_ascii, keep_largest=True, measures=measures
    )


def build_weighted_mix(documents: DataFrame) -> mixing.SourceMix:
    """Build a weighted source mix with a word budget equal to the corpus size and at most three epochs per source."""
    return mixing.SourceMix(
        documents, mixing.word_count(), mixing.cyclic_weights(SOURCE_WEIGHTS), 1.0, 3
    )


def write_document_manifest(documents: DataFrame, folder: str) -> Manifest:
    """Write a Merkle manifest covering all document columns, with one subtree root per language."""
    return write_manifest(documents, folder, MANIFEST_FIELDS, group_column="lang")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, make the archives seekable, and read back each page's record metadata."""
    with scratch_folder(spark) as folder:
        archives = warc.write_pages(Tables(spark, data_dir).read("pages"), folder)
        records = warc.read_records(
            warc.normalize_archives(archives, new_run_folder(spark, "warc"))
        )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    metadata = records.withColumns(payload_cols).select(
        "page_id", "record_id", "record_type", "refers_to", *payload_cols
    )
    return warc.resolve_revisits(metadata, "page_id", *payload_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash of four-word shingles, with a maximum Hamming distance of 4."""
    components = find_near_duplicates(
        _documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings within each label, using a cosine similarity threshold of 0.98."""
    return find_similar_vectors(
        Tables(spark, data_dir).read("embeddings"),
        group_column="label",
        min_cosine=0.98,
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read each back through the index and checksum its token IDs."""
    documents = Tables(spark, data_dir).read("documents")
    folder = new_run_folder(spark, "tokens")
    store = write_token_store(
        documents, folder, get_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    return store.read(documents).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the trusted documents, and flag those that pass."""
    return classify_quality(
        _documents(spark, data_dir), load_trusted_ids(spark, data_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    documents = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    with scratch_folder(spark) as folder:
        model = language_id.train_languages(documents.filter(~held_out), path=folder)
        predictions = language_id.predict_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check whether they decode to the original text."""
    return encode_pieces(_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document ID and duplicate group size for each document."""
    duplicates = find_case_insensitive_duplicates(
        _documents(spark, data_dir), text_sha256=lambda content: F.sha2(content, 256)
    )
    return duplicates.drop("hash")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its assignment after adding another shard."""
    content = text_or_empty("text").cast("binary")
    metadata = (
        Tables(spark, data_dir)
        .read("documents")
        .select(
            "doc_id",
            (F.octet_length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.lit("key").alias("law"),
        )
    )
    new_shard = sharding.shard_of(
        F.col("doc_id"), sharding.build_uniform_tree(N_SHARDS + 1)
    )
    return sharding.assign_shards(
        metadata, sharding.build_uniform_tree(N_SHARDS)
    ).withColumn("grown_shard", new_shard)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix, including repeats."""
    decisions = build_weighted_mix(_documents(spark, data_dir)).decisions()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents from all but the latest, and hash the remaining text."""
    deduplicated = drop_repeated_lines(
        _documents(spark, data_dir), min_documents=3, min_length=20, keeper=F.max
    )
    n_dropped = F.size("dropped").cast("long").alias("n_dropped")
    return deduplicated.select(
        "doc_id", "n_lines", n_dropped, F.sha2("text", 256).alias("kept_sha256")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and summarize the aligned pairs' corpus frequency."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    paths = get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(PIECE_MODEL)
    with scratch_folder(spark) as folder:
        corpus = align_tokenizers(_documents(spark, data_dir), *paths, folder)
        return corpus.summaries(corpus.pair_counts(), hash_groups).withColumnRenamed(
            "groups", "groups_sha256"
        )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_texts("documents", "doc_id")
