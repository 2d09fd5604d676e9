"""Row-level review queries: label encoding, deduplication, sampling, splits and file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions import labels
from reeltone.operators.fetched_files import validate_fetches
from reeltone.operators.profiling import union_with_key
from reeltone.operators.rows import (
    deduplicate_by_text,
    labelled,
    preview,
    replace_text_with_digest,
)
from reeltone.operators.sampling import sample_rows, with_holdout
from reeltone.plans.ingestion import RawReviews, TrainingCorpus
from reeltone.queries.inputs import read_review_datasets
from reeltone.session import run_concurrently
from reeltone.sources.outputs import write_table
from reeltone.sources.tables import Tables
from reeltone.storage import join_path, materialize, new_run_folder

SAMPLE_SIZES = (100, 32_000)
HOLDOUT_SHARE = 0.2


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snippets of the first five reviews in each of the training and test sets."""
    previews = {
        name: preview(df)
        for name, df in read_review_datasets(Tables(spark, data_dir)).items()
    }
    return union_with_key(previews).select(
        "dataset", "row_no", "review_id", "snippet", "sentiment"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sentiment as 0 or 1 and decode it again; invalid labels become null."""
    reviews = (
        Tables(spark, data_dir).read("train_reviews").select("review_id", "sentiment")
    )
    encoded = reviews.withColumn("label", labels.encode(F.col("sentiment")))
    return encoded.withColumn("decoded", labels.decode(F.col("label")))


def split_by_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training reviews with valid labels partitioned by sentiment, and return the written table."""
    reviews = (
        Tables(spark, data_dir)
        .read("train_reviews")
        .select("review_id", "sentiment", "review")
    )
    path = join_path(
        output_dir or new_run_folder(spark, "classes"), "reviews_by_sentiment"
    )
    return write_table(
        reviews.filter(labels.is_valid_label(F.col("sentiment"))), path, ["sentiment"]
    )


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first training row of every exact text, whatever its label."""
    return deduplicate_by_text(Tables(spark, data_dir).read("train_reviews"))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small and a large reproducible sample of the deduplicated training reviews."""
    reviews = (
        Tables(spark, data_dir)
        .read("train_reviews")
        .select("review_id", "review", "sentiment")
    )
    population = materialize(
        deduplicate_by_text(replace_text_with_digest(reviews)).select("review_id")
    )
    sampled_ids = union_with_key(
        {size: sample_rows(population, size) for size in SAMPLE_SIZES}, "sample_size"
    )
    # The ID count is bounded by the sum of the sample sizes, so broadcast to avoid shuffling the texts.
    return reviews.join(F.broadcast(sampled_ids), "review_id").select(
        "sample_size", *reviews.columns
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign 20% of the training rows to ``test`` and the rest to ``train``."""
    reviews = (
        Tables(spark, data_dir)
        .read("train_reviews")
        .select("review_id", "review", "sentiment")
    )
    labels_df = materialize(
        labelled(deduplicate_by_text(replace_text_with_digest(reviews))).select(
            "review_id", "label"
        )
    )
    split_col = F.when(F.col("held_out"), "test").otherwise("train")
    return with_holdout(labels_df, HOLDOUT_SHARE).select(
        "review_id", "label", split_col.alias("split")
    )


def validate_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetched file is valid for training, valid only for scoring, or invalid."""
    validated = validate_fetches(
        Tables(spark, data_dir).read_texts("review_files", "file_id")
    )
    return validated.select("file_id", "file_name", "status", "n_records")


def ingest_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid fetched files into the raw review table, and return that table."""
    raw_reviews = RawReviews(spark, output_dir or new_run_folder(spark, "raw-reviews"))
    raw_reviews.load(Tables(spark, data_dir).read_texts("review_files", "file_id"))
    return raw_reviews.records()


def merge_labelled_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new texts from the labelled fetched files into the stored corpus, and return the corpus."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "corpus")
    raw_reviews = RawReviews(spark, join_path(run_dir, "raw"))
    corpus = TrainingCorpus(spark, join_path(run_dir, "training"))
    reviews = tables.read("train_reviews")
    files = tables.read_texts("review_files", "file_id")
    run_concurrently(
        spark, [lambda: corpus.start_with(reviews), lambda: raw_reviews.load(files)]
    )
    corpus.merge(raw_reviews.labelled_records())
    return corpus.rows()
