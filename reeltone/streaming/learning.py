"""Streaming jobs that incrementally update the training corpus, the vocabulary and a naive Bayes model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.labels import is_valid_label
from reeltone.operators import naive_bayes
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.model import Model
from reeltone.operators.rows import deduplicate_by_text, labelled
from reeltone.operators.vectorizers import (
    EVERY_TEXT,
    Vectorizer,
    smoothed_idf,
    compute_term_statistics,
)
from reeltone.sources.batches import TableSpec
from reeltone.streaming.copies import deduplicate_stream
from reeltone.streaming.job import StreamJob, merge_by_sum


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return deduplicate_by_text(rows, copies_column="n_copies")


def _merge_term_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("n_docs").alias("n_docs"),
        F.min("first_seen").alias("first_seen"),
    )


class DistinctReviews(StreamJob):
    """Deduplicates and counts reviews by text, keeping the lowest id regardless of arrival order."""

    SOURCES = ("train_reviews",)
    TABLES = {
        "corpus": TableSpec(
            "review_id long, review string, sentiment string, n_copies long",
            _merge_duplicates,
        )
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        reviews_df = batch_df.select(
            "review_id", "review", "sentiment", F.lit(1).alias("n_copies")
        )
        return {"corpus": _merge_duplicates(reviews_df)}

    def result(self) -> DataFrame:
        """Return the current deduplicated corpus."""
        return self.tables.read("corpus")


class CountingJob(StreamJob):
    """Base class for streaming jobs that count terms after applying a text cleaner."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner) -> None:
        super().__init__(spark, folder)
        self.cleaner = cleaner


class LiveVocabulary(CountingJob):
    """Tracks each term's occurrence count and document frequency, treating each feed event as one document."""

    TABLES = {
        "terms": TableSpec(
            "term string, occurrences long, n_docs long, first_seen timestamp",
            _merge_term_counts,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select("event_id", "received_at", "review"))

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        analyzed_df = Vectorizer().analyze(self.cleaner.clean(batch_df))
        with_sentinel_df = analyzed_df.withColumn(
            "terms", F.concat(F.array(F.lit(EVERY_TEXT)), "terms")
        )
        return {
            "terms": compute_term_statistics(
                with_sentinel_df, F.min("received_at").alias("first_seen")
            )
        }

    def result(self) -> DataFrame:
        """Return the current vocabulary. ``idf`` is computed on read, as each document changes it for all terms."""
        terms_df = self.tables.read("terms")
        is_term = F.col("term") != EVERY_TEXT
        n_documents = terms_df.filter(~is_term).agg(F.sum("n_docs")).scalar()
        return terms_df.filter(is_term).withColumn(
            "idf", smoothed_idf(F.col("n_docs"), n_documents)
        )


class IncrementalNaiveBayes(CountingJob):
    """Trains naive Bayes incrementally on labelled reviews, and quarantines those with invalid labels.

    The model is stored as additive counts, so earlier reviews are never reprocessed.
    """

    SOURCES = ("train_reviews",)
    TABLES = {
        "term_counts": TableSpec(
            "term string, n_negative long, n_positive long", merge_by_sum("term")
        ),
        "quarantine": TableSpec("review_id long, review string, sentiment string"),
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        train_df = labelled(batch_df).select("review_id", "label", "review")
        return {
            "term_counts": naive_bayes.count_terms_by_class(
                self.cleaner.clean(train_df)
            ),
            "quarantine": batch_df.filter(~is_valid_label(F.col("sentiment"))),
        }

    def model(self) -> Model:
        """Build the model from the current counts. Fails if either class has no rows yet."""
        return naive_bayes.build_model_from_counts(
            self.tables.read("term_counts"), self.cleaner
        )

    def result(self) -> DataFrame:
        """Return the current term counts per class."""
        return self.tables.read("term_counts").filter(F.col("term") != EVERY_TEXT)
