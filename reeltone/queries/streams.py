"""Backfills that replay stored tables through a streaming job and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators.scoring import Scorer
from reeltone.queries.inputs import get_basic_cleaner, saved_models
from reeltone.sources.tables import Tables
from reeltone.storage import new_run_folder
from reeltone.streaming.learning import (
    DistinctReviews,
    IncrementalNaiveBayes,
    LiveVocabulary,
)
from reeltone.streaming.monitoring import DailyTopWords, LiveMetrics, SentimentWindows
from reeltone.streaming.scoring import EventPredictions, FilePredictions


def stream_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed event exactly once with the latest model."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "event-scores")
    job = EventPredictions.from_store(saved_models(tables), run_dir)
    job.backfill(tables)
    return job.result()


def stream_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each fetched file as it arrives, and score its reviews with the latest model."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "file-scores")
    job = FilePredictions.from_store(saved_models(tables), run_dir)
    job.backfill(tables)
    return job.result()


def stream_dedupe_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of training reviews by text."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "distinct")
    job = DistinctReviews(spark, run_dir)
    job.backfill(tables)
    return job.result()


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's term counts and document frequencies."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "live-terms")
    job = LiveVocabulary(spark, run_dir, get_basic_cleaner(tables))
    job.backfill(tables)
    return job.result()


def stream_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the ten most frequent words per day and predicted class."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "top-words")
    job = DailyTopWords.from_store(saved_models(tables), run_dir)
    job.backfill(tables)
    return job.result()


def stream_sentiment_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each film's negative prediction rate over 24-hour sliding windows, excluding late events."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "windows")
    job = SentimentWindows.from_store(saved_models(tables), run_dir)
    job.backfill(tables)
    return job.result()


def stream_live_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join predictions with delayed ground-truth labels, and maintain daily confusion counts."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "live-metrics")
    job = LiveMetrics.from_store(saved_models(tables), run_dir)
    job.backfill(tables)
    return job.result()


def stream_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes incrementally on the stream of training reviews, then score the test reviews."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "live-model")
    job = IncrementalNaiveBayes(spark, run_dir, get_basic_cleaner(tables))
    job.backfill(tables)
    scored = Scorer(job.model()).score(
        tables.read_texts("test_reviews").select("review_id", "review")
    )
    return scored.select("review_id", "margin", "predictions")
