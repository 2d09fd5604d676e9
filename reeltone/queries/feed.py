"""Live feed predictions, sentiment trends by film and platform, and model monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators import metrics, trends
from reeltone.operators.feed import current_predictions, with_truth
from reeltone.operators.scoring import Scorer
from reeltone.plans import live
from reeltone.queries.inputs import load_latest_model, saved_models
from reeltone.session import create_local_df
from reeltone.sources.tables import Tables
from reeltone.storage import new_run_folder


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current predictions table in weekly batches and return the table."""
    tables = Tables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "current")
    prediction_table = live.PredictionTable(spark, folder, load_latest_model(tables))
    prediction_table.upsert_weeks(tables.read("review_feed"))
    return prediction_table.rows()


def rescore_with_new_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the live reviews whose prediction differs between the latest and previous models."""
    tables = Tables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "rescoring")
    models = saved_models(tables).newest(2)
    if len(models) < 2:
        return create_local_df(spark, [], live.FLIP_SCHEMA)
    return live.rescore(
        tables.read("review_feed"), old=models[1], new=models[0], folder=folder
    )


def attach_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live review's prediction to its latest ground-truth label."""
    tables = Tables(spark, data_dir)
    feed = tables.read("review_feed")
    labels = tables.read("feed_labels")
    return with_truth(feed, labels, Scorer(load_latest_model(tables)))


def confusion_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion matrix for each platform."""
    counts = metrics.compute_confusion_counts(
        attach_truth(spark, data_dir), ["platform"]
    )
    return metrics.confusion_matrix(counts, ["platform"])


def title_sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by their share of live reviews predicted positive."""
    return trends.rank_titles(_get_current_predictions(Tables(spark, data_dir)))


def platform_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's weekly share of negative reviews, along with the previous week's share."""
    return trends.compute_weekly_platform_trend(
        _get_current_predictions(Tables(spark, data_dir))
    )


def negative_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a film's predicted sentiment turns negative."""
    return trends.flag_negative_shifts(
        _get_current_predictions(Tables(spark, data_dir))
    )


def complaint_words_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's ten most frequent words in the live reviews predicted negative."""
    tables = Tables(spark, data_dir)
    return trends.get_top_complaint_words(
        tables.read("review_feed"), Scorer(load_latest_model(tables))
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's weekly out-of-vocabulary rate on the feed."""
    tables = Tables(spark, data_dir)
    return trends.compute_weekly_coverage(
        tables.read("review_feed"), load_latest_model(tables)
    )


def _get_current_predictions(tables: Tables) -> DataFrame:
    return current_predictions(
        tables.read("review_feed"), Scorer(load_latest_model(tables))
    )
