"""Sentiment trends by title, platform and time, and vocabulary drift in incoming text.

All window functions run over pre-aggregated counts, so even a heavily reviewed title or platform
contributes only one row per day or week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.labels import NEGATIVE, POSITIVE
from reeltone.functions.times import utc_date, utc_week_start
from reeltone.operators.feed import current_versions
from reeltone.operators.model import Model
from reeltone.operators.profiling import top_words, word_counts
from reeltone.operators.ranking import with_sorted_row_numbers
from reeltone.operators.scoring import Scorer
from reeltone.storage import materialize

LOOKBACK_DAYS = 7


def rank_titles(predictions_df: DataFrame) -> DataFrame:
    """Rank all titles by share of positive reviews, then by review count."""
    titles_df = (
        predictions_df.filter(F.col("title_id").isNotNull())
        .groupBy("title_id")
        .agg(*_build_count_aggregates(POSITIVE))
        .withColumn("positive_share", F.col("n_positive") / F.col("n_reviews"))
    )
    sort_keys = [F.desc("positive_share"), F.desc("n_reviews"), F.col("title_id")]
    return with_sorted_row_numbers(titles_df, sort_keys, "place")


def compute_weekly_platform_trend(predictions_df: DataFrame) -> DataFrame:
    """Return each platform's negative share by posting week, along with the previous week's share."""
    previous_week = (
        Window.partitionBy("platform")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        predictions_df.filter(F.col("posted_at").isNotNull())
        .groupBy("platform", utc_week_start(F.col("posted_at")).alias("week_start"))
        .agg(*_build_count_aggregates(NEGATIVE))
        .withColumn("negative_share", F.col("n_negative") / F.col("n_reviews"))
        .withColumn("previous_share", F.max("negative_share").over(previous_week))
    )


def flag_negative_shifts(predictions_df: DataFrame) -> DataFrame:
    """Flag the days on which a title's reviews are mostly negative after a mostly positive week."""
    lookback_window = (
        Window.partitionBy("title_id")
        .orderBy(F.unix_date("posted_on"))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    is_negative = 2 * F.col("n_negative") > F.col("n_reviews")
    was_positive = 2 * F.col("prior_negative") < F.col("prior_reviews")
    return (
        predictions_df.filter(
            F.col("title_id").isNotNull() & F.col("posted_at").isNotNull()
        )
        .groupBy("title_id", utc_date(F.col("posted_at")).alias("posted_on"))
        .agg(*_build_count_aggregates(NEGATIVE))
        .withColumns(
            {
                "prior_reviews": F.zeroifnull(F.sum("n_reviews").over(lookback_window)),
                "prior_negative": F.zeroifnull(
                    F.sum("n_negative").over(lookback_window)
                ),
            }
        )
        .withColumn("alert", is_negative & was_positive)
    )


def get_top_complaint_words(
    feed_df: DataFrame, scorer: Scorer, n_words: int = 10
) -> DataFrame:
    """Return each title's most frequent words in the latest review versions predicted negative."""
    latest_df = current_versions(
        feed_df.select("review_id", "event_id", "posted_at", "title_id", "review")
    )
    title_reviews_df = latest_df.filter(F.col("title_id").isNotNull()).select(
        "review_id", "title_id", "review"
    )
    cleaned_df = materialize(scorer.cleaner.clean(title_reviews_df))
    negative_df = scorer.score_cleaned(cleaned_df).filter(
        F.col("predictions") == NEGATIVE
    )
    counts_df = word_counts(
        cleaned_df.join(negative_df, "review_id", "left_semi"), ["title_id"]
    )
    return top_words(counts_df, ["title_id"], n_words)


def compute_weekly_coverage(feed_df: DataFrame, model: Model) -> DataFrame:
    """Compute the model's out-of-vocabulary counts and rate by the week events were received.

    One aggregation supports two distinct counts: in-vocabulary occurrences are grouped by event,
    to count events with at least one known term, and out-of-vocabulary occurrences by term.
    """
    week_start = utc_week_start(F.col("received_at")).alias("week_start")
    cleaned_df = model.cleaner.clean(
        feed_df.select("event_id", week_start, "review").distinct()
    )
    terms = F.posexplode_outer(
        model.vectorizer.terms(F.col("processed")).cast("array<string>")
    )
    occurrences_df = cleaned_df.select(
        "event_id", "week_start", terms.alias("position", "term")
    )
    in_vocabulary = F.col("idf").isNotNull()
    unknown_term = F.col("unknown_term")
    return (
        model.weights.select("idf")
        .attach_to(occurrences_df, spread_by=["event_id"])
        .groupBy(
            "week_start",
            F.when(in_vocabulary, F.col("event_id")).alias("seen_event"),
            F.when(~in_vocabulary, F.col("term")).alias("unknown_term"),
        )
        .agg(
            F.count("term").alias("uses"),
            F.count_if(F.zeroifnull("position") == 0).alias("events"),
        )
        .groupBy("week_start")
        .agg(
            F.sum("events").alias("n_events"),
            (F.sum("events") - F.count("seen_event")).alias("n_blind"),
            F.sum("uses").alias("n_terms"),
            F.sum(F.when(unknown_term.isNotNull(), F.col("uses")).otherwise(0)).alias(
                "n_unknown"
            ),
            F.count(unknown_term).alias("n_distinct_unknown"),
        )
        .withColumn("unknown_share", F.try_divide("n_unknown", "n_terms"))
    )


def _build_count_aggregates(class_name: str) -> list[Column]:
    class_count = F.count_if(F.col("predictions") == class_name)
    return [F.count("*").alias("n_reviews"), class_count.alias(f"n_{class_name}")]
