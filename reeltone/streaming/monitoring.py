"""Streaming jobs that monitor sentiment and model quality as reviews arrive.

These jobs avoid watermarks, which would drop different rows depending on micro-batch boundaries.
They store additive counts, so a late row updates its day or window whenever it arrives. The history that a
batch needs is kept in Spark's keyed state, so the cost per batch does not grow over time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.labels import NEGATIVE, is_valid_label
from reeltone.functions.times import MICROS_PER_HOUR, utc_date
from reeltone.operators.feed import paired_confusion
from reeltone.operators.metrics import (
    CONFUSION_MATRIX_CELLS,
    with_classification_metrics,
)
from reeltone.operators.profiling import top_words, word_counts
from reeltone.operators.row_scoring import can_broadcast_model, with_scores
from reeltone.operators.rows import get_columns_except
from reeltone.sources.batches import TableSpec
from reeltone.streaming.copies import deduplicate_stream
from reeltone.streaming.job import merge_by_sum
from reeltone.streaming.scoring import ScoringJob

DAY_CLASS_KEYS = ["received_on", "predictions"]

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
MAX_DELAY_HOURS = 24

VERDICT_WINDOW_HOURS = 168
TIMELINE_KEYS = ["review_id", "week"]


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return each word's latest count per day and class. Counts only increase, so the latest is the maximum."""
    return rows.groupBy(*DAY_CLASS_KEYS, "word").agg(
        F.max("occurrences").alias("occurrences")
    )


def _merge_top_words(rows: DataFrame) -> DataFrame:
    return top_words(_get_latest_counts(rows), DAY_CLASS_KEYS)


class DailyTopWords(ScoringJob):
    """Tracks the ten most frequent words per arrival date and predicted class.

    A word can enter the top ten only when its count changes, so each batch ranks only the totals that it
    updated. If the model cannot be broadcast, scoring runs after the stateful operators, so the previous
    totals for the batch's dates are read from the table instead of from streaming state.
    """

    OUTPUT_MODE = "update"
    SCORES_BEFORE_STATE = True
    TABLES = {
        "word_counts": TableSpec(
            "received_on date, predictions string, word string, occurrences long",
            _get_latest_counts,
        ),
        "top_words": TableSpec(
            "received_on date, predictions string, place int, word string, occurrences long",
            _merge_top_words,
        ),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_on = utc_date(F.col("received_at")).alias("received_on")
        events_df = deduplicate_stream(stream.select("event_id", received_on, "review"))
        return (
            self._count_words(events_df)
            if can_broadcast_model(self.model)
            else events_df
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        totals_df = self.hold(
            batch_df
            if can_broadcast_model(self.model)
            else self._totals_from_table(batch_df)
        )
        return {
            "word_counts": totals_df,
            "top_words": top_words(totals_df, DAY_CLASS_KEYS),
        }

    def result(self) -> DataFrame:
        """Return the current top words."""
        return self.tables.read("top_words")

    def _count_words(self, events_df: DataFrame) -> DataFrame:
        return word_counts(
            with_scores(events_df, self.model, "event_id"), DAY_CLASS_KEYS
        )

    def _totals_from_table(self, batch_df: DataFrame) -> DataFrame:
        events_df = self.hold(batch_df)
        day = F.col("received_on")
        date_range = events_df.agg(F.min(day), F.max(day)).first()
        previous_df = (
            self.tables.read("word_counts")
            .filter(day.between(*date_range))
            .withColumnRenamed("occurrences", "before")
        )
        joined_df = self._count_words(events_df).join(
            previous_df, [*DAY_CLASS_KEYS, "word"], "left"
        )
        return joined_df.withColumn(
            "occurrences", F.col("occurrences") + F.zeroifnull("before")
        ).drop("before")


class SentimentWindows(ScoringJob):
    """Tracks each title's share of negative reviews over sliding windows of posting time.

    Events with no title or posting time, or received more than a day after posting, are quarantined.
    """

    TABLES = {
        "windows": TableSpec(
            "title_id long, window_start timestamp, n_events long, n_negative long",
            merge_by_sum("title_id", "window_start"),
        ),
        "set_aside": TableSpec(
            "event_id long, review_id long, title_id long, posted_at timestamp, "
            "received_at timestamp, review string, reason string"
        ),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("posted_at")
        rejection_reason = (
            F.when(F.col("title_id").isNull(), "no_title")
            .when(F.col("posted_at").isNull(), "no_posting_time")
            .when(delay_micros > MAX_DELAY_HOURS * MICROS_PER_HOUR, "late")
        )
        return deduplicate_stream(stream.drop("platform")).withColumn(
            "reason", rejection_reason
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        events_df = self.hold(batch_df)
        is_valid = F.col("reason").isNull()
        valid_df = events_df.filter(is_valid).select(
            "event_id", "title_id", "posted_at", "review"
        )
        windows_df = (
            self.scorer.score(valid_df)
            .groupBy("title_id", F.window("posted_at", WINDOW_LENGTH, WINDOW_SLIDE))
            .agg(
                F.count("*").alias("n_events"),
                F.count_if(F.col("predictions") == NEGATIVE).alias("n_negative"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return {"windows": windows_df, "set_aside": events_df.filter(~is_valid)}

    def result(self) -> DataFrame:
        """Return all windows with their negative share, including windows that are still open."""
        negative_share = F.col("n_negative") / F.col("n_events")
        return self.tables.read("windows").withColumn("negative_share", negative_share)


class LiveMetrics(ScoringJob):
    """Tracks a daily confusion matrix of predictions against labels assigned within a week of each event.

    An event-label pair is counted in the batch that completes it: new events are joined to all labels, and
    earlier events to new labels. A stream-stream join would emit every pair for a review with many edits
    and labels. Instead, the state has one timeline per review and week, containing that week's events and the
    labels that may match them, and a batch receives only the timelines that it updates. Apart from the deduplication
    keys, the state stores each event once and each label twice, regardless of the number of batches. Each timeline
    must fit in one task. If the model cannot be broadcast, it stores each event's text instead of its prediction.
    """

    SOURCES = ("review_feed", "feed_labels")
    OUTPUT_MODE = "update"
    SCORES_BEFORE_STATE = True
    TABLES = {
        "daily": TableSpec(
            "received_on date, tn long, fp long, fn long, tp long",
            merge_by_sum("received_on"),
        ),
    }

    def prepare(self, feed_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        events_df = feed_df.select("event_id", "review_id", "received_at", "review")
        valid_labels_df = labels_df.filter(is_valid_label(F.col("sentiment"))).select(
            "review_id", "sentiment", "labelled_at"
        )
        keys_df = events_df.drop("review").unionByName(
            valid_labels_df, allowMissingColumns=True
        )
        new_entries_df = _with_week_buckets(
            deduplicate_stream(keys_df, ["event_id", *valid_labels_df.columns])
        ).withColumn("is_new", F.lit(True))
        if can_broadcast_model(self.model):
            events_df = with_scores(events_df, self.model).select(
                "event_id", "review_id", "received_at", "predictions"
            )
        entries_df = _with_week_buckets(
            events_df.unionByName(valid_labels_df, allowMissingColumns=True)
        )
        entry_struct = F.struct(*get_columns_except(entries_df, *TIMELINE_KEYS))
        timelines_df = entries_df.groupBy(*TIMELINE_KEYS).agg(
            F.collect_set(entry_struct).alias("entries")
        )
        state_entries_df = timelines_df.select(
            *TIMELINE_KEYS, F.inline("entries"), F.lit(False).alias("is_new")
        )
        return state_entries_df.unionByName(new_entries_df, allowMissingColumns=True)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        is_event = F.isnotnull("event_id")
        is_new = F.col("is_new")
        agg_columns = (
            "is_new",
            "predictions" if can_broadcast_model(self.model) else "review",
        )
        entries_df = batch_df.groupBy(*get_columns_except(batch_df, *agg_columns)).agg(
            *(F.max(name).alias(name) for name in agg_columns)
        )
        entries_df = self.hold(
            entries_df
            if can_broadcast_model(self.model)
            else self.scorer.score(self.hold(entries_df))
        )
        events_df = entries_df.filter(is_event).withColumn("new_events", is_new)
        labels_df = entries_df.filter(~is_event)

        def with_join_key(rows: DataFrame, match_new_events: bool) -> DataFrame:
            return rows.withColumn("new_events", F.lit(match_new_events))

        keyed_labels_df = with_join_key(labels_df, True).union(
            with_join_key(labels_df.filter(is_new), False)
        )
        return {
            "daily": paired_confusion(
                events_df,
                keyed_labels_df,
                [*TIMELINE_KEYS, "new_events"],
                VERDICT_WINDOW_HOURS,
            )
        }

    def result(self) -> DataFrame:
        """Return the confusion matrix counts and accuracy for each day that has event-label pairs."""
        return with_classification_metrics(self.tables.read("daily")).select(
            "received_on", *CONFUSION_MATRIX_CELLS, "accuracy"
        )


def _with_week_buckets(rows: DataFrame) -> DataFrame:
    """Add a ``week`` bucket. Each label is exploded into two rows, as it may also match the previous week's events."""
    epoch_micros = F.unix_micros(F.coalesce("received_at", "labelled_at"))
    week = F.floor(
        epoch_micros.cast("decimal(20)") / (VERDICT_WINDOW_HOURS * MICROS_PER_HOUR)
    ).cast("long")
    return rows.withColumn(
        "week", F.explode(F.sequence(week - F.isnull("event_id").cast("int"), week))
    )
