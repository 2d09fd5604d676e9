"""Data profiling for review tables: completeness, duplicates, class balance and word frequencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.functions.labels import NEGATIVE, POSITIVE
from reeltone.operators.ranking import get_top_per_group
from reeltone.operators.rows import quoted_col
from reeltone.operators.vectorizers import compute_term_statistics


def union_with_key(
    dfs_by_key: Mapping[object, DataFrame], key_column: str = "dataset"
) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's key as the first column."""
    keyed_dfs = (
        df.select(F.lit(key).alias(key_column), "*") for key, df in dfs_by_key.items()
    )
    return reduce(DataFrame.unionByName, keyed_dfs)


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, type and non-null count, along with the total row count."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(quoted_col(name)).alias("n_non_null"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def compute_label_distribution(reviews_df: DataFrame) -> DataFrame:
    """Return the count and fraction of rows for each exact ``sentiment`` value, including null."""
    total = reviews_df.agg(F.count("*")).scalar()
    counts_df = reviews_df.groupBy("sentiment").agg(F.count("*").alias("n_reviews"))
    return counts_df.withColumn("share", F.col("n_reviews") / total)


def count_duplicates(reviews_df: DataFrame) -> DataFrame:
    """Count duplicate rows by text (``review``) and by text and label (``review_sentiment``).

    First occurrences are not counted. Both counts use one scan, and only text digests are shuffled.
    """
    per_text_df = (
        reviews_df.groupBy(
            text.fingerprint(F.col("review")).alias("digest"), "sentiment"
        )
        .count()
        .groupBy("digest")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("labels"),
            F.max("count").alias("copies_under_one_label"),
        )
    )
    n_rows = F.zeroifnull(F.sum("copies"))
    aggregates_by_key = {
        "review": (F.count("*"), F.max("copies")),
        "review_sentiment": (
            F.zeroifnull(F.sum("labels")),
            F.max("copies_under_one_label"),
        ),
    }
    rows = (
        F.struct(
            F.lit(dedup_key).alias("basis"),
            n_rows.alias("n_rows"),
            n_distinct.alias("n_distinct"),
            (n_rows - n_distinct).alias("n_duplicates"),
            F.zeroifnull(max_group_size).alias("largest_group"),
        )
        for dedup_key, (n_distinct, max_group_size) in aggregates_by_key.items()
    )
    return per_text_df.agg(F.array(*rows).alias("bases")).select(F.inline("bases"))


def find_duplicate_groups(reviews_df: DataFrame) -> DataFrame:
    """Summarize each duplicated text: its first row's id and label, label counts and a conflict flag."""
    sentiment = F.col("sentiment")
    groups_df = reviews_df.groupBy(
        text.fingerprint(F.col("review")).alias("digest")
    ).agg(
        F.min("review_id").alias("kept_id"),
        F.min_by(sentiment, "review_id").alias("kept_sentiment"),
        F.count("*").alias("n_copies"),
        F.count_if(sentiment == POSITIVE).alias("n_positive"),
        F.count_if(sentiment == NEGATIVE).alias("n_negative"),
    )
    n_copies = F.col("n_copies")
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    label_checks = {
        "n_other": n_copies - n_positive - n_negative,
        "conflicting": (n_positive > 0) & (n_negative > 0),
    }
    return groups_df.filter(n_copies > 1).withColumns(label_checks).drop("digest")


def word_counts(cleaned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tokenize ``processed`` and count the ``occurrences`` of each ``word`` per group."""
    tokens_df = cleaned_df.select(
        *by, F.explode(text.split_on_spaces(F.col("processed"))).alias("word")
    )
    return tokens_df.groupBy(*by, "word").agg(F.count("*").alias("occurrences"))


def top_words(counts_df: DataFrame, by: Sequence[str], n_words: int = 10) -> DataFrame:
    """Return each group's most frequent words from :func:`word_counts`, breaking ties by code-point order."""
    top_df = get_top_per_group(
        counts_df, by, [F.desc("occurrences"), F.col("word")], n_words
    )
    return top_df.select(*by, "place", "word", "occurrences")


def get_top_bigrams(
    cleaned_df: DataFrame, by: Sequence[str], n_bigrams: int = 10
) -> DataFrame:
    """Return each group's most frequent bigrams with their document frequencies."""
    bigrams = F.sort_array(text.build_bigrams(text.words(F.col("processed"))))
    stats_df = compute_term_statistics(
        cleaned_df.select(*by, bigrams.alias("terms")), by=by
    )
    counts_df = stats_df.withColumnsRenamed({"term": "bigram", "n_docs": "n_reviews"})
    top_df = get_top_per_group(
        counts_df, by, [F.desc("occurrences"), F.col("bigram")], n_bigrams
    )
    return top_df.select(*by, "place", "bigram", "occurrences", "n_reviews")


def summarize_tokens(cleaned_df: DataFrame) -> DataFrame:
    """Count reviews, empty reviews, total tokens and distinct tokens in a single pass."""
    tokens = F.posexplode_outer(text.split_on_spaces(F.col("processed"))).alias(
        "position", "token"
    )
    token = F.col("token")
    is_first_position = F.zeroifnull("position") == 0
    return (
        cleaned_df.select(tokens)
        .groupBy(token)
        .agg(F.count(token).alias("uses"), F.count_if(is_first_position).alias("texts"))
        .agg(
            F.zeroifnull(F.sum("texts")).alias("n_reviews"),
            F.zeroifnull(F.sum(F.when(token.isNull(), F.col("texts")))).alias(
                "n_empty"
            ),
            F.zeroifnull(F.sum("uses")).alias("n_tokens"),
            F.count(token).alias("n_distinct_tokens"),
        )
    )
