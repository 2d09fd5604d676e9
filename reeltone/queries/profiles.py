"""Review profiling: completeness, duplicates, labels, lengths and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.text import char_count, word_count
from reeltone.operators import lengths, profiling, sketches
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.explanations import get_distinctive_words
from reeltone.operators.profiling import union_with_key
from reeltone.operators.rows import get_training_rows
from reeltone.plans import exploration
from reeltone.queries.inputs import (
    get_basic_cleaner,
    get_cleaned_training_rows,
    read_review_datasets,
    read_review_texts,
)
from reeltone.sources.tables import Tables
from reeltone.storage import materialize, new_run_folder

PERCENTILES = (25, 50, 75, 90, 99)


def explore_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full exploratory analysis of the training and test reviews, and return its report."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "exploration")
    return exploration.explore(
        *read_review_texts(tables).values(), tables.language, run_dir
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, column types and non-null counts for the training and test sets."""
    datasets = read_review_datasets(Tables(spark, data_dir))
    return union_with_key(
        {
            name: profiling.compute_column_profile(reviews)
            for name, reviews in datasets.items()
        }
    )


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the training and test sets, by text alone and by text and label."""
    datasets = read_review_datasets(Tables(spark, data_dir))
    return union_with_key(
        {
            name: profiling.count_duplicates(reviews)
            for name, reviews in datasets.items()
        }
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate training texts, with the retained row and any label conflicts."""
    return profiling.find_duplicate_groups(
        Tables(spark, data_dir).read("train_reviews")
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per raw label value, to check class balance and find invalid labels."""
    datasets = read_review_datasets(Tables(spark, data_dir))
    return union_with_key(
        {
            name: profiling.compute_label_distribution(reviews)
            for name, reviews in datasets.items()
        }
    )


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each raw training review in words and in code points."""
    reviews = Tables(spark, data_dir).read_texts("train_reviews")
    review_col = F.col("review")
    return reviews.select(
        "review_id",
        word_count(review_col).alias("n_words"),
        char_count(review_col).alias("n_chars"),
    )


def describe_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training and test review lengths, overall and by class, with exact quartiles."""
    return exploration.describe_by_class(read_review_texts(Tables(spark, data_dir)))


def char_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of training review character counts with 50 equal-width bins."""
    reviews = Tables(spark, data_dir).read("train_reviews")
    frequencies = materialize(
        lengths.count_length_frequencies(reviews, measures=["chars"])
    )
    return lengths.compute_histogram(
        frequencies, ["measure"], exploration.CHAR_BINS
    ).drop("measure")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word count histograms for the training and test sets, with automatic bin widths."""
    reviews = union_with_key(read_review_texts(Tables(spark, data_dir)))
    frequencies = materialize(
        lengths.count_length_frequencies(reviews, ["dataset"], ["words"])
    )
    return lengths.compute_histogram(frequencies, ["dataset"])


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the length histograms."""
    frequencies = exploration.compute_chart_frequencies(
        *read_review_texts(Tables(spark, data_dir)).values()
    )
    return lengths.density(frequencies, exploration.CHART_KEYS)


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent words per class in the training reviews."""
    tables = Tables(spark, data_dir)
    return exploration.get_top_words_by_class(
        tables.read("train_reviews"), tables.language
    )


def top_bigrams_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent bigrams per class in the training reviews."""
    tables = Tables(spark, data_dir)
    train_df = get_training_rows(tables.read("train_reviews").drop("title_id"))
    return profiling.get_top_bigrams(
        Cleaner.named("simple", tables.language).clean(train_df), ["sentiment"]
    )


def distinctive_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most discriminative words for each class."""
    return get_distinctive_words(get_cleaned_training_rows(Tables(spark, data_dir)))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles to compare the training, test and live feed distributions."""
    tables = Tables(spark, data_dir)
    datasets = {
        **read_review_texts(tables),
        "feed": tables.read_texts("review_feed", id_column=None),
    }
    reviews = union_with_key(
        {name: df.select("review") for name, df in datasets.items()}
    )
    return sketches.estimate_length_quantiles(reviews, ["dataset"], PERCENTILES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text, word and bigram cardinality in the training and test sets, to size downstream jobs."""
    tables = Tables(spark, data_dir)
    cleaner = get_basic_cleaner(tables)
    datasets = read_review_texts(tables)
    return union_with_key(
        {
            name: sketches.estimate_distinct_counts(df, cleaner)
            for name, df in datasets.items()
        }
    )
