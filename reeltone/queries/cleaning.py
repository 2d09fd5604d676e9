"""Corpus-level text cleaning, tokenization, stemming and lemmatization queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.rows import deduplicate_by_text
from reeltone.plans import comparison
from reeltone.queries.inputs import get_basic_cleaner
from reeltone.sources.tables import Tables
from reeltone.storage import materialize, new_run_folder


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page with all HTML tags stripped, and with only line-break tags stripped."""
    pages = Tables(spark, data_dir).read_texts("pages", "page_id")
    html = F.col("html")
    return pages.select(
        "page_id",
        text.strip_tags(html).alias("without_tags"),
        text.strip_line_breaks(html).alias("without_breaks"),
        text.count_tags(html).alias("n_tags"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each training review and remove punctuation, with a variant that keeps ``!`` and ``?``."""
    review = F.col("review")
    return _read_raw_texts(Tables(spark, data_dir)).select(
        "review_id",
        text.normalize(review).alias("normalized"),
        text.normalize(review, keep="!?").alias("with_exclamations"),
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized tokens of each training review with their position and a stop word flag."""
    tables = Tables(spark, data_dir)
    return get_basic_cleaner(tables).tokenize(_read_raw_texts(tables))


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each training review and remove markup, punctuation and stop words."""
    return _with_token_count(_clean_training_reviews(spark, data_dir, "basic"))


def clean_keep_exclamations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each training review, keeping every ``!`` and ``?`` as a token. Tags are not stripped."""
    return _with_token_count(
        _clean_training_reviews(spark, data_dir, "preserve_exclamations")
    )


def clean_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the simple cleaner to each training review: strip only line-break tags and split on whitespace."""
    return _with_token_count(_clean_training_reviews(spark, data_dir, "simple"))


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each training review and apply Porter stemming to its tokens."""
    return _clean_training_reviews(spark, data_dir, "stem")


def lemmatize_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each training review, treating every token as a noun."""
    return _clean_training_reviews(spark, data_dir, "noun_lemma")


def lemmatize_by_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each training review using each token's most common part-of-speech tag."""
    return _clean_training_reviews(spark, data_dir, "lemma")


def lemmatize_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each training review, inferring each token's part of speech from its context."""
    tables = Tables(spark, data_dir)
    cleaner = Cleaner.named("lemma_in_context", tables.language)
    return cleaner.fit_and_clean(_read_raw_texts(tables), count_changes=True)[1]


def compare_normalizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the training corpus with its stem and noun lemma."""
    tables = Tables(spark, data_dir)
    return comparison.compare_normalizers(tables.read("train_reviews"), tables.language)


def compare_cleaners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cleaner's output for the training and test sets, and compare text and vocabulary sizes."""
    tables = Tables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "cleaners")
    deduplicated = materialize(
        deduplicate_by_text(tables.read("train_reviews").select("review_id", "review"))
    )
    datasets = {"train": deduplicated, "test": tables.read_texts("test_reviews")}
    return comparison.compare_cleaners(datasets, tables.language, folder)


def _read_raw_texts(tables: Tables) -> DataFrame:
    return tables.read_texts("train_reviews").select("review_id", "review")


def _clean_training_reviews(
    spark: SparkSession, data_dir: str, cleaner: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return Cleaner.named(cleaner, tables.language).clean(
        _read_raw_texts(tables), count_changes=True
    )


def _with_token_count(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("n_tokens", text.token_count(F.col("processed")))
