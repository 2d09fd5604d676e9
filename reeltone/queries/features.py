"""Term extraction, vocabularies and sparse feature matrices. Matrices have one row per non-zero entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.operators.language import VECTORIZER_STOP_LIST
from reeltone.operators.sketches import estimate_frequent_terms
from reeltone.operators.vectorizers import (
    VECTORIZERS,
    Features,
    Vectorizer,
    count_terms,
    ngram_size,
)
from reeltone.plans.comparison import compare_matrices, lightly_cleaned
from reeltone.queries.inputs import get_basic_cleaner, get_cleaned_training_rows
from reeltone.sources.outputs import write_table
from reeltone.sources.tables import Tables
from reeltone.storage import join_path, new_run_folder

CELL = ("review_id", "term", "term_index")

# Counters per task. Keeps each estimate's undercount below 1/200,000 of total term occurrences.
SKETCH_COUNTERS = 200_000


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams and bigrams per cleaned training review, after removing the vectorizer's stop words."""
    tables = Tables(spark, data_dir)
    reviews = tables.read_texts("train_reviews").select("review_id", "review")
    vectorizer = Vectorizer(
        pairs=True, stop_words=tables.language.stop_words(VECTORIZER_STOP_LIST)
    )
    counts = count_terms(vectorizer.analyze(get_basic_cleaner(tables).clean(reviews)))
    term = F.col("term")
    return counts.filter(F.col("occurrences") > 0).select(
        "review_id", term, ngram_size(term).alias("n_words"), "occurrences"
    )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the training vocabulary: the 50,000 most frequent terms with their index and IDF."""
    features, _ = _fit_training_features(Tables(spark, data_dir))
    folder = output_dir or new_run_folder(spark, "vocabulary")
    return write_table(features.vocabulary.table, join_path(folder, "vocabulary"))


def sublinear_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training features: L2-normalized TF-IDF with sublinear term frequency."""
    features, analyzed = _fit_training_features(Tables(spark, data_dir))
    return features.cells(analyzed).select(*CELL, "weight", "label")


def apply_vectorizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the test reviews using the vocabulary and IDF fitted on the training set."""
    tables = Tables(spark, data_dir)
    features, _ = _fit_training_features(tables)
    test_reviews = get_basic_cleaner(tables).clean(
        tables.read_texts("test_reviews").select("review_id", "review")
    )
    return features.cells(features.vectorizer.analyze(test_reviews)).select(
        *CELL, "weight"
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the deduplicated reviews as counts of the 5,000 most frequent unigrams."""
    return _build_feature_matrix(spark, data_dir, "count").select(*CELL, "occurrences")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the deduplicated reviews as L2-normalized TF-IDF over the 5,000 most frequent unigrams."""
    return _build_feature_matrix(spark, data_dir, "tfidf").select(*CELL, "weight")


def ngram_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the deduplicated reviews as counts of the 5,000 most frequent unigrams and bigrams."""
    return _build_feature_matrix(spark, data_dir, "ngram_count").select(
        *CELL, "occurrences"
    )


def ngram_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the deduplicated reviews as L2-normalized TF-IDF over 5,000 unigrams and bigrams."""
    return _build_feature_matrix(spark, data_dir, "ngram_tfidf").select(*CELL, "weight")


def hashed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the deduplicated reviews as L2-normalized counts in 5,000 hash buckets, without fitting."""
    matrix = _build_feature_matrix(spark, data_dir, "hashed")
    return matrix.select("review_id", F.col("term_index").alias("bucket"), "weight")


def compare_vectorizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matrix shapes and first feature names across the five vectorizers."""
    tables = Tables(spark, data_dir)
    return compare_matrices(tables.read("train_reviews"), tables.language)


def approx_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5,000 most frequent unigrams and bigrams in bounded memory."""
    tables = Tables(spark, data_dir)
    vectorizer = VECTORIZERS["ngram_count"]
    cleaned = lightly_cleaned(tables.read("train_reviews"), tables.language)
    terms = vectorizer.terms(F.col("processed"))
    frequent_terms = estimate_frequent_terms(
        cleaned, terms, vectorizer.max_features, SKETCH_COUNTERS
    )
    return frequent_terms.select(
        "term", ngram_size(F.col("term")).alias("n_words"), "estimate"
    )


def _fit_training_features(tables: Tables) -> tuple[Features, DataFrame]:
    return VECTORIZERS["sublinear_tfidf"].fit_cleaned(get_cleaned_training_rows(tables))


def _build_feature_matrix(
    spark: SparkSession, data_dir: str, vectorizer: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    cleaned = lightly_cleaned(tables.read("train_reviews"), tables.language).drop(
        "sentiment"
    )
    features, analyzed = VECTORIZERS[vectorizer].fit_cleaned(cleaned)
    return features.cells(analyzed)
