"""Multinomial naive Bayes, fitted with a single aggregation.

Term probabilities use additive smoothing: ``smoothing`` is added to every count. Unlike in MLlib's
``NaiveBayes``, the class prior is not smoothed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.labels import CLASSES
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.lookup import Lookup
from reeltone.operators.model import NAIVE_BAYES, ClassSizes, Model
from reeltone.operators.vectorizers import EVERY_TEXT, Features, Vectorizer
from reeltone.storage import materialize_with_totals

RAW_COUNT_VECTORIZER = Vectorizer()


def count_terms_by_class(cleaned_df: DataFrame) -> DataFrame:
    """Count occurrences of each ``term`` in cleaned, labelled text as ``n_negative`` and ``n_positive``.

    The :data:`EVERY_TEXT` sentinel row holds the document count of each class. The counts are
    additive across batches and are sufficient to fit the model.
    """
    terms = F.concat(
        F.array(F.lit(EVERY_TEXT)), RAW_COUNT_VECTORIZER.terms(F.col("processed"))
    )
    return _sum_by_class(
        cleaned_df.select("label", F.explode_outer(terms).alias("term")),
        "term",
        F.lit(1),
    )


def compute_term_log_probabilities(
    counts_df: DataFrame, smoothing: float = 1.0
) -> tuple[DataFrame, float]:
    """Add ``log_p_negative`` and ``log_p_positive`` to :func:`count_terms_by_class` rows; also return the intercept."""
    is_term = F.col("term") != EVERY_TEXT
    counts_df, (*class_totals, n_negative, n_positive) = materialize_with_totals(
        counts_df,
        *(F.sum(F.when(is_term, count)) for count in _smooth_counts(smoothing)),
        *(
            F.zeroifnull(F.sum(F.when(~is_term, F.col(f"n_{name}"))))
            for name in CLASSES
        ),
    )
    intercept = _log_prior_odds(ClassSizes(n_negative, n_positive))
    return (
        _with_log_probabilities(counts_df.filter(is_term), class_totals, smoothing),
        intercept,
    )


def build_model_from_counts(
    counts_df: DataFrame, cleaner: Cleaner, smoothing: float = 1.0
) -> Model:
    """Build a model from the raw, uncapped term counts returned by :func:`count_terms_by_class`."""
    log_probs_df, intercept = compute_term_log_probabilities(counts_df, smoothing)
    # Raw counts are not IDF-weighted, so this value only needs to distinguish common terms from rare ones.
    idf = 1 - F.greatest("log_p_negative", "log_p_positive")
    weights = Lookup.of(log_probs_df.select("term", idf.alias("idf"), _coef()), "term")
    return Model(
        NAIVE_BAYES, NAIVE_BAYES, intercept, weights, cleaner, RAW_COUNT_VECTORIZER
    )


def coefficients(
    vectors: DataFrame, features: Features, sizes: ClassSizes, smoothing: float = 1.0
) -> tuple[DataFrame, float]:
    """Fit on labelled vectors, and return the ``(term_index, coef)`` rows and the intercept.

    Vocabulary terms that appear in no vector still get a smoothed probability.
    """
    entries = F.arrays_zip(
        F.col("indices").alias("term_index"), F.col("weights").alias("weight")
    )
    counts_df = _sum_by_class(
        vectors.select("label", F.inline(entries)), "term_index", F.col("weight")
    )
    all_terms_df, class_totals = materialize_with_totals(
        features.vocabulary.table.select("term_index")
        .join(counts_df, "term_index", "left")
        .fillna(0),
        *map(F.sum, _smooth_counts(smoothing)),
    )
    log_probs_df = _with_log_probabilities(all_terms_df, class_totals, smoothing)
    return log_probs_df.select("term_index", _coef()), _log_prior_odds(sizes)


def _sum_by_class(df: DataFrame, key: str, value: Column) -> DataFrame:
    totals = (
        F.sum(F.when(F.col("label") == label, value).otherwise(0)).alias(f"n_{name}")
        for label, name in enumerate(CLASSES)
    )
    return df.groupBy(key).agg(*totals)


def _smooth_counts(smoothing: float) -> list[Column]:
    return [F.col(f"n_{name}") + smoothing for name in CLASSES]


def _with_log_probabilities(
    counts_df: DataFrame, class_totals: list[float], smoothing: float
) -> DataFrame:
    per_class = zip(CLASSES, _smooth_counts(smoothing), class_totals)
    return counts_df.withColumns(
        {
            f"log_p_{name}": F.log(count / F.lit(total))
            for name, count, total in per_class
        }
    )


def _coef() -> Column:
    return (F.col("log_p_positive") - F.col("log_p_negative")).alias("coef")


def _log_prior_odds(sizes: ClassSizes) -> float:
    return math.log(sizes.require_both().positive / sizes.negative)
