"""Term importance for sentiment, across a corpus and for individual model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.labels import to_class_name
from reeltone.operators import naive_bayes
from reeltone.operators.model import Model
from reeltone.operators.ranking import get_top_per_group
from reeltone.operators.vectorizers import count_terms


def get_distinctive_words(cleaned_df: DataFrame, n_words: int = 10) -> DataFrame:
    """Return the most distinctive words for each class of cleaned, labelled text.

    The most frequent words are similar in both classes, and the most extreme ratios are noise from
    rare words. Words are therefore ranked by ``z_score``, their log-ratio between the classes divided
    by its standard error. See Monroe, Colaresi and Quinn, "Fightin' Words" (2008).
    """
    log_probs_df, _ = naive_bayes.compute_term_log_probabilities(
        naive_bayes.count_terms_by_class(cleaned_df)
    )
    log_ratio = F.col("log_p_positive") - F.col("log_p_negative")
    standard_error = F.sqrt(
        1 / (F.col("n_positive") + 1) + 1 / (F.col("n_negative") + 1)
    )
    z_scores_df = log_probs_df.filter(log_ratio != 0).select(
        to_class_name(log_ratio > 0).alias("sentiment"),
        F.col("term").alias("word"),
        "n_negative",
        "n_positive",
        (F.abs(log_ratio) / standard_error).alias("z_score"),
    )
    return get_top_per_group(
        z_scores_df, ["sentiment"], [F.desc("z_score"), F.col("word")], n_words
    )


def get_top_contributing_terms(
    reviews_df: DataFrame, model: Model, n_terms: int = 3, id_column: str = "review_id"
) -> DataFrame:
    """Return the terms with the largest absolute contribution to each review's margin.

    A review's margin is the intercept plus the ``contribution`` values of all its terms. Reviews
    with no in-vocabulary terms produce no rows.
    """
    analyzed_df = model.vectorizer.analyze(
        model.cleaner.clean(reviews_df.select(id_column, "review"))
    )
    term_counts_df = count_terms(analyzed_df.repartition(id_column))
    weight = model.vectorizer.weight(F.col("occurrences"), F.col("idf"), id_column)
    contributions_df = model.weights.attach_to(
        term_counts_df, [id_column], "inner"
    ).select(
        id_column, "term", "occurrences", (weight * F.col("coef")).alias("contribution")
    )
    return get_top_per_group(
        contributions_df,
        [id_column],
        [F.abs("contribution").desc(), F.col("term")],
        n_terms,
    )
