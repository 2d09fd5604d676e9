"""Batch scoring and evaluation of saved models on the test reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltone.functions.labels import is_valid_label
from reeltone.functions.text import word_count
from reeltone.operators import metrics
from reeltone.operators.explanations import get_top_contributing_terms
from reeltone.operators.scoring import Scorer, score_with_models
from reeltone.operators.sketches import estimate_roc_auc
from reeltone.plans.inference import RATIOS, evaluate, infer, score_reviews
from reeltone.queries.inputs import load_latest_model, saved_models
from reeltone.sources.tables import Tables
from reeltone.storage import new_run_folder

WORDS_PER_BAND = 100
ERRORS_PER_CLASS = 100


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved models with timestamps parsed from their names, and flag the one used for scoring."""
    return saved_models(Tables(spark, data_dir)).catalog()


def batch_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every test review with the latest model and write the predictions as CSV."""
    tables = Tables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "inference")
    reviews = tables.read_texts("test_reviews").drop("sentiment")
    return infer(reviews, load_latest_model(tables), folder).predictions


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest model on the test reviews and write its report, confusion matrix and ROC curve."""
    tables = Tables(spark, data_dir)
    folder = output_dir or new_run_folder(spark, "evaluation")
    model = load_latest_model(tables)
    return evaluate(
        score_reviews(tables.read_texts("test_reviews"), model), model.name, folder
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion matrix on the test reviews."""
    scored = _score_test_reviews(Tables(spark, data_dir))
    return metrics.confusion_matrix(metrics.compute_confusion_counts(scored))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest model's precision, recall and F1 per class, with accuracy and averages."""
    scored = _score_test_reviews(Tables(spark, data_dir))
    return metrics.classification_report(metrics.compute_confusion_counts(scored))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's ROC curve on the test reviews, dropping redundant points."""
    return metrics.compute_roc_points(
        metrics.compute_confusion_by_threshold(
            _score_test_reviews(Tables(spark, data_dir))
        )
    )


def accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy by raw review length, in 100-word buckets."""
    tables = Tables(spark, data_dir)
    length_bucket = (
        F.floor(F.zeroifnull(word_count(F.col("review"))) / WORDS_PER_BAND)
        * WORDS_PER_BAND
    )
    is_correct = F.col("predictions") == F.col("sentiment")
    return (
        Scorer(load_latest_model(tables))
        .score(
            _read_labelled_test_reviews(tables).withColumn("min_words", length_bucket)
        )
        .groupBy("min_words")
        .agg(F.count("*").alias("n_reviews"), F.count_if(is_correct).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_reviews"))
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 test reviews per class that the latest model misclassifies with the highest confidence."""
    tables = Tables(spark, data_dir)
    errors = metrics.get_most_confident_errors(
        _score_test_reviews(tables), ERRORS_PER_CLASS
    )
    texts = tables.read("test_reviews").select("review_id", "review")
    return texts.join(F.broadcast(errors), "review_id").select(
        "sentiment", "place", "review_id", "score", "review"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to the latest model's prediction for each test review."""
    tables = Tables(spark, data_dir)
    return get_top_contributing_terms(
        tables.read_texts("test_reviews"), load_latest_model(tables)
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test review with every saved model."""
    tables = Tables(spark, data_dir)
    reviews = tables.read_texts("test_reviews").select("review_id", "review")
    prediction = (F.col("margin") > 0).cast("int").alias("prediction")
    scored = score_with_models(reviews, saved_models(tables).all_models())
    return scored.select("model_name", "review_id", "margin", "probability", prediction)


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models by their accuracy on the test reviews."""
    tables = Tables(spark, data_dir)
    summary = metrics.summarize_metrics(
        metrics.compute_confusion_by_threshold(
            _score_with_all_models(tables), ["model_name"]
        ),
        ["model_name"],
    )
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), "model_name"))
    return (
        tables.read("saved_models")
        .join(summary, "model_name", "left")
        .fillna(0.0, ["accuracy", "precision", "recall", "f1"])
        .select("model_name", "classifier", *RATIOS, rank.alias("place"))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's ROC AUC from sketches of its scores."""
    tables = Tables(spark, data_dir)
    estimates = estimate_roc_auc(_score_with_all_models(tables), ["model_name"])
    models = tables.read("saved_models").select("model_name")
    return models.join(estimates, "model_name", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def _read_labelled_test_reviews(tables: Tables) -> DataFrame:
    reviews = tables.read_texts("test_reviews").select(
        "review_id", "sentiment", "review"
    )
    return reviews.filter(is_valid_label(F.col("sentiment")))


def _score_test_reviews(tables: Tables) -> DataFrame:
    return score_reviews(_read_labelled_test_reviews(tables), load_latest_model(tables))


def _score_with_all_models(tables: Tables) -> DataFrame:
    return score_with_models(
        _read_labelled_test_reviews(tables), saved_models(tables).all_models()
    )
