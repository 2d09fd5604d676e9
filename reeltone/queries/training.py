"""Training data preparation, classifier fitting and model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.labels import to_class_name
from reeltone.functions.text import token_count
from reeltone.operators import naive_bayes
from reeltone.operators.model import LINEAR_SVC, LOGISTIC_REGRESSION, NAIVE_BAYES
from reeltone.operators.rows import get_training_rows
from reeltone.operators.scoring import Scorer
from reeltone.plans import configured, documents, experiments, live, tuning
from reeltone.plans.backtest import backtest_weekly
from reeltone.plans.inference import infer
from reeltone.plans.ingestion import land_files, parse_landed_file_id
from reeltone.plans.preparation import prepare_corpus
from reeltone.plans.training import fit_on_all, train, train_best, workspace_models
from reeltone.queries.inputs import get_basic_cleaner, get_cleaned_training_rows
from reeltone.session import create_local_df
from reeltone.settings import Settings, TrainingSettings
from reeltone.sources.tables import Tables
from reeltone.storage import join_path, new_run_folder

INTERCEPT_TERM = "(intercept)"


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated, encoded and cleaned training corpus as CSV, and return the written rows."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "preparation")
    return prepare_corpus(
        tables.read("train_reviews"), get_basic_cleaner(tables), run_dir
    ).rows


def train_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the default model, and return the run's summary metrics."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "training")
    return train(
        tables.read("train_reviews"), tables.language, workspace
    ).report.select(
        "classifier",
        "dataset_size",
        "feature_count",
        "n_negative",
        "n_positive",
        "n_fitted",
        "n_holdout",
        "holdout_accuracy",
    )


def train_on_all_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save naive Bayes without a holdout, reload it by name, and return its parameters."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "training")
    settings = TrainingSettings(classifier=NAIVE_BAYES, holdout_share=None)
    run = train(tables.read("train_reviews"), tables.language, workspace, settings)
    model = workspace_models(spark, workspace, tables.language).load(run.model.name)
    return model.terms.withColumn("intercept", F.lit(model.intercept))


def train_then_infer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the default model, then score the test reviews with the latest saved model.

    Training is skipped if the workspace already has a model, e.g. after an interruption before inference.
    """
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "training")
    if not workspace_models(spark, workspace, tables.language).newest(1):
        train(tables.read("train_reviews"), tables.language, workspace)

    model = workspace_models(spark, workspace, Tables(spark, data_dir).language).load()
    run = infer(tables.read_texts("test_reviews"), model, workspace)
    return run.scores.select("review_id", "sentiment", "score", "predictions")


def train_and_score_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fetched files to a landing directory, then train on and score them, quarantining unreadable files."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "training")
    landing_dir = join_path(workspace, "fetched")
    land_files(tables.read("review_files"), landing_dir)
    settings = Settings(
        workspace,
        training_data=landing_dir,
        inference_data=landing_dir,
        language_tables=data_dir,
        quarantine_files=True,
        renumber_rows=True,
        training=TrainingSettings(holdout_share=None, tolerance=1e-6),
    )
    configured.run_training(spark, settings)
    scored = configured.run_inference(spark, settings).scores

    result_cols = ["review", "sentiment", "score", "predictions"]
    quarantined = spark.read.parquet(join_path(workspace, "unreadable_inference_data"))
    combined = scored.select("origin.*", *result_cols).unionByName(
        quarantined, allowMissingColumns=True
    )
    lineage_cols = parse_landed_file_id(F.col("file")).alias("file_id"), F.zeroifnull(
        "record_no"
    ).alias("record_no")
    return combined.select(*lineage_cols, "status", *result_cols)


def train_with_context_lemmas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with context-aware lemmatization, then score the test reviews using the saved cleaner."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "training")
    settings = TrainingSettings(cleaner="lemma_in_context")
    run = train(tables.read("train_reviews"), tables.language, workspace, settings)

    model = workspace_models(spark, workspace, Tables(spark, data_dir).language).load(
        run.model.name
    )
    scored = infer(
        tables.read_texts("test_reviews"), model, workspace, keep_tokens=True
    ).scores
    n_tokens = token_count(F.col("processed")).alias("n_tokens")
    return scored.select(
        "review_id", "sentiment", "processed", n_tokens, "score", "predictions"
    )


def tune_with_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the default classifier's regularization by 5-fold cross-validation, then refit and save the best model."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "tuning")
    return tuning.tune(tables.read("train_reviews"), tables.language, workspace).report


def predict_with_stem_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression on stemmed tokens, and score the test reviews using its saved cleaner."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "training")
    settings = TrainingSettings(cleaner="stem", classifier=LOGISTIC_REGRESSION)
    store = workspace_models(spark, workspace, tables.language)
    store.save(fit_on_all(_read_training_rows(tables), tables.language, settings))

    scored = Scorer(store.load()).score(
        tables.read_texts("test_reviews").select("review_id", "review")
    )
    predictions = to_class_name(F.col("probability") > 0.5).alias("predictions")
    return scored.select("review_id", "n_known_terms", "probability", predictions)


def select_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and save the best classifier on the holdout set before evaluating it on the test set."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "selection")
    return train_best(*_read_train_and_test(tables), tables.language, workspace).report


def retrain_with_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the labelled live reviews, and promote the new model only if test performance improves."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "retraining")
    store = workspace_models(spark, workspace, tables.language, inherited=tables)
    feedback = live.feedback_reviews(
        tables.read("review_feed"), tables.read("feed_labels")
    )
    train_reviews, test_reviews = _read_train_and_test(tables)
    return live.retrain(train_reviews, feedback, test_reviews, store, workspace)


def backtest_weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retraining on point-in-time data with a static model for each week of the feed."""
    tables = Tables(spark, data_dir)
    return backtest_weekly(
        *map(tables.read, ("train_reviews", "review_feed", "feed_labels")),
        tables.language,
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the latest model's margins on ground-truth labels, and return a probability per live review."""
    tables = Tables(spark, data_dir)
    workspace = output_dir or new_run_folder(spark, "calibration")
    store = workspace_models(spark, workspace, tables.language, inherited=tables)
    return live.calibrate(tables.read("review_feed"), tables.read("feed_labels"), store)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on term counts over the full vocabulary, and return one row per term."""
    counts = naive_bayes.count_terms_by_class(
        get_cleaned_training_rows(Tables(spark, data_dir))
    )
    log_probs, intercept = naive_bayes.compute_term_log_probabilities(counts)
    return log_probs.withColumn("intercept", F.lit(intercept))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2-regularized logistic regression on all training rows, and return its coefficients."""
    return _fit_coefficients(Tables(spark, data_dir), LOGISTIC_REGRESSION)


def fit_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the squared-hinge linear SVC on all training rows, and return its coefficients."""
    return _fit_coefficients(Tables(spark, data_dir), LINEAR_SVC)


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model: logistic regression on term counts."""
    tables = Tables(spark, data_dir)
    return experiments.baseline(*_read_train_and_test(tables), tables.language)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all 24 combinations of cleaner, vectorizer and classifier by test accuracy."""
    tables = Tables(spark, data_dir)
    run_dir = output_dir or new_run_folder(spark, "comparison")
    return experiments.compare_models(
        *_read_train_and_test(tables), tables.language, run_dir
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifier accuracy across the five feature sets."""
    tables = Tables(spark, data_dir)
    return experiments.compare_feature_sets(
        *_read_train_and_test(tables), tables.language
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default model's accuracy by training set size, to help choose a sample size."""
    tables = Tables(spark, data_dir)
    return experiments.learning_curve(*_read_train_and_test(tables), tables.language)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents, and score the unlabelled ones."""
    tables = Tables(spark, data_dir)
    return documents.classify_unlabelled(
        tables.read_texts("documents", "doc_id"),
        tables.read("labels"),
        get_basic_cleaner(tables),
        id_column="doc_id",
        text_column="text",
        label_column="toxic",
    )


def _read_training_rows(tables: Tables) -> DataFrame:
    return get_training_rows(tables.read("train_reviews").drop("title_id"))


def _read_train_and_test(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("train_reviews"), tables.read_texts("test_reviews")


def _fit_coefficients(tables: Tables, classifier: str) -> DataFrame:
    model = fit_on_all(
        _read_training_rows(tables),
        tables.language,
        TrainingSettings(classifier=classifier),
    )
    intercept_rows = [{"term": INTERCEPT_TERM, "coef": model.intercept}]
    return model.terms.select("term", "coef").union(
        create_local_df(tables.spark, intercept_rows, "term string, coef double")
    )
