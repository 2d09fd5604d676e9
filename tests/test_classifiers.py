"""Tests that compare fitted models with exact single-machine reference solutions."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reeltone import solver
from reeltone.operators import lookup
from reeltone.operators.classifiers import FitOptions, fit_models
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.language import Language
from reeltone.operators.model import (
    CLASSIFIERS,
    LINEAR_SVC,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
)
from reeltone.operators.sampling import sample_rows
from reeltone.operators.vectorizers import VECTORIZERS, Vectorizer
from reeltone.queries import feed_sql, training
from reeltone.queries.evaluation_sql import EVALUATE_MODEL
from reeltone.queries.inputs import get_basic_cleaner, get_cleaned_training_rows
from reeltone.queries.inputs_sql import CURRENT_REVIEWS
from reeltone.queries.rows import split_train_test
from reeltone.solver import by_join
from reeltone.solver.by_broadcast import Blocks
from tests import brute_force
from tests.awkward_tables import generate_review
from tests.brute_force import SparseMatrix, exact_fit, fit_idf, objective, signs
from tests.helpers import as_dicts, as_tuples, run_duckdb, create_df

FIT_CASES = [
    (training.fit_logistic, LOGISTIC_REGRESSION, 1e-5),
    (training.fit_linear_svc, LINEAR_SVC, 1e-3),
]


def assert_near_minimum(coefficients_df, corpus, classifier, tolerance):
    bags = corpus.bags(corpus.training)
    y = signs(corpus.training)
    idf = fit_idf(bags, 50_000)
    matrix = SparseMatrix(bags, idf, "sublinear")
    coefs = dict(as_tuples(coefficients_df))
    assert coefs.keys() == {*idf, "(intercept)"}
    actual_loss = objective(
        matrix, y, np.array([coefs[term] for term in (*idf, "(intercept)")]), classifier
    )[0]
    assert actual_loss <= objective(
        matrix, y, exact_fit(matrix, y, classifier), classifier
    )[0] * (1 + tolerance)


def exact_accuracy(
    train_bags, train_rows, test_bags, test_rows, idf, weighting, classifier
):
    coefs = exact_fit(
        SparseMatrix(train_bags, idf, weighting), signs(train_rows), classifier
    )
    return brute_force.accuracy(
        SparseMatrix(test_bags, idf, weighting), signs(test_rows), coefs
    )


def approx_accuracy(accuracy, corpus):
    return pytest.approx(accuracy, abs=max(0.01, 2.001 / len(corpus.testing)))


@pytest.mark.parametrize(("query", "classifier", "tolerance"), FIT_CASES)
def test_iterative_fits_converge_to_minimum(
    spark, data_dir, corpus, query, classifier, tolerance
):
    assert_near_minimum(query(spark, data_dir), corpus, classifier, tolerance)


@pytest.mark.parametrize(("query", "classifier", "tolerance"), FIT_CASES)
def test_models_above_broadcast_limit_converge_to_minimum(
    spark, awkward_dir, monkeypatch, query, classifier, tolerance
):
    monkeypatch.setattr(solver, "MAX_BROADCAST_FEATURES", 0)
    monkeypatch.setattr(by_join, "SLAB_COLUMNS", 16)
    monkeypatch.setattr(
        lookup, "MAX_BROADCAST_BYTES", 0 if classifier == LINEAR_SVC else 2_000
    )
    assert_near_minimum(
        query(spark, awkward_dir),
        brute_force.Corpus(awkward_dir),
        classifier,
        tolerance,
    )


def test_holdout_jobs_match_exact_fits_on_same_split(spark, awkward_dir):
    corpus = brute_force.Corpus(awkward_dir)
    split_by_id = {
        review_id: split
        for review_id, _, split in as_tuples(split_train_test(spark, awkward_dir))
    }
    train_rows, holdout_rows = (
        [row for row in corpus.training if split_by_id[row["review_id"]] == split]
        for split in ("train", "test")
    )
    bags = corpus.bags(train_rows)
    idf = fit_idf(corpus.bags(corpus.training), 50_000)

    def get_expected_accuracy(rows, classifier):
        reference_accuracy = exact_accuracy(
            bags, train_rows, corpus.bags(rows), rows, idf, "sublinear", classifier
        )
        return pytest.approx(reference_accuracy, abs=1.001 / len(rows))

    metrics = training.train_sentiment_model(spark, awkward_dir).first()
    assert (metrics.n_fitted, metrics.n_holdout, metrics.feature_count) == (
        len(train_rows),
        len(holdout_rows),
        len(idf),
    )
    assert metrics.holdout_accuracy == get_expected_accuracy(holdout_rows, LINEAR_SVC)

    for row in training.select_best_model(spark, awkward_dir).collect():
        assert row.holdout_accuracy == get_expected_accuracy(
            holdout_rows, row.classifier
        )
        assert row.test_accuracy == (
            get_expected_accuracy(corpus.testing, row.classifier)
            if row.selected
            else None
        )

    scored_rows = training.train_then_infer(spark, awkward_dir).collect()
    n_correct = sum(row.sentiment == row.predictions for row in scored_rows)
    assert len(scored_rows) == len(corpus.table("test_reviews"))
    assert n_correct / len(corpus.testing) == get_expected_accuracy(
        corpus.testing, LINEAR_SVC
    )


def test_classifiers_share_data_passes_without_changing_results(tables, monkeypatch):
    features, analyzed = VECTORIZERS["count"].fit_cleaned(
        get_cleaned_training_rows(tables)
    )
    original_method = Blocks.gradients_and_losses
    calls = []
    monkeypatch.setattr(
        Blocks,
        "gradients_and_losses",
        lambda *args: calls.append(1) or original_method(*args),
    )

    def fit(*classifiers):
        calls.clear()
        models = fit_models(analyzed, get_basic_cleaner(tables), features, classifiers)
        return len(calls), [model.intercept for model in models]

    (logistic_passes, logistic), (svc_passes, svc) = fit(LOGISTIC_REGRESSION), fit(
        LINEAR_SVC
    )
    assert fit(LOGISTIC_REGRESSION, LINEAR_SVC) == (
        max(logistic_passes, svc_passes),
        pytest.approx(logistic + svc),
    )
    monkeypatch.setattr(solver, "MAX_BROADCAST_FEATURES", 2 * features.n_features)
    assert fit(LOGISTIC_REGRESSION, LINEAR_SVC) == (
        logistic_passes + svc_passes,
        pytest.approx(logistic + svc),
    )


def generate_reviews_with_spam():
    rng = random.Random(2)
    # The last two reviews are synthetic spam with extreme term counts.
    return [
        *((n % 2, generate_review(rng, n % 2)) for n in range(200)),
        (0, "great plot " * 20_000),
        (1, "cast " * 50_000),
    ]


def fit_on_counts(spark, examples, classifier, options=FitOptions()):
    """Fit on (label, cleaned text) pairs and return the coefficients in term order, followed by the intercept."""
    rows = ((review_id, *example) for review_id, example in enumerate(examples))
    features, analyzed = Vectorizer().fit_cleaned(
        create_df(spark, "review_id long, label int, processed string", rows)
    )
    (model,) = fit_models(
        analyzed, Cleaner.named("basic", Language()), features, [classifier], options
    )
    return np.array([*(coef for _, _, coef in as_tuples(model.terms)), model.intercept])


def build_count_matrix(examples):
    bags = [Counter(brute_force.terms(text.split())) for _, text in examples]
    return (
        fit_idf(bags),
        SparseMatrix(bags, fit_idf(bags), "count"),
        np.array([2.0 * label - 1 for label, _ in examples]),
    )


@pytest.mark.parametrize(
    ("classifier", "tolerance", "width"),
    [(LOGISTIC_REGRESSION, 1e-5, 99), (LINEAR_SVC, 1e-3, 99), (LINEAR_SVC, 1e-3, 0)],
)
def test_extreme_term_counts_do_not_cause_premature_convergence(
    spark, monkeypatch, classifier, tolerance, width
):
    monkeypatch.setattr(solver, "MAX_BROADCAST_FEATURES", width)
    _, matrix, y = build_count_matrix(generate_reviews_with_spam())
    solutions = fit_on_counts(
        spark, generate_reviews_with_spam(), classifier
    ), exact_fit(matrix, y, classifier)
    actual_loss, min_loss = (
        objective(matrix, y, coefs, classifier)[0] for coefs in solutions
    )
    assert actual_loss <= min_loss * (1 + tolerance)


def test_predict_with_stem_model(spark, data_dir, corpus):
    bags = corpus.bags(corpus.training, "stem")
    idf = fit_idf(bags, 50_000)
    coefs = exact_fit(
        SparseMatrix(bags, idf, "sublinear"),
        signs(corpus.training),
        LOGISTIC_REGRESSION,
    )
    rows = sorted(corpus.table("test_reviews"), key=lambda row: row["review_id"])
    test_bags = corpus.bags(rows, "stem")
    expected_probabilities = 1 / (
        1 + np.exp(-SparseMatrix(test_bags, idf, "sublinear").times(coefs))
    )

    scored_rows = as_tuples(training.predict_with_stem_model(spark, data_dir))
    ids, n_known_terms, probabilities, predictions = zip(*scored_rows)
    assert list(ids) == [row["review_id"] for row in rows]
    assert list(n_known_terms) == [len(bag.keys() & idf) for bag in test_bags]
    assert np.abs(probabilities - expected_probabilities).max() < 0.005
    assert [label == "positive" for label in predictions] == [
        probability > 0.5 for probability in probabilities
    ]


def test_baseline_and_all_24_model_combinations_match_reference(
    spark, data_dir, corpus, tmp_path
):
    expected = {}
    for method in ("basic", "stem", "lemma", "preserve_exclamations"):
        train, test = (
            corpus.bags(rows, method, ["br"], dropped=corpus.stop_words("extended"))
            for rows in (corpus.training, corpus.testing)
        )
        idf = fit_idf(train)
        for weighting in ("count", "tfidf"):
            for name in CLASSIFIERS:
                reference_accuracy = exact_accuracy(
                    train, corpus.training, test, corpus.testing, idf, weighting, name
                )
                accuracy = (
                    pytest.approx(reference_accuracy)
                    if name == NAIVE_BAYES
                    else approx_accuracy(reference_accuracy, corpus)
                )
                expected[method, weighting, name] = (len(idf), accuracy)

    rows = as_tuples(training.compare_models(spark, data_dir, str(tmp_path)))
    assert {row[:3]: row[3:5] for row in rows} == expected
    assert [row[5] for row in sorted(rows, key=lambda row: (-row[4], row[:3]))] == list(
        range(1, 25)
    )
    assert as_tuples(spark.read.parquet(f"{tmp_path}/leaderboard")) == rows
    assert as_tuples(training.baseline_model(spark, data_dir)) == [
        (
            len(corpus.training),
            len(corpus.testing),
            *expected["basic", "count", LOGISTIC_REGRESSION],
        )
    ]


def test_compare_feature_sets(spark, data_dir, corpus):
    expected = []
    for name in ("count", "hashed", "ngram_count", "ngram_tfidf", "tfidf"):
        datasets = [
            corpus.bags(rows, "simple", pairs=name.startswith("ngram"))
            for rows in (corpus.distinct, corpus.training, corpus.testing)
        ]
        idf = fit_idf(datasets[0], 5000)
        if name == "hashed":
            idf = dict.fromkeys(range(5000), 1.0)
            datasets = [
                [
                    Counter(
                        abs(brute_force.murmur3(term)) % 5000 for term in bag.elements()
                    )
                    for bag in bags
                ]
                for bags in datasets
            ]
        weighting = name.removeprefix("ngram_")
        reference_accuracy = exact_accuracy(
            datasets[1],
            corpus.training,
            datasets[2],
            corpus.testing,
            idf,
            weighting,
            LOGISTIC_REGRESSION,
        )
        expected.append(
            (
                name,
                len(idf),
                len(corpus.training),
                len(corpus.testing),
                approx_accuracy(reference_accuracy, corpus),
            )
        )
    assert as_tuples(training.compare_feature_sets(spark, data_dir)) == expected


def test_learning_curve(spark, data_dir, corpus):
    curve = as_tuples(training.learning_curve(spark, data_dir))
    sizes = [size for size, _, _ in curve]
    assert sizes[-1] == len(corpus.training) and sizes[0] < 400
    assert sizes[:-1] == [size // 4 for size in sizes[1:]]

    train_ids_df = create_df(
        spark, "review_id long", ((row["review_id"],) for row in corpus.training)
    )
    test_bags = corpus.bags(corpus.testing)
    for size, n_features, accuracy in curve:
        sampled_ids = {
            review_id for (review_id,) in as_tuples(sample_rows(train_ids_df, size))
        }
        rows = [row for row in corpus.training if row["review_id"] in sampled_ids]
        bags = corpus.bags(rows)
        idf = fit_idf(bags, 50_000)
        reference_accuracy = exact_accuracy(
            bags, rows, test_bags, corpus.testing, idf, "sublinear", LINEAR_SVC
        )
        assert (n_features, accuracy) == (
            len(idf),
            approx_accuracy(reference_accuracy, corpus),
        )


def test_retrain_with_feedback(spark, data_dir, corpus):
    sql = f"SELECT * FROM ({feed_sql.ATTACH_TRUTH}) JOIN {CURRENT_REVIEWS} USING (review_id)"
    train_texts = {row["review"] for row in corpus.training}
    feedback = brute_force.first_per_text(run_duckdb(data_dir, sql).to_pylist())
    rows = corpus.training + [
        row for row in feedback if row["review"] not in train_texts
    ]
    bags = corpus.bags(rows)
    test_bags = corpus.bags(corpus.testing)
    idf = fit_idf(bags, 50_000)
    reference_accuracy = exact_accuracy(
        bags, rows, test_bags, corpus.testing, idf, "sublinear", LOGISTIC_REGRESSION
    )

    (result,) = as_dicts(training.retrain_with_feedback(spark, data_dir))
    assert result == {
        "n_added": len(rows) - len(corpus.training),
        "n_train": len(rows),
        "n_features": len(idf),
        "old_accuracy": pytest.approx(
            run_duckdb(data_dir, EVALUATE_MODEL)["accuracy"][0].as_py()
        ),
        "new_accuracy": approx_accuracy(reference_accuracy, corpus),
        "promoted": result["new_accuracy"] > result["old_accuracy"],
    }
