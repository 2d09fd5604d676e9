"""Fitting logistic regression, multinomial naive Bayes and the linear support-vector classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators import naive_bayes
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.model import (
    LINEAR_SVC,
    NAIVE_BAYES,
    ClassSizes,
    Model,
    validate_classifier_name,
)
from reeltone.operators.vectorizers import Features
from reeltone.session import run_concurrently
from reeltone.solver import solve
from reeltone.solver.losses import LOGISTIC, SQUARED_HINGE
from reeltone.solver.problem import (
    Goal,
    Solution,
    TrainingMatrix,
    row_digest,
    squared_norm,
)
from reeltone.storage import held_with_totals, materialize


@dataclass(frozen=True)
class FitOptions:
    """Hyperparameters and stopping criteria for fitting classifiers.

    ``loss_weight`` (C) is the inverse regularization strength: the weight of the summed loss relative to the
    penalty. ``smoothing`` (alpha) applies to naive Bayes. An iterative fit stops once its objective is
    within the relative tolerance of the minimum. Logistic regression also stops after ``max_passes``
    passes over the data; the support-vector classifier is required to converge.
    """

    loss_weight: float = 1.0
    smoothing: float = 1.0
    max_passes: int = 1_000
    logistic_tolerance: float = 1e-6
    svc_tolerance: float = 1e-3

    def goal(self, classifier: str) -> Goal:
        """Return the solver's loss and stopping criteria for linear SVC or logistic regression."""
        if classifier == LINEAR_SVC:
            return Goal(
                replace(SQUARED_HINGE, weight=self.loss_weight), self.svc_tolerance
            )
        return Goal(
            replace(LOGISTIC, weight=self.loss_weight),
            self.logistic_tolerance,
            self.max_passes,
        )


def fit_models(
    analyzed: DataFrame,
    cleaner: Cleaner,
    features: Features,
    classifiers: Sequence[str],
    options: FitOptions = FitOptions(),
    id_column: str = "review_id",
) -> list[Model]:
    """Fit each classifier with :func:`fit_variants`, using the classifier name as the model name."""
    return fit_variants(
        analyzed,
        cleaner,
        features,
        {name: (name, options) for name in classifiers},
        id_column,
    )


def fit_variants(
    analyzed: DataFrame,
    cleaner: Cleaner,
    features: Features,
    variants: Mapping[str, tuple[str, FitOptions]],
    id_column: str = "review_id",
) -> list[Model]:
    """Fit one model per named (classifier, options) variant on documents with a 0/1 ``label``.

    The analyzed documents are vectorized once and persisted only until the models are materialized. Documents
    with no terms become zero vectors. An iterative fit interrupted in an earlier run resumes where it stopped.
    """
    for classifier, _ in variants.values():
        validate_classifier_name(classifier)
    fit_specs = {
        name: options.goal(kind)
        for name, (kind, options) in variants.items()
        if kind != NAIVE_BAYES
    }

    def build_model(name: str, solution: Solution) -> Model:
        classifier, options = variants[name]
        # Spark underestimates the size of coefficients exploded from a few rows, so force a sort-merge join if large.
        coefs = (
            solution.coefs
            if features.vocabulary.is_small
            else solution.coefs.hint("merge")
        )
        terms = features.vocabulary.table.join(coefs, "term_index").select(
            "term", "idf", "coef"
        )
        # The model has the same rows as the vocabulary and is no wider, so the measured size still applies.
        weights = replace(features.vocabulary, table=materialize(terms))
        loss_weight = options.loss_weight if name in fit_specs else None
        return Model(
            name,
            classifier,
            solution.intercept,
            weights,
            cleaner,
            features.vectorizer,
            loss_weight,
        )

    vectorized = features.vectors(
        analyzed.select(id_column, "label", "terms"), id_column
    )
    aggregates = (
        *ClassSizes.counts(),
        F.sum(F.size("indices")),
        F.sum(row_digest()),
        F.max(squared_norm()),
    )
    with held_with_totals(vectorized, *aggregates) as (
        vectors,
        (*counts, nnz, digest, max_squared_norm),
    ):
        class_sizes = ClassSizes(*counts).require_both()
        matrix = TrainingMatrix(
            vectors, sum(class_sizes), features.n_features, nnz, int(digest)
        )
        results = (
            solve(
                matrix.with_long_rows_softened(max_squared_norm),
                list(fit_specs.values()),
            )
            if fit_specs
            else []
        )
        solutions = dict(zip(fit_specs, results))

        def fit_variant(name: str) -> Model:
            fit_naive_bayes = partial(
                naive_bayes.coefficients,
                vectors,
                features,
                class_sizes,
                variants[name][1].smoothing,
            )
            return build_model(
                name, solutions.get(name) or Solution(*fit_naive_bayes())
            )

        return run_concurrently(
            vectors.sparkSession, [partial(fit_variant, name) for name in variants]
        )
