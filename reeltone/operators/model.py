"""The fitted model. All three classifiers are represented by an intercept and one coefficient per term."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.cleaning import Cleaner
from reeltone.operators.lookup import Lookup
from reeltone.operators.vectorizers import Vectorizer

LOGISTIC_REGRESSION = "Logistic Regression"
NAIVE_BAYES = "Multinomial Naive Bayes"
LINEAR_SVC = "Linear SVC"
CLASSIFIERS = (LOGISTIC_REGRESSION, NAIVE_BAYES, LINEAR_SVC)


def validate_classifier_name(name: str) -> None:
    """Raise ``ValueError``, listing the valid names, if ``name`` is not a supported classifier."""
    if name not in CLASSIFIERS:
        raise ValueError(
            f"Unknown classifier {name!r}; choose one of {sorted(CLASSIFIERS)}."
        )


class Calibration(NamedTuple):
    """A linear mapping from a model's margin to the log-odds of the positive class, fitted on human labels."""

    slope: float
    offset: float

    def probability(self, margin: Column) -> Column:
        """Return the probability of the positive class."""
        return 1 / (1 + F.exp(-(self.slope * margin + self.offset)))


@dataclass(frozen=True)
class Model:
    """A linear classifier with everything needed to apply it to raw text.

    ``weights`` has one row per ``term``, with its ``idf`` and ``coef``. A text's margin is the
    intercept plus the dot product of its term weights and their coefficients. ``loss_weight`` is the C
    parameter used in training, if applicable and known. ``calibration`` does not affect scores or predictions.
    """

    name: str
    classifier: str
    intercept: float
    weights: Lookup
    cleaner: Cleaner
    vectorizer: Vectorizer
    loss_weight: float | None = None
    calibration: Calibration | None = None

    @property
    def terms(self) -> DataFrame:
        """The DataFrame underlying ``weights``."""
        return self.weights.table

    @property
    def gives_probabilities(self) -> bool:
        """Whether the margin is the log-odds of the positive class."""
        return self.classifier in (LOGISTIC_REGRESSION, NAIVE_BAYES)


class EmptyClass(ValueError):
    """Raised when a class has no training rows."""


class ClassSizes(NamedTuple):
    """The number of training rows in each class."""

    negative: int
    positive: int

    @classmethod
    def counts(cls) -> list[Column]:
        """Return aggregate expressions that count rows by their 0/1 ``label``."""
        return [F.count_if(F.col("label") == label) for label in (0, 1)]

    def require_both(self) -> ClassSizes:
        """Return the sizes, or raise :class:`EmptyClass` if either class is empty."""
        if not (self.negative and self.positive):
            raise EmptyClass(
                f"Training needs rows of both classes, but has {self.negative} negative "
                f"and {self.positive} positive."
            )
        return self
