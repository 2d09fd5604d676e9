"""Score text with linear models.

Each text is cleaned and its terms are counted within the row. The terms are then joined to the model
weights to compute a dot product. With a broadcast model the sum is aggregated map-side, so only one
narrow row per text is shuffled. Multiple models are scored in one pass using a wide weights table.

Columns other than the text pass through as grouping keys, so they should be narrow, and together
they must uniquely identify the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltone.functions.labels import to_class_name
from reeltone.operators.lookup import Lookup
from reeltone.operators.model import Model
from reeltone.operators.rows import get_columns_except
from reeltone.operators.vectorizers import Vectorizer, count_terms
from reeltone.session import built_once
from reeltone.storage import materialize

# Maximum models per pass. More would make the aggregation too wide for whole-stage code generation.
MODELS_PER_PASS = 16

RESULT_SCHEMA = """
    model_name string, margin double, n_known_terms long, n_known long, probability double,
    score double, predictions string
"""


class Scorer:
    """Scores text with one or more models that share the same preprocessing."""

    def __init__(self, *models: Model) -> None:
        if len({_get_preprocessing_key(model) for model in models}) != 1:
            raise ValueError(
                "A scorer needs models that share their cleaner and their kind of terms."
            )
        self.models = models
        self.cleaner = models[0].cleaner
        self.vectorizer = models[0].vectorizer
        self._weights = _build_wide_weights(models)
        self._results = [
            _build_result_aggregates(model, index) for index, model in enumerate(models)
        ]

    def score(self, df: DataFrame, text_column: str = "review") -> DataFrame:
        """Return one row per input row and model, replacing the raw text with these columns.

        * ``model_name``
        * ``margin``: equals the intercept if all terms are out of vocabulary
        * ``probability``: positive class probability; null for a non-probabilistic classifier
        * ``score``: the probability if available, else the margin
        * ``predictions``: ``positive`` if the margin is above 0, else ``negative``
        * ``n_known_terms`` and ``n_known``: distinct and total counts of in-vocabulary terms
        """
        return self.score_cleaned(self.cleaner.clean(df, text_column))

    def score_cleaned(self, cleaned_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for text already processed by the models' cleaner."""
        return self.score_analyzed(self.vectorizer.analyze(cleaned_df))

    def score_analyzed(self, analyzed_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for text already tokenized into terms."""
        if not self._weights.is_small:
            # Joining to a large model reads the terms more than once, and they are costly to recompute.
            analyzed_df = materialize(analyzed_df)
        passthrough_cols = get_columns_except(analyzed_df, "terms")
        counts_df = count_terms(analyzed_df).withColumn("term", F.expr("string(term)"))
        grouped = self._weights.attach_to(
            counts_df, spread_by=passthrough_cols
        ).groupBy(*passthrough_cols)
        if len(self.models) == 1:
            margins_df = grouped.agg(*self._results[0])
        else:
            results = F.array(*(F.struct(*result) for result in self._results))
            margins_df = grouped.agg(results.alias("_all")).select(
                *passthrough_cols, F.inline_outer("_all")
            )
        return margins_df.withColumns(_predict_from_margin()).drop("_is_log_odds")

    def accuracies(self, analyzed_df: DataFrame) -> dict[str, float]:
        """Return each model's accuracy against the 0/1 ``label``, keyed by model name."""
        is_correct = (F.col("margin") > 0) == (F.col("label") == 1)
        accuracy_df = (
            self.score_analyzed(analyzed_df)
            .groupBy("model_name")
            .agg(F.avg(is_correct.cast("int")))
        )
        return {model.name: 0.0 for model in self.models} | dict(accuracy_df.collect())


def score_with_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Like :meth:`Scorer.score`, for any mix of models, grouped by preprocessing to minimize passes."""
    groups: dict[tuple, list[Model]] = {}
    for model in models:
        groups.setdefault(_get_preprocessing_key(model), []).append(model)
    scored_dfs = [
        scored_df
        for group in groups.values()
        for scored_df in _score_in_passes(df, group)
    ]
    if not scored_dfs:
        null_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in StructType.fromDDL(RESULT_SCHEMA)
        }
        return df.drop("review").withColumns(null_cols).limit(0)
    return reduce(DataFrame.unionByName, scored_dfs)


def _score_in_passes(df: DataFrame, models: Sequence[Model]) -> list[DataFrame]:
    """Score with batches of models, running their shared preprocessing only once."""
    analyzed_df = models[0].vectorizer.analyze(models[0].cleaner.clean(df))
    if len(models) > MODELS_PER_PASS:
        analyzed_df = materialize(analyzed_df)
    starts = range(0, len(models), MODELS_PER_PASS)
    return [
        Scorer(*models[start : start + MODELS_PER_PASS]).score_analyzed(analyzed_df)
        for start in starts
    ]


def _get_preprocessing_key(model: Model) -> tuple:
    """Return a key identifying how a model converts raw text to terms."""
    vectorizer = model.vectorizer
    n_buckets = vectorizer.max_features if vectorizer.hashed else None
    return model.cleaner, vectorizer.pairs, vectorizer.stop_words, n_buckets


def _build_wide_weights(models: Sequence[Model]) -> Lookup:
    """Pivot weights to one row per term. ``_idf<n>`` and ``_coef<n>`` are null if model n lacks the term."""
    term_expr = "string(term) AS term"
    if len(models) == 1:
        renamed_df = models[0].terms.selectExpr(
            term_expr, "idf AS _idf0", "coef AS _coef0"
        )
        return replace(models[0].weights, table=renamed_df, rarity="_idf0")
    weight_dfs = (
        model.terms.selectExpr(term_expr, "idf", "coef", f"{index} AS model")
        for index, model in enumerate(models)
    )
    pivot_cols = (
        F.expr(f"max(if(model = {index}, {name}, null)) AS _{name}{index}")
        for index in range(len(models))
        for name in ("idf", "coef")
    )
    return Lookup.of(
        reduce(DataFrame.union, weight_dfs).groupBy("term").agg(*pivot_cols),
        "term",
        rarity="_idf0",
    )


def _build_result_aggregates(model: Model, number: int) -> list[Column]:
    """Return the aggregate expressions for one model's per-text result."""
    dot_product, *known_counts = _build_term_aggregates(model.vectorizer, number)
    return [
        F.lit(model.name).alias("model_name"),
        (dot_product + model.intercept).alias("margin"),
        *known_counts,
        F.lit(model.gives_probabilities).alias("_is_log_odds"),
    ]


@built_once
def _build_term_aggregates(
    vectorizer: Vectorizer, number: int
) -> tuple[Column, Column, Column]:
    """Return the weight-coefficient dot product and the distinct and total in-vocabulary term counts."""
    coef = F.col(f"_coef{number}")
    known_occurrences = F.when(coef.isNotNull(), F.col("occurrences"))
    weight = vectorizer.raw_weight(known_occurrences, F.col(f"_idf{number}"))
    dot_product = F.sum(weight * coef)
    if vectorizer.unit_length:
        dot_product = F.try_divide(dot_product, F.sqrt(F.sum(weight * weight)))
    return (
        F.zeroifnull(dot_product),
        F.count(coef).alias("n_known_terms"),
        F.zeroifnull(F.sum(known_occurrences)).alias("n_known"),
    )


@built_once
def _predict_from_margin() -> dict[str, Column]:
    return build_prediction_columns(F.col("margin"), F.col("_is_log_odds"))


def build_prediction_columns(margin: Column, is_log_odds: Column) -> dict[str, Column]:
    """Derive the ``probability``, ``score`` and ``predictions`` columns from a margin."""
    probability = F.when(is_log_odds, 1 / (1 + F.exp(-margin)))
    return {
        "probability": probability,
        "score": F.coalesce(probability, margin),
        "predictions": to_class_name(margin > 0),
    }
