"""Shuffle-free scoring for streams and for outputs that retain the review text.

:class:`~reeltone.operators.scoring.Scorer` runs in the JVM, but can pass only narrow columns through its
aggregation. Here each task looks up a row's terms in a broadcast copy of the model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.operators.lookup import Lookup
from reeltone.operators.model import Model
from reeltone.operators.row_lookup import make_sliced_udf, find_key_indices
from reeltone.operators.rows import with_generator_column
from reeltone.operators.scoring import Scorer, build_prediction_columns
from reeltone.session import register_pickle_by_value
from reeltone.storage import materialize

register_pickle_by_value(__name__)

RESULT_COLUMNS = ("processed", "predictions", "score")


def can_broadcast_model(model: Model) -> bool:
    """Return whether the measured sizes of the model's weights and its cleaner's tables allow broadcasting."""
    return model.weights.is_small and model.cleaner.cleans_in_place


def with_scores(
    df: DataFrame, model: Model, id_column: str = "review_id", keep_tokens: bool = True
) -> DataFrame:
    """Add or replace ``predictions``, ``score`` and, with ``keep_tokens``, ``processed``. Keep all other columns.

    A calibrated model also adds ``probability``. ``id_column`` is only needed as a join key when the model
    is too large to broadcast (see :func:`can_broadcast_model`).
    """
    df = df.drop(*RESULT_COLUMNS)
    margin = F.col("score")
    if can_broadcast_model(model):
        terms = model.vectorizer.terms(F.col("processed")).cast("array<string>")
        terms_df = with_generator_column(
            model.cleaner.with_processed(df), "_terms", terms
        )
        scored_df = terms_df.withColumn(
            "score", _build_dot_product(model, F.col("_terms")) + model.intercept
        ).drop("_terms")
    else:
        scored_df = _score_with_join(df, model, id_column, keep_tokens)
    prediction_columns = build_prediction_columns(
        margin, F.lit(model.gives_probabilities)
    )
    output_columns = {
        name: prediction_columns[name] for name in ("predictions", "score")
    }
    if model.calibration:
        output_columns["probability"] = model.calibration.probability(margin)
    return scored_df.withColumns(output_columns).drop(
        *([] if keep_tokens else ["processed"])
    )


def _score_with_join(
    reviews_df: DataFrame, model: Model, id_column: str, keep_tokens: bool
) -> DataFrame:
    """Compute margins and join them to the reviews: by broadcast if they are small, otherwise with one shuffle."""
    cleaned_df = model.cleaner.clean(reviews_df.select(id_column, "review"))
    if keep_tokens:
        cleaned_df = materialize(cleaned_df)
        reviews_df = reviews_df.join(cleaned_df, id_column)
    scored_df = Scorer(model).score_cleaned(cleaned_df)
    margins = Lookup.of(
        scored_df.select(id_column, F.col("margin").alias("score")), id_column
    )
    return reviews_df.join(
        margins.table.hint("broadcast" if margins.is_small else "merge"), id_column
    )


def _build_dot_product(model: Model, terms: Column) -> Column:
    """Return the dot product of a text's term weights and the model's coefficients."""
    model_table = (
        model.terms.select(F.col("term").cast("string"), "idf", "coef")
        .toArrow()
        .sort_by("term")
    )
    model_bc = model.terms.sparkSession.sparkContext.broadcast(model_table)
    vectorizer = model.vectorizer
    weighting = vectorizer.sublinear, vectorizer.use_idf, vectorizer.unit_length

    def compute_dot_products(term_lists: pa.Array) -> pa.Array:
        return pa.array(
            _compute_weighted_sums(term_lists, model_bc.value, *weighting), pa.float64()
        )

    return make_sliced_udf(compute_dot_products, "double")(terms)


def _compute_weighted_sums(
    term_lists: pa.ListArray,
    model_table: pa.Table,
    sublinear: bool,
    use_idf: bool,
    unit_length: bool,
) -> np.ndarray:
    term_indices = find_key_indices(term_lists.flatten(), model_table["term"])
    row_indices = (
        term_lists.value_parent_indices().filter(term_indices.is_valid()).to_numpy()
    )
    packed_keys, term_counts = np.unique(
        row_indices << 32 | term_indices.drop_null().to_numpy(), return_counts=True
    )
    row_indices, term_indices = np.divmod(packed_keys, 2**32)
    weights = 1 + np.log(term_counts) if sublinear else term_counts
    if use_idf:
        weights = weights * model_table["idf"].to_numpy()[term_indices]
    sums = np.bincount(
        row_indices,
        weights * model_table["coef"].to_numpy()[term_indices],
        len(term_lists),
    )
    l2_norms = np.sqrt(np.bincount(row_indices, weights * weights, len(term_lists)))
    return sums / np.where(unit_length & (l2_norms > 0), l2_norms, 1)
