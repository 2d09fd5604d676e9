"""Batch inference job: score reviews with a saved model and evaluate it if labels are present."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators import metrics
from reeltone.operators.model import Model
from reeltone.operators.row_scoring import with_scores
from reeltone.operators.rows import require_columns
from reeltone.operators.scoring import Scorer
from reeltone.session import run_concurrently
from reeltone.sources.outputs import (
    safe_folder_name,
    write_csv,
    write_lines,
    write_table,
)
from reeltone.storage import join_path, materialize

logger = logging.getLogger(__name__)

RATIOS = ("accuracy", "precision", "recall", "f1", "roc_auc")


class InferenceRun(NamedTuple):
    """Inference results: predictions, the full scored input, and metrics if the input had labels."""

    predictions: DataFrame
    scores: DataFrame
    metrics: DataFrame | None


def infer(
    reviews: DataFrame,
    model: Model,
    folder: str,
    output_path: str | None = None,
    keep_tokens: bool = False,
) -> InferenceRun:
    """Score each review once, write the predictions, and evaluate them if labels are present.

    Ids, raw reviews and predictions are written as CSV to ``output_path``, which defaults to
    ``predictions_<model name>`` in ``folder``. The ``scores_<model name>`` table contains all input columns,
    the scores, ``probability`` if the model is calibrated, and ``processed`` if ``keep_tokens`` is set.
    Rerunning overwrites the previous outputs.
    """
    scored_df = with_scores(
        require_columns(reviews, "review_id", "review"), model, keep_tokens=keep_tokens
    )
    scored_df = write_table(
        scored_df, join_path(folder, safe_folder_name("scores", model.name))
    )
    model_name_col = F.lit(model.name).alias("model_name")
    predictions_df = scored_df.select(
        "review_id", "review", "predictions", "score", model_name_col
    )
    path = output_path or join_path(folder, safe_folder_name("predictions", model.name))
    write_csv(predictions_df.select("review_id", "review", "predictions"), path)
    logger.info("Wrote the predictions of the model %s to %s.", model.name, path)
    return InferenceRun(
        predictions_df, scored_df, evaluate(scored_df, model.name, folder)
    )


def score_reviews(reviews: DataFrame, model: Model) -> DataFrame:
    """Return ``review_id``, ``predictions`` and ``score``, plus ``sentiment`` if present in the input."""
    require_columns(reviews, "review_id", "review")
    passthrough_cols = [
        name for name in ("review_id", "sentiment") if name in reviews.columns
    ]
    scored_df = Scorer(model).score(reviews.select(*passthrough_cols, "review"))
    return scored_df.select(*passthrough_cols, "predictions", "score")


def evaluate(scored_df: DataFrame, model_name: str, folder: str) -> DataFrame | None:
    """Write the metrics report, confusion matrix and ROC points, and return one row of metrics.

    Each output path includes the model name. If there is no ``sentiment`` column, skip evaluation
    and return None.
    """
    if "sentiment" not in scored_df.columns:
        logger.info("The input has no sentiment column, so it is not evaluated.")
        return None
    thresholds_df = materialize(metrics.compute_confusion_by_threshold(scored_df))
    summary_df = materialize(metrics.summarize_metrics(thresholds_df))

    def get_output_path(output_name: str) -> str:
        return join_path(folder, safe_folder_name(output_name, model_name))

    run_concurrently(
        scored_df.sparkSession,
        [
            lambda: write_lines(
                metrics.format_report(summary_df), get_output_path("metrics")
            ),
            lambda: write_table(
                metrics.confusion_matrix(summary_df),
                get_output_path("confusion_matrix"),
            ),
            lambda: write_table(
                metrics.compute_roc_points(thresholds_df), get_output_path("roc_curve")
            ),
        ],
    )
    model_name_col = F.lit(model_name).alias("model_name")
    return summary_df.select(
        model_name_col,
        "n_scored",
        "n_evaluated",
        *metrics.CONFUSION_MATRIX_CELLS,
        *RATIOS,
    )
