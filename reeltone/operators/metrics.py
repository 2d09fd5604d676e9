"""Evaluation metrics for binary classification.

Inputs have the true ``sentiment``, the predicted class in ``predictions`` and, for ranking
metrics, a ``score``. Rows whose sentiment is not exactly a class name are not evaluated.
``positive`` is the positive class, and a ratio with denominator 0 is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.labels import NEGATIVE, POSITIVE, is_valid_label
from reeltone.operators.ranking import get_top_per_group
from reeltone.storage import materialize_with_totals

# The cells of the confusion matrix as (true class, predicted class).
CONFUSION_MATRIX_CELLS = {
    "tn": (NEGATIVE, NEGATIVE),
    "fp": (NEGATIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "tp": (POSITIVE, POSITIVE),
}

# Scores are rounded to this precision so that floating-point summation order does not affect ties.
SCORE_DECIMALS = 6

# Cumulative sums are partitioned by score bucket. Each bucket holds at most 10,001 thresholds.
SCORE_BUCKETS_PER_UNIT = 100

# Maps each title in the metrics report to its source column.
REPORT_METRICS = {
    "Test Accuracy": "accuracy",
    "Precision": "precision",
    "Recall": "recall",
    "F1 Score": "f1",
}


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def compute_confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn``, ``tp`` and total rows (``n_scored``) per group."""
    cell_counts = (
        F.count_if(
            (F.col("sentiment") == actual) & (F.col("predictions") == predicted)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    )
    return scored_df.groupBy(*by).agg(F.count("*").alias("n_scored"), *cell_counts)


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``n_evaluated``, ``accuracy``, ``precision``, ``recall`` and ``f1`` to confusion counts."""
    tn, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
    return counts_df.withColumns(
        {
            "n_evaluated": tn + fp + fn + tp,
            "accuracy": safe_divide(tn + tp, tn + fp + fn + tp),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including cells with a zero count."""
    cells = (
        F.struct(
            F.lit(actual).alias("sentiment"),
            F.lit(predicted).alias("predictions"),
            F.col(name).alias("n_reviews"),
        )
        for name, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    )
    return counts_df.select(*by, F.inline(F.array(*cells)))


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Expand one row of confusion counts into per-class metrics, accuracy, and macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
    n_negative, n_positive = tn + fp, tp + fn
    total = n_negative + n_positive
    neg_metrics = [
        safe_divide(tn, tn + fn),
        safe_divide(tn, n_negative),
        safe_divide(2 * tn, 2 * tn + fp + fn),
    ]
    pos_metrics = [
        safe_divide(tp, tp + fp),
        safe_divide(tp, n_positive),
        safe_divide(2 * tp, 2 * tp + fp + fn),
    ]
    metric_pairs = list(zip(neg_metrics, pos_metrics))
    null_metric = F.lit(None).cast("double")
    report_rows = {
        NEGATIVE: [*neg_metrics, n_negative],
        POSITIVE: [*pos_metrics, n_positive],
        "accuracy": [null_metric, null_metric, safe_divide(tn + tp, total), total],
        "macro avg": [*((neg + pos) / 2 for neg, pos in metric_pairs), total],
        "weighted avg": [
            *(
                safe_divide(neg * n_negative + pos * n_positive, total)
                for neg, pos in metric_pairs
            ),
            total,
        ],
    }
    values = (
        value
        for title, metrics in report_rows.items()
        for value in (F.lit(title), *metrics)
    )
    column_names = ("line", "precision", "recall", "f1", "support")
    return counts_df.select(
        F.stack(F.lit(len(report_rows)), *values).alias(*column_names)
    )


def format_report(summary_df: DataFrame) -> DataFrame:
    """Format one row of metrics as four lines such as ``Recall: 12.34%``."""
    lines = (
        F.format_string(f"{title}: %.2f%%", F.bround(F.col(name) * 100, 2))
        for title, name in REPORT_METRICS.items()
    )
    return summary_df.select(F.explode(F.array(*lines)).alias("line"))


def compute_confusion_by_threshold(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts per group and ``threshold`` (the score rounded to six decimals)."""
    threshold = F.round("score", SCORE_DECIMALS)
    return compute_confusion_counts(
        scored_df.withColumn("threshold", threshold), [*by, "threshold"]
    )


def summarize_metrics(thresholds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`compute_confusion_by_threshold` output into counts, metrics and exact ``roc_auc`` per group.

    AUC is the fraction of positive-negative pairs in which the positive row scores higher, with ties
    counting as half. It is null if a class is absent. Pairs are counted within each score bucket
    and then across buckets to avoid a global sort.
    """
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_scored", *CONFUSION_MATRIX_CELLS)
    ]
    negatives = _negative_count().cast("double")
    positives = _positive_count()

    bucket_window = Window.partitionBy(*by, "_band").orderBy(F.desc("threshold"))
    buckets_df = (
        thresholds_df.withColumn("_band", _band())
        .withColumn(
            "_pairs", negatives * (F.sum(positives).over(bucket_window) - positives / 2)
        )
        .groupBy(*by, "_band")
        .agg(F.sum("_pairs").alias("_pairs"), *totals)
    )
    higher_bucket_positives = (
        F.sum(positives).over(Window.partitionBy(*by).orderBy("_band")) - positives
    )
    totals_df = (
        buckets_df.withColumn(
            "_pairs", F.col("_pairs") + negatives * higher_bucket_positives
        )
        .groupBy(*by)
        .agg(F.sum("_pairs").alias("_pairs"), *totals)
    )
    roc_auc = F.try_divide("_pairs", negatives * positives)
    return (
        with_classification_metrics(totals_df)
        .withColumn("roc_auc", roc_auc)
        .drop("_pairs")
    )


def compute_roc_points(thresholds_df: DataFrame) -> DataFrame:
    """Compute one model's ROC curve from the output of :func:`compute_confusion_by_threshold`.

    Intermediate points with equal incoming and outgoing steps are dropped. The curve starts
    at (0, 0) with an infinite threshold. A rate is null if its class is absent.
    """
    steps_df, (n_negative, n_positive) = materialize_with_totals(
        thresholds_df.select(
            "threshold",
            _band().alias("band"),
            _negative_count().alias("dx"),
            _positive_count().alias("dy"),
        ).filter(F.col("dx") + F.col("dy") > 0),
        F.zeroifnull(F.sum("dx")),
        F.zeroifnull(F.sum("dy")),
    )
    step = F.struct("dx", "dy")
    bucket_window = Window.partitionBy("band").orderBy(F.desc("threshold"))
    points_df = steps_df.join(_get_bucket_boundaries(steps_df), "band").withColumns(
        {
            "false_positives": F.col("x_before") + F.sum("dx").over(bucket_window),
            "true_positives": F.col("y_before") + F.sum("dy").over(bucket_window),
            "next_step": F.coalesce(F.lead(step).over(bucket_window), "step_after"),
        }
    )
    is_first = (F.col("false_positives") == F.col("dx")) & (
        F.col("true_positives") == F.col("dy")
    )
    return (
        points_df.filter(is_first | ~step.eqNullSafe(F.col("next_step")))
        .select("false_positives", "true_positives", "threshold")
        .union(steps_df.sparkSession.sql("SELECT 0L, 0L, double('inf')"))
        .withColumn("fpr", F.try_divide("false_positives", F.lit(n_negative)))
        .withColumn("tpr", F.try_divide("true_positives", F.lit(n_positive)))
    )


def _get_bucket_boundaries(steps_df: DataFrame) -> DataFrame:
    """Return each score bucket's starting ROC point and the first step of the next bucket."""
    window = Window.orderBy("band")
    buckets_df = steps_df.groupBy("band").agg(
        F.sum("dx").alias("width"),
        F.sum("dy").alias("height"),
        F.max_by(F.struct("dx", "dy"), "threshold").alias("first_step"),
    )
    return buckets_df.select(
        "band",
        (F.sum("width").over(window) - F.col("width")).alias("x_before"),
        (F.sum("height").over(window) - F.col("height")).alias("y_before"),
        F.lead("first_step").over(window).alias("step_after"),
    )


def get_most_confident_errors(
    scored_df: DataFrame, n_rows: int, id_column: str = "review_id"
) -> DataFrame:
    """Return the ``n_rows`` most confident misclassifications for each true class."""
    sentiment = F.col("sentiment")
    score = F.col("score")
    misclassified_df = scored_df.filter(
        is_valid_label(sentiment) & (sentiment != F.col("predictions"))
    )
    true_class_score = F.when(sentiment == POSITIVE, score).otherwise(-score)
    rounded_df = misclassified_df.withColumn("score", F.round(score, SCORE_DECIMALS))
    return get_top_per_group(
        rounded_df, ["sentiment"], [true_class_score, F.col(id_column)], n_rows
    )


def _band() -> Column:
    """Return the score bucket index of ``threshold``. Higher thresholds get lower indices."""
    return F.floor(-F.col("threshold") * SCORE_BUCKETS_PER_UNIT)


def _negative_count() -> Column:
    return F.col("tn") + F.col("fp")


def _positive_count() -> Column:
    return F.col("tp") + F.col("fn")
