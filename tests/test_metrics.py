"""Metrics and length statistics on worked examples and degenerate inputs."""

import math

import pytest
from pyspark.sql import functions as F

from reeltone.operators import lengths, metrics
from tests.helpers import as_dicts, as_tuples, create_df


def compute_threshold_counts(spark, rows):
    scored_df = create_df(spark, "sentiment string, score double", rows)
    predictions = F.when(F.col("score") > 0.5, "positive").otherwise("negative")
    return metrics.compute_confusion_by_threshold(
        scored_df.withColumn("predictions", predictions)
    )


def compute_length_frequencies(spark, text_lengths):
    reviews_df = create_df(
        spark, "review string", [(None,), *(("x" * length,) for length in text_lengths)]
    )
    return lengths.count_length_frequencies(reviews_df, measures=["chars"])


def test_roc_curve_drops_only_redundant_points(spark):
    scores = {
        "positive": [0.9, 0.8, 0.4],
        "negative": [0.8, 0.3, 0.1],
        "neutral": [0.2],
    }
    counts_df = compute_threshold_counts(
        spark, [(label, score) for label in scores for score in scores[label]]
    )
    assert as_tuples(metrics.compute_roc_points(counts_df)) == [
        (0, 0, math.inf, 0, 0),
        (0, 1, 0.9, 0, 1 / 3),
        (1, 2, 0.8, 1 / 3, 2 / 3),
        (1, 3, 0.4, 1 / 3, 1),
        (3, 3, 0.1, 1, 1),
    ]
    assert metrics.summarize_metrics(counts_df).first().roc_auc == pytest.approx(5 / 6)


def test_missing_class_returns_null_rates_and_zero_precision_recall_f1(spark):
    counts_df = compute_threshold_counts(spark, [("negative", 0.2)])
    assert as_tuples(metrics.compute_roc_points(counts_df)) == [
        (0, 0, math.inf, 0, None),
        (1, 0, 0.2, 1, None),
    ]
    summary = metrics.summarize_metrics(counts_df).first()
    assert (summary.accuracy, summary.precision, summary.recall, summary.f1) == (
        1,
        0,
        0,
        0,
    )
    assert summary.roc_auc is None


def test_empty_input_returns_single_row_of_zeros(spark):
    counts_df = compute_threshold_counts(spark, [])
    assert as_tuples(metrics.compute_roc_points(counts_df)) == [
        (0, 0, math.inf, None, None)
    ]
    (summary,) = as_dicts(metrics.summarize_metrics(counts_df))
    assert summary.pop("roc_auc") is None and set(summary.values()) == {0}


def test_report_lines(spark):
    counts_df = create_df(
        spark, "tn long, fp long, fn long, tp long", [(4458, 542, 523, 4477)]
    )
    assert [
        row.line
        for row in metrics.format_report(
            metrics.with_classification_metrics(counts_df)
        ).collect()
    ] == [
        "Test Accuracy: 89.35%",
        "Precision: 89.20%",
        "Recall: 89.54%",
        "F1 Score: 89.37%",
    ]


def test_statistics_and_histogram_match_worked_example(spark):
    counts_df = compute_length_frequencies(spark, [1, 2, 3, 10])
    assert as_tuples(lengths.describe(counts_df, ["measure"])) == [
        ("chars", 4, 4, pytest.approx(4.082483), 1, 1.75, 2.5, 4.75, 10)
    ]
    histogram_df = lengths.compute_histogram(counts_df, ["measure"], 3).drop("measure")
    assert as_tuples(histogram_df) == [(0, 1, 4, 3), (1, 4, 7, 0), (2, 7, 10, 1)]


@pytest.mark.parametrize(
    ("sizes", "expected"), [([], []), ([5], [(0, 5, 5, 1)]), ([5, 5], [(0, 5, 5, 2)])]
)
def test_constant_lengths_have_one_bin_and_no_density_curve(spark, sizes, expected):
    counts_df = compute_length_frequencies(spark, sizes)
    for n_bins in (50, None):
        assert (
            as_tuples(
                lengths.compute_histogram(counts_df, ["measure"], n_bins).drop(
                    "measure"
                )
            )
            == expected
        )
    assert lengths.density(counts_df, ["measure"]).isEmpty()


def test_sturges_rule_applies_when_iqr_is_zero(spark):
    assert (
        lengths.compute_histogram(
            compute_length_frequencies(spark, [5] * 7 + [45]), ["measure"]
        ).count()
        == 4
    )
