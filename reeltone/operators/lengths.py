"""Exact statistics, histograms and density curves of review length.

The corpus is scanned once to build a length frequency table, which all later computations use.
The table stays small: k distinct lengths require at least about k * k / 2 characters of text in total.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.text import char_count, word_count

MEASURES = {"words": word_count, "chars": char_count}

STATISTICS = ("n", "mean", "std", "shortest", "q25", "q50", "q75", "longest")

# Densities below this are reported as 0.
MIN_DENSITY = 1e-12


def compute_lengths(
    reviews_df: DataFrame,
    group_by: Sequence[str] = (),
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Return one row per non-null review and ``measure``, with its ``length``."""
    review = F.col("review")
    lengths = F.create_map(
        *(
            column
            for name in measures
            for column in (F.lit(name), MEASURES[name](review))
        )
    )
    return reviews_df.filter(review.isNotNull()).select(
        *group_by, F.explode(lengths).alias("measure", "length")
    )


def count_length_frequencies(
    reviews_df: DataFrame,
    group_by: Sequence[str] = (),
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Return the review count as ``frequency`` for each group, ``measure`` and ``length``."""
    grouped = compute_lengths(reviews_df, group_by, measures).groupBy(
        *group_by, "measure", "length"
    )
    return grouped.agg(F.count("*").alias("frequency"))


def describe(frequencies_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute :data:`STATISTICS` per group from the output of :func:`count_length_frequencies`.

    ``std`` is the sample standard deviation, and the quartiles are interpolated linearly.
    """
    length = F.col("length")
    frequency = F.col("frequency")
    n = F.sum("frequency")
    window = Window.partitionBy(*group_by)
    mean = F.sum(length * frequency).over(window) / n.over(window)
    quartiles = F.percentile(length, [0.25, 0.5, 0.75], frequency)
    sum_of_squares = F.sum(frequency * (length - F.col("mean")) ** 2)
    return (
        frequencies_df.withColumn("mean", mean)
        .groupBy(*group_by)
        .agg(
            n.alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min(length).alias("shortest"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q25", "q50", "q75"))
            ),
            F.max(length).alias("longest"),
        )
    )


def compute_histogram(
    frequencies_df: DataFrame, group_by: Sequence[str], n_bins: int | None = None
) -> DataFrame:
    """Count each group's reviews in equal-width bins between its minimum and maximum length.

    Empty bins are included, and the last bin includes the maximum length. If ``n_bins`` is omitted,
    the smaller of the Freedman-Diaconis and Sturges widths is used. Binning uses integer
    arithmetic, so a length on the edge between two bins always falls in the upper one.
    """
    length_range = F.col("longest") - F.col("shortest")
    bin_count = _auto_bin_count(length_range) if n_bins is None else F.lit(n_bins)
    bin_params_df = describe(frequencies_df, group_by).select(
        *group_by,
        "shortest",
        length_range.alias("span"),
        F.when(length_range == 0, 1).otherwise(bin_count).cast("int").alias("n_bins"),
    )
    bin_index = F.expr("(length - shortest) * n_bins div greatest(span, 1)")
    review_counts_df = (
        frequencies_df.join(bin_params_df, list(group_by))
        .groupBy(
            *group_by, F.least(bin_index, F.col("n_bins") - 1).cast("int").alias("bin")
        )
        .agg(F.sum("frequency").alias("n_reviews"))
    )

    def get_bin_edge(index: Column) -> Column:
        return F.col("shortest") + index * F.col("span") / F.col("n_bins")

    bins_df = bin_params_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1))
    )
    return bins_df.join(review_counts_df, [*group_by, "bin"], "left").select(
        *group_by,
        "bin",
        get_bin_edge(F.col("bin")).alias("lower_edge"),
        get_bin_edge(F.col("bin") + 1).alias("upper_edge"),
        F.zeroifnull("n_reviews").alias("n_reviews"),
    )


def _auto_bin_count(length_range: Column) -> Column:
    n, iqr = F.col("n"), F.col("q75") - F.col("q25")
    freedman_diaconis = F.ceil(F.try_divide(length_range * F.cbrt(n), 2 * iqr))
    # The bit length of n - 1 equals ceil(log2(n)) and avoids floating-point error at powers of two.
    sturges = F.length(F.bin(n - 1)) + 1
    return F.greatest(freedman_diaconis, sturges)


def density(
    frequencies_df: DataFrame, group_by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each group at evenly spaced points.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct lengths are omitted.
    """
    min_length = F.col("shortest")
    max_length = F.col("longest")
    bandwidth = F.col("bandwidth")
    kde_params_df = (
        describe(frequencies_df, group_by)
        .filter(max_length > min_length)
        .withColumn("bandwidth", F.col("std") * F.pow("n", -0.2))
    )
    distance = (F.col("x") - F.col("length")) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    density_estimate = F.sum(kernel * F.col("frequency") / F.col("n"))
    return (
        frequencies_df.join(kde_params_df, list(group_by))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            "x",
            min_length + F.col("point_no") * (max_length - min_length) / (n_points - 1),
        )
        .groupBy(*group_by, "point_no", "x")
        .agg(
            F.when(density_estimate < MIN_DENSITY, 0.0)
            .otherwise(density_estimate)
            .alias("density")
        )
    )
