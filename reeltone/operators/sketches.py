"""Single-pass approximate aggregations using sketches with known error bounds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.functions.labels import CLASSES
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.lengths import compute_lengths
from reeltone.operators.metrics import SCORE_DECIMALS
from reeltone.operators.ranking import get_most_frequent
from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The rank error of an estimated quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
LOG2_REGISTERS = 15

# Number of score quantiles per class, enough to estimate ROC AUC to within about 0.001.
SCORE_QUANTILES = 1_000

# A task buffers this many term occurrences per counter before merging and pruning its sketch.
OCCURRENCES_PER_PRUNING = 10


def estimate_length_quantiles(
    reviews_df: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each length measure per group. Every estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("length", probabilities, QUANTILE_ACCURACY)
    quantiles_df = (
        compute_lengths(reviews_df, by)
        .groupBy(*by, "measure")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("all"),
        )
    )
    return quantiles_df.select("*", F.explode("all").alias("pct", "estimate")).select(
        *by, "measure", "pct", "n", "estimate"
    )


def estimate_distinct_counts(reviews_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return total and approximate distinct counts of ``texts``, ``words`` and ``pairs`` (bigrams)."""
    review = F.col("review")
    position = F.col("position")
    non_null_df = reviews_df.filter(review.isNotNull()).select(
        review, F.xxhash64(review).alias("text_hash")
    )
    tokens_df = (
        cleaner.clean(non_null_df)
        .withColumn("words", text.words(F.col("processed")))
        .select(
            "text_hash", "words", F.posexplode_outer("words").alias("position", "word")
        )
    )
    hashes = {
        "texts": F.when(F.zeroifnull(position) == 0, F.col("text_hash")),
        "words": F.when(position >= 0, F.xxhash64("word")),
        "pairs": F.when(
            position >= 1, F.xxhash64(F.get("words", position - 1), "word")
        ),
    }
    count_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.count(kind).alias("n_total"),
            F.hll_sketch_estimate(F.hll_sketch_agg(kind, LOG2_REGISTERS)).alias(
                "n_distinct"
            ),
        )
        for kind in hashes
    )
    hashed_df = tokens_df.select(
        *(hash_col.alias(kind) for kind, hash_col in hashes.items())
    )
    return hashed_df.agg(F.array(*count_structs).alias("kinds")).select(
        F.inline("kinds")
    )


def estimate_frequent_terms(
    df: DataFrame, terms: Column, n_terms: int, n_counters: int
) -> DataFrame:
    """Return the most frequent terms in the array column ``terms``, with an ``estimate`` of each count.

    Each task keeps a Misra-Gries sketch of ``n_counters`` terms, so the long tail of rare terms is
    neither held in memory nor shuffled. The sketches are summed by term. An estimate never
    overcounts, and undercounts by less than total occurrences divided by ``n_counters``. See
    Agarwal et al., "Mergeable summaries" (2012).
    """
    build_sketch = partial(_sketch_partition, n_counters=max(n_counters, n_terms))
    sketches_df = df.select(terms.alias("terms")).mapInArrow(
        build_sketch, "term string, uses long"
    )
    estimates_df = sketches_df.groupBy("term").agg(F.sum("uses").alias("estimate"))
    return get_most_frequent(estimates_df, "term", "estimate", n_terms)


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Build one partition's sketch. ``uses`` is a term's count since it last entered the sketch."""
    sketch = pa.schema(
        {"term": pa.string(), "uses": pa.int64(), "credit": pa.int64()}
    ).empty_table()
    buffer: list[pa.Array] = []
    for batch in batches:
        buffer.append(batch["terms"].flatten())
        if sum(map(len, buffer)) >= OCCURRENCES_PER_PRUNING * n_counters:
            sketch = _merge_into_sketch(sketch, buffer, n_counters)
            buffer = []
    yield from _merge_into_sketch(sketch, buffer, n_counters).select(
        ["term", "uses"]
    ).to_batches()


def _merge_into_sketch(
    sketch: pa.Table, buffer: list[pa.Array], n_counters: int
) -> pa.Table:
    """Merge exact counts of the buffered terms into the sketch and keep the top ``n_counters`` terms.

    ``credit`` is the Misra-Gries counter. Retained counters are decremented by the largest evicted one.
    """
    terms, counts = pa.chunked_array(buffer, pa.string()).value_counts().flatten()
    merged = pa.table([terms, counts, counts], schema=sketch.schema)
    if len(sketch):
        merged = (
            pa.concat_tables([sketch, merged])
            .group_by("term", use_threads=False)
            .aggregate([("uses", "sum"), ("credit", "sum")])
            .rename_columns({"uses_sum": "uses", "credit_sum": "credit"})
        )
    if len(merged) <= n_counters:
        return merged
    ranked = merged.sort_by([("credit", "descending")])
    top_terms = ranked.slice(0, n_counters)
    counters = pc.subtract(top_terms["credit"], ranked["credit"][n_counters])
    return pa.table(
        [top_terms["term"], top_terms["uses"], counters], schema=sketch.schema
    )


def estimate_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ``roc_auc`` per group from quantile sketches of each class's scores.

    The quantiles approximate each class's CDF, including ties, to within 0.0006 everywhere, so the
    AUC error is at most twice that. The AUC is null if either class is missing.
    """
    probabilities = ((i + 0.5) / SCORE_QUANTILES for i in range(SCORE_QUANTILES))
    midpoints = F.split(F.lit(" ".join(map(str, probabilities))), " ").cast(
        "array<double>"
    )
    score = F.round("score", SCORE_DECIMALS)
    class_scores_df = scored_df.select(
        *by,
        *(F.when(F.col("sentiment") == name, score).alias(name) for name in CLASSES),
    )
    sketches_df = class_scores_df.groupBy(*by).agg(
        *(F.count(name).alias(f"n_{name}") for name in CLASSES),
        *(
            F.percentile_approx(name, midpoints, QUANTILE_ACCURACY).alias(name)
            for name in CLASSES
        ),
    )
    group_keys = [*by, "n_positive", "n_negative"]
    label = (F.col("position") >= SCORE_QUANTILES).cast("int")
    thresholds_df = (
        sketches_df.select(
            *group_keys,
            F.posexplode_outer(F.concat(*CLASSES)).alias("position", "score"),
        )
        .groupBy(*group_keys, "score")
        .agg(F.sum(label).alias("up"), F.sum(1 - label).alias("down"))
    )
    positives_above = (
        F.sum("up").over(Window.partitionBy(*by).orderBy(F.desc("score")))
        - F.col("up") / 2
    )
    return (
        thresholds_df.withColumn("pairs", F.col("down") * positives_above)
        .groupBy(*group_keys)
        .agg((F.sum("pairs") / SCORE_QUANTILES**2).alias("roc_auc"))
    )
