"""Sample sources to target weights using hash thresholds, computed from histograms to avoid sorting rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.frames import lookup_join, null_safe_key, text_or_empty
from reeltone.operators.ranking import with_sorted_row_numbers
from reeltone.storage import (
    held,
    held_with_totals,
    materialize,
    materialize_with_totals,
)

HASH_BITS = 60
BUCKET_BITS = 12

# Sum weights as decimals so that the result does not depend on row order.
EXACT_WEIGHT = "decimal(38, 18)"

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, with one row per source.
Weights = Callable[[DataFrame], DataFrame]


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get weight 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0)))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by name, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_sorted_row_numbers(
            sources, [F.asc_nulls_last("source")], "number", start=0
        )
        return numbered.withColumn(
            "weight", F.lit(list(cycle))[F.col("number") % len(cycle)]
        )

    return assign_weights


class SourceMix:
    """A sampling plan that sets each document's copy count so every source approximates its share of a budget.

    The budget is ``share`` times the total document size, allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed to the others by weight. A source is repeated
    for as many full epochs as fit in its target, and documents whose id hash is below a threshold get one more
    copy. Each source ends up within half a document of its target. Samples are nested: with the same seed, a
    larger budget never gives a document fewer copies.

    Null is treated as a regular source. Null or negative sizes and weights count as 0, and sources with size or
    weight 0 are excluded. Documents are never split, regardless of size. Rows with the same id, including null,
    are sampled together. Empty input gives empty output.

    ``sources`` has one row per source, with its ``source_size``, ``target``, ``epochs`` and ``threshold``.
    It need not fit in a single task, so high-cardinality sources such as the hosts of a web crawl are supported.
    """

    def __init__(
        self,
        documents: DataFrame,
        size: Column,
        weights: Weights,
        share: float = 1.0,
        max_epochs: int = 3,
        id_column: str = "doc_id",
        source_column: str = "source",
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "The share must not be negative, and a source needs at least one epoch."
            )
        id_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit("mix"), F.lit(seed), id_column), 64 - HASH_BITS
        )
        self._documents = documents
        self._id_column = id_column
        self._keys = F.col(source_column).alias("source"), id_hash.alias("draw")
        size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
        self._sizes = materialize(
            documents.select(F.col(id_column).alias("id"), *self._keys, size)
        )
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        with held_with_totals(source_sizes, F.sum("source_size")) as (
            sources,
            (total_size,),
        ), held(weights(sources)) as weighted:
            targets = _allocate_budget(
                weighted, Fraction(share) * (total_size or 0), max_epochs
            )
            self.sources = _find_thresholds(self._sizes, targets)

    def decisions(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target`` and number of ``copies``."""
        output_id = F.col("id").alias(self._id_column)
        return self._with_copies(self._sizes).select(
            output_id, "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row unchanged and repeated according to its copy count."""
        rows = self._with_copies(
            self._documents.select(F.struct("*").alias("row"), *self._keys)
        )
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return _join_source_columns(rows, self.sources).withColumn("copies", copies)


def _join_source_columns(rows: DataFrame, sources: DataFrame) -> DataFrame:
    keyed_rows, keyed_sources = (
        df.withColumn("key", null_safe_key("source")) for df in (rows, sources)
    )
    return lookup_join(
        keyed_rows, keyed_sources.drop("source"), ["key"], spread_by="draw"
    ).drop("key")


def _allocate_budget(
    sources: DataFrame, budget: Fraction, max_epochs: int
) -> DataFrame:
    """Allocate the budget in proportion to weight, up to each source's cap (water-filling).

    Each iteration runs one aggregation and splits the budget left by capped sources among the uncapped ones.
    This at least halves either the unallocated budget or the uncapped weight, so it converges quickly.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    fill_level = 0.0
    while True:
        is_capped = cap <= weight * fill_level
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast(EXACT_WEIGHT))),
        ).first()
        next_level = (
            float((budget - capped_size) / Fraction(uncapped_weight))
            if uncapped_weight
            else fill_level
        )
        if next_level <= fill_level:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * fill_level).alias("target"),
            )
        fill_level = next_level


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's hash threshold by radix selection, refining only the bucket where the target is reached.

    ``threshold`` is the lower bound of that boundary bucket, ``wanted`` is the size still to be sampled from it and
    ``edge_size`` is its total size. A source is resolved once the bucket contains a single hash value.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    remaining = F.col("target") - epochs * F.col("source_size")
    initial_state = {
        "threshold": F.lit(0).cast("long"),
        "edge_size": F.col("source_size"),
        "open": remaining > 0,
    }
    state, (has_unresolved,) = materialize_with_totals(
        targets.withColumns({"epochs": epochs, "wanted": remaining, **initial_state}),
        F.max("open"),
    )
    shift = HASH_BITS
    while has_unresolved:
        shift -= BUCKET_BITS
        refined = _refine_thresholds(sizes, state.filter("open"), shift)
        resolved = state.filter(~F.col("open"))
        state, (has_unresolved,) = materialize_with_totals(
            resolved.unionByName(refined), F.max("open")
        )
    include_boundary = (2 * F.col("wanted") > F.col("edge_size")).cast("long")
    threshold = (F.col("threshold") + include_boundary).alias("threshold")
    return state.select("source", "source_size", "target", "epochs", threshold)


def _refine_thresholds(sizes: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """Split each boundary bucket into buckets of ``2**shift`` hash values and keep the one that reaches the target."""
    source_columns = ["source", "source_size", "target", "epochs"]
    in_boundary_bucket = (F.col("draw") - F.col("threshold")).between(
        0, 2 ** (shift + BUCKET_BITS) - 1
    )
    histogram = (
        _join_source_columns(sizes, state)
        .filter(in_boundary_bucket)
        .groupBy(
            *source_columns,
            "wanted",
            F.shiftleft(F.shiftright("draw", shift), shift).alias("edge"),
        )
        .agg(
            F.sum("size").alias("edge_size"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
    )
    cumulative_size = F.sum("edge_size").over(
        Window.partitionBy("source").orderBy("edge")
    )
    preceding_size = F.col("through") - F.col("edge_size")
    is_unresolved = F.col("first") < F.col("last")
    return (
        histogram.withColumn("through", cumulative_size)
        .filter(
            (preceding_size < F.col("wanted")) & (F.col("wanted") <= F.col("through"))
        )
        .select(
            *source_columns,
            (F.col("wanted") - preceding_size).alias("wanted"),
            F.when(is_unresolved, F.col("edge"))
            .otherwise(F.col("first"))
            .alias("threshold"),
            "edge_size",
            is_unresolved.alias("open"),
        )
    )
