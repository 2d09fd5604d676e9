"""Ranking and top-k selection without moving a whole table or large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.operators.lookup import Lookup
from reeltone.storage import materialize

# Maximum number of candidate rows to send to the final merge task of a top-k selection.
MAX_TOP_CANDIDATES = 20_000_000


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column], n_rows: int, name: str
) -> DataFrame:
    """Return the first ``n_rows`` rows sorted by ``order_by``, numbered from 1 in the column ``name``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n_rows).withColumn(name, row_number)


def get_most_frequent(
    counts_df: DataFrame, item_column: str, count: str, n_rows: int
) -> DataFrame:
    """Return the ``n_rows`` items with the highest counts, breaking ties by ascending item.

    Each partition sends its local top ``n_rows`` to the final merge. If that would be too many rows,
    a cutoff is first computed from a histogram of the counts, and less frequent items are filtered out.
    """
    n_partitions = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_partitions * n_rows > MAX_TOP_CANDIDATES:
        counts_df = materialize(counts_df)
        histogram_df = counts_df.groupBy(count).agg(F.count("*").alias("_items"))
        n_more_frequent = F.sum("_items").over(Window.orderBy(F.desc(count))) - F.col(
            "_items"
        )
        cutoff_df = (
            histogram_df.withColumn("_ahead", n_more_frequent)
            .filter(F.col("_ahead") < n_rows)
            .agg(F.min(count))
        )
        counts_df = counts_df.filter(F.col(count) >= cutoff_df.first()[0])
    return counts_df.orderBy(F.desc(count), item_column).limit(n_rows)


def get_top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n_rows: int
) -> DataFrame:
    """Return the first ``n_rows`` rows of each group, numbered from 1 in ``place``.

    Spark applies the ``row_number`` limit in every task before the shuffle, so even a large group
    shuffles only ``n_rows`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n_rows)


def with_sorted_row_numbers(
    df: DataFrame, order_by: Sequence[Column], name: str, start: int = 1
) -> DataFrame:
    """Add global row numbers after range partitioning and sorting by ``order_by``, which must not have ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return with_row_numbers(sorted_df, F.spark_partition_id(), name, start)


def with_row_numbers(
    df: DataFrame, split_key: Column, name: str, start: int = 1
) -> DataFrame:
    """Number rows in their existing order without a shuffle. ``split_key`` orders the splits that tasks read.

    Materializing fixes each row's split and its position in that split. The row number is that position
    plus the total size of the preceding splits, taken from an offset table with one row per split.
    """
    indexed_df = materialize(
        df.withColumns(
            {"_piece": split_key, "_serial": F.monotonically_increasing_id()}
        )
    )
    sizes_df = indexed_df.groupBy("_piece").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    n_preceding = F.sum("size").over(Window.orderBy("_piece")) - F.col("size")
    offsets = Lookup.of(
        sizes_df.select(
            "_piece", (n_preceding - F.col("first") + start).alias("_shift")
        ),
        "_piece",
    )
    return (
        offsets.attach_to(indexed_df, ["_serial"], "inner")
        .withColumn(name, F.col("_serial") + F.col("_shift"))
        .drop("_piece", "_serial", "_shift")
    )
