"""Skew-resistant joins and aggregations for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm.batches import SLICE_BYTES
from reeltone.session import configured
from reeltone.storage import materialize, materialize_with_totals

BROADCAST_LIMIT_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 32

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the session sets its own limit.

    Several copies of each batch are held in off-heap memory.
    """
    return configured(
        spark,
        {BATCH_BYTES_SETTING: spark.conf.get(BATCH_BYTES_SETTING, str(SLICE_BYTES))},
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join on a non-skewed key, such as an id, and choose a join hint by size.

    Broadcast it if it fits the limit. Otherwise use a shuffle hash join, which avoids sorting the wide side.
    """
    materialized, is_small = _materialize_and_check_size(table)
    return materialized.hint("broadcast" if is_small else "shuffle_hash")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a table with unique keys, using a broadcast join if it fits and a salted join if not."""
    materialized, is_small = _materialize_and_check_size(table)
    if is_small:
        return rows.join(F.broadcast(materialized), list(keys), "left")
    return salted_lookup_join(rows, materialized, keys, spread_by)


def _materialize_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a table of scalars and numeric arrays, and check whether it fits the broadcast limit."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += 16 + 8 * F.coalesce(F.array_size(name), F.lit(0))
    materialized, (n_bytes,) = materialize_with_totals(table, F.sum(row_bytes))
    return materialized, (n_bytes or 0) <= BROADCAST_LIMIT_BYTES


def null_safe_key(name: str) -> Column:
    """Return a null-safe join key, so that nulls match each other."""
    return F.concat_ws(":", F.isnull(name).cast("string"), F.col(name).cast("string"))


def add_salt(
    rows: DataFrame, spread_by: str, salts_per_partition: int = 1
) -> DataFrame:
    """Add a ``salt`` column by hashing ``spread_by`` into ``salts_per_partition`` buckets per shuffle partition."""
    n_salts = salts_per_partition * get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), n_salts))


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    salts_per_partition: int = 1,
) -> DataFrame:
    """Left-join ``rows`` to a table with unique keys, salting the join to handle skew.

    Each lookup row is replicated once per salt that occurs with its key, so only frequent keys are replicated.
    """
    salted = add_salt(rows, spread_by, salts_per_partition)
    salted_lookup = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], "left").drop("salt")


def find_oversized_cells(
    rows: DataFrame, cell_keys: Sequence[str], strip_rows: int
) -> DataFrame:
    """Return cells (key groups) exceeding ``strip_rows`` rows, with ``n_strips``, the strips of that size needed."""
    strip_counts = rows.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / strip_rows).alias("n_strips")
    )
    return strip_counts.filter(F.col("n_strips") > 1)


def assign_self_join_tiles(rows: DataFrame, spread_by: str) -> DataFrame:
    """Partition each cell's self-join into tiles of bounded size, adding ``tile`` and ``side`` columns.

    Rows in oversized cells must have ``n_strips`` from :func:`find_oversized_cells`. A tile contains either two
    strips (sides -1 and 1) or one (side 0). Each pair of rows in a cell appears in exactly one tile with sides
    that sum to 0.
    """
    replicated = rows.fillna({"n_strips": 1}).select(
        "*",
        F.pmod(F.xxhash64(spread_by), "n_strips").alias("strip"),
        F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1)).alias("partner"),
    )
    tile = F.least("strip", "partner") * F.col("n_strips") + F.greatest(
        "strip", "partner"
    )
    side = F.signum(F.col("strip") - F.col("partner")).cast("byte")
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "n_strips", "strip", "partner"
    )


def assign_cross_join_tiles(
    rows: DataFrame, is_left: Column, spread_by: str
) -> DataFrame:
    """Like :func:`assign_self_join_tiles`, but for a cross join of the left and right rows in each cell.

    Rows must have their cell's strip counts in ``n_left`` and ``n_right``. Rows whose opposite side is empty are
    dropped.
    """
    n_own = F.when(is_left, F.col("n_left")).otherwise(F.col("n_right"))
    n_other = F.col("n_left") + F.col("n_right") - n_own
    replicated = rows.filter(n_other > 0).select(
        "*", F.explode(F.sequence(F.lit(0), n_other - 1)).alias("partner")
    )
    strip = F.pmod(F.xxhash64(spread_by), n_own)
    partner = F.col("partner")
    tile = F.when(is_left, strip * F.col("n_right") + partner).otherwise(
        partner * F.col("n_right") + strip
    )
    side = F.when(is_left, -1).otherwise(1).cast("byte")
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "n_left", "n_right", "partner"
    )


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows of a materialized table: those with ``n`` above a histogram-based threshold."""
    threshold, n_rows = 0, 0
    for n, n_tied in (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit + 1).collect()
    ):
        n_rows += n_tied
        if n_rows > limit:
            threshold = n
            break
    return counts.filter(F.col("n") > threshold)


def drop_rejected(
    rows: DataFrame, decisions: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id appears in ``decisions`` but is never marked ``kept``. Rows with a null id are retained."""
    decisions_by_id = decisions.groupBy(id_column).agg(F.max("kept").alias("kept"))
    rejected_ids = broadcast_if_small(
        decisions_by_id.filter(~F.col("kept")).select(id_column)
    )
    return rows.join(rejected_ids, id_column, "left_anti").select(rows["*"])


def deduplicate_by_id_and_text(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate rows by id and text. Only rows with a duplicate non-null id are compared."""
    id_counts = (
        rows.select(id_column)
        .dropna()
        .groupBy(id_column)
        .agg(F.count("*").alias("n_uses"))
    )
    duplicate_ids = materialize(id_counts.filter(F.col("n_uses") > 1).select(id_column))
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = rows.join(duplicate_ids, id_column, "left_semi").dropDuplicates(
        [id_column, text_column]
    )
    return (
        rows.limit(0)
        .unionByName(rows.join(duplicate_ids, id_column, "left_anti"))
        .unionByName(deduplicated)
    )
