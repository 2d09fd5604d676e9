"""Helpers for validating, deduplicating and previewing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reeltone.functions import labels
from reeltone.functions.text import fingerprint
from reeltone.operators.ranking import get_top_rows


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return ``df``, or fail fast with ``ValueError`` if a required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The input lacks the required column(s) {missing}; it has {df.columns}."
        )
    return df


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoting special characters such as dots in CSV headers."""
    return F.col(f"`{name.replace('`', '``')}`")


def get_columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns of ``df`` except those in ``excluded``."""
    return [quoted_col(name) for name in df.columns if name not in excluded]


def with_generator_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, since Spark cannot pass an expression with nested lambdas to a Python UDF."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}.")
    return rows


def deduplicate_by_text(
    df: DataFrame,
    text_column: str = "review",
    order_by: tuple[str, ...] = ("review_id",),
    copies_column: str | None = None,
) -> DataFrame:
    """Deduplicate on exact text, keeping the first row by ``order_by``. Null texts form one group.

    Partial aggregation reduces each text to one row per task before the shuffle, however often
    the text is repeated. If given, ``copies_column`` is summed across the duplicates.
    """
    other_columns = F.struct(*get_columns_except(df, text_column, copies_column))
    aggregates = [F.min_by(other_columns, F.struct(*order_by)).alias("_first")]
    if copies_column:
        aggregates.append(F.sum(copies_column).alias(copies_column))
    deduplicated_df = df.groupBy(text_column).agg(*aggregates)
    return deduplicated_df.select("*", "_first.*").select(*get_columns_except(df))


def replace_text_with_digest(reviews_df: DataFrame) -> DataFrame:
    """Replace each ``review`` with its digest, for deduplication that does not need the text itself."""
    return reviews_df.withColumn("review", fingerprint(F.col("review")))


def labelled(reviews_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``sentiment`` and encode it as a 0/1 ``label`` column."""
    sentiment = F.col("sentiment")
    return reviews_df.filter(labels.is_valid_label(sentiment)).withColumn(
        "label", labels.encode(sentiment)
    )


def get_training_rows(reviews_df: DataFrame) -> DataFrame:
    """Build the training set by deduplicating on text, then keeping rows with a valid label."""
    return labelled(
        deduplicate_by_text(
            require_columns(reviews_df, "review_id", "review", "sentiment")
        )
    )


def preview(reviews_df: DataFrame, n_rows: int = 5, n_chars: int = 200) -> DataFrame:
    """Return the first reviews by id, numbered in ``row_no``, with a ``snippet`` of each text."""
    snippets_df = reviews_df.withColumn(
        "snippet", F.substring("review", 1, n_chars)
    ).drop("review")
    return get_top_rows(snippets_df, [F.col("review_id")], n_rows, "row_no")
