"""Build the processed training corpus from raw labelled reviews."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions import labels
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.model import ClassSizes
from reeltone.operators.rows import (
    deduplicate_by_text,
    labelled,
    get_columns_except,
    require_columns,
)
from reeltone.operators.sampling import is_sample_size, sample_rows
from reeltone.session import run_concurrently
from reeltone.sources.outputs import write_csv, write_table
from reeltone.sources.tables import spread
from reeltone.storage import join_path, materialize, stored_size

logger = logging.getLogger(__name__)

PREPARED_FOLDER = "train_prepared"
CORPUS_FOLDER = "train_processed"
QUARANTINE_FOLDER = "unknown_labels"


class PreparedCorpus(NamedTuple):
    """The prepared corpus, the fitted cleaner, and counts of duplicate and quarantined rows.

    ``rows`` is read back from the CSV, with cleaned ``review`` and 0/1 ``sentiment``. ``cleaned`` holds the same
    values as ``processed`` and ``label``, read from Parquet so that downstream steps benefit from column pruning.
    """

    rows: DataFrame
    cleaned: DataFrame
    cleaner: Cleaner
    sizes: ClassSizes
    n_duplicates: int
    n_quarantined: int


def prepare_corpus(
    reviews: DataFrame,
    cleaner: Cleaner,
    folder: str,
    sample_size: int | None = None,
    seed: int = 42,
) -> PreparedCorpus:
    """Deduplicate, label-encode, sample and clean reviews, in that order, and write them as CSV.

    If the first row for a text has an invalid label, it is quarantined and not replaced by a later
    duplicate. Other columns pass through. A rerun overwrites the outputs.
    """
    require_columns(reviews, "review_id", "review", "sentiment")
    spark = reviews.sparkSession
    has_valid_label = labels.is_valid_label(F.col("sentiment"))
    deduplicated = deduplicate_by_text(
        reviews.withColumn("n_copies", F.lit(1)), copies_column="n_copies"
    )
    if is_sampled := is_sample_size(sample_size):
        deduplicated = materialize(deduplicated)
    cleaner, cleaned = cleaner.fit_and_clean(
        sample_rows(deduplicated.filter(has_valid_label), sample_size, seed)
    )
    path = join_path(folder, PREPARED_FOLDER)
    prepared = write_table(
        cleaned.unionByName(
            deduplicated.filter(~has_valid_label), allowMissingColumns=True
        ),
        path,
    )

    corpus = labelled(prepared)
    quarantined = prepared.filter(~has_valid_label).select(
        *get_columns_except(deduplicated)
    )
    exported = corpus.withColumns(
        {"review": F.col("processed"), "sentiment": F.col("label")}
    )
    exclusion_aggs = F.zeroifnull(F.sum(F.col("n_copies") - 1)), F.count_if(
        ~has_valid_label
    )
    csv_rows, _, class_sizes, (n_duplicates, n_quarantined) = run_concurrently(
        spark,
        [
            lambda: write_csv(
                exported.select(*get_columns_except(reviews)),
                join_path(folder, CORPUS_FOLDER),
            ),
            lambda: write_table(quarantined, join_path(folder, QUARANTINE_FOLDER)),
            corpus.agg(*ClassSizes.counts()).first,
            (deduplicated if is_sampled else prepared).agg(*exclusion_aggs).first,
        ],
    )
    logger.info(
        "Removed %d duplicates and set %d unknown labels aside.",
        n_duplicates,
        n_quarantined,
    )
    cleaned = spread(
        corpus.select("review_id", "label", "processed"),
        stored_size(spark, path),
        "review_id",
    )
    rows = csv_rows.fillna({"review": ""})
    return PreparedCorpus(
        rows, cleaned, cleaner, ClassSizes(*class_sizes), n_duplicates, n_quarantined
    )
