"""Input helpers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltone.operators.cleaning import Cleaner
from reeltone.operators.model import Model
from reeltone.operators.rows import get_training_rows
from reeltone.sources.models import ModelStore
from reeltone.sources.tables import Tables

REVIEW_TABLES = {"train": "train_reviews", "test": "test_reviews"}


def read_review_datasets(tables: Tables) -> dict[str, DataFrame]:
    """Return the training and test reviews, keyed by dataset name."""
    return {
        dataset: tables.read(table_name)
        for dataset, table_name in REVIEW_TABLES.items()
    }


def read_review_texts(tables: Tables) -> dict[str, DataFrame]:
    """Return the same datasets as :func:`read_review_datasets`, partitioned for text processing."""
    return {
        dataset: tables.read_texts(table_name)
        for dataset, table_name in REVIEW_TABLES.items()
    }


def get_basic_cleaner(tables: Tables) -> Cleaner:
    """Return the default cleaner, using the stop words from the data directory."""
    return Cleaner.named("basic", tables.language)


def get_cleaned_training_rows(tables: Tables) -> DataFrame:
    """Return ``review_id``, ``label`` and ``processed`` for the deduplicated, labelled training reviews."""
    training_rows = get_training_rows(tables.read("train_reviews").drop("title_id"))
    return get_basic_cleaner(tables).clean(
        training_rows.select("review_id", "label", "review")
    )


def saved_models(tables: Tables) -> ModelStore:
    """Return the model store for the data directory."""
    return ModelStore(tables, tables.language)


def load_latest_model(tables: Tables) -> Model:
    """Load the latest saved model, which is the one used for scoring."""
    return saved_models(tables).load()
