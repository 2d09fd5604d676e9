"""Entry points for training and inference, which share only their settings and a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators.language import Language
from reeltone.plans.inference import InferenceRun, infer
from reeltone.plans.training import TrainingRun, train, workspace_models
from reeltone.settings import Settings
from reeltone.sources.models import ModelStore
from reeltone.sources.outputs import recover_interrupted_swaps
from reeltone.sources.reviews import read_reviews
from reeltone.sources.tables import Tables
from reeltone.storage import join_path


def run_training(spark: SparkSession, settings: Settings) -> TrainingRun:
    """Train the configured model on ``training_data`` and save it to the workspace."""
    recover_interrupted_swaps(spark, settings.workspace)
    reviews_df = load_configured_reviews(
        spark, settings, "training_data", labelled=True
    )
    return train(
        reviews_df,
        load_configured_language(spark, settings),
        settings.workspace,
        settings.training,
    )


def run_inference(
    spark: SparkSession, settings: Settings, output_path: str | None = None
) -> InferenceRun:
    """Score ``inference_data`` with a model from the workspace, and evaluate it if labels are present."""
    recover_interrupted_swaps(spark, settings.workspace)
    model = get_model_store(spark, settings).load(settings.model_name)
    reviews_df = load_configured_reviews(
        spark, settings, "inference_data", with_origin=True
    )
    return infer(reviews_df, model, settings.workspace, output_path)


def load_configured_reviews(
    spark: SparkSession,
    settings: Settings,
    source_key: str,
    labelled: bool = False,
    with_origin: bool = False,
) -> DataFrame:
    """Read reviews from the configured source. Quarantined files go to ``unreadable_<source_key>``."""
    if (source := getattr(settings, source_key)) is None:
        raise ValueError(f"The settings name no {source_key}.")
    quarantine_path = (
        join_path(settings.workspace, f"unreadable_{source_key}")
        if settings.quarantine_files
        else None
    )
    return read_reviews(
        spark, source, labelled, quarantine_path, settings.renumber_rows, with_origin
    )


def load_configured_language(spark: SparkSession, settings: Settings) -> Language:
    """Load the language from ``language_tables`` if set, otherwise return the built-in default."""
    return (
        Tables(spark, settings.language_tables).language
        if settings.language_tables
        else Language()
    )


def get_model_store(spark: SparkSession, settings: Settings) -> ModelStore:
    """Return the workspace's model store."""
    return workspace_models(
        spark, settings.workspace, load_configured_language(spark, settings)
    )
