"""Streaming jobs that score reviews as they arrive. Each job's model is pinned across restarts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import ClassVar, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltone.operators.fetched_files import (
    QUARANTINE_SCHEMA,
    validate_files,
    read_records,
    get_rejected_files,
)
from reeltone.operators.model import Model
from reeltone.operators.row_scoring import can_broadcast_model
from reeltone.operators.scoring import Scorer
from reeltone.sources.batches import TableSpec
from reeltone.sources.models import ModelStore
from reeltone.storage import create_folder, join_path, list_names
from reeltone.streaming.copies import deduplicate_stream
from reeltone.streaming.job import StreamJob

MODELS_FOLDER = "_models"


class _ModelPin(NamedTuple):
    """Records the model that a stream was started with. Persisted as a folder name."""

    number: int
    state_kind: str
    model_name: str

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> _ModelPin | None:
        if not (names := list_names(spark, join_path(folder, MODELS_FOLDER))):
            return None
        number, state_kind, model_name = names[-1].split("_", 2)
        return cls(int(number), state_kind, unquote(model_name))

    def save(self, spark: SparkSession, folder: str) -> None:
        name = f"{self.number:06d}_{self.state_kind}_{quote(self.model_name, safe='')}"
        create_folder(spark, join_path(folder, MODELS_FOLDER, name))


class ScoringJob(StreamJob):
    """Base class for streaming jobs that use one model per run and record its name in the job folder."""

    # Whether the job stores predictions in streaming state, which is possible only if the model can be broadcast.
    SCORES_BEFORE_STATE: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str, model: Model) -> None:
        super().__init__(spark, folder)
        self.model, self.scorer = model, Scorer(model)

    @classmethod
    def from_store(
        cls, store: ModelStore, folder: str, model_name: str | None = None
    ) -> ScoringJob:
        """Create the job with the named model, defaulting to the model of its last run, then to the latest model."""
        spark = store.tables.spark
        pin = _ModelPin.latest(spark, folder)
        return cls(spark, folder, store.load(model_name or (pin and pin.model_name)))

    def start(self, *streams: DataFrame, **options) -> StreamingQuery:
        """Pin the model and start the query. Raise ``ValueError`` if the stored state is incompatible with the model."""
        state_kind = (
            "scored"
            if self.SCORES_BEFORE_STATE and can_broadcast_model(self.model)
            else "plain"
        )
        pin = _ModelPin.latest(self.spark, self.folder)
        if pin and pin.state_kind != state_kind:
            raise ValueError(
                f"The state in {self.folder} was built with the model {pin.model_name!r}. Only one of that and "
                f"{self.model.name!r} is small enough to send to tasks, so the change needs a new folder."
            )
        if not pin or pin.model_name != self.model.name:
            _ModelPin(pin.number + 1 if pin else 0, state_kind, self.model.name).save(
                self.spark, self.folder
            )
        return super().start(*streams, **options)


class EventPredictions(ScoringJob):
    """Appends one prediction per review feed event, ignoring duplicate deliveries."""

    TABLES = {
        "predictions": TableSpec(
            "event_id long, review_id long, received_at timestamp, predictions string, "
            "score double, model_name string"
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("event_id", "review_id", "received_at", "review")
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"predictions": self.scorer.score(batch_df)}

    def result(self) -> DataFrame:
        """Return all predictions written so far."""
        return self.tables.read("predictions")


class FilePredictions(ScoringJob):
    """Validates each incoming CSV file independently, then scores its records or quarantines the file."""

    SOURCES = ("review_files",)
    TABLES = {
        "predictions": TableSpec(
            "file_id long, record_no long, review string, predictions string, score double"
        ),
        "quarantine": TableSpec(QUARANTINE_SCHEMA),
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        validated_df = self.hold(validate_files(batch_df))
        join_keys = ["file_id", "record_no"]
        # Repartition the records so that a very large file is not scored by a single task.
        records_df = (
            read_records(validated_df)
            .select(*join_keys, "review")
            .repartition(*join_keys)
        )
        return {
            "predictions": records_df.join(
                self.scorer.score(records_df).hint("shuffle_hash"), join_keys
            ),
            "quarantine": get_rejected_files(validated_df),
        }

    def result(self) -> DataFrame:
        """Return all predictions written so far."""
        return self.tables.read("predictions")
