"""Model persistence, backed by the tables ``saved_models`` (one row per model), ``model_terms`` and
``model_contexts`` (the context counts learned by a cleaner). Each model's lemma dictionary and its calibration,
which is fitted later, are stored alongside them under the model's name.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reeltone import storage
from reeltone.functions.times import MODEL_NAME_FORMAT, parse_model_timestamp
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.context_lemmas import WordContexts
from reeltone.operators.language import Language
from reeltone.operators.lookup import Lookup
from reeltone.operators.model import Calibration, Model
from reeltone.operators.vectorizers import VECTORIZERS, Vectorizer
from reeltone.session import create_local_df
from reeltone.sources.outputs import is_published, safe_folder_name, write_table
from reeltone.sources.tables import SCHEMAS, Tables

MODELS_PER_PAGE = 1_000
CALIBRATION_SCHEMA = "slope double, offset double"

# Text preprocessing defaults for models whose metadata row does not specify them.
DEFAULT_CLEANER = "basic"
DEFAULT_VECTORIZER = VECTORIZERS["sublinear_tfidf"]


class ModelNotFound(LookupError):
    """The requested model, or its vocabulary, is not in the store."""


@dataclass(frozen=True)
class ModelStore:
    """A registry of the models in the ``tables`` folder, plus any in the read-only ``inherited`` folder.

    Models are named by their save time, to the minute, and the latest is the active one.
    Each stores the stop words and lemmas it was trained with, so later edits to the language tables do not
    change its preprocessing. ``language`` is only a fallback for models saved without them.
    """

    tables: Tables
    language: Language
    inherited: Tables | None = None

    def catalog(self) -> DataFrame:
        """List the models with ``created_at`` (parsed from the name), ``n_terms`` and ``is_latest``."""
        models_df = self._models()
        term_counts_df = (
            self._read("model_terms")
            .groupBy("model_name")
            .agg(F.count("*").alias("n_terms"))
        )
        is_latest = F.col("created_at") == models_df.agg(F.max("created_at")).scalar()
        return models_df.join(term_counts_df, "model_name", "left").select(
            "model_name",
            "classifier",
            "created_at",
            F.zeroifnull("n_terms").alias("n_terms"),
            F.coalesce(is_latest, F.lit(False)).alias("is_latest"),
        )

    def load(self, name: str | None = None) -> Model:
        """Load the named model (default: the latest) with any calibration. Raise if it or its terms are missing."""
        if name is None:
            matches = self.newest(1)
            description = "whose name is a time of saving"
        else:
            matching_df = self._read("saved_models").filter(F.col("model_name") == name)
            matches = self._as_models(matching_df.take(1))
            description = f"named {name!r}"
        if not matches:
            raise ModelNotFound(f"{self.tables.folder} holds no model {description}.")
        if matches[0].weights.n_rows == 0:
            raise ModelNotFound(f"The model {matches[0].name!r} has no vocabulary.")
        spark = self.tables.spark
        path = self._calibration_path(matches[0].name)
        row = (
            is_published(spark, path)
            and spark.read.schema(CALIBRATION_SCHEMA).parquet(path).first()
        )
        return replace(matches[0], calibration=Calibration(*row) if row else None)

    def newest(self, n_models: int) -> list[Model]:
        """Return the most recent models, newest first, skipping those whose name is not a timestamp."""
        dated_df = self._models().filter(F.col("created_at").isNotNull())
        return self._as_models(
            dated_df.orderBy(F.desc("created_at")).drop("created_at").take(n_models)
        )

    def all_models(self) -> list[Model]:
        """Return all models sorted by name, including those without a timestamp or a vocabulary."""
        metadata_rows = self._read("saved_models").toLocalIterator()
        models = []
        while page := list(islice(metadata_rows, MODELS_PER_PAGE)):
            models += self._as_models(page)
        return sorted(models, key=lambda model: model.name)

    def save(self, model: Model) -> Model:
        """Save a model as the latest, keeping all earlier ones, and return it with its new name.

        The metadata row is written after the terms. The model is invisible to readers until then, so an
        interrupted run never exposes a partial model to scoring.
        """
        name = self._claim_name()
        terms_df = model.terms.select(F.col("term").cast("string"), "idf", "coef")
        terms_df.write.parquet(self._partition("model_terms", name))
        if model.cleaner.recipe.lemmas:
            model.cleaner.lemmas.table.write.parquet(_lemmas_path(self.tables, name))
        if model.cleaner.contexts:
            model.cleaner.contexts.counts.write.parquet(
                self._partition("model_contexts", name)
            )
        row = {
            "classifier": model.classifier,
            "intercept": model.intercept,
            "cleaner": model.cleaner.name,
            "stop_words": sorted(model.cleaner.stop_words),
            "vectorizer": json.dumps(asdict(model.vectorizer), default=sorted),
            "loss_weight": model.loss_weight,
        }
        metadata_df = create_local_df(
            self.tables.spark, [row], SCHEMAS["saved_models"]
        ).drop("model_name")
        metadata_df.write.parquet(self._partition("saved_models", name))
        return replace(model, name=name)

    def save_calibration(self, model_name: str, calibration: Calibration) -> None:
        """Save a model's calibration, replacing any existing one. The model's own tables are not modified."""
        calibration_df = create_local_df(
            self.tables.spark, [calibration._asdict()], CALIBRATION_SCHEMA
        )
        write_table(calibration_df, self._calibration_path(model_name))

    def _calibration_path(self, model_name: str) -> str:
        return storage.join_path(
            self.tables.folder, "calibrations", safe_folder_name("of", model_name)
        )

    def _claim_name(self) -> str:
        """Reserve a name: the first free minute, starting from now, that is later than every existing model."""
        minute = timedelta(minutes=1)
        latest_timestamps = [
            datetime.strptime(model.name, MODEL_NAME_FORMAT) for model in self.newest(1)
        ]
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        timestamp = max([now, *(latest + minute for latest in latest_timestamps)])
        while True:
            name = timestamp.strftime(MODEL_NAME_FORMAT)
            marker_path = storage.join_path(self.tables.folder, "_names", name)
            if storage.create_marker(self.tables.spark, marker_path):
                return name
            timestamp += minute

    def _partition(self, table: str, name: str) -> str:
        return storage.join_path(self.tables.path(table), f"model_name={name}")

    @property
    def _folders(self) -> list[Tables]:
        return [self.tables, self.inherited] if self.inherited else [self.tables]

    def _read(self, table: str) -> DataFrame:
        spark = self.tables.spark
        dfs = [
            tables.read(table)
            for tables in self._folders
            if storage.exists(spark, tables.path(table))
        ]
        return reduce(
            DataFrame.unionByName, dfs or [create_local_df(spark, [], SCHEMAS[table])]
        )

    def _models(self) -> DataFrame:
        created_at = parse_model_timestamp(F.col("model_name"))
        return self._read("saved_models").withColumn("created_at", created_at)

    def _as_models(self, rows: list[Row]) -> list[Model]:
        if not rows:
            return []
        names = [row.model_name for row in rows]
        weights = Lookup.per_group(
            self._read("model_terms"), "term", "model_name", names
        )
        return [self._as_model(row, weights[row.model_name]) for row in rows]

    def _as_model(self, row: Row, weights: Lookup) -> Model:
        preprocessors = self._cleaner(row), _parse_vectorizer(row)
        return Model(
            row.model_name,
            row.classifier,
            row.intercept,
            weights,
            *preprocessors,
            row.loss_weight,
        )

    def _cleaner(self, row: Row) -> Cleaner:
        if row.cleaner is None:
            return Cleaner.named(DEFAULT_CLEANER, self.language)
        cleaner = Cleaner(row.cleaner, frozenset(row.stop_words), self.language)
        if cleaner.recipe.lemmas:
            cleaner = replace(cleaner, saved_lemmas=self._saved_lemmas(row.model_name))
        if not cleaner.recipe.in_context:
            return cleaner
        counts_df = self._read("model_contexts").filter(
            F.col("model_name") == row.model_name
        )
        return replace(cleaner, contexts=WordContexts(counts_df.drop("model_name")))

    def _saved_lemmas(self, model_name: str) -> DataFrame | None:
        spark = self.tables.spark
        paths = (_lemmas_path(tables, model_name) for tables in self._folders)
        return next(
            (spark.read.parquet(path) for path in paths if storage.exists(spark, path)),
            None,
        )


def _lemmas_path(tables: Tables, model_name: str) -> str:
    return storage.join_path(
        tables.folder, "lemmas", safe_folder_name("of", model_name)
    )


def _parse_vectorizer(row: Row) -> Vectorizer:
    if row.vectorizer is None:
        return DEFAULT_VECTORIZER
    settings = json.loads(row.vectorizer)
    return Vectorizer(**{**settings, "stop_words": frozenset(settings["stop_words"])})
