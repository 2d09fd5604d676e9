"""The command line: ``python -m reeltone <command>``, or ``__main__.py`` under ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators.cleaning import Cleaner
from reeltone.operators.language import Language
from reeltone.operators.metrics import format_report
from reeltone.plans import configured, experiments, exploration, live, tuning
from reeltone.plans.backtest import backtest_weekly
from reeltone.plans.comparison import COMPARED_CLEANERS
from reeltone.queries.catalog import all_queries
from reeltone.session import build_session
from reeltone.settings import Settings
from reeltone.solver.problem import NotConverged
from reeltone.sources.models import ModelNotFound, ModelStore
from reeltone.sources.outputs import (
    recover_interrupted_swaps,
    list_replaced_versions,
    write_table,
)
from reeltone.sources.tables import Tables
from reeltone.storage import join_path
from reeltone.streaming import learning, monitoring, scoring

STREAMING_JOBS = {
    "predictions": scoring.EventPredictions,
    "file_predictions": scoring.FilePredictions,
    "top_words": monitoring.DailyTopWords,
    "sentiment_windows": monitoring.SentimentWindows,
    "live_metrics": monitoring.LiveMetrics,
    "distinct_reviews": learning.DistinctReviews,
    "vocabulary": learning.LiveVocabulary,
    "naive_bayes": learning.IncrementalNaiveBayes,
}

SOURCE_HELP = "a CSV file or folder, a Parquet path, or table:<name>"
TABLES_HELP = "the folder that holds each table as <name>.parquet"
MAX_SHOWN_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 with a plain message if its input or settings are at fault."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltone").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        ValueError,
        ModelNotFound,
        NotConverged,
        FileNotFoundError,
        FileExistsError,
    ) as problem:
        print(f"reeltone {options.command.__name__}: {problem}", file=sys.stderr)
        return 1
    return 0


def train(options: Namespace) -> None:
    """Train the configured model and save it in the workspace."""
    settings = Settings.from_file(options.settings)
    settings = replace(settings, training_data=options.input or settings.training_data)
    configured.run_training(_get_spark_session(), settings).report.show(
        vertical=True, truncate=False
    )


def tune(options: Namespace) -> None:
    """Choose the configured classifier's loss weight by cross-validation, and save the winner."""
    settings = Settings.from_file(options.settings)
    reviews = configured.load_configured_reviews(
        _get_spark_session(), settings, "training_data", labelled=True
    )
    run = tuning.tune(
        reviews, _load_language(settings), settings.workspace, settings.training
    )
    run.report.orderBy("c", "fold").show(MAX_SHOWN_ROWS)


def infer(options: Namespace) -> None:
    """Label reviews with a saved model, and evaluate it if they have a sentiment column."""
    settings = Settings.from_file(options.settings)
    settings = replace(
        settings, inference_data=options.input or settings.inference_data
    )
    settings = replace(settings, model_name=options.model or settings.model_name)
    run = configured.run_inference(_get_spark_session(), settings, options.output)
    if run.metrics is not None:
        print("\n".join(row.line for row in format_report(run.metrics).collect()))


def calibrate(options: Namespace) -> None:
    """Learn from the labelled live reviews what a saved model's margins mean, so that it gives probabilities."""
    settings = Settings.from_file(options.settings)
    tables = Tables(_get_spark_session(), options.tables)
    feed = tables.read("review_feed")
    verdicts = tables.read("feed_labels")
    probabilities = live.calibrate(
        feed, verdicts, _get_model_store(settings), settings.model_name
    )
    write_table(probabilities, join_path(settings.workspace, "live_probabilities"))


def backtest(options: Namespace) -> None:
    """Replay the feed's history, to see whether retraining the configured model every week would have paid."""
    settings = Settings.from_file(options.settings)
    tables = Tables(_get_spark_session(), options.tables)
    reviews = configured.load_configured_reviews(
        _get_spark_session(), settings, "training_data", labelled=True
    )
    feed = tables.read("review_feed")
    verdicts = tables.read("feed_labels")
    weeks = backtest_weekly(
        reviews, feed, verdicts, _load_language(settings), settings.training
    )
    write_table(weeks.coalesce(1), join_path(settings.workspace, "backtest")).orderBy(
        "week_start"
    ).show(MAX_SHOWN_ROWS)


def outputs(options: Namespace) -> None:
    """Finish any replacement of an output that was interrupted, and list the replaced versions to expire."""
    folder = options.folder or Settings.from_file(options.settings).workspace
    recover_interrupted_swaps(_get_spark_session(), folder)
    for versions in list_replaced_versions(_get_spark_session(), folder).values():
        for path in versions[options.keep :]:
            print(path)


def models(options: Namespace) -> None:
    """List the saved models, newest first."""
    catalog = _get_model_store(Settings.from_file(options.settings)).catalog()
    catalog.orderBy("created_at", ascending=False).show(MAX_SHOWN_ROWS, truncate=False)


def explore(options: Namespace) -> None:
    """Profile the training and inference data."""
    settings = Settings.from_file(options.settings)
    folder = join_path(settings.workspace, "exploration")
    report = exploration.explore(
        *_load_labelled_datasets(settings), _load_language(settings), folder
    )
    report.orderBy("dataset", "section", "item").show(MAX_SHOWN_ROWS, truncate=False)


def compare(options: Namespace) -> None:
    """Rank every combination of cleaner, vectorizer and classifier on the inference data."""
    settings = Settings.from_file(options.settings)
    methods = [
        name
        for name in COMPARED_CLEANERS
        if name != "lemma" or settings.language_tables
    ]
    if "lemma" not in methods:
        print(
            "The cleaner 'lemma' is left out, as the settings name no language_tables.",
            file=sys.stderr,
        )
    ranked = experiments.compare_models(
        *_load_labelled_datasets(settings),
        _load_language(settings),
        settings.workspace,
        methods,
    )
    ranked.orderBy("place").show(MAX_SHOWN_ROWS, truncate=False)


def watch(options: Namespace) -> None:
    """Run a stream job on the files that land in a folder of tables, resuming where it last stopped."""
    settings = Settings.from_file(options.settings)
    job_type = STREAMING_JOBS[options.job]
    spark = _get_spark_session()
    folder = join_path(settings.workspace, "streams", options.job)
    if issubclass(job_type, scoring.ScoringJob):
        job = job_type.from_store(
            _get_model_store(settings), folder, settings.model_name
        )
    elif issubclass(job_type, learning.CountingJob):
        job = job_type(
            spark,
            folder,
            Cleaner.named(settings.training.cleaner, _load_language(settings)),
        )
    else:
        job = job_type(spark, folder)
    streams = [Tables(spark, options.tables).watch(name) for name in job.SOURCES]
    if options.every:
        job.start(*streams, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(*streams)
    if options.export:
        write_table(job.result(), options.export)


def queries(_: Namespace) -> None:
    """List the ready-made queries with what each does."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or write its result."""
    function = all_queries()[options.name]
    keeps_outputs = "output_dir" in inspect.signature(function).parameters
    if options.workspace and not keeps_outputs:
        raise ValueError(f"{options.name} stores nothing, so it takes no workspace.")
    result = function(
        _get_spark_session(),
        options.tables,
        *([options.workspace] if keeps_outputs else []),
    )
    if options.output:
        write_table(result, options.output)
    else:
        result.show(MAX_SHOWN_ROWS)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reeltone", description="Sentiment analysis of reviews on Spark."
    )
    commands = parser.add_subparsers(metavar="command", required=True)

    def add(
        command: Callable[[Namespace], None], with_settings: bool = True
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if with_settings:
            subparser.add_argument(
                "--settings", default="settings.json", help="the JSON settings file"
            )
        return subparser

    add(train).add_argument("--input", help=f"instead of training_data: {SOURCE_HELP}")

    inferring = add(infer)
    inferring.add_argument("--input", help=f"instead of inference_data: {SOURCE_HELP}")
    inferring.add_argument(
        "--output", help="the folder of predictions; default predictions_<model name>"
    )
    inferring.add_argument(
        "--model", help="the name of a saved model; default the latest"
    )

    add(models)
    add(explore)
    add(compare)
    add(tune)
    add(calibrate).add_argument("--tables", required=True, help=TABLES_HELP)
    add(backtest).add_argument("--tables", required=True, help=TABLES_HELP)

    tidying = add(outputs)
    tidying.add_argument(
        "--folder", help="the folder that holds the outputs; default the workspace"
    )
    tidying.add_argument(
        "--keep",
        type=int,
        default=0,
        help="leave out this many of each output's newest versions",
    )

    watching = add(watch)
    watching.add_argument("job", choices=STREAMING_JOBS)
    watching.add_argument("--tables", required=True, help=TABLES_HELP)
    ending = watching.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", help="keep running, with a batch as often as this, e.g. '1 minute'"
    )
    ending.add_argument(
        "--export",
        help="after catching up, write the merged result here as plain Parquet",
    )

    add(queries, with_settings=False)
    querying = add(query, with_settings=False)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'queries'"
    )
    querying.add_argument("--tables", required=True, help=TABLES_HELP)
    querying.add_argument(
        "--workspace", help="where a query that stores things keeps them"
    )
    querying.add_argument("--output", help="write the whole result here as Parquet")
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("reeltone")


def _load_labelled_datasets(settings: Settings) -> list[DataFrame]:
    names = ("training_data", "inference_data")
    return [
        configured.load_configured_reviews(
            _get_spark_session(), settings, name, labelled=True
        )
        for name in names
    ]


def _load_language(settings: Settings) -> Language:
    return configured.load_configured_language(_get_spark_session(), settings)


def _get_model_store(settings: Settings) -> ModelStore:
    return configured.get_model_store(_get_spark_session(), settings)
