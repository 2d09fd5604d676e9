"""Check that streaming jobs produce the same results after restarting from worst-case failure points."""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from reeltone import storage
from reeltone.operators import lookup
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.metrics import CONFUSION_MATRIX_CELLS
from reeltone.queries import streams
from reeltone.queries.inputs import get_basic_cleaner, load_latest_model
from reeltone.sources.models import ModelNotFound
from reeltone.sources.tables import Tables
from reeltone.streaming import monitoring
from reeltone.streaming.learning import IncrementalNaiveBayes
from tests import awkward_tables
from tests.helpers import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    local_path,
    read_rows,
    run_duckdb,
    statement_of,
    create_df,
)

QUERIES = [query for name, query in vars(streams).items() if name.startswith("stream_")]


@pytest.mark.parametrize("query", QUERIES)
def test_restarts_preserve_exactly_once_semantics(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    reference_sql = statement_of(query)
    expected = (
        run_duckdb(awkward_dir, reference_sql)
        if reference_sql
        else query(spark, awkward_dir).toArrow()
    )
    commit, attempts = storage.create_marker, []

    def fail_before_then_after_commit(session, path):
        attempts.append(path)
        if len(attempts) != 2:
            commit(session, path)
        if len(attempts) in (2, 3):
            raise ConnectionError("stopped for the test")

    monkeypatch.setattr(storage, "create_marker", fail_before_then_after_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            query(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        as_dicts(query(spark, awkward_dir, str(tmp_path))), expected.to_pylist()
    )
    assert len(attempts) == 4


def test_rejected_events_are_stored_with_reason(spark, awkward_dir, tmp_path):
    streams.stream_sentiment_windows(spark, awkward_dir, str(tmp_path))
    expected = set()
    for event in read_rows(awkward_dir, "review_feed"):
        if event["title_id"] is None or event["posted_at"] is None:
            expected.add(
                (
                    event["event_id"],
                    "no_title" if event["title_id"] is None else "no_posting_time",
                )
            )
        elif event["received_at"] - event["posted_at"] > 24 * awkward_tables.HOUR:
            expected.add((event["event_id"], "late"))
    rejected_df = spark.read.parquet(f"{tmp_path}/set_aside/*").select(
        "event_id", "reason"
    )
    assert as_tuples(rejected_df) == sorted(expected)


@pytest.mark.parametrize(
    "query", [streams.stream_top_words, streams.stream_live_metrics]
)
def test_monitoring_results_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    expected = run_duckdb(awkward_dir, statement_of(query))
    assert_same_rows(as_dicts(query(spark, awkward_dir)), expected.to_pylist())


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (monitoring.DailyTopWords, streams.stream_top_words),
        (monitoring.LiveMetrics, streams.stream_live_metrics),
    ],
)
def test_out_of_order_batch_cost_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_type, query
):
    rng = random.Random(7)
    times = [
        awkward_tables.MONDAY + rng.randrange(8 * 168) * awkward_tables.HOUR
        for _ in range(600)
    ]
    events = [
        (n, n, 1, "web", ts, ts, f"{awkward_tables.generate_review(rng, n % 2)} w{n}")
        for n, ts in enumerate(times)
    ]
    labels = [
        (n, "positive", ts + n % 200 * awkward_tables.HOUR)
        for n, ts in enumerate(times[:120])
    ]
    tables = Tables(
        spark,
        awkward_tables.write(tmp_path / "in", review_feed=events, feed_labels=labels),
    )
    job = job_type(spark, f"{tmp_path}/out", load_latest_model(tables))
    row_counts = []
    storage.shared_folder(spark)
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    before = set(checkpoint_dir.iterdir())

    def materialize_and_count(df):
        materialized_df = job_type.hold(job, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    with monkeypatch.context() as patch:
        patch.setattr(job, "hold", materialize_and_count)
        patch.setattr(job.tables, "read", lambda name: 1 / 0)
        job.catch_up(
            *(tables.replay(name, f"{tmp_path}/landing", 12) for name in job.SOURCES),
            n_partitions=1,
        )
    assert (
        len(row_counts) == 12
        and max(row_counts) < 1.6 * row_counts[0]
        and set(checkpoint_dir.iterdir()) <= before
    )
    assert_same_rows(
        as_dicts(job.result()),
        run_duckdb(tables.folder, statement_of(query)).to_pylist(),
    )


def test_state_has_no_duplicates_for_review_edited_in_every_batch(spark, tmp_path):
    rng = random.Random(8)
    times = [awkward_tables.MONDAY + n * awkward_tables.HOUR for n in range(36)]
    events = [
        (n, 7, 1, "web", ts, ts, awkward_tables.generate_review(rng, n % 2))
        for n, ts in enumerate(times)
    ]
    labels = [
        (7, ["negative", "positive"][n % 2], ts) for n, ts in enumerate(times[::3])
    ]
    tables = Tables(
        spark,
        awkward_tables.write(
            tmp_path / "in", review_feed=events * 3, feed_labels=labels * 3
        ),
    )
    job = monitoring.LiveMetrics(spark, f"{tmp_path}/out", load_latest_model(tables))
    sources = (tables.replay(name, f"{tmp_path}/landing", 12) for name in job.SOURCES)
    query = job.start(*sources, n_partitions=1, availableNow=True)
    query.awaitTermination()
    n_rows = {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }
    assert query.lastProgress.batchId == 11 and n_rows == {
        "dedupe": len(events) + len(labels),
        "stateStoreSave": 2,
    }
    expected = run_duckdb(tables.folder, statement_of(streams.stream_live_metrics))
    assert_same_rows(as_dicts(job.result()), expected.to_pylist())


def test_stateful_word_counts_support_lemmatizing_models(spark, tables, tmp_path):
    model = replace(
        load_latest_model(tables), cleaner=Cleaner.named("lemma", tables.language)
    )
    oversized_model = replace(model, weights=replace(model.weights, n_bytes=2**40))
    jobs = [
        monitoring.DailyTopWords(spark, f"{tmp_path}/{n}", m)
        for n, m in enumerate((model, oversized_model))
    ]
    for job in jobs:
        job.backfill(tables)
    assert as_tuples(jobs[0].result()) == as_tuples(jobs[1].result()) != []


def test_naive_bayes_requires_both_classes_and_quarantines_invalid_labels(
    spark, tables, tmp_path
):
    job = IncrementalNaiveBayes(spark, str(tmp_path), get_basic_cleaner(tables))
    schema = "review_id long, review string, sentiment string"
    job.apply_batch(
        create_df(spark, schema, [(1, "good", "positive"), (2, "hmm", "neutral")]), 0
    )
    with pytest.raises(ValueError, match="both classes"):
        job.model()
    job.apply_batch(create_df(spark, schema, [(3, None, "negative")]), 1)
    assert job.model().intercept == 0
    assert as_tuples(job.tables.read("quarantine")) == [(2, "hmm", "neutral")]


def test_scoring_streams_fail_fast_without_model(spark, tmp_path):
    folder = awkward_tables.write(
        tmp_path / "in", saved_models=[("undated", "Linear SVC", 0.0)]
    )
    with pytest.raises(ModelNotFound):
        streams.stream_predict(spark, folder, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_stream_restores_session_config_and_leaves_no_active_queries(
    spark, awkward_dir
):
    original_conf = spark.conf.getAll
    streams.stream_vocabulary(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
