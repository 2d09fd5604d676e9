"""Validation and idempotent loading and merging of fetched CSV files."""

import random

import pytest

from reeltone import storage
from reeltone.operators.fetched_files import validate_files, read_records
from reeltone.operators.scoring import Scorer
from reeltone.plans.ingestion import RawReviews, TrainingCorpus
from reeltone.queries import rows, streams
from reeltone.queries.inputs import load_latest_model
from reeltone.sources.tables import SCHEMAS, Tables
from tests import brute_force
from tests.helpers import as_tuples, create_df


def iter_fetched_files(corpus):
    """Yield (file_id, file_name, status, records) for each file in fetch order."""
    seen = set()
    for file in sorted(corpus.table("review_files"), key=lambda file: file["file_id"]):
        status, records = brute_force.judge_file(file["content"])
        if status != "missing":
            status, records = (
                ("skipped", None) if file["file_name"] in seen else (status, records)
            )
            seen.add(file["file_name"])
        yield file["file_id"], file["file_name"], status, records


def refuse_to_commit(*_):
    raise ConnectionError("stopped for the test")


def test_validation_statuses_of_edge_case_files(spark, awkward_dir):
    assert [
        row[2:] for row in as_tuples(rows.validate_review_files(spark, awkward_dir))
    ] == [
        ("labelled", 2),
        ("skipped", None),
        ("missing", None),
        ("labelled", 2),
        ("missing", None),
        ("unlabelled", 5),
        ("labelled", 3),
        ("labelled", 0),
        ("empty", None),
        ("empty", None),
        ("skipped", None),
        ("malformed", None),
        ("malformed", None),
        ("malformed", None),
        ("no_review_column", None),
        ("labelled", 1),
    ]


def test_random_files_match_reference_parser(spark):
    # Synthetic, deliberately corrupted CSV.
    rng = random.Random(5)
    tokens = ['"', '""', '"a"', ",", "\n", "\r\n", "\r", "x", " ", "\\", "\x85", "😀"]
    headers = ["", "review\n", "review,sentiment\r\n", '"sentiment",,"review"\n']
    headers.append("\N{BYTE ORDER MARK}review,a\n")
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 9)))
        for _ in range(8000)
    ]
    files_df = create_df(
        spark,
        SCHEMAS["review_files"],
        ((n, "f", text) for n, text in enumerate(contents)),
    )
    expected = list(map(brute_force.judge_file, contents))

    parsed_df = validate_files(files_df.repartition(2))
    assert as_tuples(parsed_df.select("file_id", "status")) == list(
        enumerate(status for status, _ in expected)
    )
    assert as_tuples(read_records(parsed_df)) == [
        (file_id, record_no, "f", *record)
        for file_id, (_, records) in enumerate(expected)
        for record_no, record in enumerate(records or [], start=1)
    ]


def test_validate_review_files(spark, data_dir, corpus):
    expected = [
        (*file, None if records is None else len(records))
        for *file, records in iter_fetched_files(corpus)
    ]
    assert as_tuples(rows.validate_review_files(spark, data_dir)) == expected


def test_ingest_review_files(spark, data_dir, corpus, tmp_path):
    expected = [
        (file_id, record_no, name, *record)
        for file_id, name, _, records in iter_fetched_files(corpus)
        for record_no, record in enumerate(records or [], start=1)
    ]
    for _ in range(2):
        assert (
            as_tuples(rows.ingest_review_files(spark, data_dir, str(tmp_path)))
            == expected
        )
    rejected = [
        tuple(file) for *file, records in iter_fetched_files(corpus) if records is None
    ]
    assert (
        as_tuples(RawReviews(spark, str(tmp_path)).quarantine().drop("content"))
        == rejected
    )


def test_incremental_load_with_failed_commit_matches_full_load(
    spark, tables, tmp_path, monkeypatch
):
    files_df = tables.read("review_files")
    raw_reviews = RawReviews(spark, str(tmp_path))
    raw_reviews.load(files_df.filter("file_id = 1"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "create_marker", refuse_to_commit)
        raw_reviews.load(files_df)
    assert raw_reviews.records().count() == 2
    raw_reviews.load(files_df.filter("file_id <= 3"))
    raw_reviews.load(files_df.filter("file_id <= 10"))
    raw_reviews.load(files_df)
    assert as_tuples(raw_reviews.verdicts()) == as_tuples(
        rows.validate_review_files(spark, tables.folder)
    )
    assert as_tuples(raw_reviews.records()) == as_tuples(
        rows.ingest_review_files(spark, tables.folder)
    )


def test_merge_labelled_files(spark, data_dir, corpus, tmp_path):
    merged = {
        row["review"]: ("corpus", row["review_id"], 0, row["review"], row["sentiment"])
        for row in corpus.distinct
    }
    for file_id, _, status, records in iter_fetched_files(corpus):
        for record_no, record in enumerate(
            records if status == "labelled" else [], start=1
        ):
            merged.setdefault(record[0], ("file", file_id, record_no, *record))
    for _ in range(2):
        assert as_tuples(
            rows.merge_labelled_files(spark, data_dir, str(tmp_path))
        ) == sorted(merged.values())


def test_failed_merge_leaves_corpus_readable(spark, tables, tmp_path, monkeypatch):
    training_corpus = TrainingCorpus(spark, str(tmp_path))
    training_corpus.start_with(tables.read("train_reviews"))
    initial_rows = as_tuples(training_corpus.rows())
    schema = "file_id long, record_no long, review string, sentiment string"
    records = [(2, 1, "new", "negative"), (1, 9, "new", None), (1, 1, None, "positive")]
    incoming_df = create_df(spark, schema, records)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "create_marker", refuse_to_commit)
        training_corpus.merge(incoming_df)
    assert as_tuples(training_corpus.rows()) == initial_rows
    training_corpus.merge(incoming_df)
    assert as_tuples(training_corpus.rows()) == [
        *initial_rows,
        ("file", 1, 9, "new", None),
    ]


def test_stream_score_files(spark, data_dir, corpus, tmp_path):
    files = corpus.table("review_files")
    parsed_files = {
        file["file_id"]: brute_force.judge_file(file["content"]) for file in files
    }
    reviews = [
        (file_id, record_no, record[0], record[0])
        for file_id, (_, records) in parsed_files.items()
        for record_no, record in enumerate(records or [], start=1)
    ]
    scored_df = Scorer(load_latest_model(Tables(spark, data_dir))).score(
        create_df(
            spark, "file_id long, record_no long, raw string, review string", reviews
        )
    )
    expected = as_tuples(
        scored_df.select("file_id", "record_no", "raw", "predictions", "score")
    )
    assert (
        as_tuples(streams.stream_score_files(spark, data_dir, str(tmp_path)))
        == expected
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/*").select(
        "file_id", "status"
    )
    rejected = [
        (file_id, status)
        for file_id, (status, records) in parsed_files.items()
        if records is None
    ]
    assert as_tuples(quarantine_df) == sorted(rejected)
