"""End-to-end tests for the batch jobs."""

import math

import pytest

from reeltone import storage
from reeltone.operators.cleaning import Cleaner
from reeltone.plans.preparation import prepare_corpus
from reeltone.queries import evaluation, feed, feed_sql, rows, training
from reeltone.queries.inputs import get_basic_cleaner
from reeltone.sources.tables import Tables
from tests import awkward_tables, brute_force
from tests.helpers import (
    as_dicts,
    as_tuples,
    assert_matches_duckdb,
    assert_same_rows,
    read_csv_folder,
    create_df,
)


def test_prepare_corpus_reports_duplicate_and_quarantined_rows(spark, tables, tmp_path):
    corpus = brute_force.Corpus(tables.folder)
    reviews_df = tables.read("train_reviews")
    prepared = prepare_corpus(reviews_df, get_basic_cleaner(tables), str(tmp_path))
    assert prepared.n_duplicates == len(corpus.table("train_reviews")) - len(
        corpus.distinct
    )
    invalid_rows = [row for row in corpus.distinct if row not in corpus.training]
    assert prepared.n_quarantined == len(invalid_rows)
    assert_same_rows(
        as_dicts(spark.read.parquet(f"{tmp_path}/unknown_labels").drop("n_copies")),
        invalid_rows,
    )

    prepare_corpus(reviews_df, get_basic_cleaner(tables), str(tmp_path), sample_size=10)
    assert len(read_csv_folder(tmp_path / "train_processed")) == 10


def test_train_sentiment_model(spark, sample_dir, tmp_path):
    corpus = brute_force.Corpus(sample_dir)
    n_rows = len(corpus.training)
    n_positive = int((brute_force.signs(corpus.training) > 0).sum())
    (record,) = as_dicts(
        training.train_sentiment_model(spark, sample_dir, str(tmp_path))
    )
    assert record == {
        "classifier": "Linear SVC",
        "dataset_size": n_rows,
        "feature_count": len(brute_force.fit_idf(corpus.bags(corpus.training), 50_000)),
        "n_negative": n_rows - n_positive,
        "n_positive": n_positive,
        "n_fitted": n_rows - math.ceil(n_rows / 5),
        "n_holdout": math.ceil(n_rows / 5),
        "holdout_accuracy": pytest.approx(0.85, abs=0.1),
    }
    (saved_run,) = as_dicts(spark.read.parquet(f"{tmp_path}/runs"))
    assert (
        saved_run.items()
        >= {**record, "cleaner": "basic", "seed": 42, "holdout_used": True}.items()
    )


def test_train_then_infer(spark, sample_dir):
    corpus = brute_force.Corpus(sample_dir)
    results = {
        row["review_id"]: row
        for row in as_dicts(training.train_then_infer(spark, sample_dir))
    }
    score_by_tokens = {}
    for row in corpus.table("test_reviews"):
        result = results[row["review_id"]]
        assert result["sentiment"] == row["sentiment"]
        assert (result["score"] > 0) == (result["predictions"] == "positive")
        tokens = tuple(corpus.clean(row["review"]))
        assert score_by_tokens.setdefault(tokens, result["score"]) == result["score"]
    assert len(results) == len(corpus.table("test_reviews"))
    n_correct = sum(row["sentiment"] == row["predictions"] for row in results.values())
    assert n_correct >= 0.75 * len(corpus.testing)


def test_inference_resumes_without_retraining(spark, tables, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training, "infer", lambda *_: 1 / 0)
        training.train_then_infer(spark, tables.folder, str(tmp_path))
    monkeypatch.setattr(training, "train", lambda *_: pytest.fail("trained again"))
    assert (
        training.train_then_infer(spark, tables.folder, str(tmp_path)).count()
        == tables.read("test_reviews").count()
    )


@pytest.mark.parametrize("name", ["lemma", "noun_lemma", "lemma_in_context"])
def test_inline_and_join_based_lemmatization_match(spark, data_dir, name):
    tables = Tables(spark, data_dir)
    train_df, test_df = (
        tables.read(table).select("review_id", "review")
        for table in ("train_reviews", "test_reviews")
    )
    unfitted_cleaner = Cleaner.named(name, tables.language)
    for cleaner in {unfitted_cleaner, unfitted_cleaner.fit_and_clean(train_df)[0]}:
        assert as_tuples(cleaner.with_processed(test_df).drop("review")) == as_tuples(
            cleaner.clean(test_df)
        )
    assert as_tuples(
        unfitted_cleaner.with_processed(create_df(spark, "review string", [(None,)]))
    ) == [(None, "")]


def test_train_with_context_lemmas(spark, sample_dir):
    corpus = brute_force.Corpus(sample_dir)
    results = {
        row["review_id"]: row
        for row in as_dicts(training.train_with_context_lemmas(spark, sample_dir))
    }
    for row in corpus.table("test_reviews"):
        result = results[row["review_id"]]
        tokens = corpus.clean(row["review"])
        for token, lemma in zip(tokens, result["processed"].split(), strict=True):
            assert lemma in {corpus.lemma(token, pos_tag) for pos_tag in "nvar"}
        assert result["n_tokens"] == len(tokens) and (result["score"] > 0) == (
            result["predictions"] == "positive"
        )
    assert sum(
        row["sentiment"] == row["predictions"] for row in results.values()
    ) >= 0.75 * len(corpus.testing)


def test_evaluation_writes_report_confusion_matrix_and_roc_curve(
    spark, tables, tmp_path
):
    summary = evaluation.evaluate_model(spark, tables.folder, str(tmp_path)).first()
    (report_path,) = (tmp_path / f"metrics_{summary.model_name}").glob("part-*")
    assert report_path.read_text() == (
        f"Test Accuracy: {summary.accuracy:.2%}\nPrecision: {summary.precision:.2%}\n"
        f"Recall: {summary.recall:.2%}\nF1 Score: {summary.f1:.2%}\n"
    )
    confusion_df = spark.read.parquet(
        f"{tmp_path}/confusion_matrix_{summary.model_name}"
    )
    assert [row[2] for row in as_tuples(confusion_df)] == [
        summary.tn,
        summary.fp,
        summary.fn,
        summary.tp,
    ]
    roc_df = spark.read.parquet(f"{tmp_path}/roc_curve_{summary.model_name}")
    assert as_tuples(roc_df) == as_tuples(evaluation.roc_curve(spark, tables.folder))


def test_output_is_partitioned_by_sentiment_and_overwritten_on_rerun(
    spark, tables, tmp_path
):
    row_counts = [
        rows.split_by_sentiment(spark, tables.folder, str(tmp_path)).count()
        for _ in range(2)
    ]
    partitions = sorted(
        path.name for path in (tmp_path / "reviews_by_sentiment").glob("sentiment=*")
    )
    assert row_counts[0] == row_counts[1] and partitions == [
        "sentiment=negative",
        "sentiment=positive",
    ]


def test_upserts_resume_from_first_uncommitted_week(
    spark, tables, tmp_path, monkeypatch
):
    commit, markers = storage.create_marker, []

    def fail_third_commit(session, path):
        markers.append(path.rsplit("_", 1)[1])
        if len(markers) == 3:
            raise ConnectionError("stopped for the test")
        return commit(session, path)

    monkeypatch.setattr(storage, "create_marker", fail_third_commit)
    with pytest.raises(ConnectionError):
        feed.upsert_predictions(spark, tables.folder, str(tmp_path))
    for _ in range(2):
        predictions_df = feed.upsert_predictions(spark, tables.folder, str(tmp_path))
        assert_matches_duckdb(
            predictions_df, tables.folder, feed_sql.UPSERT_PREDICTIONS
        )
    assert markers == sorted([*set(markers), markers[2]])


def test_rescoring_saves_predictions_per_model_and_requires_two_models(
    spark, tables, tmp_path
):
    feed.rescore_with_new_model(spark, tables.folder, f"{tmp_path}/out")
    n_reviews = tables.read("review_feed").select("review_id").distinct().count()
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in (tmp_path / "out").iterdir()
    }
    assert row_counts == {
        "predictions_02.03.2025_18.40": n_reviews,
        "predictions_28.12.2024_23.59": n_reviews,
    }
    single_model_dir = awkward_tables.write(
        tmp_path / "in", saved_models=awkward_tables.MODELS[:1]
    )
    assert feed.rescore_with_new_model(spark, single_model_dir).isEmpty()
