"""Tests for deduplication, sampling, ranking and lookups, including code paths used only for large datasets."""

import math

import pytest
from pyspark.sql import functions as F

from reeltone.operators import lookup, ranking, sampling, scoring, vectorizers
from reeltone.operators.rows import collect_bounded, deduplicate_by_text
from reeltone.operators.sampling import sample_rows, with_holdout
from reeltone.queries import cleaning, evaluation, features, rows, streams, training
from tests.helpers import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    run_duckdb,
    statement_of,
    create_df,
)


def create_review_ids_df(spark, n_rows):
    return spark.range(n_rows).toDF("review_id")


def ids(df):
    return {row.review_id for row in df.collect()}


def test_deduplication_keeps_first_row_and_is_idempotent(spark):
    reviews = [(3, "a", "positive"), (1, "a", None), (4, "A", "x")]
    reviews += [(6, None, "y"), (5, None, "z"), (7, "", "")]
    deduped_df = deduplicate_by_text(
        create_df(spark, "review_id long, review string, sentiment string", reviews)
    )
    assert as_tuples(deduped_df) == [
        (1, "a", None),
        (4, "A", "x"),
        (5, None, "z"),
        (7, "", ""),
    ]
    assert as_tuples(deduplicate_by_text(deduped_df)) == as_tuples(deduped_df)


@pytest.mark.parametrize(
    ("size", "expected"), [(None, 11), (0, 11), (-3, 11), (20, 11), (11, 11), (1, 1)]
)
def test_sample_sizes(spark, size, expected):
    assert sample_rows(create_review_ids_df(spark, 11), size).count() == expected


@pytest.mark.parametrize(
    ("n_rows", "share", "expected"),
    [
        (11, 0.2, 3),
        (15, 0.2, 3),
        (100, 0.07, 7),
        (0, 0.2, 0),
        (11, 0, 0),
        (11, 1, 0),
        (11, None, 0),
    ],
)
def test_holdout_sizes(spark, n_rows, share, expected):
    assert (
        with_holdout(create_review_ids_df(spark, n_rows), share)
        .filter("held_out")
        .count()
        == expected
    )


def test_sample_depends_only_on_seed_and_input_rows(spark, monkeypatch):
    population_df = create_review_ids_df(spark, 50_000)
    sampled_ids = ids(sample_rows(population_df, 5_000))
    assert (
        len(sampled_ids) == 5_000
        and abs(sum(n < 25_000 for n in sampled_ids) - 2_500) < 3 * math.sqrt(5_000) / 2
    )
    assert (
        ids(
            sample_rows(
                population_df.orderBy(F.desc("review_id")).repartition(7), 5_000
            )
        )
        == sampled_ids
    )
    assert 400 < len(ids(sample_rows(population_df, 5_000, seed=1)) & sampled_ids) < 600
    assert (
        900
        < len(ids(with_holdout(population_df, 0.2).filter("held_out")) & sampled_ids)
        < 1_100
    )
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 1)
    assert ids(sample_rows(population_df, 5_000)) == sampled_ids


def test_sample_reviews(spark, data_dir, corpus):
    population = {
        (row["review_id"], row["review"], row["sentiment"]) for row in corpus.distinct
    }
    result = as_tuples(rows.sample_reviews(spark, data_dir))
    assert (
        len(set(result)) == len(result) == min(100, len(population)) + len(population)
    )
    assert {row[1:] for row in result if row[0] == 100} <= population
    assert {row[1:] for row in result if row[0] == 32_000} == population


def test_split_train_test(spark, data_dir, corpus):
    result = as_tuples(rows.split_train_test(spark, data_dir))
    labels = sorted(
        (row["review_id"], int(row["sentiment"] == "positive"))
        for row in corpus.training
    )
    assert [row[:2] for row in result] == labels
    n_test = math.ceil(len(labels) / 5)
    assert sorted(row[2] for row in result) == ["test"] * n_test + ["train"] * (
        len(labels) - n_test
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    df = spark.range(1_000).withColumn("score", F.col("id") % 3)
    ranked_df = ranking.with_sorted_row_numbers(
        df, [F.desc("score"), F.col("id")], "place"
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    expected = enumerate(sorted(range(1_000), key=lambda n: (-(n % 3), n)), start=1)
    assert as_tuples(ranked_df.select("place", "id")) == list(expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_bounded(spark.range(6), 5, "things")


@pytest.mark.parametrize(
    "query",
    [
        cleaning.lemmatize_by_pos,
        features.tfidf_vectors,
        evaluation.score_with_saved_models,
        training.classify_documents,
        streams.stream_predict,
    ],
)
@pytest.mark.parametrize("max_bytes", [0, 100_000])
def test_results_are_unchanged_when_size_limits_are_exceeded(
    spark, sample_dir, monkeypatch, query, max_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(ranking, "MAX_TOP_CANDIDATES", 0)
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", 5)
    monkeypatch.setattr(vectorizers, "MAX_TERMS_IN_ONE_TASK", 0)
    expected = run_duckdb(sample_dir, statement_of(query))
    assert_same_rows(as_dicts(query(spark, sample_dir)), expected.to_pylist())
