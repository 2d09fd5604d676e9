"""Vectorizers and sketches for approximate corpus statistics."""

import bisect
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltone.operators import sketches
from reeltone.operators.vectorizers import Vectorizer
from reeltone.queries import evaluation, evaluation_sql, features, profiles
from tests import brute_force
from tests.helpers import as_dicts, as_tuples, assert_same_rows, run_duckdb, create_df

TEXTS = [(1, "good good plot"), (2, "bad plot"), (3, "good cast plot")]


def fit_vectorizer(spark, vectorizer):
    return vectorizer.fit_cleaned(
        create_df(spark, "review_id long, processed string", TEXTS)
    )


def hashed(bag):
    return Counter(abs(brute_force.murmur3(term)) % 5000 for term in bag.elements())


@pytest.mark.parametrize(
    ("vectorizer", "first_text"),
    [
        (Vectorizer(), [2, 1]),
        (Vectorizer().as_tfidf(), [0.932192, 0.361965]),
        (Vectorizer(sublinear=True).as_tfidf(), [0.908950, 0.416905]),
    ],
)
def test_weights_match_worked_example(spark, vectorizer, first_text):
    encoder, analyzed_df = fit_vectorizer(spark, vectorizer)
    entries = as_tuples(
        encoder.cells(analyzed_df)
        .filter("review_id = 1")
        .select("term_index", "weight")
    )
    assert entries == [
        (2, pytest.approx(first_text[0], abs=1e-6)),
        (3, pytest.approx(first_text[1], abs=1e-6)),
    ]
    _, indices, weights = as_tuples(encoder.vectors(analyzed_df))[0]
    assert sorted(zip(indices, weights)) == entries


def test_max_features_breaks_ties_alphabetically(spark):
    assert fit_vectorizer(spark, Vectorizer(max_features=3))[0].first_terms() == [
        "bad",
        "good",
        "plot",
    ]


def test_drops_unknown_terms_before_normalization_and_keeps_empty_texts(spark):
    encoder, _ = fit_vectorizer(spark, Vectorizer(unit_length=True))
    unseen_df = create_df(
        spark,
        "review_id long, processed string",
        [(4, "plot twist"), (5, "twist"), (6, None)],
    )
    vectors_df = encoder.vectors(encoder.vectorizer.analyze(unseen_df))
    assert as_tuples(vectors_df) == [(4, [3], [1.0]), (5, [], []), (6, [], [])]


def test_hashed_vectors(spark, data_dir, corpus):
    expected = [
        {
            "review_id": row["review_id"],
            "bucket": bucket,
            "weight": count / math.hypot(*buckets.values()),
        }
        for row, buckets in zip(
            corpus.distinct, map(hashed, corpus.bags(corpus.distinct, "simple"))
        )
        for bucket, count in buckets.items()
    ]
    assert_same_rows(as_dicts(features.hashed_vectors(spark, data_dir)), expected)


def test_compare_vectorizers(spark, data_dir, corpus):
    n_rows = len(corpus.distinct)
    n_nonzero = sum(len(hashed(bag)) for bag in corpus.bags(corpus.distinct, "simple"))
    expected = [("hashed", n_rows, 5000, n_nonzero, None)]
    for prefix in ("", "ngram_"):
        bags = corpus.bags(corpus.distinct, "simple", pairs=bool(prefix))
        terms = brute_force.fit_idf(bags, 5000)
        stats = (
            n_rows,
            len(terms),
            sum(len(bag.keys() & terms) for bag in bags),
            "|".join(list(terms)[:10]),
        )
        expected += [(f"{prefix}count", *stats), (f"{prefix}tfidf", *stats)]
    assert as_tuples(features.compare_vectorizers(spark, data_dir)) == sorted(expected)


def assert_frequent_within(estimates, exact_counts, n_terms, max_error):
    assert len(estimates) == min(n_terms, len(exact_counts))
    assert all(
        0 < estimate <= exact_counts[term] <= estimate + max_error
        for term, estimate in estimates.items()
    )
    cutoff = exact_counts.most_common(n_terms)[-1][1]
    assert all(
        term in estimates
        for term, count in exact_counts.items()
        if count > cutoff + 2 * max_error
    )
    assert all(exact_counts[term] >= cutoff - 2 * max_error for term in estimates)


def test_approx_ngram_vocabulary(spark, data_dir, corpus):
    bags = corpus.bags(corpus.distinct, "simple", pairs=True)
    exact_counts = Counter(term for bag in bags for term in bag.elements())
    rows = as_tuples(features.approx_ngram_vocabulary(spark, data_dir))
    assert all(n_words == len(term.split()) for term, n_words, _ in rows)
    assert_frequent_within(
        {term: count for term, _, count in rows},
        exact_counts,
        5000,
        exact_counts.total() / 200_000,
    )


@pytest.mark.parametrize("skew", [0.3, 0.03])
def test_frequent_terms_stay_within_error_bound_under_heavy_pruning(spark, skew):
    rng = random.Random(3)
    texts = [
        [str(int(rng.paretovariate(skew))) for _ in range(3)] for _ in range(50_000)
    ]
    df = create_df(spark, "terms array<string>", zip(texts)).repartition(2)
    estimates = dict(
        as_tuples(sketches.estimate_frequent_terms(df, F.col("terms"), 20, 100))
    )
    exact_counts = Counter(term for terms in texts for term in terms)
    assert_frequent_within(estimates, exact_counts, 20, exact_counts.total() / 100)


def test_approx_distinct_counts(spark, data_dir, corpus):
    results = {
        row[:2]: row[2:]
        for row in as_tuples(profiles.approx_distinct_counts(spark, data_dir))
    }
    assert len(results) == 6
    for dataset in ("train", "test"):
        rows = [
            row
            for row in corpus.table(f"{dataset}_reviews")
            if row["review"] is not None
        ]
        terms = [
            term for bag in corpus.bags(rows, pairs=True) for term in bag.elements()
        ]
        values_by_kind = {
            "texts": [row["review"] for row in rows],
            "words": [term for term in terms if " " not in term],
            "pairs": [term for term in terms if " " in term],
        }
        for kind, values in values_by_kind.items():
            assert results[dataset, kind] == (
                len(values),
                pytest.approx(len(set(values)), rel=0.03, abs=1),
            )


def test_approx_length_quantiles(spark, data_dir, corpus):
    rows = as_tuples(profiles.approx_length_quantiles(spark, data_dir))
    assert len({row[:3] for row in rows}) == len(rows) == 30
    for dataset, measure, percentile, n, estimate in rows:
        table = corpus.table(
            "review_feed" if dataset == "feed" else f"{dataset}_reviews"
        )
        texts = [row["review"] for row in table if row["review"] is not None]
        lengths = sorted(
            len(text.split() if measure == "words" else text) for text in texts
        )
        assert n == len(lengths) and estimate in lengths
        assert (
            bisect.bisect_left(lengths, estimate) <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            bisect.bisect_right(lengths, estimate) >= (percentile / 100 - 0.001) * n - 1
        )


def test_approx_roc_auc(spark, data_dir, corpus):
    exact_metrics = run_duckdb(
        data_dir, evaluation_sql.SAVED_MODEL_LEADERBOARD
    ).to_pylist()
    class_counts = Counter(row["sentiment"] for row in corpus.testing)
    assert as_tuples(evaluation.approx_roc_auc(spark, data_dir)) == sorted(
        (
            row["model_name"],
            class_counts["positive"],
            class_counts["negative"],
            pytest.approx(row["roc_auc"], abs=0.002),
        )
        for row in exact_metrics
    )
