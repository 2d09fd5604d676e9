"""Optimizations that bound training memory and runtime as vocabularies and corpora grow."""

import threading
import time
import tracemalloc

import pytest

from reeltone import session, solver
from reeltone.operators import row_lookup
from reeltone.operators.classifiers import FitOptions
from reeltone.operators.model import LOGISTIC_REGRESSION
from reeltone.operators.vectorizers import VECTORIZERS
from reeltone.queries.inputs import get_cleaned_training_rows
from reeltone.solver import by_broadcast
from reeltone.solver.lbfgs import N_VECTORS
from reeltone.solver.losses import LOGISTIC
from reeltone.solver.problem import Goal, TrainingMatrix
from reeltone.storage import materialize
from tests.helpers import as_tuples, create_df
from tests.test_classifiers import fit_on_counts, generate_reviews_with_spam


def test_high_dimensional_fit_does_not_hold_lbfgs_history_in_memory(spark):
    n_features = 600_000
    schema = "label int, indices array<int>, weights array<double>"
    vectors_df = create_df(
        spark, schema, [(0, [0], [1.0]), (1, [n_features - 1], [1.0])]
    )
    tracemalloc.start()
    try:
        (solution,) = solver.solve(
            TrainingMatrix(vectors_df, 2, n_features, 2, 0), [Goal(LOGISTIC, 1e-6)]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * n_features * N_VECTORS / 2
    expected = {0: -0.401, n_features - 1: 0.401}
    assert dict(as_tuples(solution.coefs.filter("coef != 0"))) == pytest.approx(
        expected, abs=0.002
    )


def test_column_block_size_does_not_affect_fit(spark, monkeypatch):
    args = (
        spark,
        generate_reviews_with_spam(),
        LOGISTIC_REGRESSION,
        FitOptions(max_passes=6),
    )
    single_block_result = fit_on_counts(*args)
    monkeypatch.setattr(by_broadcast, "SLAB_COLUMNS", 7)
    assert fit_on_counts(*args) == pytest.approx(single_block_result)


@pytest.mark.parametrize("name", ["sublinear_tfidf", "ngram_count", "hashed"])
def test_vectors_match_join_based_weights_without_shuffle(tables, monkeypatch, name):
    monkeypatch.setattr(row_lookup, "SLICE_BYTES", 500)
    encoder, analyzed_df = VECTORIZERS[name].fit_cleaned(
        get_cleaned_training_rows(tables)
    )
    vectors_df = encoder.vectors(analyzed_df := materialize(analyzed_df))
    assert "Exchange" not in vectors_df._jdf.queryExecution().executedPlan().toString()
    actual = as_tuples(
        vectors_df.selectExpr("review_id", "inline(arrays_zip(indices, weights))")
    )
    expected = as_tuples(
        encoder.cells(analyzed_df).select("review_id", "term_index", "weight")
    )
    assert (
        actual == list(map(pytest.approx, expected))
        and vectors_df.count() == analyzed_df.count()
    )


def test_actions_exceeding_cache_capacity_run_sequentially(spark):
    def action():
        time.sleep(0.1)
        return threading.get_ident()

    capacity = session.CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    assert (
        len(set(session.run_concurrently(spark, [action] * 4, rows_each=2 * capacity)))
        == 1
    )
    assert (
        len(
            session.run_concurrently(
                spark,
                [threading.Barrier(4, timeout=30).wait] * 4,
                rows_each=capacity // 4,
            )
        )
        == 4
    )
