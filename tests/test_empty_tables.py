"""Queries on empty tables return empty or zero results, or raise a clear error if they need training data."""

import pytest

from reeltone.operators.model import EmptyClass
from reeltone.queries import evaluation, training
from reeltone.queries.catalog import all_queries
from tests import awkward_tables
from tests.helpers import assert_matches_duckdb, statement_of

QUERIES_REQUIRING_BOTH_CLASSES = {
    *(
        name
        for name, query in all_queries().items()
        if query.__module__ == training.__name__
    ),
    "distinctive_words_by_sentiment",
    "stream_naive_bayes",
} - {"prepare_training_data"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    """Return a data directory in which all tables are empty except the saved model tables."""
    empty_tables = awkward_tables.COLUMNS.keys() - {"saved_models", "model_terms"}
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(empty_tables, ())
    )


@pytest.mark.parametrize(
    "name", sorted(all_queries().keys() - QUERIES_REQUIRING_BOTH_CLASSES)
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    query = all_queries()[name]
    result_df = query(spark, empty_dir)
    if statement := statement_of(query):
        assert_matches_duckdb(result_df, empty_dir, statement)
    else:
        count_cols = [
            column
            for column in result_df.columns
            if column.startswith("n_") and column != "n_features"
        ]
        assert all(
            count_cols and not any(row[column] for column in count_cols)
            for row in result_df.collect()
        )


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_BOTH_CLASSES))
def test_training_raises_empty_class_error(spark, empty_dir, name):
    with pytest.raises(EmptyClass):
        all_queries()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.model_catalog,
        evaluation.score_with_saved_models,
        evaluation.saved_model_leaderboard,
        evaluation.approx_roc_auc,
    ],
)
def test_per_model_reports_are_empty_without_saved_models(
    spark, awkward_dir, tmp_path, query
):
    result_df = query(spark, awkward_tables.write(tmp_path, saved_models=[]))
    assert result_df.isEmpty() and result_df.dtypes == query(spark, awkward_dir).dtypes
