"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

import pytest

from reeltone.queries.catalog import all_queries
from tests.helpers import assert_matches_duckdb, statement_of


@pytest.mark.parametrize("query", list(filter(statement_of, all_queries().values())))
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_duckdb(query(spark, data_dir), data_dir, statement_of(query))
