"""Test helpers for reading tables without Spark and comparing results."""

import csv
import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reeltone.session import create_local_df


def read_rows(folder, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def local_path(uri):
    """Convert a Spark ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def as_dicts(df):
    """Collect a DataFrame's rows as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def statement_of(query):
    """Return the query's SQL statement from its companion ``_sql`` module, or None if it is not defined there."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_duckdb(folder, statement):
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_duckdb(df, folder, statement):
    """Assert that a DataFrame's columns, types and rows match the DuckDB result of a SQL statement."""
    actual = df.toArrow()
    expected = run_duckdb(folder, statement)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring order, with a relative tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _order(row):
    """Build a sort key that ignores floats, since they are compared approximately."""
    values = (row[name] for name in sorted(row))
    return [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def apply_column_function(spark, function, texts):
    """Apply a column function to each string and return the results in input order."""
    df = create_local_df(
        spark,
        ({"n": n, "text": text} for n, text in enumerate(texts)),
        "n int, text string",
    )
    results = (
        df.repartition(2).select("n", function(F.col("text")).alias("result")).toArrow()
    )
    return results.sort_by("n")["result"].to_pylist()


def create_df(spark, schema, rows):
    """Build a DataFrame from tuples."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def as_tuples(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (tuple(row.values()) for row in as_dicts(df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_folder(folder):
    """Read the records from all CSV part files in a Spark output folder."""
    records = []
    for path in folder.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records
