"""Tests for line deduplication against Python and SQL reference implementations."""

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reeltone.llm import frames, queries, queries_sql
from reeltone.llm.line_dedup import drop_repeated_lines
from tests.helpers import as_tuples, assert_matches_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    plan_uses_python,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic boilerplate. The variants in each group normalize to one key, unique to that group.
LINE_VARIANTS = [
    [
        "Subscribe to our newsletter",
        " \tSUBSCRIBE to our newsletter\r",
        "subscribe to our newsletter\x0b\x0c",
    ],
    ["\xa0Subscribe to our newsletter"],
    ["Été à Paris, tous droits réservés", "Été à PARIS, tous droits réservés"],
    ["été à Paris, tous droits réservés"],
    ["😀" * 19, f" {'😀' * 19} "],
    ["😀" * 20],
    ["", " "],
]


def reference_line_dedup(rows, min_documents, keeper):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_drop(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return (
            doc_id is not None
            and len(ids) >= min_documents
            and not (keeper and doc_id == keeper(ids))
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        cleaned_text = "\n".join(
            line for line in lines if not should_drop(doc_id, line)
        )
        yield doc_id, cleaned_text, len(lines), [
            i for i, line in enumerate(lines) if should_drop(doc_id, line)
        ]


@pytest.mark.parametrize(
    ("keeper", "plain_keeper", "min_documents", "broadcast_limit"),
    [(F.max, max, 3, 2**20), (F.min, min, 2, 0), (None, None, 3, 2**20)],
)
def test_line_dedup_matches_reference(
    spark, monkeypatch, keeper, plain_keeper, min_documents, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(21)
    lines = [
        *(line for group in LINE_VARIANTS for line in group),
        *(f"a line that few texts hold, {n}" for n in range(90)),
    ]
    texts = [
        *("\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(80)),
        *EDGE_CASE_TEXTS * 3,
    ]
    texts += [
        "\n".join(rng.choices(lines[:3], k=20_000)),
        "said again within one text alone\n" * 5,
        "\n\n",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[0]),
        (1, f"another version\n{lines[0]}"),
        (None, lines[0]),
    ]
    result_df = drop_repeated_lines(
        create_documents_df(spark, rows), min_documents=min_documents, keeper=keeper
    )
    expected = sort_rows(reference_line_dedup(rows, min_documents, plain_keeper))
    assert as_tuples(result_df) == expected and not plan_uses_python(result_df)
    assert any(row[3] and row[1] for row in expected) and any(
        row[3] and not row[1] for row in expected
    )


def test_empty_input_returns_no_rows_and_preserves_column_names(spark):
    renamed_df = create_documents_df(spark, []).selectExpr(
        "doc_id AS position", "text AS lines"
    )
    result_df = drop_repeated_lines(renamed_df, "position", "lines")
    assert result_df.isEmpty() and result_df.columns == [
        "position",
        "lines",
        "n_lines",
        "dropped",
    ]


def test_repeated_lines_match_duckdb_on_sample(spark, sample_dir):
    result_df = queries.repeated_lines(spark, sample_dir)
    assert_matches_duckdb(result_df, sample_dir, queries_sql.REPEATED_LINES)
    assert not result_df.filter("n_dropped > 0").isEmpty()
