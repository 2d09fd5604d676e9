"""CSV files on disk are parsed correctly in parallel, and unreadable files are reported by name."""

import csv
import gzip
import random
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltone.operators import lookup
from reeltone.operators.fetched_files import LABELLED, READ_COLUMNS, UNLABELLED
from reeltone.operators.model import LINEAR_SVC
from reeltone.queries import training
from reeltone.session import configured as with_options
from reeltone.sources import csv_files
from reeltone.sources.csv_files import CsvFiles
from reeltone.sources.csv_pieces import (
    BROKEN,
    OUTSIDE,
    QuoteStates,
    split_records,
    propagate_states,
)
from reeltone.sources.reviews import UnreadableFilesError, read_reviews
from tests import brute_force
from tests.brute_force import SparseMatrix
from tests.helpers import as_tuples
from tests.test_files import iter_fetched_files
from tests.test_storage import EDGE_CASE_TEXTS

# Synthetic, deliberately corrupted files.
UNREADABLE_FILES = {
    "after quote.csv": (b'review\n"fine"x\n', "malformed"),
    "empty.csv": (b"", "empty"),
    "latin+1%.csv": (b"review\ncaf\xe9\n", "malformed"),
    "misnamed.csv": (b"Review\nfine\n", "no_review_column"),
    "overlong.csv": (b"review\nnice start, but an awful boring mess\n", "malformed"),
    "unclosed.csv": (
        b'review,sentiment\n"one,positive\ntwo,negative\nthree,positive\n',
        "malformed",
    ),
}


@pytest.fixture
def split_at(spark):
    """Return a function that sets Spark's file split size in bytes, with several splits per task."""
    config_keys = {
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.maxPartitionNum",
    }
    yield lambda n_bytes: list(map(spark.conf.set, sorted(config_keys), (n_bytes, 6)))
    for key in config_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    ("line_end", "max_broadcast"), [("\n", 2**20), ("\r\n", 2**20), ("\r\n", 0)]
)
def test_reads_large_multiline_csv_in_parallel(
    spark, tmp_path, split_at, many_partitions, monkeypatch, line_end, max_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast)
    texts = [
        *EDGE_CASE_TEXTS,
        f"two{line_end}lines",
        " ",
        'a "long" text,\r\n' * 300,
        "plain\n" * 900,
    ] * 3
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(zip(["review", *texts]))
    split_at(1_000)
    parsed_df = CsvFiles(spark, f"{tmp_path}/large.csv").rows([UNLABELLED], ["review"])
    assert parsed_df.select(F.spark_partition_id()).distinct().count() > 2
    expected = [
        (review_id, text or None) for review_id, text in enumerate(texts, start=1)
    ]
    assert as_tuples(read_reviews(spark, f"{tmp_path}/large.csv")) == expected


def test_no_records_are_lost_when_parallelism_drops_between_passes(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        "review\n" + "".join(f'"text\n{number}"\n' for number in range(1, 501))
    )
    second_pass = csv_files._records
    conf_key = "spark.sql.leafNodeDefaultParallelism"
    monkeypatch.setattr(
        csv_files,
        "_records",
        lambda *args: spark.conf.set(conf_key, "3") or second_pass(*args),
    )
    with with_options(spark, {conf_key: "4", "spark.sql.files.openCostInBytes": "1"}):
        assert as_tuples(read_reviews(spark, str(tmp_path))) == [
            (n, f"text\n{n}") for n in range(1, 501)
        ]


def test_reads_large_gzip_file_in_parallel(spark, tmp_path, split_at, many_partitions):
    texts = [*EDGE_CASE_TEXTS, 'a "long" text,\r\n' * 300] * 5
    with gzip.open(
        tmp_path / "large 100%.csv.gz", "wt", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows(zip(["review", *texts]))
    with gzip.open(tmp_path / "large 100%.csv.gz", "at", newline="") as file:
        file.write("a second member that ends without a line feed\r")
    split_at(1_000)
    parsed_df = CsvFiles(spark, str(tmp_path)).rows([UNLABELLED], ["review"])
    assert (
        parsed_df.filter("length(review) < 20")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    texts.append("a second member that ends without a line feed\r")
    expected = [
        (record_no, text or None, "large 100%.csv.gz")
        for record_no, text in enumerate(texts, start=1)
    ]
    assert (
        as_tuples(parsed_df.select("origin.record_no", "review", "origin.file"))
        == expected
    )


def test_corrupt_gzip_files_are_reported_and_yield_no_rows(spark, tmp_path):
    valid = gzip.compress(
        b"review\n" + b"".join(b"text %d\n" % number for number in range(2_000))
    )
    # Synthetic, deliberately corrupted archives.
    contents = {
        "checksum": valid[:-8] + bytes(8),
        "cut": valid[:2_000],
        "plain": b"review\nfine\n",
        "sound": valid,
    }
    for name, content in (contents | {"void": gzip.compress(b"")}).items():
        (tmp_path / f"{name}.csv.gz").write_bytes(content)
    files = CsvFiles(spark, str(tmp_path))
    statuses = [row[1] for row in as_tuples(files.verdicts.select("file", "status"))]
    assert statuses == [*["malformed"] * 3, UNLABELLED, "empty"]
    assert as_tuples(
        files.rows([UNLABELLED], ["review"]).groupBy("origin.file").count()
    ) == [("sound.csv.gz", 2_000)]


STATES = st.sampled_from([0, 1] * 6 + [BROKEN])


@settings(database=None, deadline=None)
@given(STATES, st.lists(st.tuples(STATES, STATES), max_size=12))
def test_propagate_states_matches_sequential_scan(initial_state, transitions):
    expected = accumulate(
        transitions,
        lambda state, transition: (*transition, BROKEN)[state],
        initial=initial_state,
    )
    assert propagate_states(
        initial_state, *np.array(transitions, np.int8).reshape(-1, 2).T
    ).tolist() == list(expected)


@settings(database=None, deadline=None, max_examples=2_000)
@given(st.text('""",\n\rxé', max_size=16))
def test_byte_validation_and_splitting_match_reference_parser(text):
    data = np.frombuffer(f"{text}\n".encode(), np.uint8)
    expected = brute_force.parse_csv(f"{text}\n")
    assert (QuoteStates(data, OUTSIDE).before(len(data)) == OUTSIDE) == (
        expected is not None
    )
    assert expected is None or split_records(data).to_pylist() == expected


@pytest.mark.parametrize(("piece_bytes", "batch_lines"), [(7, 10_000), (1_000, 2)])
def test_random_files_with_arbitrary_splits_match_reference_parser(
    spark, tmp_path, split_at, piece_bytes, batch_lines
):
    # Synthetic, deliberately corrupted CSV.
    rng = random.Random(6)
    tokens = ['"', '""', '"a"', '"\n"', ",", "\n", "\n", "\r\n", "\r", "x", " ", "😀"]
    headers = [
        "",
        "review\n",
        "review,sentiment\r\n",
        '\n"sentiment",,"review"\n',
        "\N{BYTE ORDER MARK}review,a\n",
    ]
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 8)))
        for _ in range(300)
    ]
    contents += ['review\n"a\nb\nc"\r', 'review\n"a\nb\nc"']
    contents += [
        'review\n"a"\r',
        "review\n\r",
        "\N{BYTE ORDER MARK}",
        "\N{BYTE ORDER MARK}review\nx\r",
    ]
    expected = {
        f"{number:03d}.csv": brute_force.judge_file(text)
        for number, text in enumerate(contents)
    }
    for name, text in zip(expected, contents):
        (tmp_path / name).write_bytes(text.encode())
    split_at(piece_bytes)
    with with_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    ):
        files = CsvFiles(spark, str(tmp_path))
    assert as_tuples(files.verdicts.select("file", "status")) == [
        (name, entry[0]) for name, entry in expected.items()
    ]
    df = files.rows([LABELLED, UNLABELLED], READ_COLUMNS).select(
        "origin.file", "origin.record_no", *READ_COLUMNS
    )
    assert as_tuples(df) == [
        (name, record_no, *record)
        for name, (_, records) in expected.items()
        for record_no, record in enumerate(records or [], 1)
    ]


def test_detects_header_and_line_endings_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"review,sentiment\ngood,positive\r\nbad,negative\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"sentiment,Review,review,review_id\r\npositive,x,fine,9\r\n")
    )
    (tmp_path / "c.csv").write_bytes(b"review\nno label")
    reviews_df = read_reviews(spark, str(tmp_path))
    assert reviews_df.columns == [
        "review_id",
        "review",
        "sentiment",
        "Review_",
        "review_id_",
    ]
    assert as_tuples(reviews_df) == [
        (1, "good", "positive", None, None),
        (2, "bad", "negative", None, None),
        (3, "fine", "positive", "x", "9"),
        (4, "no label", None, None, None),
    ]
    assert (
        as_tuples(read_reviews(spark, str(tmp_path), labelled=True))
        == as_tuples(reviews_df)[:3]
    )


def test_train_and_score_csv_files(spark, data_dir, corpus, tmp_path):
    files = [
        file
        for file in iter_fetched_files(corpus)
        if file[2] not in ("missing", "skipped")
    ]
    records = [
        {
            "review_id": (file_id, record_no),
            "status": status,
            "review": review,
            "sentiment": sentiment,
        }
        for file_id, _, status, parsed in files
        for record_no, (review, sentiment) in enumerate(parsed or [], 1)
    ]
    train_rows = brute_force.labelled(
        brute_force.first_per_text(row for row in records if row["status"] == LABELLED)
    )
    idf = brute_force.fit_idf(corpus.bags(train_rows), 50_000)
    coefs = brute_force.exact_fit(
        SparseMatrix(corpus.bags(train_rows), idf, "sublinear"),
        brute_force.signs(train_rows),
        LINEAR_SVC,
    )
    margins = SparseMatrix(corpus.bags(records), idf, "sublinear").times(coefs)
    expected = [
        (file_id, 0, status, None, None, None)
        for file_id, _, status, parsed in files
        if parsed is None
    ] + [
        (
            *row["review_id"],
            row["status"],
            row["review"],
            row["sentiment"],
            pytest.approx(margin, abs=0.01),
        )
        for row, margin in zip(records, margins)
    ]

    result = as_tuples(
        training.train_and_score_csv_files(spark, data_dir, str(tmp_path))
    )
    assert [row[:-1] for row in result] == sorted(expected, key=lambda row: row[:2])
    assert all(
        row[-1] == (row[1] and ("positive" if row[-2] > 0 else "negative") or None)
        for row in result
    )
    content_by_id = {
        row["file_id"]: row["content"] for row in corpus.table("review_files")
    }
    written_contents = [
        path.read_bytes().decode() for path in sorted((tmp_path / "fetched").iterdir())
    ]
    assert written_contents == [content_by_id[file[0]] for file in files]


def write_tree(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )


@pytest.mark.parametrize("at_the_top", [[], ["reviews.csv"]])
def test_same_named_files_in_subfolders_use_their_own_headers(
    spark, tmp_path, at_the_top
):
    folder = tmp_path / "raw 100% é😀"
    names = [
        "2025/03 a+b%/reviews.csv",
        "day=1/reviews.csv",
        "day=2/reviews.csv",
        "day=2/reviews.csv.gz",
        *at_the_top,
    ]
    templates = (
        'review,sentiment\n"from\n{}",positive\n',
        'sentiment,review\r\npositive,"from\n{}"',
    )
    write_tree(
        folder,
        {name: templates[n % 2].format(name).encode() for n, name in enumerate(names)},
    )
    write_tree(
        folder, {"_replaced/reviews.csv": b"review,sentiment\nhidden,negative\n"}
    )
    reviews_df = read_reviews(spark, f"{folder}/", labelled=True, with_origin=True)
    actual = as_tuples(
        reviews_df.select("review_id", "origin.file", "review", "sentiment")
    )
    assert actual == [
        (n, name, f"from\n{name}", "positive") for n, name in enumerate(names, start=1)
    ]


def test_unreadable_file_in_subfolder_is_reported_by_relative_path(spark, tmp_path):
    # The second file is deliberately truncated inside a quoted field.
    write_tree(
        tmp_path / "raw",
        {"a/reviews.csv": b"review\nwhole\n", "b/reviews.csv": b'review\n"cut'},
    )
    with pytest.raises(
        UnreadableFilesError, match=r"1 file.*: b/reviews.csv \(malformed\)"
    ):
        read_reviews(spark, str(tmp_path / "raw"))
    assert as_tuples(
        read_reviews(spark, str(tmp_path / "raw"), quarantine=str(tmp_path / "aside"))
    ) == [(1, "whole")]


def test_partitioned_parquet_is_not_detected_as_csv(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "id AS review_id", "'text' AS review", "int(id) AS day"
    )
    df.write.partitionBy("day").parquet(str(tmp_path / "table"))
    assert as_tuples(read_reviews(spark, str(tmp_path / "table"))) == as_tuples(df)
