"""Tests for writing, normalizing and reading WARC archives."""

import gzip
import json
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reeltone.llm import queries, warc
from tests.helpers import as_tuples, assert_matches_duckdb, statement_of, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic third-party crawler records: a folded header, nonstandard header casing, and a block resembling a record.
BLOCKS = [
    b"software: made up\r\n",
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\n",
]
BLOCKS.append(random.Random(1).randbytes(3 * 2**20))
RECORDS = [
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: file:\r\n\t%d\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
    % (i, len(block), block)
    for i, block in enumerate(BLOCKS)
]


def normalized(spark, folder, content):
    (folder / "given.warc.gz").write_bytes(content)
    paths_df = create_df(
        spark, "archive string", [(f"{folder}/given.warc.gz",)] * 2 + [(None,)]
    )
    return warc.normalize_archives(paths_df, f"{folder}/out")


def test_normalization_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    manifest_df = normalized(spark, tmp_path, gzip.compress(b"".join(RECORDS), 1))
    ((archive_path, index_path, n_records),) = manifest_df.collect()
    data = Path(archive_path).read_bytes()
    entries = list(map(json.loads, Path(index_path).read_text().splitlines()))
    members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
    assert (
        list(map(gzip.decompress, members)) == RECORDS
        and b"".join(members) == data
        and n_records == 4
    )
    assert [entry["target_uri"] for entry in entries] == [
        f"file: {number}" for number in range(4)
    ]
    assert (
        warc.fetch_record(archive_path, entries[2]["offset"], entries[2]["length"])[
            "payload"
        ]
        == BLOCKS[2]
    )

    rows = as_tuples(
        warc.read_records(manifest_df, split_bytes=64).select(
            "offset", "payload", F.spark_partition_id()
        )
    )
    assert [row[1] for row in rows] == BLOCKS and len({row[2] for row in rows}) > 1


# Synthetic archives, deliberately corrupted.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[0])[:-12],
        gzip.compress(RECORDS[0][:-9]),
        gzip.compress(RECORDS[0] + b"junk\r\n\r\n"),
        gzip.compress(b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"),
    ],
    ids=["cut stream", "cut block", "no header", "no length"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(Exception, match="given.warc.gz is not a sound WARC archive"):
        normalized(spark, tmp_path, content)


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["é" * 500] * 30,
        *["x" * 999] * 2,
    ]
    rows = [
        (n, f"http://example.org/{n} é\r\nPage-ID: 0" if n % 2 else None, html)
        for n, html in enumerate(html_bodies)
    ]
    rows += [rows[25], (None, None, "é" * 500)]
    pages_df = (
        create_df(spark, PAGE_SCHEMA, rows)
        .withColumn("keep_id", F.lit("extra"))
        .repartition(2)
    )
    archives_df = warc.write_pages(
        pages_df, f"{tmp_path}/with space", archive_bytes=5_000
    )
    for (path,) in archives_df.collect():
        decompressor = zlib.decompressobj(warc.GZIP_WBITS)
        assert (
            decompressor.decompress(Path(path).read_bytes()).startswith(b"WARC/1.1\r\n")
            and not decompressor.unused_data
        )

    records_df = warc.read_records(
        warc.normalize_archives(archives_df, f"file://{tmp_path}/members")
    )
    resolved_df = warc.resolve_revisits(
        records_df.withColumn("original", F.lit("replaced")), "page_id", "payload"
    )
    resolved_df = resolved_df.select("page_id", "record_type", "original.*")
    last_ids = {
        html: page_id
        for page_id, html in enumerate(html_bodies)
        if len((html or "").encode()) >= 1_000
    }
    expected = [(None, "response", None, "é".encode() * 500)] + sorted(
        (
            n,
            "response" if last_ids.get(html, n) == n else "revisit",
            last_ids.get(html, n),
            (html or "").encode(),
        )
        for n, _, html in rows[:-1]
    )
    assert (
        as_tuples(resolved_df.toDF("page", "kind", "origin", "payload")) == expected
        and archives_df.count() > 2
    )
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_pages(
        create_df(spark, PAGE_SCHEMA, []), f"{tmp_path}/streams"
    )
    assert warc.read_records(
        warc.normalize_archives(archives_df, f"{tmp_path}/members")
    ).isEmpty()


def test_round_trip_on_sample_data(spark, sample_dir):
    query = queries.warc_round_trip
    assert_matches_duckdb(query(spark, sample_dir), sample_dir, statement_of(query))


def test_round_trip_with_duplicate_pages(spark, sample_dir, tmp_path):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    query = queries.warc_round_trip
    duplicated_df = pages_df.withColumn(
        "page_id", F.expr("explode(sequence(3 * page_id, 3 * page_id + page_id % 3))")
    )
    pq.write_table(duplicated_df.toArrow(), tmp_path / "pages.parquet")
    result_df = query(spark, str(tmp_path))
    assert_matches_duckdb(result_df, tmp_path, statement_of(query))
    assert result_df.filter("record_type = 'revisit'").count() > 50
