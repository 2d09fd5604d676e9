"""WARC 1.1 web archives: writing pages, making gzip archives seekable, and reading them in parallel.

An archive compressed as a single gzip stream is not splittable. :func:`normalize_archives` decompresses
it once, rewrites each record as a separate gzip member and lists the members in a sidecar index. This
allows random access to any record and lets any number of tasks read the file in parallel.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltone import files
from reeltone.llm.batches import slice_batches
from reeltone.llm.exact_dedup import find_exact_duplicates
from reeltone.llm.frames import (
    broadcast_if_small,
    salted_lookup_join,
    materialize_parquet,
    text_or_empty,
)
from reeltone.storage import materialize, materialize_with_totals

GZIP_WBITS = 16 + zlib.MAX_WBITS
STREAM_LEVEL, MEMBER_LEVEL = 1, 4
BLANK_LINE = b"\r\n\r\n"

ARCHIVE_BYTES = 2**30
SPLIT_BYTES = 4 * 2**20
MAX_HEADER_BYTES = 2**20

RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, target_uri string, "
    "page_id long, refers_to string, payload binary"
)


def write_pages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to single-stream gzip archives and return their paths in ``archive``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    response record and the rest are revisit records that refer to it. All other pages are response records.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes ``about:blank``.
    A page with a null id is always a response. Duplicate rows are all written. Empty input writes no archives.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        text_or_empty(html_column).alias("html"),
    )
    large_pages = rows.where(F.octet_length("html") >= min_revisit_bytes)
    duplicates = find_exact_duplicates(
        large_pages, "page_id", "html", keep_largest=True
    )
    revisits = duplicates.where(~F.col("kept")).select(
        F.col("page_id").alias("copy_id"), "keep_id", "hash"
    )
    is_duplicate = (F.col("page_id") == F.col("copy_id")) & (
        F.unhex(F.md5("html")) == F.col("hash")
    )
    records = rows.join(
        broadcast_if_small(revisits.distinct()), is_duplicate, "left"
    ).select("page_id", "url", "keep_id", F.col("html").cast("binary").alias("payload"))
    date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    archives = records.mapInArrow(
        partial(_write_archives, folder, date, archive_bytes), "archive string"
    )
    return materialize_parquet(archives, files.join_path(folder, "manifest"))


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the files listed in ``archive`` with one gzip member per record, and index them.

    Record bytes and order are preserved, and records of any size are streamed through a small buffer. A corrupt
    archive fails the job with its path in the error. Null and duplicate paths are skipped. The result holds the
    new ``archive``, its ``index`` and ``n_records``, and is also saved as the ``manifest`` table in ``folder``.
    """
    paths, (n_paths,) = materialize_with_totals(
        archives.select("archive").dropna().distinct(), F.count("*")
    )
    normalized = paths.repartition(max(1, n_paths)).mapInArrow(
        partial(_normalize_archive_batches, folder),
        "archive string, index string, n_records long",
    )
    return materialize_parquet(normalized, files.join_path(folder, "manifest"))


def read_records(manifest: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read all records from normalized archives in parallel, using each archive's index to compute splits.

    ``payload`` is the HTTP body for records that hold an HTTP message, and the full content block otherwise.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    planned_splits = manifest.select("archive", "index").mapInArrow(
        partial(_list_splits, split_bytes),
        "archive string, offset long, lengths array<long>",
    )
    splits, (n_splits,) = materialize_with_totals(planned_splits, F.count("*"))
    n_tasks = max(manifest.sparkSession.sparkContext.defaultParallelism, n_splits // 16)
    return splits.repartition(n_tasks).mapInArrow(
        partial(_read_splits, to_arrow_schema(schema)), schema
    )


def fetch_record(archive: str, offset: int, length: int) -> dict:
    """Read a single record using the offset and length from its sidecar index entry."""
    return _parse_member(files.read_bytes(archive, offset, length))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the referenced record for revisits, or else the record itself.

    It is null if the referenced record is not in ``records``. An existing ``original`` column is replaced.
    """
    original_struct = F.struct(*columns)
    records = materialize(records.drop("original"))
    non_revisits = records.where(F.isnull("refers_to")).withColumn(
        "original", original_struct
    )
    originals = non_revisits.select(F.col("record_id").alias("refers_to"), "original")
    revisits = records.where(F.isnotnull("refers_to"))
    resolved = salted_lookup_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"], "record_id"
    )
    return non_revisits.unionByName(resolved)


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for first_page in pages:
        path = files.join_path(folder, files.unique_file_name("pages", ".warc.gz"))
        with files.create_file(path) as file, gzip.GzipFile(
            "", "wb", STREAM_LEVEL, file
        ) as stream:
            for page in chain([first_page], pages):
                stream.write(_format_record(date=date, **page))
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [path]})


def _format_record(
    page_id: int | None, url: str | None, keep_id: int | None, payload: bytes, date: str
) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    fields = {
        "WARC-Type": "response" if keep_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_fields)
    if keep_id is None:
        block += payload
    else:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _record_id(keep_id, digest)
    return (
        _format_head("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}/{digest}').urn}>"


def _format_head(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _normalize_archive_batches(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        stem = source.rpartition("/")[2].removesuffix(".warc.gz")
        archive = files.join_path(folder, files.unique_file_name(stem, ".warc.gz"))
        index = f"{archive}.index.jsonl"
        with files.open_file(source) as file, files.create_file(
            archive
        ) as archive_file, files.create_file(index) as index_file:
            try:
                n_records = _rewrite_records(
                    io.BufferedReader(gzip.open(file), files.BUFFER_BYTES),
                    archive_file,
                    index_file,
                )
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(
                    f"{source} is not a sound WARC archive: {error}"
                ) from error
        yield pa.record_batch(
            {"archive": [archive], "index": [index], "n_records": [n_records]}
        )


def _rewrite_records(
    stream: BinaryIO, archive_file: BinaryIO, index_file: BinaryIO
) -> int:
    n_records = 0
    while header := _read_head(stream):
        fields = _parse_head(header)
        offset = archive_file.tell()
        compressor = zlib.compressobj(MEMBER_LEVEL, wbits=GZIP_WBITS)
        for chunk in chain([header], _read_block(stream, fields), [BLANK_LINE]):
            archive_file.write(compressor.compress(chunk))
        archive_file.write(compressor.flush())
        entry = {
            "offset": offset,
            "length": archive_file.tell() - offset,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
        }
        index_file.write(f"{json.dumps(entry)}\n".encode())
        n_records += 1
    return n_records


def _read_head(stream: BinaryIO) -> bytes:
    """Read the next record header, skipping the blank lines between records. Return empty bytes at EOF."""
    header = b""
    while line := stream.readline(MAX_HEADER_BYTES):
        if header or line.strip():
            header += line
            if not header.startswith(b"WARC/") or len(header) > MAX_HEADER_BYTES:
                raise ValueError(f"expected a record header, found {header[:40]!r}")
            if not line.strip(b"\r\n"):
                return header
    if header:
        raise EOFError("it ends inside a record header")
    return header


def _parse_head(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, files.BUFFER_BYTES))
        if not chunk:
            raise EOFError("it ends inside a record")
        remaining -= len(chunk)
        yield chunk


def _list_splits(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.TextIOWrapper(files.open_file(row["index"]), "ascii") as lines:
            for _, split in groupby(
                map(json.loads, lines), key=lambda entry: entry["offset"] // split_bytes
            ):
                offsets, lengths = zip(
                    *((entry["offset"], entry["length"]) for entry in split)
                )
                yield pa.record_batch(
                    {
                        "archive": [row["archive"]],
                        "offset": offsets[:1],
                        "lengths": [lengths],
                    }
                )


def _read_splits(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        buffer = io.BytesIO(
            files.read_bytes(split["archive"], split["offset"], sum(split["lengths"]))
        )
        records = []
        for length in split["lengths"]:
            location = {
                "archive": split["archive"],
                "offset": split["offset"] + buffer.tell(),
            }
            records.append(location | _parse_member(buffer.read(length)))
        yield pa.RecordBatch.from_pylist(records, schema)


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, GZIP_WBITS))
    fields = _parse_head(_read_head(stream))
    block = b"".join(_read_block(stream, fields))
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to": (
            fields.get("warc-refers-to")
            if fields.get("warc-type") == "revisit"
            else None
        ),
        "payload": (
            b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:])
            if is_http
            else block
        ),
    }
