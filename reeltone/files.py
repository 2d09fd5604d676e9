"""Binary file I/O on shared storage for Spark tasks.

Executors can fail mid-write, so each task attempt writes to a unique file name. Files with deterministic
content are then committed through :func:`published`. Other files are reported in the task result, since
Spark keeps the result of only one attempt.
"""

from __future__ import annotations

import os
import posixpath
import string
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# This module is pickled by value and shipped to executors, so it must not import other reeltone modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 2**20

# Maps Hadoop URI schemes to their PyArrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def join_path(directory: str, name: str) -> str:
    """Return the path or URI of a file in a directory."""
    return posixpath.join(directory, name)


def unique_file_name(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts and runs."""
    return f"{stem}-{uuid.uuid4().hex[:16]}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing at the given path or URI."""
    filesystem, fs_path = _locate(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=BUFFER_BYTES
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str, offset: int = 0, length: int | None = None) -> bytes:
    """Read a byte range from a file, or the whole file by default."""
    with open_file(path) as file:
        file.seek(offset)
        return file.read(length)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success."""
    temp_path = join_path(posixpath.dirname(path), unique_file_name(".attempt", ""))
    with create_file(temp_path) as file:
        yield file
    filesystem, fs_path = _locate(path)
    filesystem.move(_locate(temp_path)[1], fs_path)


def write_if_absent(path: str, data: bytes) -> None:
    """Write and commit a file unless it already exists."""
    if not exists(path):
        with published(path) as file:
            file.write(data)


def exists(path: str) -> bool:
    """Return whether a file exists."""
    filesystem, fs_path = _locate(path)
    return filesystem.get_file_info(fs_path).is_file


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to its PyArrow equivalent."""
    scheme, _, rest = uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme.lower(), scheme)}:{quote(rest, safe=string.punctuation)}"


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" in path:
        return fs.FileSystem.from_uri(to_arrow_uri(path))
    return fs.LocalFileSystem(), os.path.abspath(path)
