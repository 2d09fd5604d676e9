"""Token ids stored as raw binary shards, with a minimal perfect hash index for lookup by key.

A store is a directory with three types of file:

* ``ids-*.bin``: raw little-endian token ids in key order, 16-bit if the vocabulary fits and 32-bit otherwise.
* ``index-*.mph``: one index partition, holding the key count, the pilots of a :mod:`perfect_hash` function and
  an :data:`ENTRY` per slot. Keys are not stored. A key's fingerprint is its XXH64 hash, which is collision-free
  for 64-bit keys, so a missing key is always detected.
* ``manifest.json``: the id dtype and the token, key and index partition counts. It is written last.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reeltone import files
from reeltone.llm import perfect_hash
from reeltone.llm.batches import (
    ID_LIST_TYPE,
    WordEncoder,
    slice_batches,
    lengths_to_offsets,
    runs,
    split_words,
)
from reeltone.llm.frames import lookup_join, limit_arrow_batch_size, text_or_empty
from reeltone.llm.perfect_hash import PILOT_DTYPE
from reeltone.llm.word_tokenizers import WordTokenizer
from reeltone.storage import list_names, materialize_with_totals

ENTRY = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)
KEY_COUNT = np.dtype("<i8")
MANIFEST = "manifest.json"
SPARK_HASH_SEED = 42

SHARD_TEXT_BYTES = 128 * 2**20
KEYS_PER_PART = 2**17
READ_WINDOW_TOKENS = 2**21
READ_TASK_TOKENS = 2**25
STRINGS_PER_CALL = 256


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    by_word: bool = False,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, write the ids in ascending key order, and build the index.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. Each distinct
    word is then encoded once per task, which produces the same ids several times faster.

    A null or empty text encodes to just ``end_id``, and texts are never truncated. Rows with a null key are
    written first and are not indexed. Rows with duplicate keys are all written, and the index points to the
    text that sorts first. Empty input produces an empty store. ``folder`` must be new or empty.
    """
    spark = documents.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    definition = files.read_bytes(tokenizer_path).decode()
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )

    texts = documents.select(
        F.col(id_column).cast("long").alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    n_keys, n_bytes = texts.agg(F.count("key"), F.sum(F.octet_length("text"))).first()
    # Round the shard count up to a multiple of the core count so no core idles during the last wave of tasks.
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = n_cores * math.ceil((n_bytes or 1) / (n_cores * shard_text_bytes))
    sorted_texts = texts.repartitionByRange(n_shards, "key").sortWithinPartitions(
        "key", "text"
    )
    write_shard = partial(
        _write_shard,
        folder,
        spark.sparkContext.broadcast(definition),
        by_word,
        end_id,
        id_type,
    )
    locations = sorted_texts.mapInArrow(
        write_shard, "key long, shard int, offset long, n_tokens long"
    )
    with limit_arrow_batch_size(spark):
        locations, (n_tokens,) = materialize_with_totals(locations, F.sum("n_tokens"))

    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias(
        "before"
    )
    first_locations = (
        locations.dropna()
        .groupBy("key", "shard")
        .agg(
            F.min("offset").alias("offset"),
            F.min_by("n_tokens", "offset").alias("n_tokens"),
        )
    )
    entries = lookup_join(
        first_locations,
        shard_sizes.select("shard", shard_start),
        ["shard"],
        spread_by="key",
    )
    n_parts = max(1, math.ceil(n_keys / keys_per_part))
    parts = _partition_by_fingerprint(
        entries.withColumn("start", F.col("before") + F.col("offset")), n_parts
    ).groupBy("part")
    n_indexed = (
        parts.applyInArrow(lambda part: _write_index_partition(folder, part), "n long")
        .agg(F.sum("n"))
        .first()[0]
    )

    manifest = {
        "id_type": id_type,
        "n_tokens": n_tokens or 0,
        "n_keys": n_indexed or 0,
        "n_parts": n_parts,
    }
    files.write_if_absent(
        files.join_path(folder, MANIFEST), json.dumps(manifest).encode()
    )
    return TokenStore(folder)


class TokenStoreFiles:
    """File-level reader for a token store. It needs no Spark session and holds only constant-size metadata."""

    def __init__(self, folder: str) -> None:
        manifest = json.loads(files.read_bytes(files.join_path(folder, MANIFEST)))
        self.folder = folder
        self.id_type = np.dtype(manifest["id_type"])
        self.n_tokens = manifest["n_tokens"]
        self.n_keys = manifest["n_keys"]
        self.n_parts = manifest["n_parts"]

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Uses four reads: key count, pilot, entry and ids."""
        key_hash = xxhash.xxh64_intdigest(
            key.to_bytes(8, "little", signed=True), SPARK_HASH_SEED
        )
        fingerprint = np.array([key_hash], np.uint64).view(np.int64)
        path = _index_partition_path(self.folder, fingerprint.item() % self.n_parts)
        if not (n_keys := _read_key_count(path)):
            return None
        pilot = _read(
            path,
            KEY_COUNT.itemsize,
            PILOT_DTYPE,
            perfect_hash.compute_buckets(fingerprint, n_keys).item(),
            1,
        )
        (entry,) = _read(
            path,
            _entries_offset(n_keys),
            ENTRY,
            perfect_hash.compute_slots(fingerprint, pilot, n_keys).item(),
            1,
        )
        if entry["fingerprint"] != fingerprint.item():
            return None
        return self.read_ids(*entry[["shard", "offset", "n_tokens"]].item())

    def read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        """Read a contiguous range of token ids from a shard."""
        return _read(_shard_path(self.folder, shard), 0, self.id_type, offset, n_tokens)

    def read_part(self, part: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the pilots and entries of an index partition, or None if the partition is empty."""
        path = _index_partition_path(self.folder, part)
        if not (n_keys := _read_key_count(path)):
            return None
        pilots = _read(
            path, KEY_COUNT.itemsize, PILOT_DTYPE, 0, perfect_hash.n_buckets(n_keys)
        )
        return pilots, _read(path, _entries_offset(n_keys), ENTRY, 0, n_keys)


class TokenStore(TokenStoreFiles):
    """Token store reader with point lookups (:meth:`get`) and bulk DataFrame lookups (:meth:`read`)."""

    def read(self, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each key found in the store.

        ``ids`` holds little-endian unsigned 32-bit integers. Null and missing keys are dropped, and
        repeated keys are deduplicated. Reads of nearby documents are coalesced into one range read.
        """
        spark_context = keys.sparkSession.sparkContext
        store = TokenStoreFiles(self.folder)
        lookup_keys = (
            keys.select(F.col(id_column).cast("long").alias("key")).dropna().distinct()
        )
        locations = (
            _partition_by_fingerprint(lookup_keys, self.n_parts)
            .sortWithinPartitions("part")
            .mapInArrow(
                partial(_locate, store),
                "key long, shard long, n_tokens long, offset long, start long",
            )
        )
        read_window = F.floor(F.col("offset") / READ_WINDOW_TOKENS)
        n_tasks = max(
            2 * spark_context.defaultParallelism, self.n_tokens // READ_TASK_TOKENS
        )
        repartitioned = locations.repartition(n_tasks, "shard", read_window)
        result = repartitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            partial(_fetch_token_ids, store),
            "key long, start long, n_tokens long, ids binary",
        )
        return result.withColumnRenamed("key", id_column)


def _shard_path(folder: str, shard: int) -> str:
    return files.join_path(folder, f"ids-{shard:08d}.bin")


def _index_partition_path(folder: str, part: int) -> str:
    return files.join_path(folder, f"index-{part:08d}.mph")


def _read(
    path: str, base_offset: int, kind: np.dtype, start_index: int, n_items: int
) -> np.ndarray:
    data = files.read_bytes(
        path, base_offset + start_index * kind.itemsize, n_items * kind.itemsize
    )
    return np.frombuffer(data, kind, n_items)


def _read_key_count(path: str) -> int:
    return _read(path, 0, KEY_COUNT, 0, 1).item() if files.exists(path) else 0


def _entries_offset(n_keys: int) -> int:
    return KEY_COUNT.itemsize + perfect_hash.n_buckets(n_keys) * PILOT_DTYPE.itemsize


def _partition_by_fingerprint(df: DataFrame, n_parts: int) -> DataFrame:
    fingerprint = F.xxhash64("key")
    return df.withColumns(
        {"fingerprint": fingerprint, "part": F.pmod(fingerprint, n_parts)}
    ).repartition(n_parts, "part")


def _build_text_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        word_encoder = WordEncoder(WordTokenizer(tokenizer))
        return lambda texts: word_encoder(split_words(texts))

    def encode_texts(texts: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def encode(texts: pa.Array) -> pa.ListArray:
        chunks = (
            texts.slice(start, STRINGS_PER_CALL).to_pylist()
            for start in range(0, len(texts), STRINGS_PER_CALL)
        )
        return pa.concat_arrays(list(map(encode_texts, chunks)))

    return encode


def _write_shard(
    folder: str,
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    id_type: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    encode = _build_text_encoder(definition.value, by_word)
    shard = TaskContext.get().partitionId()
    n_written = 0
    with files.published(_shard_path(folder, shard)) as file:
        for batch in chain([first_batch], slices):
            token_ids = encode(batch["text"])
            lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            file.write(
                np.insert(
                    token_ids.flatten().to_numpy().astype(id_type),
                    np.cumsum(lengths),
                    end_id,
                )
            )
            *offsets, n_written = n_written + lengths_to_offsets(lengths + 1)
            shards = np.full(len(batch), shard, np.int32)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "shard": shards,
                    "offset": offsets,
                    "n_tokens": lengths + 1,
                }
            )


def _write_index_partition(folder: str, locations: pa.Table) -> pa.Table:
    part = locations["part"][0].as_py()
    n_keys = len(locations)
    fingerprints = locations["fingerprint"].to_numpy()
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = _lookup_slots(fingerprints, pilots, n_keys)
    entries = np.empty(n_keys, ENTRY)
    for field in ENTRY.names:
        entries[field][slots] = locations[field].to_numpy()
    files.write_if_absent(
        _index_partition_path(folder, part),
        b"".join([np.array([n_keys], KEY_COUNT), pilots, entries]),
    )
    return pa.table({"n": [n_keys]})


def _lookup_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    return perfect_hash.compute_slots(
        fingerprints, pilots[perfect_hash.compute_buckets(fingerprints, n_keys)], n_keys
    )


def _locate(
    store: TokenStoreFiles, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_part = lru_cache(maxsize=1)(store.read_part)
    for batch in batches:
        keys, fingerprints, parts = (
            batch[name].to_numpy() for name in ("key", "fingerprint", "part")
        )
        for start, end in runs(parts):
            if part := read_part(parts[start]):
                pilots, entries = part
                candidates = entries[
                    _lookup_slots(fingerprints[start:end], pilots, len(entries))
                ]
                location_columns = {
                    field: candidates[field].astype(np.int64)
                    for field in ENTRY.names[1:]
                }
                locations = pa.record_batch(
                    {"key": keys[start:end], **location_columns}
                )
                yield locations.filter(
                    candidates["fingerprint"] == fingerprints[start:end]
                )


def _fetch_token_ids(
    store: TokenStoreFiles, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, shards, lengths, offsets, starts = (
            column.to_numpy() for column in batch.columns
        )
        for start, end in runs((shards << 32) + offsets // READ_WINDOW_TOKENS):
            rows, shard, base_offset = slice(start, end), shards[start], offsets[start]
            span = store.read_ids(
                shard, base_offset, offsets[end - 1] + lengths[end - 1] - base_offset
            ).astype("<u4")
            ids = [
                span[pos : pos + length].tobytes()
                for pos, length in zip(offsets[rows] - base_offset, lengths[rows])
            ]
            yield pa.record_batch(
                {
                    "key": keys[rows],
                    "start": starts[rows],
                    "n_tokens": lengths[rows],
                    "ids": ids,
                }
            )
