"""Align two tokenizations of the same texts for distillation and vocabulary transfer.

The end byte offsets of one tokenizer's tokens are indexed in a hash table (offset to token index), which is probed
with the other tokenizer's offsets. The shared offsets split both id lists into groups, and tokens within a group are
linked if their byte ranges overlap. Each task concatenates many texts and aligns them in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone import files
from reeltone.llm.batches import (
    slice_batches,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batch,
    buffers_to_strings,
)
from reeltone.llm.byte_tokenizers import TextEncoder, Vocabulary
from reeltone.llm.frames import select_most_frequent, limit_arrow_batch_size
from reeltone.llm.ngram_counts import ID_BITS, ID_MASK, sum_by_key, lookup_sorted
from reeltone.storage import materialize, materialize_with_totals

# Maximum number of frequent id pairs whose counts are broadcast, at 16 bytes each. The remaining counts are joined.
COMMON_PAIRS = 2**21

# Size of the slice a task aligns at once: bytes of packed ids, and bits of the row index.
ID_SLICE_BYTES = 2**18
ROW_BITS = 16

POSITIONS = "array<struct<a int, b int>>"
SUMMARY_SCHEMA = (
    "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
    "unscored array<struct<pair long, n_uses long>>"
)


class Tokenization(NamedTuple):
    """A tokenized batch of texts: flattened token ids, their end byte offsets, and per-text offsets into the ids."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class PositionPairs(NamedTuple):
    """Pairs of token positions in tokenizations A and B, with per-text offsets into the pairs."""

    a: np.ndarray
    b: np.ndarray
    offsets: np.ndarray


def align_tokenizers(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AlignedCorpus:
    """Prefix each text with a space, encode it with two tokenizers, and write the ids to a new ``folder``.

    Each path points to a byte-level tokenizer JSON file or a SentencePiece model. Special token strings are
    encoded as plain text. Texts are never shuffled or truncated.

    A text that is null or empty, or that fails to round-trip byte for byte through either tokenizer, has no tokens
    on either side. Each row is a separate document, so null and duplicate ids are preserved. Empty input produces
    empty output.
    """
    spark = documents.sparkSession
    definitions = [files.read_bytes(a_path), files.read_bytes(b_path)]
    lengths = [Vocabulary.of(definition).lengths for definition in definitions]
    if max(map(len, lengths)) > ID_MASK:
        raise ValueError(f"A vocabulary may hold {ID_MASK} ids at most.")
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    encode = partial(_encode_batches, spark.sparkContext.broadcast(definitions))
    encoded = texts.mapInArrow(encode, "id long, a binary, b binary")
    with limit_arrow_batch_size(spark):
        encoded.write.parquet(folder, compression="zstd")
    stored = spark.read.schema(encoded.schema).parquet(folder)
    return AlignedCorpus(stored, spark.sparkContext.broadcast(lengths), id_column)


@dataclass(frozen=True)
class AlignedCorpus:
    """Both tokenizations of a corpus as packed ids, with the byte length of each token."""

    encoded: DataFrame
    lengths: Broadcast
    id_column: str

    def alignments(self) -> DataFrame:
        """Return the id, ``a_ids``, ``b_ids``, ``group_ends`` and ``links`` of each row.

        The last two contain positions ``a`` and ``b`` in the id lists: the exclusive end of each group, and the
        indices of each linked token pair.
        """
        schema = f"id long, a_ids array<int>, b_ids array<int>, group_ends {POSITIONS}, links {POSITIONS}"
        return self._mapped(_list_alignments, schema).withColumnRenamed(
            "id", self.id_column
        )

    def pair_counts(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with its document frequency ``n_documents`` and ``is_best``.

        ``is_best`` marks the pairs with the highest count for their ``a_id``, including ties. Counts are
        pre-aggregated, so even a pair that occurs in every document shuffles only one row per task.
        """
        partial_counts = self._mapped(_count_pairs, "a_id int, b_id int, n long")
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("n").alias("n_documents")
        )
        max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
        with limit_arrow_batch_size(counts.sparkSession):
            return materialize(
                counts.withColumn("is_best", F.col("n_documents") == max_count)
            )

    def summaries(
        self, pair_counts: DataFrame, condense: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Score each row's links using the :meth:`pair_counts` of this or another corpus.

        Return the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``. Pairs
        without a count score zero. ``groups`` serializes the ids, e.g. ``1,2|7;3|8,9``. This is longer than the
        original text, so ``condense`` can be used to shrink it before the result is materialized.
        """
        spark = self.encoded.sparkSession
        pair_key = F.shiftleft(F.col("a_id").cast("long"), ID_BITS) + F.col("b_id")
        counts = pair_counts.select(
            pair_key.alias("pair"), F.col("n_documents").alias("n"), "is_best"
        )
        common = (
            select_most_frequent(counts, COMMON_PAIRS)
            .selectExpr("pair", "2 * n + int(is_best) AS score")
            .toArrow()
        )
        broadcast_scores = spark.sparkContext.broadcast(
            [column.to_numpy() for column in common.sort_by("pair").columns]
        )

        rows = self._mapped(
            partial(_summarize_alignments, broadcast_scores), SUMMARY_SCHEMA
        )
        groups = condense(F.col("groups")) if condense else F.col("groups")
        rows = rows.withColumns(
            {"groups": groups, "row": F.monotonically_increasing_id()}
        )
        with limit_arrow_batch_size(spark):
            rows, (n_unscored,) = materialize_with_totals(
                rows, F.sum(F.size("unscored"))
            )
        broadcast_scores.destroy()
        if n_unscored:
            rows = _add_rare_pair_scores(rows, counts)
        return rows.drop("row", "unscored").withColumnRenamed("id", self.id_column)

    def _mapped(
        self, function: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        return self.encoded.mapInArrow(partial(function, self.lengths), schema)


def find_group_boundaries(a: Tokenization, b: Tokenization) -> PositionPairs:
    """Return each side's cumulative token count at every token boundary shared by both tokenizations."""
    index_in_b = pd.Index(b.ends).get_indexer(a.ends)
    last_a = np.flatnonzero(index_in_b >= 0)
    return PositionPairs(
        last_a + 1, index_in_b[last_a] + 1, np.searchsorted(last_a, a.offsets)
    )


def expand_links(
    a: Tokenization, b: Tokenization, groups: PositionPairs
) -> PositionPairs:
    """Return the positions of all token pairs whose byte ranges overlap.

    A group has no shared internal boundaries. Its first A token therefore starts at its first B token, and each
    later A token starts in the B token where the previous one ended. A group of n tokens has n - 1 links.
    """
    last_b = np.searchsorted(b.ends, a.ends)
    first_b = np.concatenate([[0], last_b])
    first_b[groups.a] = groups.b
    n_links = last_b - first_b[:-1] + 1
    a_positions = np.repeat(np.arange(len(last_b)), n_links)
    return PositionPairs(
        a_positions,
        concat_ranges(first_b[:-1], n_links),
        lengths_to_offsets(n_links)[a.offsets],
    )


def _add_rare_pair_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the scores of pairs that were not broadcast. These pairs are rare, so the join has no hot keys."""
    grouped = (
        rows.select("row", F.inline("unscored")).join(counts, "pair").groupBy("row")
    )
    best, total = (
        F.sum(F.col("n_uses") * F.col(name).cast("long")) for name in ("is_best", "n")
    )
    joined = rows.join(
        grouped.agg(best.alias("best"), total.alias("total")), "row", "left"
    ).fillna(0, ["best", "total"])
    updated_scores = {
        "n_best": F.expr("n_best + best"),
        "count_sum": F.expr("count_sum + total"),
    }
    return joined.withColumns(updated_scores).drop("best", "total")


def _id_dtype(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


def _encode_batches(
    definitions: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabularies = [Vocabulary.of(definition) for definition in definitions.value]
    encoder = TextEncoder(vocabularies)
    dtypes = [_id_dtype(len(vocabulary.tokens)) for vocabulary in vocabularies]
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        packed = {}
        for name, ids, dtype in zip("ab", encoder(prefixed), dtypes):
            data = ids.values.to_numpy().astype(dtype).view(np.uint8)
            packed[name] = buffers_to_strings(
                data, ids.offsets.to_numpy() * dtype.itemsize
            ).view(pa.binary())
        yield pa.record_batch({"id": batch["id"], **packed})


def _iter_alignments(
    lengths: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[
    tuple[pa.Array, Tokenization, Tokenization, PositionPairs, PositionPairs]
]:
    """Yield the document ids, both tokenizations, group boundaries and links for each batch slice."""

    def unpack_tokenization(
        packed: pa.Array, token_lengths: np.ndarray
    ) -> Tokenization:
        (data, offsets), dtype = strings_to_buffers(packed), _id_dtype(
            len(token_lengths)
        )
        ids = data.view(dtype).astype(np.int64)
        return Tokenization(
            ids,
            np.cumsum(token_lengths[ids], dtype=np.int32),
            offsets // dtype.itemsize,
        )

    row_slices = (
        batch.slice(start, 2**ROW_BITS)
        for batch in batches
        for start in range(0, len(batch), 2**ROW_BITS)
    )
    for batch in chain.from_iterable(
        slice_batch(batch, "a", ID_SLICE_BYTES) for batch in row_slices
    ):
        a, b = map(unpack_tokenization, (batch["a"], batch["b"]), lengths.value)
        groups = find_group_boundaries(a, b)
        yield batch["id"], a, b, groups, expand_links(a, b, groups)


def _list_alignments(
    lengths: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, a, b, groups, links in _iter_alignments(lengths, batches):
        columns = [
            _to_list_array(side.offsets, side.ids.astype(np.int32)) for side in (a, b)
        ]
        for pairs in (groups, links):
            sizes = np.diff(pairs.offsets)
            relative_positions = (
                (pos - np.repeat(side.offsets[:-1], sizes)).astype(np.int32)
                for pos, side in zip(pairs, (a, b))
            )
            columns.append(
                _to_list_array(
                    pairs.offsets,
                    pa.StructArray.from_arrays(list(relative_positions), ["a", "b"]),
                )
            )
        yield pa.record_batch(
            [doc_ids, *columns], ["id", "a_ids", "b_ids", "group_ends", "links"]
        )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _count_pairs_per_text(
    a: Tokenization, b: Tokenization, links: PositionPairs
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the id pairs in each text. Return pair keys, text indices and counts, sorted by pair."""
    text_indices = np.repeat(np.arange(len(links.offsets) - 1), np.diff(links.offsets))
    keys = (a.ids[links.a] << ID_BITS | b.ids[links.b]) << ROW_BITS | text_indices
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    return (
        unique_keys >> ROW_BITS,
        unique_keys & 2**ROW_BITS - 1,
        np.diff(starts, append=len(keys)),
    )


def _count_pairs(
    lengths: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_document_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, a, b, _, links in _iter_alignments(lengths, batches):
            pairs = _count_pairs_per_text(a, b, links)[0]
            starts = run_starts(pairs)
            yield pairs[starts], np.diff(starts, append=len(pairs))

    pairs, counts = sum_by_key(iter_document_counts())
    ids = {"a_id": pairs >> ID_BITS, "b_id": pairs & ID_MASK}
    yield pa.record_batch(
        {**{name: values.astype(np.int32) for name, values in ids.items()}, "n": counts}
    )


def _summarize_alignments(
    common: Broadcast, lengths: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    formatter = _GroupFormatter(max(map(len, lengths.value)))
    for doc_ids, a, b, groups, links in _iter_alignments(lengths, batches):
        pairs, text_indices, n_uses = _count_pairs_per_text(a, b, links)
        starts = run_starts(pairs)
        scores = np.repeat(
            lookup_sorted(*common.value, pairs[starts], 0),
            np.diff(starts, append=len(pairs)),
        )
        n_best, count_sum = np.zeros((2, len(doc_ids)), np.int64)
        np.add.at(n_best, text_indices, n_uses * (scores & 1))
        np.add.at(count_sum, text_indices, n_uses * (scores >> 1))

        rare_indices = np.flatnonzero(scores == 0)
        rare_indices = rare_indices[np.argsort(text_indices[rare_indices])]
        unscored = pa.StructArray.from_arrays(
            [pairs[rare_indices], n_uses[rare_indices]], ["pair", "n_uses"]
        )
        unscored = _to_list_array(
            lengths_to_offsets(
                np.bincount(text_indices[rare_indices], minlength=len(doc_ids))
            ),
            unscored,
        )

        parts = {"n_a": a, "n_b": b, "n_groups": groups, "n_links": links}
        sizes = {name: np.diff(part.offsets) for name, part in parts.items()}
        summary_columns = {
            "n_best": n_best,
            "count_sum": count_sum,
            "groups": formatter(a, b, groups),
            "unscored": unscored,
        }
        yield pa.record_batch({"id": doc_ids, **sizes, **summary_columns})


class _GroupFormatter:
    """Formats groups as strings using a lookup table of every token id and delimiter combination."""

    MARKS = (",", "|", ";", "")

    def __init__(self, vocab_size: int) -> None:
        self._texts = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(vocab_size)
                for delimiter in self.MARKS
            ]
        )

    def __call__(
        self, a: Tokenization, b: Tokenization, groups: PositionPairs
    ) -> pa.Array:
        sizes = np.stack(
            [np.diff(groups.a, prepend=0), np.diff(groups.b, prepend=0)], axis=1
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        token_ids = np.empty(len(is_a), np.int64)
        ends = groups.a + groups.b
        token_ids[is_a], token_ids[~is_a] = a.ids, b.ids
        delimiters = np.zeros(len(token_ids), np.int8)
        offsets = a.offsets + b.offsets
        delimiters[ends - sizes[:, 1] - 1] = self.MARKS.index("|")
        delimiters[ends - 1] = self.MARKS.index(";")
        delimiters[offsets[offsets > 0] - 1] = self.MARKS.index("")
        data, starts = strings_to_buffers(
            self._texts.take(token_ids * len(self.MARKS) + delimiters)
        )
        return buffers_to_strings(data, starts[offsets])
