"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common prefixes.

Each task sorts its distinct uncached words, including their boundary markers. Sorted order is a depth-first
traversal of their trie, so the forward scores of a prefix are computed once for all words that share it.

A unigram model selects the path with the highest total piece score. A BPE model's scores only rank its merges,
but its output is also a path: the only one where running BPE on any adjacent pair in isolation reproduces
those two pieces. The same search finds this path by disallowing all other transitions.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from reeltone import files
from reeltone.llm.batches import (
    WordEncoder,
    WordBatch,
    slice_batches,
    strings_to_buffers,
    buffers_to_strings,
)

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Per-task buffer and cache limits, excluding the model. These trade time for memory and never affect token IDs.
SLICE_BYTES = 2 * 2**20
WORD_CACHE_BYTES = 24 * 2**20
TRANSITION_CACHE_SIZE = 1_000_003
ROWS_PER_DECODE = 256


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, its piece ``ids``, and a ``round_trip`` flag set if they decode to the original text.

    Requires no shuffle. Null text is treated as empty and produces no pieces. Long texts and words are not
    truncated. Ties between paths are broken by the longest final piece. Text that is changed by normalization
    or contains the word boundary marker does not round-trip. Null and duplicate row IDs are passed through.
    Empty input produces empty output.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    encode = partial(_encode_batches, _broadcast_model(documents, model_path))
    encoded = texts.mapInArrow(encode, "id long, ids array<int>, round_trip boolean")
    return encoded.withColumnRenamed("id", id_column)


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's ID and the ``text`` decoded from its piece IDs.

    A null list decodes to an empty string. Null or out-of-vocabulary piece IDs decode to the unknown piece, and
    invalid UTF-8 bytes decode to the replacement character.
    """
    id_lists = encoded.select(
        F.col(id_column).cast("long").alias("id"), F.col(ids_column).alias("ids")
    )
    decoded = id_lists.mapInArrow(
        partial(_decode_batches, _broadcast_model(encoded, model_path)),
        "id long, text string",
    )
    return decoded.withColumnRenamed("id", id_column)


class PieceModel:
    """A task-local unigram or BPE model. The word boundary marker is represented internally as a space."""

    def __init__(self, definition: bytes) -> None:
        model = _parse_model(definition)
        piece_types = model.SentencePiece
        spec = model.trainer_spec
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=definition
        ).normalize
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            piece = entry.piece.replace(WORD_BOUNDARY_MARKER, " ")
            surface = b""
            if entry.type == piece_types.NORMAL:
                self._ids[piece], self._scores[piece], surface = (
                    piece_id,
                    entry.score,
                    piece.encode(),
                )
            elif entry.type == piece_types.BYTE:
                surface = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                self._unknown_id = piece_id
                surface = spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._merges = spec.model_type == spec.BPE
        self._endings = self._index_endings()
        self._may_follow = _memoize_pair_predicate(
            self._survive_merging, ["", *self._ids]
        )
        self._stands_alone = np.zeros(256, bool)
        if self._byte_ids:
            self._stands_alone[
                list(set(range(128)) - set("".join(self._ids).encode()))
            ] = True
        self._from_words = WordEncoder(self._encode_words, WORD_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of piece IDs."""
        normalized = pa.array(
            [
                self._normalize(text.as_py()).replace(WORD_BOUNDARY_MARKER, " ")
                for text in texts
            ],
            pa.string(),
        )
        return self._from_words(self._split(normalized))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of piece IDs to text."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((0 <= ids) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        data, offsets = strings_to_buffers(surfaces)
        ends = offsets[np.cumsum(id_lists.value_lengths().fill_null(0))]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise([0, *ends])
        )
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _split(self, normalized: pa.Array) -> WordBatch:
        """Split at boundaries no piece can span: before runs of markers and around characters found in no piece."""
        data, offsets = strings_to_buffers(normalized)
        is_marker = data == ord(" ")
        is_standalone = self._stands_alone[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_marker[1:] & ~is_marker[:-1]) | is_standalone[1:] | is_standalone[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = buffers_to_strings(data, boundaries).dictionary_encode()
        return WordBatch(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids, offsets = array("i"), array("i", [0])
        for piece_ids in self._search(words.take(order).to_pylist()):
            ids.extend(piece_ids)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(order)
        )

    def _search(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Run the Viterbi search and yield the piece IDs of each word.

        ``path`` has one node per prefix of the current word. Each node stores the longest suffix that could start
        a piece, the forward score, the last piece on the best path, and a backpointer to the node before that piece.
        """
        suffix_index = self._endings
        is_valid_transition = self._may_follow
        prev_word = ""
        path = [("", 0.0, "", None)]
        for word in sorted_words:
            common_prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            suffix, prev_word = path[-1][0], word
            for char in word[common_prefix_len:]:
                suffix += char
                while suffix not in suffix_index and len(suffix) > 1:
                    suffix = suffix[1:]
                best_score = -math.inf
                for piece, score in suffix_index.get(suffix) or [
                    (char, self._unknown_score)
                ]:
                    prev_node = path[-len(piece)]
                    if prev_node[1] + score > best_score and is_valid_transition(
                        prev_node[2], piece
                    ):
                        best_score = prev_node[1] + score
                        node = suffix, best_score, piece, prev_node
                path.append(node)
            yield self._trace(path[-1])

    def _trace(self, node: tuple) -> list[int]:
        """Backtrack the best path. Unknown characters use byte fallback if available, else one unknown ID per run."""
        ids = []
        while node[3]:
            _, _, piece, node = node
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += (self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]

    def _index_endings(self) -> dict[str, list[tuple[str, float]]]:
        """Map each piece prefix to the (piece, score) pairs matching its suffixes, longest first."""
        weights = dict.fromkeys(self._scores, 0.0) if self._merges else self._scores
        self._unknown_score = (
            0.0 if self._merges else min(weights.values()) - UNKNOWN_PENALTY
        )
        arcs = {piece: (piece, weight) for piece, weight in weights.items()}
        return {
            prefix: [
                *(
                    arcs[prefix[start:]]
                    for start in range(len(prefix) - 1)
                    if prefix[start:] in arcs
                ),
                arcs.get(prefix[-1], (prefix[-1], self._unknown_score)),
            ]
            for prefix in {
                piece[: end + 1] for piece in arcs for end in range(len(piece))
            }
        }

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE reproduces two pieces from their concatenation. Always true for unigram models."""
        if not self._merges:
            return True
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])


def _memoize_pair_predicate(
    predicate: Callable[[str, str], bool], pieces: list[str]
) -> Callable[[str, str], bool]:
    """Memoize a predicate in a direct-mapped cache. Each 8-byte slot packs its latest pair's key and result."""
    piece_to_index = {piece: index for index, piece in enumerate(pieces)}
    n_pieces = len(pieces)
    slots = array("q", [-1]) * TRANSITION_CACHE_SIZE

    def cached_predicate(left: str, right: str) -> bool:
        try:
            pair_key = piece_to_index[left] * n_pieces + piece_to_index[right]
        except KeyError:
            return predicate(left, right)
        entry = slots[pair_key % TRANSITION_CACHE_SIZE]
        if entry >> 1 != pair_key:
            entry = slots[pair_key % TRANSITION_CACHE_SIZE] = pair_key << 1 | predicate(
                left, right
            )
        return entry & 1 == 1

    return cached_predicate


def _parse_model(definition: bytes) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto.FromString(definition)
    piece_types = model.SentencePiece
    spec = model.trainer_spec
    if spec.model_type not in (spec.UNIGRAM, spec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    for entry in model.pieces:
        if entry.type in (
            piece_types.USER_DEFINED,
            piece_types.UNUSED,
        ) or WORD_BOUNDARY_MARKER in entry.piece.lstrip(WORD_BOUNDARY_MARKER):
            raise ValueError(
                f"The piece {entry.piece!r} is user-defined, unused or spans words."
            )
    return model


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Validate and broadcast a model file, so executors do not need access to its path."""
    definition = files.read_bytes(model_path)
    _parse_model(definition)
    return df.sparkSession.sparkContext.broadcast(definition)


def _encode_batches(
    definition: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_model = cache(partial(PieceModel, definition.value))
    for batch in slice_batches(batches, slice_bytes=SLICE_BYTES):
        texts = batch["text"].fill_null("")
        encoded = pa.record_batch(
            {"id": batch["id"], "ids": get_model().encode(texts), "text": texts}
        )
        for chunk in _slice_for_decoding(encoded):
            round_trip = pc.equal(get_model().decode(chunk["ids"]), chunk["text"])
            yield chunk.drop_columns("text").append_column("round_trip", round_trip)


def _decode_batches(
    definition: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_model = cache(partial(PieceModel, definition.value))
    for batch in batches:
        for chunk in _slice_for_decoding(batch):
            yield pa.record_batch(
                {"id": chunk["id"], "text": get_model().decode(chunk["ids"])}
            )


def _slice_for_decoding(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROWS_PER_DECODE)
        for start in range(0, len(batch), ROWS_PER_DECODE)
    )
