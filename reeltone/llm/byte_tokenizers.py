"""Byte-preserving tokenizers, applied once per distinct word within a task."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from reeltone.llm.batches import (
    WordEncoder,
    WordBatch,
    strings_to_buffers,
    lengths_to_offsets,
    run_starts,
    buffers_to_strings,
)

WORD_BOUNDARY_MARKER = "▁"
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 256
WORD_CACHE_BYTES = 32 * 2**20

# Bytes that map to their own code point in a byte-level vocabulary. The rest map, in order, to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Possible last bytes of a UTF-8 whitespace character. There are no whitespace characters above U+3000.
WHITE_SPACE_LAST_BYTES = sorted(
    {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and an encode function that adds no prefix space or special tokens."""

    tokens: pa.BinaryArray
    encode: Callable[[list[str]], Sequence[Sequence[int]]]

    @classmethod
    def of(cls, definition: bytes) -> Vocabulary:
        """Load a vocabulary from byte-level tokenizer JSON or a SentencePiece model."""
        return (
            _load_byte_level_vocabulary(definition)
            if definition.startswith(b"{")
            else _load_sentence_piece_vocabulary(definition)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return np.diff(strings_to_buffers(self.tokens)[1]).astype(np.int32)

    @cached_property
    def stays_within_words(self) -> bool:
        """True if no token spans the boundary between a word and the following space."""
        data, offsets = strings_to_buffers(self.tokens)
        return bool(np.isin(_find_word_starts(data), offsets).all())

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, or an empty list for a word that does not round-trip.

        The tokenizer libraries have a high per-string overhead, so words are concatenated before encoding and the
        ids are split by word afterwards.
        """
        if self.stays_within_words:
            data, offsets = strings_to_buffers(words)
            can_merge = np.isin(offsets, _find_word_starts(data), kind="table")
            can_merge[::WORDS_PER_STRING] = False
            ids = self._encode_exactly(
                buffers_to_strings(data, offsets[~can_merge])
            ).values
            token_offsets = lengths_to_offsets(self.lengths[ids.to_numpy()])
            if token_offsets[-1] == len(data):
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_offsets, offsets), ids
                )
        return self._encode_exactly(words)

    def _encode_exactly(self, strings: pa.Array) -> pa.ListArray:
        sizes, ids = [], []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            encoded = self.encode(strings.slice(start, STRINGS_PER_CALL).to_pylist())
            sizes += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), np.concatenate(ids)
        )
        data, token_offsets = strings_to_buffers(self.tokens.take(id_lists.values))
        decoded = buffers_to_strings(
            data, token_offsets[id_lists.offsets.to_numpy()]
        ).view(pa.binary())
        return _mask_lists(
            id_lists,
            pc.equal(decoded, strings.cast(pa.binary())).to_numpy(zero_copy_only=False),
        )


class TextEncoder:
    """Encodes texts with several vocabularies, word by word if that matches whole-text encoding for all of them."""

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self._by_word = all(
            vocabulary.stays_within_words for vocabulary in vocabularies
        )
        self._encoders = [
            WordEncoder(vocabulary.encode_words, WORD_CACHE_BYTES)
            for vocabulary in vocabularies
        ]
        self._lengths = [vocabulary.lengths for vocabulary in vocabularies]

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode non-null texts with each vocabulary. A text that fails any round trip gets empty lists in all."""
        data, offsets = strings_to_buffers(texts)
        boundaries = (
            np.sort(np.concatenate([offsets, _find_word_starts(data)]))
            if self._by_word
            else offsets
        )
        boundaries = boundaries[run_starts(boundaries)]
        encoded = buffers_to_strings(data, boundaries).dictionary_encode()
        words = WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )
        results, is_lossless = [encoder(words) for encoder in self._encoders], np.ones(
            len(texts), bool
        )
        for ids, lengths in zip(results, self._lengths):
            decoded_offsets = lengths_to_offsets(lengths[ids.values.to_numpy()])[
                ids.offsets.to_numpy()
            ]
            is_lossless &= np.diff(decoded_offsets) == np.diff(offsets)
        return (
            results
            if is_lossless.all()
            else [_mask_lists(ids, is_lossless) for ids in results]
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces whose preceding byte cannot end a whitespace character."""
    preceding_positions = np.flatnonzero(data[1:] == ord(" "))
    return (
        preceding_positions[~np.isin(data[preceding_positions], WHITE_SPACE_LAST_BYTES)]
        + 1
    )


def _mask_lists(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    sizes = lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes * keep_mask).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, lists.values.filter(np.repeat(keep_mask, sizes))
    )


def _load_byte_level_vocabulary(definition: bytes) -> Vocabulary:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    unicode_to_byte = {256 + index: byte for index, byte in enumerate(non_printable)}
    entries = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    tokens = pa.array(
        [
            entry.translate(unicode_to_byte).encode("latin-1", "ignore")
            for entry in entries
        ],
        pa.binary(),
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Vocabulary(tokens, encode)


def _load_sentence_piece_vocabulary(definition: bytes) -> Vocabulary:
    model = sentencepiece_model_pb2.ModelProto.FromString(definition)
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.remove_extra_whitespaces
    ) = False
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    tokens = [
        (
            bytes.fromhex(piece.piece[3:5])
            if piece.type == piece.BYTE
            else piece.piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )
        for piece in model.pieces
    ]
    return Vocabulary(
        pa.array(tokens, pa.binary()),
        lambda texts: processor.encode(texts, num_threads=1),
    )
