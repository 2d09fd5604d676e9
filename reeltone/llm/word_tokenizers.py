"""Batch encoding of words for tokenizers that discard whitespace and encode each word independently."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reeltone.llm.batches import ID_LIST_TYPE, strings_to_buffers, lengths_to_offsets

WORDS_PER_CALL = 256


class WordTokenizer:
    """Encodes each word as a list of token ids.

    The tokenizers library is twice as fast without token-to-word alignment. If the vocabulary has an end-of-word
    suffix, alignment for ASCII words can be recovered from the token lengths, which sum to the word's length.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._end_mark = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        self._lengths = np.array(
            [len(token.removesuffix(self._end_mark)) for token in tokens]
        )
        self._is_last = np.array([token.endswith(self._end_mark) for token in tokens])

    def __call__(self, words: pa.Array) -> pa.ListArray:
        is_ascii = pc.ascii_is_printable(words).to_numpy(zero_copy_only=False)
        if (
            not self._end_mark
            or (ascii_ids := self._by_lengths(words.filter(is_ascii))) is None
        ):
            return self._by_word_numbers(words)
        indices = (
            np.where(
                is_ascii, np.cumsum(is_ascii), len(ascii_ids) + np.cumsum(~is_ascii)
            )
            - 1
        )
        return pa.concat_arrays(
            [ascii_ids, self._by_word_numbers(words.filter(~is_ascii))]
        ).take(indices)

    def _by_lengths(self, words: pa.Array) -> pa.ListArray | None:
        """Encode words and align tokens by length. Return None unless every word ends on an end-of-word token."""
        chunk_offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(chunk_offsets, words), " "
        ).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_ends = lengths_to_offsets(self._lengths[ids])
        word_ends = strings_to_buffers(words)[1]
        if token_ends[-1] != word_ends[-1]:
            return None
        offsets = np.append(0, np.searchsorted(token_ends, word_ends[1:], "right") - 1)
        if (token_ends[offsets] != word_ends).any() or not np.append(
            True, self._is_last[ids]
        )[offsets].all():
            return None
        return pa.ListArray.from_arrays(offsets, ids)

    def _by_word_numbers(self, words: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words.slice(start, WORDS_PER_CALL).to_pylist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            encoded_chunks.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
            )
        return pa.concat_arrays(encoded_chunks)
