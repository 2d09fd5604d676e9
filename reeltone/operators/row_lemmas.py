"""Shuffle-free lemmatization for dictionaries whose measured size is small enough to broadcast.

Results match the join-based implementations in ``lemmas`` and ``context_lemmas``. Each task looks up a batch's
distinct tokens in the broadcast tables and rebuilds the texts from the lemmas.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltone.operators.context_lemmas import CUE_ODDS, CUE_WORDS, SIDES, WordContexts
from reeltone.operators.lookup import Lookup
from reeltone.operators.row_lookup import make_sliced_udf, find_key_indices
from reeltone.session import register_pickle_by_value

register_pickle_by_value(__name__)

Lemmatizer = Callable[[Column], Column]


def build_lemmatizer(lemma_lookup: Lookup) -> Lemmatizer:
    """Return a UDF that replaces each token of a cleaned text with its ``lemma``, if it has one."""
    lemmas_bc = _broadcast_lookup(lemma_lookup)

    def lemmatize(texts: pa.Array) -> pa.Array:
        tokens = _TokenBatch.of(texts)
        lemmas = pc.coalesce(
            _lookup_rows(tokens.distinct, lemmas_bc)["lemma"], tokens.distinct
        )
        return _join_tokens(lemmas.take(tokens.uses), tokens.owners, len(texts))

    return make_sliced_udf(lemmatize, "string")


def build_context_lemmatizer(
    lemma_lookup: Lookup, stop_words: Collection[str], contexts: WordContexts
) -> Lemmatizer:
    """Return a UDF that drops stop words and lemmatizes other tokens by the part of speech inferred from context."""
    lemmas_bc = _broadcast_lookup(lemma_lookup)
    context_weights = list(map(_broadcast_lookup, contexts.shifts))
    # Sort in reverse so that ties resolve to the alphabetically last part of speech.
    priors = dict(sorted(contexts.priors.items(), reverse=True))
    stop_word_array = pa.array(stop_words, pa.string())

    def lemmatize(texts: pa.Array) -> pa.Array:
        tokens = _TokenBatch.of(texts)
        lemmas = _lookup_rows(tokens.distinct, lemmas_bc).select(list(priors)).columns
        is_candidate = np.stack(
            [lemma.is_valid().to_numpy(zero_copy_only=False) for lemma in lemmas],
            axis=1,
        )
        flat_lemmas = pa.concat_arrays(
            [pc.coalesce(lemma, tokens.distinct) for lemma in lemmas]
        )
        indices = (
            _predict_word_classes(tokens, is_candidate, priors, context_weights)
            * len(tokens.distinct)
            + tokens.uses
        )
        keep_mask = ~pc.is_in(tokens.distinct, stop_word_array).to_numpy(
            zero_copy_only=False
        )[tokens.uses]
        return _join_tokens(
            flat_lemmas.take(indices[keep_mask]), tokens.owners[keep_mask], len(texts)
        )

    return make_sliced_udf(lemmatize, "string")


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens in order. ``uses`` indexes into ``distinct``; ``owners`` holds source row indices."""

    distinct: pa.Array
    uses: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenBatch:
        token_lists = pc.split_pattern(texts.cast(pa.string()), " ")
        is_token = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_token).dictionary_encode()
        row_indices = token_lists.value_parent_indices().filter(is_token)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )

    def neighbours(self, positions: np.ndarray, offset: int) -> pa.Array:
        """Return the token at ``offset`` (-1 or 1) from each position, or an empty string at a text boundary."""
        is_out_of_bounds = (
            np.pad(self.owners, 1, constant_values=-1)[positions + 1 + offset]
            != self.owners[positions]
        )
        token_ids = self.uses.take(positions + offset, mode="clip")
        return self.distinct.take(pa.array(token_ids, mask=is_out_of_bounds)).fill_null(
            ""
        )


def _predict_word_classes(
    tokens: _TokenBatch,
    is_candidate: np.ndarray,
    priors: dict[str, float],
    context_weights: list[Broadcast],
) -> np.ndarray:
    """Return each token's part-of-speech index. Context is used only for tokens with multiple candidates."""
    classes = is_candidate.argmax(axis=1)[tokens.uses]
    positions = np.flatnonzero(is_candidate.sum(axis=1)[tokens.uses] > 1)
    prev_tokens = tokens.neighbours(positions, -1)
    next_tokens = tokens.neighbours(positions, 1)
    weights_by_side = dict(
        zip(SIDES, map(_lookup_rows, (prev_tokens, next_tokens), context_weights))
    )
    log_odds = []
    for name, prior in priors.items():
        adjustment = sum(
            rows[f"{side}_{name}"].fill_null(0.0).to_numpy()
            for side, rows in weights_by_side.items()
        )
        follows_cue = pc.is_in(
            prev_tokens, pa.array(CUE_WORDS.get(name, "").split(), pa.string())
        )
        log_odds.append(
            math.log(prior)
            + adjustment
            + math.log(CUE_ODDS) * follows_cue.to_numpy(zero_copy_only=False)
        )
    classes[positions] = np.where(
        is_candidate[tokens.uses[positions]], np.stack(log_odds, axis=1), -np.inf
    ).argmax(axis=1)
    return classes


def _broadcast_lookup(lookup: Lookup) -> Broadcast:
    return lookup.table.sparkSession.sparkContext.broadcast(
        (lookup.table.toArrow(), lookup.key)
    )


def _lookup_rows(keys: pa.Array, shared: Broadcast) -> pa.RecordBatch:
    """Return the broadcast table's row for each key, or an all-null row if there is no match."""
    table, key_column = shared.value
    rows = table.take(find_key_indices(keys, table[key_column]))
    return pa.record_batch(
        [column.combine_chunks() for column in rows.columns], rows.column_names
    )


def _join_tokens(tokens: pa.Array, row_indices: np.ndarray, n_texts: int) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(n_texts + 1)), tokens
        ),
        " ",
    )
