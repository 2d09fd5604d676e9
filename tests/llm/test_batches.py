"""Test the per-task processing of text batches. No Spark session is required."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltone.llm import batches

TEXTS = st.lists(st.none() | st.text("abé \n", max_size=12), max_size=5)


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(TEXTS, max_size=6), st.sampled_from([0, 60, batches.MAX_CACHE_BYTES]))
def test_word_cache_does_not_change_token_ids(text_batches, cache_bytes):
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], batches.ID_LIST_TYPE
        )

    encoder = batches.WordEncoder(encode_as_bytes, cache_bytes)
    actual = [
        encoder(batches.split_words(pa.array(texts, pa.string()))).to_pylist()
        for texts in text_batches
    ]
    assert actual == [
        [list("".join((text or "").split()).encode()) for text in texts]
        for texts in text_batches
    ]
    assert cache_bytes < batches.MAX_CACHE_BYTES or len(cache_misses) == len(
        set(cache_misses)
    )


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS)
def test_slice_batches_preserves_texts_and_order(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        part["text"].to_pylist()
        for part in batches.slice_batches([batch], slice_bytes=8)
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in part[1:]) < 8 for part in slices
    )
