"""Check that task-local lookups return the same indices regardless of which input is smaller."""

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reeltone.operators import row_lookup
from reeltone.operators.row_lookup import find_key_indices

WORDS = st.none() | st.text("abé", max_size=2)


@settings(deadline=None, max_examples=300)
@given(st.lists(WORDS), st.lists(WORDS, unique=True), st.integers(0, 5))
@example([], ["a"], 0)
@example(["b"], ["a", None], 1)
@example(["a"], [], 0)
def test_key_indices_match_dict_lookup(words, keys, split):
    expected = {key: index for index, key in enumerate(keys) if key is not None}
    actual = find_key_indices(
        pa.array(words, pa.string()),
        pa.chunked_array([keys[:split], keys[split:]], pa.string()),
    )
    assert actual.to_pylist() == list(map(expected.get, words))


def test_large_batch_is_processed_in_bounded_slices(spark, monkeypatch):
    monkeypatch.setattr(row_lookup, "SLICE_BYTES", 1_000)
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "lpad(string(id), 96, '0') AS text"
    )
    size_udf = row_lookup.make_sliced_udf(
        lambda chunk: pa.array([f"{text} {chunk.nbytes}" for text in chunk]), "string"
    )
    actual = [
        row[0].split() for row in texts_df.select(size_udf(texts_df.text)).collect()
    ]
    assert [int(text) for text, _ in actual] == list(range(100)) and max(
        int(size) for _, size in actual
    ) <= 1_000
