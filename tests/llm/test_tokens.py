"""Tests for the token store and SentencePiece encoding, using the tokenizer libraries as the reference."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from reeltone.llm import perfect_hash, queries, token_store
from reeltone.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from reeltone.llm.token_store import write_token_store
from tests.helpers import as_tuples, read_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

EDGE_CASE_CHARACTERS = st.sampled_from(
    f"aaeettnhis  ;\r\n\t.é{WORD_BOUNDARY_MARKER}😀\U00020000"
) | st.characters(codec="utf-8")
TEXT_LISTS = st.lists(st.text(EDGE_CASE_CHARACTERS))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100, 50_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    fingerprints = np.arange(n_keys) * 1_000_003 - 5
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.compute_slots(
        fingerprints, pilots[perfect_hash.compute_buckets(fingerprints, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.append(fingerprints, fingerprints[0]))


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "id_type"),
    [
        (queries.WORD_TOKENIZER, True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_token_ids_are_stored_in_key_order_and_retrievable_by_key(
    spark, tmp_path, name, by_word, end_id, id_type
):
    rng = random.Random(5)
    path = queries.get_tokenizer_path(name)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 98)]
    texts = dict(
        zip(keys, [*EDGE_CASE_TEXTS, *(generate_text(rng, 30) for _ in range(100))])
    )
    tokenizer = Tokenizer.from_file(path)
    rows = [
        (None, "no key"),
        *sorted([*texts.items(), (keys[3], "later")], key=lambda row: row[0]),
    ]
    expected, token_stream = {}, []
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.setdefault(
            key, (key, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    del expected[None]

    store = write_token_store(
        create_documents_df(spark, rows),
        str(tmp_path),
        path,
        end_id,
        by_word=by_word,
        keys_per_part=16,
    )
    assert [
        n
        for shard in sorted(tmp_path.glob("ids-*"))
        for n in np.fromfile(shard, id_type)
    ] == token_stream

    lookup_keys = [*range(-600, 600), *keys]
    assert as_tuples(
        store.read(create_df(spark, "doc_id long", zip([*lookup_keys, None])))
    ) == list(expected.values())
    fetched = {
        key: ids.astype("<u4").tobytes()
        for key in lookup_keys
        if (ids := store.get(key)) is not None
    }
    assert fetched == {key: row[3] for key, row in expected.items()}
    with pytest.raises(FileExistsError):
        write_token_store(create_documents_df(spark, rows), str(tmp_path), path, end_id)


def test_store_excludes_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write_shard = token_store._write_shard

    def fail_first_attempt(*args):
        for locations in original_write_shard(*args):
            yield locations
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost for the test")

    monkeypatch.setattr(token_store, "_write_shard", fail_first_attempt)
    documents_df = create_documents_df(spark, [(key, "the") for key in range(40)])
    store = write_token_store(
        documents_df,
        str(tmp_path),
        queries.get_tokenizer_path(queries.WORD_TOKENIZER),
        1,
    )
    assert (
        len(list(tmp_path.glob("ids-*"))) == len(list(tmp_path.glob(".attempt-*"))) > 0
    )
    assert [row[:3] for row in as_tuples(store.read(documents_df))] == [
        (key, 2 * key, 2) for key in range(40)
    ]


def test_shard_count_rounds_up_to_multiple_of_core_count(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    keys = range(10 * (n_cores + 1))
    documents_df = create_documents_df(spark, [(key, "the") for key in keys])
    store = write_token_store(
        documents_df, str(tmp_path), path, 1, shard_text_bytes=10 * len("the")
    )
    assert len(list(tmp_path.glob("ids-*"))) == 2 * n_cores
    assert [row[:3] for row in as_tuples(store.read(documents_df))] == [
        (key, 2 * key, 2) for key in keys
    ]


def test_empty_store_contains_no_keys(spark, tmp_path):
    path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    store = write_token_store(create_documents_df(spark, []), str(tmp_path), path, 1)
    assert (
        store.n_tokens == 0
        and store.get(0) is None
        and store.read(spark.range(3), "id").isEmpty()
    )


def test_token_store_round_trip_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert as_tuples(queries.token_store_round_trip(spark, sample_dir)) == expected


@pytest.fixture(scope="module", params=["BPE", "UNIGRAM", "UNIGRAM without bytes"])
def model_pair(request):
    """Load the public BPE model, or a unigram variant of it, as both a PieceModel and a SentencePieceProcessor."""
    model_bytes = Path(queries.get_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    if request.param != "BPE":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -3 - piece_id // 512 / 8
    if request.param.endswith("bytes"):
        (
            model.trainer_spec.byte_fallback,
            model.normalizer_spec.remove_extra_whitespaces,
        ) = (False, True)
        del model.pieces[3:259]
    return PieceModel(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(texts=TEXT_LISTS)
def test_encode_and_decode_match_sentencepiece(model_pair, texts):
    model, reference = model_pair
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert model.decode(ids).to_pylist() == [
        reference.decode(seq) if seq else "" for seq in ids.to_pylist()
    ]


def test_word_cache_eviction_does_not_change_token_ids(model_pair, monkeypatch):
    (model, reference), rng = model_pair, random.Random(6)
    monkeypatch.setattr(model._from_words, "_cache_bytes", 500)
    for text in (generate_text(rng, 40) for _ in range(10)):
        assert model.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


def test_encodes_and_decodes_edge_case_rows(spark):
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, f"own{WORD_BOUNDARY_MARKER}mark")] * 2,
    ]
    encoded_df = encode_pieces(create_documents_df(spark, rows), path)
    assert as_tuples(encoded_df) == [
        (n, reference.encode(text or ""), n != 50) for n, text in rows
    ]
    assert as_tuples(decode_pieces(encoded_df, path)) == [
        (n, (text or "").replace(WORD_BOUNDARY_MARKER, " ")) for n, text in rows
    ]
    assert encode_pieces(create_documents_df(spark, []), path).isEmpty()

    edge_case_ids = [None, [1, 272, 2], [272, None, -1, 10**6], [258]]
    ids_df = create_df(spark, "doc_id long, ids array<int>", enumerate(edge_case_ids))
    assert [text for _, text in as_tuples(decode_pieces(ids_df, path))] == [
        "",
        "the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_sentence_piece_ids_on_sample_data(spark, sample_dir):
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (row["doc_id"], reference.encode(row["text"]), True)
        for row in read_rows(sample_dir, "documents")
    ]
    assert as_tuples(queries.sentence_piece_ids(spark, sample_dir)) == sorted(expected)
