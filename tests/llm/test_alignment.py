"""Test tokenizer alignment against a byte-range reference built on the tokenizer libraries."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reeltone import files
from reeltone.llm import alignment, queries
from reeltone.llm.byte_tokenizers import TextEncoder, Vocabulary
from tests.helpers import as_dicts, as_tuples, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
)

TOKENIZER_PATHS = queries.get_tokenizer_path(
    queries.BYTE_TOKENIZER
), queries.get_tokenizer_path(queries.PIECE_MODEL)


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    byte_tokenizer.encode_special_tokens = True
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }
    return (
        byte_tokenizer,
        char_to_byte,
        SentencePieceProcessor(model_file=TOKENIZER_PATHS[1]),
    )


def reference_tokens(text):
    """Encode the full text with each tokenizer into (id, bytes) pairs. Both lists are empty if either is lossy."""
    if not text:
        return [], []
    byte_tokenizer, char_to_byte, sp_tokenizer = libraries()

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return (
            bytes([int(byte_match[1], 16)])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [
        (token_id, bytes(map(char_to_byte.get, byte_tokenizer.id_to_token(token_id))))
        for token_id in encoding.ids
    ]
    b = [
        (token_id, piece_to_bytes(sp_tokenizer.id_to_piece(token_id)))
        for token_id in sp_tokenizer.encode(text)
    ]
    is_lossless = all(
        b"".join(token for _, token in side) == f" {text}".encode() for side in (a, b)
    )
    return (a, b) if is_lossless else ([], [])


def reference_alignment(text):
    """Return both token id lists, each group's exclusive end positions, and the index pairs of overlapping tokens."""
    sides = reference_tokens(text)
    a_ends, b_ends = (
        {
            end: n + 1
            for n, end in enumerate(accumulate(len(token) for _, token in side))
        }
        for side in sides
    )
    byte_to_token = (
        [n for n, (_, token) in enumerate(side) for _ in token] for side in sides
    )
    ids = ([token_id for token_id, _ in side] for side in sides)
    return (
        *ids,
        [(a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())],
        sorted(set(zip(*byte_to_token))),
    )


def reference_summaries(rows):
    """Return per-row summaries and token pair counts, flagging the most frequent pairs for each ``a_id``."""
    aligned = [reference_alignment(text) for _, text in rows]
    pairs = [[(a[i], b[j]) for i, j in links] for a, b, _, links in aligned]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    summaries = []
    for (doc_id, _), (a, b, ends, links), doc_pairs in zip(rows, aligned, pairs):
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in pairwise([(0, 0), *ends])]
        text = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs)
        summaries.append(
            (
                doc_id,
                len(a),
                len(b),
                len(ends),
                len(links),
                n_best,
                sum(map(counts.get, doc_pairs)),
                text,
            )
        )
    return sort_rows(summaries), sorted(
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(22)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ▁ mark",
        "trailing  ",
        "a\xa0 \n b   c",
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    return [*enumerate(texts), (20, texts[20]), (20, "another text"), (None, "no id")]


@pytest.fixture(scope="module")
def aligned(spark, rows, tmp_path_factory):
    return alignment.align_tokenizers(
        create_documents_df(spark, rows),
        *TOKENIZER_PATHS,
        str(tmp_path_factory.mktemp("ids") / "ids"),
    )


def test_groups_and_links_match_byte_range_reference(aligned, rows):
    actual = [
        (
            doc_id,
            a,
            b,
            *(
                [tuple(pair.values()) for pair in positions]
                for positions in (ends, links)
            ),
        )
        for doc_id, a, b, ends, links in map(
            dict.values, as_dicts(aligned.alignments())
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_alignment(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("common_pairs", [0, 50, 10**6])
def test_summaries_are_independent_of_broadcast_size(
    aligned, rows, monkeypatch, common_pairs
):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    counts_df = aligned.pair_counts()
    assert (
        as_tuples(aligned.summaries(counts_df)),
        as_tuples(counts_df),
    ) == reference_summaries(rows)


def test_pairs_missing_from_counts_contribute_zero(aligned):
    summaries_df = aligned.summaries(aligned.pair_counts().limit(0))
    assert as_tuples(
        summaries_df.selectExpr("max(n_links) > 0", "max(n_best)", "max(count_sum)")
    ) == [(True, 0, 0)]


@cache
def text_encoder():
    return TextEncoder(
        [Vocabulary.of(files.read_bytes(path)) for path in TOKENIZER_PATHS]
    )


def test_encodes_per_word_unless_a_token_spans_words():
    assert all(
        Vocabulary.of(files.read_bytes(path)).stays_within_words
        for path in TOKENIZER_PATHS
    )
    multiword_vocab = Vocabulary(
        pa.array([b" a", b" a b"]),
        lambda texts: [[int(text == " a b")] for text in texts],
    )
    assert TextEncoder([multiword_vocab])(pa.array([" a b", " a", " b"]))[
        0
    ].to_pylist() == [[1], [0], []]


@settings(database=None, max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\xa0 　\x85\x1c▁é'sa1.漢", min_size=1, max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = zip(
        *(
            side.to_pylist()
            for side in text_encoder()(pa.array([f" {text}" for text in texts]))
        )
    )
    assert list(actual) == [reference_alignment(text)[:2] for text in texts]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_yields_empty_alignments(spark, tmp_path, texts):
    corpus = alignment.align_tokenizers(
        create_documents_df(spark, enumerate(texts)),
        *TOKENIZER_PATHS,
        str(tmp_path / "ids"),
    )
    assert as_tuples(corpus.summaries(corpus.pair_counts())) == [
        (n, *[0] * 6, "") for n in range(len(texts))
    ]
    assert as_tuples(corpus.alignments()) == [
        (n, [], [], [], []) for n in range(len(texts))
    ]


def test_alignment_query_matches_reference_on_sample_data(spark, sample_dir):
    summaries, _ = reference_summaries(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    )
    expected = [
        (*fields, text and hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in summaries
    ]
    assert as_tuples(queries.tokenizer_alignment(spark, sample_dir)) == expected
