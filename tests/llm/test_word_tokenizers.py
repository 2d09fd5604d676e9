"""Tests that batch encoding produces the same token IDs as encoding each word individually."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from reeltone.llm import queries
from reeltone.llm.batches import split_words
from reeltone.llm.word_tokenizers import WORDS_PER_CALL, WordTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "The",
        "ing",
        "'s",
        "</w>",
        "<|endoftext|>",
        "12",
        "...",
        "é",
        "İ",
        "\x1c",
    ]
)
TEXTS = st.lists(
    FRAGMENTS | st.characters(codec="ascii") | st.characters(codec="utf-8")
).map("".join)


@cache
def public_tokenizer():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    return tokenizer, WordTokenizer(tokenizer)


def assert_batch_matches_individual(tokenizer, batch_tokenizer, texts):
    words = split_words(pa.array(texts, pa.string())).distinct
    expected = [
        tokenizer.encode(word, add_special_tokens=False).ids
        for word in words.to_pylist()
    ]
    assert batch_tokenizer(words).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS)
@example("")
@example("é")
@example(" a ")
def test_batch_encoding_handles_arbitrary_text(text):
    assert_batch_matches_individual(*public_tokenizer(), [text])


def test_batch_encoding_handles_edge_case_words_in_multi_batch_input():
    assert_batch_matches_individual(
        *public_tokenizer(),
        [
            *EDGE_CASE_TEXTS,
            generate_text(random.Random(1), 3_000, "ta Ri on el mu sa , 7 ' é x"),
        ],
    )


def test_length_alignment_matches_word_id_alignment_for_ascii_words():
    words = pa.array([f"Word's-{number}" for number in range(2 * WORDS_PER_CALL)])
    batch_tokenizer = public_tokenizer()[1]
    assert batch_tokenizer._by_lengths(words) == batch_tokenizer._by_word_numbers(words)


@pytest.mark.parametrize("text", ["ax b", "ax ay", "ay ax", "x a"])
def test_supports_normalizer_that_changes_word_lengths(text):
    tokenizer = Tokenizer(
        models.BPE(
            {"a": 0, "b": 1, "a</w>": 2, "b</w>": 3}, [], end_of_word_suffix="</w>"
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Replace("x", ""), normalizers.Replace("y", "bb")]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert_batch_matches_individual(tokenizer, WordTokenizer(tokenizer), [text])


def test_supports_vocabulary_without_end_of_word_suffix():
    tokenizer = Tokenizer(models.WordPiece({"[UNK]": 0, "a": 1, "##b": 2}))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert_batch_matches_individual(tokenizer, WordTokenizer(tokenizer), ["abb c a"])
