"""Tests for text cleaning, stemming, lemmatization and hashing."""

import itertools
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltone.functions import text
from reeltone.functions.hashing import murmur3
from reeltone.functions.stemming import porter_stems
from reeltone.operators import lookup
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.language import Language
from reeltone.operators.lookup import Lookup
from reeltone.queries import cleaning
from reeltone.sources.tables import Tables
from tests import awkward_tables, brute_force
from tests.helpers import (
    apply_column_function,
    as_dicts,
    as_tuples,
    assert_same_rows,
    create_df,
)

# Synthetic fragments that combine into edge cases: malformed tags, unusual whitespace, quotes and contractions.
FRAGMENTS = [
    *"<>/ \t\n!?'-“’Σİ\x1f\x85\xa0😀",
    "<br />",
    "br",
    "cannot",
    "Gonna",
    "the",
    "films",
    "good",
]
MESSY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
MESSY_TEXTS = st.lists(MESSY_TEXT, min_size=30, max_size=60)


def clean_texts(spark, method, texts, language=Language()):
    reviews_df = create_df(spark, "review_id long, review string", enumerate(texts))
    return [
        processed
        for _, processed in as_tuples(Cleaner.named(method, language).clean(reviews_df))
    ]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        (
            "basic",
            ["great loved", "bad really", "2 4", "fine acting", "wait gon na love"],
        ),
        (
            "preserve_exclamations",
            [
                "great ! br br loved",
                "? ! badbr really",
                "2 3 5 4",
                "ifinei acting",
                "wait gon na love",
            ],
        ),
        (
            "simple",
            [
                "great loved",
                "bad really",
                "2 3 5 4",
                "ifinei acting",
                "cannot wait gonna love",
            ],
        ),
        (
            "exploratory",
            [
                "great filmbr loved",
                "badbr really",
                "2 3 5 4",
                "ifinei acting",
                "cannot wait gonna love",
            ],
        ),
        ("stem", ["great love", "bad realli", "2 4", "fine act", "wait gon na love"]),
    ],
)
def test_cleaners_on_known_examples(spark, method, expected):
    texts = [
        "A GREAT film!<br /><br />Loved it.",
        "Why?! So bad<br />really",
        "2 < 3 but 5 > 4",
        "<i>fine</i>\nacting",
        "cannot wait, gonna love it",
        "The movie, the FILM.",
        None,
    ]
    assert clean_texts(spark, method, texts) == [*expected, "", ""]


@pytest.mark.parametrize("method", ["basic", "stem", "simple", "preserve_exclamations"])
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=MESSY_TEXTS)
def test_cleaners_match_brute_force_on_messy_text(spark, tables, method, texts):
    corpus = brute_force.Corpus(tables.folder)
    expected = [" ".join(corpus.clean(raw, method)) for raw in texts]
    assert clean_texts(spark, method, texts, tables.language) == expected


def test_contractions_are_split_before_stop_word_removal(spark):
    def drop_stop_words(text_col):
        return text.remove_stop_words(
            text_col, {"gonna", "can", "not", "me"}, text.CONTRACTIONS
        )

    assert apply_column_function(
        spark, drop_stop_words, ["gonna cannot  gimme gimmee"]
    ) == ["gon na gim gimmee"]


def test_whitespace_matches_python_isspace(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode // 17)
        if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [f"a{char}b" for char in characters]
    tokens = apply_column_function(
        spark, lambda raw: text.split_on_spaces(text.normalize_whitespace(raw)), texts
    )
    counts = apply_column_function(spark, text.word_count, texts)
    assert (
        list(map(len, tokens)) == counts == [1 + char.isspace() for char in characters]
    )


def test_unmatched_bracket_is_stripped_through_next_br_tag(spark):
    assert apply_column_function(
        spark, text.strip_tags, ["1 < 2<br />3 > 2", "1<br />3 > 2", None]
    ) == [
        "1  3 > 2",
        "1 3 > 2",
        None,
    ]


def test_unmatched_brackets_do_not_make_tag_stripping_quadratic(spark):
    assert apply_column_function(spark, text.strip_tags, ["<b>" + "<" * 2_000_000]) == [
        " " + "<" * 2_000_000
    ]


@pytest.mark.parametrize("method", ["stem", "lemma", "simple"])
def test_very_long_texts_and_words_are_cleaned_without_truncation(
    spark, tables, method
):
    texts = [
        "“Stories” cannot\N{NO-BREAK SPACE}end.<br />" * 50_000,
        "映é" * 200_000 + "s",
    ]
    corpus = brute_force.Corpus(tables.folder)
    expected = [" ".join(corpus.clean(raw, method)) for raw in texts]
    assert list(
        map(str.__eq__, clean_texts(spark, method, texts, tables.language), expected)
    ) == [True, True]


def test_unknown_cleaner_and_missing_lexicon_raise_errors(spark):
    with pytest.raises(ValueError, match="Unknown cleaner 'fancy'"):
        Cleaner.named("fancy", Language())
    with pytest.raises(ValueError, match="lexicon_lemmas"):
        clean_texts(spark, "lemma", ["stories"])


def test_stems_match_published_examples(spark):
    words = "caresses ponies ties hopping falling filing agreed happy sky generalizations controlling"
    stems = "caress poni tie hop fall file agre happi sky gener control"
    exceptions = [
        "dying dying skies news innings exceed is",
        "die die sky news inning exceed is",
    ]
    assert apply_column_function(spark, porter_stems, [words, exceptions[0], ""]) == [
        stems,
        exceptions[1],
        "",
    ]


def test_stems_match_brute_force_on_every_pair_of_suffixes(spark):
    rules = brute_force.STEP_2 + brute_force.STEP_3 + brute_force.STEP_4
    suffixes = sorted(
        {"", *"s ss sses ies ied eed ed ing y ly e ll at bl iz".split(), *dict(rules)}
    )
    bases = [
        "",
        "a",
        "y",
        "t",
        "by",
        "ow",
        "hop",
        "hopp",
        "say",
        "byy",
        "fizz",
        "conv",
        "relat",
        "é",
        "a😀😀",
    ]
    words = {
        "".join(parts) for parts in itertools.product(bases, suffixes, suffixes)
    } - {""}
    rng = random.Random(1)
    words |= {
        "".join(rng.choices("aeiysdltng", k=rng.randint(1, 8))) for _ in range(30_000)
    }
    sorted_words = sorted(words | set(brute_force.STEM_EXCEPTIONS))
    texts = [
        " ".join(sorted_words[start : start + 100])
        for start in range(0, len(sorted_words), 100)
    ]
    stems = " ".join(apply_column_function(spark, porter_stems, texts)).split(" ")
    assert dict(zip(sorted_words, stems)) == {
        word: brute_force.stem(word) for word in sorted_words
    }


def test_stem_corpus(spark, data_dir, corpus):
    expected = [
        {
            "review_id": row["review_id"],
            "processed": " ".join(corpus.clean(row["review"], "stem")),
        }
        for row in corpus.table("train_reviews")
    ]
    assert_same_rows(as_dicts(cleaning.stem_corpus(spark, data_dir)), expected)


def test_lemmatization_on_known_examples(spark, tables):
    texts = ["stories ran loved zzz", "axes churches wolves better"]
    noun_lemmas = ["story ran loved zzz", "axis churches wolf better"]
    assert clean_texts(spark, "noun_lemma", texts, tables.language) == noun_lemmas
    pos_lemmas = ["story run love zzz", "axis churches wolf good"]
    assert clean_texts(spark, "lemma", texts, tables.language) == pos_lemmas


def test_compare_normalizers(spark, data_dir, corpus):
    token_counts = Counter(
        token
        for row in corpus.distinct
        for token in corpus.clean(row["review"], "simple")
    )
    forms = [
        (token, n, brute_force.stem(token), corpus.lemma(token, "n"))
        for token, n in token_counts.items()
    ]
    expected = sorted((*form, form[2] == form[3]) for form in forms)
    assert as_tuples(cleaning.compare_normalizers(spark, data_dir)) == expected


def test_compare_cleaners(spark, data_dir, corpus, tmp_path):
    expected = []
    for dataset, rows in (
        ("test", corpus.table("test_reviews")),
        ("train", corpus.distinct),
    ):
        for method in ("basic", "lemma", "preserve_exclamations", "stem"):
            token_lists = [corpus.clean(row["review"], method) for row in rows]
            tokens = list(itertools.chain(*token_lists))
            expected.append(
                (
                    dataset,
                    method,
                    len(rows),
                    token_lists.count([]),
                    len(tokens),
                    len(set(tokens)),
                )
            )
    assert (
        as_tuples(cleaning.compare_cleaners(spark, data_dir, str(tmp_path))) == expected
    )
    counts_df = (
        spark.read.parquet(f"{tmp_path}/processed").groupBy("dataset", "method").count()
    )
    assert as_tuples(counts_df) == [row[:3] for row in expected]


def test_supports_large_stop_word_list(spark, tmp_path):
    folder = awkward_tables.write(
        tmp_path, stop_words=[(f"w{n}", "english") for n in range(100_001)]
    )
    reviews_df = create_df(spark, "review string", [("w0 w100000 w100001",)])
    assert as_tuples(
        Cleaner.named("basic", Tables(spark, folder).language).clean(reviews_df)
    ) == [("w100001",)]


@pytest.mark.parametrize("max_bytes", [2**20, 0])
def test_contextual_lemmatization_disambiguates_homographs(
    spark, tmp_path, monkeypatch, max_bytes
):
    attach, join_inputs = Lookup.attach_to, {}
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(
        Lookup,
        "attach_to",
        lambda *args: join_inputs.update({args[0].key: args[1]}) or attach(*args),
    )
    lexicon = [
        ("saw", "n"),
        ("see", "v"),
        ("meeting", "n"),
        ("meet", "v"),
        ("door", "n"),
        ("sing", "v"),
    ]
    folder = awkward_tables.write(
        tmp_path, lexicon_lemmas=lexicon, irregular_forms=[("saw", "v", "see")]
    )
    # The made-up words "zog" and "blee" precede nouns and verbs respectively; this must be learned from the corpus.
    texts = [
        "I saw the saw",
        "zog meeting, blee meeting",
        None,
        *["zog door", "blee sing"] * 20,
    ]
    reviews_df = create_df(spark, "review_id long, review string", enumerate(texts))
    cleaner = Cleaner.named("lemma_in_context", Tables(spark, folder).language)
    result = as_tuples(cleaner.fit_and_clean(reviews_df, count_changes=True)[1])
    assert join_inputs["before"].count() == join_inputs["after"].count() == 4
    assert result[:3] == [
        (0, "see saw", "v n", 1, 2),
        (1, "zog meeting blee meet", "- n - v", 1, 2),
        (2, "", "", 0, 0),
    ]


def test_contextual_lemmas_are_consistent_with_pos_tags(spark, data_dir, corpus):
    results = {
        row["review_id"]: row
        for row in as_dicts(cleaning.lemmatize_in_context(spark, data_dir))
    }
    assert len(results) == len(corpus.table("train_reviews"))
    for row in corpus.table("train_reviews"):
        result = results[row["review_id"]]
        tokens = corpus.clean(row["review"])
        tagged_tokens = zip(tokens, result["word_classes"].split(), strict=True)
        lemmas = [
            token if pos == "-" else corpus.lemma(token, pos)
            for token, pos in tagged_tokens
        ]
        assert result["processed"] == " ".join(lemmas)
        assert result["n_changed"] == sum(map(str.__ne__, tokens, lemmas))


def test_murmur3_matches_published_test_vectors():
    phrases = ["", "foo", "hello", "The quick brown fox jumps over the lazy dog"]
    assert murmur3(pa.array(phrases)).tolist() == [
        0,
        -156908512,
        0x248BFA47,
        0x2E4FF723,
    ]


@settings(database=None, derandomize=True)
@given(st.lists(st.text(max_size=40)))
def test_murmur3_matches_brute_force(strings):
    sliced = pa.array(["skipped", *strings], pa.string())[1:]
    assert murmur3(sliced).tolist() == list(map(brute_force.murmur3, strings))
