"""Word-based language identification with character n-gram backoff for unseen words (Jauhiainen et al., 2016).

The model is a table of every word and n-gram seen in training. Tasks score the most frequent words, which make up
most of any text, from a bounded in-memory copy. All other words are joined to the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.batches import (
    slice_batches,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    buffers_to_strings,
)
from reeltone.llm.frames import lookup_join, select_most_frequent, materialize_parquet
from reeltone.storage import (
    join_path,
    materialize,
    new_run_folder,
    releasing_shuffles,
    scratch_folder,
)

UNDETERMINED = "und"
WHOLE_WORD = 0

# N-gram sizes, grouped by join round. Few words remain unmatched after the first round.
GRAM_ROUNDS = ((5,), (4, 3, 2, 1))

# A gain is a feature's log frequency in a language minus that of an unseen feature. Unseen features are treated as
# this many times rarer than the rarest feature of their size. Integer units make sums independent of order.
UNSEEN_RARITY = 4.0
GAIN_UNITS = 2**20

# Limits on each task's in-memory copy of the model: the number of gains, and the word length in bytes.
COMMON_GAINS = 2**21
COMMON_WORD_BYTES = 32


class LanguageModel(NamedTuple):
    """The sorted training languages, and a persisted table of ``gains`` keyed by ``size`` and ``feature``."""

    languages: list[str]
    features: DataFrame


def train_languages(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    path: str | None = None,
) -> LanguageModel:
    """Train a model on the word and character n-gram counts of all labeled texts, and write it to a new ``path``.

    Words are lowercased runs of letters, padded with a space on each side for n-gram extraction. Rows with a null
    text or language are ignored, and duplicate rows are counted each time.
    """
    path = path or new_run_folder(documents.sparkSession, "language-model")
    texts = documents.select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text")
    ).dropna()

    def aggregate_counts(source: DataFrame, count_fn: partial, name: str) -> DataFrame:
        counts = source.mapInArrow(
            count_fn, "language string, size long, feature string, uses long"
        )
        totals = counts.groupBy("language", "size", "feature").agg(
            F.sum("uses").alias("uses")
        )
        return materialize_parquet(totals, join_path(folder, name))

    with releasing_shuffles(documents.sparkSession), scratch_folder(
        documents.sparkSession
    ) as folder:
        word_counts = aggregate_counts(texts, _count_words, "words")
        counts = word_counts.union(
            aggregate_counts(word_counts, _count_ngrams, "grams")
        )
        languages = sorted(
            row.language for row in word_counts.select("language").distinct().collect()
        )
        totals = counts.groupBy("language", "size").agg(
            F.sum("uses").alias("total"), F.min("uses").alias("least")
        )
        unseen_frequency = (
            F.min(F.col("least") / F.col("total")).over(Window.partitionBy("size"))
            / UNSEEN_RARITY
        )
        unseen_counts = totals.select(
            "language", "size", (unseen_frequency * F.col("total")).alias("unseen_uses")
        )
        gain = F.struct(
            (
                F.array_position(
                    F.lit(languages).cast("array<string>"), F.col("language")
                )
                - 1
            ).alias("language"),
            F.round(GAIN_UNITS * F.log(F.col("uses") / F.col("unseen_uses")))
            .cast("long")
            .alias("gain"),
        )
        features = lookup_join(
            counts, unseen_counts, ["language", "size"], "feature"
        ).groupBy("size", "feature")
        features = features.agg(
            F.sum("uses").alias("n"), F.collect_list(gain).alias("gains")
        )
        return LanguageModel(languages, materialize_parquet(features, path))


def predict_languages(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``lang_pred`` and ``score`` for each id, based only on that document's full text.

    A known word contributes its log frequency in each language. An unknown word contributes the mean over its
    known n-grams of the largest size with a match. Ties are broken alphabetically by language.

    ``score`` is the predicted language's probability given the mean gain per word, smoothed with one neutral word.
    It is lower for mixed-language, garbled and very short texts, and length alone does not push it to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Rows with
    a null id are dropped, and rows that share an id are treated as one document. Empty input gives an empty result.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    with releasing_shuffles(documents.sparkSession), scratch_folder(
        documents.sparkSession
    ) as folder:
        return materialize(
            _compute_predictions(texts, model, folder)
        ).withColumnRenamed("id", id_column)


def _compute_predictions(
    texts: DataFrame, model: LanguageModel, folder: str
) -> DataFrame:
    words = model.features.filter(F.col("size") == WHOLE_WORD)
    score_common = partial(
        _score_common_words, *_collect_common_words(words, len(model.languages))
    )
    schema = "feature string, owners array<long>, sums array<long>, n_words long"
    partial_scores = materialize_parquet(
        texts.dropna(subset="id").mapInArrow(score_common, schema),
        join_path(folder, "partly"),
    )
    rare_postings = partial_scores.dropna(subset="feature")
    word_gains = words.select("feature", "gains")
    unknown_words = (
        rare_postings.select("feature")
        .distinct()
        .join(word_gains, "feature", "left_anti")
    )
    for sizes in GRAM_ROUNDS:
        unknown_words = materialize_parquet(
            unknown_words, join_path(folder, f"unknown-{sizes[0]}")
        )
        backoff_gains = materialize_parquet(
            _score_words_by_ngrams(unknown_words, model.features, sizes),
            join_path(folder, f"guessed-{sizes[0]}"),
        )
        word_gains = word_gains.union(backoff_gains)
        unknown_words = unknown_words.join(backoff_gains, "feature", "left_anti")

    common_scores = partial_scores.filter(F.isnull("feature")).select(
        F.explode("owners"), F.posexplode_outer("sums"), "n_words"
    )
    rare_scores = rare_postings.join(word_gains, "feature").select(
        F.explode("owners").alias("id"), F.inline("gains")
    )
    totals = (
        rare_scores.withColumn("n_words", F.lit(0))
        .union(common_scores)
        .groupBy("id", "language")
    )
    totals = totals.agg(
        (-F.sum("gain") / GAIN_UNITS / (F.sum("n_words") + 1)).alias("cost")
    )
    candidates = F.sort_array(F.collect_list(F.struct("cost", "language")))
    ranked = totals.groupBy("id").agg(candidates.alias("ranked"))
    best = F.col("ranked")[0]
    best_language = F.get(
        F.lit(model.languages).cast("array<string>"), best["language"].cast("int")
    )
    normalizer = F.aggregate(
        "ranked",
        F.lit(0.0),
        lambda acc, candidate: acc + F.exp(best["cost"] - candidate["cost"]),
    )
    return ranked.select(
        "id",
        F.coalesce(best_language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(1 / normalizer, F.lit(0.0)).alias("score"),
    )


def _collect_common_words(
    words: DataFrame, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the most frequent words, and their gains as a language-by-word matrix."""
    short_words = words.filter(F.octet_length("feature") <= COMMON_WORD_BYTES).select(
        "feature", "n", "gains"
    )
    common = select_most_frequent(
        short_words, COMMON_GAINS // max(1, n_languages)
    ).toArrow()
    gain_lists = common["gains"].combine_chunks()
    matrix = np.zeros((n_languages, len(common)), np.int32)
    languages, gains = (field.to_numpy() for field in gain_lists.flatten().flatten())
    matrix[languages, gain_lists.value_parent_indices().to_numpy()] = gains
    return common["feature"].combine_chunks(), matrix


def _score_words_by_ngrams(
    words: DataFrame, features: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return each word's mean ``gains`` over its known n-grams, using the largest of ``sizes`` with a match."""
    keyed_words = words.withColumn("word", F.xxhash64("feature"))
    postings = keyed_words.mapInArrow(
        partial(_build_ngram_postings, sizes),
        "feature string, owners array<long>, size long",
    )
    matched = postings.join(
        features.filter(F.col("size").isin(*sizes)), ["size", "feature"]
    )
    entries = matched.select(
        "size",
        F.explode("owners").alias("word"),
        F.posexplode("gains").alias("place", "entry"),
    )
    by_language = entries.groupBy("word", "size", "entry.language").agg(
        F.sum("entry.gain").alias("gain"),
        F.count_if(F.col("place") == 0).alias("n_grams"),
    )

    def compute_mean_gain(total: Column) -> Column:
        return total.withField(
            "gain", F.round(total["gain"] / F.col("n_grams")).cast("long")
        )

    by_size = by_language.groupBy("word", "size").agg(
        F.collect_list(F.struct("language", "gain")).alias("gains"),
        F.sum("n_grams").alias("n_grams"),
    )
    word_gains = by_size.groupBy("word").agg(
        F.max_by(F.transform("gains", compute_mean_gain), "size").alias("gains")
    )
    return keyed_words.join(word_gains, "word").select("feature", "gains")


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words in the tokens, and the index of each word's source token."""
    segments = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\p{L}\p{M}]+")
    has_letter = pc.match_substring_regex(segments.flatten(), r"\p{L}")
    return (
        segments.flatten().filter(has_letter),
        segments.value_parent_indices().filter(has_letter).to_numpy(),
    )


def _extract_char_ngrams(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the words in order, and the index of each n-gram's source word."""
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    ngrams_per_word = (np.diff(word_starts) - size + 1).clip(min=0)
    starts = concat_ranges(word_starts[:-1], ngrams_per_word)
    # N-grams that start ``size`` characters apart do not overlap, so each such series just slices the byte buffer.
    series = [
        buffers_to_strings(data, np.append(char_offsets[shift::size], len(data)))
        for shift in range(size)
    ]
    indices = (
        lengths_to_offsets([len(ngrams) for ngrams in series])[starts % size]
        + starts // size
    )
    return pa.concat_arrays(series).take(indices), np.repeat(
        np.arange(len(words)), ngrams_per_word
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language, batch.filter(pc.equal(batch["language"], language))


def _sum_feature_counts(
    language: pa.Scalar, size: int, features: pa.Array, uses: np.ndarray
) -> pa.RecordBatch:
    encoded = features.dictionary_encode()
    counts = np.bincount(encoded.indices, uses).astype(np.int64)
    labels = {
        "language": pa.repeat(language, len(counts)),
        "size": np.full(len(counts), size),
    }
    return pa.record_batch({**labels, "feature": encoded.dictionary, "uses": counts})


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language, rows in _group_by_language(batch):
            tokens = split_words(rows["text"])
            words, token_indices = _extract_words(tokens.distinct)
            yield _sum_feature_counts(
                language, WHOLE_WORD, words, np.bincount(tokens.uses)[token_indices]
            )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "feature"):
        for language, rows in _group_by_language(batch):
            for size in sum(GRAM_ROUNDS, ()):
                ngrams, word_indices = _extract_char_ngrams(rows["feature"], size)
                yield _sum_feature_counts(
                    language, size, ngrams, rows["uses"].to_numpy()[word_indices]
                )


def _build_postings(features: pa.Array, owners: np.ndarray) -> pa.RecordBatch:
    """Build one posting list per distinct feature, with the source id of every occurrence, to avoid hot join keys."""
    encoded = features.dictionary_encode()
    posting_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(encoded.indices)),
        owners[np.argsort(encoded.indices)],
    )
    return pa.record_batch({"feature": encoded.dictionary, "owners": posting_lists})


def _build_ngram_postings(
    sizes: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "feature"):
        for size in sizes:
            ngrams, word_indices = _extract_char_ngrams(batch["feature"], size)
            postings = _build_postings(ngrams, batch["word"].to_numpy()[word_indices])
            yield postings.append_column("size", pa.repeat(size, len(postings)))


def _score_common_words(
    common: pa.Array, gains: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``n_words`` and per-language ``sums`` (null if it has no words), then rare-word postings."""
    for batch in slice_batches(batches):
        doc_ids = batch["id"].to_numpy()
        tokens = split_words(batch["text"])
        (words, token_indices), row_indices = (
            _extract_words(tokens.distinct),
            tokens.text_numbers(),
        )
        vocab_indices = pc.index_in(words, common).fill_null(-1).to_numpy()
        sum_by_token = partial(np.bincount, minlength=len(tokens.distinct))

        gain_sums = np.zeros((len(doc_ids), len(gains)), np.int64)
        for language, language_gains in enumerate(gains):
            token_gains = sum_by_token(
                token_indices[vocab_indices >= 0],
                language_gains[vocab_indices[vocab_indices >= 0]],
            )
            gain_sums[:, language] = np.bincount(
                row_indices, token_gains[tokens.uses], len(doc_ids)
            )
        n_words = np.bincount(
            row_indices, sum_by_token(token_indices)[tokens.uses], len(doc_ids)
        ).astype(np.int64)
        offsets = np.arange(len(doc_ids) + 1)
        gain_lists = pa.ListArray.from_arrays(
            offsets * len(gains), gain_sums.ravel(), mask=pa.array(n_words == 0)
        )
        null_features = pa.nulls(len(doc_ids), words.type)
        id_lists = pa.ListArray.from_arrays(offsets, doc_ids)
        yield pa.record_batch(
            {
                "feature": null_features,
                "owners": id_lists,
                "sums": gain_lists,
                "n_words": n_words,
            }
        )

        n_rare = sum_by_token(token_indices[vocab_indices < 0])
        rare_positions = np.flatnonzero(n_rare[tokens.uses])
        starts = lengths_to_offsets(n_rare)[tokens.uses[rare_positions]]
        lengths = n_rare[tokens.uses[rare_positions]]
        postings = _build_postings(
            words.filter(vocab_indices < 0).take(concat_ranges(starts, lengths)),
            np.repeat(doc_ids[row_indices[rare_positions]], lengths),
        )
        postings = postings.append_column(
            "sums", pa.nulls(len(postings), gain_lists.type)
        )
        yield postings.append_column("n_words", pa.nulls(len(postings), pa.int64()))
