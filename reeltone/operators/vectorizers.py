"""Sparse feature extraction for cleaned text: term counts, TF-IDF, bigrams and feature hashing.

A corpus goes through three stages:

* *cleaned*: one row per document, with its text in ``processed``;
* *analyzed*: one row per document, with its sorted ``terms``;
* *cells* (one row per document and term) or *vectors* (one row per document).

MLlib's ``CountVectorizer`` and ``IDF`` index terms differently and omit the ``+ 1`` from the
inverse document frequency, so vocabularies are plain DataFrames here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.functions.arrays import array_remove_all
from reeltone.functions.hashing import hash_buckets
from reeltone.operators.lookup import Lookup
from reeltone.operators.ranking import get_most_frequent, with_sorted_row_numbers
from reeltone.operators.row_vectors import Weighting, encode
from reeltone.operators.rows import get_columns_except
from reeltone.storage import materialize_with_totals

# Vocabularies capped at or below this size are indexed in a single task; others use a range sort.
MAX_TERMS_IN_ONE_TASK = 1_000_000

# Sentinel that is never a real term. Adding it once per text counts texts and terms in the same pass.
EVERY_TEXT = ""


@dataclass(frozen=True)
class Vectorizer:
    """Tokenizes cleaned text into terms and weights them.

    ``max_features`` limits the vocabulary to the most frequent terms. With ``hashed`` it is the number
    of buckets, and terms are identified only by bucket. ``stop_words`` is a second stop word list,
    applied before bigrams are built.
    """

    use_idf: bool = False
    sublinear: bool = False
    unit_length: bool = False
    pairs: bool = False
    hashed: bool = False
    max_features: int | None = None
    stop_words: frozenset[str] = frozenset()

    def terms(self, processed: Column) -> Column:
        """Return the terms of a cleaned text, including duplicates."""
        tokens = array_remove_all(
            text.words(F.coalesce(processed, F.lit(""))), self.stop_words
        )
        if self.pairs:
            tokens = text.build_unigrams_and_bigrams(tokens)
        return hash_buckets(tokens, self.max_features) if self.hashed else tokens

    def analyze(self, cleaned_df: DataFrame) -> DataFrame:
        """Replace ``processed`` with the sorted array ``terms``."""
        terms = F.sort_array(self.terms(F.col("processed")))
        return cleaned_df.select(
            *get_columns_except(cleaned_df, "processed"), terms.alias("terms")
        )

    def raw_weight(self, occurrences: Column, idf: Column) -> Column:
        """Return a term's weight within one document, before any L2 normalization."""
        frequency = (
            1 + F.log(occurrences) if self.sublinear else occurrences.cast("double")
        )
        return frequency * idf if self.use_idf else frequency

    def weight(self, occurrences: Column, idf: Column, id_column: str) -> Column:
        """Return a term's final weight, given one row per document and in-vocabulary term."""
        raw_weight = self.raw_weight(occurrences, idf)
        if not self.unit_length:
            return raw_weight
        return F.try_divide(
            raw_weight,
            F.sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(id_column))),
        )

    def as_tfidf(self) -> Vectorizer:
        """Return a copy that produces L2-normalized TF-IDF vectors over the same terms."""
        return replace(self, use_idf=True, unit_length=True)

    def fit(self, analyzed_df: DataFrame, n_docs: int) -> Features:
        """Fit the vocabulary on analyzed documents. ``n_docs`` includes documents with no terms."""
        return self.fit_statistics(compute_term_statistics(analyzed_df), n_docs)

    def fit_statistics(self, stats_df: DataFrame, n_docs: int) -> Features:
        """Like :meth:`fit`, given the output of :func:`compute_term_statistics`."""
        if self.hashed:
            return Features(
                self, _build_hash_vocabulary(stats_df.sparkSession, self.max_features)
            )
        indexed_df = self._numbered(stats_df)
        vocab_df = indexed_df.withColumn(
            "idf", smoothed_idf(F.col("n_docs"), F.lit(n_docs))
        )
        return Features(self, Lookup.of(vocab_df, "term", rarity="idf"))

    def fit_cleaned(self, cleaned_df: DataFrame) -> tuple[Features, DataFrame]:
        """Fit on cleaned documents, and also return the analyzed rows for encoding without recleaning."""
        if self.hashed:
            return Features(
                self, _build_hash_vocabulary(cleaned_df.sparkSession, self.max_features)
            ), self.analyze(cleaned_df)
        analyzed_df, (n_docs,) = materialize_with_totals(
            self.analyze(cleaned_df), F.count("*")
        )
        return self.fit(analyzed_df, n_docs), analyzed_df

    def _numbered(self, stats_df: DataFrame) -> DataFrame:
        """Apply ``max_features`` and assign zero-based term indices in code-point order."""
        limit = self.max_features
        vocab_df = (
            stats_df
            if limit is None
            else get_most_frequent(stats_df, "term", "occurrences", limit)
        )
        if limit is not None and limit <= MAX_TERMS_IN_ONE_TASK:
            vocab_df = vocab_df.withColumn(
                "term_index", F.row_number().over(Window.orderBy("term")) - 1
            )
        else:
            vocab_df = with_sorted_row_numbers(
                vocab_df, [F.col("term")], "term_index", start=0
            )
        return vocab_df.select("term", "term_index", "occurrences", "n_docs")


VECTORIZERS = {
    "count": Vectorizer(max_features=5_000),
    "tfidf": Vectorizer(max_features=5_000).as_tfidf(),
    "hashed": Vectorizer(max_features=5_000, hashed=True, unit_length=True),
    "ngram_count": Vectorizer(max_features=5_000, pairs=True),
    "ngram_tfidf": Vectorizer(max_features=5_000, pairs=True).as_tfidf(),
    "sublinear_tfidf": Vectorizer(max_features=50_000, sublinear=True).as_tfidf(),
}


def get_vectorizer(name: str) -> Vectorizer:
    """Return a built-in vectorizer by name, or raise ``ValueError`` listing the valid names."""
    if name not in VECTORIZERS:
        raise ValueError(
            f"Unknown vectorizer {name!r}; choose one of {sorted(VECTORIZERS)}."
        )
    return VECTORIZERS[name]


@dataclass(frozen=True)
class Features:
    """A vectorizer with its fitted vocabulary of ``term``, ``term_index`` and ``idf``."""

    vectorizer: Vectorizer
    vocabulary: Lookup

    @property
    def n_features(self) -> int:
        """The number of columns in the feature matrix."""
        return self.vocabulary.n_rows

    def first_terms(self, n_terms: int = 10) -> list[str] | None:
        """Return the first feature names, or None for hash buckets, which have no names."""
        if self.vectorizer.hashed:
            return None
        first_terms_df = self.vocabulary.table.orderBy("term_index").limit(n_terms)
        return [row.term for row in first_terms_df.collect()]

    def cells(self, analyzed_df: DataFrame, id_column: str = "review_id") -> DataFrame:
        """Return the non-zero matrix entries: ``term``, ``term_index``, ``occurrences`` and ``weight``.

        Out-of-vocabulary terms are dropped before normalization. Documents are repartitioned by id
        before their terms are exploded, and only if normalization is required.
        """
        documents_df = (
            analyzed_df.repartition(id_column)
            if self.vectorizer.unit_length
            else analyzed_df
        )
        weight = self.vectorizer.weight(F.col("occurrences"), F.col("idf"), id_column)
        return (
            self._looked_up(documents_df, id_column, "inner")
            .withColumn("weight", weight)
            .drop("idf")
        )

    def vectors(
        self, analyzed_df: DataFrame, id_column: str = "review_id"
    ) -> DataFrame:
        """Replace ``terms`` with the arrays ``indices`` and ``weights``, which may be empty.

        The join and ``id_column`` are only needed when the vocabulary is too large to broadcast.
        """
        vectorizer = self.vectorizer
        if vectorizer.hashed or self.vocabulary.is_small:
            weighting = Weighting(
                vectorizer.sublinear, vectorizer.use_idf, vectorizer.unit_length
            )
            return encode(
                analyzed_df,
                None if vectorizer.hashed else self.vocabulary.table,
                weighting,
            )
        passthrough_cols = get_columns_except(analyzed_df, "terms")
        weight = self.vectorizer.raw_weight(F.col("occurrences"), F.col("idf"))
        vectors_df = (
            self._looked_up(analyzed_df, id_column, "left")
            .withColumn("weight", F.when(F.col("term_index").isNotNull(), weight))
            .groupBy(*passthrough_cols)
            .agg(
                F.collect_list("term_index").alias("indices"),
                F.collect_list("weight").alias("weights"),
                F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
            )
        )
        if self.vectorizer.unit_length:
            normalized_weights = F.transform("weights", lambda x: x / F.col("length"))
            vectors_df = vectors_df.withColumn("weights", normalized_weights)
        return vectors_df.drop("length")

    def _looked_up(self, analyzed_df: DataFrame, id_column: str, how: str) -> DataFrame:
        """Add ``term_index`` and ``idf`` to :func:`count_terms` output. Hashed features need no join."""
        counts_df = count_terms(analyzed_df)
        if not self.vectorizer.hashed:
            return self.vocabulary.select("term_index", "idf").attach_to(
                counts_df, [id_column], how
            )
        buckets_df = (
            counts_df if how == "left" else counts_df.filter(F.col("occurrences") > 0)
        )
        return buckets_df.withColumns({"term_index": F.col("term"), "idf": F.lit(1.0)})


def _build_hash_vocabulary(spark: SparkSession, n_buckets: int) -> Lookup:
    """Return an identity vocabulary that uses each hash bucket as both term and index."""
    buckets_df = spark.range(n_buckets).selectExpr(
        "int(id) AS term", "int(id) AS term_index", "1D AS idf"
    )
    return Lookup.of(buckets_df, "term")


def count_terms(analyzed_df: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term`` with its ``occurrences``.

    The terms are sorted, so run-length encoding within the row counts them without an aggregation.
    A document with no terms keeps one row, with both new columns null.
    """
    run_starts = "array_remove(transform(terms, (term, i) -> if(term <=> get(terms, i - 1), -1, i)), -1)"
    return (
        analyzed_df.selectExpr("*", f"{run_starts} AS _starts")
        .selectExpr("*", "posexplode_outer(_starts) AS (_run, _start)")
        .selectExpr(
            "* EXCEPT (terms, _starts, _run, _start)",
            "get(terms, _start) AS term",
            "bigint(coalesce(get(_starts, _run + 1), size(terms)) - _start) AS occurrences",
        )
    )


def compute_term_statistics(
    analyzed_df: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``occurrences``, ``n_docs`` and any ``extra_aggs`` per group and ``term``."""
    is_duplicate = F.col("term").eqNullSafe(F.get("terms", F.col("_position") - 1))
    return (
        analyzed_df.select("*", F.posexplode_outer("terms").alias("_position", "term"))
        .groupBy(*by, "term")
        .agg(
            F.count("term").alias("occurrences"),
            F.count_if(~is_duplicate).alias("n_docs"),
            *extra_aggs,
        )
        .filter(F.col("occurrences") > 0)
    )


def smoothed_idf(n_docs: Column, n_corpus_docs: Column) -> Column:
    """Return the IDF, smoothed as if one extra document contained every term. Always at least 1."""
    return F.log((1 + n_corpus_docs) / (1 + n_docs)) + 1


def ngram_size(term: Column) -> Column:
    """Return 2 for a bigram and 1 for a unigram."""
    return F.when(term.contains(" "), 2).otherwise(1)
