"""Contextual lemmatization, which infers word classes (parts of speech) from neighbouring words.

The lexicon lists the candidate classes of each token. Unambiguous tokens serve as labelled examples,
so no separate tagged corpus is needed: counting their neighbours shows which class each word tends
to precede or follow. Ambiguous tokens are classified by naive Bayes, using their two neighbours as
features. Stop words are the most informative neighbours, so they are removed only after the
features are extracted.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.arrays import collect_ordered, is_in_list
from reeltone.functions.text import split_on_spaces
from reeltone.operators.language import Language
from reeltone.operators.lemmas import (
    ADJECTIVE,
    NOUN,
    VERB,
    WORD_CLASSES,
    build_lemma_table,
)
from reeltone.operators.lookup import Lookup
from reeltone.operators.rows import get_columns_except
from reeltone.storage import materialize

SIDES = ("before", "after")
CONTEXT_SCHEMA = "side string, neighbour string, " + ", ".join(
    f"{word_class} long" for word_class in WORD_CLASSES
)

# Word class assigned to out-of-vocabulary tokens.
UNKNOWN_CLASS = "-"

# English function words that predict the class of the next word. They multiply the odds of that
# class by CUE_ODDS, which helps when the corpus is too small to learn these patterns from.
CUE_WORDS = {
    NOUN: "a an the my your his its our their every each another of",
    VERB: "to i you he she we they who will would shall should can could may might must did",
    ADJECTIVE: "very too so quite rather more most less least",
}
CUE_ODDS = 50

# Pseudocount added to each neighbour, distributed according to the class priors, so that rare
# neighbours have little influence.
SMOOTHING = 10


class WordContexts:
    """Fitted co-occurrence counts for each word class, keyed by ``side`` and ``neighbour``."""

    def __init__(self, counts_df: DataFrame) -> None:
        self.counts = counts_df

    @classmethod
    def learned_from(
        cls, tokenized_df: DataFrame, lemma_lookup: Lookup, stop_words: Collection[str]
    ) -> WordContexts:
        """Fit by counting the neighbours of unambiguous tokens in ``processed``."""
        unambiguous_df = _in_context(tokenized_df, lemma_lookup, stop_words).filter(
            _count_candidate_lemmas() == 1
        )
        neighbours_df = unambiguous_df.unpivot(
            list(WORD_CLASSES), list(SIDES), "side", "neighbour"
        )
        class_counts = (
            F.count(word_class).alias(word_class) for word_class in WORD_CLASSES
        )
        return cls(
            materialize(neighbours_df.groupBy("side", "neighbour").agg(*class_counts))
        )

    @cached_property
    def priors(self) -> dict[str, float]:
        """The prior probability of each word class."""
        totals = self.counts.agg(
            *(F.zeroifnull(F.sum(word_class)) + 1 for word_class in WORD_CLASSES)
        ).first()
        return {
            word_class: total / sum(totals)
            for word_class, total in zip(WORD_CLASSES, totals)
        }

    @cached_property
    def shifts(self) -> list[Lookup]:
        """One lookup per side with each neighbour's contribution to the log-odds of each class."""
        return [self._shifts(side) for side in SIDES]

    def _shifts(self, side: str) -> Lookup:
        total = sum(map(F.col, WORD_CLASSES))
        rarity = f"{side}_rarity"
        columns = (
            F.log((F.col(word_class) / prior + SMOOTHING) / (total + SMOOTHING)).alias(
                f"{side}_{word_class}"
            )
            for word_class, prior in self.priors.items()
        )
        side_df = self.counts.filter(F.col("side") == side)
        return Lookup.of(
            side_df.select(
                F.col("neighbour").alias(side), (-total).alias(rarity), *columns
            ),
            side,
            rarity,
        )


def word_readings(language: Language) -> Lookup:
    """Return a lookup of known tokens with one column per word class, holding the lemma or null."""
    pivoted = (
        build_lemma_table(language)
        .groupBy("token")
        .pivot("word_class", list(WORD_CLASSES))
    )
    return Lookup.of(pivoted.agg(F.min("lemma")), "token")


def lemmatize_in_context(
    tokenized_df: DataFrame,
    lemma_lookup: Lookup,
    stop_words: Collection[str],
    contexts: WordContexts,
) -> DataFrame:
    """Remove stop words from ``processed``, lemmatize the remaining tokens, and add their ``word_classes``.

    ``n_changed`` counts tokens that differ from their lemma, and ``n_ambiguous`` counts those disambiguated
    by context. Only ambiguous tokens are joined to the neighbour lookups. The input is read twice, so it
    should be materialized, and its other columns must uniquely identify each row.
    """
    df = _in_context(tokenized_df, lemma_lookup, stop_words)
    ambiguous_df = df.filter(_count_candidate_lemmas() > 1)
    for log_odds_lookup in contexts.shifts:
        ambiguous_df = log_odds_lookup.attach_to(ambiguous_df, ["row"])
    df = ambiguous_df.unionByName(
        df.filter(_count_candidate_lemmas() <= 1).drop(*SIDES), allowMissingColumns=True
    )

    token = F.col("token")
    lemma = F.coalesce("best.lemma", "token")
    ordered_lemmas = collect_ordered(
        F.when(token.isNotNull(), F.col("position")),
        lemma=lemma,
        word_class=F.when(
            token.isNotNull(), F.coalesce("best.word_class", F.lit(UNKNOWN_CLASS))
        ),
    )
    documents_df = (
        df.withColumn("best", _select_best_lemma(contexts.priors))
        .groupBy("row")
        .agg(
            ordered_lemmas.alias("ordered"),
            F.count_if(lemma != token).alias("n_changed"),
            F.count_if(_count_candidate_lemmas() > 1).alias("n_ambiguous"),
        )
    )
    return documents_df.select(
        "row.*",
        F.array_join("ordered.lemma", " ").alias("processed"),
        F.array_join("ordered.word_class", " ").alias("word_classes"),
        "n_changed",
        "n_ambiguous",
    )


def _count_candidate_lemmas() -> Column:
    return sum(F.col(word_class).isNotNull().cast("int") for word_class in WORD_CLASSES)


def _in_context(
    tokenized_df: DataFrame, lemma_lookup: Lookup, stop_words: Collection[str]
) -> DataFrame:
    """Return non-stop-word tokens with their neighbours and candidate lemmas, keeping at least one row per text."""
    position, word = F.col("position"), F.col("word")
    row_key = F.struct(*get_columns_except(tokenized_df, "processed")).alias("row")
    tokens_df = (
        tokenized_df.select(
            row_key, split_on_spaces(F.col("processed")).alias("tokens")
        )
        .select("*", F.posexplode_outer("tokens").alias("position", "word"))
        .select(
            "row",
            position,
            F.when(~is_in_list(word, stop_words), word).alias("token"),
            F.coalesce(F.get("tokens", position - 1), F.lit("")).alias("before"),
            F.coalesce(F.get("tokens", position + 1), F.lit("")).alias("after"),
        )
        .filter((F.zeroifnull(position) == 0) | F.col("token").isNotNull())
    )
    return lemma_lookup.attach_to(tokens_df, ["row"])


def _select_best_lemma(priors: dict[str, float]) -> Column:
    """Return the most likely ``word_class`` with its ``lemma``, or null if there are no candidates."""
    candidates = []
    for word_class, prior in priors.items():
        log_odds = math.log(prior) + sum(
            F.zeroifnull(f"{side}_{word_class}") for side in SIDES
        )
        if word_class in CUE_WORDS:
            follows_cue_word = F.col("before").isin(CUE_WORDS[word_class].split())
            log_odds += F.when(follows_cue_word, math.log(CUE_ODDS)).otherwise(0.0)
        lemma = F.col(word_class)
        candidate = F.struct(
            log_odds.alias("log_odds"),
            F.lit(word_class).alias("word_class"),
            lemma.alias("lemma"),
        )
        candidates.append(F.when(lemma.isNotNull(), candidate))
    return F.greatest(*candidates)
