"""Configurable text cleaners that convert raw text to space-separated tokens."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.functions.arrays import is_in_list
from reeltone.functions.stemming import porter_stems
from reeltone.operators.context_lemmas import (
    CONTEXT_SCHEMA,
    WordContexts,
    lemmatize_in_context,
    word_readings,
)
from reeltone.operators.language import Language
from reeltone.operators.lemmas import lemmatize, noun_lemmas, tagged_lemmas
from reeltone.operators.lookup import Lookup, can_broadcast
from reeltone.operators.row_lemmas import (
    Lemmatizer,
    build_context_lemmatizer,
    build_lemmatizer,
)
from reeltone.operators.rows import (
    get_columns_except,
    require_columns,
    with_generator_column,
)
from reeltone.session import built_once, create_local_df
from reeltone.storage import materialize

# Words that appear in nearly every film review, and the token left over from a line-break tag.
DOMAIN_STOP_WORDS = ("film", "movie")
LINE_BREAK_WORD = "br"


@dataclass(frozen=True)
class Recipe:
    """Preprocessing options beyond lowercasing and removing punctuation and stop words."""

    strip_markup: Callable[[Column], Column] | None = None
    treebank: bool = True
    kept_marks: str = ""
    stop_words: tuple[str, ...] = ()
    stem: bool = False
    lemmas: Callable[[Language], Lookup] | None = None
    in_context: bool = False

    def tokens(self, raw_text: Column, stop_words: Collection[str] = ()) -> Column:
        """Tokenize raw text and join the tokens with single spaces. Null text yields no tokens."""
        raw_text = F.coalesce(raw_text, F.lit(""))
        plain_text = self.strip_markup(raw_text) if self.strip_markup else raw_text
        normalized = text.normalize(plain_text, keep=self.kept_marks)
        if not self.treebank:
            return text.remove_stop_words(
                text.normalize_whitespace(normalized), stop_words
            )
        spaced = text.apply_treebank_spacing(normalized, self.kept_marks)
        return text.remove_stop_words(spaced, stop_words, text.CONTRACTIONS)

    @property
    def first_steps(self) -> Recipe:
        """A copy of this recipe with stemming and lemmatization disabled."""
        return replace(self, stem=False, lemmas=None, in_context=False)


RECIPES = {
    "basic": Recipe(text.strip_tags),
    "stem": Recipe(text.strip_tags, stem=True),
    "lemma": Recipe(text.strip_tags, lemmas=tagged_lemmas),
    "lemma_in_context": Recipe(text.strip_tags, lemmas=word_readings, in_context=True),
    "preserve_exclamations": Recipe(kept_marks="!?"),
    "simple": Recipe(
        text.strip_line_breaks, treebank=False, stop_words=(LINE_BREAK_WORD,)
    ),
    "noun_lemma": Recipe(
        text.strip_line_breaks,
        treebank=False,
        stop_words=(LINE_BREAK_WORD,),
        lemmas=noun_lemmas,
    ),
    "exploratory": Recipe(treebank=False, stop_words=(LINE_BREAK_WORD,)),
}


def get_recipe(name: str) -> Recipe:
    """Return the named cleaner's recipe, or raise ``ValueError`` listing the valid names."""
    if name not in RECIPES:
        raise ValueError(f"Unknown cleaner {name!r}; choose one of {sorted(RECIPES)}.")
    return RECIPES[name]


@dataclass(frozen=True)
class Cleaner:
    """A named recipe with its stop words, language tables and any fitted state.

    If ``saved_lemmas`` holds the rows of an earlier cleaner's :attr:`lemmas`, no language table is read.
    """

    name: str
    stop_words: frozenset[str]
    language: Language
    contexts: WordContexts | None = None
    saved_lemmas: DataFrame | None = None

    @classmethod
    def named(
        cls, name: str, language: Language, extra_stop_words: Iterable[str] = ()
    ) -> Cleaner:
        """Create a cleaner by name, combining language and domain-specific stop words."""
        custom_stop_words = (
            *DOMAIN_STOP_WORDS,
            *get_recipe(name).stop_words,
            *extra_stop_words,
        )
        return cls(name, language.stop_words().union(custom_stop_words), language)

    @property
    def recipe(self) -> Recipe:
        """The preprocessing options for this cleaner."""
        return get_recipe(self.name)

    @cached_property
    def lemmas(self) -> Lookup:
        """The lemma lookup table, with one row per ``token``. Only for recipes that lemmatize."""
        if self.saved_lemmas is None:
            return self.recipe.lemmas(self.language)
        return Lookup.of_stored(self.saved_lemmas, "token")

    @property
    def cleans_in_place(self) -> bool:
        """Whether the lookup tables, if any, fit the broadcast limit, as :meth:`with_processed` requires."""
        lookups = [self.lemmas] if self.recipe.lemmas else []
        return can_broadcast(
            *lookups, *(self._contexts.shifts if self.recipe.in_context else ())
        )

    @property
    def start(self) -> tuple[Recipe, frozenset[str]]:
        """The tokenization recipe and the stop words it removes. Contextual lemmatization needs them kept."""
        return self.recipe.first_steps, (
            frozenset() if self.recipe.in_context else self.stop_words
        )

    def with_processed(self, df: DataFrame, text_column: str = "review") -> DataFrame:
        """Add ``processed`` as in :meth:`clean`, but without a shuffle, so other columns are unconstrained."""
        tokens = _tokenize_column(*self.start, text_column)
        if self.recipe.lemmas is None:
            return df.withColumn(
                "processed", porter_stems(tokens) if self.recipe.stem else tokens
            )
        tokenized_df = with_generator_column(df, "processed", tokens)
        return tokenized_df.withColumn(
            "processed", self._lemmatizer(F.col("processed"))
        )

    def fit_and_clean(
        self, df: DataFrame, count_changes: bool = False
    ) -> tuple[Cleaner, DataFrame]:
        """Fit on training reviews if the recipe requires it. Return the fitted cleaner and cleaned reviews."""
        if not self.recipe.in_context:
            return self, self.clean(df, count_changes=count_changes)
        tokenized_df = materialize(_tokenize_reviews(df, *self.start, "review"))
        contexts = WordContexts.learned_from(tokenized_df, self.lemmas, self.stop_words)
        return replace(self, contexts=contexts), self._in_context(
            tokenized_df, contexts, count_changes
        )

    def clean(
        self, df: DataFrame, text_column: str = "review", count_changes: bool = False
    ) -> DataFrame:
        """Replace the raw text column with ``processed``, which is empty if no tokens remain.

        Other columns pass through. Only lemmatization shuffles; it requires those columns to uniquely
        identify each row and, with ``count_changes``, adds ``n_changed``.
        """
        return self.to_base_forms(
            _tokenize_reviews(df, *self.start, text_column), count_changes
        )

    def to_base_forms(
        self, tokenized_df: DataFrame, count_changes: bool = False
    ) -> DataFrame:
        """Stem or lemmatize ``processed`` if the recipe enables it. This is the last step of :meth:`clean`."""
        if self.recipe.stem:
            return tokenized_df.withColumn(
                "processed", porter_stems(F.col("processed"))
            )
        if self.recipe.lemmas is None:
            return tokenized_df
        if self.recipe.in_context:
            return self._in_context(
                materialize(tokenized_df), self._contexts, count_changes
            )
        lemmatized_df = lemmatize(tokenized_df, self.lemmas)
        return lemmatized_df if count_changes else lemmatized_df.drop("n_changed")

    def tokenize(self, df: DataFrame, text_column: str = "review") -> DataFrame:
        """Explode the raw text into one row per token, replacing it with ``token_no``, ``token`` and ``is_stop``."""
        token_array = text.split_on_spaces(self.recipe.tokens(F.col(text_column)))
        tokens = F.posexplode(token_array).alias("token_no", "token")
        return df.select(*get_columns_except(df, text_column), tokens).withColumns(
            {
                "token_no": F.col("token_no") + 1,
                "is_stop": is_in_list(F.col("token"), self.stop_words),
            }
        )

    def _in_context(
        self, tokenized_df: DataFrame, contexts: WordContexts, count_changes: bool
    ) -> DataFrame:
        lemmatized_df = lemmatize_in_context(
            tokenized_df, self.lemmas, self.stop_words, contexts
        )
        return (
            lemmatized_df
            if count_changes
            else lemmatized_df.drop("word_classes", "n_changed", "n_ambiguous")
        )

    @cached_property
    def _contexts(self) -> WordContexts:
        """The fitted context counts. Empty for an unfitted cleaner, so only the built-in cue words apply."""
        return self.contexts or WordContexts(
            create_local_df(self.lemmas.table.sparkSession, [], CONTEXT_SCHEMA)
        )

    @cached_property
    def _lemmatizer(self) -> Lemmatizer:
        if not self.cleans_in_place:
            raise ValueError(
                "The cleaner's tables are too large to send to tasks; use clean instead."
            )
        if self.recipe.in_context:
            return build_context_lemmatizer(
                self.lemmas, self.stop_words, self._contexts
            )
        return build_lemmatizer(self.lemmas)


def tokenize_for_cleaners(
    df: DataFrame,
    cleaners: Sequence[Cleaner],
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> list[DataFrame]:
    """Return one DataFrame of tokenized reviews per cleaner, ready for :meth:`Cleaner.to_base_forms`.

    Cleaners with the same tokenization settings share one pass over the raw text, stored via ``persist``.
    """
    configs = [cleaner.start for cleaner in cleaners]
    tokenized_by_config = {}
    for config, n_cleaners in Counter(configs).items():
        tokenized_df = _tokenize_reviews(df, *config, "review")
        tokenized_by_config[config] = (
            persist(tokenized_df) if n_cleaners > 1 else tokenized_df
        )
    return [tokenized_by_config[config] for config in configs]


def _tokenize_reviews(
    df: DataFrame, recipe: Recipe, stop_words: frozenset[str], text_column: str
) -> DataFrame:
    passthrough_columns = get_columns_except(
        require_columns(df, text_column), text_column
    )
    return df.select(
        *passthrough_columns,
        _tokenize_column(recipe, stop_words, text_column).alias("processed"),
    )


@built_once
def _tokenize_column(
    recipe: Recipe, stop_words: frozenset[str], text_column: str
) -> Column:
    return recipe.tokens(F.col(text_column), stop_words)
