"""Language resources for text cleaning: stop word lists and lemmatization tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

CLEANING_STOP_LIST = "english"
VECTORIZER_STOP_LIST = "extended"

# NLTK's standard English stop word list, in its published order.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself yourselves
he him his himself she she's her hers herself it it's its itself they them their theirs themselves
what which who whom this that that'll these those am is are was were be been being have has had
having do does did doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down in out on off over
under again further then once here there when where why how all any both each few more most other
some such no nor not only own same so than too very s t can will just don don't should should've
now d ll m o re ve y ain aren aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn
hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn
shouldn't wasn wasn't weren weren't won won't wouldn wouldn't
""".split()


class Language:
    """Lazily loaded stop word lists and dictionary tables.

    ``read_table`` returns a table by name:

    * ``stop_words(word, list_name)``
    * ``lexicon_lemmas(lemma, word_class)``
    * ``irregular_forms(form, word_class, lemma)``
    * ``token_tags(token, tag)``

    If it is omitted, every stop word list defaults to the built-in English one and lemmatization is unavailable.
    """

    def __init__(self, read_table: Callable[[str], DataFrame] | None = None) -> None:
        self._read_table = read_table

    def table(self, name: str) -> DataFrame:
        """Read a language table by name."""
        if self._read_table is None:
            raise ValueError(
                f"This cleaner needs the table {name}; set a folder of language tables."
            )
        return self._read_table(name)

    def stop_words(self, list_name: str = CLEANING_STOP_LIST) -> frozenset[str]:
        """Return the stop words in the named list, or an empty set if the table has no such list."""
        if self._read_table is None:
            return frozenset(ENGLISH_STOP_WORDS)
        return frozenset(word for word, name in self._stop_rows if name == list_name)

    @cached_property
    def _stop_rows(self) -> list[tuple[str, str]]:
        """Stop word rows, collected for use as hash sets in the query plan. They do not grow with the corpus."""
        return list(
            self.table("stop_words").select("word", "list_name").toLocalIterator()
        )
