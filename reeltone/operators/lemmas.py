"""Dictionary-based lemmatization using joins.

Suffix rules are applied in reverse to the lexicon to generate every form that has a lemma. The
resulting table scales with the lexicon rather than the corpus, and each token needs one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.arrays import collect_ordered
from reeltone.functions.text import split_on_spaces
from reeltone.operators.language import Language
from reeltone.operators.lookup import Lookup
from reeltone.operators.rows import get_columns_except

NOUN, VERB, ADJECTIVE, ADVERB = WORD_CLASSES = ("n", "v", "a", "r")

# WordNet's detachment rules as (inflected suffix, base suffix), in order of preference.
SUFFIX_RULES = {
    NOUN: [
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ],
    VERB: [
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ],
    ADJECTIVE: [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
}

# Maps the first letter of a Penn Treebank tag to a word class. All other tags default to noun.
POS_BY_TAG_PREFIX = {"J": ADJECTIVE, "V": VERB, "R": ADVERB}


def build_lemma_table(
    language: Language, word_classes: Sequence[str] = WORD_CLASSES
) -> DataFrame:
    """Return ``(token, word_class, lemma)`` for every word form with a lemma in the lexicon.

    The candidates are the form itself and its irregular base forms or, if it has none, the results of
    the suffix rules. The shortest candidate in the lexicon is selected. Ties are broken by preferring
    the form itself, then by rule order, then by code-point order.
    """
    class_filter = F.col("word_class").isin(*word_classes)
    lexicon_df = (
        language.table("lexicon_lemmas")
        .filter(class_filter)
        .select("word_class", "lemma")
    )
    irregular_df = (
        language.table("irregular_forms")
        .filter(class_filter)
        .select(F.col("form").alias("token"), "word_class", "lemma")
    )
    base_forms_df = lexicon_df.withColumns(
        {"token": F.col("lemma"), "preference": F.lit(0)}
    )
    valid_irregular_df = irregular_df.join(
        lexicon_df, ["word_class", "lemma"], "left_semi"
    )
    candidates_df = base_forms_df.unionByName(
        valid_irregular_df.withColumn("preference", F.lit(1))
    ).unionByName(
        _generate_regular_forms(lexicon_df).join(
            irregular_df, ["token", "word_class"], "left_anti"
        )
    )
    best_lemma = F.min_by("lemma", F.struct(F.length("lemma"), "preference", "lemma"))
    return candidates_df.groupBy("token", "word_class").agg(best_lemma.alias("lemma"))


def _generate_regular_forms(lexicon_df: DataFrame) -> DataFrame:
    rules_sql = ", ".join(
        f"struct('{word_class}', '{inflected_suffix}', '{base_suffix}', {preference})"
        for word_class, rules in SUFFIX_RULES.items()
        for preference, (inflected_suffix, base_suffix) in enumerate(rules, start=1)
    )
    lemma, base_suffix = F.col("lemma"), F.col("base")
    inflected_form = F.concat(
        F.left(lemma, F.length(lemma) - F.length(base_suffix)), "ending"
    )
    return (
        lexicon_df.selectExpr(
            "*", f"inline(array({rules_sql})) AS (swap_class, ending, base, preference)"
        )
        .filter(
            (F.col("swap_class") == F.col("word_class")) & lemma.endswith(base_suffix)
        )
        .select(inflected_form.alias("token"), "word_class", "lemma", "preference")
    )


def noun_lemmas(language: Language) -> Lookup:
    """Return a lookup from token to noun ``lemma``, excluding unchanged tokens."""
    return _build_lemma_lookup(build_lemma_table(language, [NOUN]))


def tagged_lemmas(language: Language) -> Lookup:
    """Return a ``lemma`` lookup based on each token's usual part-of-speech tag, excluding unchanged tokens."""
    tag_to_class = F.create_map(
        *(F.lit(value) for pair in POS_BY_TAG_PREFIX.items() for value in pair)
    )
    tagged_class = F.coalesce(
        F.try_element_at(tag_to_class, F.substring("tag", 1, 1)), F.lit(NOUN)
    )
    forms_df = build_lemma_table(language).join(
        language.table("token_tags"), "token", "left"
    )
    return _build_lemma_lookup(forms_df.filter(F.col("word_class") == tagged_class))


def _build_lemma_lookup(forms_df: DataFrame) -> Lookup:
    changed_df = forms_df.filter(F.col("token") != F.col("lemma")).select(
        "token", "lemma"
    )
    return Lookup.of(changed_df, "token")


def lemmatize(cleaned_df: DataFrame, lemma_lookup: Lookup) -> DataFrame:
    """Replace each token in ``processed`` with its lemma, and count the changes in ``n_changed``.

    The other columns must uniquely identify each row. When the lookup is broadcast, each text is
    exploded and partially aggregated in the same task, so only one row per text is shuffled.
    """
    key_columns = get_columns_except(cleaned_df, "processed")
    tokens_df = cleaned_df.select(
        *key_columns,
        F.posexplode_outer(split_on_spaces(F.col("processed"))).alias(
            "position", "token"
        ),
    )
    ordered_lemmas = collect_ordered(
        F.col("position"), lemma=F.coalesce("lemma", "token")
    )
    return (
        lemma_lookup.attach_to(tokens_df, spread_by=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.array_join(ordered_lemmas["lemma"], " ").alias("processed"),
            F.count("lemma").alias("n_changed"),
        )
    )
