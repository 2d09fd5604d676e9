"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.cleaning`."""

from reeltone.queries.inputs_sql import (
    LINE_BREAK,
    PUNCTUATION,
    PUNCTUATION_EXCEPT_MARKS,
    TAG,
    clean_sql,
    simple_clean_sql,
    lower,
    stop_list,
    tokenize_sql,
)

# WordNet's detachment rules, formatted as <part of speech>:<inflected suffix>:<base suffix>.
_SUFFIX_RULES = """
    n:s: n:ses:s n:ves:f n:xes:x n:zes:z n:ches:ch n:shes:sh n:men:man n:ies:y
    v:s: v:ies:y v:es:e v:es: v:ed:e v:ed: v:ing:e v:ing:
    a:er: a:est: a:er:e a:est:e
""".split()


def _join_tokens_sql(documents: str) -> str:
    return f"""
        SELECT review_id, coalesce(array_to_string(tokens, ' '), '') AS processed, len(tokens) AS n_tokens
        FROM {documents}"""


def _lemmatize_sql(documents: str, pos_expr: str) -> str:
    return f"""
        WITH uses AS (
            SELECT *, {pos_expr} AS word_class
            FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
                  FROM {documents})
            LEFT JOIN token_tags USING (token)),
        forms AS (SELECT DISTINCT token, word_class FROM uses),
        irregular AS (SELECT form AS token, word_class, lemma FROM irregular_forms),
        swaps AS (
            SELECT parts[1] AS word_class, parts[2] AS ending, parts[3] AS base, preference
            FROM (SELECT string_split(unnest({_SUFFIX_RULES}), ':') AS parts,
                         generate_subscripts({_SUFFIX_RULES}, 1) AS preference)),
        candidates AS (
            SELECT token, word_class, token AS lemma, 0 AS preference FROM forms
            UNION ALL
            SELECT token, word_class, lemma, 1 FROM irregular
            UNION ALL
            SELECT token, word_class, left(token, length(token) - length(ending)) || base, preference
            FROM forms ANTI JOIN irregular USING (token, word_class) JOIN swaps USING (word_class)
            WHERE ends_with(token, ending)),
        lemmas AS (
            SELECT token, word_class, first(lemma ORDER BY length(lemma), preference, lemma) AS lemma
            FROM candidates JOIN lexicon_lemmas USING (lemma, word_class) GROUP BY ALL)
        SELECT review_id,
               coalesce(string_agg(coalesce(lemma, token), ' ' ORDER BY token_no), '') AS processed,
               count(*) FILTER (lemma <> token) AS n_changed
        FROM train_reviews LEFT JOIN uses USING (review_id) LEFT JOIN lemmas USING (token, word_class)
        GROUP BY review_id"""


STRIP_MARKUP = f"""
    SELECT page_id, regexp_replace(html, '{TAG}', ' ', 'g') AS without_tags,
           regexp_replace(html, '{LINE_BREAK}', ' ', 'g') AS without_breaks,
           len(regexp_extract_all(html, '{TAG}')) AS n_tags
    FROM pages"""

NORMALIZE_TEXT = f"""
    SELECT review_id, regexp_replace({lower("review")}, '{PUNCTUATION}', '', 'g') AS normalized,
           regexp_replace({lower("review")}, '{PUNCTUATION_EXCEPT_MARKS}', '', 'g') AS with_exclamations
    FROM train_reviews"""

TOKENIZE_REVIEWS = f"""
    SELECT *, list_contains({stop_list("english", "film", "movie")}, token) AS is_stop
    FROM (SELECT review_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
          FROM {tokenize_sql("train_reviews")})"""

CLEAN_BASIC = _join_tokens_sql(clean_sql("train_reviews"))

CLEAN_KEEP_EXCLAMATIONS = _join_tokens_sql(
    clean_sql("train_reviews", markup=None, marks=True)
)

CLEAN_SIMPLE = _join_tokens_sql(simple_clean_sql("train_reviews"))

LEMMATIZE_NOUNS = _lemmatize_sql(simple_clean_sql("train_reviews"), "'n'")

LEMMATIZE_BY_POS = _lemmatize_sql(
    clean_sql("train_reviews"),
    "CASE left(tag, 1) WHEN 'J' THEN 'a' WHEN 'V' THEN 'v' WHEN 'R' THEN 'r' ELSE 'n' END",
)
