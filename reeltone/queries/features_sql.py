"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.features`."""

from reeltone.queries.inputs_sql import (
    DISTINCT_REVIEWS,
    TRAINING_ROWS,
    cells,
    clean_sql,
    simple_clean_sql,
    stop_list,
    term_counts,
    vocabulary,
)


def _feature_matrix_sql(value_column: str, pairs: bool) -> str:
    return f"""
        WITH corpus AS MATERIALIZED {simple_clean_sql(DISTINCT_REVIEWS)}
        SELECT review_id, term, term_index, {value_column}
        FROM {cells(term_counts("corpus", pairs), vocabulary("corpus", 5_000, pairs))}"""


def _training_tfidf_sql(documents: str) -> str:
    return f"""(
        WITH corpus AS MATERIALIZED {clean_sql(TRAINING_ROWS)}
        SELECT review_id, term, term_index, weight
        FROM {cells(term_counts(documents), vocabulary("corpus", 50_000), "1 + ln(c.occurrences)")})"""


EXTRACT_TERMS = f"""
    SELECT review_id, term, len(string_split(term, ' '))::INT AS n_words, occurrences
    FROM {term_counts(clean_sql("train_reviews"), pairs=True, dropped=stop_list("extended"))}"""

FIT_VOCABULARY = f"""
    WITH corpus AS MATERIALIZED {clean_sql(TRAINING_ROWS)} SELECT * FROM {vocabulary("corpus", 50_000)}"""

SUBLINEAR_TFIDF_VECTORS = f"""
    SELECT review_id, term, term_index, weight, label
    FROM {_training_tfidf_sql("corpus")} JOIN {TRAINING_ROWS} USING (review_id)"""

APPLY_VECTORIZER = f"SELECT * FROM {_training_tfidf_sql(clean_sql('test_reviews'))}"

COUNT_VECTORS = _feature_matrix_sql("occurrences", pairs=False)

TFIDF_VECTORS = _feature_matrix_sql("weight", pairs=False)

NGRAM_COUNT_VECTORS = _feature_matrix_sql("occurrences", pairs=True)

NGRAM_TFIDF_VECTORS = _feature_matrix_sql("weight", pairs=True)
