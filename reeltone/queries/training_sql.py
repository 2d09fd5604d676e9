"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.training`."""

from reeltone.queries import features_sql
from reeltone.queries.inputs_sql import (
    TRAINING_ROWS,
    clean_sql,
    naive_bayes,
    naive_bayes_margins_sql,
)

PREPARE_TRAINING_DATA = f"""
    SELECT review_id, coalesce(array_to_string(tokens, ' '), '') AS review, label AS sentiment, title_id
    FROM {clean_sql(TRAINING_ROWS)}"""

TRAIN_ON_ALL_ROWS = f"""
    SELECT term, idf,
           ln((positive + 1) / (sum(positive) OVER () + count(*) OVER ()))
           - ln((negative + 1) / (sum(negative) OVER () + count(*) OVER ())) AS coef,
           (SELECT ln(sum(label) / sum(1 - label)) FROM {TRAINING_ROWS}) AS intercept
    FROM (SELECT term, sum(weight * label) AS positive, sum(weight * (1 - label)) AS negative
          FROM ({features_sql.SUBLINEAR_TFIDF_VECTORS}) GROUP BY term)
    JOIN ({features_sql.FIT_VOCABULARY}) USING (term)"""

FIT_NAIVE_BAYES = f"""
    WITH corpus AS MATERIALIZED {clean_sql(TRAINING_ROWS)} SELECT * FROM {naive_bayes("corpus")}"""

_DOCUMENTS = """(
    SELECT doc_id AS review_id, text AS review, CASE WHEN toxic IN (0, 1) THEN toxic END AS label
    FROM documents LEFT JOIN labels USING (doc_id))"""

_LABELLED_DOCUMENTS = f"""(
    FROM {_DOCUMENTS} WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review ORDER BY review_id) = 1)"""

CLASSIFY_DOCUMENTS = f"""
    SELECT review_id AS doc_id, n_known, margin, (margin > 0)::INT AS prediction
    FROM {naive_bayes_margins_sql(_LABELLED_DOCUMENTS, f"(FROM {_DOCUMENTS} WHERE label IS NULL)")}"""
