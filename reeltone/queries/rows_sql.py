"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.rows`."""

from reeltone.queries.inputs_sql import (
    TRAIN_AND_TEST_REVIEWS,
    DISTINCT_REVIEWS,
    IS_LABELLED,
)

PREVIEW_REVIEWS = f"""
    SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY review_id)::INT AS row_no,
           review_id, left(review, 200) AS snippet, sentiment
    FROM {TRAIN_AND_TEST_REVIEWS} QUALIFY row_no <= 5"""

ENCODE_LABELS = f"""
    SELECT review_id, sentiment, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS label,
           CASE WHEN {IS_LABELLED} THEN sentiment END AS decoded
    FROM train_reviews"""

SPLIT_BY_SENTIMENT = (
    f"SELECT review_id, sentiment, review FROM train_reviews WHERE {IS_LABELLED}"
)

DEDUPE_REVIEWS = (
    f"SELECT review_id, review, sentiment, title_id FROM {DISTINCT_REVIEWS}"
)
