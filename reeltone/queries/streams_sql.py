"""DuckDB reference SQL for the final output of the jobs in :mod:`reeltone.queries.streams`."""

from reeltone.queries.inputs_sql import (
    CONFUSION_COUNTS,
    EVENTS,
    IS_LABELLED,
    clean_sql,
    naive_bayes_margins_sql,
    scored,
    term_counts,
    top_words,
    utc_date,
)

_PREDICTED = f"""(
    SELECT *, {utc_date("received_at")} AS received_on FROM {scored(EVENTS, key="event_id")})"""

_MICROS_PER_HOUR = 3_600_000_000

STREAM_PREDICT = f"""
    SELECT event_id, review_id, received_at, predictions, score, model_name FROM {_PREDICTED}"""

STREAM_DEDUPE_REVIEWS = """
    SELECT min(review_id) AS review_id, review, first(sentiment ORDER BY review_id) AS sentiment,
           count(*) AS n_copies
    FROM train_reviews GROUP BY review"""

STREAM_VOCABULARY = f"""
    SELECT term, sum(occurrences)::BIGINT AS occurrences, count(*) AS n_docs,
           min(received_at) AS first_seen,
           ln((1 + (SELECT count(*) FROM {EVENTS})) / (1 + count(*))) + 1 AS idf
    FROM {term_counts(clean_sql(EVENTS), key="event_id")} JOIN {EVENTS} USING (event_id) GROUP BY term"""

STREAM_TOP_WORDS = f"SELECT * FROM {top_words(_PREDICTED, 'received_on, predictions')}"

STREAM_SENTIMENT_WINDOWS = f"""
    SELECT title_id, (last_start - to_hours(hours_back)) AT TIME ZONE 'UTC' AS window_start,
           count(*) AS n_events, count(*) FILTER (predictions = 'negative') AS n_negative,
           n_negative / n_events AS negative_share
    FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(posted_at))) AS last_start,
                 unnest([0, 6, 12, 18]) AS hours_back
          FROM {_PREDICTED}
          WHERE title_id IS NOT NULL AND epoch_us(received_at) - epoch_us(posted_at) <= 24 * {_MICROS_PER_HOUR})
    GROUP BY title_id, window_start"""

STREAM_LIVE_METRICS = f"""
    SELECT received_on, {CONFUSION_COUNTS}, (tn + tp) / count(*) AS accuracy
    FROM {_PREDICTED} JOIN (SELECT DISTINCT * FROM feed_labels WHERE {IS_LABELLED}) USING (review_id)
    WHERE epoch_us(labelled_at) - epoch_us(received_at) BETWEEN 0 AND 168 * {_MICROS_PER_HOUR}
    GROUP BY received_on"""

_EXAMPLES = f"(SELECT *, (sentiment = 'positive')::INT AS label FROM train_reviews WHERE {IS_LABELLED})"

STREAM_NAIVE_BAYES = f"""
    SELECT review_id, margin, CASE WHEN margin > 0 THEN 'positive' ELSE 'negative' END AS predictions
    FROM {naive_bayes_margins_sql(_EXAMPLES, "test_reviews")}"""
