"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.feed`."""

from reeltone.queries.inputs_sql import (
    CONFUSION_COUNTS,
    CONFUSION_CELLS,
    CURRENT_REVIEWS,
    DATED_MODELS,
    EVENTS,
    IS_LABELLED,
    LATEST_MODEL,
    clean_sql,
    scored,
    term_counts,
    top_words,
    utc_date,
    utc_week,
)

_PREDICTED = scored(CURRENT_REVIEWS)

_PREVIOUS_MODEL = f"""(
    FROM {DATED_MODELS} WHERE created_at IS NOT NULL ORDER BY created_at DESC LIMIT 1 OFFSET 1)"""

UPSERT_PREDICTIONS = f"""
    SELECT review_id, event_id, title_id, platform, posted_at, predictions, score FROM {_PREDICTED}"""

RESCORE_WITH_NEW_MODEL = f"""
    SELECT review_id, later.title_id, earlier.predictions AS old_predictions,
           later.predictions AS new_predictions, earlier.margin AS old_margin, later.margin AS new_margin
    FROM {scored(CURRENT_REVIEWS, _PREVIOUS_MODEL)} earlier JOIN {_PREDICTED} later USING (review_id)
    WHERE earlier.predictions <> later.predictions"""

ATTACH_TRUTH = f"""
    SELECT review_id, platform, predictions, score, sentiment, labelled_at,
           predictions = sentiment AS correct
    FROM {_PREDICTED} JOIN (
        FROM feed_labels WHERE {IS_LABELLED}
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY labelled_at DESC, sentiment) = 1
    ) USING (review_id)"""

CONFUSION_BY_PLATFORM = f"""
    SELECT platform, {CONFUSION_CELLS}
    FROM (SELECT platform, {CONFUSION_COUNTS} FROM ({ATTACH_TRUTH}) GROUP BY platform)"""

TITLE_SENTIMENT_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY positive_share DESC, n_reviews DESC, title_id) AS place
    FROM (SELECT title_id, count(*) AS n_reviews, count(*) FILTER (predictions = 'positive') AS n_positive,
                 n_positive / n_reviews AS positive_share
          FROM {_PREDICTED} WHERE title_id IS NOT NULL GROUP BY title_id)"""

PLATFORM_SENTIMENT_TREND = f"""
    WITH weeks AS MATERIALIZED (
        SELECT platform, {utc_week("posted_at")} AS week_start, count(*) AS n_reviews,
               count(*) FILTER (predictions = 'negative') AS n_negative,
               n_negative / n_reviews AS negative_share
        FROM {_PREDICTED} WHERE posted_at IS NOT NULL GROUP BY platform, week_start)
    SELECT weeks.*, earlier.negative_share AS previous_share
    FROM weeks LEFT JOIN weeks earlier
    ON earlier.platform IS NOT DISTINCT FROM weeks.platform AND earlier.week_start = weeks.week_start - 7"""

NEGATIVE_TREND_ALERTS = f"""
    WITH daily AS MATERIALIZED (
        SELECT title_id, {utc_date("posted_at")} AS posted_on, count(*) AS n_reviews,
               count(*) FILTER (predictions = 'negative') AS n_negative
        FROM {_PREDICTED} WHERE title_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL)
    SELECT *, coalesce(n_negative / n_reviews > 0.5 AND prior_negative / nullif(prior_reviews, 0) < 0.5,
                       false) AS alert
    FROM (SELECT daily.*, coalesce(sum(earlier.n_reviews), 0)::BIGINT AS prior_reviews,
                 coalesce(sum(earlier.n_negative), 0)::BIGINT AS prior_negative
          FROM daily LEFT JOIN daily earlier
          ON earlier.title_id = daily.title_id AND daily.posted_on - earlier.posted_on BETWEEN 1 AND 7
          GROUP BY ALL)"""

_COMPLAINTS = (
    f"(FROM {_PREDICTED} WHERE predictions = 'negative' AND title_id IS NOT NULL)"
)

COMPLAINT_WORDS_BY_TITLE = f"SELECT * FROM {top_words(_COMPLAINTS, 'title_id')}"

VOCABULARY_COVERAGE = f"""
    SELECT {utc_week("received_at")} AS week_start, count(DISTINCT event_id) AS n_events,
           n_events - count(DISTINCT event_id) FILTER (idf IS NOT NULL) AS n_blind,
           coalesce(sum(occurrences), 0)::BIGINT AS n_terms,
           coalesce(sum(occurrences) FILTER (idf IS NULL), 0)::BIGINT AS n_unknown,
           count(DISTINCT term) FILTER (idf IS NULL) AS n_distinct_unknown,
           n_unknown / nullif(n_terms, 0) AS unknown_share
    FROM {EVENTS} LEFT JOIN {term_counts(clean_sql(EVENTS), key="event_id")} USING (event_id)
    LEFT JOIN (FROM model_terms JOIN {LATEST_MODEL} USING (model_name)) USING (term)
    GROUP BY week_start"""
