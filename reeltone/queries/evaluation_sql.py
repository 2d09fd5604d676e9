"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.evaluation`."""

from reeltone.queries.inputs_sql import (
    CONFUSION_COUNTS,
    CONFUSION_CELLS,
    DATED_MODELS,
    IS_LABELLED,
    LATEST_MODEL,
    WORD_COUNT,
    clean_sql,
    scored,
    term_counts,
)

_EVALUATED = f"(FROM {scored('test_reviews')} WHERE {IS_LABELLED})"


def _metrics_sql(models: str) -> str:
    return f"""(
        WITH results AS MATERIALIZED {scored("test_reviews", models)},
        areas AS (
            SELECT model_name, (sum(mid_rank * hit) - sum(hit) * (sum(hit) + 1) / 2)
                               / nullif(sum(hit) * sum(1 - hit), 0) AS roc_auc
            FROM (SELECT model_name, (sentiment = 'positive')::INT AS hit,
                         (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
                  FROM results WHERE {IS_LABELLED}
                  WINDOW upwards AS (PARTITION BY model_name ORDER BY round(score, 6)))
            GROUP BY model_name)
        SELECT model_name, n_scored, tn + fp + fn + tp AS n_evaluated, tn, fp, fn, tp,
               coalesce((tn + tp) / nullif(n_evaluated, 0), 0) AS accuracy,
               coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, roc_auc
        FROM (SELECT model_name, count(review_id) AS n_scored, {CONFUSION_COUNTS}
              FROM {models} LEFT JOIN results USING (model_name) GROUP BY model_name)
        LEFT JOIN areas USING (model_name))"""


MODEL_CATALOG = f"""
    SELECT model_name, classifier, created_at,
           (SELECT count(*) FROM model_terms t WHERE t.model_name = m.model_name) AS n_terms,
           coalesce(created_at = max(created_at) OVER (), false) AS is_latest
    FROM {DATED_MODELS} m"""

BATCH_PREDICT = f"""
    SELECT review_id, review, predictions, score, model_name FROM {scored("test_reviews")}"""

EVALUATE_MODEL = f"SELECT * FROM {_metrics_sql(LATEST_MODEL)}"

CONFUSION_MATRIX = (
    f"SELECT {CONFUSION_CELLS} FROM (SELECT {CONFUSION_COUNTS} FROM {_EVALUATED})"
)

CLASSIFICATION_REPORT = f"""
    WITH results AS MATERIALIZED {_EVALUATED},
    classes AS (
        SELECT line, coalesce(hits / nullif(predicted, 0), 0) AS p,
               coalesce(hits / nullif(support, 0), 0) AS r,
               coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support, hits,
               coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
        FROM (SELECT line, (SELECT count(*) FROM results WHERE sentiment = line) AS support,
                     (SELECT count(*) FROM results WHERE predictions = line) AS predicted,
                     (SELECT count(*) FROM results WHERE sentiment = line AND predictions = line) AS hits
              FROM (SELECT unnest(['negative', 'positive']) AS line)))
    SELECT line, p AS "precision", r AS recall, f AS f1, support FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT
    FROM classes
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(support)::BIGINT
    FROM classes"""

ROC_CURVE = f"""
    WITH steps AS MATERIALIZED (
        SELECT round(score, 6) AS threshold, count(*) FILTER (sentiment = 'negative') AS dx,
               count(*) FILTER (sentiment = 'positive') AS dy
        FROM {_EVALUATED} GROUP BY ALL),
    points AS (
        SELECT (sum(dx) OVER downwards)::BIGINT AS false_positives,
               (sum(dy) OVER downwards)::BIGINT AS true_positives, threshold
        FROM steps WINDOW downwards AS (ORDER BY threshold DESC)
        QUALIFY row_number() OVER downwards = 1
                OR [dx, dy] IS DISTINCT FROM lead([dx, dy]) OVER downwards
        UNION ALL SELECT 0, 0, 'inf'::DOUBLE)
    SELECT *, false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
           true_positives / nullif(max(true_positives) OVER (), 0) AS tpr
    FROM points"""

ACCURACY_BY_LENGTH = f"""
    SELECT coalesce({WORD_COUNT}, 0) // 100 * 100 AS min_words, count(*) AS n_reviews,
           count(*) FILTER (predictions = sentiment) AS n_correct, n_correct / n_reviews AS accuracy
    FROM {_EVALUATED} GROUP BY min_words"""

CONFIDENT_ERRORS = f"""
    SELECT sentiment,
           row_number() OVER (
               PARTITION BY sentiment ORDER BY if(sentiment = 'negative', -score, score), review_id
           )::INT AS place,
           review_id, score, review
    FROM (SELECT * REPLACE (round(score, 6) AS score) FROM {_EVALUATED} WHERE predictions <> sentiment)
    QUALIFY place <= 100"""

SCORE_WITH_SAVED_MODELS = f"""
    SELECT model_name, review_id, margin, probability, (margin > 0)::INT AS prediction
    FROM {scored("test_reviews", DATED_MODELS)}"""

SAVED_MODEL_LEADERBOARD = f"""
    SELECT model_name, classifier, accuracy, "precision", recall, f1, roc_auc,
           row_number() OVER (ORDER BY accuracy DESC, model_name)::INT AS place
    FROM {_metrics_sql(DATED_MODELS)} JOIN saved_models USING (model_name)"""

EXPLAIN_PREDICTIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY abs(contribution) DESC, term)::INT AS place
    FROM (SELECT review_id, term, occurrences,
                 raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY review_id)), 0) * coef AS contribution
          FROM (SELECT *, (1 + ln(occurrences)) * idf AS raw
                FROM {term_counts(clean_sql("test_reviews"))}
                JOIN model_terms USING (term) JOIN {LATEST_MODEL} USING (model_name)))
    QUALIFY place <= 3"""
