"""DuckDB reference SQL for the exact queries in :mod:`reeltone.queries.profiles`."""

from reeltone.queries.inputs_sql import (
    TRAIN_AND_TEST_REVIEWS,
    TRAINING_ROWS,
    WORD_COUNT,
    clean_sql,
    simple_clean_sql,
    naive_bayes,
    term_counts,
    top_words,
)

_DATASETS = "(SELECT unnest(['train', 'test']) AS dataset)"

_LENGTHS = f"""(
    SELECT dataset, sentiment, unnest(['words', 'chars']) AS measure,
           unnest([{WORD_COUNT}, length(review)]) AS size
    FROM {TRAIN_AND_TEST_REVIEWS} WHERE review IS NOT NULL)"""


def _histogram_sql(lengths: str, n_bins: str) -> str:
    return f"""(
        WITH lengths AS {lengths},
        layout AS (
            SELECT dataset, min(size) AS lo, max(size) - lo AS span, count(*) AS n,
                   quantile_cont(size, 0.75) - quantile_cont(size, 0.25) AS iqr,
                   (CASE WHEN span = 0 THEN 1 ELSE {n_bins} END)::BIGINT AS bins
            FROM lengths GROUP BY dataset)
        SELECT dataset, bin::INT AS bin, lo + bin * span / bins AS lower_edge,
               lo + (bin + 1) * span / bins AS upper_edge,
               count(*) FILTER ((size - lo) * bins >= bin * span
                                AND ((size - lo) * bins < (bin + 1) * span OR bin = bins - 1)) AS n_reviews
        FROM (SELECT *, unnest(range(bins)) AS bin FROM layout) JOIN lengths USING (dataset)
        GROUP BY ALL)"""


PROFILE_COLUMNS = f"""
    SELECT dataset, unnest(['review_id', 'review', 'sentiment', 'title_id']) AS column_name,
           unnest(['bigint', 'string', 'string', 'bigint']) AS data_type, count(review_id) AS n_rows,
           unnest([count(review_id), count(review), count(sentiment), count(title_id)]) AS n_non_null
    FROM {_DATASETS} LEFT JOIN {TRAIN_AND_TEST_REVIEWS} USING (dataset) GROUP BY dataset"""

DUPLICATE_STATS = f"""
    SELECT dataset, basis, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_distinct,
           n_rows - n_distinct AS n_duplicates, coalesce(max(n), 0) AS largest_group
    FROM (SELECT dataset, unnest(['review', 'review_sentiment']) AS basis FROM {_DATASETS})
    LEFT JOIN (
        SELECT dataset, 'review' AS basis, count(*) AS n FROM {TRAIN_AND_TEST_REVIEWS} GROUP BY dataset, review
        UNION ALL
        SELECT dataset, 'review_sentiment', count(*) FROM {TRAIN_AND_TEST_REVIEWS} GROUP BY dataset, review, sentiment
    ) USING (dataset, basis)
    GROUP BY dataset, basis"""

DUPLICATE_GROUPS = """
    SELECT min(review_id) AS kept_id, first(sentiment ORDER BY review_id) AS kept_sentiment,
           count(*) AS n_copies, count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative,
           n_copies - n_positive - n_negative AS n_other, n_positive > 0 AND n_negative > 0 AS conflicting
    FROM train_reviews GROUP BY review HAVING count(*) > 1"""

LABEL_DISTRIBUTION = f"""
    SELECT dataset, sentiment, count(*) AS n_reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
    FROM {TRAIN_AND_TEST_REVIEWS} GROUP BY dataset, sentiment"""

TEXT_LENGTHS = f"SELECT review_id, {WORD_COUNT} AS n_words, length(review) AS n_chars FROM train_reviews"

DESCRIBE_LENGTHS = f"""
    SELECT dataset, subset, measure, count(size) AS n, avg(size) AS mean, stddev_samp(size) AS std,
           min(size) AS shortest, quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
           quantile_cont(size, 0.75) AS q75, max(size) AS longest
    FROM (SELECT *, unnest(['words', 'chars']) AS measure
          FROM (SELECT dataset, unnest(['all', 'positive', 'negative']) AS subset FROM {_DATASETS}))
    LEFT JOIN (SELECT *, unnest(['all', nullif(sentiment, 'all')]) AS subset FROM {_LENGTHS})
    USING (dataset, subset, measure)
    GROUP BY ALL"""

CHAR_LENGTH_HISTOGRAM = f"""
    SELECT * EXCLUDE (dataset)
    FROM {_histogram_sql(f"(FROM {_LENGTHS} WHERE dataset = 'train' AND measure = 'chars')", "50")}"""

_AUTOMATIC_BINS = "ceil(greatest(span * cbrt(n) / nullif(2 * iqr, 0), log2(n) + 1))"

WORD_LENGTH_HISTOGRAM = f"""
    SELECT * FROM {_histogram_sql(f"(FROM {_LENGTHS} WHERE measure = 'words')", _AUTOMATIC_BINS)}"""

LENGTH_DENSITY = f"""
    WITH lengths AS (FROM {_LENGTHS} WHERE dataset = 'train' OR measure = 'words'),
    points AS (
        SELECT *, lo + point_no * (hi - lo) / 199 AS x
        FROM (SELECT dataset, measure, min(size) AS lo, max(size) AS hi,
                     stddev_samp(size) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS point_no
              FROM lengths GROUP BY dataset, measure HAVING hi > lo))
    SELECT dataset, measure, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
    FROM (SELECT dataset, measure, point_no, x,
                 avg(exp(-pow((x - size) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
          FROM points JOIN lengths USING (dataset, measure) GROUP BY ALL)"""

TOP_WORDS_BY_SENTIMENT = f"""
    SELECT * FROM {top_words(clean_sql(TRAINING_ROWS, "br", markup=None, treebank=False), "sentiment")}"""

TOP_BIGRAMS_BY_SENTIMENT = f"""
    SELECT sentiment,
           row_number() OVER (PARTITION BY sentiment ORDER BY sum(c.occurrences) DESC, term)::INT AS place,
           term AS bigram, sum(c.occurrences)::BIGINT AS occurrences, count(*) AS n_reviews
    FROM {term_counts(simple_clean_sql(TRAINING_ROWS), pairs=True)} c JOIN train_reviews USING (review_id)
    WHERE contains(term, ' ') GROUP BY sentiment, term QUALIFY place <= 10"""

EXPLORE_REVIEWS = f"""
    SELECT dataset, 'shape' AS section, unnest(['rows', 'reviews', 'sentiments']) AS item,
           unnest([count(review_id), count(review), count(sentiment)])::DOUBLE AS figure
    FROM {_DATASETS} LEFT JOIN {TRAIN_AND_TEST_REVIEWS} USING (dataset) GROUP BY dataset
    UNION ALL
    SELECT dataset, measure, unnest(['n', 'mean', 'std', 'shortest', 'q25', 'q50', 'q75', 'longest']),
           unnest([n, mean, std, shortest, q25, q50, q75, longest])
    FROM ({DESCRIBE_LENGTHS}) WHERE subset = 'all' AND (dataset = 'train' OR measure = 'words')
    UNION ALL
    SELECT dataset, 'duplicates', 'rows', n_duplicates
    FROM ({DUPLICATE_STATS}) WHERE dataset = 'train' AND basis = 'review_sentiment'
    UNION ALL
    SELECT 'train', 'labels', sentiment, count(*)
    FROM train_reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
    UNION ALL
    SELECT 'train', 'top_' || sentiment, word, occurrences FROM ({TOP_WORDS_BY_SENTIMENT})"""

DISTINCTIVE_WORDS_BY_SENTIMENT = f"""
    WITH corpus AS MATERIALIZED {clean_sql(TRAINING_ROWS)}
    SELECT CASE WHEN log_p_positive > log_p_negative THEN 'positive' ELSE 'negative' END AS sentiment,
           term AS word, n_negative, n_positive,
           abs(log_p_positive - log_p_negative)
           / sqrt(1 / (n_positive + 1) + 1 / (n_negative + 1)) AS z_score,
           row_number() OVER (PARTITION BY sentiment ORDER BY z_score DESC, word)::INT AS place
    FROM {naive_bayes("corpus")} WHERE log_p_positive != log_p_negative QUALIFY place <= 10"""
