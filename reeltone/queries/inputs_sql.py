"""DuckDB subqueries shared by the ``*_sql`` modules.

These reference implementations are deliberately simple and share no code with the Spark versions,
so the same bug is unlikely to appear in both. Every subquery is wrapped in parentheses.
"""

WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
PUNCTUATION = r"[!-/:-@\[-`{-~]"
PUNCTUATION_EXCEPT_MARKS = r'["-/:->@\[-`{-~]'
TAG = "<[^>]+>"
LINE_BREAK = f"<br[{WHITESPACE}]*/?>"
WORDS = r"regexp_extract_all(array_to_string(tokens, ' '), '[\p{L}\p{N}_]{2,}')"
WORD_COUNT = f"len(regexp_extract_all(review, '[^{WHITESPACE}]+'))"
IS_LABELLED = "sentiment IN ('positive', 'negative')"


def utc_date(timestamp: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_week(timestamp: str) -> str:
    """Build a SQL expression for the Monday on or before the UTC date of a timestamp."""
    return f"date_trunc('week', {utc_date(timestamp)})::DATE"


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB lacks the dotted I and final sigma rules."""
    cased = r"[\p{Lu}\p{Ll}\p{Lt}]"
    case_ignorable = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’]*"
    for _ in range(2):
        text = rf"regexp_replace({text}, 'Σ({case_ignorable}{cased})', 'σ\1', 'g')"
    text = rf"regexp_replace({text}, '({cased}{case_ignorable})Σ', '\1ς', 'g')"
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def stop_list(name: str, *extra_words: str) -> str:
    """Build a SQL array of the named stop word list plus any extra words."""
    return f"list_concat((SELECT list(word) FROM stop_words WHERE list_name = '{name}'), {list(extra_words)})"


def tokenize_sql(
    rows: str, markup: str | None = TAG, treebank: bool = True, marks: bool = False
) -> str:
    """Build SQL that tokenizes ``review`` into a ``tokens`` column, keeping stop words."""
    text = "coalesce(review, '')"
    if markup:
        text = f"regexp_replace({text}, '{markup}', ' ', 'g')"
    text = f"regexp_replace({lower(text)}, '{PUNCTUATION_EXCEPT_MARKS if marks else PUNCTUATION}', '', 'g')"
    if not treebank:
        return f"(SELECT *, regexp_extract_all({text}, '[^{WHITESPACE}]+') AS tokens FROM {rows})"
    return f"""(
        SELECT *, flatten([
            CASE WHEN piece IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
                 THEN [piece[:3], piece[4:]] ELSE [piece] END
            FOR piece IN regexp_extract_all({text}, '[!?«»“”‘’„]|[^!?«»“”‘’„{WHITESPACE}]+')
        ]) AS tokens FROM {rows})"""


def clean_sql(rows: str, *extra_stop_words: str, **tokenize_kwargs) -> str:
    """Build SQL that adds a ``tokens`` column with stop words removed."""
    stop_words = stop_list("english", "film", "movie", *extra_stop_words)
    return f"""(
        SELECT * EXCLUDE (stop) REPLACE ([t FOR t IN tokens IF NOT list_contains(stop, t)] AS tokens)
        FROM (SELECT *, {stop_words} AS stop FROM {tokenize_sql(rows, **tokenize_kwargs)}))"""


def simple_clean_sql(rows: str) -> str:
    """Build SQL that adds a ``tokens`` column using the simple cleaner's rules."""
    return clean_sql(rows, "br", markup=LINE_BREAK, treebank=False)


def term_counts(
    documents: str, pairs: bool = False, dropped: str = "[]", key: str = "review_id"
) -> str:
    """Build SQL that counts the ``occurrences`` of each ``term`` per cleaned document."""
    bigrams = (
        "[words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]"
        if pairs
        else "[]"
    )
    return f"""(
        SELECT {key}, term, count(*) AS occurrences
        FROM (SELECT {key}, unnest(list_concat(words, {bigrams})) AS term
              FROM (SELECT {key}, [w FOR w IN {WORDS} IF NOT list_contains(dropped, w)] AS words
                    FROM (SELECT *, {dropped}::VARCHAR[] AS dropped FROM {documents})))
        GROUP BY ALL)"""


def top_words(documents: str, group_by: str) -> str:
    """Build SQL for the ten most frequent tokens in each group."""
    return f"""(
        SELECT {group_by}, row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, word)::INT AS place,
               word, count(*) AS occurrences
        FROM (SELECT {group_by}, unnest(tokens) AS word FROM {documents})
        GROUP BY {group_by}, word QUALIFY place <= 10)"""


def vocabulary(documents: str, vocab_size: int, pairs: bool = False) -> str:
    """Build SQL for the most frequent terms, with their index and IDF."""
    return f"""(
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, n_docs,
               ln((1 + (SELECT count(*) FROM {documents})) / (1 + n_docs)) + 1 AS idf
        FROM (SELECT term, sum(occurrences)::BIGINT AS occurrences, count(*) AS n_docs
              FROM {term_counts(documents, pairs)} GROUP BY term ORDER BY 2 DESC, 1 LIMIT {vocab_size}))"""


def cells(counts: str, vocab: str, tf_expr: str = "c.occurrences") -> str:
    """Build SQL for in-vocabulary term counts with their L2-normalized TF-IDF ``weight``."""
    return f"""(
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
        FROM (SELECT review_id, term, term_index, c.occurrences, ({tf_expr}) * idf AS raw
              FROM {counts} c JOIN {vocab} USING (term)))"""


def naive_bayes(documents: str) -> str:
    """Build SQL that fits naive Bayes on the term counts of cleaned documents with a ``label``."""
    return f"""(
        SELECT *, ln((n_negative + 1) / (sum(n_negative) OVER () + count(*) OVER ())) AS log_p_negative,
               ln((n_positive + 1) / (sum(n_positive) OVER () + count(*) OVER ())) AS log_p_positive,
               (SELECT ln(sum(label) / sum(1 - label)) FROM {documents}) AS intercept
        FROM (SELECT term, sum(occurrences * (1 - label))::BIGINT AS n_negative,
                     sum(occurrences * label)::BIGINT AS n_positive
              FROM {term_counts(documents)} JOIN {documents} USING (review_id) GROUP BY term))"""


def naive_bayes_margins_sql(training_rows: str, rows: str) -> str:
    """Build SQL for ``margin`` and ``n_known`` of raw ``rows``, fitting naive Bayes on raw ``training_rows``."""
    return f"""(
        WITH examples AS MATERIALIZED {clean_sql(training_rows)}
        SELECT review_id, coalesce(sum(occurrences), 0)::BIGINT AS n_known,
               (SELECT ln(sum(label) / sum(1 - label)) FROM examples)
               + coalesce(sum(occurrences * (log_p_positive - log_p_negative)), 0) AS margin
        FROM {rows} LEFT JOIN (
            FROM {term_counts(clean_sql(rows))} JOIN {naive_bayes("examples")} USING (term)
        ) USING (review_id)
        GROUP BY review_id)"""


DISTINCT_REVIEWS = """(
    FROM train_reviews QUALIFY row_number() OVER (PARTITION BY review ORDER BY review_id) = 1)"""

TRAINING_ROWS = f"""(
    SELECT *, (sentiment = 'positive')::INT AS label FROM {DISTINCT_REVIEWS} WHERE {IS_LABELLED})"""

TRAIN_AND_TEST_REVIEWS = """(
    SELECT 'train' AS dataset, * FROM train_reviews UNION ALL SELECT 'test', * FROM test_reviews)"""

DATED_MODELS = r"""(
    SELECT *, CASE WHEN regexp_full_match(model_name, '\d\d\.\d\d\.\d{4}_([01]\d|2[0-3])\.\d\d')
                        AND model_name NOT LIKE '%.0000%'
                   THEN try_strptime(model_name, '%d.%m.%Y_%H.%M') AT TIME ZONE 'UTC' END AS created_at
    FROM saved_models)"""

LATEST_MODEL = f"(FROM {DATED_MODELS} WHERE created_at IS NOT NULL ORDER BY created_at DESC LIMIT 1)"

EVENTS = "(SELECT DISTINCT * FROM review_feed)"

CURRENT_REVIEWS = """(
    FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY posted_at DESC NULLS LAST, event_id DESC) = 1)"""


def scored(rows: str, models: str = LATEST_MODEL, key: str = "review_id") -> str:
    """Build SQL that scores raw rows with each model, adding ``tokens``, ``margin``, ``score`` and ``predictions``."""
    return f"""(
        WITH texts AS MATERIALIZED {clean_sql(rows)}, models AS {models},
        evidence AS (
            SELECT {key}, model_name,
                   sum(weight * coef) / nullif(sqrt(sum(weight * weight)), 0) AS evidence
            FROM (SELECT *, (1 + ln(occurrences)) * idf AS weight
                  FROM {term_counts("texts", key=key)}
                  JOIN model_terms USING (term) JOIN models USING (model_name))
            GROUP BY ALL)
        SELECT *, intercept + coalesce(evidence, 0) AS margin,
               CASE WHEN classifier IN ('Logistic Regression', 'Multinomial Naive Bayes')
                    THEN 1 / (1 + exp(-margin)) END AS probability,
               coalesce(probability, margin) AS score,
               CASE WHEN margin > 0 THEN 'positive' ELSE 'negative' END AS predictions
        FROM (SELECT *, unnest((SELECT list(models) FROM models), recursive := true) FROM texts)
        LEFT JOIN evidence USING ({key}, model_name))"""


CONFUSION_COUNTS = """
    count(*) FILTER (sentiment = 'negative' AND predictions = 'negative') AS tn,
    count(*) FILTER (sentiment = 'negative' AND predictions = 'positive') AS fp,
    count(*) FILTER (sentiment = 'positive' AND predictions = 'negative') AS fn,
    count(*) FILTER (sentiment = 'positive' AND predictions = 'positive') AS tp"""

CONFUSION_CELLS = """
    unnest(['negative', 'negative', 'positive', 'positive']) AS sentiment,
    unnest(['negative', 'positive', 'negative', 'positive']) AS predictions,
    unnest([tn, fp, fn, tp]) AS n_reviews"""
