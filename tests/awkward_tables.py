"""Small edge-case tables. All data, including the malformed text and files, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
REVIEW_COLUMNS = {
    "review_id": LONG,
    "review": TEXT,
    "sentiment": TEXT,
    "title_id": LONG,
}

COLUMNS = {
    "train_reviews": REVIEW_COLUMNS,
    "test_reviews": REVIEW_COLUMNS,
    "review_feed": {
        "event_id": LONG,
        "review_id": LONG,
        "title_id": LONG,
        "platform": TEXT,
        "posted_at": UTC_TIMESTAMP,
        "received_at": UTC_TIMESTAMP,
        "review": TEXT,
    },
    "feed_labels": {"review_id": LONG, "sentiment": TEXT, "labelled_at": UTC_TIMESTAMP},
    "review_files": {"file_id": LONG, "file_name": TEXT, "content": TEXT},
    "stop_words": {"word": TEXT, "list_name": TEXT},
    "lexicon_lemmas": {"lemma": TEXT, "word_class": TEXT},
    "irregular_forms": {"form": TEXT, "word_class": TEXT, "lemma": TEXT},
    "token_tags": {"token": TEXT, "tag": TEXT},
    "saved_models": {"model_name": TEXT, "classifier": TEXT, "intercept": DOUBLE},
    "model_terms": {"model_name": TEXT, "term": TEXT, "idf": DOUBLE, "coef": DOUBLE},
    "documents": {"doc_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "toxic": pa.int32()},
    "pages": {"page_id": LONG, "html": TEXT},
}

TEXTS = [
    None,
    "",
    " \t\r\n",
    "NA",
    "null",
    "The movie, the FILM.",
    "A GREAT film!<br /><br />Loved it.",
    "a great film!<br /><br />loved it.",
    "  padded great story  ",
    "I don't think it's well-made... not good",
    "Why?! So bad<br />really",
    "2 < 3 but 5 > 4, <> and a stray < at the end",
    "<i>fine</i>\nacting<BR>and<br\N{NO-BREAK SPACE}/>more<a\nhref='x'>",
    "Café\N{NO-BREAK SPACE}naïve 10/10 x cafe\N{COMBINING ACUTE ACCENT}s",
    "cannot cannot wait, gonna love it; “wanna” gimmeabreak CAN-NOT",
    "«Quoted» it’s „dull“ and ‘slow’",
    "ΟΔΟΣ ΟΔΟΣ.Α İstanbul Straße ǅ 映画は良い Фильм",
    "great\x1cplot\x85dull\N{EM SPACE}cast\N{ZERO WIDTH SPACE}crew\N{IDEOGRAPHIC SPACE}end",
    "😀 great😀plot 𝐁𝐨𝐥𝐝 ｆｕｌｌ ½² snake_case",
    'a, "quoted" word, a lone \r, a CRLF \r\n and a backslash \\',
    "#hash \x00 nul \x01 and \x7f bytes",
    "stories ran loved zzz wolves churches women axes better ponies hopping skies",
    "bad bad bad bad plot plot",
    "x" * 5_000,
    "good cast " * 400,
]

POSITIVE_WORDS = "great good loved fine moving".split()
NEGATIVE_WORDS = "bad dull slow boring awful".split()
NEUTRAL_WORDS = "plot cast story the a acting stories one runs".split()
INVALID_LABELS = [None, "", "Positive", " positive", "1", "all"]

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

FILES = [
    ("plain.csv", "review,sentiment\ngreat plot,positive\ndull cast,negative\n"),
    ("plain.csv", "review,sentiment\nfetched again,positive\n"),
    ("retried.csv", None),
    (
        "retried.csv",
        '\N{BYTE ORDER MARK}"sentiment",id,review\r\n\r\npositive,1,"a, ""b""\r\nc"\r\n,2\r\n',
    ),
    ("retried.csv", None),
    ("unlabelled.csv", 'review\n""\n NA \nnull\nsays "hi" \\\nlone\rreturn'),
    (
        "twice.csv",
        "review,review,sentiment\nfirst,second,Positive\ngreat plot,,negative\nNA,,",
    ),
    ("header.csv", "\n\nreview,sentiment"),
    ("empty.csv", ""),
    ("blank.csv", "\N{BYTE ORDER MARK}\r\n\n"),
    ("blank.csv", "review\nreadable, but too late"),
    ("cut.csv", 'review,sentiment\n"never closed,positive\n'),
    ("after.csv", 'review,sentiment\n"closed" early,positive\n'),
    ("long.csv", "text,sentiment\none,two,three\n"),
    ("misnamed.csv", "Review, sentiment\nfine,positive\n"),
    ("huge.csv", 'review,sentiment\n"' + 'many ""quotes"", ' * 5_000 + '",negative\n'),
]

MODELS = [
    ("02.03.2025_18.40", "Logistic Regression", 0.05),
    ("28.12.2024_23.59", "Linear SVC", -0.1),
    ("01.01.2020_00.00", "Multinomial Naive Bayes", 0.0),
    ("31.04.2025_10.00", "Linear SVC", 0.2),
    ("01.06.2025_24.00", "Something Else", 0.0),
    ("1.6.2025_10.00", "Linear SVC", 0.0),
    ("01.06.2025_10.00\n", "Linear SVC", 0.3),
    ("01.01.0000_10.00", "Linear SVC", 0.3),
    ("no/terms", "Logistic Regression", 0.4),
]


def generate_review(rng, is_positive):
    """Generate a short review biased towards the given sentiment."""
    class_words, opposite_words = (
        (POSITIVE_WORDS, NEGATIVE_WORDS)
        if is_positive
        else (NEGATIVE_WORDS, POSITIVE_WORDS)
    )
    return " ".join(
        rng.choices(
            class_words * 3 + opposite_words + NEUTRAL_WORDS, k=rng.randint(1, 12)
        )
    )


def _reviews(rng, n_generated):
    rows = [(text, rng.choice(["positive", "negative"])) for text in TEXTS + TEXTS[:8]]
    rows += [
        (generate_review(rng, n % 2), "positive" if n % 2 else "negative")
        for n in range(n_generated)
    ]
    rows += [(f"stray label {n} plot", label) for n, label in enumerate(INVALID_LABELS)]
    rows += [
        ("This review was removed.", rng.choice(["positive", "negative", None]))
        for _ in range(30)
    ]
    ids = rng.sample(range(-50, 10**4), len(rows))
    rows_with_ids = [
        (review_id, *row, rng.choice([1, 2, None])) for review_id, row in zip(ids, rows)
    ]
    return [
        *rows_with_ids,
        (2**40, "first copy unlabelled", "positive", 1),
        (-99, "first copy unlabelled", "", 1),
    ]


def _generate_feed(rng):
    events = []
    for event_id, text in enumerate(
        TEXTS + [generate_review(rng, n % 2) for n in range(120)]
    ):
        event_time = (
            MONDAY + rng.randrange(-8, 110) * 6 * HOUR - rng.choice([0, 0, 1]) * TICK
        )
        delay = rng.choice(
            [0 * HOUR, HOUR, -HOUR, 24 * HOUR, 24 * HOUR + TICK, 400 * HOUR]
        )
        review_id = 7 if event_id % 3 == 2 else 100 + event_id - event_id % 11 // 10
        title_id = rng.choice([1, 1, 1, 2, 3, None])
        platform = rng.choice(["web", "web", "Web", "", None])
        posted_at = None if event_id % 9 == 4 else event_time
        events.append(
            (
                event_id,
                review_id,
                title_id,
                platform,
                posted_at,
                event_time + delay,
                text,
            )
        )
    before_1970 = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    events += [
        (900, 900, 4, "app", MONDAY, MONDAY + 900 * HOUR, "great"),
        (901, 900, 4, "app", MONDAY, MONDAY, "awful"),
        (902, 902, 4, "app", before_1970, before_1970, "dull"),
    ]
    return events + rng.sample(events, 25)


def _verdicts(rng, events):
    delays = [-TICK, 0 * HOUR, HOUR, 168 * HOUR, 168 * HOUR + TICK]
    sentiments = ["positive", "negative"] * 6 + INVALID_LABELS
    labels = [
        (event[1], rng.choice(sentiments), event[5] + rng.choice(delays))
        for event in events * 2
    ]
    tied_labels = [
        (900, "positive", MONDAY + 2000 * HOUR),
        (900, "negative", MONDAY + 2000 * HOUR),
    ]
    return [*labels[::2], *labels[:9], *tied_labels, (31_337, "positive", MONDAY)]


def _generate_model_terms(rng):
    edge_case_terms = ["café", "οδος", "映画は良い", "1010", "na", "x" * 5_000]
    return [
        (
            name,
            term,
            rng.uniform(1, 5),
            rng.gauss((term in POSITIVE_WORDS) - (term in NEGATIVE_WORDS), 0.7),
        )
        for name, _, _ in MODELS[:-1]
        for term in POSITIVE_WORDS + NEGATIVE_WORDS + NEUTRAL_WORDS + edge_case_terms
        if rng.random() < 0.85
    ]


def rows():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    events = _generate_feed(rng)
    documents = _reviews(rng, 40)
    english_stop_words = "the a it i its so why not but and can me don't the".split()
    return {
        "train_reviews": _reviews(rng, 70),
        "test_reviews": _reviews(rng, 30),
        "review_feed": events,
        "feed_labels": _verdicts(rng, events),
        "review_files": [
            (file_id, *file) for file_id, file in enumerate(FILES, start=1)
        ][::-1],
        "stop_words": [(word, "english") for word in english_stop_words]
        + [("one", "extended"), ("great", "other")],
        "lexicon_lemmas": [
            *(
                (noun, "n")
                for noun in "story wolf church woman ax axe axis run acting cast".split()
            ),
            *((verb, "v") for verb in "run love hop move act cast".split()),
            *((adjective, "a") for adjective in "good well moving fine".split()),
            ("well", "r"),
        ],
        "irregular_forms": [
            ("ran", "v", "run"),
            ("ran", "v", "run"),
            ("axes", "n", "axis"),
            ("better", "a", "well"),
            ("better", "a", "good"),
            ("churches", "n", "kirk"),
        ],
        "token_tags": [
            ("ran", "VBD"),
            ("loved", "VBD"),
            ("better", "JJR"),
            ("runs", None),
            ("axes", ""),
        ],
        "saved_models": MODELS,
        "model_terms": _generate_model_terms(rng),
        "documents": [row[:2] for row in documents],
        "labels": [
            (row[0], rng.choice([0, 0, 1, 1, 2, None])) for row in documents[::2]
        ]
        + [(10**9, 1)],
        "pages": list(enumerate(TEXTS)),
    }


def write(folder, **overrides):
    """Write the tables to ``folder`` as Parquet and return its path. ``overrides`` replaces rows by table name."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table in (rows() | overrides).items():
        records = [dict(zip(COLUMNS[name], row)) for row in table]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(COLUMNS[name])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)
