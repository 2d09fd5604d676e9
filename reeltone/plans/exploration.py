"""Exploratory data analysis report for the training and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.labels import CLASSES
from reeltone.operators import lengths, profiling
from reeltone.operators.cleaning import Cleaner
from reeltone.operators.language import Language
from reeltone.operators.rows import require_columns, get_training_rows
from reeltone.session import run_concurrently, create_local_df
from reeltone.sources.outputs import write_table
from reeltone.storage import join_path, materialize

CHAR_BINS = 50

# Word counts are charted for both sets, and character counts for the training set only.
CHARTED_MEASURES = {"train": ("words", "chars"), "test": ("words",)}
CHART_KEYS = ("dataset", "measure")

ALL_CLASSES = "all"


def compute_chart_frequencies(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the length frequencies for all charts, by ``dataset`` and ``measure``."""
    frequency_dfs = {
        name: lengths.count_length_frequencies(
            reviews_df, measures=CHARTED_MEASURES[name]
        )
        for name, reviews_df in {"train": train_df, "test": test_df}.items()
    }
    return materialize(profiling.union_with_key(frequency_dfs))


def describe_by_class(datasets: dict[str, DataFrame]) -> DataFrame:
    """Summarize lengths per dataset and measure, overall and by class, including empty groups."""
    keys = ["dataset", "subset", "measure"]
    reviews_df = profiling.union_with_key(
        {name: df.select("review", "sentiment") for name, df in datasets.items()}
    )
    sentiment = F.col("sentiment")
    subsets = F.array_compact(
        F.array(F.lit(ALL_CLASSES), F.when(sentiment.isin(*CLASSES), sentiment))
    )
    frequencies_df = lengths.count_length_frequencies(
        reviews_df.withColumn("subsets", subsets), ["dataset", "subsets"]
    ).withColumn("subset", F.explode_outer("subsets"))
    expected_groups = [
        dict(zip(keys, (dataset, subset, measure)))
        for dataset in datasets
        for subset in (ALL_CLASSES, *CLASSES)
        for measure in lengths.MEASURES
    ]
    groups_df = create_local_df(
        reviews_df.sparkSession,
        expected_groups,
        "dataset string, subset string, measure string",
    )
    return groups_df.join(lengths.describe(frequencies_df, keys), keys, "left").fillna(
        {"n": 0}
    )


def get_top_words_by_class(
    reviews_df: DataFrame, language: Language, n_words: int = 10
) -> DataFrame:
    """Return each class's most frequent words after deduplicating by text. Markup is not stripped."""
    train_df = get_training_rows(reviews_df.select("review_id", "review", "sentiment"))
    cleaned_df = Cleaner.named("exploratory", language).clean(train_df)
    return profiling.top_words(
        profiling.word_counts(cleaned_df, ["sentiment"]), ["sentiment"], n_words
    )


def explore(
    train_df: DataFrame, test_df: DataFrame, language: Language, output_dir: str
) -> DataFrame:
    """Write the report and its chart data as tables, and return the report.

    The report has one ``figure`` per ``dataset``, ``section`` and ``item``, covering row counts,
    length statistics, duplicates, class balance and the most frequent words.
    """
    for reviews_df in (train_df, test_df):
        require_columns(reviews_df, "review", "sentiment")
    frequencies_df = compute_chart_frequencies(train_df, test_df)
    is_word_count = F.col("measure") == "words"
    histograms_df = lengths.compute_histogram(
        frequencies_df.filter(is_word_count), CHART_KEYS
    ).unionByName(
        lengths.compute_histogram(
            frequencies_df.filter(~is_word_count), CHART_KEYS, CHAR_BINS
        )
    )
    report_df, *_ = run_concurrently(
        train_df.sparkSession,
        [
            lambda: write_table(
                _build_report(train_df, test_df, frequencies_df, language),
                join_path(output_dir, "report"),
            ),
            lambda: write_table(
                histograms_df, join_path(output_dir, "length_histograms")
            ),
            lambda: write_table(
                lengths.density(frequencies_df, CHART_KEYS),
                join_path(output_dir, "length_density"),
            ),
        ],
    )
    return report_df


def _build_report(
    train_df: DataFrame,
    test_df: DataFrame,
    frequencies_df: DataFrame,
    language: Language,
) -> DataFrame:
    count_cols = {"rows": "*", "reviews": "review", "sentiments": "sentiment"}
    count_aggs = [F.count(column).alias(item) for item, column in count_cols.items()]
    shapes_df = profiling.union_with_key(
        {"train": train_df.agg(*count_aggs), "test": test_df.agg(*count_aggs)}
    )

    charts = [
        {"dataset": dataset, "measure": measure}
        for dataset, measures in CHARTED_MEASURES.items()
        for measure in measures
    ]
    stats_df = (
        create_local_df(train_df.sparkSession, charts, "dataset string, measure string")
        .join(lengths.describe(frequencies_df, CHART_KEYS), list(CHART_KEYS), "left")
        .fillna({"n": 0})
    )
    duplicates_df = profiling.count_duplicates(train_df).filter(
        F.col("basis") == "review_sentiment"
    )
    label_counts_df = (
        train_df.filter(F.col("sentiment").isNotNull()).groupBy("sentiment").count()
    )
    top_words_df = get_top_words_by_class(train_df, language)

    train_lit = F.lit("train")
    section_dfs = [
        shapes_df.select("dataset", F.lit("shape"), _unpivot_columns(list(count_cols))),
        stats_df.select("dataset", "measure", _unpivot_columns(lengths.STATISTICS)),
        duplicates_df.select(
            train_lit, F.lit("duplicates"), F.lit("rows"), "n_duplicates"
        ),
        label_counts_df.select(train_lit, F.lit("labels"), "sentiment", "count"),
        top_words_df.select(
            train_lit, F.concat(F.lit("top_"), "sentiment"), "word", "occurrences"
        ),
    ]
    renamed_dfs = (
        df.toDF("dataset", "section", "item", "figure") for df in section_dfs
    )
    return reduce(DataFrame.union, renamed_dfs)


def _unpivot_columns(columns: Sequence[str]) -> Column:
    """Unpivot columns into (name, value) rows, casting the values to double."""
    map_args = (
        expr for name in columns for expr in (F.lit(name), F.col(name).cast("double"))
    )
    return F.explode(F.create_map(*map_args))
