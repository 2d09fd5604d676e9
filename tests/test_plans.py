"""Tests for query plan properties that affect scalability but are not visible in query results."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reeltone.operators import lookup
from reeltone.operators.cleaning import Cleaner, tokenize_for_cleaners
from reeltone.operators.lookup import Lookup
from reeltone.operators.row_scoring import with_scores
from reeltone.plans import inference
from reeltone.queries import (
    cleaning,
    evaluation,
    features,
    feed,
    profiles,
    rows,
    training,
)
from reeltone.queries.inputs import load_latest_model
from reeltone.sources import tables as tables_module
from reeltone.sources.tables import spread
from reeltone.storage import StoredSize
from reeltone.streaming.copies import deduplicate_stream
from tests.helpers import as_dicts, as_tuples, assert_same_rows


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function that returns the physical plan a DataFrame would have on large tables."""
    monkeypatch.setattr(tables_module, "spread", lambda df, *_: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_inputs(plan):
    """Return the plan line of the child operator of each shuffle exchange."""
    return re.findall(r"- Exchange .*\n(.*)", plan)


def get_shuffled_columns(formatted_plan):
    """Return the input column names of all shuffle exchanges."""
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", formatted_plan))
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_basic,
        cleaning.stem_corpus,
        features.extract_terms,
        profiles.text_lengths,
    ],
)
def test_text_queries_avoid_shuffles_and_python_udfs(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not get_shuffle_inputs(plan) and "Python" not in plan and "Arrow" not in plan
    assert "ReadSchema: struct<review_id:bigint,review:string>" in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (rows.dedupe_reviews, 1),
        (profiles.duplicate_groups, 1),
        (profiles.top_words_by_sentiment, 3),
        (cleaning.lemmatize_by_pos, 1),
        (evaluation.score_with_saved_models, 1),
        (feed.attach_truth, 2),
    ],
)
def test_partial_aggregation_precedes_every_shuffle(
    spark, awkward_dir, plan_of, query, n_shuffles
):
    shuffle_inputs = get_shuffle_inputs(plan_of(query(spark, awkward_dir)))
    assert len(shuffle_inputs) == n_shuffles
    assert all("partial" in operator.lower() for operator in shuffle_inputs)


@pytest.mark.parametrize("query", [rows.encode_labels, profiles.label_distribution])
def test_unused_review_column_is_pruned(spark, awkward_dir, plan_of, query):
    assert "review:string" not in plan_of(query(spark, awkward_dir))


def test_file_validation_does_not_shuffle_file_content(spark, awkward_dir, plan_of):
    shuffled_cols = get_shuffled_columns(
        plan_of(rows.validate_review_files(spark, awkward_dir), mode="formatted")
    )
    assert "file_id" in shuffled_cols and not shuffled_cols & {
        "content",
        "text",
        "lines",
        "records",
    }


@pytest.mark.parametrize("query", [evaluation.batch_predict, training.train_then_infer])
def test_inference_scans_reviews_once_without_shuffling(
    spark, awkward_dir, plan_of, monkeypatch, query
):
    write, written_dfs = inference.write_table, []
    monkeypatch.setattr(
        inference,
        "write_table",
        lambda df, path: written_dfs.append(df) or write(df, path),
    )
    result_plan = plan_of(query(spark, awkward_dir))
    scoring_plan = plan_of(written_dfs[0])
    assert not get_shuffle_inputs(scoring_plan) and not get_shuffle_inputs(result_plan)
    assert scoring_plan.count("FileScan") == scoring_plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("cleaner", ["lemma", "noun_lemma", "lemma_in_context"])
def test_scoring_with_lemmatization_does_not_shuffle(tables, plan_of, cleaner):
    model = replace(
        load_latest_model(tables), cleaner=Cleaner.named(cleaner, tables.language)
    )
    plan = plan_of(with_scores(tables.read("test_reviews"), model))
    assert (
        not get_shuffle_inputs(plan)
        and plan.count("FileScan") == 1
        and "ExistingRDD" not in plan
    )


def test_small_margin_table_is_joined_without_shuffle_when_model_exceeds_broadcast_limit(
    tables, plan_of
):
    model = load_latest_model(tables)
    reviews_df = tables.read("test_reviews")
    scored_df = with_scores(
        reviews_df,
        replace(model, weights=replace(model.weights, n_bytes=2**40)),
        keep_tokens=False,
    )
    assert not get_shuffle_inputs(plan_of(scored_df))
    assert_same_rows(
        as_dicts(scored_df), as_dicts(with_scores(reviews_df, model, keep_tokens=False))
    )


def test_basic_stem_and_lemma_cleaners_share_tokenization(tables):
    names = ("basic", "stem", "lemma", "preserve_exclamations")
    cleaners = [Cleaner.named(name, tables.language) for name in names]
    basic, stem, lemma, exclamations = tokenize_for_cleaners(
        tables.read("test_reviews"), cleaners
    )
    assert basic is stem is lemma is not exclamations


def test_lookup_above_broadcast_limit_uses_salted_join(
    spark, plan_of, many_partitions, monkeypatch
):
    word_lookup = Lookup.of(spark.sql("SELECT 'the' AS word, 1 AS value"), "word")
    tokens_df = spark.range(4_000).withColumn("word", F.lit("the")).checkpoint()
    assert "BroadcastExchange" in plan_of(word_lookup.attach_to(tokens_df, ["id"]))

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", word_lookup.n_bytes - 1)
    joined_df = word_lookup.attach_to(tokens_df, ["id"])
    assert "BroadcastExchange" not in plan_of(joined_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 2_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_shuffles_only_rare_words(spark, plan_of, monkeypatch, how):
    words_df = spark.range(100).selectExpr("string(id) AS word", "id AS idf")
    word_lookup = Lookup.of(words_df, "word", rarity="idf")
    tokens_df = spark.range(2_000).selectExpr(
        "id", "string(nullif(2000 div (id + 1), 7)) AS word"
    )
    expected = as_tuples(word_lookup.attach_to(tokens_df, ["id"], how))

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", word_lookup.n_bytes // 2)
    assert as_tuples(word_lookup.attach_to(tokens_df, ["id"], how)) == expected
    salted_join = Lookup._salted_join
    shuffled_dfs = []
    monkeypatch.setattr(
        Lookup,
        "_salted_join",
        lambda *args: shuffled_dfs.append(args[1]) or salted_join(*args),
    )
    assert "SortMergeJoin" in plan_of(word_lookup.attach_to(tokens_df, ["id"], how))
    assert 0 < shuffled_dfs[0].count() < 200


def test_redelivered_events_are_deduplicated_before_shuffle(spark, tmp_path):
    events_df = spark.range(0, 9_000, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS event_id"
    )
    events_df.write.parquet(f"{tmp_path}/in")
    writer = deduplicate_stream(
        spark.readStream.schema(events_df.schema).parquet(f"{tmp_path}/in")
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6_001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 1
    )


def test_table_is_repartitioned_only_if_scan_would_leave_cores_idle(
    spark, tables, tmp_path
):
    one_row_group_df = tables.read("train_reviews")
    one_row_group_df.repartition(4).write.parquet(f"{tmp_path}/four")
    four_files_df = spark.read.parquet(f"{tmp_path}/four")
    assert spread(four_files_df, StoredSize(2**40, 4), "review_id") is four_files_df
    assert (
        spread(
            one_row_group_df, StoredSize(2**40, 1), "review_id"
        ).rdd.getNumPartitions()
        == 4
    )
    assert (
        spread(
            one_row_group_df, tables.size("train_reviews"), None
        ).rdd.getNumPartitions()
        == 4
    )
