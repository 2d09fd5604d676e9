"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reeltone import storage
from reeltone.llm import queries
from reeltone.llm.quality import classify_quality
from tests.helpers import as_tuples, local_path, create_df
from tests.llm.corpora import create_documents_df, generate_text

JUNK, NULL_TEXT, EMPTY_TEXT, SHOUTED_COPY, NEAR_COPY = range(100, 105)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a data directory with clean documents 0-99 (the last is very long) and injected edge cases."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = [*(generate_text(rng, 80) for _ in range(99)), generate_text(rng, 30_000)]
    # Synthetic low-quality texts and duplicates.
    texts += ["BUY!! NOW!! " * 40, None, "", texts[70].upper(), f"{texts[99]} ta"]
    rows = [
        (doc_id, text, "aa" if doc_id % 5 else None, ["web", "books", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    create_documents_df(
        spark, [*rows, rows[80], (None, generate_text(rng, 80))]
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        *((doc_id, 1, None if doc_id % 2 else 0) for doc_id in range(50)),
        (JUNK, 0, 0),
        (None, None, None),
    ]
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("stage", "dropped", "n_repeats"),
    [
        (corpus_pipeline.drop_low_quality, {JUNK, NULL_TEXT, EMPTY_TEXT}, 1),
        (corpus_pipeline.drop_exact_copies, {NULL_TEXT, 70}, 0),
        (corpus_pipeline.drop_near_copies, {EMPTY_TEXT, SHOUTED_COPY, NEAR_COPY}, 0),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_others(
    spark, planted, stage, dropped, n_repeats
):
    documents_df = spark.read.parquet(f"{planted}/documents.parquet")
    filtered_df = stage(spark, documents_df, planted)
    rows = as_tuples(filtered_df)
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and len(rows) == len(set(rows)) + n_repeats
    )
    assert set(rows) == {
        row for row in as_tuples(documents_df) if row[0] not in dropped
    }


def test_all_stages_handle_empty_input(spark, planted):
    assert all(
        stage(spark, create_documents_df(spark, []), planted).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_mix_and_encode_stages_handle_null_and_empty_texts(spark, planted):
    rows = [
        (1, None, None, "web"),
        (2, "", "aa", None),
        (3, "ta ri", "aa", "web"),
        (None, None, None, None),
    ]
    documents_df = create_documents_df(spark.newSession(), rows)
    original_conf = documents_df.sparkSession.conf.getAll
    mixed_df = corpus_pipeline.mix_sources(
        documents_df.sparkSession, documents_df, planted
    )
    assert mixed_df.dtypes == documents_df.dtypes and rows[2] in {
        row[:4] for row in as_tuples(mixed_df)
    } <= set(rows)
    encoded_rows = as_tuples(
        corpus_pipeline.encode_documents(
            documents_df.sparkSession, documents_df, planted
        )
    )
    assert [(row[0], bool(row[1]), row[2]) for row in encoded_rows] == [
        (doc_id, doc_id == 3, True) for doc_id in (None, 1, 2, 3)
    ]
    assert documents_df.sparkSession.conf.getAll == original_conf


def test_pipeline_encodes_weighted_mix_of_filtered_documents(spark, planted):
    documents_df = spark.read.parquet(f"{planted}/documents.parquet")
    clean_df = documents_df.filter(
        f"doc_id IS NULL OR doc_id NOT IN {(JUNK, NULL_TEXT, EMPTY_TEXT, 70, NEAR_COPY)}"
    ).distinct()
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (row[0], tokenizer.encode(row[1]), True)
        for row in as_tuples(queries.build_weighted_mix(clean_df).documents())
    ]
    shared_dir = local_path(storage.shared_folder(spark))
    original_conf = spark.conf.getAll
    existing_scratch_dirs = set(shared_dir.glob("scratch-*"))
    assert as_tuples(corpus_pipeline.run(spark, planted)) == expected
    assert (
        spark.conf.getAll == original_conf
        and set(shared_dir.glob("scratch-*")) <= existing_scratch_dirs
    )
    assert len(expected) > len({row[0] for row in expected})


def test_quality_stage_trains_on_all_trusted_texts_regardless_of_vocabulary_limit(
    spark, planted, monkeypatch
):
    documents_df = spark.read.parquet(f"{planted}/documents.parquet")
    captured_decisions = []

    def classify_and_capture(*args, **kwargs):
        captured_decisions.append(classify_quality(*args, **kwargs))
        return captured_decisions[-1]

    for options in ({}, {"max_vocabulary": 5}):
        monkeypatch.setattr(
            corpus_pipeline,
            "classify_quality",
            partial(classify_and_capture, **options),
        )
        retained_ids = {
            row.doc_id
            for row in corpus_pipeline.drop_low_quality(
                spark, documents_df, planted
            ).collect()
        }
        assert set(range(105)) - retained_ids == {JUNK, NULL_TEXT, EMPTY_TEXT}
    default_vocab_rows, small_vocab_rows = (
        as_tuples(df.select("doc_id", "perplexity", "limit").dropna())
        for df in captured_decisions
    )
    assert small_vocab_rows == [
        pytest.approx(row, rel=1e-5) for row in default_vocab_rows
    ]
