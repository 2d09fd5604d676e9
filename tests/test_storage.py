"""Tests for reading reviews, overwriting outputs, model persistence and batch table updates."""

import csv
from dataclasses import replace
from types import SimpleNamespace

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME

from reeltone import files, storage
from reeltone.queries.inputs import saved_models
from reeltone.sources import batches, models
from reeltone.sources.batches import BatchTables, TableSpec
from reeltone.sources.outputs import write_csv, write_table
from reeltone.sources.reviews import read_reviews
from reeltone.streaming.job import merge_by_sum
from tests.awkward_tables import TEXTS
from tests.helpers import as_tuples, local_path, read_csv_folder, create_df

# Synthetic strings that CSV readers and writers tend to corrupt.
EDGE_CASE_TEXTS = [
    *TEXTS,
    "\r",
    "\r\n",
    '"',
    '""',
    '\\"',
    'ends in "',
    "\\",
    "\n\nblank lines\n\n",
    "\x00",
]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    df = create_df(spark, "review_id long, review string", enumerate(EDGE_CASE_TEXTS))
    expected = [
        (review_id, text or None) for review_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert as_tuples(write_csv(df, f"{tmp_path}/out")) == expected
    assert as_tuples(read_reviews(spark, f"{tmp_path}/out")) == expected

    csv_rows = read_csv_folder(tmp_path / "out")
    assert (
        sorted((int(row["review_id"]), row["review"] or None) for row in csv_rows)
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_rows_are_numbered_by_file_name_and_position(spark, tmp_path, line_end):
    for name, texts in (("a.csv", EDGE_CASE_TEXTS[:5]), ("b.csv", EDGE_CASE_TEXTS[5:])):
        with (tmp_path / name).open("w", newline="", encoding="utf-8-sig") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows(
                [("review", "user.name"), *((text, "x") for text in texts)]
            )
    expected = [
        (review_id, text or None, "x")
        for review_id, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    assert as_tuples(read_reviews(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("ids", "message"),
    [
        (("7", "7"), "2 rows have 7"),
        (("1", ""), "missing"),
        (("1", "r2"), "not a whole number"),
    ],
)
def test_invalid_review_ids_are_rejected(spark, tmp_path, ids, message):
    (tmp_path / "ids.csv").write_text(
        "review_id,review\n" + "".join(f"{review_id},fine\n" for review_id in ids)
    )
    with pytest.raises(ValueError, match=message):
        read_reviews(spark, f"{tmp_path}/ids.csv")


def test_reads_reviews_from_parquet_and_catalog(spark, tables):
    reviews_df = tables.read("test_reviews")
    assert as_tuples(
        read_reviews(spark, tables.path("test_reviews"), labelled=True)
    ) == as_tuples(reviews_df)
    reviews_df.drop("review_id").createOrReplaceTempView("reviews_without_ids")
    numbered_df = read_reviews(spark, "table:reviews_without_ids")
    assert [row[0] for row in as_tuples(numbered_df)] == list(
        range(1, reviews_df.count() + 1)
    )


def test_errors_name_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_reviews(spark, f"{tmp_path}/absent.csv")
    (tmp_path / "plain.csv").write_text("review\nfine\n")
    with pytest.raises(ValueError, match="sentiment"):
        read_reviews(spark, f"{tmp_path}/plain.csv", labelled=True)


def test_rerun_replaces_output_only_after_successful_write(spark, tmp_path):
    path = f"{tmp_path}/out"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped for the test"):
        write_table(
            spark.range(5).filter("raise_error('stopped for the test') IS NULL"), path
        )
    assert spark.read.parquet(path).count() == 3
    assert write_table(spark.range(2), path).count() == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_failure_between_renames_restores_previous_output(spark, tmp_path, monkeypatch):
    write_table(spark.range(3), f"{tmp_path}/out")
    move = storage.move
    monkeypatch.setattr(
        storage, "move", lambda *args: 1 / 0 if "_staged" in args[1] else move(*args)
    )
    with pytest.raises(ZeroDivisionError):
        write_table(spark.range(2), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_pagination_returns_all_models(tables, monkeypatch):
    expected = [
        (model.name, model.weights.n_rows)
        for model in saved_models(tables).all_models()
    ]
    monkeypatch.setattr(models, "MODELS_PER_PAGE", 4)
    assert [
        (model.name, model.weights.n_rows)
        for model in saved_models(tables).all_models()
    ] == expected


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scoped_checkpoint_and_scratch_folder_are_cleaned_up_on_error(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), storage.held(
        materialized_df
    ) as df, storage.scratch_folder(spark) as folder:
        df.write.parquet(folder)
        assert (
            len(set(checkpoint_dir.iterdir()) - before) == 1
            and local_path(folder).exists()
        )
        raise ZeroDivisionError
    assert (
        set(checkpoint_dir.iterdir()) <= before
        and not local_path(folder).exists()
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ("s3a://bucket/a b", "s3://bucket/a%20b"),
        ("S3N://bucket/k", "s3://bucket/k"),
        ("hdfs://n:1/k", "hdfs://n:1/k"),
    ],
)
def test_converts_spark_uris_to_arrow_uris(given, expected):
    assert files.to_arrow_uri(given) == expected


def test_batches_are_idempotent_and_compaction_preserves_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLDERS_PER_COMPACTION", 2)
    monkeypatch.setattr(batches, "MARKERS_PER_FOLDER", 3)
    schema = "word string, uses long"
    table_specs = {
        "totals": TableSpec(schema, merge_by_sum("word")),
        "log": TableSpec(schema),
    }
    batch_tables = BatchTables(spark, str(tmp_path), table_specs)
    assert batch_tables.read("totals").isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 0, 4, 5):
        batch_df = create_df(
            spark, schema, [("all", 1), (f"only {batch_id}", batch_id)]
        )
        batch_tables.apply(f"batch_{batch_id}", {"totals": batch_df, "log": batch_df})
    assert batch_tables.applied_batches() == [
        f"batch_{batch_id}" for batch_id in range(6)
    ]
    assert as_tuples(batch_tables.read("totals")) == [
        ("all", 6),
        *((f"only {n}", n) for n in range(6)),
    ]
    assert batch_tables.read("log").count() == 12
    assert not any(
        "batch_0" in path for path in batch_tables.read("totals").inputFiles()
    )
    reloaded_df = BatchTables(spark, str(tmp_path), table_specs).read("log")
    assert as_tuples(reloaded_df) == as_tuples(batch_tables.read("log"))
    assert len({path.rsplit("/", 1)[0] for path in reloaded_df.inputFiles()}) == 2


def test_compaction_failure_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FOLDERS_PER_COMPACTION", 2)
    batch_tables = BatchTables(spark, str(tmp_path), {"log": TableSpec("id long")})
    commit = storage.create_marker

    def apply_batch(batch_id):
        batch_tables.apply(
            f"batch{batch_id}", {"log": spark.range(batch_id, batch_id + 1)}
        )

    def fail_compaction_commit(session, path):
        if not path.endswith("batch1"):
            raise ConnectionError("stopped for the test")
        return commit(session, path)

    apply_batch(0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "create_marker", fail_compaction_commit)
        apply_batch(1)
    for batch_id in range(1, 5):
        apply_batch(batch_id)
        assert as_tuples(batch_tables.read("log")) == list(zip(range(batch_id + 1)))


def test_file_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    assert storage.list_names(spark, str(tmp_path)) == []
    names = sorted(f"{i} é,%20.csv" for i in range(200))
    for name in names:
        (tmp_path / name).write_text("review\n")
    df = spark.read.text(str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    uris, send = df.inputFiles(), client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(args[0]) or send(*args, **kwargs),
    )
    assert storage.list_names(spark, str(tmp_path)) == names and sorted(
        storage.input_files(df)
    ) == sorted(uris)
    assert (
        len([call for call in calls if not call.startswith(MEMORY_COMMAND_NAME)]) < 100
    )
