"""Tests for the CLI and its settings file."""

import csv
import json

import pytest

from reeltone import cli
from reeltone.queries import rows_sql
from reeltone.streaming.scoring import EventPredictions
from tests.helpers import assert_matches_duckdb, read_csv_folder, read_rows


def write_csv_file(path, records, columns):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def write_settings(folder, **values):
    (folder / "settings.json").write_text(
        json.dumps({"workspace": str(folder / "work"), **values})
    )
    return ["--settings", str(folder / "settings.json")]


def test_train_and_infer_on_csv_files(spark, sample_dir, tmp_path, capsys):
    test_rows = read_rows(sample_dir, "test_reviews")
    columns = ["review", "sentiment"]
    settings_args = write_settings(
        tmp_path,
        training_data=write_csv_file(
            tmp_path / "train.csv", read_rows(sample_dir, "train_reviews"), columns
        ),
        inference_data=write_csv_file(tmp_path / "test.csv", test_rows, columns),
        training={"classifier": "Logistic Regression", "sample_size": 1000},
    )
    assert cli.main(["infer", *settings_args]) == 1
    assert "holds no model" in capsys.readouterr().err

    assert cli.main(["train", *settings_args]) == 0
    assert cli.main(["infer", *settings_args]) == 0
    assert (
        float(capsys.readouterr().out.split("Test Accuracy: ")[1].split("%")[0]) >= 75
    )
    (output_dir,) = (tmp_path / "work").glob("predictions_*")
    predictions = sorted(
        read_csv_folder(output_dir), key=lambda record: int(record["review_id"])
    )
    assert [record["review"] for record in predictions] == [
        row["review"] or "" for row in test_rows
    ]

    unlabelled_path = write_csv_file(
        tmp_path / "new.csv", test_rows[:5], ["title_id", "review"]
    )
    options = [
        "--input",
        unlabelled_path,
        "--output",
        f"{tmp_path}/mine",
        "--model",
        output_dir.name.split("_", 1)[1],
    ]
    for _ in range(2):
        assert cli.main(["infer", *settings_args, *options]) == 0
    assert "Test Accuracy" not in capsys.readouterr().out
    assert (
        sorted(
            read_csv_folder(tmp_path / "mine"), key=lambda record: record["review_id"]
        )
        == predictions[:5]
    )


def test_compare_reports_skipped_cleaner(spark, tables, tmp_path, capsys, monkeypatch):
    leaderboard_df = spark.sql("SELECT 1 AS place")
    monkeypatch.setattr(
        cli.experiments,
        "compare_models",
        lambda *args: "lemma" not in args[-1] and leaderboard_df,
    )
    data_paths = {
        "training_data": tables.path("train_reviews"),
        "inference_data": tables.path("test_reviews"),
    }
    assert cli.main(["compare", *write_settings(tmp_path, **data_paths)]) == 0
    assert "'lemma' is left out" in capsys.readouterr().err


def test_explore_writes_report_and_charts(tables, tmp_path, capsys):
    data_paths = {
        "training_data": tables.path("train_reviews"),
        "inference_data": tables.path("test_reviews"),
    }
    assert cli.main(["explore", *write_settings(tmp_path, **data_paths)]) == 0
    assert "top_positive" in capsys.readouterr().out
    output_names = sorted(
        path.name for path in (tmp_path / "work" / "exploration").iterdir()
    )
    assert output_names == ["length_density", "length_histograms", "report"]


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert "dedupe_reviews: Keep the first training row" in capsys.readouterr().out

    command = ["query", "dedupe_reviews", "--tables", awkward_dir]
    assert cli.main([*command, "--output", f"{tmp_path}/out"]) == 0
    assert_matches_duckdb(
        spark.read.parquet(f"{tmp_path}/out"), awkward_dir, rows_sql.DEDUPE_REVIEWS
    )
    assert cli.main([*command, "--workspace", str(tmp_path)]) == 1
    assert "takes no workspace" in capsys.readouterr().err
