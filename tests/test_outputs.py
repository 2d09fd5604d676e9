"""Overwriting outputs: failure handling, crash recovery and version retention limits."""

import pytest
from pyspark.sql import functions as F

from reeltone import cli, storage
from reeltone.session import configured
from reeltone.sources import outputs
from reeltone.sources.outputs import (
    recover_interrupted_swaps,
    list_replaced_versions,
    write_csv,
    write_lines,
    write_table,
)
from tests.helpers import as_tuples, create_df


def simulate_crash_at_rename(monkeypatch, rename_no, write):
    """Run a write and simulate a killed process by failing all storage access from the given rename onward."""
    original_move, move_calls = storage.move, []

    def move_or_crash(*args):
        move_calls.append(args)
        if len(move_calls) == rename_no:
            patch.setattr(storage, "_locate", lambda *_: 1 / 0)
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", move_or_crash)
        write()


def sizes(spark, paths):
    return [spark.read.parquet(path).count() for path in paths]


@pytest.mark.parametrize("name", ["out", "method=a%2Fb c"])
def test_recovery_completes_swap_after_crash_between_renames(
    spark, tmp_path, monkeypatch, name
):
    path = f"{tmp_path}/{name}"
    write_table(spark.range(3), path)
    simulate_crash_at_rename(monkeypatch, 1, lambda: write_table(spark.range(4), path))
    assert recover_interrupted_swaps(spark, str(tmp_path)) == [] and sizes(
        spark, [path]
    ) == [3]

    simulate_crash_at_rename(monkeypatch, 2, lambda: write_table(spark.range(5), path))
    assert not (tmp_path / name).exists()
    assert recover_interrupted_swaps(spark, str(tmp_path)) == [path]
    assert sizes(
        spark, [path, *list_replaced_versions(spark, str(tmp_path))[name]]
    ) == [5, 3]


def test_failed_rerun_after_crash_still_recovers_output(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/out"
    write_table(spark.range(3), path)
    simulate_crash_at_rename(monkeypatch, 2, lambda: write_table(spark.range(5), path))
    with pytest.raises(Exception, match="stopped for the test"):
        write_table(
            spark.range(0, 9, 1, 1).filter(
                "raise_error('stopped for the test') IS NULL"
            ),
            path,
        )
    assert sizes(spark, [path]) == [5] and {
        entry.name for entry in tmp_path.iterdir()
    } == {"out", "_replaced"}


@pytest.mark.parametrize(
    "write", [write_table, write_csv, lambda df, path: write_table(df, path, ["part"])]
)
def test_rerun_with_identical_rows_retains_no_previous_version(spark, tmp_path, write):
    df = create_df(
        spark,
        "part int, one string, other string",
        [(1, "a", None), (2, "b", "c"), (2, "b", "c")],
    )
    for n_files in (1, 2, 3):
        write(df.repartition(n_files), f"{tmp_path}/out")
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]

    changed_dfs = [
        df.distinct(),
        df.toDF("part", "other", "one").select(df.columns),
        df.toDF("part", "x", "y"),
    ]
    for n_versions, changed_df in enumerate(changed_dfs, start=1):
        assert as_tuples(write(changed_df, f"{tmp_path}/out")) == as_tuples(changed_df)
        assert len(list_replaced_versions(spark, str(tmp_path))["out"]) == n_versions


def test_detects_microsecond_and_report_line_order_changes(spark, tmp_path):
    for micros in (1, 2):
        write_table(
            spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("at")),
            f"{tmp_path}/times",
        )
    for lines in ("ab", "ab", "ba"):
        write_lines(create_df(spark, "line string", lines), f"{tmp_path}/report")
    versions = list_replaced_versions(spark, str(tmp_path))
    assert {name: len(paths) for name, paths in versions.items()} == {
        "times": 1,
        "report": 1,
    }


def test_overwrites_unreadable_output(spark, tmp_path):
    (tmp_path / "out").mkdir()
    # A synthetic, deliberately corrupted file.
    (tmp_path / "out" / "part-00000.parquet").write_text("cut off")
    assert write_table(spark.range(2), f"{tmp_path}/out").count() == 2


def test_enforces_retention_limit_and_lists_versions_to_expire(spark, tmp_path, capsys):
    path = f"{tmp_path}/out"
    with configured(spark, {outputs.MAX_KEPT_VERSIONS_KEY: "2"}):
        for n_rows in (1, 2, 3):
            write_table(spark.range(n_rows), path)
        with pytest.raises(FileExistsError, match="2 replaced version"):
            write_table(spark.range(4), path)
    assert cli.main(["outputs", "--folder", str(tmp_path), "--keep", "1"]) == 0
    assert sizes(spark, [path, *capsys.readouterr().out.splitlines()]) == [3, 1]
    assert len(list((tmp_path / "_replaced").iterdir())) == 2
