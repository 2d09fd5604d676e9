"""Tests for the Merkle manifest against in-memory reference trees."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltone.llm import merkle
from reeltone.llm.merkle import Manifest, write_manifest
from reeltone.session import configured
from tests.helpers import as_dicts, as_tuples, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, sort_rows
from tests.llm.plain_merkle import fold, hash_leaf, reference_manifest, postorder

FIELDS = ("text", "lang", "source")

# Cover single-leaf trees, perfect trees, and sizes just below or above a block boundary. The last two
# group names sort differently in UTF-8 and UTF-16.
GROUP_SIZES = {None: 5, "": 1, "aa": 70, "bb": 16, "cc": 17, "dd": 2, "～": 3, "😀": 4}
LANGUAGES = [language for language, size in GROUP_SIZES.items() for _ in range(size)]
ROWS = [
    (
        n * 37 % 211 - 50,
        EDGE_CASE_TEXTS[n] if n < len(EDGE_CASE_TEXTS) else f"text {n}",
        language,
        "web" if n % 3 else None,
    )
    for n, language in enumerate(LANGUAGES)
]


def build_expected_manifest(rows):
    return reference_manifest((row[2], row[0], hash_leaf(*row)) for row in rows)


def collect_sorted(df):
    return sorted((tuple(row.values()) for row in as_dicts(df)), key=str)


@pytest.fixture(scope="module", params=[2, 10])
def manifest(request, spark, tmp_path_factory):
    """Write a manifest for ROWS using four-leaf blocks or a single block, then reopen it."""
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(
        create_documents_df(spark, ROWS),
        manifest_dir,
        FIELDS,
        group_column="lang",
        block_levels=request.param,
    )
    return Manifest(spark, manifest_dir)


def test_proofs_match_reference_tree(spark, manifest):
    proofs, _ = build_expected_manifest(ROWS)
    assert (
        collect_sorted(manifest.proofs()) == sorted(proofs, key=str)
        and manifest.root == proofs[0][3]
    )
    requested_ids_df = create_df(
        spark, "doc_id long", zip([proofs[40][0], proofs[40][0], 999, None])
    )
    assert collect_sorted(manifest.proofs(requested_ids_df)) == [proofs[40]]


def test_log_stores_each_tree_in_postorder(manifest):
    _, trees = build_expected_manifest(ROWS)
    assert as_tuples(manifest.log()) == sort_rows(
        (group, position, *node)
        for group, levels in trees.items()
        for position, node in enumerate(postorder(levels, len(levels) - 1))
    )


def test_verify_rejects_only_modified_and_unknown_rows(spark, manifest):
    # Simulate tampering: null to empty string, shifted field boundary, changed last character, changed language.
    tampered_rows = [
        (ROWS[0][0], "", *ROWS[0][2:]),
        (ROWS[20][0], "text 20a", "a", ROWS[20][3]),
    ]
    tampered_rows += [
        (ROWS[10][0], ROWS[10][1][:-1] + "!", *ROWS[10][2:]),
        (*ROWS[30][:2], "bb", ROWS[30][3]),
    ]
    proofs_by_id = {proof[0]: proof for proof in build_expected_manifest(ROWS)[0]}
    expected = [(999, *[None] * 5, False)]
    expected += [
        (
            *proofs_by_id[row[0]],
            fold(hash_leaf(*row), proofs_by_id[row[0]][4]),
            row in ROWS,
        )
        for row in ROWS + tampered_rows
    ]
    current_df = create_documents_df(
        spark, [*ROWS, *tampered_rows, (999, "new", "aa", None)]
    )
    assert collect_sorted(manifest.verify(current_df)) == sorted(expected, key=str)


def test_verify_spreads_skewed_id_across_partitions(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(merkle, "STRIP_ROWS", 20)
    manifest = write_manifest(
        create_documents_df(spark, ROWS),
        str(tmp_path),
        FIELDS,
        group_column="lang",
        block_levels=4,
    )
    proofs_by_id = {proof[0]: proof for proof in build_expected_manifest(ROWS)[0]}
    # Create a hot key from synthetic duplicates and modified versions of one row.
    rows = [
        *ROWS,
        *[ROWS[20]] * 500,
        *((ROWS[20][0], f"version {n}", "aa", None) for n in range(500)),
    ]
    expected = [
        (
            *proofs_by_id[row[0]],
            fold(hash_leaf(*row), proofs_by_id[row[0]][4]),
            row in ROWS,
        )
        for row in rows
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted(
            manifest.verify(create_documents_df(spark, rows)).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert [row[:-1] for row in actual] == sorted(expected, key=str)
    assert max(Counter(row[-1] for row in actual).values()) < 0.6 * len(rows)


def test_changes_reports_deleted_inserted_updated_and_duplicated_rows(spark, manifest):
    assert manifest.changes(create_documents_df(spark, ROWS[::-1])).isEmpty()
    deleted, updated, duplicated = ROWS[20:23]
    rows = [
        *ROWS[:20],
        (*updated[:3], "books"),
        duplicated,
        duplicated,
        *ROWS[22:],
        (999, "new"),
        (None, "no id"),
    ]
    expected = [
        (deleted[0], 0, 1),
        (updated[0], 1, 1),
        (duplicated[0], 2, 0),
        (999, 1, 0),
        (None, 1, 0),
    ]
    assert as_tuples(manifest.changes(create_documents_df(spark, rows))) == sort_rows(
        expected
    )
    assert as_tuples(manifest.changes(create_documents_df(spark, []))) == sorted(
        (row[0], 0, 1) for row in ROWS
    )


def test_null_and_duplicate_ids_get_separate_leaves(spark, tmp_path):
    rows = [
        (1, "a", "aa", None),
        (1, "b", "aa", None),
        (1, "b", "aa", None),
        (1, "c", "bb", None),
        (None,) * 4,
    ]
    manifest = write_manifest(
        create_documents_df(spark, rows), str(tmp_path), FIELDS, group_column="lang"
    )
    assert collect_sorted(manifest.proofs()) == sorted(
        build_expected_manifest(rows)[0], key=str
    )
    result_df = manifest.verify(
        create_documents_df(spark, [*rows, (1, "d", "aa", None), (None, "e")])
    )
    expected = [(None, False), (None, True), (1, False), *[(1, True)] * 4]
    assert as_tuples(result_df.select("doc_id", "verified")) == expected


@pytest.mark.parametrize("rows", [[], ROWS[3:4]])
def test_root_is_none_when_empty_and_leaf_hash_for_single_row(spark, tmp_path, rows):
    manifest = write_manifest(create_documents_df(spark, rows), str(tmp_path), FIELDS)
    assert manifest.root == (hash_leaf(*rows[0]) if rows else None)
    assert collect_sorted(manifest.proofs()) == [
        (row[0], *[manifest.root] * 3, []) for row in rows
    ]
    assert as_tuples(
        manifest.verify(create_documents_df(spark, ROWS[3:4])).select("verified")
    ) == [(bool(rows),)]
