"""Tests for exact, SimHash and embedding deduplication against brute-force pairwise references."""

import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltone.llm import queries, range_join, simhash
from reeltone.llm.exact_dedup import find_exact_duplicates, lower_ascii, md5_bytes
from reeltone.llm.range_join import (
    assign_points_to_cells,
    find_cluster_centroids,
    assign_points_to_clusters,
    find_similar_vectors,
)
from reeltone.llm.simhash import build_block_masks, find_near_duplicates
from tests.helpers import (
    as_tuples,
    assert_matches_duckdb,
    read_rows,
    statement_of,
    create_df,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    create_documents_df,
    generate_text,
    plan_uses_python,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def colliding(content):
    """Hash only the byte length, so that all texts of the same length collide."""
    return md5_bytes(F.octet_length(content).cast("string"))


@pytest.mark.parametrize(
    ("keep_largest", "content_hash"), [(False, md5_bytes), (True, colliding)]
)
def test_exact_dedup_compares_content_bytes(spark, keep_largest, content_hash):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one",
        "Two",
        "École",
        "école",
        "ÉCOLE",
        *["hot"] * 40,
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "hot")]
    ids_by_content = {}
    for doc_id, text in rows[:-1]:
        ids_by_content.setdefault((text or "").encode().lower(), []).append(doc_id)
    pick_canonical = max if keep_largest else min
    expected = [
        (doc_id, pick_canonical(ids), len(ids), doc_id == pick_canonical(ids))
        for ids in ids_by_content.values()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows),
        normalize=lower_ascii,
        keep_largest=keep_largest,
        content_hash=content_hash,
    )
    assert as_tuples(result_df.drop("hash")) == sorted(
        expected
    ) and not plan_uses_python(result_df)


def test_measures_are_computed_from_each_rows_text(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ONE", "two", "six"]),
        (3, "another text under the same id"),
    ]
    measures = {"content": F.crc32, "salt": F.octet_length}
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows),
        normalize=lower_ascii,
        content_hash=colliding,
        measures=measures,
    )
    contents = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    expected = sorted(
        (doc_id, zlib.crc32(content), len(content)) for doc_id, content in contents
    )
    assert as_tuples(result_df.select("doc_id", *measures)) == expected


def test_exact_duplicates_match_duckdb_on_sample(spark, sample_dir):
    query = queries.exact_duplicates
    assert_matches_duckdb(query(spark, sample_dir), sample_dir, statement_of(query))


def reference_simhash(text, width=4):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(fingerprints, distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    return connected_components(fingerprints, edges)


@pytest.mark.parametrize(("width", "distance", "strip_rows"), [(4, 4, 6), (2, 3, 512)])
def test_simhash_finds_all_pairs_in_skewed_buckets(
    spark, monkeypatch, width, distance, strip_rows
):
    original_finer_masks = simhash._finer_masks
    split_calls = []
    monkeypatch.setattr(simhash, "MAX_STRIPS", 2)
    monkeypatch.setattr(
        simhash,
        "_finer_masks",
        lambda *args: split_calls.append(1) or original_finer_masks(*args),
    )
    rng = random.Random(2)
    base_texts = [generate_text(rng, 250) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{base} {generate_text(rng, rng.randrange(25))}"
            for base in base_texts
            for _ in range(50)
        ),
    ]
    fingerprints = {
        doc_id: reference_simhash(text, width)
        for doc_id, text in enumerate(texts, start=-5)
    }
    components = reference_components(fingerprints, distance)
    assert len(set(components.values())) < len(set(fingerprints.values())) - 20

    rows = [*enumerate(texts, start=-5), (-2, texts[3]), (None, base_texts[0])]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), "doc_id", "text", width, distance, strip_rows
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in as_tuples(result_df)
    ]
    assert unsigned_rows == [
        (doc_id, fingerprints[doc_id], components[doc_id], doc_id == components[doc_id])
        for doc_id in fingerprints
    ]
    assert bool(split_calls) == (strip_rows == 6)


def test_simhash_components_match_reference_on_sample(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    components = reference_components(fingerprints)
    expected = sorted(
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in fingerprints
    )
    assert as_tuples(queries.simhash_components(spark, sample_dir)) == expected


@settings(database=None, derandomize=True)
@given(st.sets(st.integers(0, 63), max_size=4), st.integers(0, 14))
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(
    flipped_bits, size_exponent
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & difference == 0 for mask in build_block_masks(10**size_exponent, 4)
    )


def reference_cosine_clusters(rows, min_cosine):
    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )

    unit_vectors = {
        vec_id: (label, np.divide(v, math.hypot(*v)))
        for vec_id, v, label in rows
        if is_valid(v, label)
    }
    edges = [
        (a, b)
        for (a, (left_label, left)), (b, (right_label, right)) in combinations(
            unit_vectors.items(), 2
        )
        if left_label == right_label
        and len(left) == len(right)
        and left @ right >= min_cosine
    ]
    components = connected_components([row[0] for row in rows], edges)
    endpoints = [node for edge in edges for node in edge]
    return sorted(
        (vec_id, endpoints.count(vec_id), root, vec_id == root)
        for vec_id, root in components.items()
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "strip_rows"), [(3, 0.98, 16), (16, 0.6, 4096)]
)
def test_range_join_finds_each_pair_exactly_once(
    spark, dimensions, min_cosine, strip_rows
):
    rng = np.random.default_rng(3)
    ones = [1.0] * dimensions
    vectors = [
        *rng.normal(size=(400, dimensions)),
        *(ones + 0.1 * rng.normal(size=(100, dimensions))),
    ]
    rows = [(vector.tolist(), int(rng.random() < 0.2)) for vector in vectors]
    rows += [(ones, 0)] * 30 + [
        (ones, None),
        (ones, None),
        ([1e300] * dimensions, 0),
        ([1e-300] * dimensions, 0),
    ]
    rows += [
        (edge_case, 0)
        for edge_case in (
            None,
            [],
            [0.0] * dimensions,
            [2.0],
            [3.0],
            [*ones, 1.0],
            [*ones, 1.1],
        )
    ]
    rows += [
        ([invalid_value, *ones[1:]], 0)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate(rows, start=-9)]

    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [*rows, rows[0], (None, ones, 0)]
    ).withColumn("cell", F.lit("extra"))
    result_df = find_similar_vectors(
        vectors_df, "vec_id", "embedding", "label", min_cosine, strip_rows
    )
    assert as_tuples(result_df) == reference_cosine_clusters(rows, min_cosine)


def test_range_join_finds_all_pairs_across_core_and_border_points(spark):
    rng = np.random.default_rng(5)
    centers = np.array([[1, 0, 0, 0], [1, 0.5, 0, 0], [0, 0, 1, 0]])
    points = np.repeat(centers, 150, axis=0) + rng.normal(size=(450, 4)) * rng.uniform(
        0, 0.12, (450, 1)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    in_core, near_cluster = assign_points_to_clusters(
        unit_vectors, find_cluster_centroids(unit_vectors, 0.2), 0.2
    )
    assert (
        near_cluster.shape[1] == 3
        and 150 < in_core.sum() < 350
        and (near_cluster.sum(axis=1) > 1).any()
    )

    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate([*points.tolist(), *points[::10].tolist()])
    ]
    result_df = find_similar_vectors(
        create_df(spark, VECTOR_SCHEMA, rows), group_column="label", strip_rows=16
    )
    assert as_tuples(result_df) == reference_cosine_clusters(rows, 0.98)


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(range_join, "_join_tile", None)
    vectors_df = spark.range(50_000).selectExpr(
        "id AS vec_id", "array(1D, id / 1e6, sin(id) / 50) AS embedding"
    )
    result_df = (
        find_similar_vectors(vectors_df).groupBy("n_links", "component_id").count()
    )
    assert as_tuples(result_df) == [(49_999, 0, 50_000)]


def test_vector_with_more_dimensions_than_sample_is_excluded_from_cores(
    spark, monkeypatch
):
    monkeypatch.setattr(
        range_join, "_choose_landmarks", lambda *_: (np.ones((1, 1)), np.ones((1, 1)))
    )
    rows = [
        (0, [1.0], 0),
        (1, [2.0], 0),
        (2, [1.0, 0.3], 0),
        (3, [1.0, -0.3], 0),
        (4, [1.0, -0.31], 0),
    ]
    assert as_tuples(
        find_similar_vectors(create_df(spark, VECTOR_SCHEMA, rows))
    ) == reference_cosine_clusters(rows, 0.98)


def test_only_points_near_cell_boundaries_are_replicated():
    points = np.random.default_rng(4).normal(size=(2_000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    primary_cells, assignments = assign_points_to_cells(
        points, points[:20], radius=0.05
    )
    assert (
        assignments[np.arange(2_000), primary_cells].all()
        and assignments.sum() < 1.3 * 2_000
    )


def test_large_group_shuffles_fewer_rows_than_tiled_cross_join(spark, monkeypatch):
    n_vectors, captured_tiles = 200_000, []
    vector_col = F.array(*(F.randn(seed * 1_000) for seed in range(64))).alias("vector")
    nodes_df = spark.range(n_vectors).select(
        F.lit(0).alias("group"), vector_col, F.col("id").alias("node")
    )
    monkeypatch.setattr(
        range_join, "_join_tiles", lambda tiles, _: captured_tiles.append(tiles)
    )
    range_join._join_cells(nodes_df, 0.98, range_join.STRIP_ROWS)
    n_rows, max_tile_rows = (
        captured_tiles[0]
        .groupBy("cell", "tile")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert (
        n_rows / n_vectors < n_vectors / range_join.STRIP_ROWS / 2
        and max_tile_rows < 2.2 * range_join.STRIP_ROWS
    )


def test_embedding_components_match_reference_with_near_duplicates(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(6)
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    # Add synthetic near-duplicates on both sides of the similarity threshold.
    for i in range(300):
        _, vector, label = rows[i % 60]
        noise = (
            rng.normal(size=len(vector))
            * np.linalg.norm(vector)
            * rng.uniform(0, 0.25)
            / math.sqrt(len(vector))
        )
        rows.append((10**6 + i, (vector + noise).tolist(), label))
    create_df(spark, VECTOR_SCHEMA, rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = reference_cosine_clusters(rows, 0.98)
    assert as_tuples(queries.embedding_components(spark, str(tmp_path))) == expected
    assert sum(row[1] for row in expected) > 500


def test_embedding_components_match_reference_on_sample(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    assert as_tuples(
        queries.embedding_components(spark, sample_dir)
    ) == reference_cosine_clusters(rows, 0.98)


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
    assert find_similar_vectors(create_df(spark, VECTOR_SCHEMA, [])).isEmpty()
