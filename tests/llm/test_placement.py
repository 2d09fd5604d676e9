"""Tests for shard assignment and source mixing."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reeltone.llm import frames, mixing, queries
from reeltone.llm.mixing import SourceMix, cyclic_weights, named_weights, word_count
from reeltone.llm.sharding import Shard, assign_shards, build_uniform_tree, shard_of
from tests.helpers import as_dicts, as_tuples, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plan_uses_python,
    spark_hash,
)

N_KEYS = 120_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the number of keys for each (old shard, new shard) pair."""
    shard_cols = (
        shard_of(F.col("id"), tree).alias(name)
        for name, tree in (("old", old_tree), ("new", new_tree))
    )
    return {
        (old, new): n
        for old, new, n in spark.range(N_KEYS).groupBy(*shard_cols).count().collect()
    }


def test_shard_sizes_follow_weights_and_rows_move_only_to_new_region(spark):
    tree = [shard._replace(weight=shard.number % 4) for shard in build_uniform_tree(24)]
    move_counts = count_shard_moves(spark, tree, [*tree, Shard(9, 0, 24, 4.0)])
    shard_sizes = Counter()
    for (old, new), n_keys in move_counts.items():
        assert new in (old, 24)
        shard_sizes[new] += n_keys
    expected = {
        number: N_KEYS * (number % 4 or 4) / 40
        for number in range(25)
        if number % 4 or number == 24
    }
    assert shard_sizes == pytest.approx(expected, rel=0.07)


@pytest.mark.parametrize("n_shards", [1, 4, 13, 24, 31])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(
    spark, n_shards
):
    unmoved = {(old, old): N_KEYS / (n_shards + 1) for old in range(n_shards)}
    moved = {
        (old, n_shards): N_KEYS / (n_shards + 1) / n_shards for old in range(n_shards)
    }
    expected = {
        move: pytest.approx(n_keys, abs=4 * n_keys**0.5)
        for move, n_keys in (unmoved | moved).items()
    }
    assert (
        count_shard_moves(
            spark, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
        )
        == expected
    )


def test_increasing_shard_weight_moves_rows_only_to_subtrees_containing_it(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        shard._replace(weight=3.0) if shard.number == 5 else shard for shard in tree
    ]
    moves = [
        (tree[old], tree[new])
        for old, new in count_shard_moves(spark, tree, reweighted_tree)
        if old != new
    ]
    assert moves
    for old, new in moves:
        divergence_level = next(level for level in range(3) if old[level] != new[level])
        assert new[: divergence_level + 1] == tree[5][: divergence_level + 1]


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, "x") for n in range(20, 600)),
        (None, "a"),
        (None, "a"),
        (25, "x"),
    ]
    documents_df = create_documents_df(spark, rows).withColumn(
        "slot", F.lit("replaced")
    )
    sharded_df = assign_shards(documents_df, build_uniform_tree(5))
    assert sharded_df.columns == [
        *documents_df.columns,
        "shard",
    ] and not plan_uses_python(sharded_df)
    assert as_tuples(sharded_df.drop("shard", "slot")) == as_tuples(
        documents_df.drop("slot")
    )
    slots = as_tuples(sharded_df.select("shard", "slot"))
    assert slots == [
        (shard, n)
        for shard, size in Counter(row[0] for row in slots).items()
        for n in range(size)
    ]
    assert as_tuples(
        assign_shards(documents_df.repartition(7), build_uniform_tree(5))
    ) == as_tuples(sharded_df)
    assert assign_shards(
        create_documents_df(spark, []), build_uniform_tree(5)
    ).isEmpty()


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 1), Shard(0, 1, 1)], [Shard(0, 0, 0, -1.0)]]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_of(F.col("id"), tree)


def reference_shard_placement(key, tree, depth=1):
    """Assign a key to an open shard by weighted rendezvous hashing at each tree level.

    Return the shard number and a penalty: the chosen subtree's total score minus the lowest raw score at this level.
    """
    candidates = []
    for path in {shard[:depth] for shard in tree if shard.weight}:
        subtree = [shard for shard in tree if shard[:depth] == path]
        hash_bits = (
            spark_hash(spark_hash(bytes(4), key), "/".join(map(str, path)).encode())
            >> 12
        )
        score = -math.log((hash_bits + 0.5) / 2**52) / sum(
            shard.weight for shard in subtree
        )
        leaf = subtree[0].number, 0 if subtree[0].is_open else math.inf
        shard_number, penalty = (
            leaf if depth == 3 else reference_shard_placement(key, subtree, depth + 1)
        )
        candidates.append((score + penalty, shard_number, score))
    best_score, shard_number, _ = min(candidates)
    return shard_number, best_score - min(score for *_, score in candidates)


def test_weighted_shard_assignment_matches_reference(spark):
    tree = [
        shard._replace(weight=shard.number % 5 / 2) for shard in build_uniform_tree(19)
    ]
    sharded_df = spark.range(-500, 500).select("id", shard_of(F.col("id"), tree))
    assert as_tuples(sharded_df) == [
        (key, reference_shard_placement(key, tree)[0]) for key in range(-500, 500)
    ]


def test_shard_assignments_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    last_slots, expected = {}, []
    for key in sorted(
        texts, key=lambda key: spark_hash(b"slot", bytes(4), key) ^ 2**63
    ):
        shard, new_shard = (
            reference_shard_placement(key, build_uniform_tree(n_shards))[0]
            for n_shards in (24, 25)
        )
        last_slots[shard] = last_slots.get(shard, -1) + 1
        expected.append(
            (
                key,
                len(texts[key]) + 8,
                zlib.crc32(texts[key]),
                "key",
                shard,
                last_slots[shard],
                new_shard,
            )
        )
    assert as_tuples(queries.shard_assignments(spark, sample_dir)) == sorted(expected)
    assert last_slots.keys() == set(range(24)) and {
        row[6] for row in expected if row[6] != row[4]
    } == {24}


def reference_targets(source_sizes, budget_ratio=1):
    """Compute each source's target size, capping it at three epochs and iteratively redistributing the excess."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while weights:
        per_weight = Fraction(
            budget_ratio * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            name
            for name in weights
            if per_weight * weights[name] > 3 * source_sizes[name]
        ]
        for name in capped_sources or list(weights):
            targets[name] = min(3 * source_sizes[name], per_weight * weights.pop(name))
    return targets


def assert_valid_mixture(decisions_df, rows, budget_ratio=1):
    word_counts = {
        doc_id: len(re.findall(r"[^ \t-\r]+", text or ""))
        for doc_id, text, _, _ in rows
    }
    ids_by_source = defaultdict(list)
    for doc_id, _, _, source in rows:
        ids_by_source[source].append(doc_id)
    totals = {
        source: sum(map(word_counts.get, ids)) for source, ids in ids_by_source.items()
    }
    decisions_by_id = {row["doc_id"]: row for row in as_dicts(decisions_df)}
    assert {
        doc_id: row["size"] for doc_id, row in decisions_by_id.items()
    } == word_counts
    for source, target in reference_targets(totals, budget_ratio).items():
        source_rows = [decisions_by_id[doc_id] for doc_id in ids_by_source[source]]
        assert all(
            (row["source_size"], row["target"])
            == (totals[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)
    return [decisions_by_id[doc_id]["copies"] for doc_id in word_counts]


def test_sources_meet_targets_and_copies_are_monotonic_in_budget(spark):
    rng = random.Random(10)
    sources = ["hot"] * 12 + ["Z", "a", "a", "é", "￿", "😀", None]
    rows = [
        (n, "w " * rng.randrange(12), None, rng.choice(sources))
        for n in range(20, 9_000)
    ]
    rows += [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (-1, None, None, "wordless")
    ]
    documents_df = create_documents_df(spark, rows)
    copies = [
        assert_valid_mixture(
            SourceMix(
                documents_df, word_count(), cyclic_weights((1, 2, 3)), ratio
            ).decisions(),
            rows,
            ratio,
        )
        for ratio in (0.25, 1, 4)
    ]
    assert all(small <= medium <= large for small, medium, large in zip(*copies))


def test_cyclic_weights_and_redistribution_with_thousands_of_sources(
    spark, many_partitions
):
    rng = random.Random(11)
    rows = [
        (n, "w " * int(2 ** rng.uniform(0, 9)), None, f"host {rng.randrange(3_000)}")
        for n in range(6_000)
    ]
    rows.append((-1, "no source", None, None))
    mix = SourceMix(
        create_documents_df(spark, rows), word_count(), cyclic_weights((1, 2, 3)), 2.75
    )
    assert_valid_mixture(mix.decisions(), rows, 2.75)


def test_weights_can_depend_on_source_size(spark):
    def add_sqrt_weights(sources_df):
        return sources_df.withColumn("weight", F.sqrt("source_size") / 10)

    rows = [(n, "w", None, "small" if n < 25 else "large") for n in range(125)]
    targets_df = SourceMix(
        create_documents_df(spark, rows), word_count(), add_sqrt_weights, 1.2
    ).sources.select("source", "target")
    assert as_tuples(targets_df) == [
        ("large", pytest.approx(100)),
        ("small", pytest.approx(50)),
    ]


def test_sampling_threshold_is_independent_of_bucket_count_and_join_strategy(
    spark, monkeypatch
):
    rows = [(n, "w " * (n % 7), None, "ab"[n % 2]) for n in range(300)]
    documents_df = create_documents_df(
        spark,
        [*rows, *rows[:9], (None, "no id", None, "a"), (999, "left out", None, "c")],
    )
    results = []
    for bucket_bits, broadcast_limit in ((3, 2**20), (12, 0)):
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
        mix = SourceMix(documents_df, word_count(), named_weights({"a": 3, "b": 1}))
        results.append(as_tuples(mix.documents()))
    copies_by_id = Counter()
    for row in as_dicts(mix.decisions()):
        copies_by_id[row["doc_id"]] += row["copies"]
    assert (
        results[0] == results[1]
        and Counter(row[0] for row in results[0]) == copies_by_id
        and not copies_by_id[999]
    )
    assert (
        set(results[0]) <= set(as_tuples(documents_df))
        and mix.documents().columns == documents_df.columns
    )


def test_mixing_empty_input_returns_no_rows(spark):
    assert (
        queries.build_weighted_mix(create_documents_df(spark, [])).documents().isEmpty()
    )


def test_source_mix_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values())[:4] for row in read_rows(sample_dir, "documents")]
    assert_valid_mixture(queries.source_mix(spark, sample_dir), rows)
