"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

Trigrams are sharded by context, so each shard has everything needed to score its trigrams: their counts,
their context totals and, through its group, the bigram continuation counts. Scoring is a single join: the
trigrams of all documents are shuffled to their shards, and the costs (negative log-likelihoods) are summed by id.

Training uses no sampling or pruning. The ids and unigram probabilities of the most frequent words are broadcast.
The remaining rare words are keyed by hash and stored in separate unigram shards, so a trigram that ends in a
rare word needs an additional lookup.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone import files
from reeltone.llm import ngram_counts
from reeltone.llm.batches import WordBatch, slice_batches, run_starts, runs, split_words
from reeltone.llm.frames import limit_arrow_batch_size
from reeltone.llm.ngram_counts import (
    HASH_MIXER,
    ID_MASK,
    SIGN_BIT,
    Ngrams,
    SmoothedNgrams,
    RareNgramWordIds,
    CountStats,
    drop_first_word,
)
from reeltone.storage import held, held_with_totals, materialize, releasing_shuffles

logger = logging.getLogger(__name__)

UNKNOWN, START, END, FIRST_WORD = range(4)

MAX_VOCABULARY = ID_MASK - FIRST_WORD

# Each shard that a document queries returns a partial score, so the shard count is independent of model size
# until shards would exceed task memory. Even then there is at most one partial score per trigram.
N_GROUPS = 24
TRIGRAMS_PER_SHARD = 2**21

# Costs are summed as integer millionths of a nat, so scores do not depend on summation order.
COST_UNITS_PER_NAT = 10**6

# The cost of predicting a rare ``word`` is filled in later. Its likelihood is ``own`` plus ``spare`` (the backoff
# weight) times the word's probability in its unigram ``shard``. A negative shard marks a fully scored row.
PARTIAL_SCORE_SCHEMA = "id long, cost long, n_steps long, n_ends long, shard long, word long, own double, spare double"


class ShardLayout(NamedTuple):
    """The sorted hashes of a model's common words, their frequency-ranked ids, and the shard count of each group.

    A trigram's middle word determines its group, and its first word determines the shard within that group.
    Groups with frequent words have more shards. Shard ``n`` belongs to group ``n % len(n_parts)``. Unigrams of
    common words are stored in shard 0, and those of rare words in ``n_rare_shards`` additional shards.
    """

    hashes: np.ndarray
    ids: np.ndarray
    n_parts: np.ndarray
    n_rare_shards: int

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids. Distinguishing rare words from unknown words requires the stored counts."""
        return ngram_counts.lookup_sorted(
            self.hashes,
            self.ids,
            hashes,
            hashes | SIGN_BIT if self.n_rare_shards else UNKNOWN,
        )

    def shard_of(self, first_ids: np.ndarray, middle_ids: np.ndarray) -> np.ndarray:
        """Return the shard of each trigram."""
        group = middle_ids % len(self.n_parts)
        return group + len(self.n_parts) * (first_ids % self.n_parts[group])


class NgramOrder(NamedTuple):
    """The count files and discounts of one n-gram order. Discounts are estimated or fall back to fixed values."""

    folder: str
    discounts: np.ndarray
    is_estimated: bool
    tallies: CountStats

    def load(
        self, shard: int, global_stats: CountStats | None = None
    ) -> SmoothedNgrams:
        """Load a shard. Empty shards have no file."""
        path = _shard_path(self.folder, shard)
        ngrams = (
            Ngrams.unpacked(files.read_bytes(path))
            if files.exists(path)
            else Ngrams.added_up([])
        )
        return SmoothedNgrams(ngrams, self.discounts, global_stats)


class TrigramModel(NamedTuple):
    """A trained model. Memory use is bounded by the number of common words; the counts stay in shared storage.

    The :class:`ShardLayout` arrays and the common words' unigram probabilities are broadcast once per executor.
    """

    shared_layout: Broadcast
    trigrams: NgramOrder
    bigrams: NgramOrder
    lowest: NgramOrder
    unigrams: Broadcast

    @property
    def layout(self) -> ShardLayout:
        """The model's vocabulary and shard layout."""
        return ShardLayout(*self.shared_layout.value)


def train_model(
    texts: DataFrame,
    folder: str,
    text_column: str = "text",
    max_vocabulary: int = MAX_VOCABULARY,
    shard_trigrams: int = TRIGRAMS_PER_SHARD,
) -> TrigramModel:
    """Count every word and trigram in the texts, and write the shards to a new ``folder``.

    Text is lowercased and split on ASCII whitespace. ``max_vocabulary`` limits the number of broadcast words.
    The remaining words are still counted, so it affects the cost of the job but not the model.
    Null and blank texts are ignored, and duplicates are counted each time. Empty input produces a uniform
    distribution over words.
    """
    single_fold = texts.select(F.col(text_column).alias("text"), F.lit(0).alias("fold"))
    return train_models(single_fold, {folder: [0]}, max_vocabulary, shard_trigrams)[0]


def train_models(
    texts: DataFrame,
    folds_by_folder: dict[str, Sequence[int]],
    max_vocabulary: int = MAX_VOCABULARY,
    shard_trigrams: int = TRIGRAMS_PER_SHARD,
) -> list[TrigramModel]:
    """Train one model per new folder, on the ``text`` of the rows whose ``fold`` is listed for that folder.

    Each model gives the same scores as one trained on those rows by :func:`train_model`, but words and trigrams
    are counted only once for all models.
    """
    if not 0 < max_vocabulary <= MAX_VOCABULARY:
        raise ValueError(f"A task may hold 1 to {MAX_VOCABULARY} words.")
    spark = texts.sparkSession
    broadcast = texts.sparkSession.sparkContext.broadcast
    texts = texts.select("text", "fold")
    with releasing_shuffles(spark), limit_arrow_batch_size(spark):
        layout = _build_layout(texts, max_vocabulary, shard_trigrams)
        broadcast_layout = broadcast(tuple(layout))
        counts = texts.mapInArrow(
            partial(_count_trigrams, broadcast_layout),
            "shard long, part long, packed binary",
        )
        n_shards = [
            int(layout.n_parts.sum()),
            len(layout.n_parts),
            1 + layout.n_rare_shards,
        ]
        orders = _write_ngram_orders(
            counts, list(folds_by_folder), list(folds_by_folder.values()), n_shards
        )

    def broadcast_unigrams(lowest: NgramOrder) -> Broadcast:
        return broadcast(
            _build_unigram_lookup(lowest, 0)(np.arange(FIRST_WORD + len(layout.ids)))
        )

    return [
        TrigramModel(
            broadcast_layout, *model_orders, broadcast_unigrams(model_orders[-1])
        )
        for model_orders in zip(*orders)
    ]


def perplexities(
    documents: DataFrame,
    model: TrigramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    n_waves: int = 2,
    longest_run: int | None = None,
) -> DataFrame:
    """Return ``n_words`` and ``perplexity`` for each id that has words. Perplexity includes the end-of-text token.

    All documents are scored, split across ``n_waves`` sequential joins to reduce peak scratch disk usage.
    Skewed shards are split across tasks. Long texts are not truncated. Rows with a null id or a null or blank
    text are dropped. Rows that share an id are scored as one document.

    A backoff model gives a common word a high probability however often it repeats. If ``longest_run`` is set,
    consecutive occurrences of a word beyond that limit are scored as unknown words.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    ).dropna()
    n_groups = len(model.layout.n_parts)
    n_rare_shards = model.layout.n_rare_shards
    score_requests = partial(
        _score_shard_requests,
        model.trigrams,
        model.bigrams,
        model.unigrams,
        n_groups,
        n_rare_shards,
    )
    wave_results = []
    with releasing_shuffles(documents.sparkSession), limit_arrow_batch_size(
        documents.sparkSession
    ):
        for wave in range(n_waves):
            requests = texts.filter(
                F.pmod(F.xxhash64("id"), n_waves) == wave
            ).mapInArrow(
                partial(_build_shard_requests, model.shared_layout, longest_run),
                "shard long, packed binary, ids binary",
            )
            scores = _partition_by_shard(requests).mapInArrow(
                score_requests, PARTIAL_SCORE_SCHEMA
            )
            if n_rare_shards:
                scores = _partition_by_shard(scores).mapInArrow(
                    partial(_score_rare_words, model.lowest), PARTIAL_SCORE_SCHEMA
                )
            perplexity = F.exp(
                F.sum("cost") / F.sum("n_steps") / COST_UNITS_PER_NAT
            ).alias("perplexity")
            n_words = (F.sum("n_steps") - F.sum("n_ends")).alias("n_words")
            wave_results.append(
                materialize(
                    scores.groupBy(F.col("id").alias(id_column)).agg(
                        n_words, perplexity
                    )
                )
            )
    return reduce(lambda left, right: left.union(right), wave_results)


def assign_minhash_families(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the MinHash ``family`` (minimum trigram hash) of each id that has words.

    The probability that two texts share a family equals the Jaccard similarity of their trigram sets.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    ).dropna()
    min_hashes = texts.mapInArrow(_min_trigram_hashes, "id long, family long")
    return min_hashes.groupBy(F.col("id").alias(id_column)).agg(
        F.min("family").alias("family")
    )


def _build_layout(
    texts: DataFrame, max_vocabulary: int, shard_trigrams: int
) -> ShardLayout:
    """Build the layout, collecting only words above the lowest count cutoff that keeps at most ``max_vocabulary``."""
    partial_counts = texts.select("text").mapInArrow(_count_words, "word long, n long")
    with held(partial_counts.groupBy("word").agg(F.sum("n").alias("n"))) as word_counts:
        histogram = dict(
            sorted(word_counts.groupBy("n").count().collect(), reverse=True)
        )
        cutoffs = (
            n
            for n, n_words in zip(histogram, accumulate(histogram.values()))
            if n_words > max_vocabulary
        )
        common_words = word_counts.filter(F.col("n") > next(cutoffs, 0)).toArrow()
    ranked = common_words.sort_by([("n", "descending"), ("word", "ascending")])
    hashes = ranked["word"].to_numpy()
    counts = ranked["n"].to_numpy()
    n_tokens = sum(n * n_words for n, n_words in histogram.items())
    n_groups = max(N_GROUPS, math.ceil(n_tokens / shard_trigrams))
    group_counts = np.bincount(
        (FIRST_WORD + np.arange(len(counts))) % n_groups, counts, n_groups
    )
    n_parts = (
        np.rint((n_groups * group_counts + n_tokens - counts.sum()) / max(n_tokens, 1))
        .clip(min=1)
        .astype(np.int64)
    )
    hash_order = np.argsort(hashes)
    n_rare_shards = math.ceil((sum(histogram.values()) - len(counts)) / shard_trigrams)
    return ShardLayout(
        hashes[hash_order],
        (FIRST_WORD + hash_order).astype(np.int32),
        n_parts,
        n_rare_shards,
    )


def _partition_by_shard(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "shard").sortWithinPartitions("shard")


def _unigram_shards(ids: np.ndarray, n_rare_shards: int) -> np.ndarray:
    return np.where(ids < 0, 1 + ids % max(n_rare_shards, 1), 0)


def _build_unigram_lookup(
    lowest: NgramOrder, shard: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a shard's word ids to unigram probabilities."""
    # The counts already include the words and the end-of-text token; add one for the unknown word.
    counts = lowest.load(shard, lowest.tallies)
    uniform_prob = 1 / (max(lowest.tallies.n_grams, 1) + 1)

    def lookup_probabilities(ids: np.ndarray) -> np.ndarray:
        discounted_prob, backoff = counts.shares(
            (np.zeros_like(ids), np.zeros_like(ids), ids)
        )
        return (discounted_prob + backoff * uniform_prob).astype(np.float32)

    return lookup_probabilities


def _shard_path(folder: str, shard: int) -> str:
    return files.join_path(folder, f"counts-{shard:06d}.zst")


def _write_ngram_orders(
    counts: DataFrame,
    folders: Sequence[str],
    parts: Sequence[Sequence[int]],
    n_shards: Sequence[int],
) -> list[list[NgramOrder]]:
    """Aggregate and write each model's ``parts`` of the counts for one order, then recurse into the lower orders.

    Continuation counts are model-specific, so each model has exactly one part in the lower orders.
    """
    order = len(n_shards)
    order_folders = [
        files.join_path(folder, f"order-{len(n_shards)}") for folder in folders
    ]
    partitioned = counts.repartition(n_shards[0], "shard").sortWithinPartitions(
        "shard", "part"
    )
    schema = "shard long, part long, tallies array<long>, packed binary"
    written = partitioned.mapInArrow(
        partial(_write_shards, order_folders, parts, n_shards[1:]), schema
    )
    model_indices = range(len(order_folders))
    n_fields = len(CountStats._fields)
    totals = (
        F.sum(F.when(F.col("part") == part, F.col("tallies")[i]))
        for part in model_indices
        for i in range(n_fields)
    )
    with held_with_totals(written, *map(F.zeroifnull, totals)) as (
        continuations,
        stats,
    ):
        orders = [
            _build_ngram_order(
                order_folders[part],
                order,
                CountStats(*stats[n_fields * part : n_fields * (part + 1)]),
            )
            for part in model_indices
        ]
        if order == 1:
            return [orders]
        lower_counts = continuations.drop("tallies")
        return [
            orders,
            *_write_ngram_orders(
                lower_counts, folders, [[part] for part in model_indices], n_shards[1:]
            ),
        ]


def _build_ngram_order(folder: str, order: int, stats: CountStats) -> NgramOrder:
    if (discounts := ngram_counts.estimate_discounts(stats[:4])) is not None:
        return NgramOrder(folder, discounts, is_estimated=True, tallies=stats)
    logger.warning(
        "The counts of counts %s give no discounts for %d-grams; fixed ones are used.",
        stats[:4],
        order,
    )
    return NgramOrder(
        folder,
        np.array(ngram_counts.FALLBACK_DISCOUNTS),
        is_estimated=False,
        tallies=stats,
    )


def _hash_words(words: WordBatch) -> np.ndarray:
    """Return a 64-bit hash of each distinct word after lowercasing."""
    lowercased = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64).view(
        np.int64
    )


def _min_trigram_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        nonempty_rows = np.flatnonzero(np.diff(words.offsets))
        starts = words.offsets[nonempty_rows]
        ngram_hashes = word_hashes = _hash_words(words).view(np.uint64)[words.uses]
        for _ in range(2):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[starts] = 0
            ngram_hashes = prefix_hashes * HASH_MIXER + word_hashes
        min_hashes = np.minimum.reduceat(ngram_hashes.view(np.int64), starts)
        yield pa.record_batch(
            {"id": batch["id"].take(nonempty_rows), "family": min_hashes}
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        counts = np.bincount(words.uses, minlength=len(words.distinct))
        yield pa.record_batch({"word": _hash_words(words), "n": counts}).filter(
            counts > 0
        )


def _trigrams_by_shard(
    broadcast_layout: Broadcast, texts: pa.Array, longest_run: int | None = None
) -> Iterator[tuple[int, Ngrams]]:
    """Yield each shard with its sorted trigrams and the row index of each trigram's source text."""
    layout = ShardLayout(*broadcast_layout.value)
    words = split_words(texts)
    word_ids = layout.ids_of(_hash_words(words))
    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    starts = words.offsets[nonempty_rows]
    ends = words.offsets[nonempty_rows + 1]
    pad_positions = np.stack([starts, starts, ends], axis=1).ravel()
    tokens = np.insert(
        word_ids.astype(np.int64)[words.uses],
        pad_positions,
        np.tile([START, START, END], len(nonempty_rows)),
    )
    if longest_run:
        tokens[
            (_positions_in_runs(tokens) >= longest_run)
            & (tokens != START)
            & (tokens != END)
        ] = UNKNOWN
    trigrams = (tokens[:-2], tokens[1:-1], tokens[2:])
    is_valid = tokens[2:] != START
    keys = ngram_counts.trigram_keys(*trigrams)[is_valid]
    rare_word_ids = RareNgramWordIds.of(*trigrams)
    row_indices = np.repeat(nonempty_rows, ends - starts + 1)
    shards = layout.shard_of(*trigrams[:2])[is_valid]
    shard_order = np.argsort(shards)
    for start, end in runs(shards[shard_order]):
        indices = shard_order[start:end]
        indices = indices[np.argsort(keys[indices])]
        yield shards[indices[0]].item(), Ngrams(
            keys[indices], row_indices[indices], rare_word_ids
        )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def _count_trigrams(
    layout: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for fold in batch["fold"].unique().to_pylist():
            for shard, ngrams in _trigrams_by_shard(
                layout, batch["text"].filter(pc.equal(batch["fold"], fold))
            ):
                packed = Ngrams(
                    *np.unique(ngrams.keys, return_counts=True), ngrams.spellings
                ).packed()
                yield pa.record_batch(
                    {"shard": [shard], "part": [fold], "packed": [packed]}
                )


def _group_rows_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "packed")
    )
    return groupby(rows, key=itemgetter("shard"))


def _write_shards(
    folders: Sequence[str],
    parts: Sequence[Sequence[int]],
    n_lower: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, rows in _group_rows_by_shard(batches):
        rows_by_part = groupby(rows, itemgetter("part"))
        part_counts = {
            part: Ngrams.added_up(Ngrams.unpacked(row["packed"]) for row in part_rows)
            for part, part_rows in rows_by_part
        }
        for model_index, (folder, model_parts) in enumerate(zip(folders, parts)):
            ngrams = Ngrams.added_up(
                part_counts[part] for part in model_parts if part in part_counts
            )
            if len(ngrams.keys):
                files.write_if_absent(_shard_path(folder, shard), ngrams.packed())
                stats = list(CountStats.of(ngrams.values))
                for lower_shard, continuations in _continuation_counts(
                    ngrams, shard, n_lower
                ):
                    record = {
                        "shard": lower_shard,
                        "part": model_index,
                        "tallies": stats,
                        "packed": continuations.packed(),
                    }
                    yield pa.RecordBatch.from_pylist([record])
                    stats = [0] * len(stats)


def _continuation_counts(
    ngrams: Ngrams, shard: int, n_lower: Sequence[int]
) -> Iterator[tuple[int, Ngrams]]:
    """Yield a shard's continuation counts by target shard, given the shard count of each lower order.

    Counts from trigrams are routed to their group, and counts from bigrams to the shards of the predicted words.
    """
    words = drop_first_word(*ngrams.words())
    if len(n_lower) == 1:
        shards = _unigram_shards(words[-1], n_lower[0] - 1)
        for lower_shard in np.flatnonzero(np.bincount(shards)).tolist():
            yield lower_shard, Ngrams.counted(
                *(ids[shards == lower_shard] for ids in words)
            )
    else:
        yield shard % n_lower[0] if n_lower else shard, Ngrams.counted(*words)


def _build_shard_requests(
    layout: Broadcast, longest_run: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        doc_ids = batch["id"].to_numpy().astype("<i8")
        for shard, (keys, row_indices, rare_word_ids) in _trigrams_by_shard(
            layout, batch["text"], longest_run
        ):
            in_shard = np.bincount(row_indices, minlength=len(doc_ids)) > 0
            packed = Ngrams(
                keys, (np.cumsum(in_shard) - 1)[row_indices], rare_word_ids
            ).packed()
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "packed": [packed],
                    "ids": [doc_ids[in_shard].tobytes()],
                }
            )


def _score_shard_requests(
    trigrams: NgramOrder,
    bigrams: NgramOrder,
    unigrams: Broadcast,
    n_groups: int,
    n_rare_shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, rows in _group_rows_by_shard(batches):
        score_rows = partial(_score_shard, shard, rows, unigrams.value, n_rare_shards)
        yield from score_rows(trigrams.load(shard), bigrams.load(shard % n_groups))


def _score_shard(
    shard: int,
    rows: Iterable[dict],
    unigrams: np.ndarray,
    n_rare_shards: int,
    trigrams: SmoothedNgrams,
    bigrams: SmoothedNgrams,
) -> Iterator[pa.RecordBatch]:
    for row in rows:
        ngrams = Ngrams.unpacked(row["packed"])
        doc_ids = np.frombuffer(row["ids"], "<i8")
        words, doc_indices = ngrams.words(), ngrams.values
        (trigram_prob, trigram_backoff), (bigram_prob, bigram_backoff) = (
            trigrams.shares(words),
            bigrams.shares(drop_first_word(*words)),
        )
        predicted, is_rare = words[-1], words[-1] < 0
        costs = _likelihoods_to_costs(
            trigram_prob
            + trigram_backoff
            * (bigram_prob + bigram_backoff * unigrams.take(predicted, mode="clip"))
        )
        doc_totals = (
            np.bincount(doc_indices, weights).astype(np.int64)
            for weights in (costs * ~is_rare, None, predicted == END)
        )
        yield _build_score_batch(doc_ids, *doc_totals, -1 - shard, UNKNOWN, 0.0, 0.0)
        if len(rare_words := predicted[is_rare]):
            coefficients = (
                values[is_rare].astype(float)
                for values in (
                    trigram_prob + trigram_backoff * bigram_prob,
                    trigram_backoff * bigram_backoff,
                )
            )
            yield _build_score_batch(
                doc_ids[doc_indices[is_rare]],
                0,
                0,
                0,
                _unigram_shards(rare_words, n_rare_shards),
                rare_words,
                *coefficients,
            )


def _score_rare_words(
    lowest: NgramOrder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in runs(batch["shard"].to_numpy())
    )
    for shard, shard_batches in groupby(
        slices, lambda batch: batch["shard"][0].as_py()
    ):
        yield from (
            shard_batches
            if shard < 0
            else map(
                partial(_fill_costs, _build_unigram_lookup(lowest, shard)),
                shard_batches,
            )
        )


def _fill_costs(
    unigrams: Callable[[np.ndarray], np.ndarray], steps: pa.RecordBatch
) -> pa.RecordBatch:
    word_ids, partial_prob, backoff = (
        steps[name].to_numpy() for name in ("word", "own", "spare")
    )
    costs = pa.array(
        _likelihoods_to_costs(partial_prob + backoff * unigrams(word_ids)).astype(
            np.int64
        )
    )
    return steps.set_column(steps.schema.get_field_index("cost"), "cost", costs)


def _likelihoods_to_costs(likelihoods: np.ndarray) -> np.ndarray:
    return np.rint(-COST_UNITS_PER_NAT * np.log(likelihoods))


def _build_score_batch(*columns: np.ndarray | float) -> pa.RecordBatch:
    names = [column.split()[0] for column in PARTIAL_SCORE_SCHEMA.split(", ")]
    return pa.record_batch(
        [np.full(len(columns[0]), column) for column in columns], names
    )
