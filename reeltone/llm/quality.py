"""Quality classifier that rejects documents with unusually high perplexity under a model trained on trusted text."""

from __future__ import annotations

import logging
import math
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.llm import kneser_ney
from reeltone.llm.frames import (
    broadcast_if_small,
    lookup_join,
    null_safe_key,
    limit_arrow_batch_size,
)
from reeltone.storage import (
    join_path,
    materialize,
    materialize_with_totals,
    scratch_folder,
)

logger = logging.getLogger(__name__)

# Bins per nat of log perplexity. Quantiles are exact on this grid, and the histogram stays small at any corpus size.
STEPS_PER_NAT = 1000

# Minimum ratio of a language's perplexity limit to its median, even if its documents are very similar.
MIN_HEADROOM = 3.0

# Allowed excess in a document's total negative log-likelihood, roughly the extra cost of two unknown words. This
# avoids rejecting short sentences that happen to use rare words, and is negligible for long documents.
TOLERANCE_NATS = 10.0

# Number of cross-validation folds for trusted documents. Each fold is scored by a model trained on the others.
N_FOLDS = 2

# Values of the ``reason`` column.
NO_WORDS = "no_words"
TRUSTED = "trusted"
UNJUDGED = "no_trusted_text"
LIKELY = "likely"
UNLIKELY = "unlikely"

Quantiles = tuple[float, float, float]


class InsufficientTrustedTextError(ValueError):
    """Raised when the trusted documents span fewer than two folds, so held-out perplexity cannot be estimated."""


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    quantiles: Quantiles = (0.25, 0.5, 0.75),
    spread_multiplier: float = 6.0,
    longest_run: int | None = 2,
    max_vocabulary: int = kneser_ney.MAX_VOCABULARY,
    other_languages: Literal["keep", "reject", "pool"] = "keep",
    allow_untrained: bool = False,
) -> DataFrame:
    """Return the language, ``trusted``, ``n_words``, ``perplexity``, ``limit``, ``reason`` and ``kept`` for each id.

    A :mod:`kneser_ney` model is trained on the documents in ``trusted_ids`` and scores all others. Trusted documents
    are scored out of fold, by a model trained without them or most of their near-duplicates. Training uses all
    trusted documents; ``max_vocabulary`` only limits the words held in memory per task. Consecutive repeats of a
    word beyond ``longest_run`` count as unknown words. Each language gets its own limit from
    :func:`compute_perplexity_limits`, relaxed for short documents because they provide little evidence. Limits depend
    only on the trusted documents, which are kept, so other documents cannot affect them.

    Null is treated as a regular language. A language without trusted text has no limit, and ``other_languages``
    controls whether to ``keep`` or ``reject`` it. ``pool`` applies a limit computed from all trusted text, which is
    only suitable if the model knows the language's vocabulary. If there is text to score but too little trusted text
    for two folds, :class:`InsufficientTrustedTextError` is raised. With ``allow_untrained``, no limits apply instead.

    Null or blank text has no perplexity and is rejected. Long text is scored without truncation. Limits are
    inclusive. Rows with a null id are dropped. Rows with the same id are treated as one document and take their
    minimum language value. Empty input gives empty output.
    """
    if other_languages not in ("keep", "reject", "pool"):
        raise ValueError(
            "Choose one of 'keep', 'reject' and 'pool' for other_languages."
        )
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.col(language_column).alias("language"),
    )
    trusted = trusted_ids.select(
        F.col(id_column).alias("id"), F.lit(True).alias("trusted")
    )
    trusted = broadcast_if_small(trusted.distinct())
    perplexities = _score_perplexity(
        rows.drop("language"), trusted, longest_run, max_vocabulary, allow_untrained
    )
    language_by_id = (
        rows.dropna(subset="id").groupBy("id").agg(F.min("language").alias("language"))
    )
    scored = language_by_id.join(perplexities, "id", "left").join(trusted, "id", "left")
    scored = materialize(scored.fillna({"trusted": False, "n_words": 0}))

    # Count each MinHash family once so that a large cluster of trusted near-duplicates cannot skew a language's limit.
    by_family = scored.dropna(subset="family").groupBy("language", "family")
    family_scores = materialize(by_family.agg(F.max("perplexity").alias("perplexity")))
    join_key = null_safe_key("language").alias("key")
    limit = F.col("limit")
    limits = compute_perplexity_limits(
        family_scores, quantiles, spread_multiplier
    ).select(join_key, "limit")
    if other_languages == "pool":
        pooled = compute_perplexity_limits(
            family_scores.withColumn("language", F.lit("all")),
            quantiles,
            spread_multiplier,
        )
        limit = F.coalesce(limit, pooled.select("limit").scalar())
    with_limits = lookup_join(
        scored.select("*", join_key), limits, ["key"], spread_by="id"
    )
    with_limits = with_limits.withColumn(
        "limit", limit * F.exp(TOLERANCE_NATS / (F.col("n_words") + 1))
    )
    reason = (
        F.when(F.isnull("perplexity"), NO_WORDS)
        .when(F.col("trusted"), TRUSTED)
        .when(F.isnull("limit"), UNJUDGED)
        .when(F.col("perplexity") <= F.col("limit"), LIKELY)
        .otherwise(UNLIKELY)
    )
    with_limits, (n_unjudged,) = materialize_with_totals(
        with_limits, F.count_if(reason == UNJUDGED)
    )
    if n_unjudged:
        logger.warning(
            "%d document(s) are in languages without trusted text, and were not judged.",
            n_unjudged,
        )
    is_kept = ~reason.isin(
        NO_WORDS, UNLIKELY, *([UNJUDGED] if other_languages == "reject" else [])
    )
    document_columns = F.col("id").alias(id_column), F.col("language").alias(
        language_column
    )
    score_columns = "trusted", "n_words", "perplexity", "limit"
    return with_limits.select(
        *document_columns, *score_columns, reason.alias("reason"), is_kept.alias("kept")
    )


def compute_perplexity_limits(
    scored: DataFrame, quantiles: Quantiles, spread_multiplier: float
) -> DataFrame:
    """Compute the ``limit`` for each ``language`` from the ``perplexity`` of held-out documents.

    In log space, the limit is the middle quantile plus ``spread_multiplier`` times the distance to the nearer outer
    quantile. Unlike a fixed quantile cutoff, this leaves a clean corpus intact. It is also robust to a long tail on
    one side, such as passages the model has memorized. Duplicate texts count once.
    """
    log_bin = F.ceil(F.log("perplexity") * STEPS_PER_NAT).alias("step")
    distinct_scores = (
        scored.dropna(subset="perplexity").select("language", "perplexity").distinct()
    )
    histogram = distinct_scores.groupBy("language", log_bin).count()
    low, middle, high = (
        F.percentile("step", quantile, F.col("count")) / STEPS_PER_NAT
        for quantile in quantiles
    )
    margin = F.greatest(
        spread_multiplier * F.least(middle - low, high - middle),
        F.lit(math.log(MIN_HEADROOM)),
    )
    return histogram.groupBy("language").agg(F.exp(middle + margin).alias("limit"))


def _score_perplexity(
    texts: DataFrame,
    trusted: DataFrame,
    longest_run: int | None,
    max_vocabulary: int,
    allow_untrained: bool,
) -> DataFrame:
    """Return ``n_words`` and ``perplexity`` per ``id``, plus ``family`` for the documents used to compute limits.

    Trusted texts are written to scratch storage once. That copy and the per-fold models are deleted before the
    remaining documents are scored.
    """
    spark, folds = texts.sparkSession, range(N_FOLDS)
    score = partial(kneser_ney.perplexities, id_column="id", longest_run=longest_run)
    with scratch_folder(spark) as model_folder, limit_arrow_batch_size(spark):
        with scratch_folder(spark) as folder:
            texts.join(trusted, "id", "left_semi").write.parquet(
                join_path(folder, "sample"), compression="zstd"
            )
            trusted_texts = spark.read.schema(texts.schema).parquet(
                join_path(folder, "sample")
            )
            families = kneser_ney.assign_minhash_families(
                trusted_texts, "id"
            ).withColumn("fold", F.pmod(F.xxhash64("family"), N_FOLDS))
            families = broadcast_if_small(families)
            has_enough_folds = families.select("fold").distinct().count() > 1
            if not (
                has_enough_folds
                or allow_untrained
                or texts.dropna().filter(F.col("text").rlike(r"\S")).isEmpty()
            ):
                raise InsufficientTrustedTextError(
                    f"{families.count()} trusted document(s) have words, and they do not fill two folds. That takes "
                    "two unlike texts at the very least. Sound limits take some dozens in each language."
                )
            trusted_texts = trusted_texts.join(families, "id")
            train_folds = {
                join_path(folder, f"without-{held_out}"): [
                    fold for fold in folds if fold != held_out
                ]
                for held_out in folds
            }
            *fold_models, full_model = kneser_ney.train_models(
                trusted_texts, {**train_folds, model_folder: folds}, max_vocabulary
            )
            scores = [
                score(
                    trusted_texts.filter(F.col("fold") == fold),
                    fold_models[fold],
                    n_waves=1,
                )
                for fold in folds
            ]
        scores.append(score(texts.join(trusted, "id", "left_anti"), full_model))
    calibration_families = families.filter(F.lit(has_enough_folds)).select(
        "id", "family"
    )
    return reduce(lambda left, right: left.union(right), scores).join(
        calibration_families, "id", "left"
    )
