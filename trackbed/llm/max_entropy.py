"""Text scoring with a hashed maximum-entropy language model.

A word's weight in context is its smoothed count times the exponential of the sum of its feature weights. The features
are the bigram, the trigram and two skip-grams, hashed into one table (Mikolov et al., 2011). The softmax is factored
into a class and a word within that class (Goodman, 2001). Rare words share columns of the table, so both
normalizers are exact and cheap regardless of vocabulary size.

The full word counts stay in a distributed table. Only the weight table and a bounded list of the most frequent words
are broadcast. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil, log10
from types import SimpleNamespace

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from trackbed.functions.sql import double, exprs
from trackbed.llm.corpus import collect_top_words, texts
from trackbed.llm.kernels import softmax as kernels
from trackbed.llm.kernels.batches import unpack
from trackbed.llm.kernels.softmax import PSEUDO_COUNT
from trackbed.runtime import Limit, stage, stage_with_metrics

# Maximum number of words whose counts are broadcast. The rest are looked up with a join.
LISTED_WORDS = Limit("spark.trackbed.llm.listedWords", 1 << 19)
# Tokens over which a task accumulates its gradient before emitting it, and the fan-in of the tree aggregation.
GRADIENT_TOKENS = Limit("spark.trackbed.llm.gradientTokens", 4_000_000)
GRADIENT_FAN_IN = Limit("spark.trackbed.llm.gradientFanIn", 512)

# Weights are clipped to this magnitude to keep every softmax within single precision.
MAX_WEIGHT = 8

# Fixed-point scale for rounding logarithms, so their sum does not depend on summation order.
_LOG_SCALE = 1 << 34


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters."""

    # Number of classes, and of weight columns per class. Must be even.
    width: int = 16
    feature_rows: int = 1 << 18
    # Number of mini-batches. Texts are assigned to batches by hash, with one update per batch.
    updates: int = 5
    learning_rate: float = 0.5
    # Added to each weight's curvature to limit the step size for rare features.
    damping: float = 10.0


@dataclass(frozen=True)
class MaxEntropyModel:
    """A trained model: ``counts`` of ``n_words`` distinct words over ``n_tokens``, broadcast ``lexicon`` and weights."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Broadcast
    weights: np.ndarray


def train(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaxEntropyModel:
    """Train on all tokens: each text's words, split on ASCII whitespace with A-Z lowercased, plus an end-of-text token.

    Each update is a gradient step over one batch, scaled by each weight's curvature. Gradients are summed exactly,
    so the model does not depend on partitioning. A null or empty text contributes only its end-of-text token, and
    duplicate rows are counted each time. Ties in word frequency are broken by hash. With empty input, every word
    is out of vocabulary.
    """
    rows = texts(docs).select("text")
    n_families = config.width**2 // 2
    partial_counts = rows.mapInArrow(
        partial(kernels.count_words, n_families=n_families), kernels.WORD_COUNTS_SCHEMA
    )
    counts = partial_counts.groupBy("word").agg(
        *exprs("min(family) AS family", "sum(n) AS n")
    )
    counts, metrics = stage_with_metrics(counts, tokens="coalesce(sum(n), 0)")
    lexicon = docs.sparkSession.sparkContext.broadcast(
        _build_lexicon(counts, n_families, config)
    )

    weights = np.zeros((config.feature_rows, config.width), np.float32)
    for step in range(config.updates if metrics.tokens else 0):
        batch = rows.filter(f"pmod(xxhash64(text), {config.updates}) = {step}")
        n_tasks = ceil(metrics.tokens / config.updates / GRADIENT_TOKENS.of(docs))
        observed, expected = _compute_feature_counts(batch, n_tasks, lexicon, weights)
        curvature = (observed + expected) / 2 + config.damping
        weights = np.clip(
            weights + config.learning_rate * (observed - expected) / curvature,
            -MAX_WEIGHT,
            MAX_WEIGHT,
        )
    return MaxEntropyModel(counts, metrics.tokens, metrics.count, lexicon, weights)


def score_texts(docs: DataFrame, model: MaxEntropyModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two scores for each row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the unigram baseline, using
    smoothed counts alone. Each word family has one entry shared by all its out-of-vocabulary words.

    A null or empty text is a single end-of-text token. Texts are never truncated. Duplicate rows get identical
    results, null ids pass through, other columns are ignored, and empty input returns no rows.
    """
    lexicon = model.lexicon
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    blocks = stage(
        texts(docs)
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: kernels.score_blocks(batches, lexicon.value, weights.value),
            kernels.SCORED_BLOCK_SCHEMA,
        )
        .selectExpr("monotonically_increasing_id() AS block", "*")
    )
    gain = f"rint(log10(1 + n / {double(PSEUDO_COUNT)}) * {_LOG_SCALE}) / {_LOG_SCALE} AS gain"
    rare_word_gains = (
        blocks.selectExpr("block", "inline(unlisted)")
        .join(model.counts.selectExpr("word", gain).hint("merge"), "word")
        .selectExpr("block", "gain", "explode(owners) AS owner")
        .groupBy("block", "owner")
        .agg(*exprs("count(1) AS n_found", "sum(gain) AS gain"))
    )
    log_counts = "log_counts + coalesce(gain, 0)"
    return (
        blocks.selectExpr("block", "posexplode(docs) AS (owner, doc)")
        .selectExpr("block", "owner", "doc.*")
        .join(rare_word_gains.hint("merge"), ["block", "owner"], "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_listed + coalesce(n_found, 0) AS n_known",
            f"{log_counts} - n_tokens * {double(_log_smoothed_total(model))} AS base_score",
            f"{log_counts} + log_leaves AS score",
        )
    )


def _log_smoothed_total(model: MaxEntropyModel) -> float:
    return log10(model.n_tokens + PSEUDO_COUNT * (model.n_words + 1))


def _build_lexicon(
    counts: DataFrame, n_families: int, config: TrainingConfig
) -> SimpleNamespace:
    """Collect the word counts to broadcast, the words with dedicated leaves, and each leaf's smoothed count."""
    n_dedicated = config.width**2 - n_families
    top_rows = counts.orderBy(desc("n"), "word").limit(n_dedicated).toArrow()
    top_words, top_families, top_counts = (
        column.to_numpy() for column in top_rows.columns
    )
    broadcast_vocab = collect_top_words(counts, LISTED_WORDS.of(counts))

    family_stats = counts.groupBy("family").agg(*exprs("sum(n)", "count(1)")).toArrow()
    family_ids, n_tokens, n_words = (
        column.to_numpy() for column in family_stats.columns
    )
    shared_masses = PSEUDO_COUNT + np.bincount(
        family_ids, n_tokens + PSEUDO_COUNT * n_words, n_families
    )
    shared_masses -= np.bincount(top_families, top_counts + PSEUDO_COUNT, n_families)
    masses = np.concatenate(
        [
            top_counts + PSEUDO_COUNT,
            np.zeros(n_dedicated - len(top_words)),
            shared_masses,
        ]
    )
    return SimpleNamespace(
        words=broadcast_vocab["word"].to_numpy(),
        counts=broadcast_vocab["n"].to_numpy(),
        own_words=np.sort(top_words),
        own_leaves=np.argsort(top_words),
        n_families=n_families,
        masses=masses.reshape(config.width, config.width),
    )


def _compute_feature_counts(
    batch: DataFrame, n_tasks: int, lexicon: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Return the observed and model-expected counts of each weight's feature in a batch."""
    broadcast_weights = batch.sparkSession.sparkContext.broadcast(weights)
    fan_in = GRADIENT_FAN_IN.of(batch)
    slices = batch.coalesce(n_tasks).mapInArrow(
        lambda batches: kernels.compute_gradients(
            batches,
            TaskContext.get().partitionId(),
            lexicon.value,
            broadcast_weights.value,
        ),
        kernels.GRADIENT_SCHEMA,
    )
    while n_tasks > 1:
        groups = slices.withColumn("task", expr(f"int(task div {fan_in})")).groupBy(
            "slice", "task"
        )
        slices = groups.applyInArrow(kernels.add_gradients, kernels.GRADIENT_SCHEMA)
        n_tasks = ceil(n_tasks / fan_in)
    counts = np.zeros((2, weights.size), np.float32)
    sums = slices.toArrow()
    broadcast_weights.destroy()
    for slice_id, packed in zip(sums["slice"].to_pylist(), sums["counts"].to_pylist()):
        counts[
            :, slice_id * kernels.SLICE_WEIGHTS : (slice_id + 1) * kernels.SLICE_WEIGHTS
        ] += unpack(packed)
    counts[1] /= kernels.UNITS_PER_TOKEN
    return counts.reshape(2, *weights.shape)
