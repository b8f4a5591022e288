"""Perplexity-based quality filtering using a trigram model with interpolated modified Kneser-Ney smoothing.

The formulas follow Chen and Goodman (1998). Apart from the unigram count, every count needed for P(w | u v)
belongs to an n-gram with v in the same position. The model is therefore sharded by v, and a single join of
each trigram to its shard scores it at all orders. N-grams are shuffled in compressed blocks.

A frequent v is split over a square grid of shards, where u selects the row and w the column. Each shard holds its
own trigrams, the contexts u v of its row and the bigrams v w of its column. Shards with many lookups are salted.

Only a bounded vocabulary of the most frequent words is broadcast. Every other word is identified by its hash, and
its unigram count is stored in its own shard and in the shards where it ends a bigram. Elsewhere its unigram
probability is just a factor of P(w | u v), which its own shard supplies when it scores the next trigram, v w x.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import double
from trackbed.llm.corpus import DOC_KEY, LANGUAGE, TEXT, collect_top_words, texts
from trackbed.llm.kernels import ngrams as kernels
from trackbed.llm.kernels.ngrams import BIGRAMS, CONTEXTS, TRIGRAMS, UNIGRAMS
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.sequences import add_line_sums
from trackbed.runtime import (
    Limit,
    broadcast_if_small,
    passing_stages,
    repartition_by_keys,
    stage,
    stage_with_metrics,
    union_all,
)

# Target number of training tokens per model shard.
SHARD_WORDS = Limit("spark.trackbed.llm.shardWords", 400_000)
# Target number of trigram lookups per shard replica.
SHARD_REQUESTS = Limit("spark.trackbed.llm.shardRequests", 4_000_000)
# Number of scoring passes. Each pass releases its shuffle files before the next one starts.
SCORING_TURNS = Limit("spark.trackbed.llm.scoringTurns", 2)

# Discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Log perplexity is quantized to levels of 0.001 nats for ranking. Each block of levels is ranked by one task.
LEVELS_PER_NAT = 1000
LEVELS_PER_BLOCK = 128

# Words are hash-partitioned, so each word's slice must be much smaller than a shard to avoid skew.
_PARTS_PER_SHARD = 4


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model with sharded ``counts`` and broadcast vocabulary ``layout`` and ``smoothing`` parameters."""

    counts: DataFrame
    layout: Broadcast
    smoothing: Broadcast


def train(
    train_docs: DataFrame, max_broadcast_words: int = 250_000, keep: Callable = stage
) -> LanguageModel:
    """Train an unpruned trigram model on ``train_docs``. Text is lowercased and split on whitespace.

    Every word is modelled individually. Up to ``max_broadcast_words`` of the most frequent get compact ids, which
    affects execution but not the model. Null and empty texts are ignored, duplicate rows count each time, and an
    empty corpus gives a uniform distribution. ``keep`` is the function used to materialize the model's tables.
    """
    text_df = texts(train_docs).select("text")
    sc = train_docs.sparkSession.sparkContext
    word_counts, metrics = stage_with_metrics(
        text_df.mapInArrow(kernels.count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(expr("sum(n) AS n")),
        words="count(word)",
        texts="coalesce(sum(if(word IS NULL, n, 0)), 0)",
        tokens="coalesce(sum(n), 0)",
    )
    top_words = collect_top_words(
        word_counts.filter("word IS NOT NULL"), max_broadcast_words
    )
    layout = sc.broadcast(
        _build_shard_layout(top_words, metrics, SHARD_WORDS.of(text_df))
    )

    trigrams = keep(
        _aggregate_shard_counts(
            _map_with_layout(text_df, kernels.count_trigrams, layout), layout
        )
    )
    counts = trigrams.union(
        keep(
            _aggregate_shard_counts(
                _map_with_layout(trigrams, kernels.count_margins, layout), layout
            )
        )
    )
    continuations = _map_with_layout(
        counts.filter(f"kind <> {CONTEXTS}"), kernels.count_hashed_ends, layout
    )
    by_shard = repartition_by_keys(
        continuations, ["shard"], layout.value.n_shards
    ).groupBy("shard")
    counts = counts.union(
        keep(by_shard.applyInArrow(kernels.share_unigrams, kernels.COUNT_BLOCK_SCHEMA))
    )
    return LanguageModel(
        counts,
        layout,
        sc.broadcast(_compute_smoothing_params(counts, layout, metrics.words)),
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count up to 4."""
    n, counts = counts_of_counts, np.arange(1, 4)
    if n[1:].all():
        estimates = counts - (counts + 1) * n[1] / (n[1] + 2 * n[2]) * n[2:] / n[1:4]
        if (estimates > 0).all():
            return np.concatenate([[0], estimates])
    return np.array(FALLBACK_DISCOUNTS)


def evaluate_perplexity(
    docs: DataFrame, model: LanguageModel, quantile: float = 0.9
) -> DataFrame:
    """Compute per-word ``perplexity`` for each ``doc_id, text, lang`` row, counting end-of-text as a word.

    ``percentile`` is the fraction of rows in the same language with a lower perplexity, and ``kept`` is true if
    it is below ``quantile``. Perplexities in the same 0.1% bucket tie and get the same ``kept`` value. Rows with a
    null ``lang`` are ranked as one group. Null texts and texts without words have a null perplexity and are not
    kept. Long texts are not truncated. Duplicate rows get identical results, and null ids pass through.
    """
    return _rank_by_perplexity(docs, _compute_mean_surprisals(docs, model), quantile)


def evaluate_perplexity_out_of_fold(
    docs: DataFrame, train_docs: DataFrame, quantile: float = 0.9, n_folds: int = 2
) -> DataFrame:
    """Like ``evaluate_perplexity``, but scores out of fold to avoid leakage when ``docs`` includes ``train_docs``.

    Texts are hashed into ``n_folds`` folds, so duplicates share a fold. Each fold is scored by a model trained on
    the training texts in the other folds. More folds give each model more data, but increase the training cost.
    """
    fold_expr = f"pmod(hash({TEXT}), {n_folds})"
    surprisals = []
    for fold in range(n_folds):
        with passing_stages() as materialize:
            model = train(train_docs.filter(f"{fold_expr} <> {fold}"), keep=materialize)
            surprisals.append(
                _compute_mean_surprisals(docs.filter(f"{fold_expr} = {fold}"), model)
            )
    return _rank_by_perplexity(docs, union_all(surprisals), quantile)


def _rank_by_perplexity(
    docs: DataFrame, surprisals: DataFrame, quantile: float
) -> DataFrame:
    doc_keys = docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "lang", f"xxhash64({DOC_KEY}) AS key"
    )
    scored = stage(
        doc_keys.join(surprisals.hint("merge"), "key", "left").selectExpr(
            "*",
            f"{LANGUAGE} AS language",
            f"coalesce(floor(nats * {LEVELS_PER_NAT}), -1) AS level",
        )
    )
    levels = scored.groupBy("language", "level").agg(expr("count(1) AS size"))
    level_blocks = levels.selectExpr("*", f"level div {LEVELS_PER_BLOCK} AS _block")
    count_expr = "if(level < 0, 0, size)"
    levels = add_line_sums(
        level_blocks,
        {"reached": count_expr},
        {"total": count_expr},
        order="level",
        keys=["language"],
    )
    levels = levels.selectExpr(
        "*", "if(level < 0, NULL, (reached - size) / total) AS percentile"
    )
    return (
        GroupLookup(levels, ["language", "level"])
        .join(scored, salt="key")
        .selectExpr(
            "doc_id",
            "lang",
            "exp(nats) AS perplexity",
            "percentile",
            f"coalesce(percentile < {double(quantile)}, false) AS kept",
        )
    )


def _compute_mean_surprisals(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the mean trigram surprisal (``nats``) for each document ``key``."""
    text_df = texts(docs).selectExpr("xxhash64(doc) AS key", "text")
    n_passes = SCORING_TURNS.of(docs)
    layout, smoothing = model.layout, model.smoothing
    request_counts = _map_with_layout(
        text_df, kernels.count_requests, layout, kernels.HISTOGRAM_SCHEMA
    ).groupBy(expr("value AS shard"))
    salt_counts, metrics = stage_with_metrics(
        request_counts.agg(
            expr(f"ceil(sum(n) / {n_passes * SHARD_REQUESTS.of(docs)}) AS salts")
        ),
        tasks="coalesce(sum(salts), 0)",
        busy="count_if(salts > 1)",
    )

    def group_by_salted_shard(blocks: DataFrame, salt_expr: str):
        joined = blocks.join(
            broadcast_if_small(salt_counts.filter("salts > 1"), metrics.busy),
            "shard",
            "left",
        )
        salted = joined.fillna({"salts": 1}).selectExpr(
            "* EXCEPT (salts)", f"{salt_expr} AS salt"
        )
        return repartition_by_keys(salted, ["shard", "salt"], metrics.tasks).groupBy(
            "shard", "salt"
        )

    def run_scoring_pass(pass_index: int) -> DataFrame:
        pass_df = text_df.filter(f"pmod(key, {n_passes}) = {pass_index}")
        requests = group_by_salted_shard(
            _map_with_layout(
                pass_df, kernels.make_requests, layout, kernels.REQUEST_BLOCK_SCHEMA
            ),
            "origin % salts",
        )
        responses = requests.cogroup(
            group_by_salted_shard(model.counts, "explode(sequence(0L, salts - 1))")
        ).applyInArrow(
            lambda shard_requests, counts: kernels.score_requests(
                kernels.layout_from_fields(layout),
                smoothing.value,
                shard_requests,
                counts,
            ),
            kernels.RESPONSE_BLOCK_SCHEMA,
        )
        partial_sums = responses.groupBy("origin").applyInArrow(
            kernels.add_answers, "key bigint, surprisal bigint, n bigint"
        )
        return stage(
            partial_sums.groupBy("key").agg(
                expr(f"sum(surprisal) / sum(n) / {kernels.UNITS_PER_NAT} AS nats")
            )
        )

    return union_all([run_scoring_pass(pass_index) for pass_index in range(n_passes)])


def _build_shard_layout(
    top_words: pa.Table, metrics: SimpleNamespace, tokens_per_shard: int
) -> SimpleNamespace:
    """Rank the top words by frequency and size a square grid of shards for each one."""
    counts = top_words["n"].to_numpy()
    order = np.argsort(-counts, kind="stable")
    frequencies = np.concatenate([[0, metrics.texts], counts[order]])
    grid_sides = np.ceil(
        np.sqrt(np.maximum(_PARTS_PER_SHARD * frequencies / tokens_per_shard, 1))
    ).astype(np.int32)
    n_shards = max(-(-metrics.tokens // tokens_per_shard), int(grid_sides.max()) ** 2)
    ranks = np.argsort(order) + kernels.FIRST_WORD
    return SimpleNamespace(
        hashes=top_words["word"].to_numpy(),
        ranks=ranks,
        sides=grid_sides,
        n_shards=n_shards,
    )


def _compute_smoothing_params(
    counts: DataFrame, layout: Broadcast, vocab_size: int
) -> SimpleNamespace:
    """Compute the smoothing constants and top-word counts. The result holds only a few entries per top word."""
    histograms = _map_with_layout(
        counts.filter(f"kind <> {CONTEXTS}"),
        kernels.count_counts,
        layout,
        kernels.HISTOGRAM_SCHEMA,
    )
    histograms, n_ranks = histograms.groupBy("topic", "value").agg(
        expr("sum(n) AS n")
    ).toArrow(), len(layout.value.sides)

    def get_histogram(topic: str, size: int) -> np.ndarray:
        entries = histograms.filter(pc.field("topic") == topic)
        dense = np.zeros(size, np.int64)
        dense[entries["value"].to_numpy()] = entries["n"].to_numpy()
        return dense

    continuations = get_histogram("ends", n_ranks)
    split_stats = get_histogram("split", 4 * n_ranks).reshape(-1, 4).T
    n_bigrams = continuations.sum()
    continuations[kernels.HASHED] = 0
    counts_of_counts = {
        kind: get_histogram(str(kind), 6) for kind in (UNIGRAMS, BIGRAMS, TRIGRAMS)
    }
    counts_of_counts[UNIGRAMS] += np.bincount(np.minimum(continuations, 5), minlength=6)
    discounts_by_kind = {
        kind: discounts(histogram[:5]) for kind, histogram in counts_of_counts.items()
    }
    backoff_mass = (
        counts_of_counts[UNIGRAMS]
        @ discounts_by_kind[UNIGRAMS][np.minimum(np.arange(6), 3)]
        / n_bigrams
        if n_bigrams
        else 1
    )
    return SimpleNamespace(
        continuations=continuations,
        n_bigrams=n_bigrams,
        # Add 2 for the end-of-text and unknown-word tokens.
        unseen=backoff_mass / (vocab_size + 2),
        discounts=discounts_by_kind,
        split=(
            np.flatnonzero(split_stats[0])[None],
            split_stats[:, split_stats[0] > 0],
        ),
    )


def _map_with_layout(
    df: DataFrame,
    kernel: Callable,
    layout: Broadcast,
    schema: str = kernels.COUNT_BLOCK_SCHEMA,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: kernel(kernels.layout_from_fields(layout), batches), schema
    )


def _aggregate_shard_counts(blocks: DataFrame, layout: Broadcast) -> DataFrame:
    """Sum the count blocks by shard and n-gram kind."""

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return kernels.aggregate_count_blocks(
            kernels.layout_from_fields(layout), key[0].as_py(), key[1].as_py(), batches
        )

    shards = repartition_by_keys(blocks, ["shard"], layout.value.n_shards).groupBy(
        "shard", "kind"
    )
    return shards.applyInArrow(sum_blocks, kernels.COUNT_BLOCK_SCHEMA)
