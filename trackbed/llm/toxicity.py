"""Toxicity classification by multiple-instance learning: labels are per document, and the model scores sentences.

A sentence's toxicity probability is a logistic function of its feature weights, and a document is
toxic if any of its sentences is (a noisy-OR, with a leak term for toxicity that no feature explains).
Sentences without features contribute nothing, so a clean document's score does not depend on its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, struct, xxhash64

from trackbed.functions.python import apply_arrow_udf
from trackbed.functions.sql import double, exprs, listed
from trackbed.llm.corpus import TEXT, explode_shingles, texts
from trackbed.llm.kernels import noisy_or as kernels
from trackbed.operators.lookups import GroupLookup
from trackbed.runtime import (
    broadcast_if_small,
    ensure_parallelism,
    stage,
    stage_with_metrics,
)

THRESHOLD = 0.5
# Prior log-odds against a term being a toxicity feature: about 20,000 to 1.
FEATURE_SHRINKAGE = 10
# Weaker features would only accumulate into false positives in long documents.
MIN_INITIAL_PROBABILITY = 0.05
# Even strong features start below 0.5, so a single occurrence flags a document only if the labels support it.
MAX_INITIAL_PROBABILITY = 0.4
# A term found in fewer toxic documents may just reflect their topic, however often they repeat it.
MIN_TOXIC_TEXTS = 3
MINHASH_SIGNATURES = 4

_BAG_TYPE = pa.list_(pa.struct({"cues": pa.list_(pa.int32()), "times": pa.int32()}))
_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "score": pa.float64()}
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "sentences": pa.list_(_SENTENCE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level log-odds weights per feature, most confident first, and the score of a text with no features."""

    weights: dict[str, float]
    leak: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Training uses a deterministic pseudo-random sample of at most ``max_documents`` labelled ids. Spark counts
    terms, selects those associated with toxicity as features, and reduces each text to per-sentence features;
    only these are passed to the optimiser. ``penalty`` regularises each weight towards its count-based estimate.

    Null labels and ids are ignored. Exact and near duplicates are removed, and one text is kept per id.
    Conflicting labels resolve to toxic. Unless both classes are present, the model has no features.
    Ties between features are broken lexicographically, and texts are never truncated.
    """
    sample, metrics = stage_with_metrics(
        _sample_training_data(docs, labels, max_documents), toxic="count_if(toxic)"
    )
    features = (
        _select_candidate_features(sample) if 0 < metrics.toxic < metrics.count else {}
    )
    bag = apply_arrow_udf(
        partial(kernels.bag_of, cues=kernels.FeatureVocabulary(features)),
        _BAG_TYPE,
        "text",
    )
    examples = (
        sample.select("doc_id", "toxic", bag.alias("bag")).toArrow().sort_by("doc_id")
    )
    initial_probs = np.array(list(features.values()))
    weights, leak = kernels.fit(
        examples["bag"].combine_chunks(),
        examples["toxic"].to_numpy(),
        initial_probs,
        penalty,
    )
    return ToxicityModel(dict(zip(features, weights.tolist())), leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5).

    For toxic texts, ``sentences`` holds the character offsets of the toxic sentences (``stop`` is exclusive).
    The score depends only on the text. A null or empty text gets the model's leak probability.
    """
    scored = texts(docs).select(
        "doc_id", _build_assessment_column(model).alias("found")
    )
    predicted_expr = f"int(found.score >= {THRESHOLD}) AS predicted"
    return scored.selectExpr("doc_id", "found.score", predicted_expr, "found.sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    scored = ensure_parallelism(docs).select(
        struct("*").alias("row"), _build_assessment_column(model).alias("found")
    )
    return scored.filter(f"found.score < {THRESHOLD}").select("row.*")


def _build_assessment_column(model: ToxicityModel) -> Column:
    vocabulary = kernels.FeatureVocabulary(model.weights)
    weights = list(model.weights.values())
    return apply_arrow_udf(
        partial(kernels.assess, cues=vocabulary, weights=weights, leak=model.leak),
        _ASSESSMENT_TYPE,
        TEXT,
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "cast(toxic AS boolean) AS toxic"
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("max(toxic) AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    examples = texts(docs).join(
        broadcast_if_small(stage(sampled_labels), sample_size), "doc_id"
    )
    examples = stage(examples.groupBy("doc_id", "toxic").agg(expr("max(text) AS text")))
    return examples.join(
        broadcast_if_small(_find_near_duplicate_ids(examples), sample_size),
        "doc_id",
        "anti",
    )


def _find_near_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return ids sharing a MinHash with a lower id. Duplicates would turn every word of a toxic text into a feature."""
    minhash_exprs = listed(
        f"min(xxhash64({seed}, shingle))" for seed in range(MINHASH_SIGNATURES)
    )
    signatures = (
        explode_shingles(examples, 5)
        .groupBy(expr("doc.id AS doc_id"))
        .agg(expr(f"array({minhash_exprs}) AS minima"))
    )
    minhashes = stage(signatures.selectExpr("doc_id", "explode(minima) AS minimum"))
    with_min_id = GroupLookup.of(minhashes, ["minimum"], "min(doc_id) AS first").join(
        minhashes, salt="doc_id"
    )
    return with_min_id.filter("doc_id > first").select("doc_id").distinct()


def _select_candidate_features(sample: DataFrame) -> dict[str, float]:
    """Return the terms most associated with toxicity, mapped to their initial probabilities in descending order.

    A term that occurs k times in a text has weight 1 + ln k. ``llr_expr`` is the log-likelihood ratio of the term's
    toxic share of that weight against the base rate over all terms, which the rollup stores under a null term.
    """
    term_stats = stage(
        sample.select("toxic", "text")
        .mapInArrow(kernels.count_mentions, kernels.TERM_COUNTS_SCHEMA)
        # Sums of integer thousandths are order-independent, so the ranking does not depend on partitioning.
        .selectExpr("toxic", "term", "bigint(1000 * (1 + ln(times))) AS weight")
        .rollup("term")
        .agg(
            *exprs(
                "sum(weight) AS total",
                "sum(weight * int(toxic)) AS in_toxic",
                "count_if(toxic) AS texts",
            )
        )
        .filter(f"texts >= {MIN_TOXIC_TEXTS}")
        .selectExpr("term", "total / 1000 AS n", "in_toxic / total AS share")
    )
    overall_stats = term_stats.filter("term IS NULL AND share < 1").first()
    if overall_stats is None:
        return {}
    base_rate = double(overall_stats.share)
    llr_expr = f"n * (share * ln(share / {base_rate}) + coalesce((1 - share) * ln((1 - share) / (1 - {base_rate})), 0))"
    prob_expr = f"{MAX_INITIAL_PROBABILITY} * (share - {base_rate}) / (1 - {base_rate}) / (1 + exp({FEATURE_SHRINKAGE} - {llr_expr}))"
    candidates = term_stats.selectExpr("term", f"{prob_expr} AS guess").filter(
        f"guess >= {MIN_INITIAL_PROBABILITY}"
    )
    return dict(candidates.orderBy(desc("guess"), "term").collect())
