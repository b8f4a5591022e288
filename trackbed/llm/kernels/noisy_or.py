"""Sentence-level noisy-OR toxicity model: feature extraction, scoring and training on a bounded labelled sample."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from trackbed.llm.kernels.batches import rebatch_by_bytes

WORD_PATTERN = re.compile(r"\w+")
SENTENCE_PATTERN = re.compile(r"[^\s.!?][^.!?\n]*[.!?]*")

STEM_LENGTHS = range(4, 9)
# A sentence's log-odds before feature weights are added. It is fixed, so that features gain weight only from evidence.
SENTENCE_BIAS = -6.0
TRAINING_STEPS = 400

TERM_COUNTS_SCHEMA = "toxic boolean, term string, times int"
# Keep blocks small: as Python strings, a text's terms take about 50 times its size in memory.
BLOCK_BYTES = 1 << 18


def terms(word: str) -> list[str]:
    """Return a word and its prefixes, which generalise to unseen inflections and compounds."""
    return [
        word,
        *[f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)],
    ]


def count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each ``toxic, text`` row into one row per lowercased ``term``, with its frequency in ``times``."""
    for block in rebatch_by_bytes(batches, "text", BLOCK_BYTES):
        term_counts = [_get_term_counts(text) for text in block["text"].to_pylist()]
        yield pa.record_batch(
            {
                "toxic": block["toxic"].take(
                    np.repeat(
                        np.arange(len(term_counts)),
                        [len(counts) for counts in term_counts],
                    )
                ),
                "term": pa.array(
                    [term for counts in term_counts for term in counts], pa.string()
                ),
                "times": pa.array(
                    [count for counts in term_counts for count in counts.values()],
                    pa.int32(),
                ),
            }
        )


def _get_term_counts(text: str) -> dict[str, int]:
    counts = {}
    for word, count in Counter(WORD_PATTERN.findall(text.lower())).items():
        for term in terms(word):
            counts[term] = counts.get(term, 0) + count
    return counts


class FeatureVocabulary:
    """Feature terms indexed by descending confidence. Each word maps only to its highest-ranked matching term."""

    def __init__(self, ranked_terms: Iterable[str]):
        self.numbers = {
            term: feature_id for feature_id, term in enumerate(ranked_terms)
        }
        self.heads = {term[: STEM_LENGTHS.start] for term in self.numbers}

    def sentences(self, text: str) -> Iterator[tuple[re.Match, tuple[int, ...]]]:
        """Yield each sentence that contains features, with one feature ID per distinct matching word."""
        if feature_by_word := self._of_words(text.lower()):
            for sentence in SENTENCE_PATTERN.finditer(text):
                if words := feature_by_word.keys() & WORD_PATTERN.findall(
                    sentence[0].lower()
                ):
                    yield sentence, tuple(
                        sorted(feature_by_word[word] for word in words)
                    )

    def _of_words(self, text: str) -> dict[str, int]:
        candidates = (
            word
            for word in set(WORD_PATTERN.findall(text))
            if word[: STEM_LENGTHS.start] in self.heads
        )
        matches = ((word, self.numbers.keys() & terms(word)) for word in candidates)
        return {
            word: min(map(self.numbers.get, features))
            for word, features in matches
            if features
        }


def bag_of(text: str, cues: FeatureVocabulary) -> list[dict]:
    """Count the distinct combinations of feature IDs across a text's sentences."""
    combinations = Counter(feature_ids for _, feature_ids in cues.sentences(text))
    return [
        {"cues": feature_ids, "times": count}
        for feature_ids, count in combinations.items()
    ]


def assess(
    text: str, cues: FeatureVocabulary, weights: Sequence[float], leak: float
) -> dict:
    """Return a text's toxicity ``score`` and, if toxic, the ``sentences`` with at least half the top sentence score."""
    sentences = []
    for sentence, feature_ids in cues.sentences(text):
        if weight := sum(weights[feature_id] for feature_id in feature_ids):
            score = 1 / (1 + math.exp(-SENTENCE_BIAS - weight))
            sentences.append(
                {"start": sentence.start(), "stop": sentence.end(), "score": score}
            )
    score = 1 - (1 - leak) * math.prod(1 - sentence["score"] for sentence in sentences)
    threshold = (
        max((sentence["score"] for sentence in sentences), default=0) / 2
        if score >= 0.5
        else math.inf
    )
    return {
        "score": score,
        "sentences": [
            sentence for sentence in sentences if sentence["score"] >= threshold
        ],
    }


def fit(
    bags: pa.ListArray, labels: np.ndarray, prior_probs: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return MAP estimates of the feature weights and leak probability from labelled ``bag_of`` results.

    ``prior_probs`` is the prior probability that each feature makes a sentence toxic. Each weight is penalised
    by ``l2_penalty`` times half its squared distance from the weight implied by its prior. Uses projected Adam.
    """
    sentences = bags.flatten()
    n_features = len(prior_probs)
    bag_indices = bags.value_parent_indices().to_numpy()
    counts = sentences.field("times").to_numpy()
    features = sentences.field("cues")
    sentence_indices = features.value_parent_indices().to_numpy()
    feature_ids = features.flatten().to_numpy()
    prior_weights = np.log(prior_probs / (1 - prior_probs)) - SENTENCE_BIAS

    # The last parameter is the log-odds of the leak, which acts as an extra sentence in every text.
    parameters = np.append(np.maximum(prior_weights, 0), -3.0)
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, TRAINING_STEPS + 1):
        weights = parameters[:-1]
        leak = _sigmoid(parameters[-1])
        logits = SENTENCE_BIAS + np.bincount(
            sentence_indices, weights[feature_ids], len(counts)
        )
        hazard = np.bincount(
            bag_indices, counts * np.logaddexp(0, logits), len(labels)
        ) - np.log1p(-leak)
        hazard_grad = np.where(labels, np.exp(-hazard) / np.expm1(-hazard), 1)
        grad = np.bincount(
            feature_ids,
            (hazard_grad[bag_indices] * counts * _sigmoid(logits))[sentence_indices],
            n_features,
        )
        # A prior of one toxic text in 20 without features keeps the leak well defined for any labels.
        grad = np.append(
            grad + l2_penalty * (weights - prior_weights),
            (hazard_grad.sum() + 20) * leak - 1,
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        learning_rate = (
            0.2
            * (1 - step / TRAINING_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(_sigmoid(parameters[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
