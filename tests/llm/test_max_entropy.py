"""Test the maximum-entropy model against unigram counts, a full-vocabulary softmax and held-out text."""

from collections import Counter
from math import exp, log, log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    WORD_PATTERN,
    TextGenerator,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm import max_entropy
from trackbed.llm.kernels import softmax
from trackbed.llm.kernels.batches import unpack

SMALL_CONFIG = max_entropy.TrainingConfig(width=4, feature_rows=1024, updates=2)


def tokens(text):
    return [*WORD_PATTERN.findall((text or "").encode().lower().decode()), "\n"]


def generate_skip_gram_text(rng):
    """Generate synthetic text in which each word depends on the word two positions earlier."""
    word_ids = rng.choices(range(6), k=2)
    for _ in range(60):
        word_ids.append(
            (word_ids[-2] + 1) % 6 if rng.random() < 0.9 else rng.randrange(6)
        )
    return " ".join("do re mi fa so la".split()[word_id] for word_id in word_ids)


TRAINING_ROWS = with_edge_case_rows(
    [
        *(generate_skip_gram_text(Random(seed)) for seed in range(150)),
        *(TextGenerator(seed).text(3) for seed in range(9)),
    ]
)
TOKEN_COUNTS = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))


@pytest.fixture(scope="module")
def model(spark):
    return max_entropy.train(make_documents_df(spark, TRAINING_ROWS), SMALL_CONFIG)


def reference_score(text, lexicon, weights):
    """Return the log10 probability of a text, computing both softmax levels over the full vocabulary."""

    def tokenize(text):
        return softmax.Tokens(pa.array([text]), lexicon.n_families)

    leaves = {word: tokenize(word).leaves(lexicon)[0] for word in TOKEN_COUNTS}
    vocabulary = [
        (*divmod(leaves[word], 4), count + 0.1) for word, count in TOKEN_COUNTS.items()
    ]
    vocabulary += [(*divmod(leaf, 4), 0.1) for leaf in range(8, 16)]
    tokenized, log_prob = tokenize(text or ""), 0
    for token, leaf, context in zip(
        tokens(text), tokenized.leaves(lexicon), tokenized.contexts().T, strict=True
    ):
        target_class, column = divmod(leaf, 4)
        class_context = context + softmax._mix_hashes(np.uint64([target_class + 1]))
        class_factors = [
            exp(weights[softmax._hash_to_bucket(context, 1024), i].sum())
            for i in range(4)
        ]
        column_factors = [
            exp(weights[softmax._hash_to_bucket(class_context, 1024), i].sum())
            for i in range(4)
        ]
        class_masses = [
            sum(
                mass * class_factors[i]
                for class_id, _, mass in vocabulary
                if class_id == i
            )
            for i in range(4)
        ]
        normalizer = sum(
            mass * column_factors[i]
            for class_id, i, mass in vocabulary
            if class_id == target_class
        )
        log_prob += log10(
            class_masses[target_class]
            / sum(class_masses)
            * (TOKEN_COUNTS[token] + 0.1)
            * column_factors[column]
            / normalizer
        )
    return log_prob


def test_scores_match_unigram_counts_and_full_softmax(session, model):
    retrained = max_entropy.train(
        make_documents_df(session, TRAINING_ROWS).repartition(5), SMALL_CONFIG
    )
    assert np.array_equal(retrained.weights, model.weights)

    texts = [
        *(text for _, text in TRAINING_ROWS[148:]),
        TextGenerator(77).text(2),
        "NEVER seen DO re",
        "do do do",
    ]
    actual = (
        max_entropy.score_texts(make_documents_df(session, enumerate(texts)), retrained)
        .orderBy("doc_id")
        .collect()
    )
    smoothed_total = TOKEN_COUNTS.total() + 0.1 * (len(TOKEN_COUNTS) + 1)
    assert (retrained.n_tokens, retrained.n_words) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    for row, text in zip(actual, texts, strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens(text)),
            sum(token in TOKEN_COUNTS for token in tokens(text)),
        )
        unigram_score = sum(
            log10((TOKEN_COUNTS[token] + 0.1) / smoothed_total)
            for token in tokens(text)
        )
        assert row.base_score == pytest.approx(unigram_score, 1e-9)
        assert row.score == pytest.approx(
            reference_score(text, retrained.lexicon.value, retrained.weights), 1e-5
        )


def test_gradient_matches_finite_difference_of_log_likelihood(model):
    text = generate_skip_gram_text(Random(-1))
    lexicon = model.lexicon.value
    (gradient_batch,) = softmax.compute_gradients(
        [pa.record_batch({"text": [text]})], 0, lexicon, model.weights
    )
    observed, expected = unpack(gradient_batch["counts"][0].as_py())
    gradient = observed - expected / softmax.UNITS_PER_TOKEN
    for i in np.argsort(gradient)[[0, 1, 2, 40, -40, -3, -2, -1]]:
        perturbation = 1e-3 * (np.arange(len(gradient)) == i).reshape(
            model.weights.shape
        )
        score_plus, score_minus = (
            reference_score(text, lexicon, model.weights + step)
            for step in (perturbation, -perturbation)
        )
        assert (score_plus - score_minus) * log(10) / 2e-3 == pytest.approx(
            gradient[i], abs=0.02
        )


def test_flushes_counters_before_overflow(model, monkeypatch):
    monkeypatch.setattr(softmax, "UNITS_PER_TOKEN", 1 << 17)
    text_batches = [pa.record_batch({"text": ["do " * 199_999]})]
    gradient_batches = softmax.compute_gradients(
        text_batches, 0, model.lexicon.value, model.weights
    )
    partial_counts = [unpack(batch["counts"][0].as_py()) for batch in gradient_batches]
    observed, expected = np.sum(partial_counts, (0, 2))
    assert len(partial_counts) > 1 and observed == 8 * 200_000 == pytest.approx(
        expected / 2**17, 1e-4
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = Random(999)
    text = " ".join(generate_skip_gram_text(rng) for _ in range(5))
    shuffled_text = " ".join(rng.sample(text.split(), len(text.split())))
    docs_df = make_documents_df(spark, [(1, text), (2, shuffled_text)])
    original, shuffled = (
        max_entropy.score_texts(docs_df, model).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.7 * original.base_score
        and original.score > 0.7 * shuffled.score
    )


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    untrained = max_entropy.train(make_documents_df(spark, []), SMALL_CONFIG)
    (result,) = max_entropy.score_texts(
        make_documents_df(spark, [(None, "two words")]), untrained
    ).collect()
    assert result[:3] == (None, 3, 0) and result[3:] == pytest.approx(
        (0, 3 * log10(1 / 8)), abs=1e-6
    )
