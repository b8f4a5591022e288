"""Test the toxicity model trained on document-level labels. All insults are fictional."""

import re
from collections import Counter
from math import exp, log, prod

import pytest

from tests.llm.texts import TextGenerator, make_documents_df
from trackbed.llm import queries, toxicity

INSULTS = ["grobnik", "snarfle", "blixter"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    texts = [
        f"{generator.text(4)} You {INSULTS[doc_id % 3]}! {generator.text(4)}"
        for doc_id in range(60)
    ]
    texts += [f"{generator.text(4)} You there! {generator.text(4)}" for _ in range(240)]
    texts += [f"{texts[0]} Harmless copy{i}" for i in range(30)]
    labels = [(doc_id, int(not 60 <= doc_id < 300)) for doc_id in range(330)] + [
        (None, 1),
        (299, None),
        (0, 0),
    ]
    return toxicity.train(
        make_documents_df(spark, list(enumerate(texts))), make_labels_df(spark, labels)
    )


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    generator = TextGenerator(seed=5)
    text = f"İİ 🙂 {generator.text(3)} Such a GROBNIK. {generator.text(3)}\nSnarfle\n{generator.text(3)}"
    (actual,) = toxicity.score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [text[start:stop] for start, stop, _ in actual.sentences] == [
        "Such a GROBNIK.",
        "Snarfle",
    ]
    assert actual.predicted == 1
    assert 1 - actual.score == pytest.approx(
        (1 - model.leak) * prod(1 - sentence.score for sentence in actual.sentences)
    )


def test_long_text_is_scored_in_full_without_length_bias(spark, model):
    long_text = TextGenerator(seed=6).text(20_000)
    docs_df = make_documents_df(
        spark, [(1, long_text), (2, ""), (3, None), (4, f"{long_text} Blixter!")]
    )
    actual = toxicity.score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in actual[:3]] == pytest.approx(
        [model.leak] * 3
    ) and actual[3].predicted == 1
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(docs_df, model).collect()
    ) == [1, 2, 3]


def test_toxic_near_duplicates_do_not_add_benign_words_as_features(model):
    assert set(model.weights) == {
        *INSULTS,
        *(
            f"{insult[:prefix_length]}-"
            for insult in INSULTS
            for prefix_length in range(4, 8)
        ),
    }


def test_learns_shared_prefix_from_few_documents_but_ignores_single_document_topic(
    spark,
):
    generator = TextGenerator()
    texts = [
        " ".join(f"{generator.text(2)} Zorblat{doc_id}{suffix}!" for suffix in "abcd")
        for doc_id in range(4)
    ]
    texts[0] += " Turnips." * 500
    texts += [f"{generator.text(8)} Zorbly." for _ in range(40)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 4)) for doc_id in range(44)]
    )
    model = toxicity.train(make_documents_df(spark, enumerate(texts)), labels_df)
    docs_df = make_documents_df(
        spark,
        enumerate(["Zorblatish. What a zorblatter!", "Zorbly. " * 5, "Turnips. " * 5]),
    )
    assert [
        row.predicted
        for row in toxicity.score_toxicity(docs_df, model).orderBy("doc_id").collect()
    ] == [1, 0, 0]


@pytest.mark.parametrize(
    "texts", [["Several rude words.", None], ["", "Some words."], [None, ""]]
)
def test_learns_no_features_when_a_class_has_no_words(spark, texts):
    assert not toxicity.train(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, [(0, 1), (1, 0)]),
    ).weights


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)], [(1, None)]])
def test_learns_no_features_when_a_class_is_missing(spark, marks):
    model = toxicity.train(
        make_documents_df(spark, [(1, "Some words.")]), make_labels_df(spark, marks)
    )
    assert not model.weights and 0 < model.leak < 0.5


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.02

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, data_dir)


def word_and_prefixes(word):
    return [
        word,
        *(
            f"{word[:prefix_length]}-"
            for prefix_length in range(4, min(len(word), 8) + 1)
        ),
    ]


def reference_initial_weights(examples):
    """Return the prior probability of each term associated with toxicity, in descending order."""
    total_weights = Counter()
    toxic_weights = Counter()
    toxic_doc_counts = Counter()
    for text, is_toxic in examples:
        term_counts = Counter(
            term
            for word in re.findall(r"\w+", text.lower())
            for term in word_and_prefixes(word)
        )
        for term, count in term_counts.items():
            weight = int(1000 * (1 + log(count))) / 1000
            total_weights[term] += weight
            toxic_weights[term] += weight * is_toxic
            toxic_doc_counts[term] += is_toxic
    base_rate = toxic_weights.total() / total_weights.total()
    priors = {}
    for term in (term for term in total_weights if toxic_doc_counts[term] >= 3):
        toxic_rate = toxic_weights[term] / total_weights[term]
        log_likelihood_ratio = total_weights[term] * sum(
            p * log(p / q)
            for p, q in ((toxic_rate, base_rate), (1 - toxic_rate, 1 - base_rate))
            if p
        )
        priors[term] = round(
            0.4
            * (toxic_rate - base_rate)
            / (1 - base_rate)
            / (1 + exp(10 - log_likelihood_ratio)),
            12,
        )
    return {
        term: prior
        for term, prior in sorted(priors.items(), key=lambda item: (-item[1], item[0]))
        if prior >= 0.05
    }


def sentence_odds(text, weights):
    for sentence in re.split(r"[.!?\n]", text.lower()):
        matches_per_word = (
            [term for term in weights if term in word_and_prefixes(word)]
            for word in set(re.findall(r"\w+", sentence))
        )
        if terms := [terms[0] for terms in matches_per_word if terms]:
            yield exp(sum(map(weights.get, terms)) - 6)


def reference_score(text, weights, leak):
    return 1 - (1 - leak) / prod(1 + odds for odds in sentence_odds(text, weights))


def test_training_maximizes_reference_posterior(spark):
    generator = TextGenerator(8)
    insults = [
        (
            " ".join(generator.random.choices(INSULTS, k=1 + doc_id % 2))
            if doc_id < 50
            else ""
        )
        for doc_id in range(150)
    ]
    texts = (
        f"{generator.sentence(6)} {insult}. {generator.sentence(4)}"
        for insult in insults
    )
    examples = [(text, 4 < doc_id < 55) for doc_id, text in enumerate(texts)]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    model = toxicity.train(
        docs_df,
        make_labels_df(
            spark,
            [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)],
        ),
    )
    priors = reference_initial_weights(examples)
    assert list(model.weights) == list(priors) and len(priors) >= 5

    def compute_loss(weights, leak):
        neg_log_likelihood = -sum(
            log(abs(1 - is_toxic - reference_score(text, weights, leak)))
            for text, is_toxic in examples
        )
        l2_penalty = sum(
            (weights[term] - 6 - log(prior / (1 - prior))) ** 2
            for term, prior in priors.items()
        )
        return neg_log_likelihood + l2_penalty / 2 - log(leak) - 19 * log(1 - leak)

    perturbed_params = [
        ({**model.weights, term: model.weights[term] + delta}, model.leak)
        for term in priors
        for delta in (-0.01, 0.01)
    ]
    perturbed_params += [
        (model.weights, model.leak * factor) for factor in (0.99, 1.01)
    ]
    assert compute_loss(model.weights, model.leak) < min(
        compute_loss(*params) for params in perturbed_params
    )
    actual = toxicity.score_toxicity(docs_df, model).orderBy("doc_id").collect()
    expected = [
        reference_score(text, model.weights, model.leak) for text, _ in examples
    ]
    assert [row.score for row in actual] == pytest.approx(expected)


def test_large_feature_set_is_not_truncated(spark):
    generator = TextGenerator()
    toxic_terms = [f"q{i}" for i in range(5000)]
    texts = [
        ". ".join(generator.random.sample(toxic_terms, len(toxic_terms)))
        for _ in range(12)
    ]
    texts += [generator.text(800) for _ in range(20)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 12)) for doc_id in range(32)]
    )
    model = toxicity.train(make_documents_df(spark, enumerate(texts)), labels_df)
    assert set(toxic_terms) <= model.weights.keys()
