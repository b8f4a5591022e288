"""Test the sharded language model against a reference Kneser-Ney implementation."""

import pickle
from collections import Counter, defaultdict
from math import exp, log

import pytest

from tests.llm.texts import WORD_PATTERN, TextGenerator, make_documents_df
from trackbed.llm import perplexity
from trackbed.llm.kernels import ngrams
from trackbed.llm.kernels.batches import unpack

EDGE, UNSEEN = " edge", " unseen"


class ReferenceKneserNey:
    """Dictionary-based trigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.known = {
            word for text in texts for word in WORD_PATTERN.findall(text.lower())
        }
        ngram_counts, self.orders = (
            Counter(ngram for text in texts for ngram in self.trigrams(text)),
            {},
        )
        for order in (3, 2, 1):
            n = Counter(ngram_counts.values())
            estimable = (k for k in (1, 2, 3) if n[1] and n[k] and n[k + 1])
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in estimable
            ]
            counts_by_context = defaultdict(dict)
            for ngram, count in ngram_counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.orders[order] = counts_by_context, (
                [0, *discounts]
                if len(discounts) == 3 and min(discounts) > 0
                else [0, 0.5, 1, 1.5]
            )
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text):
        words = [
            word if word in self.known else UNSEEN
            for word in WORD_PATTERN.findall(text.lower())
        ]
        return (
            list(zip([EDGE, EDGE, *words], [EDGE, *words], [*words, EDGE]))
            if words
            else []
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts_by_context, discounts = self.orders[len(ngram)]
        counts = counts_by_context.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        ngram_count = counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + total_discount * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        trigrams = self.trigrams(text)
        log_probs = [log(self.probability(ngram)) for ngram in trigrams]
        return exp(-sum(log_probs) / len(log_probs)) if log_probs else None


@pytest.mark.parametrize(("limits", "most"), [("spark", 10_000), ("cramped", 150)])
def test_perplexity_matches_reference(request, limits, most):
    session = request.getfixturevalue(limits)
    generator = TextGenerator()
    training_texts = [generator.text(size % 9) for size in range(90)]
    texts = [
        *training_texts[:5],
        *(generator.text() for _ in range(25)),
        "never seen",
        " \n",
        "ka " * 500,
    ]
    reference = ReferenceKneserNey(training_texts)
    probabilities = (
        reference.probability(("ka", "ka", word))
        for word in {*reference.known, EDGE, UNSEEN}
    )
    assert sum(probabilities) == pytest.approx(1)

    model = perplexity.train(
        make_documents_df(session, list(enumerate([*training_texts, None]))), most
    )
    actual = (
        perplexity.evaluate_perplexity(
            make_documents_df(session, list(enumerate(texts))), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [reference.perplexity(text) for text in texts]
    )


def test_distinguishes_rare_words_from_each_other_and_from_unseen_words(cramped):
    generator = TextGenerator()
    training_texts = [
        *(generator.text(4) for _ in range(10)),
        "ka seldom lo",
        "mi seldom",
        "once",
    ]
    texts = [
        "ka seldom lo",
        "ka once lo",
        "ka never lo",
        "seldom once seldom",
        training_texts[0],
        generator.text(4),
    ]
    model = perplexity.train(make_documents_df(cramped, enumerate(training_texts)), 1)
    actual = (
        perplexity.evaluate_perplexity(
            make_documents_df(cramped, enumerate(texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert actual[0].perplexity < actual[2].perplexity
    assert [row.perplexity for row in actual] == pytest.approx(
        list(map(ReferenceKneserNey(training_texts).perplexity, texts))
    )


def test_drops_highest_perplexity_decile_per_language(spark):
    generators = {
        "xx": TextGenerator(),
        None: TextGenerator(syllables="zü bau ek wi fo jan ut xe by qua hä ig"),
    }
    training_texts = [generators["xx"].text(900), generators[None].text(60)]
    rows = [
        (doc_id, generator.text(), lang)
        for lang, generator in generators.items()
        for doc_id in range(2, 20)
    ]
    rows += [
        (doc_id, generator.text().replace(" ", "!! "), lang)
        for lang, generator in generators.items()
        for doc_id in (0, 1)
    ]
    rows += [(doc_id, "all alike", "zz") for doc_id in range(30, 50)] + [
        (50, None, "xx")
    ]
    result_df = perplexity.evaluate_perplexity(
        make_documents_df(spark, rows),
        perplexity.train(make_documents_df(spark, enumerate(training_texts))),
    )
    assert sorted(row.doc_id for row in result_df.collect() if not row.kept) == [
        0,
        0,
        1,
        1,
        50,
    ]


def test_empty_training_set_ranks_documents_equally_and_keeps_all(spark):
    model = perplexity.train(make_documents_df(spark, []))
    result_df = perplexity.evaluate_perplexity(
        make_documents_df(spark, [(1, "a b"), (2, "c")]), model
    )
    assert [(row.percentile, row.kept) for row in result_df.collect()] == [
        (0, True)
    ] * 2


def test_training_texts_are_scored_out_of_fold(spark):
    generator = TextGenerator()
    texts = [generator.text(3) for _ in range(40)]
    docs_df = make_documents_df(spark, enumerate([*texts, texts[0]]))
    fold_by_text = dict(docs_df.selectExpr("text", "pmod(hash(text), 2)").collect())
    models = [
        ReferenceKneserNey([text for text in texts[:30] if fold_by_text[text] != fold])
        for fold in (0, 1)
    ]
    actual = (
        perplexity.evaluate_perplexity_out_of_fold(
            docs_df, docs_df.filter("doc_id < 30")
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        models[fold_by_text[text]].perplexity(text) for text in [*texts, texts[0]]
    ]
    assert [row.perplexity for row in actual] == pytest.approx(expected)


def test_frequent_word_does_not_skew_shards(cramped):
    model = perplexity.train(
        make_documents_df(cramped, [(1, " ".join(f"the w{i}" for i in range(900)))]), 1
    )
    blocks = model.counts.filter(
        f"kind IN {ngrams.BIGRAMS, ngrams.TRIGRAMS, ngrams.CONTEXTS}"
    ).collect()
    entry_counts = Counter()
    for shard, kind, content in blocks:
        entry_counts[shard, kind] += len(unpack(bytes(content))[0])
    assert max(entry_counts.values()) < 900 / 3


def test_pickled_broadcasts_do_not_depend_on_trackbed(spark):
    model = perplexity.train(make_documents_df(spark, [(1, "a few words")]))
    assert b"trackbed" not in pickle.dumps([model.layout.value, model.smoothing.value])
