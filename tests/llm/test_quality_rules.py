"""Test quality counts against a pure Python reference, and divergence filtering on synthetic languages."""

from collections import Counter
from math import log2, sqrt
from string import ascii_lowercase
from unicodedata import category

import pytest

from tests.llm.texts import (
    WORD_PATTERN,
    TextGenerator,
    as_multiset,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm.quality_rules import evaluate_quality, build_language_references

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(session):
    generator = TextGenerator()
    boundary_texts = [
        " ".join([*["same"] * size, *map(str, range(30))]) for size in (30, 31)
    ]
    rows = with_edge_case_rows(
        [
            *(generator.text(size, "\n") for size in (4, 5, 300)),
            generator.text(4, "\n") * 2,
            *boundary_texts,
        ]
    )
    result_df = evaluate_quality(make_documents_df(session, rows)).select(
        *COUNT_COLUMNS
    )
    assert as_multiset(result_df.collect()) == as_multiset(
        counts(doc_id, text or "") for doc_id, text in rows
    )


def test_divergence_filter_rejects_junk_and_mislabelled_language(spark):
    xx_generator = TextGenerator()
    yy_generator = TextGenerator(syllables="zü bau ek wi fo jan ut xe by qua hä ig")
    clean_docs = [
        *((xx_generator.text(), "xx") for _ in range(40)),
        *((yy_generator.text(), "yy") for _ in range(40)),
    ]
    junk_texts = [
        xx_generator.text().upper(),
        xx_generator.text().replace(" ", "$$ "),
        " ".join(map(str, range(900))),
        yy_generator.text(40),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*((text, "xx") for text in junk_texts), *clean_docs]
        )
    ]
    actual = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert not any(row.base_failed for row in actual)
    assert sorted(row.doc_id for row in actual if not row.kept) == [0, 1, 2, 3]


def test_word_distance_matches_jensen_shannon_and_is_null_for_short_text(spark):
    generator = TextGenerator()
    reference_words = generator.words(3000)
    doc_words = generator.words(80)
    references = build_language_references(
        make_documents_df(
            spark, [(1, " ".join(reference_words), lang) for lang in ("xx", None)]
        )
    )
    rows = [
        (1, " ".join(doc_words), "xx"),
        (2, "too short", "xx"),
        (3, " ".join(doc_words), "zz"),
        (4, " ".join(doc_words), None),
    ]
    actual = (
        evaluate_quality(make_documents_df(spark, rows), references)
        .orderBy("doc_id")
        .collect()
    )

    top_words = sorted(
        set(reference_words), key=lambda word: (-reference_words.count(word), word)
    )[:24]
    p, q = (
        [words.count(word) / len(words) for word in top_words]
        for words in (doc_words, reference_words)
    )
    bins = [*zip(p, q), (1 - sum(p), 1 - sum(q))]
    distance = sqrt(
        sum(prob * log2(2 * prob / sum(pair)) for pair in bins for prob in pair if prob)
        / 2
    )
    assert [row.word_distance for row in actual] == [
        pytest.approx(distance),
        None,
        None,
        None,
    ]
    assert [row.character_distance is None for row in actual] == [
        False,
        True,
        True,
        False,
    ]
    assert [row.kept for row in actual] == [True, False, True, True]


def character_bins(text):
    """Count characters by class: whitespace, a-z, uppercase, other letters, digits, sentence punctuation, other punctuation and the rest."""

    def classify_char(char):
        if not WORD_PATTERN.match(char) or char in ascii_lowercase or char in ".,;:":
            return (
                "space" if char.isspace() else "plain" if char.isalpha() else "sentence"
            )
        return {"Lu": "capital", "Lt": "capital"}.get(
            category(char), category(char)[0].replace("M", "L")
        )

    class_counts = Counter(map(classify_char, text))
    bins = [
        class_counts[name]
        for name in ("space", "plain", "capital", "L", "N", "sentence", "P")
    ]
    return [*bins, len(text) - sum(bins)]


def test_character_distance_matches_jensen_shannon_against_sqrt_averaged_reference(
    spark,
):
    generator = TextGenerator()
    reference_texts = [
        generator.text(150),
        f"{generator.text(90)} Žluťoučký (kůň), 12 + 7!",
    ]
    texts = [
        generator.text(5),
        generator.text(5).upper(),
        "ÉCOLE e\u0301 漢字 🙂 $5 ¿qué?\n" * 20,
    ]
    references = build_language_references(
        make_documents_df(spark, enumerate(reference_texts))
    )
    actual = (
        evaluate_quality(make_documents_df(spark, enumerate(texts)), references)
        .orderBy("doc_id")
        .collect()
    )

    sqrt_counts = (
        [int(sqrt(n * len(reference_text))) for n in character_bins(reference_text)]
        for reference_text in reference_texts
    )
    reference_weights = [sum(column) ** 2 for column in zip(*sqrt_counts)]
    for row, text in zip(actual, texts, strict=True):
        bins = [
            (count / len(text), weight / sum(reference_weights))
            for count, weight in zip(character_bins(text), reference_weights)
        ]
        divergence = (
            sum(
                prob * log2(2 * prob / sum(pair))
                for pair in bins
                for prob in pair
                if prob
            )
            / 2
        )
        assert row.character_distance == pytest.approx(sqrt(divergence))
