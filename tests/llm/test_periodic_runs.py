"""Test periodic run detection against a brute-force check of every period at every position."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    WORD_PATTERN,
    TextGenerator,
    as_multiset,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm.kernels import periods
from trackbed.llm.periodic_runs import collapse_runs, remove_periodic_repeats, longest

PHRASES = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 30)), max_size=6
)


def reference_periodic_runs(text, repeats=4, shortest=6):
    words, runs = WORD_PATTERN.findall(text or ""), []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(len(words) - period + 1):
            if end + period == len(words) or words[end] != words[end + period]:
                run = words[start : end + period]
                if len(run) >= max(shortest, repeats * period) and all(
                    run[q:] != run[:-q] for q in range(1, period)
                ):
                    runs.append((start, len(run), period))
                start = end + 1
    removed = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        sorted(runs),
        " ".join(word for i, word in enumerate(words) if i not in removed),
    )


def fibonacci(min_length):
    previous, current = "a", "ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % periods.MODULUS
        for a in periods.DIFFERENCE_COVER
        for b in periods.DIFFERENCE_COVER
    } == set(range(periods.MODULUS))


@pytest.mark.parametrize(
    "text", ["a" * 700, fibonacci(900), "abc" * 57 + "d" + "abc" * 200, "ab"]
)
def test_longest_common_extensions_match_brute_force(text):
    rng = Random(1)
    pairs = np.array([rng.sample(range(len(text)), 2) for _ in range(3000)])
    actual = periods.LongestCommonExtensionIndex(np.array(list(map(ord, text))))(
        *pairs.T
    )
    assert actual.tolist() == [
        len(commonprefix([text[i:], text[j:]])) for i, j in pairs
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(PHRASES, min_size=1, max_size=4), st.integers(2, 5), st.integers(1, 12))
def test_batches_of_repeated_phrases_match_brute_force(phrase_lists, repeats, shortest):
    texts = [
        " ".join("".join(phrase * count for phrase, count in phrases))
        for phrases in phrase_lists
    ]
    (batch,) = periods.collapse(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})],
        repeats,
        shortest,
    )
    actual = [
        (row["n_words"], [tuple(run.values()) for run in row["runs"]], row["text"])
        for row in batch.to_pylist()
    ]
    assert actual == [
        reference_periodic_runs(text, repeats, shortest) for text in texts
    ]


def test_nested_runs_overlapping_runs_and_edge_cases_match_brute_force(spark):
    generator = TextGenerator()
    phrase = generator.text(9)
    texts = [
        f"{generator.text()} {f'{phrase} ' * 5}{phrase[:100]} {generator.text()}",
        ("x " * 7 + "y\n") * 4,
        "a b " * 5 + "c a b " * 5,
        "x x x x x",
        "x x x",
        "x x x",
        "p q " * 3 + "p",
        " ".join(fibonacci(300)),
    ]
    rows = with_edge_case_rows(texts)
    actual = collapse_runs(make_documents_df(spark, rows)).collect()
    assert as_multiset(
        (doc_id, n_words, list(map(tuple, runs)), text)
        for doc_id, n_words, runs, text in actual
    ) == as_multiset((doc_id, *reference_periodic_runs(text)) for doc_id, text in rows)


def test_very_long_repetition_is_a_single_run(spark):
    (result,) = collapse_runs(
        make_documents_df(spark, [(1, "once " + "over and out " * 300_000)])
    ).collect()
    assert (result.runs, result.text) == ([(1, 900_000, 3)], "once over and out")


def test_longest_run_breaks_ties_by_earliest_start(spark):
    collapsed_df = collapse_runs(
        make_documents_df(spark, [(1, "u " * 6 + "a b " * 4 + "c " * 8), (2, "none")])
    ).orderBy("doc_id")
    assert collapsed_df.selectExpr(longest("runs")).collect() == [((6, 8, 2),), (None,)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text("aab \n\xa0", max_size=80), max_size=5))
def test_repeat_removal_matches_collapsed_words_and_preserves_texts_without_runs(texts):
    for text, cleaned in zip(
        texts,
        periods.make_repeat_remover(2, 2)(pa.array(texts, pa.string())).to_pylist(),
        strict=True,
    ):
        _, runs, collapsed = reference_periodic_runs(text, 2, 2)
        assert (
            " ".join(WORD_PATTERN.findall(cleaned)) == collapsed
            if runs
            else cleaned == text
        )


def test_repeat_removal_preserves_whitespace_and_all_columns(spark):
    repetitive_text = "Title\n\n  go  on" + "\ngo on" * 4 + "\n\tend \n"
    rows = [
        (1, repetitive_text, 7),
        (1, repetitive_text, 7),
        (None, " as  it\nwas ", 8),
        (3, None, None),
        (4, "", 9),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    expected = [(1, "Title\n\n  go  on\n\tend \n", 7)] * 2 + rows[2:]
    assert as_multiset(
        map(tuple, remove_periodic_repeats(docs_df).collect())
    ) == as_multiset(expected)
    assert remove_periodic_repeats(docs_df.limit(0)).collect() == []


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(make_documents_df(spark, []), min_repeats=1)
