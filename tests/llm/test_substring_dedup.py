"""Test substring deduplication against brute-force substring counts."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    TextGenerator,
    as_multiset,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm.kernels.suffixes import HASH_BASE, PolynomialHash, Suffixes
from trackbed.llm.substring_dedup import remove_repeated_substrings


def reference_substring_dedup(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        content[pos : pos + min_length]
        for _, content in encoded_docs
        for pos in range(len(content) - min_length + 1)
    )
    for doc_id, content in encoded_docs:
        duplicate_starts = (
            pos
            for pos in range(len(content))
            if counts[content[pos : pos + min_length]] > 1
        )
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + min_length)
        }
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in removed_positions
        )
        yield doc_id, len(content), sum(
            pos - 1 not in removed_positions for pos in removed_positions
        ), remaining_bytes


def assert_matches_reference(spark, rows, min_length):
    result_df = remove_repeated_substrings(make_documents_df(spark, rows), min_length)
    assert as_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept").collect()
    ) == as_multiset(reference_substring_dedup(rows, min_length))


def test_removes_shared_passages_duplicates_and_repeated_runs(session):
    generator = TextGenerator(syllables="ka lö mi rén tu 漢 vel")
    passage = generator.text(8)
    texts_with_excerpts = [
        generator.text(3) + passage[start : start + size] + generator.text(2)
        for start in (0, 9, 90)
        for size in (150, 260)
    ]
    boundary_texts = [
        f"{delimiter}{letter * size}{delimiter}"
        for letter, size in (("p", 199), ("q", 200))
        for delimiter in "<>"
    ]
    short_fragments = [passage[:120], passage[120:240]]
    self_repeating_text = generator.text(4) * 2
    texts = [
        *texts_with_excerpts,
        *boundary_texts,
        *short_fragments,
        self_repeating_text,
        "z" * 201,
        "ab" * 400,
        *[passage] * 9,
    ]
    assert_matches_reference(session, with_edge_case_rows(texts), 200)


@pytest.mark.parametrize("length", [1, 13])
def test_binary_alphabet_with_oversized_buckets_matches_reference(cramped, length):
    rng = Random(length)
    assert_matches_reference(
        cramped,
        [(doc_id, "".join(rng.choices("ab", k=60))) for doc_id in range(25)],
        length,
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    actual = (
        remove_repeated_substrings(
            make_documents_df(spark, [(1, "abcé!"), (2, "abcè?")]), 4
        )
        .orderBy("doc_id")
        .first()
    )
    assert (actual.kept, actual.text, actual.spans) == (b"\xa9!", "\ufffd!", [(0, 4)])


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=50), st.sampled_from([HASH_BASE, 1]))
def test_suffix_sort_is_correct_despite_hash_collisions(text, base):
    starts = np.arange(len(text))
    suffixes = Suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, len(text) - starts
    )
    suffix_array, lcp_array = suffixes.sort(
        np.array([0, len(text)]), PolynomialHash(base)
    )
    expected = sorted(text[start:] for start in starts)
    assert [text[start:] for start in suffix_array] == expected
    assert lcp_array[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
