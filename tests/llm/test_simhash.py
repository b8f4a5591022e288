"""Test SimHash clusters against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pytest
import xxhash

from tests.brute.base import components
from tests.llm.texts import (
    WORD_PATTERN,
    TextGenerator,
    as_multiset,
    make_documents_df,
    with_edge_case_rows,
)
from trackbed.llm import simhash


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = WORD_PATTERN.findall(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def families():
    generator, texts = TextGenerator(), []
    for _ in range(4):
        words = generator.words(400)
        for _ in range(15):
            words[generator.random.randrange(400)] = "changed"
            texts.append(" ".join(words))
    return with_edge_case_rows([*texts, texts[0].upper(), "ÉÉ", "éé"])


def test_connected_components_match_brute_force(session):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in families()]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    edges = pairs_within_hamming_distance(distinct_fingerprints, 2)
    component_ids = components(distinct_fingerprints, edges)

    def get_canonical_doc_id(fp):
        return min(
            (
                doc_id
                for doc_id, other_fp in doc_fingerprints
                if component_ids[other_fp] == component_ids[fp] and doc_id is not None
            ),
            default=None,
        )

    assert len(edges) > 20
    actual = simhash.find_near_duplicates(
        make_documents_df(session, families())
    ).collect()
    assert as_multiset(actual) == as_multiset(
        (doc_id, fp, get_canonical_doc_id(fp)) for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_oversized_buckets_preserve_connected_components(cramped, radius):
    rng = Random(radius)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(44, 64), 5)) for _ in range(300)
    )
    fingerprints = sorted(
        {to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    )
    edges = simhash.build_fingerprint_edges(
        cramped.createDataFrame(zip(fingerprints), "fingerprint bigint"), radius
    ).collect()
    assert components(fingerprints, map(tuple, edges)) == components(
        fingerprints, pairs_within_hamming_distance(fingerprints, radius)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text = TextGenerator().text()
    rows = [
        (None, text),
        (7, text),
        (3, text),
        (3, text),
        (3, text.upper()),
        (9, "other"),
        (5, None),
        (6, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, [*rows, (None, "alone"), (None, "alone")])
    )
    assert as_multiset(deduplicated_df.select("doc_id").collect()) == as_multiset(
        [(3,), (9,), (5,), (None,)]
    )
