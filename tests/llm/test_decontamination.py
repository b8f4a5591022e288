"""Test benchmark leak detection against a brute-force comparison of all windows and items. The items are synthetic."""

import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    as_multiset,
    make_documents_df,
)
from trackbed.llm.corpus import make_bitmask
from trackbed.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    join_within_hamming_distance,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)


def shingles(text, width=None):
    words = re.findall(r"\w+", (text or "").lower())
    width = width or max(1, min(5, len(words)))
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def best_similarities(rows, items):
    counts_by_item = {
        item_id: Counter(shingles(text)) for item_id, text in items if shingles(text)
    }
    item_frequency = Counter(
        shingle for item_counts in counts_by_item.values() for shingle in item_counts
    )
    for (doc_id, text), (item_id, item_counts) in product(rows, counts_by_item.items()):
        doc_shingles = shingles(text, len(min(item_counts)))
        best = 0
        for start in range(max(1, len(doc_shingles) - item_counts.total() + 1)):
            window = Counter(doc_shingles[start : start + item_counts.total()])
            overlap_weight, item_weight = (
                sum(n / item_frequency[shingle] for shingle, n in counts.items())
                for counts in (window & item_counts, item_counts)
            )
            best = max(
                best, overlap_weight / (item_weight + (window - item_counts).total())
            )
        if best > 0.8 - 1e-9:
            yield doc_id, item_id, round(best, 6)


def test_leaks_above_similarity_threshold_match_brute_force(session):
    generator = TextGenerator()
    template = generator.words(12)
    items = [
        *(generator.words(size) for size in (5, 14, 14, 40, 90)),
        *([*template, *generator.words(9)] for _ in range(3)),
    ]
    items.append(["ha", "ho"] * 10)
    texts = [" ".join(template), "ha ho " * 50]
    for words in items:
        middle = len(words) // 2
        for variant in (
            words,
            words[1:],
            words[:-3],
            words[:middle],
            [*words[:middle], "odd", *words[middle + 1 :]],
        ):
            texts += [
                " ".join(variant),
                f"{generator.text(2)} {', '.join(variant).upper()}\n{generator.text(2)}",
            ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    benchmark_rows = [
        *enumerate(map(" ".join, items)),
        (90, None),
        (91, ""),
        (92, "one"),
    ]
    result_df = find_leaks(
        make_documents_df(session, rows), make_benchmark_df(session, benchmark_rows)
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)").selectExpr(
        "doc_id", "item_id", "round(similarity, 6)"
    )
    expected = list(best_similarities(rows, benchmark_rows))
    assert sum(similarity < 1 for *_, similarity in expected) > 15
    assert as_multiset(leaks_df.collect()) == as_multiset(expected)


def test_detects_all_items_with_one_word_substituted(spark):
    items = [
        [f"w{item_id}x{i}" for i in range(49 + item_id % 3)] for item_id in range(200)
    ]
    rows = [
        (item_id, " ".join([*words[:25], "odd", *words[26:]]))
        for item_id, words in enumerate(items)
    ]
    result_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    leaks_df = result_df.selectExpr("doc_id", "explode(leaks.item_id)")
    assert as_multiset(leaks_df.collect()) == as_multiset(
        (item_id, item_id) for item_id in range(200)
    )


def test_reports_start_offsets_of_edited_long_and_duplicate_items(spark):
    generator = TextGenerator()
    short = generator.words(80)
    long = generator.words(1000)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, " ".join(short)),
            (1, " ".join(short)),
            (None, " ".join(short)),
            (2, " ".join(long)),
        ],
    )
    edited_short = " ".join(["x", "y", "z", *short[:40], "odd", *short[41:], "x"])
    edited_long = " ".join(["a", *long[:500], "b", *long[501:]])
    truncated_long = " ".join(long[:700])
    docs_df = make_documents_df(
        spark, [(1, edited_short), (2, edited_long), (3, truncated_long)]
    )
    actual = find_leaks(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert [(leak.item_id, leak.first_word) for leak in actual[0].leaks] == [
        (None, 3),
        (1, 3),
    ]
    assert actual[1].leaks == [(2, pytest.approx(991 / 1001), 1)]
    assert [row.contaminated for row in actual] == [True, True, False]
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [3]


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaks(
        make_documents_df(spark, [(1, TextGenerator().text())]),
        make_benchmark_df(spark, []),
    ).collect() == [(1, False, [])]


@pytest.mark.parametrize(
    ("radius", "blocks"),
    [(ContaminationConfig().radius, ContaminationConfig().blocks), (7, 3), (2, 4)],
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = Random(radius)
    targets = [make_bitmask(rng.sample(range(64), 32)) for _ in range(12)]
    round_robin_bits = [
        bit for offset in range(12) for bit in range(offset, 64, -(-64 // blocks))
    ]
    bit_flips = [
        round_robin_bits[:radius],
        *(rng.sample(range(64), radius + delta) for delta in (-1, 0, 0, 1) * 6),
    ]
    probes = {target ^ make_bitmask(bits) for target in targets for bits in bit_flips}
    joined_df = join_within_hamming_distance(
        spark.createDataFrame(
            [(1, probe) for probe in probes], "item_words int, fingerprint bigint"
        ).coalesce(1),
        spark.createDataFrame(
            product((1, 2), targets), "item_words int, target bigint"
        ).coalesce(1),
        radius,
        blocks,
    )
    expected = (
        pair
        for pair in product(probes, targets)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    assert as_multiset(
        joined_df.select("fingerprint", "target").collect()
    ) == as_multiset(expected)


def test_recall_just_above_threshold_depends_on_radius(spark):
    generator, items, rows = TextGenerator(4), [], []
    for item_id in range(60):
        words = generator.words(generator.random.randrange(49, 54))
        items.append((item_id, " ".join(words)))
        words[generator.random.randrange(5, 40)] = "odd"
        rows.append(
            (item_id, " ".join([*generator.words(3), *words, *generator.words(3)]))
        )
    expected = {
        (doc_id, item_id) for doc_id, item_id, _ in best_similarities(rows, items)
    }

    def compute_recall(config):
        result_df = find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), config
        )
        pairs = set(
            map(
                tuple,
                result_df.selectExpr("doc_id", "explode(leaks.item_id)").collect(),
            )
        )
        assert pairs <= expected
        return len(pairs) / len(expected)

    assert (
        len(expected) == 60
        and compute_recall(ContaminationConfig()) > 0.98
        and compute_recall(ContaminationConfig(miss_rate=0.9)) < 0.5
    )


def test_detects_exact_matches_of_items_shorter_than_a_shingle_and_unspaced_scripts(
    spark,
):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, "who wrote Hamlet today"),
            (2, "谁写了这本很有名的书？"),
            (3, "Two words"),
        ],
    )
    texts = [
        "So, who wrote HAMLET today?",
        "who wrote Hamlet",
        "请问谁写了这本很有名的书呢",
        "谁写了",
        "two words",
    ]
    actual = (
        find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.leaks for row in actual] == [
        [(1, 1, 1)],
        [],
        [(2, 1, 2)],
        [],
        [(3, 1, 0)],
    ]


def test_large_repetitive_document_reports_first_matching_window(spark):
    result_df = find_leaks(
        make_documents_df(spark, [(1, "x " + "0 1 " * 500_000)]),
        make_benchmark_df(spark, [(7, "0 1 " * 30)]),
    )
    assert result_df.collect() == [(1, True, [(7, 1, 1)])]
