"""Test license detection on synthetic documents that quote public licenses."""

from textwrap import fill

import pytest

from tests.llm.texts import TextGenerator, make_documents_df
from trackbed.llm.corpus import literal_table
from trackbed.llm.license_templates import TEMPLATES
from trackbed.llm.licenses import scan_licenses


def collect_license_matches(spark, texts, **options):
    return (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_each_template_in_a_comment_matches_only_its_own_license(session):
    generator = TextGenerator()
    comments = [
        fill(" ".join(text.split()), 30, initial_indent="# ", subsequent_indent="# ")
        for *_, text in TEMPLATES
    ]
    actual = collect_license_matches(
        session,
        [
            f"{generator.text(3)}\n{comment.upper()} {generator.text(3)}"
            for comment in comments
        ],
    )
    assert [[match[:4] for match in row.matches] for row in actual] == [
        [(*row[:2], 1, 30)] for row in TEMPLATES
    ]


def test_unrelated_mentions_match_no_license(spark):
    texts = [
        "Released under the Foo License.",
        "She studied at MIT.",
        "The Apache helicopter, version 2.0",
        "",
        None,
    ]
    assert {
        tuple(row[1:4]) + tuple(row.matches)
        for row in collect_license_matches(spark, texts)
    } == {(None, None, None)}


def test_multiple_licenses_resolve_to_strictest_terms(spark):
    (result,) = collect_license_matches(
        spark,
        [
            "All rights reserved. Parts are under the MIT Licence, or under CC BY-SA 4.0."
        ],
    )
    assert [match.license for match in result.matches] == [
        "CC-BY-SA-4.0",
        "MIT",
        "All-Rights-Reserved",
    ]
    assert (result.license, result.terms) == ("CC-BY-SA-4.0", "copyleft")


def test_classifies_common_license_notices(spark):
    bsd3_text = max(
        (text for license, _, text in TEMPLATES if license == "BSD-3-Clause"), key=len
    )
    cases = {
        f"Copyright (c) 2020 Some One. All rights reserved. {bsd3_text}": (
            "BSD-3-Clause",
            "permissive",
        ),
        "Copyright (c) 2020 Some One. All rights reserved.": (
            "All-Rights-Reserved",
            "restricted",
        ),
        "License: MIT": ("MIT", "permissive"),
        "MIT License": ("MIT", "permissive"),
        "Licensed under GPLv3": ("GPL-3.0", "copyleft"),
        "CC BY-NC 3.0": ("CC-BY-NC-3.0", "restricted"),
        "SPDX-License-Identifier: MIT. 0 bugs": ("MIT", "permissive"),
        "SPDX-License-Identifier: MIT-0": ("MIT-0", "permissive"),
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ("GPL-2.0", "copyleft"),
        "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": (None, None),
    }
    assert [
        (row.license, row.terms) for row in collect_license_matches(spark, cases)
    ] == list(cases.values())


def test_resolves_tens_of_thousands_of_notices_in_one_document(spark):
    disjoint, overlapping = collect_license_matches(
        spark, ["All rights reserved. " * 30_000, "MIT License. " * 30_000]
    )
    assert len(disjoint.matches) == 30_000 and len(overlapping.matches) in (
        29_999,
        30_000,
    )


def test_resolves_overlapping_matches_greedily_best_first(spark):
    rng = TextGenerator().random
    patterns = {"".join(rng.sample("abcdef", rng.randrange(2, 5))) for _ in range(25)}
    texts = ["".join(rng.choices([*sorted(patterns), "x"], k=60)) for _ in range(6)]
    template_rows = [
        (pattern, "permissive", " ".join(pattern)) for pattern in sorted(patterns)
    ]
    actual = collect_license_matches(
        spark,
        map(" ".join, texts),
        templates=literal_table(spark, template_rows, "license", "terms", "text"),
    )
    for text, row in zip(texts, actual, strict=True):
        expected = []
        for pattern in sorted(patterns, key=lambda pattern: (-len(pattern), pattern)):
            for start in range(len(text)):
                stop = start + len(pattern)
                if text[start:stop] == pattern and not any(
                    match_start < stop and start < match_stop
                    for _, match_start, match_stop in expected
                ):
                    expected.append((pattern, start, stop))
        assert [
            (match.license, match.start, match.stop) for match in row.matches
        ] == expected


def test_detects_license_after_longer_similar_license(spark):
    names = ["BSD-3-Clause", "BSD-2-Clause"]
    bsd3_text, bsd2_text = (
        max((text for license, _, text in TEMPLATES if license == name), key=len)
        for name in names
    )
    (result,) = collect_license_matches(
        spark, [f"{bsd3_text} {TextGenerator().text(3)} {bsd2_text}"]
    )
    assert [(match.license, match.dice) for match in result.matches] == [
        (name, 1) for name in names
    ]


def test_reports_offsets_for_each_license_occurrence(spark):
    (result,) = collect_license_matches(
        spark,
        ["All rights reserved. All rights reserved. Once more: all rights reserved."],
    )
    assert [(match.start, match.stop) for match in result.matches] == [
        (0, 3),
        (3, 6),
        (8, 11),
    ]


def test_dice_score_matches_maximum_over_all_spans(spark):
    rng = TextGenerator().random
    template = [f"t{i}" for i in range(50)]
    expected, texts = [], []
    for n_edits in list(range(9)) * 4:
        words = list(template)
        for edit in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = [
                f"new{edit}"
            ] * rng.randrange(2)
        words = ["before", "it", *words, "after", "it"]
        bigrams, template_bigrams = list(zip(words, words[1:])), set(
            zip(template, template[1:])
        )
        spans = (
            set(bigrams[start:stop])
            for stop in range(len(bigrams) + 1)
            for start in range(stop)
        )
        max_dice = max(
            2 * len(span & template_bigrams) / (len(span) + len(template_bigrams))
            for span in spans
        )
        expected.append(pytest.approx(max_dice) if max_dice >= 0.85 else None)
        texts.append(" ".join(words))
    template_rows = [
        ("Own", "permissive", " ".join(template)),
        ("Short", "permissive", "it"),
        ("None", None, None),
    ]
    actual = collect_license_matches(
        spark,
        texts,
        templates=literal_table(spark, template_rows * 2, "license", "terms", "text"),
        min_dice=0.85,
    )
    assert [row.dice for row in actual] == expected and 5 < expected.count(None) < 25
