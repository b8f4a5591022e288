"""Test data and helpers for the corpus tests. All text is synthetic, including insults and malformed samples."""

import re
from itertools import accumulate, product
from random import Random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n\n",
    "one",
    "Two Words",
    "ÉCOLE école İstanbul ΟΔΟΣ straße 漢字 🙂 e\u0301 a\u00a0b c\u2028d e\x1cf g\x85h \x00",
    "# * $ % & | < > a|b ,,, 'll 1234",
    "same line\nsame line\r\n \n \nsame line",
    "a a a a a b a a a",
]


class TextGenerator:
    """Generate text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, seed=1, syllables="ka lo mi ren tu sha vel dor ni os pe gra"):
        self.random = Random(seed)
        self.vocabulary = [
            "".join(parts)
            for n_syllables in (1, 2, 3)
            for parts in product(syllables.split(), repeat=n_syllables)
        ]
        self.weights = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )

    def words(self, n_words):
        return self.random.choices(self.vocabulary, cum_weights=self.weights, k=n_words)

    def sentence(self, n_words=10):
        return " ".join(self.words(n_words)).capitalize() + "."

    def text(self, n_sentences=12, separator=" "):
        return separator.join(self.sentence() for _ in range(n_sentences))


def make_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [
        (doc_id, text, *(lang or ["xx"]), "test", None if text is None else len(text))
        for doc_id, text, *lang in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(2)


def with_edge_case_rows(texts):
    """Return ``(doc_id, text)`` rows for ``texts``, plus edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a known id"),
        (None, "a text without an id"),
        (None, None),
    ]


def as_multiset(rows):
    """Normalize rows for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
