"""Shared helpers for corpus operators: document keys, word splitting and spans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from trackbed.functions.sql import with_pushdown_barrier, exprs, listed
from trackbed.runtime import ensure_parallelism

TEXT = "coalesce(cast(text AS string), '')"
LANGUAGE = "coalesce(cast(lang AS string), '')"

# Struct fields are compared null-safely, so this join key also handles null and duplicate ids.
DOC_KEY = f"named_struct('id', cast(doc_id AS bigint), 'digest', xxhash64({TEXT}))"

# Sorts documents by id, nulls last. ``min(...).doc`` selects the first document.
DOC_SORT_KEY = "struct(doc.id IS NULL AS unnumbered, doc)"

# Subtracted from a threshold so that floating-point error does not reject a ratio equal to it.
ROUNDING_TOLERANCE = 1e-9


def texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, the ``doc`` key, non-null ``text`` and ``extra_columns``, partitioned to use all cores."""
    return ensure_parallelism(docs).selectExpr(
        "cast(doc_id AS bigint) AS doc_id",
        f"{DOC_KEY} AS doc",
        f"{TEXT} AS text",
        *extra_columns,
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key with all input columns nested in a ``row`` struct to avoid column name collisions."""
    return docs.selectExpr(f"{DOC_KEY} AS doc", "struct(*) AS row")


def whitespace_words_expr(text_expr: str) -> str:
    """Build a SQL expression that splits text into non-empty words on ASCII whitespace."""
    return rf"array_remove(split({text_expr}, r'\s+'), '')"


def normalized_words_expr(text_expr: str) -> str:
    """Build a SQL expression that extracts lowercased runs of letters, marks and digits, ignoring formatting."""
    return rf"array_remove(split(replace(lower({text_expr}), 'ß', 'ss'), r'[^\p{{L}}\p{{M}}\p{{N}}]+'), '')"


def positions(start: str, stop: str) -> str:
    """Build a SQL expression for the range ``[start, stop)``. An unguarded ``sequence`` would count down if it is empty."""
    return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"


def make_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def shingle_hash_expr(start: str, width: int) -> str:
    """Build a SQL expression that hashes ``width`` elements of the ``words`` array from index ``start``."""
    return (
        f"xxhash64({listed(f'words[{start} + {offset}]' for offset in range(width))})"
    )


def explode_shingles(docs: DataFrame, width: int, text_expr: str = "text") -> DataFrame:
    """Return one ``doc, n_shingles, at, shingle`` row per shingle of ``width`` normalized words."""
    return (
        texts(docs)
        .selectExpr(
            "doc", with_pushdown_barrier(f"{normalized_words_expr(text_expr)} AS words")
        )
        .selectExpr("*", f"size(words) - {width - 1} AS n_shingles")
        .selectExpr("*", f"explode({positions('0', 'n_shingles')}) AS at")
        .selectExpr(
            "doc", "n_shingles", "at", f"{shingle_hash_expr('at', width)} AS shingle"
        )
    )


def collect_top_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` top ``word, n`` rows by count, sorted by word. Ties spanning the cutoff are dropped."""
    # The histogram is small enough to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    return (
        word_counts.filter(f"n > {excluded_counts.max(initial=0)}")
        .select("word", "n")
        .toArrow()
        .sort_by("word")
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Build a small DataFrame from string literals in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    rows_literal = lit([list(row) for row in rows]).cast("array<array<string>>")
    df = spark.range(0, 1, numPartitions=1).select(explode(rows_literal).alias("cells"))
    return df.selectExpr(*(f"cells[{i}] AS {name}" for i, name in enumerate(columns)))


def merge_spans(spans: DataFrame, group_key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` intervals into one ``spans`` array per ``group_key``.

    Starts and stops are sorted independently. A gap occurs wherever a stop is less than the next start.
    """
    endpoint_aggs = exprs(
        "sort_array(collect_list(start)) AS starts",
        "sort_array(collect_list(stop)) AS stops",
    )
    merged_starts = "filter(starts, (start, i) -> i = 0 OR start > get(stops, i - 1))"
    merged_stops = (
        "filter(stops, (stop, i) -> i = size(stops) - 1 OR stop < get(starts, i + 1))"
    )
    merged_spans = f"zip_with({merged_starts}, {merged_stops}, (start, stop) -> struct(start, stop)) AS spans"
    return (
        spans.groupBy(group_key).agg(*endpoint_aggs).selectExpr(group_key, merged_spans)
    )


def covered_length_expr(spans: str) -> str:
    """Build a SQL expression for the total length of disjoint ``spans``."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"
