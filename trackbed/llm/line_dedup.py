"""Passage deduplication using sliding windows of consecutive lines.

Only a 128-bit digest per window is shuffled to find duplicates. Window counts are pre-aggregated on the
map side, and hot keys are salted when windows are joined to their first occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, size, when

from trackbed.functions.sql import with_pushdown_barrier, exprs, listed
from trackbed.llm.corpus import (
    DOC_SORT_KEY,
    covered_length_expr,
    merge_spans,
    pack_rows,
    positions,
    texts,
)
from trackbed.operators.lookups import GroupLookup
from trackbed.runtime import stage

# DuckDB equivalent of ``deduplicate_lines``, without the spans, for a ``documents`` table with unique ids.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER along AS last_place,
           [line, lead(line) OVER along, lead(line, 2) OVER along] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT * FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone FROM later)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''), NULL) AS text,
       count(line) AS n_lines,
       count(gone) AS n_removed
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""


def deduplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and removed ``spans`` for each row.

    A window is ``window_lines`` consecutive lines, ignoring blank ones. Its first occurrence, ordered by
    id (nulls last) and then line, is kept. Later occurrences, including those in the same document, are removed
    along with any blank lines inside them. Spans use zero-based line numbers with exclusive stops.

    Texts with too few lines are unchanged, and null texts stay null. Rows with the same id and text are
    treated as one document and get identical results; other ties on id are broken by a hash of the text.
    """
    return _remove_duplicate_windows(docs, window_lines).selectExpr(
        "doc.id AS doc_id",
        "text",
        "n_lines",
        f"{covered_length_expr('spans')} AS n_removed",
        "spans",
    )


def drop_repeated_lines(
    docs: DataFrame, window_lines: int = 3, length_column: str | None = None
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in ``deduplicate_lines``, dropping rows that lose all their words.

    If ``length_column`` is given, its character count is recomputed for rows whose text changed.
    """
    updated_row = col("row").withField("text", col("text"))
    if length_column:
        updated_row = updated_row.withField(
            length_column, length("text").cast(docs.schema[length_column].dataType)
        )
    deduped = _remove_duplicate_windows(docs, window_lines).filter(
        r"size(spans) = 0 OR text RLIKE r'\S'"
    )
    return deduped.select(
        when(size("spans") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _remove_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    duplicate_spans = merge_spans(_find_duplicate_windows(docs, window_lines), "doc")
    rows = pack_rows(docs).join(duplicate_spans.hint("merge"), "doc", "left")
    line_slice = f"transform({positions('start', 'stop')}, line -> lines[line])"
    retained_lines = f"zip_with(array_prepend(spans.stop, 0), array_append(spans.start, size(lines)), (start, stop) -> {line_slice})"
    with_lines = rows.selectExpr(
        "doc",
        "row",
        "coalesce(spans, array()) AS spans",
        r"split(row.text, '\n') AS lines",
    )
    text = rf"if(size(spans) = 0, row.text, array_join(flatten({retained_lines}), '\n')) AS text"
    n_lines = "bigint(coalesce(array_size(lines), 0)) AS n_lines"
    return with_lines.selectExpr(
        "doc", "row", "spans", with_pushdown_barrier(n_lines, text)
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return ``doc, start, stop`` for every occurrence of a window after its first."""
    windows = stage(_build_line_windows(docs, window_lines))
    sort_key = f"struct({DOC_SORT_KEY} AS seniority, start)"
    duplicates = (
        windows.groupBy("digest")
        .agg(*exprs("count(1) AS size", f"min({sort_key}) AS first"))
        .filter("size > 1")
    )
    return (
        GroupLookup(duplicates, ["digest"])
        .shuffle_join(windows, salt="doc, start")
        .filter(f"{sort_key} > first")
    )


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    content = listed(f"lines[filled[i + {offset}]]" for offset in range(window_lines))
    window = (
        f"struct(filled[i] AS start, filled[i + {window_lines - 1}] + 1 AS stop,"
        rf" unhex(md5(concat_ws('\n', {content}))) AS digest)"
    )
    return (
        texts(docs)
        .selectExpr("doc", r"split(text, '\n') AS lines")
        .selectExpr(
            "*",
            r"filter(sequence(0, size(lines) - 1), i -> lines[i] RLIKE r'\S') AS filled",
        )
        .selectExpr(
            "doc",
            f"inline(transform({positions('0', f'size(filled) - {window_lines - 1}')}, i -> {window}))",
        )
    )
