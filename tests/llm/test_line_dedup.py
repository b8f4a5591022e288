"""Test line deduplication against a sequential, single-pass reference implementation."""

from random import Random

import duckdb

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    as_multiset,
    make_documents_df,
)
from trackbed.llm import line_dedup, queries


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        non_blank, removed = [
            i for i, line in enumerate(lines) if WORD_PATTERN.search(line)
        ], set()
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        n_spans = sum(i - 1 not in removed for i in removed)
        yield doc_id, None if text is None else deduped_text, len(lines), len(
            removed
        ), n_spans


def test_removes_duplicate_windows_after_first_occurrence(session):
    rng = Random(2)
    lines = ["a", "b", "c", "d", "é", "a ", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(40))) for _ in range(60)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *["x\ny\nz"] * 50]))
    deduped_df = line_dedup.deduplicate_lines(make_documents_df(session, rows[::-1]))
    assert as_multiset(
        deduped_df.selectExpr("* EXCEPT (spans)", "size(spans)").collect()
    ) == as_multiset(reference_line_dedup(rows))


def test_query_matches_duckdb_reference(spark, data_root):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
    )
    expected = connection.sql(line_dedup.DEDUPLICATED_LINES_SQL).fetchall()
    assert as_multiset(
        queries.repeated_lines(spark, f"{data_root}/sf0.01").collect()
    ) == as_multiset(expected)


def test_duplicate_rows_keep_text_and_null_id_sorts_last(spark):
    rows = [(None, "a\nb\nc\nd"), (5, "a\nb\nc"), (5, "a\nb\nc")]
    deduped_df = line_dedup.deduplicate_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert as_multiset(deduped_df.collect()) == as_multiset([(None, "d"), *rows[1:]])


def test_only_one_of_two_texts_with_same_id_keeps_shared_lines(spark):
    deduped_df = line_dedup.deduplicate_lines(
        make_documents_df(spark, [(5, "a\nb\nc\nd"), (5, "a\nb\nc\ne")])
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 3]


def test_drops_emptied_documents_and_recomputes_lengths(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "né\na\n\nb\nc"), (4, ""), (5, None)]
    deduped_df = line_dedup.drop_repeated_lines(
        make_documents_df(spark, rows), length_column="n_chars"
    )
    expected = [(1, "a\nb\nc", 5), (3, "né", 2), (4, "", 0), (5, None, None)]
    assert as_multiset(
        deduped_df.select("doc_id", "text", "n_chars").collect()
    ) == as_multiset(expected)
