"""Detect and collapse periodic runs in text: consecutive repetitions of a word or phrase.

Runs never cross documents, so this is a single scan with no shuffle. Each task indexes about 2 MB of text at a
time, or one longer text. Results are exact because words are compared directly rather than by hash.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trackbed.llm.corpus import texts
from trackbed.llm.kernels import periods as kernels
from trackbed.runtime import ensure_parallelism


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` and the collapsed ``text`` for each row.

    Words are split on ASCII whitespace. A run ``start, length, period`` is a maximal span of words with that
    smallest period, containing at least ``min_repeats`` periods and ``min_words`` words.
    Runs may overlap or nest; they are sorted by start and then period, which leaves no ties. The collapsed text
    omits every word in a run after its first period and joins the remaining words with single spaces.

    Texts that are null or contain no words have no runs and become empty. Texts are never truncated. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input returns no rows.
    """
    _validate_min_repeats(min_repeats)
    collapse = partial(kernels.collapse, repeats=min_repeats, shortest=min_words)
    return (
        texts(docs).select("doc_id", "text").mapInArrow(collapse, kernels.RUNS_SCHEMA)
    )


def remove_periodic_repeats(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Remove from ``text`` the words that ``collapse_runs`` drops, keeping all rows and columns.

    Each word is removed with its leading whitespace and all other characters are kept, preserving lines and
    indentation. Texts without runs, including nulls, are unchanged. Duplicate rows and null ids pass through.
    """
    _validate_min_repeats(min_repeats)
    remove_repeats_udf = arrow_udf(
        kernels.make_repeat_remover(min_repeats, min_words), "string"
    ).asNondeterministic()
    return ensure_parallelism(docs).withColumn("text", remove_repeats_udf("text"))


def longest(runs: str) -> str:
    """Build SQL that selects the longest run, or null if there are none. Ties are broken by start, then period."""
    return f"array_min(transform({runs}, run -> struct(-run.length, run.start, run.period, run AS found))).found"


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice.")
