"""Rule-based quality filtering by divergence from per-language reference distributions.

Two reference histograms are built from the corpus for each language, one over character classes and one
over its most common words. A document fails if its Jensen-Shannon distance to either reference is too
large. All document metrics are computed within the row, so text is never shuffled unless there are
too many languages to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import DataFrame

from trackbed.functions.sql import (
    with_pushdown_barrier,
    double,
    exprs,
    listed,
    alias_exprs,
)
from trackbed.llm.corpus import LANGUAGE, positions, whitespace_words_expr, texts
from trackbed.operators.lookups import GroupLookup

# Character histogram bins: uppercase letters, other letters, digits, sentence punctuation and other
# punctuation. Three more bins cover whitespace, a-z and all remaining characters.
CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Ll}\p{Lm}\p{Lo}\p{M}",
    r"\p{N}",
    ".,;:",
    r"[\p{P}&&[^.,;:]]",
)
N_CHARACTER_BINS = len(CHARACTER_CLASSES) + 3
# Enumerated because Java regexes match listed characters with a lookup table but test ranges sequentially.
_COMMON_CHARACTERS = ascii_lowercase + " "


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for ``evaluate_quality``. Distances use base-2 logarithms and range from 0 to 1."""

    min_words: int = 50
    max_repeated_pct: int = 50
    max_character_distance: float = 0.16
    max_word_distance: float = 0.3
    common_words: int = 24
    # Below these sample sizes a histogram is unreliable, so no distance is computed.
    min_characters: int = 200
    min_reference_words: int = 2000


def build_language_references(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``common_words`` and both reference histograms for each ``language`` with enough words in ``docs``.

    Character frequencies are averaged as square roots to limit the influence of outlier documents.
    Texts of unknown language share one character histogram and have no common words.
    """
    text_df = texts(docs, f"{LANGUAGE} AS language")
    bin_exprs = listed(
        f"pow(sum(bigint(sqrt(characters[{i}] * n_characters))), 2)"
        for i in range(N_CHARACTER_BINS)
    )
    char_histograms = (
        _with_character_stats(text_df)
        .groupBy("language")
        .agg(*exprs(f"array({bin_exprs}) AS usual_characters"))
    )

    words = text_df.selectExpr(
        "language", f"explode({whitespace_words_expr('text')}) AS word"
    )
    word_counts = words.groupBy("language", "word").count()
    totals = word_counts.groupBy("language").agg(*exprs("sum(count) AS total"))
    # Filter after aggregating so the regex runs once per distinct word.
    ranked = word_counts.filter(
        r"if(language <> '' AND word RLIKE r'^[\p{L}\p{M}]+$', count, 0) > 0"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY language ORDER BY count DESC, word) AS rank",
    )
    top_words = ranked.filter(f"rank <= {thresholds.common_words}").groupBy("language")
    top_words = top_words.agg(
        *exprs(
            "sort_array(collect_list(struct(rank, word, count))) AS top",
            "sum(count) AS listed",
        )
    )
    return (
        totals.filter(f"total >= {thresholds.min_reference_words}")
        .join(char_histograms, "language")
        .join(top_words, "language", "left")
        .selectExpr(
            "language",
            "usual_characters",
            "array_join(top.word, ',') AS common_words",
            "array_prepend(top.count, total - listed) AS usual_words",
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags per ``doc_id, text, lang`` row. References are built from ``docs`` by default.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one) and ``n_repeat_words`` (words in trigrams that occur more than once in the text).
    ``base_failed`` flags texts that are too short or too repetitive. Other texts are ``kept`` unless their
    ``character_distance`` or ``word_distance`` exceeds the threshold after allowing for sampling noise.

    If the text or its reference is too short, the distance is null and its check passes. Null text is treated
    as empty and fails. A null ``lang`` skips the word distance check. Duplicate rows and null ids pass through.
    """
    references = (
        build_language_references(docs, thresholds)
        if references is None
        else references
    )
    doc_counts = (
        docs.selectExpr(f"{LANGUAGE} AS language")
        .groupBy("language")
        .agg(*exprs("count(1) AS size"))
    )
    reference_lookup = GroupLookup(
        doc_counts.join(references, "language", "left"), ["language"]
    )
    df = reference_lookup.join(texts(docs, f"{LANGUAGE} AS language"), salt="doc")
    df = _with_word_bins(
        _with_repeated_word_count(
            _with_character_stats(
                df.selectExpr("*", f"{whitespace_words_expr('text')} AS words")
            )
        )
    )
    char_distance = _jensen_shannon_distance_expr("characters", "usual_characters")
    word_distance = _jensen_shannon_distance_expr("word_bins", "usual_words")
    metric_exprs = {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(word_chars)",
        "n_symbols": "bigint(length(regexp_replace(unusual, '[^#*$%&|<>]+', '')))",
        "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
        "n_repeat_words": "n_repeat_words",
        "n_characters": "n_characters",
        "character_distance": f"if(n_characters >= {max(1, thresholds.min_characters)}, {char_distance}, NULL)",
        "word_distance": f"if(size(words) >= {max(1, thresholds.min_words)}, {word_distance}, NULL)",
    }
    lines_expr = r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines"
    metrics_df = df.selectExpr("*", lines_expr).selectExpr(
        "doc_id", with_pushdown_barrier(*alias_exprs(metric_exprs))
    )

    base_failed = f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeated_pct} * n_words"
    char_check_failed = _exceeds_threshold_expr(
        "character_distance",
        thresholds.max_character_distance,
        N_CHARACTER_BINS,
        "n_characters",
    )
    word_check_failed = _exceeds_threshold_expr(
        "word_distance",
        thresholds.max_word_distance,
        thresholds.common_words + 1,
        "n_words",
    )
    return metrics_df.selectExpr(
        "* EXCEPT (n_characters, character_distance, word_distance)",
        f"{base_failed} AS base_failed",
        f"NOT (base_failed OR {char_check_failed} OR {word_check_failed}) AS kept",
        "character_distance",
        "word_distance",
    )


def _with_character_stats(df: DataFrame) -> DataFrame:
    """Add ``n_characters``, ``word_chars`` and the ``characters`` histogram.

    Only one regex scans the full text. Character classes are counted on the much shorter ``unusual`` remainder.
    """
    class_counts = listed(
        f"length(regexp_replace(unusual, r'[^{char_class}]+', ''))"
        for char_class in CHARACTER_CLASSES
    )
    space_count = "(octet_length(text) - octet_length(replace(text, ' ', '')))"
    common_bins = "n_characters - word_chars, word_chars - n_unusual"
    return (
        df.selectExpr(
            "*",
            "length(text) AS n_characters",
            f"regexp_replace(text, '[{_COMMON_CHARACTERS}]+', '') AS unusual",
        )
        .selectExpr(
            "*",
            r"length(regexp_replace(unusual, r'\s+', '')) AS n_unusual",
            f"array({class_counts}) AS classes",
        )
        .selectExpr(
            "*",
            f"n_characters - {space_count} - length(unusual) + n_unusual AS word_chars",
        )
        .selectExpr(
            "*",
            f"concat(array({common_bins}, n_unusual - {_array_sum_expr('classes')}), classes) AS characters",
        )
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Trigrams (three word hashes and an offset) are sorted to make duplicates adjacent."""
    # The last two trigrams are null-padded, so they never match another.
    shifted_hashes = listed(
        f"slice(hashes, {start}, size(hashes))" for start in (1, 2, 3)
    )
    matches_previous = " AND ".join(
        f"ordered[i].`{field}` = ordered[i - 1].`{field}`" for field in (2, 1, 0)
    )
    duplicate_indices = (
        f"filter({positions('1', 'size(ordered)')}, i -> {matches_previous})"
    )
    starts = f"sort_array(flatten(transform({duplicate_indices}, i -> array(ordered[i - 1].`3`, ordered[i].`3`))))"
    non_overlapping_lengths = (
        "transform(starts, (start, i) -> least(3, start - get(starts, i - 1)))"
    )
    return (
        df.selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr(
            "*",
            f"sort_array(arrays_zip({shifted_hashes}, {positions('0', 'size(hashes)')})) AS ordered",
        )
        .selectExpr("*", f"{starts} AS starts")
        .selectExpr(
            "*", f"{_array_sum_expr(non_overlapping_lengths)} AS n_repeat_words"
        )
    )


def _with_word_bins(df: DataFrame) -> DataFrame:
    """Add the ``word_bins`` histogram: the out-of-vocabulary count followed by the count of each common word."""
    counts = "transform(sequence(1, array_size(usual_words) - 1), at -> size(ranks) - size(array_remove(ranks, at)))"
    ranked = df.selectExpr(
        "*",
        "array_remove(transform(words, word -> find_in_set(word, common_words)), 0) AS ranks",
    )
    return ranked.selectExpr(
        "*", f"array_prepend({counts}, size(words) - size(ranks)) AS word_bins"
    )


def _array_sum_expr(array_expr: str, zero: str = "0L") -> str:
    return f"aggregate({array_expr}, {zero}, (total, n) -> total + n)"


def _jensen_shannon_distance_expr(*histograms: str) -> str:
    """Build a SQL expression for the Jensen-Shannon distance between two arrays of counts."""
    observed, reference = (
        f"transform({bins}, bin -> bin / {_array_sum_expr(bins, '0D')})"
        for bins in histograms
    )
    terms = " + ".join(
        f"if({prob} > 0, {prob} * log2(2 * {prob} / (p + q)), 0)" for prob in "pq"
    )
    divergences = _array_sum_expr(
        f"zip_with({observed}, {reference}, (p, q) -> {terms})", "0D"
    )
    return f"sqrt(abs({divergences}) / 2)"


def _exceeds_threshold_expr(
    distance_col: str, threshold: float, n_bins: int, sample_size_col: str
) -> str:
    """Build a SQL predicate that tests a distance against ``threshold``, allowing for sampling noise.

    A sample of size n from the reference itself diverges by about n_bins / (8 n ln 2). The tolerance is twice that.
    """
    return f"coalesce(pow({distance_col}, 2) > {double(threshold**2)} + try_divide({n_bins}, 4 * ln(2) * {sample_size_col}), false)"
