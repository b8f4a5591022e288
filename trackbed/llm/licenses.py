"""License detection using the Dice coefficient of word bigrams between passages and license templates.

Sets of sizes a and b have a Dice coefficient of at most 2 min(a, b) / (a + b). To reach a threshold
t, a passage therefore needs between t / (2 - t) and (2 - t) / t times a template's bigram count. These
size bounds prune each document's candidate templates first, and then its candidate passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackbed.functions.sql import with_pushdown_barrier, double, exprs, listed
from trackbed.llm.corpus import (
    DOC_KEY,
    ROUNDING_TOLERANCE,
    TEXT,
    literal_table,
    normalized_words_expr,
    positions,
    shingle_hash_expr,
    explode_shingles,
)
from trackbed.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENSE_CATEGORIES,
)
from trackbed.runtime import stage, stage_join_side, stage_with_metrics, union_all

# Bin size, in words, for the range join that finds overlapping passages.
STRETCH_WORDS = 32

# Matches an SPDX tag through the end of its identifier, which may be line-wrapped at a hyphen.
_SPDX_TAG_PATTERN = r"(?i)spdx-\W*license-\W*identifier:\W*\w+(?:-\W*\w+|\.\w+){0,16}"


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = 0.9
) -> DataFrame:
    """Detect the licenses declared anywhere in each row's text, regardless of line wrapping.

    ``templates`` has columns ``license, terms, text`` and defaults to well-known public licenses. Case, punctuation,
    comment markers and the spelling "licence" are normalized. Overlapping passages are resolved by highest
    Dice coefficient, then longest template, then license name. SPDX identifiers are matched in full,
    so an identifier is never mistaken for another that is a prefix of it.

    Returns one row per input row with ``doc_id``, the best ``license`` and its ``dice``, the most restrictive
    ``terms`` found, and all ``matches`` with their word offsets, best first. "All rights reserved" applies only
    when the text grants no license. Texts without a license, including null or empty ones, get nulls and no
    matches. Runtime on long texts is linear in the number of notices. Templates shorter than two words never
    match. Duplicate rows and null ids pass through.
    """
    if templates is None:
        templates = literal_table(
            docs.sparkSession, TEMPLATES, "license", "terms", "text"
        )
    threshold = min_dice - ROUNDING_TOLERANCE
    candidates = (
        explode_shingles(docs, 2, _normalized_text_expr("text"))
        .join(
            stage_join_side(_explode_template_bigrams(templates, threshold)), "shingle"
        )
        .filter("n_shingles >= template.fewest")
        .groupBy("doc", "template")
        .agg(*exprs("sort_array(collect_set(struct(at, shingle))) AS hits"))
        .filter("size(array_distinct(hits.shingle)) >= template.fewest")
    )
    passages = _find_matching_passages(candidates, threshold)
    return (
        docs.selectExpr(f"{DOC_KEY} AS doc")
        .join(_select_best_matches(passages).hint("merge"), "doc", "left")
        .selectExpr(
            "*",
            f"filter(matches, one -> NOT one.license <=> '{ALL_RIGHTS_RESERVED}') AS grants",
        )
        .selectExpr("*", "if(size(grants) > 0, grants, matches) AS binding")
        .selectExpr(
            "doc.id AS doc_id",
            "binding[0].license AS license",
            "binding[0].dice AS dice",
            f"array_max(transform(binding.terms, terms -> struct({_strictness_expr('terms')}, terms))).terms AS terms",
            "coalesce(matches, array()) AS matches",
        )
    )


def _normalized_text_expr(text: str) -> str:
    """Build SQL that normalizes the spelling of "license" and appends an end marker to each SPDX identifier."""
    normalized = f"replace(replace({text}, 'icence', 'icense'), 'ICENCE', 'ICENSE')"
    return f"regexp_replace({normalized}, r'{_SPDX_TAG_PATTERN}', '$0ends')"


def _strictness_expr(category: str) -> str:
    return f"array_position(array({listed(map(repr, LICENSE_CATEGORIES))}), {category})"


def _explode_template_bigrams(templates: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``template`` and distinct bigram, including the template's size bounds."""
    ratio = double(threshold / (2 - threshold))
    bounds = f"int(ceil(size(different) * {ratio})) AS fewest, int(floor(size(bigrams) / {ratio})) AS longest"
    return (
        templates.selectExpr(
            "license",
            "terms",
            with_pushdown_barrier(
                f"{normalized_words_expr(_normalized_text_expr(TEXT))} AS words"
            ),
        )
        .selectExpr(
            "*",
            f"transform({positions('0', 'size(words) - 1')}, at -> {shingle_hash_expr('at', 2)}) AS bigrams",
        )
        .selectExpr("*", "array_distinct(bigrams) AS different")
        .selectExpr(
            f"struct(license, terms, xxhash64(bigrams) AS digest, size(different) AS size, {bounds}) AS template",
            "explode_outer(different) AS shingle",
        )
    )


def _find_matching_passages(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return ``dice, start, stop`` for every passage that meets the ``threshold``, per candidate template.

    A passage starts at the beginning of a run of consecutive ``hits`` and stops at the end of a run or the size limit.
    """
    within_limit = "hits[{0}].at - hits[i].at < template.longest"
    is_start = f"NOT get(hits, i - 1).at <=> hits[i].at - 1 AND {within_limit.format('i + template.fewest - 1')}"
    is_end = f"(NOT get(hits, j + 1).at <=> hits[j].at + 1 OR NOT {within_limit.format('j + 1')}) AND {within_limit.format('j')}"
    starts = (
        f"filter({positions('0', 'size(hits) - template.fewest + 1')}, i -> {is_start})"
    )
    ends = f"filter({positions('i + template.fewest - 1', 'least(size(hits), i + template.longest)')}, j -> {is_end})"
    n_shared = "size(array_distinct(transform(sequence(i, j), k -> hits[k].shingle)))"
    n_unmatched = "hits[j].at - hits[i].at - (j - i)"
    # Equals 2 * n_shared / (n_shared + n_unmatched + size), rearranged to evaluate the expensive term once.
    dice = f"2 / (1 + ({n_unmatched} + template.size) / {n_shared})"
    passage = f"struct({dice} AS dice, hits[i].at AS start, hits[j].at + 2 AS stop)"
    matches = f"filter(transform({ends}, j -> {passage}), passage -> passage.dice >= {double(threshold)})"
    return candidates.selectExpr(
        "doc", "template.*", f"inline(flatten(transform({starts}, i -> {matches})))"
    )


def _select_best_matches(passages: DataFrame) -> DataFrame:
    """Greedily select non-overlapping ``matches`` for each ``doc``, best passage first.

    Each iteration selects the passages that no better passage overlaps, then drops those they overlap. Only passages
    in the same bin are compared. Exact ties are broken by a hash, so even a chain of ties needs few iterations.
    """
    rank = "struct(-dice, -size, license, terms, digest, start - stop, xxhash64(start)) AS rank"
    pending, metrics = stage_with_metrics(
        passages.selectExpr("doc", rank, "license", "terms", "dice", "start", "stop")
    )
    selected = [pending.limit(0)]
    while metrics.count:
        selected.append(stage(_drop_outranked_passages(pending, pending, "<")))
        pending, metrics = stage_with_metrics(
            _drop_outranked_passages(pending, selected[-1], "<=")
        )
    sort_keys = "rank.col1, rank.col2, license, terms, start"
    matches = f"sort_array(collect_list(struct({sort_keys}, struct(license, terms, dice, start, stop) AS one))).one"
    return union_all(selected).groupBy("doc").agg(*exprs(f"{matches} AS matches"))


def _drop_outranked_passages(
    passages: DataFrame, other_passages: DataFrame, rank_operator: str
) -> DataFrame:
    """Drop ``passages`` that overlap and are outranked by any of ``other_passages``, according to ``rank_operator``."""
    bins = f"explode(sequence(start div {STRETCH_WORDS}, (stop - 1) div {STRETCH_WORDS})) AS stretch"
    binned_others = other_passages.selectExpr(
        "doc", "struct(rank, start, stop) AS rival", bins
    )
    pairs = passages.selectExpr("*", bins).join(
        binned_others.hint("merge"), ["doc", "stretch"]
    )
    outranked = pairs.filter(
        f"rival.start < stop AND start < rival.stop AND rival.rank {rank_operator} rank"
    )
    return passages.join(
        outranked.select("doc", "rank").distinct().hint("merge"),
        ["doc", "rank"],
        "anti",
    )
