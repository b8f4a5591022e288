"""Detect benchmark contamination in documents using SimHash over sliding windows sized to each item.

1. A window can only match an item if most of its shingles occur in items of that length. A single scan,
   which shuffles little besides those hits, prunes all other windows with no false negatives.
   If the benchmark is too large to broadcast, the scan uses its Bloom filter instead.
2. The remaining windows are grouped into bounded-length regions, which are deduplicated. As a window slides
   over its region, each fingerprint is computed from a running sum of the shingles that enter and leave.
3. Multi-index hashing (Norouzi et al., 2012) joins each fingerprint to all items within the Hamming radius.
4. Candidates are verified by the exact weighted Jaccard similarity of their shingles. This is also a running sum,
   so the cost is linear in the region length regardless of the item length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, combinations
from math import acos, comb, pi

from pyspark.sql import DataFrame

from trackbed.functions.sql import with_pushdown_barrier, double, exprs, listed
from trackbed.llm.bloom import apply_bloom_filter
from trackbed.llm.corpus import (
    DOC_KEY,
    ROUNDING_TOLERANCE,
    TEXT,
    pack_rows,
    normalized_words_expr,
    positions,
    texts,
    make_bitmask,
)
from trackbed.operators.lookups import GroupLookup, skew_join
from trackbed.runtime import (
    Limit,
    broadcast_if_small,
    can_broadcast,
    stage,
    stage_join_side,
    stage_with_metrics,
)

# Maximum number of windows per region, unless the item has more words than this.
REGION_WINDOWS = Limit("spark.trackbed.llm.regionWindows", 1024)

FINGERPRINT_BITS = 64
# Fixed-point scale for SimHash votes, so that a shingle's vote cancels exactly when it leaves the window.
_VOTE_SCALE = 1 << 16
# Thai consonants, kana and Chinese characters, which are written without spaces. Each counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E01-\u0E2E\u3040-\u30FF\u3400-\u9FFF]"
_WORDS = normalized_words_expr(
    f"regexp_replace({TEXT}, r'{_UNSPACED_SCRIPT_PATTERN}', ' $0 ')"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection settings, including the allowed SimHash false negative rate at the similarity threshold."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    miss_rate: float = 0.001
    blocks: int = 5

    @property
    def radius(self) -> int:
        """The maximum Hamming distance between matching fingerprints.

        A similarity s implies a cosine of at least 2 s / (1 + s), and each bit differs with probability equal to
        that angle divided by pi (Charikar, 2002).
        """
        flip_prob = acos(2 * self.min_similarity / (1 + self.min_similarity)) / pi
        distance_cdf = accumulate(
            comb(FINGERPRINT_BITS, k)
            * flip_prob**k
            * (1 - flip_prob) ** (FINGERPRINT_BITS - k)
            for k in range(FINGERPRINT_BITS)
        )
        return sum(prob < 1 - self.miss_rate for prob in distance_cdf)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``leaks`` array for each input row.

    Each leak holds a ``benchmark`` item's ``item_id`` and the ``similarity`` and ``first_word`` of its best window,
    with ties broken by earliest position. Case, punctuation and spacing are ignored. A shingle shared by k distinct
    items, as in a question template, has weight 1 / k per occurrence; a window's unmatched shingles have weight 1.

    Texts and items are never truncated. An item shorter than a shingle must match word for word, and a document
    shorter than an item is treated as one window. Texts and items that are null or have no words never match.
    Null ids are treated like any other id, and duplicate rows get identical results.
    """
    best_matches = _find_matches(docs, benchmark, config).groupBy("doc", "item_id")
    best_matches = best_matches.agg(
        *exprs(
            "max(similarity) AS similarity",
            "min(struct(-similarity, start)).start AS first_word",
        )
    )
    leak_expr = "struct(item_id, similarity, first_word)"
    leaks = best_matches.groupBy("doc").agg(
        *exprs(f"sort_array(collect_list({leak_expr})) AS leaks")
    )
    return (
        docs.selectExpr(f"{DOC_KEY} AS doc")
        .join(leaks.hint("merge"), "doc", "left")
        .selectExpr(
            "doc.id AS doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(leaks, array()) AS leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag as contaminated, preserving all input columns."""
    contaminated = stage_join_side(
        _find_matches(docs, benchmark, config).select("doc").distinct()
    )
    return pack_rows(docs).join(contaminated, "doc", "anti").select("row.*")


def join_within_hamming_distance(
    probes: DataFrame, targets: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Join rows with equal ``item_words`` whose ``fingerprint`` and ``target`` differ in at most ``radius`` bits.

    The bits are split into ``num_blocks`` blocks, with per-block radii chosen so that exceeding all of them exceeds
    ``radius``. Each target is indexed under every value within each block's radius, so no pair is missed.
    """
    bounds = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_radii = {
        range(*bounds[block : block + 2]): (radius - block) // num_blocks
        for block in range(min(num_blocks, radius + 1))
    }
    masks = {bits: f"{make_bitmask(bits)}L" for bits in block_radii}

    def build_flip_masks(bits: range) -> str:
        return listed(
            f"{make_bitmask(flipped_bits)}L"
            for n in range(block_radii[bits] + 1)
            for flipped_bits in combinations(bits, n)
        )

    variants = listed(
        f"struct({mask}, array({build_flip_masks(bits)}))"
        for bits, mask in masks.items()
    )
    index, metrics = stage_with_metrics(
        targets.selectExpr("*", f"inline(array({variants})) AS (mask, flips)")
        .selectExpr("* EXCEPT (flips)", "explode(flips) AS flip")
        .selectExpr(*targets.columns, "mask", "(target & mask) ^ flip AS block")
    )
    keyed_probes = probes.selectExpr(
        "*", f"explode(array({listed(masks.values())})) AS mask"
    )
    keyed_probes = keyed_probes.selectExpr("*", "fingerprint & mask AS block")
    # Deduplicate pairs by keeping only the first block on which they match.
    xor_expr = "(fingerprint ^ target)"
    when_clauses = (
        f"WHEN bit_count({xor_expr} & {mask}) <= {block_radii[bits]} THEN {mask}"
        for bits, mask in masks.items()
    )
    join_condition = f"bit_count({xor_expr}) <= {radius} AND mask = CASE {' '.join(when_clauses)} END"
    pairs = skew_join(
        keyed_probes,
        index,
        ["item_words", "mask", "block"],
        can_broadcast(index, metrics.count),
        condition=join_condition,
    )
    return pairs.drop("mask", "block")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc, start, item_id, similarity`` for the best window of each matching region and item pair."""
    shingled_items, item_metrics = stage_with_metrics(
        _shingle_benchmark_items(benchmark, config), widths="collect_set(width)"
    )
    distinct_items = shingled_items.select("item", "item_words", "shingles").distinct()
    item_shingles = distinct_items.selectExpr(
        "item", "item_words", "explode(shingles) AS shingle"
    )
    item_shingles = item_shingles.groupBy("item", "item_words", "shingle").count()
    items_per_shingle = GroupLookup.of(item_shingles, ["shingle"])
    # Treat each occurrence of a shingle as a separate feature, so that multisets can be compared as sets.
    features, feature_metrics = stage_with_metrics(
        items_per_shingle.join(item_shingles, salt="item").selectExpr(
            "item",
            "item_words",
            "shingle",
            "1 / size AS weight",
            "explode(sequence(1L, count)) AS copy",
        )
    )
    targets = features.selectExpr("*", *_weighted_vote_exprs("1")).groupBy(
        "item", "item_words"
    )
    targets = targets.agg(
        *exprs("sum(weight) AS total", f"{_fingerprint_expr('sum({})')} AS target")
    )

    regions = stage(
        _find_candidate_regions(
            docs,
            features,
            sorted(item_metrics.widths) or [config.shingle_words],
            config,
        )
    )
    events = stage(
        _build_window_events(
            regions.drop("doc", "offset").distinct(), items_per_shingle
        )
    )
    windows = (
        events.selectExpr("*", *_weighted_vote_exprs("step"))
        .selectExpr(
            "*",
            f"{_fingerprint_expr('sum({}) OVER (PARTITION BY region ORDER BY start)')} AS fingerprint",
        )
        .filter("completes")
    )
    windows = stage(windows.select("region", "item_words", "start", "fingerprint"))
    candidates = join_within_hamming_distance(
        windows, targets, config.radius, config.blocks
    )
    verified = _verify_candidates(
        candidates, events, broadcast_if_small(features, feature_metrics.count), config
    )
    verified_with_ids = verified.join(
        stage_join_side(shingled_items.select("item", "item_id")), "item"
    )
    region_matches = verified_with_ids.groupBy("region").agg(
        *exprs("collect_list(struct(item_id, similarity, start)) AS items")
    )
    region_matches = GroupLookup(
        region_matches.join(
            regions.groupBy("region").agg(*exprs("count(1) AS size")), "region"
        ),
        ["region"],
    )
    doc_matches = region_matches.join(
        regions.select("doc", "offset", "region"), salt="doc, offset"
    ).selectExpr("*", "inline(items)")
    return doc_matches.selectExpr(
        "doc", "offset + start AS start", "item_id", "similarity"
    )


def _shingle_hash_expr(start: str, width: str, config: ContaminationConfig) -> str:
    """Build a SQL expression that hashes ``width`` elements of ``words`` from index ``start``, or as many as remain."""
    return f"xxhash64({listed(f'if({n} < {width}, get(words, {start} + {n}), NULL)' for n in range(config.shingle_words))})"


def _shingle_array_expr(config: ContaminationConfig) -> str:
    return f"transform(sequence(0, size(words) - width), at -> {_shingle_hash_expr('at', 'width', config)})"


def _weighted_vote_exprs(sign: str) -> list[str]:
    """Build the feature hash and vote expressions. Votes use sqrt(weight), so their dot product gives the shared weight."""
    return [
        "xxhash64(shingle, copy) AS feature",
        f"{sign} * ceil({_VOTE_SCALE} * sqrt(weight)) AS vote",
    ]


def _fingerprint_expr(sum_template: str) -> str:
    """Build a SimHash expression that sets each bit whose vote total, computed with ``sum_template``, is positive."""
    vote_sums = (
        sum_template.format(f"if(getbit(feature, {bit}) = 1, vote, -vote)")
        for bit in range(FINGERPRINT_BITS)
    )
    bit_exprs = [
        f"if({vote_sum} > 0, {make_bitmask([bit])}L, 0L)"
        for bit, vote_sum in enumerate(vote_sums)
    ]
    return " | ".join(
        f"({' | '.join(bit_exprs[start : start + 8])})"
        for start in range(0, FINGERPRINT_BITS, 8)
    )


def _shingle_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return distinct ``item_id, item_words, width, shingles, item`` rows, where ``item`` is a hash of the shingles."""
    return (
        benchmark.selectExpr("item_id", with_pushdown_barrier(f"{_WORDS} AS words"))
        .selectExpr(
            "*",
            "size(words) AS item_words",
            f"least(size(words), {config.shingle_words}) AS width",
        )
        .filter("item_words > 0")
        .selectExpr(
            "item_id",
            "item_words",
            "width",
            with_pushdown_barrier(f"{_shingle_array_expr(config)} AS shingles"),
        )
        .selectExpr("*", "xxhash64(shingles) AS item")
        .distinct()
    )


def _find_shingle_hits(
    docs: DataFrame, features: DataFrame, widths: list[int], config: ContaminationConfig
) -> DataFrame:
    """Return each document shingle once per distinct length (``item_words``) of the benchmark items containing it."""
    benchmark_shingles, metrics = stage_with_metrics(
        features.select("item_words", "shingle").distinct()
    )
    hash_exprs = [_shingle_hash_expr("at", str(width), config) for width in widths]
    doc_shingles = (
        texts(docs)
        .selectExpr("doc", with_pushdown_barrier(f"{_WORDS} AS words"))
        .selectExpr(
            "*", f"explode({positions('0', f'size(words) - {widths[0] - 1}')}) AS at"
        )
        .selectExpr(
            "doc",
            "size(words) AS doc_words",
            "at",
            f"{hash_exprs[0] if len(hash_exprs) == 1 else f'explode(array({listed(hash_exprs)}))'} AS shingle",
        )
    )
    if can_broadcast(benchmark_shingles, metrics.count):
        return doc_shingles.join(benchmark_shingles.hint("broadcast"), "shingle")
    candidate_shingles = stage(
        apply_bloom_filter(doc_shingles, benchmark_shingles, "shingle", metrics.count)
    )
    return skew_join(
        candidate_shingles, benchmark_shingles, ["shingle"], is_small=False
    )


def _find_candidate_regions(
    docs: DataFrame, features: DataFrame, widths: list[int], config: ContaminationConfig
) -> DataFrame:
    """Return regions (``shingles`` from word ``offset`` of a ``doc``) covering all windows with enough hits to match.

    Each window has ``span`` shingles, and ``region`` is a hash of all inputs that affect the comparison.
    """
    # Start positions of the windows whose first hit is hit i and that contain the required number of hits.
    min_start = "greatest(0, get(hits, i - 1) + 1, hits[i + needed - 1] - span + 1)"
    window_starts = positions(
        min_start, "least(hits[i], doc_words - width + 1 - span) + 1"
    )
    first_hit_indices = positions("0", "size(hits) - needed + 1")
    region_bounds, metrics = stage_with_metrics(
        _find_shingle_hits(docs, features, widths, config)
        .groupBy("doc", "doc_words", "item_words")
        .agg(*exprs("sort_array(collect_set(at)) AS hits"))
        .selectExpr(
            "*",
            f"least(item_words, {config.shingle_words}) AS width",
            "least(item_words, doc_words) - width + 1 AS span",
            f"greatest(1, int(ceil(span * {double(config.min_similarity - ROUNDING_TOLERANCE)}))) AS needed",
        )
        .selectExpr(
            "* EXCEPT (hits)",
            f"explode(flatten(transform({first_hit_indices}, i -> {window_starts}))) AS start",
        )
        .groupBy(
            *exprs(
                "doc",
                "item_words",
                "width",
                "span",
                f"start div greatest(span, {REGION_WINDOWS.of(docs)})",
            )
        )
        .agg(
            *exprs(
                "min(start) AS offset",
                "max(start) - min(start) + span + width - 1 AS n_words",
            )
        )
        .groupBy("doc")
        .agg(
            *exprs(
                "collect_list(struct(item_words, width, span, offset, n_words)) AS places"
            )
        ),
        regions="coalesce(sum(size(places)), 0)",
    )
    text_df = (
        texts(docs)
        if can_broadcast(region_bounds, metrics.regions)
        else apply_bloom_filter(texts(docs), region_bounds, "doc", metrics.count)
    )
    excerpt_expr = "struct(place, slice(whole, place.offset + 1, place.n_words))"
    return (
        text_df.join(broadcast_if_small(region_bounds, metrics.regions), "doc")
        .selectExpr("doc", "places", with_pushdown_barrier(f"{_WORDS} AS whole"))
        .selectExpr(
            "doc",
            f"inline(transform(places, place -> {excerpt_expr})) AS (place, words)",
        )
        .selectExpr("doc", "place.*", "words")
        .selectExpr(
            "doc",
            "offset",
            "item_words",
            "span",
            with_pushdown_barrier(f"{_shingle_array_expr(config)} AS shingles"),
        )
        .selectExpr("*", "xxhash64(item_words, span, shingles) AS region")
    )


def _build_window_events(
    regions: DataFrame, items_per_shingle: GroupLookup
) -> DataFrame:
    """Emit an event for each shingle occurrence (``copy``) entering (``step`` 1) or leaving (-1) the window at ``start``.

    Exactly one event per window has ``completes`` set.
    """
    enter_event = "greatest(at - span + 1, 0), 1, at >= span - 1"
    exit_event = "at + 1, -1, false"
    running_count = (
        "sum(step) OVER (PARTITION BY region, shingle ORDER BY start, step, at)"
    )
    regions_with_last_start = regions.selectExpr("*", "size(shingles) - span AS last")
    shingles = regions_with_last_start.selectExpr(
        "* EXCEPT (shingles)", "posexplode(shingles) AS (at, shingle)"
    )
    return (
        skew_join(
            shingles,
            items_per_shingle.groups,
            ["shingle"],
            can_broadcast(regions, items_per_shingle.seen.count),
            "left",
        )
        .selectExpr(
            "*", f"stack(2, {enter_event}, {exit_event}) AS (start, step, completes)"
        )
        .filter("start <= last")
        .selectExpr(
            "*",
            "1 / coalesce(size, 1) AS weight",
            f"{running_count} + int(step < 0) AS copy",
        )
        .drop("at", "last", "size")
    )


def _verify_candidates(
    candidates: DataFrame,
    events: DataFrame,
    features: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Return the ``similarity`` and ``start`` of the best candidate meeting the threshold, per ``region`` and ``item``."""
    candidates, metrics = stage_with_metrics(
        candidates.select("region", "item", "total", "start")
    )
    item_features = features.selectExpr("item", "shingle", "copy", "1 AS is_shared")
    running_sum = "coalesce(sum({}) OVER (PARTITION BY region, item ORDER BY start), 0)"
    shared_weight = running_sum.format("step * is_shared * weight")
    shared_count = running_sum.format("step * is_shared")
    return (
        skew_join(
            events,
            candidates.drop("start").distinct(),
            ["region"],
            can_broadcast(events, metrics.count),
        )
        .join(item_features, ["item", "shingle", "copy"], "left")
        # Round so that equally similar windows tie despite floating-point error in the running sums.
        .selectExpr(
            "*",
            f"round({shared_weight} / (total + span - {shared_count}), 9) AS similarity",
        )
        .filter(
            f"completes AND similarity >= {double(config.min_similarity - ROUNDING_TOLERANCE)}"
        )
        .join(
            broadcast_if_small(candidates, metrics.count),
            ["region", "item", "start"],
            "semi",
        )
        .groupBy("region", "item")
        .agg(
            *exprs(
                "max(similarity) AS similarity",
                "min(struct(-similarity, start)).start AS start",
            )
        )
    )
