"""Near-duplicate detection with SimHash (Charikar, 2002) and a pivot-based distance index.

Each distinct fingerprint is indexed by its Hamming distances to 64 fixed reference fingerprints
(pivots). A pair can be pruned if its distances to any pivot differ by more than ``max_distance``.

The same distances partition the fingerprints across tasks. One pivot is zero, and 32 pivots each set
a disjoint pair of bits. The distance to such a pivot minus the distance to zero depends only on those
two bits, so flipping a bit changes just one of these 32 coordinates. With the coordinates split into
``max_distance + 4`` groups, near duplicates match on at least four whole groups. Each combination of
four groups defines a grid, and fingerprints are compared within its cells. There are no false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame

from trackbed.functions.python import apply_arrow_udf
from trackbed.functions.sql import exprs, listed
from trackbed.llm.corpus import DOC_SORT_KEY, pack_rows, texts, make_bitmask
from trackbed.llm.kernels import fingerprints as kernels
from trackbed.operators.graphs import connected_components
from trackbed.operators.lookups import GroupLookup
from trackbed.runtime import (
    Limit,
    broadcast_if_small,
    stage,
    stage_with_metrics,
    union_all,
)

# Maximum number of distinct fingerprints compared within one cell. Larger cells are split.
CELL_FINGERPRINTS = Limit("spark.trackbed.llm.cellFingerprints", 1024)

AGREEING_GROUPS = 4

GRID_PIVOTS = [make_bitmask([bit, bit + 1]) for bit in range(0, 64, 2)]
# Rows of a Hadamard matrix, with a pairwise Hamming distance of 32. The first row is zero.
SPREAD_PIVOTS = [
    make_bitmask([bit for bit in range(64) if (row & bit).bit_count() % 2])
    for row in range(32)
]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle forms one
    shingle. Null texts and texts without words have fingerprint zero and are matched like any other. Fingerprints
    within Hamming distance ``max_distance`` are linked, and the component id is the smallest ``doc_id`` in the
    connected component. It is null only if all its ids are null. Duplicate rows get identical results.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance)
    return clusters.selectExpr(
        "doc.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash, then by row hash.
    """
    representatives = stage(
        _cluster_documents(docs, shingle_words, max_distance)
        .filter("doc = leader")
        .select("doc")
        .distinct()
    )
    unique_docs = (
        pack_rows(docs)
        .groupBy("doc")
        .agg(*exprs("min_by(row, xxhash64(cast(row AS string))) AS row"))
    )
    return unique_docs.join(representatives.hint("merge"), "doc", "semi").select(
        "row.*"
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``src, dst`` edges over distinct fingerprints with the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= len(GRID_PIVOTS) - AGREEING_GROUPS:
        raise ValueError(
            f"The distance must be between 0 and {len(GRID_PIVOTS) - AGREEING_GROUPS}."
        )
    cells = (
        _split_oversized_cells(
            _assign_grid_cells(fingerprints, max_distance), max_distance
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(kernels.link_cells, GRID_PIVOTS + SPREAD_PIVOTS, max_distance),
        "src bigint, dst bigint",
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and component representative (``leader``)."""
    fingerprint_col = apply_arrow_udf(
        partial(kernels.fingerprint, shingle_words=shingle_words),
        pa.int64(),
        "cast(text AS binary)",
    )
    fingerprints = stage(
        texts(docs).select("doc", fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            *exprs("count(1) AS copies", f"min({DOC_SORT_KEY}) AS first")
        )
    )
    edges = build_fingerprint_edges(distinct_fingerprints, max_distance).selectExpr(
        "src", "dst", "dst AS place"
    )
    components = connected_components(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    representatives = GroupLookup.of(
        components, ["component"], "min(first).doc AS leader"
    ).shuffle_join(components, salt="node")
    representative_lookup = GroupLookup(
        representatives.selectExpr("node AS fingerprint", "copies AS size", "leader"),
        ["fingerprint"],
    )
    return representative_lookup.shuffle_join(fingerprints, salt="doc")


def _assign_grid_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    coordinates = [
        f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
        for pivot in GRID_PIVOTS
    ]
    group_cols = [f"group_{i}" for i in range(max_distance + AGREEING_GROUPS)]
    group_exprs = [
        f"xxhash64({i}, {listed(coordinates[i :: len(group_cols)])}) AS {name}"
        for i, name in enumerate(group_cols)
    ]
    cell_exprs = listed(
        f"xxhash64({listed(cols)})"
        for cols in combinations(group_cols, AGREEING_GROUPS)
    )
    return fingerprints.selectExpr("fingerprint", *group_exprs).selectExpr(
        f"explode(array({cell_exprs})) AS cell", "fingerprint"
    )


def _split_oversized_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized cells, such as those from large near-duplicate clusters, until all fit the size limit.

    The bits that vary within a cell are partitioned into ``max_distance + 1`` masks, so any near-duplicate pair
    matches under at least one mask. Each pass leaves fewer varying bits, so a few passes are enough.
    """
    max_cell_size = max(CELL_FINGERPRINTS.of(cells), 2**max_distance)
    finalized_cells = []
    bit_positions_expr = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    mask_expr = f"aggregate(filter({bit_positions_expr}, (bit, i) -> i % {max_distance + 1} = share), 0L, (m, bit) -> m | shiftleft(1L, bit))"
    varying_bits_expr = "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    while True:
        cell_stats = cells.groupBy("cell").agg(
            *exprs("count(1) AS n", varying_bits_expr)
        )
        oversized, metrics = stage_with_metrics(
            cell_stats.filter(f"n > {max_cell_size}").selectExpr(
                "cell",
                f"transform(sequence(0, {max_distance}), share -> {mask_expr}) AS masks",
            )
        )
        if not metrics.count:
            return union_all([*finalized_cells, cells])
        oversized = broadcast_if_small(oversized, metrics.count)
        finalized_cells.append(cells.join(oversized, "cell", "anti"))
        exploded = cells.join(oversized, "cell").selectExpr(
            "cell", "fingerprint", "explode(masks) AS mask"
        )
        cells = stage(
            exploded.selectExpr(
                "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
            )
        )
