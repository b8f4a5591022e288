"""Distributed bridge detection and biconnected components, following Tarjan and Vishkin (1985).

No depth-first search is needed. An Euler tour of an arbitrary spanning forest numbers the nodes so that every subtree
is a contiguous range. Comparing ranges identifies the edges that share a cycle, and the biconnected components are
the connected components of that relation. Every step is a join or operates on bounded blocks of edges.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs
from trackbed.kernels import graphs as kernels
from trackbed.operators.chains import order_chains
from trackbed.operators.graphs import connected_components
from trackbed.operators.lookups import GroupLookup, skew_join
from trackbed.runtime import (
    BLOCK_ROWS,
    TASK_ROWS,
    can_broadcast,
    stage,
    stage_with_metrics,
    union_all,
)

# Range min/max values are pre-aggregated hierarchically: groups of 64 positions, of 64 such groups, and so on.
_FAN_BITS = 6


def biconnected_components(edges: DataFrame) -> DataFrame:
    """Return each ``edge`` with its ``block`` (the minimum edge id in its biconnected component) and ``cut_off``.

    ``cut_off`` is the number of nodes on the smaller side of a bridge, and 0 for an edge on a cycle.
    Edges ``edge, src, dst`` must be numbered from 0 and connect distinct node pairs. Node ids are also numeric,
    and the job is fastest when nearby nodes have similar ids.
    """
    edges, edge_metrics = stage_with_metrics(edges)
    forest = stage(spanning_forest(edges))
    nodes, tour_metrics = stage_with_metrics(
        root_forest(forest), longest="coalesce(max(exit), 0)"
    )
    use_broadcast = can_broadcast(edges, 2 * edge_metrics.count)

    def join_node_attributes(df: DataFrame, *node_cols: str) -> DataFrame:
        for node_col in node_cols:
            df = skew_join(
                df,
                nodes.selectExpr(f"node AS {node_col}", f"struct(*) AS at_{node_col}"),
                [node_col],
                use_broadcast,
            )
        return df

    # The first field of a node struct is entry, so the smaller struct is the node that the tour visits first.
    non_tree_edges = join_node_attributes(
        edges.join(forest, "edge", "anti"), "src", "dst"
    )
    non_tree_edges = stage(
        non_tree_edges.selectExpr(
            "edge", "least(at_src, at_dst) AS early", "greatest(at_src, at_dst) AS late"
        )
    )
    entry_pairs = non_tree_edges.selectExpr(
        "early.tree",
        "stack(2, early.entry, late.entry, late.entry, early.entry) AS (at, value)",
    )
    children = nodes.filter("parent IS NOT NULL")
    with_low_high = children.join(
        _compute_range_min_max(children, entry_pairs, tour_metrics.longest),
        "node",
        "left",
    )
    children = stage(join_node_attributes(with_low_high, "parent"))

    same_cycle_pairs = [
        non_tree_edges.selectExpr("edge", "late.edge"),
        non_tree_edges.filter("early.exit < late.entry").selectExpr(
            "edge", "early.edge"
        ),
        children.filter("low < at_parent.entry OR high > at_parent.exit").selectExpr(
            "edge", "at_parent.edge"
        ),
    ]
    auxiliary_edges = union_all(
        pairs.toDF("src", "dst") for pairs in same_cycle_pairs
    ).selectExpr("*", "src AS place")
    subtree_size = "(exit - entry + 1) div 2"
    bridges = children.filter("low IS NULL OR low >= entry AND high <= exit")
    return (
        connected_components(edges.selectExpr("edge AS node"), auxiliary_edges)
        .toDF("edge", "block")
        .join(
            bridges.selectExpr(
                "edge", f"least({subtree_size}, tree_nodes - {subtree_size}) AS cut_off"
            ),
            "edge",
            "left",
        )
        .fillna({"cut_off": 0})
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return an acyclic subset of the edges ``edge, src, dst`` that preserves connectivity.

    Connected nodes within each range of node ids are spanned and contracted first. While too many edges remain for one
    task, random-mate contraction follows: each node is hashed to heads or tails, and tails merge into an adjacent head.
    """
    max_rows, merge_history = TASK_ROWS.of(edges), []
    remaining, metrics = stage_with_metrics(edges)
    for iteration in count():
        if metrics.count <= max_rows:
            merge_history.append(
                remaining.repartition(1).mapInArrow(
                    kernels.span_block, kernels.MERGES_SCHEMA
                )
            )
            return edges.join(
                union_all(merges.select("edge") for merges in merge_history),
                "edge",
                "semi",
            )
        if iteration:
            candidates = remaining.selectExpr(
                "edge", "stack(2, src, dst, dst, src) AS (node, leader)"
            )
            candidates = candidates.filter(
                f"xxhash64({iteration}, node) < 0 AND xxhash64({iteration}, leader) >= 0"
            )
            merges = candidates.groupBy("node").agg(
                *exprs("min_by(leader, edge) AS leader", "min(edge) AS edge")
            )
        else:
            local_edges = remaining.filter(
                f"src div {max_rows} = dst div {max_rows}"
            ).selectExpr("*", f"src div {max_rows} AS block")
            merges = local_edges.groupBy("block").applyInArrow(
                kernels.span_block, kernels.MERGES_SCHEMA
            )
        merges, merge_metrics = stage_with_metrics(merges)
        merge_history.append(merges)
        for endpoint in ("src", "dst"):
            leaders = merges.selectExpr(f"node AS {endpoint}", "leader")
            remaining = skew_join(
                remaining,
                leaders,
                [endpoint],
                can_broadcast(remaining, merge_metrics.count),
                "left",
            )
            remaining = remaining.withColumn(
                endpoint, expr(f"coalesce(leader, {endpoint})")
            ).drop("leader")
        by_endpoints = remaining.filter("src <> dst").groupBy(
            *exprs("least(src, dst) AS src", "greatest(src, dst) AS dst")
        )
        remaining, metrics = stage_with_metrics(
            by_endpoints.agg(expr("min(edge) AS edge"))
        )


def root_forest(forest: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``tree``, the tree size ``tree_nodes``, its ``parent`` and its parent ``edge``.

    ``parent`` and ``edge`` are null for roots. The Euler tour first visits a node at step ``entry`` and last leaves it
    at ``exit``. The nodes entered in between are exactly its descendants.
    """
    arcs = forest.selectExpr(
        "stack(2, 2 * edge, src, dst, 2 * edge + 1, dst, src) AS (arc, tail, head)"
    )
    tour_steps = (
        order_chains(_build_euler_tour(arcs))
        .toDF("arc", "tree", "step")
        .join(arcs, "arc")
    )
    children = stage(
        tour_steps.groupBy(*exprs("arc div 2 AS edge", "tree")).agg(
            *exprs("min(step) + 1 AS entry", "max(step) + 1 AS exit"),
            *exprs("min_by(head, step) AS node", "min_by(tail, step) AS parent"),
        )
    )
    tree_lookup = GroupLookup.of(children, ["tree"], "min_by(parent, entry) AS root")
    roots = tree_lookup.groups.selectExpr(
        "0L AS entry",
        "2 * size + 1 AS exit",
        "root AS node",
        "tree",
        "size + 1 AS tree_nodes",
    )
    with_tree_size = tree_lookup.join(children, salt="edge").selectExpr(
        "* EXCEPT (size, root)", "size + 1 AS tree_nodes"
    )
    return union_all([roots, with_tree_size], fill=True)


def _build_euler_tour(arcs: DataFrame) -> DataFrame:
    """Link the reverse of each arc to the next outgoing arc of the same node, wrapping from the last to the first.

    Each node's arcs are sorted in buckets, so that even a high-degree node is spread across tasks.
    """
    bucketed = arcs.selectExpr("*", f"arc div {BLOCK_ROWS.of(arcs)} AS lot")
    bucketed = bucketed.selectExpr(
        "*", "lead(arc) OVER (PARTITION BY tail, lot ORDER BY arc) AS within"
    )
    window_spec = "PARTITION BY tail ORDER BY lot"
    buckets = bucketed.groupBy("tail", "lot").agg(expr("min(arc) AS first"))
    next_bucket_start = (
        f"coalesce(lead(first) OVER ({window_spec}), min(first) OVER ({window_spec}))"
    )
    buckets = buckets.selectExpr("tail", "lot", f"{next_bucket_start} AS beyond")
    return bucketed.join(buckets, ["tail", "lot"]).selectExpr(
        "arc ^ 1 AS node",
        "coalesce(within, beyond) AS next",
        "1 AS weight",
        "tail AS place",
    )


def _compute_range_min_max(
    ranges: DataFrame, values: DataFrame, max_position: int
) -> DataFrame:
    """Return the min (``low``) and max (``high``) of the values ``tree, at, value`` in each node's ``[entry, exit]``.

    At each level, a range aggregates the slots it covers in its two boundary groups; higher levels cover the rest.
    """
    fanout = 1 << _FAN_BITS
    levels_expr = (
        f"explode(sequence(0, {max_position.bit_length()}, {_FAN_BITS})) AS shift"
    )
    groups, metrics = stage_with_metrics(
        values.selectExpr("*", levels_expr)
        .groupBy(*exprs("tree", "shift", "shiftright(at, shift) AS slot"))
        .agg(*exprs("min(value) AS low", "max(value) AS high"))
        .groupBy(*exprs("tree", "shift", f"slot div {fanout} AS group"))
        .agg(expr("collect_list(struct(slot, low, high)) AS slots"))
    )
    subranges = (
        ranges.selectExpr("node", "tree", "entry", "exit", levels_expr)
        .selectExpr(
            "*",
            "shiftright(entry - 1, shift) + 1 AS first",
            "shiftright(exit + 1, shift) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr(
            "*",
            f"explode(array_distinct(array(first div {fanout}, last div {fanout}))) AS group",
        )
    )
    return (
        skew_join(
            subranges,
            groups,
            ["tree", "shift", "group"],
            can_broadcast(groups, fanout * metrics.count),
        )
        .selectExpr(
            "node", "filter(slots, one -> one.slot BETWEEN first AND last) AS covered"
        )
        .groupBy("node")
        .agg(
            *exprs(
                "min(array_min(covered.low)) AS low",
                "max(array_max(covered.high)) AS high",
            )
        )
    )
