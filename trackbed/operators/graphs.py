"""Connected components and shortest paths for graphs with long chains, such as railway networks.

Message passing one edge at a time would need as many iterations as the longest chain has edges.
Instead, edges are partitioned into bounded blocks by ``place``, a sort key that co-locates nearby
edges, and each iteration processes whole blocks (Yan et al., 2014).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs
from trackbed.kernels import graphs as kernels
from trackbed.operators.keys import KeyFilter, with_key_flag
from trackbed.operators.lookups import GroupLookup
from trackbed.runtime import (
    TASK_ROWS,
    stage,
    stage_join_side,
    stage_with_metrics,
    stage_sorted,
    union_all,
)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the minimum node id connected to it by edges ``src, dst, place``.

    Each block's local components are first contracted to single nodes. While the cross-block edges
    do not fit in one block, every node is then merged into its neighbour with the lowest
    random rank, which shrinks any graph by a constant factor (Lacki et al., 2018).
    """
    edges, metrics = stage_with_metrics(edges.filter("src <> dst").distinct())
    merge_history = []
    while metrics.count > TASK_ROWS.of(edges):
        leaders = stage(
            _select_random_leaders(edges, len(merge_history))
            if merge_history
            else _select_local_leaders(edges, metrics.count)
        )
        merge_history.append(leaders)
        edges, metrics = stage_with_metrics(_contract_edges(edges, leaders))

    labels = _label_local_components(edges, metrics.count)
    for leaders in reversed(merge_history):
        propagated = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = stage(
            propagated.selectExpr("node", "coalesce(component, leader) AS component")
        )
    if merge_history:
        min_node_lookup = GroupLookup.of(labels, ["component"], "min(node) AS lowest")
        labels = min_node_lookup.join(labels, salt="node").selectExpr(
            "node", "lowest AS component"
        )
    labelled = nodes.join(labels, "node", "left")
    return stage(labelled.withColumn("component", expr("coalesce(component, node)")))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes in each node's component."""
    return GroupLookup.of(labels, ["component"]).join(labels, salt="node")


def build_star_edges(members: DataFrame, node_col: str, *group_cols: str) -> DataFrame:
    """Build an edge from each member to its group's minimum node, connecting the group without generating all pairs."""
    hubs = (
        members.groupBy(*group_cols)
        .agg(*exprs("count(1) AS size", f"min({node_col}) AS dst"))
        .filter("size > 1")
    )
    return (
        GroupLookup(hubs, group_cols)
        .join(members, salt=node_col)
        .selectExpr(f"{node_col} AS src", "dst", *group_cols)
        .filter("dst < src")
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``total`` cost from any source ``node`` to each reachable node.

    Every edge ``src, dst, cost, place`` must be listed once in each direction. If the graph spans several blocks,
    each chain between junctions is first contracted to one edge, and its interior costs are computed afterwards.
    """
    edges, metrics = stage_with_metrics(edges)
    distances = sources.selectExpr("node", "0D AS total")
    if _block_count(edges, metrics.count) > 1:
        degrees = edges.groupBy(expr("src AS node")).count()
        junctions = stage_join_side(
            degrees.filter("count <> 2")
            .select("node")
            .union(sources.select("node"))
            .distinct()
        )
        edges = stage(
            with_key_flag(
                with_key_flag(edges, junctions.toDF("src"), "leaves"),
                junctions.toDF("dst"),
                "arrives",
            )
        )
        shortcuts, shortcut_metrics = stage_with_metrics(_contract_chains(edges))
        distances = _relax_edges(shortcuts, shortcut_metrics.count, distances)
        edges = edges.filter("NOT arrives")
    return _relax_edges(edges, metrics.count, distances)


def _contract_chains(edges: DataFrame) -> DataFrame:
    chain_edges = edges.filter("NOT leaves")
    interior_edges = chain_edges.filter("NOT arrives").select("src", "dst", "place")
    chains = connected_components(
        chain_edges.selectExpr("src AS node").distinct(), interior_edges
    )
    endpoint_exprs = (
        f"{agg_func}(dst) FILTER (WHERE arrives) AS {alias}"
        for agg_func, alias in (("min", "one"), ("max", "other"))
    )
    return (
        chain_edges.join(chains.toDF("src", "chain"), "src")
        .groupBy("chain")
        .agg(
            *exprs(
                *endpoint_exprs,
                "sum(IF(arrives, cost, cost / 2)) AS cost",
                "min(place) AS place",
            )
        )
        .filter("one <> other")
        .selectExpr("stack(2, one, other, other, one) AS (src, dst)", "cost", "place")
        .union(edges.filter("leaves AND arrives").select("src", "dst", "cost", "place"))
    )


def _relax_edges(edges: DataFrame, num_edges: int, distances: DataFrame) -> DataFrame:
    """Propagate ``distances`` along directed edges, running Dijkstra's algorithm in blocks with an improved distance.

    Each iteration reads only those blocks and writes only the distances that it improved.
    """

    def run_dijkstra(active_edges: DataFrame, frontier: DataFrame) -> DataFrame:
        cogrouped = active_edges.groupBy("block").cogroup(
            frontier.select("entered", "node", "total").groupBy("entered")
        )
        return cogrouped.applyInArrow(kernels.search_block, "node bigint, total double")

    if _block_count(edges, num_edges) == 1:
        return stage(
            run_dijkstra(
                edges.selectExpr("*", "0 AS block"),
                distances.selectExpr("*", "0 AS entered"),
            )
        )
    blocks = stage_sorted(
        _partition_edges(edges, num_edges).selectExpr(
            "*", "spark_partition_id() AS block"
        ),
        "block",
    )
    node_blocks = stage_sorted(
        blocks.selectExpr("src AS node", "block AS entered").distinct(), "node"
    )
    updates = [stage(distances)]
    while True:
        frontier = stage(
            updates[-1].join(
                KeyFilter(updates[-1].select("node")).pick(node_blocks), "node"
            )
        )
        candidates = stage(
            _min_cost_per_node(
                run_dijkstra(
                    KeyFilter(frontier.selectExpr("entered AS block")).pick(blocks),
                    frontier,
                )
            )
        )
        previous = (
            KeyFilter(candidates.select("node"))
            .pick(union_all(updates))
            .toDF("same", "before")
        )
        improved, metrics = stage_with_metrics(
            candidates.join(previous, expr("node = same AND before <= total"), "anti")
        )
        if not metrics.count:
            return _min_cost_per_node(union_all(updates))
        updates.append(improved)


def _min_cost_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(expr("min(total) AS total"))


def _block_count(edges: DataFrame, num_edges: int) -> int:
    return max(1, ceil(num_edges / TASK_ROWS.of(edges)))


def _partition_edges(edges: DataFrame, num_edges: int) -> DataFrame:
    """Range-partition edges into blocks. The sort key includes the endpoints, so even one node's edges can be split."""
    return edges.repartitionByRange(
        _block_count(edges, num_edges), "place", "dst", "src"
    )


def _label_local_components(edges: DataFrame, num_edges: int) -> DataFrame:
    return _partition_edges(edges, num_edges).mapInArrow(
        kernels.label_block, "node bigint, component bigint"
    )


def _select_local_leaders(edges: DataFrame, num_edges: int) -> DataFrame:
    return (
        _label_local_components(edges, num_edges)
        .groupBy("node")
        .agg(expr("min(component) AS leader"))
    )


def _select_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, choice)"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64({seed}, choice)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("src", "one"), "src")
        .join(leaders.toDF("dst", "other"), "dst")
        .filter("one <> other")
        .groupBy(*exprs("greatest(one, other) AS src", "least(one, other) AS dst"))
        .agg(expr("min(place) AS place"))
    )
