"""Distributed list ranking for linked lists of any length.

Links are partitioned into bounded blocks by ``place``, and each block ranks its locally connected runs. Each run
is then contracted to one link of a much shorter list, and the process repeats until no runs remain to merge.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from trackbed.kernels import graphs as kernels
from trackbed.operators.keys import with_key_flag
from trackbed.runtime import TASK_ROWS, stage, stage_with_metrics


def order_chains(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``chain`` (the head node's id) and ``offset`` (the total ``weight`` before it).

    Each link ``node, next, weight, place`` points to its successor. Successors must be unique; one that has
    no link of its own ends the chain. A cycle starts at an arbitrary node.
    """
    dtypes = dict(links.dtypes)
    schema = "node {node}, chain {node}, offset bigint, next {node}, weight bigint, place {place}".format(
        **dtypes
    )
    links, metrics = stage_with_metrics(
        links.selectExpr("node", "next", "bigint(weight) AS weight", "place")
    )
    passes, partition_by_place = [], True
    while True:
        num_blocks = max(1, ceil(metrics.count / TASK_ROWS.of(links)))
        if partition_by_place:
            partitioned = links.repartitionByRange(num_blocks, "place", "node")
        else:
            # Once place stops co-locating adjacent links, fall back to hashing, which co-locates a third of them.
            partitioned = links.selectExpr(
                "*",
                f"least(xxhash64({len(passes)}, node), xxhash64({len(passes)}, next)) AS lot",
            )
            partitioned = partitioned.repartition(num_blocks, "lot")
        passes.append(stage(partitioned.mapInArrow(kernels.rank_block, schema)))
        if num_blocks == 1:
            break
        previous_count = metrics.count
        links, metrics = stage_with_metrics(
            _filter_linked_runs(passes[-1].filter("node = chain").select(links.columns))
        )
        partition_by_place = (
            partition_by_place and 3 * metrics.count < 2 * previous_count
        )
        if not metrics.count:
            break

    ranks = passes.pop().select("node", "chain", "offset")
    for runs in reversed(passes):
        joined = runs.join(ranks.toDF("chain", "whole", "before"), "chain", "left")
        global_rank_exprs = (
            "coalesce(whole, chain) AS chain",
            "offset + coalesce(before, 0) AS offset",
        )
        ranks = stage(joined.selectExpr("node", *global_rank_exprs))
    return ranks


def _filter_linked_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have another run as a successor or predecessor."""
    acyclic_runs = runs.filter("node <> next")
    flagged = with_key_flag(acyclic_runs, runs.selectExpr("node AS next"), "leads")
    return (
        with_key_flag(flagged, runs.selectExpr("next AS node"), "follows")
        .filter("leads OR follows")
        .select(runs.columns)
    )
