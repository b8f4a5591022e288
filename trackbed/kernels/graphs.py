"""In-memory graph algorithms for a single bounded block of edges."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MERGES_SCHEMA = "node bigint, leader bigint, edge bigint"


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest node ID in its connected component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def label_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a block of edges (``src, dst``) with the smallest node ID in its connected component."""
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = label_components(len(nodes), *indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def search_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra, using each seed's ``total`` as its initial distance."""
    adjacency = defaultdict(list)
    for src, dst, cost in zip(
        *(edges[name].to_pylist() for name in ("src", "dst", "cost"))
    ):
        adjacency[src].append((dst, cost))
    queue = sorted(zip(seeds["total"].to_pylist(), seeds["node"].to_pylist()))
    distances = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for dst, cost in adjacency[node]:
                if dst not in distances:
                    heapq.heappush(queue, (distance + cost, dst))
    return pa.table(
        {
            "node": pa.array(distances.keys(), pa.int64()),
            "total": pa.array(distances.values(), pa.float64()),
        }
    )


def span_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a spanning forest of the edges (``edge, src, dst``) using union-find.

    The output has one forest ``edge`` per ``node`` that was merged into a root (``leader``).
    """
    parent, forest_edges = {}, []

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = node = parent.get(parent[node], parent[node])
        return node

    for batch in batches:
        for edge, *endpoints in zip(
            *(batch[name].to_pylist() for name in ("edge", "src", "dst"))
        ):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parent[high] = low
                forest_edges.append(edge)
    if forest_edges:
        yield pa.record_batch(
            {
                "node": list(parent),
                "leader": list(map(find_root, parent)),
                "edge": forest_edges,
            }
        )


def rank_links(
    successors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the head of each link's chain and the cumulative weight before the link (list ranking).

    Links are zero-indexed, and -1 means no successor. A cycle starts at its smallest index.
    Both cycle detection and ranking use pointer jumping.
    """
    link_ids = np.arange(len(successors))
    parent = link_ids.copy()
    parent[successors[successors >= 0]] = link_ids[successors >= 0]
    min_ids = np.where(parent == link_ids, -1, link_ids)
    jump = parent
    while not np.array_equal(
        min_ids, new_min_ids := np.minimum(min_ids, min_ids[jump])
    ):
        min_ids, jump = new_min_ids, jump[jump]
    parent = np.where(min_ids == link_ids, link_ids, parent)
    offsets = np.where(parent == link_ids, 0, weights[parent])
    while not np.array_equal(parent, grandparent := parent[parent]):
        offsets = offsets + offsets[parent]
        parent = grandparent
    return parent, offsets


def rank_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each link's block-local ``chain`` and ``offset``, plus that chain's ``next`` and total ``weight``."""
    if not (buffered := list(batches)):
        return
    links = pa.concat_batches(buffered)
    weights = links["weight"].to_numpy()
    heads, offsets = rank_links(
        pc.index_in(links["next"], links["node"]).fill_null(-1).to_numpy(), weights
    )
    totals = np.zeros_like(offsets)
    tails = np.zeros_like(heads)
    np.add.at(totals, heads, weights)
    is_tail = offsets + weights == totals[heads]
    tails[heads[is_tail]] = np.flatnonzero(is_tail)
    yield pa.record_batch(
        {
            "node": links["node"],
            "chain": links["node"].take(heads),
            "offset": offsets,
            "next": links["next"].take(tails[heads]),
            "weight": totals[heads],
            "place": links["place"],
        }
    )
