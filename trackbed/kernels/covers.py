"""Main path extraction and minimum-cost interval cover for a route. Both use summaries rather than full geometry."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np


def main_course(ways: list[dict]) -> list[dict]:
    """Return the longest path through ways ``ax, ay, bx, by, length`` as ``way`` indices, start measures and directions.

    The ways are assembled into a tree. A way that would create a cycle is attached at its first endpoint only, and
    components are joined at their nearest endpoints. The path maximises mapped length, so it excludes sidings and
    bridges missing ways. It starts at the end whose way comes first in the input.
    """
    node_ids = {}
    coords = []
    parents = []
    adjacency = defaultdict(list)

    def add_node(point: complex) -> int:
        coords.append(point)
        parents.append(len(parents))
        return parents[-1]

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    def add_edge(u: int, v: int, way_idx: int | None) -> None:
        adjacency[u].append((v, way_idx, False))
        adjacency[v].append((u, way_idx, True))
        parents[find_root(v)] = find_root(u)

    seen = set()
    for way_idx, way in enumerate(ways):
        endpoints = complex(way["ax"], way["ay"]), complex(way["bx"], way["by"])
        if (dedup_key := (frozenset(endpoints), round(way["length"], 3))) not in seen:
            seen.add(dedup_key)
            u, v = (
                (
                    node_ids[end]
                    if end in node_ids
                    else node_ids.setdefault(end, add_node(end))
                )
                for end in endpoints
            )
            add_edge(
                u,
                add_node(endpoints[1]) if find_root(u) == find_root(v) else v,
                way_idx,
            )
    for u, v in _minimum_spanning_links(
        np.array(coords), np.array(list(map(find_root, range(len(parents)))))
    ):
        add_edge(u, v, None)

    def find_farthest(start: int) -> tuple[int, dict]:
        distances = {start: 0.0}
        predecessors = {}
        stack = [start]
        while stack:
            node = stack.pop()
            for neighbour, way_idx, is_reversed in adjacency[node]:
                if neighbour not in distances:
                    distances[neighbour] = distances[node] + (
                        0 if way_idx is None else ways[way_idx]["length"]
                    )
                    predecessors[neighbour] = node, way_idx, is_reversed
                    stack.append(neighbour)
        return max(distances, key=distances.get), predecessors

    def build_path(end: int, node: int) -> list[dict]:
        predecessors = find_farthest(end)[1]
        path = []
        measure = 0.0
        while node != end:
            next_node, way_idx, is_reversed = predecessors[node]
            if way_idx is not None:
                path.append(
                    {"way": way_idx, "from_m": measure, "backwards": not is_reversed}
                )
            measure += (
                abs(coords[next_node] - coords[node])
                if way_idx is None
                else ways[way_idx]["length"]
            )
            node = next_node
        return path

    u = find_farthest(0)[0]
    v = find_farthest(u)[0]
    paths = build_path(u, v), build_path(v, u)
    return min(
        paths, key=lambda path: [(step["way"], step["backwards"]) for step in path]
    )


def _minimum_spanning_links(
    coords: np.ndarray, components: np.ndarray
) -> list[tuple[int, int]]:
    """Return the minimum spanning tree edges that connect all components, using Prim's algorithm."""
    min_distances = np.full(len(coords), np.inf)
    nearest = np.zeros(len(coords), np.int64)
    edges = []
    is_unvisited = np.ones(len(coords), bool)
    component = components[0]
    while (is_unvisited := is_unvisited & (components != component)).any():
        for node in np.flatnonzero(components == component):
            distances = np.abs(coords - coords[node])
            nearest[distances < min_distances] = node
            min_distances = np.minimum(min_distances, distances)
        next_node = int(np.where(is_unvisited, min_distances, np.inf).argmin())
        edges.append((int(nearest[next_node]), next_node))
        component = components[next_node]
    return edges


def cheapest_cover(
    intervals: list[dict], joint_cost: float, gap_cost: float
) -> list[dict]:
    """Return the minimum-cost cover of a line as ordered segments ``interval, from_m, to_m``.

    An interval ``from_m, to_m`` may be used partially, at its ``cost`` per metre plus ``joint_cost`` per segment.
    Each uncovered metre costs ``gap_cost``. Costs are linear between interval endpoints, so transitions are only
    considered there. The sweep tracks the cheapest cover ending in each active interval or in a gap.
    """
    intervals_by_start = defaultdict(list)
    for idx, interval in enumerate(intervals):
        intervals_by_start[interval["from_m"]].append(idx)
    breakpoints = sorted(
        {interval[end] for interval in intervals for end in ("from_m", "to_m")}
    )
    # Each cover is (cost, transitions), where transitions is a linked list of (position, interval, previous).
    covers = {None: (0.0, None)}
    for low, high in pairwise(breakpoints):
        best_cost, best_transitions = min(covers.values(), key=lambda cover: cover[0])
        next_covers = {}
        for idx in (*covers, *intervals_by_start[low]):
            if idx is None or intervals[idx]["to_m"] > low:
                entry_cost, cost_per_m = (
                    (0, gap_cost)
                    if idx is None
                    else (joint_cost, intervals[idx]["cost"])
                )
                should_extend = (
                    idx in covers and covers[idx][0] <= best_cost + entry_cost
                )
                cost, transitions = (
                    covers[idx]
                    if should_extend
                    else (best_cost + entry_cost, (low, idx, best_transitions))
                )
                next_covers[idx] = cost + cost_per_m * (high - low), transitions
        covers = next_covers

    segments, end, transitions = (
        [],
        breakpoints[-1],
        min(covers.values(), key=lambda cover: cover[0])[1],
    )
    while transitions:
        start, idx, transitions = transitions
        if idx is not None:
            segments.append({"interval": idx, "from_m": start, "to_m": end})
        end = start
    return segments[::-1]
