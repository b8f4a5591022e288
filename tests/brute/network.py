"""Reference implementations of network crossings, bridges and articulation points, and the listing-to-fetch join."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, islice, pairwise, takewhile
from math import atan2, degrees, dist, sin

from tests.brute.base import Base, components, group_by, points
from tests.brute.osm import entries


def meeting(a, b, c, d):
    """Intersect segments ``ab`` and ``cd`` parametrically and return ``kind, x, y, length``.

    Return None if they are disjoint or meet only at an endpoint of both.
    """
    if any(
        max(a[axis], b[axis]) < min(c[axis], d[axis])
        or max(c[axis], d[axis]) < min(a[axis], b[axis])
        for axis in (0, 1)
    ):
        return None
    (ax, ay), (bx, by), (cx, cy), (dx, dy) = (
        map(Fraction, point) for point in (a, b, c, d)
    )
    ux = bx - ax
    uy = by - ay
    vx = dx - cx
    vy = dy - cy
    wx = cx - ax
    wy = cy - ay
    if determinant := ux * vy - uy * vx:
        t_values = (wx * vy - wy * vx) / determinant, (wx * uy - wy * ux) / determinant
        num_endpoints = sum(t in (0, 1) for t in t_values)
        if num_endpoints < 2 and all(0 <= t <= 1 for t in t_values):
            return (
                "touch" if num_endpoints else "cross",
                float(ax + t_values[0] * ux),
                float(ay + t_values[0] * uy),
                0.0,
            )
    elif wx * uy == wy * ux:
        t_values = sorted(
            (x * ux + y * uy) / (ux * ux + uy * uy)
            for x, y in ((wx, wy), (wx + vx, wy + vy))
        )
        low = max(t_values[0], 0)
        high = min(t_values[1], 1)
        if low < high:
            middle = Fraction(low + high) / 2
            return (
                "overlap",
                float(ax + middle * ux),
                float(ay + middle * uy),
                float(high - low) * dist(a, b),
            )
    return None


def crossing_clearance(left_copies, right_copies, point):
    """Return a list of zero or one clearance rows for two segments that intersect at ``point``.

    Each segment is given as a list of its copies, as ``is_faulty, route, idx, start, stop`` tuples.
    """
    segments = min(left_copies), min(right_copies)
    u, v = (complex(*stop[:2]) - complex(*start[:2]) for *_, start, stop in segments)
    angle = atan2(abs((u / v).imag), abs((u / v).real))
    elevations = [
        (
            None
            if is_faulty
            else a[2] + (b[2] - a[2]) * dist(a[:2], point) / dist(a[:2], b[:2])
        )
        for is_faulty, *_, a, b in segments
    ]
    clearance = None if None in elevations else abs(elevations[0] - elevations[1])
    kind = (
        "unknown"
        if clearance is None
        else "level" if clearance < 1 else "tight" if clearance < 6 else "separated"
    )
    row = (
        *segments[0][1:3],
        *segments[1][1:3],
        len(left_copies),
        len(right_copies),
        *point,
        degrees(angle),
        *elevations,
        clearance,
        kind,
    )
    return [row] if sin(angle) >= 0.05 else []


def find_bridges_and_blocks(edges):
    """Return two mappings by edge: how many nodes its removal disconnects, and its block (biconnected component).
    Two edges incident to a node are in the same block if they stay connected when that node is removed.
    """
    nodes = {node for edge in edges for node in edge}
    disconnected_counts = {}
    same_block_pairs = []
    for edge in edges:
        left, right = map(
            components(nodes, (other for other in edges if other != edge)).get, edge
        )
        disconnected_counts[edge] = 0 if left is right else min(len(left), len(right))
    cycle_edges = [edge for edge in edges if not disconnected_counts[edge]]
    for node in {node for edge in cycle_edges for node in edge}:
        component_by_node = components(
            nodes, (edge for edge in cycle_edges if node not in edge)
        )
        component_by_edge = {
            edge: component_by_node[edge[edge[0] == node]]
            for edge in cycle_edges
            if node in edge
        }
        same_block_pairs += [
            (left, right)
            for left, right in combinations(component_by_edge, 2)
            if component_by_edge[left] is component_by_edge[right]
        ]
    return disconnected_counts, components(edges, same_block_pairs)


class Network(Base):
    def way_segments(self):
        ways = self.table("osm_ways")
        segments = (
            (way["id"], idx, *endpoints)
            for way in ways
            for idx, endpoints in enumerate(pairwise(points(way["geom"])))
        )
        return sorted(segment for segment in segments if segment[2] != segment[3])

    def way_crossings(self):
        pairs = combinations(self.way_segments(), 2)
        return [
            (*left[:2], *right[:2], *intersection)
            for left, right in pairs
            if (intersection := meeting(*left[2:], *right[2:]))
        ]

    def route_crossing_clearances(self):
        segments = [
            (min(a[2], b[2]) < 50, route_id, idx, *sorted((a, b)))
            for route_id, line in self.lines().items()
            for idx, (a, b) in enumerate(pairwise(line))
            if a[:2] != b[:2]
        ]
        copies = group_by(segments, lambda segment: (segment[3][:2], segment[4][:2]))
        sorted_segments, rows = sorted(copies), []
        for i, left in enumerate(sorted_segments):
            for right in takewhile(
                lambda candidate: candidate[0] <= left[1],
                islice(sorted_segments, i + 1, None),
            ):
                if intersection := meeting(*left, *right):
                    groups = sorted(
                        (copies[left], copies[right]), key=lambda group: min(group)[1:3]
                    )
                    rows += crossing_clearance(*groups, intersection[1:3])
        return rows

    def rail_network_weak_points(self):
        node_ids = defaultdict(lambda: len(node_ids))
        segments = [
            (way_id, idx, node_ids[a], node_ids[b])
            for way_id, idx, a, b in self.way_segments()
        ]
        edges = group_by(segments, lambda segment: tuple(sorted(segment[2:])))
        disconnected_counts, blocks = find_bridges_and_blocks(list(edges))
        block_ids = {
            edge: min(edges[other][0][:2] for other in blocks[edge]) for edge in edges
        }
        blocks_by_node = defaultdict(set)
        for edge in edges:
            for node in edge:
                blocks_by_node[node].add(block_ids[edge])
        return [
            (
                way_id,
                idx,
                *block_ids[edge],
                disconnected_counts[edge] > 0,
                disconnected_counts[edge],
                len(blocks_by_node[a]) > 1,
                len(blocks_by_node[b]) > 1,
            )
            for edge, copies in edges.items()
            for way_id, idx, a, b in copies
        ]

    def stream_route_fetches(self):
        listings, fetches = set(), set()
        for responses in map(self.table, ("osm_responses", "route_responses")):
            for response in responses:
                response_id, event_time = (
                    response["response_id"],
                    response["fetched_at"],
                )
                is_late = any(
                    row["response_id"] < response_id
                    and row["fetched_at"] - event_time > timedelta(1)
                    for row in responses
                )
                for element in entries(response) or []:
                    if response["request"] == "catalogue":
                        members = element.get("members", [])
                        listings |= {
                            (member["ref"], response_id, event_time, is_late)
                            for member in members
                            if "ref" in member
                        }
                    elif (
                        response["request"] == "route"
                        and element.get("type") == "relation"
                        and "id" in element
                    ):
                        fetches.add((element["id"], response_id, event_time, is_late))
        matches = [
            (a, b)
            for a in listings
            for b in fetches
            if a[0] == b[0] and a[2] <= b[2] <= a[2] + timedelta(7)
        ]
        return [
            *(
                (
                    *a[:2],
                    b[1],
                    "matched",
                    (b[2] - a[2]) // timedelta(seconds=1),
                    a[3] or b[3],
                )
                for a, b in matches
            ),
            *(
                (route_id, response_id, -1, "unanswered", None, is_late)
                for route_id, response_id, _, is_late in listings
                - {a for a, _ in matches}
            ),
            *(
                (route_id, -1, response_id, "unrequested", None, is_late)
                for route_id, response_id, _, is_late in fetches
                - {b for _, b in matches}
            ),
        ]
