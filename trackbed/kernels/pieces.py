"""Connectivity, ordering and endpoint snapping for the pieces of a single multi-part line.

Only endpoints are passed to Python, as a flat list with ``x, y, x, y`` per piece. Endpoint ``2p`` is the
start of piece ``p`` and endpoint ``2p + 1`` is its end.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from math import dist, floor

import numpy as np

from trackbed.kernels.graphs import label_components

Position = tuple[float, float]


def order_pieces(coordinates: list[float] | None) -> dict:
    """Return the merge ``status`` and the ordered ``chain`` of 1-based piece indices, negated for reversed pieces."""
    if coordinates is None:
        return {"status": "bad_geometry", "chain": None}
    endpoints = _positions(coordinates)
    ends_by_position = defaultdict(list)
    for end, position in enumerate(endpoints):
        ends_by_position[position].append(end)
    if any(len(group) > 2 for group in ends_by_position.values()):
        return {"status": "branch", "chain": None}

    adjacent = {
        end: sum(group) - end
        for group in ends_by_position.values()
        if len(group) == 2
        for end in group
    }
    is_ring = len(adjacent) == len(endpoints)
    start = next((end for end in range(len(endpoints)) if end not in adjacent), 0)
    path = [start]
    while (end := adjacent.get(path[-1] ^ 1, start)) != start:
        path.append(end)
    if 2 * len(path) < len(endpoints):
        return {"status": "gap", "chain": None}

    chain = [-(end // 2 + 1) if end % 2 else end // 2 + 1 for end in path]
    net_direction = sum(1 if piece > 0 else -1 for piece in chain)
    if net_direction < 0 or (net_direction == 0 and -1 in chain):
        chain = [-piece for piece in reversed(chain)]
        if is_ring:
            chain.insert(0, chain.pop())
    return {"status": "merged", "chain": chain}


def snap_ends(coordinates: list[float] | None, tolerance: float) -> list[float] | None:
    """Cluster endpoints transitively within ``tolerance`` and snap each to its cluster's smallest (x, y) position."""
    if coordinates is None:
        return None
    endpoints = _positions(coordinates)
    node_ids = {position: idx for idx, position in enumerate(sorted(set(endpoints)))}
    # Cells are sized so that all positions in one are within tolerance; neighbors can be up to two cells away.
    cells = defaultdict(list)
    for x, y in node_ids:
        cells[floor(1.5 * x / tolerance), floor(1.5 * y / tolerance)].append((x, y))
    edges = []
    for (column, row), members in cells.items():
        edges += [(node_ids[members[0]], node_ids[member]) for member in members]
        for cell in product(range(column, column + 3), range(row - 2, row + 3)):
            neighbors = cells.get(cell, ())
            if any(
                dist(member, neighbor) <= tolerance
                for neighbor in neighbors
                for member in members
            ):
                edges.append((node_ids[members[0]], node_ids[neighbors[0]]))
    roots = label_components(len(node_ids), *np.array(edges).T)
    positions = list(node_ids)
    return [
        value
        for endpoint in endpoints
        for value in positions[roots[node_ids[endpoint]]]
    ]


def snap_and_order(coordinates: list[float] | None, tolerance: float) -> dict:
    """Snap the endpoints, then order the pieces.

    Extends the ``order_pieces`` result with the snapped coordinates (``targets``), the number of
    endpoints moved (``n_moved``) and the status before snapping (``status_before``).
    """
    before = order_pieces(coordinates)
    snapped = snap_ends(coordinates, tolerance)
    n_moved = sum(
        old != new
        for old, new in zip(_positions(coordinates or []), _positions(snapped or []))
    )
    after = order_pieces(snapped) if n_moved else before
    return after | {
        "status_before": before["status"],
        "targets": snapped,
        "n_moved": n_moved,
    }


def count_groups(coordinates: list[float]) -> int:
    """Count the connected components formed by the pieces."""
    node_ids: dict[Position, int] = {}
    nodes = np.array(
        [node_ids.setdefault(end, len(node_ids)) for end in _positions(coordinates)],
        dtype=np.int64,
    )
    return len(set(label_components(len(node_ids), nodes[::2], nodes[1::2]).tolist()))


def _positions(coordinates: list[float]) -> list[Position]:
    return list(zip(coordinates[::2], coordinates[1::2]))
