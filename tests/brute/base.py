"""Load input tables as Python rows for the reference implementations."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq


class Base:
    def __init__(self, folder, **tables):
        self.folder = Path(folder)
        self.tables = tables

    def table(self, name):
        if name not in self.tables:
            self.tables[name] = pq.read_table(
                self.folder / f"{name}.parquet"
            ).to_pylist()
        return self.tables[name]

    def having(self, **overrides):
        """Return a new instance over the same input, with the given tables overridden."""
        return type(self)(self.folder, **{**self.tables, **overrides})

    def lines(self):
        return {
            row["relcislo"]: points(row["geom"])
            for row in self.table("processed_routes_line")
        }


def points(geom):
    return [tuple(point.values()) for point in geom or []]


def lines_to_rows(lines):
    return [
        {"relcislo": route_id, "geom": [dict(zip("xyz", point)) for point in line]}
        for route_id, line in lines.items()
    ]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean(values):
    values = [value for value in values if value is not None]
    return sum(values) / len(values) if values else None


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
