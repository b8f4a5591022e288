"""Brute-force reference implementations for validating, merging and upserting route deliveries."""

from collections import Counter
from functools import cache
from itertools import combinations, groupby
from math import dist, isfinite

from tests.brute.base import Base, components, lines_to_rows
from tests.brute.geometry import Segments, steps


def is_finite_point(point, axes):
    return point is not None and all(
        point[axis] is not None and isfinite(point[axis]) for axis in axes
    )


def merge_pieces(geom):
    """Return ``(status, line)``, extending the first piece by appending and then prepending connected pieces."""
    if not geom or not all(
        piece and len(piece) > 1 and all(is_finite_point(p, "xyz") for p in piece)
        for piece in geom
    ):
        return "bad_geometry", None
    remaining = [[(p["x"], p["y"], p["z"]) for p in piece] for piece in geom]
    if (
        max(Counter(piece[end][:2] for piece in remaining for end in (0, -1)).values())
        > 2
    ):
        return "branch", None
    chain = [(remaining.pop(0), 1)]
    while remaining:
        candidates = [
            (i, piece[::direction], direction)
            for i, piece in enumerate(remaining)
            for direction in (1, -1)
        ]
        matches = [
            (len(chain), *candidate)
            for candidate in candidates
            if candidate[1][0][:2] == chain[-1][0][-1][:2]
        ]
        matches += [
            (0, *candidate)
            for candidate in candidates
            if candidate[1][-1][:2] == chain[0][0][0][:2]
        ]
        if not matches:
            return "gap", None
        insert_idx, i, piece, direction = matches[0]
        chain.insert(insert_idx, (piece, direction))
        del remaining[i]
    pieces = [piece for piece, _ in chain]
    if sum(direction for _, direction in chain) < 0:
        is_ring = pieces[0][0][:2] == pieces[-1][-1][:2]
        pieces = [
            piece[::-1]
            for piece in (pieces[:1] + pieces[:0:-1] if is_ring else pieces[::-1])
        ]
    return "merged", pieces[0] + [point for piece in pieces[1:] for point in piece[1:]]


def line_stats(line):
    return (None, None) if line is None else (len(line), sum(steps(line)))


class Surveys(Base):
    def deliveries(self):
        return list(
            {row["delivery_id"]: row for row in self.table("route_deliveries")}.values()
        )

    def catalogued(self):
        return {route["relcislo"] for route in self.table("osm_data_index")}

    def delivery_validation(self):
        rows, known_routes = [], self.catalogued()
        for row in self.deliveries():
            key, pieces = row["relcislo"], [piece or [] for piece in row["geom"] or []]
            vertices = [point for piece in pieces for point in piece]
            violations = {
                "null_key": key is None,
                "unknown_route": key is not None and key not in known_routes,
                "no_geometry": not pieces,
                "short_piece": sum(len(piece) < 2 for piece in pieces),
                "bad_position": sum(
                    not is_finite_point(point, "xy") for point in vertices
                ),
                "no_height": sum(
                    point is not None and not is_finite_point(point, "z")
                    for point in vertices
                ),
            }
            rows += [
                (row["delivery_id"], rule, key, int(n))
                for rule, n in violations.items()
                if n
            ]
        return rows

    def route_lines_merge(self):
        rows = []
        for row in self.deliveries():
            status, line = merge_pieces(row["geom"])
            indexed_points = enumerate(line) if line else [(-1, (None, None, None))]
            rows += [
                (row["delivery_id"], idx, row["relcislo"], status, *point)
                for idx, point in indexed_points
            ]
        return rows

    def route_lines_snap_merge(self):
        rows = []
        for row in self.deliveries():
            old_status, geom, n_snapped = merge_pieces(row["geom"])[0], row["geom"], 0
            if old_status != "bad_geometry":
                geom = [[dict(point) for point in piece] for piece in geom]
                endpoints = [piece[i] for piece in geom for i in (0, -1)]
                positions = [(endpoint["x"], endpoint["y"]) for endpoint in endpoints]
                clusters = components(
                    positions,
                    (
                        pair
                        for pair in combinations(positions, 2)
                        if dist(*pair) <= 0.01
                    ),
                )
                for endpoint, position in zip(endpoints, positions):
                    endpoint["x"], endpoint["y"] = min(clusters[position])
                    n_snapped += position != min(clusters[position])
            new_status, line = merge_pieces(geom)
            rows.append(
                (
                    row["delivery_id"],
                    row["relcislo"],
                    old_status,
                    new_status,
                    n_snapped,
                    *line_stats(line),
                )
            )
        return rows

    def route_survey_changes(self):
        rows, stored = [], self.lines()
        for row in self.deliveries():
            new = merge_pieces(row["geom"])[1]
            old = stored.get(row["relcislo"])
            for side, line, other in (
                (("delivered", new, old), ("stored", old, new)) if new and old else ()
            ):
                track = Segments({0: other})
                offsets = [track.snap(*point[:2])[1].min() for point in line]
                for differs, (first, *rest) in groupby(
                    range(len(line)), lambda i: offsets[i] > 5
                ):
                    run = slice(first, first + len(rest) + 1)
                    metrics = (
                        differs,
                        sum(steps(line[run])),
                        max(offsets[run]) if differs else None,
                    )
                    rows.append(
                        (
                            row["delivery_id"],
                            side,
                            first,
                            first + len(rest),
                            row["relcislo"],
                            *metrics,
                        )
                    )
        return rows

    @cache
    def winners(self):
        """Return the id and merged line of the latest valid delivery for each catalogued route that has one."""
        known_routes = self.catalogued()
        rows = sorted(
            self.deliveries(), key=lambda row: (row["sent_at"], row["delivery_id"])
        )
        merged = (
            (row["relcislo"], row["delivery_id"], merge_pieces(row["geom"])[1])
            for row in rows
        )
        return {
            key: (delivery_id, line)
            for key, delivery_id, line in merged
            if line and key in known_routes
        }

    def refreshed(self):
        return {
            key: (None, line) for key, line in self.lines().items()
        } | self.winners()

    def route_lines_refresh(self):
        rows, stored = [], self.lines()
        for key, (delivery_id, line) in self.refreshed().items():
            action = (
                "kept"
                if delivery_id is None
                else "replaced" if key in stored else "inserted"
            )
            rows.append(
                (
                    key,
                    action,
                    delivery_id,
                    *line_stats(line),
                    *(line or [(None, None, None)])[0],
                )
            )
        return rows

    @cache
    def stream_route_refresh(self):
        current = self.refreshed()
        updated = self.having(
            processed_routes_line=lines_to_rows(
                {key: line for key, (_, line) in current.items()}
            )
        )
        return [
            (*row, current[row[0]][0], len(current[row[0]][1]))
            for row in updated.route_tags()
        ]

    def route_tags_refresh(self):
        return [(*row[:5], row[5] is not None) for row in self.stream_route_refresh()]
