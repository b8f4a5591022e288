"""Compute derived tables from their source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from trackbed.database import TableSource
from trackbed.operators.keys import KeyFilter
from trackbed.plans import profiles, reach, routes, speeds, stations
from trackbed.runtime import once
from trackbed.schemas import SOURCE_TABLES


class DerivedTableBuilder:
    """Computes derived tables from scratch, memoizing shared intermediate results such as nearest-way matches."""

    def __init__(
        self,
        tables: TableSource,
        lines: DataFrame | None = None,
        get_index: Callable | None = None,
    ):
        self._tables = tables
        self._lines = tables.read("processed_routes_line") if lines is None else lines
        self._index = get_index or once(
            lambda: speeds.way_index(tables.read("osm_ways"))
        )
        self.even, self._computed = once(lambda: routes.even_lines(self._lines)), once(
            self._compute
        )
        self._matched = once(
            lambda resampled: speeds.match_nearest_ways(
                self._points(resampled), self._index(), staged=True
            )
        )

    def of(self, name: str, axes: str = "") -> DataFrame:
        """Return the derived table ``name``. For coarse terrain profiles, ``axes`` may be 'flipped'."""
        return self._computed(name, axes == "flipped")

    def only(self, route_filter: KeyFilter) -> DerivedTableBuilder:
        """Return a builder that reads only the selected routes' lines and indexes only their candidate ways."""
        lines = route_filter.pick(self._lines)
        ways = self._tables.read("osm_ways")
        return DerivedTableBuilder(
            self._tables,
            lines,
            once(lambda: speeds.way_index(reach.find_candidate_ways(ways, lines))),
        )

    def _points(self, resampled: bool) -> DataFrame:
        return (
            self.even().points().drop("z")
            if resampled
            else routes.reproject_vertices_to_wgs84(self._lines)
        )

    def _compute(self, name: str, flip_axes: bool) -> DataFrame:
        lines = self._lines
        source = self._tables.read(SOURCE_TABLES[name][1])
        resampled = name.startswith("even_")
        match name:
            case "route_marks":
                return reach.route_marks(
                    self._matched(False).unionByName(self._matched(True))
                )
            case "route_line_ways" | "even_route_line_ways":
                return speeds.aggregate_way_runs(
                    speeds.derive_speeds_from_matches(self._matched(resampled))
                )
            case "processed_routes_tags":
                return speeds.compute_electrification_shares(
                    self.of("route_line_ways"), source
                )
            case "station_relation":
                return stations.station_relation(self._points(resampled), source)
            case "even_station_relation":
                return stations.even_station_relation(
                    self.of("station_relation"), self.even(), source
                )
            case "route_lines_dmr":
                return profiles.build_profile_lines(
                    profiles.build_fine_profile(lines, source)
                )
            case "even_route_lines_dmr":
                return profiles.build_profile_lines(
                    profiles.build_resampled_fine_profile(
                        self._points(resampled), source
                    )
                )
            case "route_lines_dtm":
                return profiles.build_profile_lines(
                    profiles.build_coarse_profile(lines, source, flip_axes)
                )
            case _:
                return profiles.build_profile_lines(
                    profiles.build_resampled_coarse_profile(
                        self.even().points(), source, flip_axes
                    )
                )
