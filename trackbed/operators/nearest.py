"""Find the exact nearest line to each point, with no distance limit.

Segments are indexed by the grid cells within ``reach`` of them. A single equi-join on the cell
then resolves every point with a segment that close, which covers nearly all points. The remaining
points' cells descend a pyramid of occupied cells, pruned by distance bounds, so the cost doesn't
grow with distance. Dense cells, such as those in a rail yard, are subdivided until each subcell
has few candidate segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.geometry import (
    SEGMENT,
    is_near_segment,
    box_distance,
    norm,
    segment_dot_product,
    snap_to_segment,
)
from trackbed.functions.sql import double, exprs, listed
from trackbed.operators.grid import CELL_COLUMNS, explode_segment_cells, with_cell
from trackbed.operators.keys import KeyFilter
from trackbed.operators.lookups import skew_join, skew_join_with_salt
from trackbed.operators.proximity import filter_within_radius
from trackbed.runtime import (
    BLOCK_ROWS,
    CELL_ROWS,
    TASK_ROWS,
    broadcast_if_small,
    can_broadcast,
    repartition_by_keys,
    stage,
    stage_with_metrics,
    stage_sorted,
    union_all,
)

# Distances within this tolerance of the minimum are ties, broken by the lowest line ID.
TIE_TOLERANCE = 1e-12

# The pyramid has about 4 by 4 root nodes, each with 8 by 8 children. Dense cells are split 4 by 4.
_ROOT_BITS = 2
_LEVEL_BITS = 3
_SPLIT_BITS = 2
# Smaller subcells can't separate tied segments, so the remaining candidates are compared directly.
_MIN_CELL_SIZE = 1e-9
_PAIRS_PER_TASK = 5_000_000
# A sorted index is read in blocks of 16 by 16 cells.
_COARSE_CELL_KEY = "shiftleft(cx >> 4, 32) ^ (cy >> 4) AS district"


class SegmentIndex:
    """A staged spatial index of segments ``line_id, idx, ax, ay, bx, by`` for nearest-line joins.

    The input must contain every segment of each line, with coordinates in degrees.
    Any additional columns are copied to the points matched to a segment.
    """

    def __init__(
        self, segments: DataFrame, cell: float = 2**-10, reach: float = 2**-12
    ):
        self.cell, self.reach = cell, reach
        self.attributes = [
            name
            for name in segments.columns
            if name not in ("line_id", "idx", *SEGMENT)
        ]
        first_expr = f"min(struct({listed(['line_id', 'idx AS seq', *self.attributes])})) AS first"
        deduplicated = (
            segments.groupBy(*SEGMENT)
            .agg(expr(first_expr))
            .selectExpr(*SEGMENT, "first.*")
        )
        self.entries, self.filed = stage_with_metrics(
            explode_segment_cells(deduplicated, cell, reach),
            west="min(cx)",
            south="min(cy)",
            east="max(cx)",
            north="max(cy)",
        )
        span = (
            max(self.filed.east - self.filed.west, self.filed.north - self.filed.south)
            if self.filed.count
            else 0
        )
        self.levels = max(1, ceil((span.bit_length() - _ROOT_BITS) / _LEVEL_BITS))
        self.nodes, self.pyramid = stage_with_metrics(
            self._nodes(), fullest="max(IF(level = 0, entries, 0))"
        )
        self.cell_rows = CELL_ROWS.of(segments)
        self.has_crowds = (self.pyramid.fullest or 0) > self.cell_rows
        self._by_district: DataFrame | None = None

    def sort(self) -> None:
        """Stage a spatially sorted copy of the entries so that later searches read only those near their points."""
        self._by_district = stage_sorted(
            self.entries.selectExpr("*", _COARSE_CELL_KEY), "district"
        )

    def nearest(
        self, points: DataFrame, keys: Sequence[str], staged: bool = False
    ) -> DataFrame:
        """Add the nearest ``line_id``, its attributes, ``snap_x``, ``snap_y`` and ``dist`` to points ``lon, lat``.

        ``keys`` uniquely identify a point. The new columns are null only if the index is empty.
        A ``staged`` result can be reused without recomputing any of the search.
        """
        is_unresolved = (
            f"dist IS NULL OR dist > {double(self.reach - 2 * TIE_TOLERANCE)}"
        )
        matched, metrics = stage_with_metrics(
            self._nearest_beside(points, keys), open=f"count_if({is_unresolved})"
        )
        if not metrics.open or not self.filed.count:
            return matched
        fallback_matches = self._search(
            matched.filter(is_unresolved).selectExpr(*points.columns),
            keys,
            metrics.open,
        )
        return matched.filter(f"NOT ({is_unresolved})").unionByName(
            stage(fallback_matches) if staged else fallback_matches
        )

    def within_reach(self, points: DataFrame) -> DataFrame:
        """Join points to all segments within ``reach`` and add their ``dist``. Dense cells are salted."""
        use_broadcast = can_broadcast(points, self.filed.count) and not self.has_crowds
        pairs = skew_join(
            with_cell(points, self.cell, "lon", "lat"),
            self.entries,
            CELL_COLUMNS,
            use_broadcast,
        )
        return filter_within_radius(
            pairs.drop(*CELL_COLUMNS), ("lon", "lat"), self.reach
        )

    def exposed_to(self, points: DataFrame, changed: DataFrame) -> DataFrame:
        """Return points whose nearest line may be affected by the ``changed`` (added or removed) segments.

        A point in an occupied cell has a segment within about one cell, so more distant changes cannot
        affect it. Points in unoccupied cells are always treated as affected.
        """
        affected = explode_segment_cells(
            changed, self.cell, sqrt(2) * (self.cell + self.reach) * 1.01
        ).selectExpr(*CELL_COLUMNS)
        occupied = self.nodes.filter("level = 0").selectExpr(
            "child_x AS cx", "child_y AS cy"
        )
        unaffected = broadcast_if_small(
            occupied.join(affected.distinct(), CELL_COLUMNS, "anti"), self.pyramid.count
        )
        return (
            with_cell(points, self.cell, "lon", "lat")
            .join(unaffected, CELL_COLUMNS, "anti")
            .drop(*CELL_COLUMNS)
        )

    def _crowded_cells(self) -> DataFrame:
        dense_cells = self.nodes.filter(f"level = 0 AND entries > {self.cell_rows}")
        max_dense_cells = self.filed.count // self.cell_rows
        return broadcast_if_small(
            dense_cells.selectExpr("child_x AS cx", "child_y AS cy"), max_dense_cells
        )

    def _nearest_beside(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Match each point to the nearest segment in its cell that may be within ``reach``. Dense cells yield nulls."""
        # Skip a segment whose start is its closest point: the previous segment is at least as close and sorts first.
        condition = f"{is_near_segment('lon', 'lat', self.reach)} AND (seq = 0 OR {segment_dot_product('lon', 'lat')} > 0)"
        binned = with_cell(points, self.cell, "lon", "lat")
        entries, use_broadcast = self._entries_for(binned)
        if self.has_crowds:
            entries = entries.join(self._crowded_cells(), CELL_COLUMNS, "anti")
        # Both join strategies keep a point's pairs in one partition, so selecting the nearest needs no further shuffle.
        binned, window_keys = (
            (binned.repartition(*keys), keys)
            if use_broadcast
            else (binned, [*CELL_COLUMNS, "_share", *keys])
        )
        pairs = skew_join_with_salt(
            binned,
            entries,
            CELL_COLUMNS,
            use_broadcast,
            "left",
            condition,
            is_stored=True,
        )
        return self._pick(pairs, window_keys, points.columns)

    def _entries_for(self, cells: DataFrame) -> tuple[DataFrame, bool]:
        """Return a superset of the index entries for ``cells``, and whether it is small enough to broadcast."""
        if self._by_district is None:
            return self.entries, can_broadcast(cells, self.filed.count)
        coarse_cell_filter = KeyFilter(
            stage(cells.selectExpr(_COARSE_CELL_KEY).distinct())
        )
        entries = coarse_cell_filter.pick(self._by_district).drop("district")
        return entries, can_broadcast(cells, self.filed.count) or can_broadcast(
            cells, entries.count()
        )

    def _pick(
        self, pairs: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Select each point's nearest segment, breaking ties by line ID and then by segment order."""
        window = f"PARTITION BY {listed(keys)} ORDER BY line_id, seq"
        min_distance = f"min(dist) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        helper_cols = [key for key in keys if key not in columns]
        return (
            pairs.selectExpr(
                *columns,
                *helper_cols,
                "line_id",
                "seq",
                *self.attributes,
                *snap_to_segment("lon", "lat"),
            )
            .selectExpr("*", f"{min_distance} AS _least")
            .filter(f"dist IS NULL OR dist <= _least + {double(TIE_TOLERANCE)}")
            .selectExpr("*", f"row_number() OVER ({window}) AS _rank")
            .filter("_rank = 1")
            .drop(*helper_cols, "seq", "along", "_least", "_rank")
        )

    def _search(
        self, points: DataFrame, keys: Sequence[str], num_points: int
    ) -> DataFrame:
        """Run the fallback search for points that have no segment within ``reach`` or that lie in a dense cell."""
        binned = with_cell(points, self.cell, "lon", "lat")
        query_cells = repartition_by_keys(
            binned.selectExpr(*CELL_COLUMNS),
            CELL_COLUMNS,
            num_points // BLOCK_ROWS.of(points),
        ).distinct()
        candidates = self._descend(query_cells)
        if not self.has_crowds:
            return self._pick(
                binned.join(candidates, CELL_COLUMNS), keys, points.columns
            )
        coord_cols = ["lon", "lat"]
        pairs = self._subdivide(
            stage(binned.selectExpr(*coord_cols, *CELL_COLUMNS).distinct()), candidates
        )
        return points.join(self._pick(pairs, coord_cols, coord_cols), coord_cols)

    def _descend(self, query_cells: DataFrame) -> DataFrame:
        """For each query cell, find the segments that could be nearest to some position in it."""
        extent = self.filed
        root_shift = self.levels * _LEVEL_BITS
        frontier = query_cells.selectExpr(
            "*",
            f"explode(sequence({extent.west >> root_shift}L, {extent.east >> root_shift}L)) AS node_x",
            f"explode(sequence({extent.south >> root_shift}L, {extent.north >> root_shift}L)) AS node_y",
        )
        # Bounds are centre-to-centre distances in cells. Each side of a node's bounding box touches an occupied
        # cell, which gives the upper bound. The slack allows for point and segment offsets within their cells.
        near_x, far_x = (
            f"double({func}(abs(west - cx), abs(east - cx)))"
            for func in ("least", "greatest")
        )
        near_y, far_y = (
            f"double({func}(abs(south - cy), abs(north - cy)))"
            for func in ("least", "greatest")
        )
        upper_bound = f"min(least({norm(near_x, far_y)}, {norm(far_x, near_y)})) OVER (PARTITION BY cx, cy)"
        slack = double(sqrt(2) * (2.01 + self.reach / self.cell))
        for level in reversed(range(self.levels)):
            nodes_per_side = (2**_ROOT_BITS + 1) * 2 ** (
                _LEVEL_BITS * (self.levels - level)
            )
            children = broadcast_if_small(
                self.nodes.filter(f"level = {level}"),
                min(self.pyramid.count, nodes_per_side**2),
            )
            frontier = (
                frontier.join(children, ["node_x", "node_y"])
                .selectExpr("*", f"{upper_bound} AS bound")
                .filter(f"{box_distance('cx', 'cy')} <= bound + {slack}")
                .selectExpr(*CELL_COLUMNS, "child_x AS node_x", "child_y AS node_y")
            )
        if self._by_district is not None or not can_broadcast(
            query_cells, self.filed.count
        ):
            frontier = stage(frontier)
        entries, use_broadcast = self._entries_for(
            frontier.selectExpr("node_x AS cx", "node_y AS cy")
        )
        entries = entries.withColumnsRenamed({"cx": "node_x", "cy": "node_y"})
        candidates = skew_join(
            frontier, entries, ["node_x", "node_y"], use_broadcast, is_stored=True
        )
        return _prune_dominated_segments(
            candidates.drop("node_x", "node_y"), self.cell, self.pyramid.fullest
        ).distinct()

    def _nodes(self) -> DataFrame:
        """Build the non-empty pyramid nodes per level, each with its parent and the bounding box of its occupied cells."""
        node_keys = exprs(
            *(f"c{axis} >> (level * {_LEVEL_BITS}) AS child_{axis}" for axis in "xy")
        )
        bbox_exprs = exprs(
            "min(cx) AS west", "min(cy) AS south", "max(cx) AS east", "max(cy) AS north"
        )
        return (
            self.entries.selectExpr(
                *CELL_COLUMNS, f"explode(sequence(0, {self.levels - 1})) AS level"
            )
            .groupBy("level", *node_keys)
            .agg(expr("count(1) AS entries"), *bbox_exprs)
            .selectExpr(
                "*", *(f"child_{axis} >> {_LEVEL_BITS} AS node_{axis}" for axis in "xy")
            )
        )

    def _subdivide(self, positions: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join positions to their cells' candidates, subdividing cells that would produce too many pairs."""
        # A split costs about as much as joining one position per subcell, so it only pays off with more positions.
        should_split = f"rivals > {max(self.cell_rows // 32, 2)} AND count > {max(self.cell_rows // 16, 2)}"
        cell_size, pair_dfs = self.cell, []
        while True:
            candidates = stage(candidates)
            cells, metrics = stage_with_metrics(
                candidates.groupBy(*CELL_COLUMNS)
                .agg(expr("count(1) AS rivals"))
                .join(positions.groupBy(*CELL_COLUMNS).count(), CELL_COLUMNS)
                .selectExpr(
                    "*",
                    f"{should_split} OR rivals > {BLOCK_ROWS.of(positions)} AS busy",
                ),
                fullest="max(rivals)",
                pairs="sum(double(rivals) * count)",
                busy_pairs="sum(IF(busy, double(rivals) * count, 0D))",
            )
            if metrics.busy_pairs <= TASK_ROWS.of(cells) or cell_size < _MIN_CELL_SIZE:
                return union_all(
                    [*pair_dfs, _join_candidates(positions, candidates, metrics.pairs)]
                )
            dense_cells = cells.filter("busy")
            pair_dfs.append(
                _join_candidates(
                    positions.join(dense_cells, CELL_COLUMNS, "anti"),
                    candidates,
                    metrics.pairs - metrics.busy_pairs,
                )
            )
            cell_size /= 1 << _SPLIT_BITS
            positions = stage(
                with_cell(
                    positions.join(dense_cells, CELL_COLUMNS, "semi").drop(
                        *CELL_COLUMNS
                    ),
                    cell_size,
                    "lon",
                    "lat",
                )
            )
            subcells = positions.selectExpr(
                *CELL_COLUMNS,
                f"cx >> {_SPLIT_BITS} AS whole_x",
                f"cy >> {_SPLIT_BITS} AS whole_y",
            ).distinct()
            parent_candidates = candidates.withColumnsRenamed(
                {"cx": "whole_x", "cy": "whole_y"}
            )
            parent_candidates = subcells.join(
                parent_candidates, ["whole_x", "whole_y"]
            ).drop("whole_x", "whole_y")
            candidates = _prune_dominated_segments(
                parent_candidates, cell_size, metrics.fullest
            )


def _join_candidates(
    positions: DataFrame, candidates: DataFrame, num_pairs: float
) -> DataFrame:
    return repartition_by_keys(
        positions, CELL_COLUMNS, int(num_pairs) // _PAIRS_PER_TASK
    ).join(candidates.hint("merge"), CELL_COLUMNS)


def _prune_dominated_segments(
    candidates: DataFrame, cell_size: float, max_cell_entries: int
) -> DataFrame:
    """Drop segments for which another segment is closer at every position in the cell.

    Any closer candidate is enough to prune a segment, so very dense cells are salted and pruned per bucket.
    """
    num_salts = ceil(max_cell_entries / BLOCK_ROWS.of(candidates))
    partition_by = listed(
        [*CELL_COLUMNS, f"pmod(hash(line_id, seq), {num_salts})"]
        if num_salts > 1
        else CELL_COLUMNS
    )
    centre = (f"({index} + 0.5D) * {double(cell_size)}" for index in CELL_COLUMNS)
    return (
        candidates.selectExpr("*", *snap_to_segment(*centre))
        .selectExpr("*", f"min(dist) OVER (PARTITION BY {partition_by}) AS _least")
        .filter(f"dist <= _least + {double(cell_size * sqrt(2) + 2 * TIE_TOLERANCE)}")
        .selectExpr(*candidates.columns)
    )
