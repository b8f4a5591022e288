"""Delaunay triangulation of LiDAR sheets of any size, and height interpolation from the resulting mesh.

A large sheet is split into strips with equal numbers of sites, and each strip into partitions. Each partition is
triangulated independently and finalises the triangles that are guaranteed to belong to the whole sheet's mesh. Only
the sites along its seams and hull remain pending. These are merged across four adjacent partitions and the process
repeats until the sheet is a single partition (Funke and Sanders, 2017).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackbed.functions.sql import exprs
from trackbed.kernels import delaunay as kernels
from trackbed.kernels import draping
from trackbed.operators.lookups import GroupLookup
from trackbed.operators.sequences import add_running_sums
from trackbed.runtime import (
    TASK_ROWS,
    Limit,
    repartition_by_keys,
    stage,
    stage_with_metrics,
    union_all,
)

# Maximum number of sites per partition in the first triangulation pass.
MAX_PARTITION_SITES = Limit("spark.trackbed.meshSites", 32_768)

_BLOCK_KEY = ("sheet_id", "block")
_CELLS_PER_TASK = 2_000_000


def triangulate(points: DataFrame) -> DataFrame:
    """Return each triangle ``sheet_id, a, b, c`` once, with its vertices ordered anticlockwise from the smallest.

    The sites are the points that have a height, deduplicated by position and keeping the last height. Cocircular sites
    are triangulated the same way regardless of partitioning. A sheet whose sites are all collinear has no triangles.
    """
    points, max_sites = points.filter("z <> 0").select(
        "sheet_id", "seq", *"xyz"
    ), MAX_PARTITION_SITES.of(points)
    sheets = GroupLookup(
        points.groupBy("sheet_id").agg(expr("count(1) AS size")),
        ["sheet_id"],
        large=f"count_if(size > {max_sites})",
        small_points=f"coalesce(sum(IF(size <= {max_sites}, size, 0)), 0)",
    )
    with_sheet_size = sheets.join(points, salt="seq")
    small_sheet_points = with_sheet_size.filter(f"size <= {max_sites}").drop("size")
    small_sheet_points = repartition_by_keys(
        small_sheet_points,
        ["sheet_id"],
        sheets.seen.small_points // TASK_ROWS.of(points),
    )
    mesh = small_sheet_points.sortWithinPartitions("sheet_id").mapInArrow(
        kernels.mesh_sheets, kernels.TRIANGLES_SCHEMA
    )
    mesh = mesh.selectExpr(
        "sheet_id",
        *(
            f"struct({vertex}x AS x, {vertex}y AS y, {vertex}z AS z) AS {vertex}"
            for vertex in "abc"
        ),
    )
    return (
        mesh.unionByName(
            _triangulate_large_sheets(with_sheet_size.filter(f"size > {max_sites}"))
        )
        if sheets.seen.large
        else mesh
    )


def interpolate_grid_heights(mesh: DataFrame, grids: GroupLookup) -> DataFrame:
    """Return every cell ``sheet_id, grid_row, grid_col`` of ``grids``, with the mesh's ``z`` at its centre or null.

    Triangles are rasterised by scanline, so the cost of a long thin one scales with its length in cells rather than
    the area of its bounding box. The heights are shuffled once, packed into blocks of cells.
    """
    vertex_exprs = (
        f"{vertex}.{axis} AS {vertex}{axis}" for vertex in "abc" for axis in "xyz"
    )
    triangles_with_grid = grids.join(mesh, salt="a").selectExpr(
        "sheet_id", *vertex_exprs, "x0", "y0", "cell", "width", "height"
    )
    samples = triangles_with_grid.mapInArrow(
        draping.sample_triangles, draping.SAMPLES_SCHEMA
    )
    block_size = draping.BLOCK_CELLS
    blocks = (
        grids.groups.selectExpr("sheet_id", "width", "bigint(width) * height AS cells")
        .selectExpr("*", f"explode(sequence(0, (cells - 1) div {block_size})) AS block")
        .selectExpr(
            *_BLOCK_KEY,
            "width",
            f"least(cells - block * {block_size}, {block_size}) AS size",
        )
    )
    partitioned = repartition_by_keys(
        union_all([samples, blocks], fill=True),
        _BLOCK_KEY,
        grids.seen.cells // _CELLS_PER_TASK,
    )
    return partitioned.sortWithinPartitions(*_BLOCK_KEY).mapInArrow(
        draping.unpack_cells, draping.CELLS_SCHEMA
    )


def _triangulate_large_sheets(points: DataFrame) -> DataFrame:
    """Triangulate sheets that have too many points for one task. See ``triangulate`` for the output."""
    max_sites = MAX_PARTITION_SITES.of(points)
    sites = stage(points.groupBy("sheet_id", "x", "y").agg(expr("max_by(z, seq) AS z")))
    depth_expr = f"int(greatest(0, ceil(log(4, count(1) / {max_sites})))) AS depth"
    sheets = GroupLookup(
        sites.groupBy("sheet_id").agg(*exprs("count(1) AS size", depth_expr)),
        ["sheet_id"],
        deepest="coalesce(max(depth), 0)",
        sites="coalesce(sum(size), 0)",
    )
    sites = sheets.join(sites, salt="x, y")
    partitioned_dfs = [sites.filter("depth = 0").selectExpr("*", "0L AS part")]
    if sheets.seen.deepest:
        partitioned_dfs.append(_partition_sites(sites.filter("depth > 0")))
    site_exprs = "struct(x, y, z) AS site", "slice(array(site), 1, 0) AS seams"
    pending_sites = union_all(
        df.selectExpr("sheet_id", "part", "depth", *site_exprs)
        for df in partitioned_dfs
    )

    triangle_dfs = []
    pending_count = sheets.seen.sites
    for _ in range(sheets.seen.deepest + 1):
        grouped = repartition_by_keys(
            pending_sites, ["sheet_id", "part"], pending_count // (4 * max_sites)
        ).groupBy("sheet_id", "part")
        triangulated, metrics = stage_with_metrics(
            grouped.applyInArrow(kernels.mesh_part, kernels.PARTS_SCHEMA),
            open="count(site)",
        )
        triangle_dfs.append(triangulated.selectExpr("sheet_id", "inline(finished)"))
        merge_exprs = (
            "sheet_id",
            "part div 4 AS part",
            "depth - 1 AS depth",
            "site",
            "seams",
        )
        pending_sites = triangulated.filter("site IS NOT NULL").selectExpr(*merge_exprs)
        pending_count = metrics.open
    return union_all(triangle_dfs)


def _partition_sites(sites: DataFrame) -> DataFrame:
    """Assign each site a ``part`` so that every four consecutive partitions, recursively, cover their own rectangle."""
    sites = sites.selectExpr("*", "shiftleft(1L, depth) AS strips")
    ranked = add_running_sums(sites, ["x", "y"], {"rank": "1"}, keys=["sheet_id"])
    with_strips = ranked.selectExpr(
        "* EXCEPT (rank)", "(rank - 1) * strips div size AS strip"
    )
    ranked = add_running_sums(
        with_strips, ["y", "x"], {"rank": "1"}, keys=["sheet_id", "strip"]
    )
    return ranked.selectExpr(
        "*", "strip * strips + (rank - 1) * strips div (size div strips + 1) AS part"
    )
