WITH placed AS (
    SELECT *, min(x) OVER sheet - 2.5 AS x0, max(y) OVER sheet + 2.5 AS y0
    FROM lidar_points
    WINDOW sheet AS (PARTITION BY sheet_id)
), cells AS (
    SELECT sheet_id, floor((y0 - y) / 5)::INT AS grid_row, floor((x - x0) / 5)::INT AS grid_col, x0, y0,
        arg_max(z, seq) AS z
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (z), max(grid_col) OVER sheet + 1 AS width, max(grid_row) OVER sheet + 1 AS height, nullif(z, 0) AS z
FROM cells
WINDOW sheet AS (PARTITION BY sheet_id)
