WITH tiles AS (
    SELECT 'dmr_tiles' AS table_name, * FROM dmr_tiles
    UNION ALL
    SELECT 'dtm_tiles', * FROM dtm_tiles
), shifted AS (
    SELECT *, (x0 - first_value(x0) OVER loaded) / cell AS dx, (y0 - first_value(y0) OVER loaded) / cell AS dy
    FROM tiles
    WINDOW loaded AS (PARTITION BY table_name ORDER BY rid)
)
SELECT table_name, count(*) AS n_tiles, count(DISTINCT sheet_id) AS n_sheets,
    sum(len(elevations))::BIGINT AS n_cells, sum(len(elevations) - list_count(elevations))::BIGINT AS n_nodata,
    min(x0) AS min_x, min(y0 - height * cell) AS min_y, max(x0 + width * cell) AS max_x, max(y0) AS max_y,
    max(width) AS max_width, max(height) AS max_height,
    count(DISTINCT cell) = 1 AS same_scale, count(DISTINCT (width, height)) = 1 AS same_block,
    count(DISTINCT cell) = 1 AND max(greatest(abs(dx - round(dx)), abs(dy - round(dy)))) <= 1e-6 AS aligned
FROM shifted
GROUP BY table_name
