WITH vertices AS (
    SELECT relcislo, (generate_subscripts(geom, 1) - 1)::INT AS idx, unnest(geom, recursive := true)
    FROM processed_routes_line
), held AS (
    SELECT relcislo, idx, x, y, min(rid) AS rid
    FROM vertices
    LEFT JOIN dmr_tiles ON x BETWEEN x0 AND x0 + width * cell AND y BETWEEN y0 - height * cell AND y0
    GROUP BY ALL
), samples AS (
    SELECT relcislo, idx, x, y, rid, floor((x - x0) / cell)::INT AS c, floor((y0 - y) / cell)::INT AS r,
        CASE WHEN c < width AND r < height THEN elevations[r * width + c + 1] END AS terrain_z
    FROM held
    LEFT JOIN dmr_tiles USING (rid)
), missing AS (
    SELECT *, idx - row_number() OVER (PARTITION BY relcislo, rid IS NULL ORDER BY idx) AS stretch
    FROM samples
    WHERE terrain_z IS NULL
)
SELECT relcislo, min(idx) AS start_order, max(idx) AS end_order, if(rid IS NULL, 'no_tile', 'nodata') AS reason,
    min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM missing
GROUP BY relcislo, reason, stretch
