WITH vertices AS (
    SELECT relcislo, (generate_subscripts(geom, 1) - 1)::INT AS idx, unnest(geom, recursive := true)
    FROM processed_routes_line
), around AS (
    SELECT relcislo, idx, list(p.z ORDER BY p.z) AS zs
    FROM vertices AS v
    JOIN (SELECT DISTINCT * FROM lidar_points WHERE z <> 0) AS p
        ON p.x BETWEEN v.x - 6 AND v.x + 6 AND sqrt((p.x - v.x) ^ 2 + (p.y - v.y) ^ 2) <= 5
    GROUP BY ALL
)
SELECT relcislo, idx, len(zs) AS n_points, zs[1] AS min_z,
    (zs[(len(zs) + 1) // 2] + zs[len(zs) // 2 + 1]) / 2 AS median_z
FROM around
