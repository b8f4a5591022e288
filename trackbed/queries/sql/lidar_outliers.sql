WITH points AS (
    SELECT DISTINCT *, floor(x / 25) AS block_x, floor(y / 25) AS block_y FROM lidar_points WHERE z <> 0
), blocks AS (
    SELECT sheet_id, block_x, block_y, list(z ORDER BY z) AS zs FROM points GROUP BY ALL
)
SELECT sheet_id, seq, z, (zs[(len(zs) + 1) // 2] + zs[len(zs) // 2 + 1]) / 2 AS median_z
FROM points
JOIN blocks USING (sheet_id, block_x, block_y)
WHERE len(zs) >= 5 AND abs(z - median_z) > 10
