-- Six passes over all pairs of near cells: the odd ones take the least value, the even ones the greatest.
WITH RECURSIVE points AS (
    SELECT *, floor(x / 5) AS cx, floor(y / 5) AS cy,
           CASE WHEN z = 0 THEN 'no_height'
                WHEN count(nullif(z, 0)) OVER block >= 5 AND median(nullif(z, 0)) OVER block - z > 10 THEN 'low_noise'
           END AS unusable
    FROM (SELECT DISTINCT * FROM lidar_points)
    WINDOW block AS (PARTITION BY sheet_id, floor(x / 25), floor(y / 25))
), cells AS (
    SELECT sheet_id, cx, cy, min(z) AS z FROM points WHERE unusable IS NULL GROUP BY ALL
), surfaces AS (
    SELECT 0 AS pass, * FROM cells
    UNION ALL
    SELECT pass + 1, c.sheet_id, c.cx, c.cy, if(pass % 2 = 0, min(s.z), max(s.z))
    FROM surfaces s JOIN cells c ON s.sheet_id = c.sheet_id
    WHERE pass < 6 AND greatest(abs(s.cx - c.cx), abs(s.cy - c.cy)) <= 2 ** (pass // 2)
    GROUP BY pass, c.sheet_id, c.cx, c.cy
)
SELECT sheet_id, seq, if(bool_or(p.z - s.z > 2 ** (pass // 2 - 1)), 'object', 'ground') AS kind,
       arg_max(s.z, pass) AS ground_z
FROM points p JOIN surfaces s USING (sheet_id, cx, cy)
WHERE unusable IS NULL AND pass IN (2, 4, 6)
GROUP BY sheet_id, seq
UNION ALL
SELECT sheet_id, seq, unusable, NULL FROM points WHERE unusable IS NOT NULL
