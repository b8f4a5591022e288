-- Every pair of distinct segments whose boxes meet, with coordinates scaled to integers so that the signs are exact.
-- That holds on the national grid, whose coordinates are over 2^18 metres in size.
WITH drawn AS (
    SELECT relcislo, idx::INT - 1 AS idx, least(geom[idx], geom[idx + 1]) AS p, greatest(geom[idx], geom[idx + 1]) AS q,
           least(geom[idx].z, geom[idx + 1].z) < 50 AS faulty
    FROM (SELECT relcislo, geom, unnest(range(1, len(geom))) AS idx FROM processed_routes_line)
), track AS (
    SELECT *, count(*) OVER (PARTITION BY p.x, p.y, q.x, q.y) AS passes, q.x - p.x AS dx, q.y - p.y AS dy,
           (p.x * 2 ** 34)::HUGEINT AS px, (p.y * 2 ** 34)::HUGEINT AS py,
           (q.x * 2 ** 34)::HUGEINT AS qx, (q.y * 2 ** 34)::HUGEINT AS qy
    FROM drawn
    QUALIFY row_number() OVER (PARTITION BY p.x, p.y, q.x, q.y ORDER BY faulty, relcislo, idx) = 1
), pairs AS (
    SELECT a, b,
           (a.qx - a.px) * (b.py - a.py) - (a.qy - a.py) * (b.px - a.px) AS bp,
           (a.qx - a.px) * (b.qy - a.py) - (a.qy - a.py) * (b.qx - a.px) AS bq,
           (b.qx - b.px) * (a.py - b.py) - (b.qy - b.py) * (a.px - b.px) AS ap,
           (b.qx - b.px) * (a.qy - b.py) - (b.qy - b.py) * (a.qx - b.px) AS aq,
           atan2(abs(a.dx * b.dy - a.dy * b.dx), abs(a.dx * b.dx + a.dy * b.dy)) AS angle
    FROM track a JOIN track b ON a.p.x <= b.q.x AND b.p.x <= a.q.x
    WHERE a.relcislo < b.relcislo OR a.relcislo = b.relcislo AND a.idx < b.idx
)
SELECT a.relcislo AS route_a, a.idx AS segment_a, b.relcislo AS route_b, b.idx AS segment_b,
       a.passes AS passes_a, b.passes AS passes_b,
       a.p.x + ap / (ap - aq) * a.dx AS x, a.p.y + ap / (ap - aq) * a.dy AS y, degrees(angle) AS angle_deg,
       if(a.faulty, NULL, a.p.z + ap / (ap - aq) * (a.q.z - a.p.z)) AS z_a,
       if(b.faulty, NULL, b.p.z + bp / (bp - bq) * (b.q.z - b.p.z)) AS z_b,
       abs(z_a - z_b) AS clearance_m,
       CASE WHEN clearance_m < 1 THEN 'level' WHEN clearance_m < 6 THEN 'tight'
            WHEN clearance_m >= 6 THEN 'separated' ELSE 'unknown' END AS kind
FROM pairs
WHERE sign(bp) * sign(bq) + sign(ap) * sign(aq) < 0 AND sin(angle) >= 0.05
