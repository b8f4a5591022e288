-- Every pair of segments, with coordinates scaled to integers so that the signs are exact.
-- That holds for coordinates from 1 to 512 degrees in size.
WITH drawn AS (
    SELECT id, idx::INT - 1 AS idx, geom[idx] AS p, geom[idx + 1] AS q
    FROM (SELECT id, geom, unnest(range(1, len(geom))) AS idx FROM osm_ways)
), segments AS (
    SELECT *, (p.x * 2 ** 52)::HUGEINT AS px, (p.y * 2 ** 52)::HUGEINT AS py,
           (q.x * 2 ** 52)::HUGEINT AS qx, (q.y * 2 ** 52)::HUGEINT AS qy
    FROM drawn WHERE p <> q
), pairs AS (
    SELECT a, b,
           (a.qx - a.px) * (b.py - a.py) - (a.qy - a.py) * (b.px - a.px) AS bp,
           (a.qx - a.px) * (b.qy - a.py) - (a.qy - a.py) * (b.qx - a.px) AS bq,
           (b.qx - b.px) * (a.py - b.py) - (b.qy - b.py) * (a.px - b.px) AS ap,
           (b.qx - b.px) * (a.qy - b.py) - (b.qy - b.py) * (a.qx - b.px) AS aq,
           greatest(least(a.p, a.q), least(b.p, b.q)) AS low,
           least(greatest(a.p, a.q), greatest(b.p, b.q)) AS high
    FROM segments a JOIN segments b ON (a.id, a.idx) < (b.id, b.idx)
), kinds AS (
    SELECT *, ap / (ap - aq) AS share,
           CASE WHEN bp = 0 AND bq = 0 THEN CASE WHEN low < high THEN 'overlap' END
                ELSE CASE sign(bp) * sign(bq) + sign(ap) * sign(aq) WHEN -2 THEN 'cross' WHEN -1 THEN 'touch' END
           END AS kind
    FROM pairs
)
SELECT a.id AS way_a, a.idx AS segment_a, b.id AS way_b, b.idx AS segment_b, kind,
       if(kind = 'overlap', (low.x + high.x) / 2, a.p.x + share * (a.q.x - a.p.x)) AS lon,
       if(kind = 'overlap', (low.y + high.y) / 2, a.p.y + share * (a.q.y - a.p.y)) AS lat,
       if(kind = 'overlap', sqrt((high.x - low.x) ** 2 + (high.y - low.y) ** 2), 0) AS overlap_deg
FROM kinds
WHERE kind IS NOT NULL
