-- The cost of every possible section, then the cheapest chain from each vertex, working backwards.
WITH RECURSIVE vertices AS (
    SELECT relcislo, idx::INT - 1 AS idx, geom[idx].x AS x, geom[idx].y AS y, geom[greatest(idx - 1, 1)] AS before
    FROM (SELECT *, unnest(range(1, len(geom) + 1)) AS idx FROM processed_routes_line)
), placed AS (
    SELECT *, sum(sqrt((x - before.x) ** 2 + (y - before.y) ** 2)) OVER (PARTITION BY relcislo ORDER BY idx) AS along
    FROM vertices
), samples AS (
    SELECT relcislo, idx, along, x = before.x AND y = before.y AS repeats,
           floor((x - x0) / cell)::BIGINT AS col, floor((y0 - y) / cell)::BIGINT AS row,
           if(col < width AND row < height, elevations[row * width + col + 1], NULL) AS terrain
    FROM placed JOIN dmr_tiles ON x BETWEEN x0 AND x0 + width * cell AND y BETWEEN y0 - height * cell AND y0
    QUALIFY rid = min(rid) OVER (PARTITION BY relcislo, idx)
), profile AS (
    SELECT *, [relcislo, idx - row_number() OVER (PARTITION BY relcislo ORDER BY idx)] AS stretch
    FROM (SELECT *, avg(terrain) OVER (PARTITION BY relcislo ORDER BY idx ROWS 30 PRECEDING) AS z FROM samples)
    WHERE z IS NOT NULL
), points AS MATERIALIZED (
    SELECT relcislo, idx, along, z, dense_rank() OVER (ORDER BY stretch) AS part,
           row_number() OVER (PARTITION BY stretch ORDER BY idx) AS n
    FROM (FROM profile QUALIFY NOT repeats OR idx = min(idx) OVER (PARTITION BY stretch))
), chords AS MATERIALIZED (
    SELECT part, n, list(cost ORDER BY last) AS costs
    FROM (
        SELECT a.part, a.n, b.n AS last,
               1 + sum((p.z - a.z - (b.z - a.z) * (p.along - a.along) / (b.along - a.along)) ** 2) AS cost
        FROM points a JOIN points b ON a.part = b.part JOIN points p ON a.part = p.part
        WHERE a.n <= p.n AND p.n < b.n
        GROUP BY ALL
    )
    GROUP BY part, n
), cheapest AS (
    SELECT part, max(n) AS n, [0::DOUBLE] AS onward, []::DOUBLE[] AS totals FROM points GROUP BY part
    UNION ALL
    SELECT part, n, list_prepend(list_min(sums), onward), sums
    FROM (
        SELECT c.part, c.n, onward, [costs[k] + onward[k] FOR k IN range(1, len(costs) + 1)] AS sums
        FROM cheapest JOIN chords c ON c.part = cheapest.part AND c.n = cheapest.n - 1
    )
), choices AS MATERIALIZED (
    SELECT part, n, n + list_position([total <= onward[1] + 1e-9 FOR total IN totals], true) AS last FROM cheapest
), sections AS (
    FROM choices WHERE n = 1
    UNION ALL
    SELECT c.* FROM sections s JOIN choices c ON c.part = s.part AND c.n = s.last
)
SELECT a.relcislo, a.idx AS start_order, b.idx AS end_order, a.along AS from_m, b.along AS to_m,
       a.z AS start_z, b.z AS end_z, if(abs(b.z - a.z) < 1e-6, 0, 1000 * (b.z - a.z) / (b.along - a.along)) AS permille
FROM sections s JOIN points a ON a.part = s.part AND a.n = s.n JOIN points b ON b.part = s.part AND b.n = s.last
