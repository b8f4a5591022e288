-- Marching squares over all nodes at once. Each side that is less than its neighbours then spreads along its chain.
WITH RECURSIVE held AS (
    SELECT *, floor((5 * i - x0) / cell)::BIGINT AS col, floor((y0 - 5 * j) / cell)::BIGINT AS row
    FROM dmr_tiles,
         generate_series(ceil(x0 / 5)::BIGINT, floor((x0 + width * cell) / 5)::BIGINT) across(i),
         generate_series(ceil((y0 - height * cell) / 5)::BIGINT, floor(y0 / 5)::BIGINT) up(j)
), nodes AS (
    SELECT i, j, arg_min_null(if(col < width AND row < height, elevations[row * width + col + 1], NULL), rid) AS z
    FROM held GROUP BY i, j
), squares AS (
    SELECT list({i: i, j: j, z: z} ORDER BY k) AS corners, min(z) AS low, max(z) AS high
    FROM nodes, (VALUES (1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 0, 1)) corner(k, di, dj)
    GROUP BY i - di, j - dj HAVING count(z) = 4
), sides AS (
    SELECT corners[1] AS square, level, least(corners[k], corners[k % 4 + 1]) AS a,
           greatest(corners[k], corners[k % 4 + 1]) AS b
    FROM (SELECT *, 2 * unnest(range(floor(low / 2)::BIGINT + 1, floor(high / 2)::BIGINT + 1)) AS level FROM squares),
         range(1, 5) numbers(k)
), crossings AS (
    SELECT square, level, [a.i + b.i, a.j + b.j] AS side, (level - a.z) / (b.z - a.z) AS share,
           5 * (a.i + share * (b.i - a.i)) AS x, 5 * (a.j + share * (b.j - a.j)) AS y,
           CASE WHEN count(*) OVER (PARTITION BY square, level) = 4 THEN if(a.z >= level, a, b) END AS cut_off
    FROM sides WHERE (a.z >= level) <> (b.z >= level)
), segments AS MATERIALIZED (
    SELECT level, min(side) AS one, max(side) AS other, min(x) AS x1, min(y) AS y1, max(x) AS x2, max(y) AS y2
    FROM crossings GROUP BY square, level, cut_off
), links AS MATERIALIZED (
    SELECT level, one, other FROM segments UNION ALL SELECT level, other, one FROM segments
), reached AS (
    SELECT level, one, one AS label FROM links GROUP BY level, one HAVING one < min(other)
    UNION
    SELECT level, other, label FROM reached JOIN links USING (level, one) WHERE label < other
)
SELECT level AS level_m, label[1] AS side_i, label[2] AS side_j, count(*) AS n_segments,
       sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS length_m,
       len(list_distinct(list(one) || list(other))) = count(*) AS closed,
       min(x1) AS min_x, min(y1) AS min_y, max(x2) AS max_x, max(y2) AS max_y
FROM segments JOIN (SELECT level, one, min(label) AS label FROM reached GROUP BY level, one) USING (level, one)
GROUP BY level, label
