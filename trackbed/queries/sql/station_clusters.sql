WITH RECURSIVE links AS (
    SELECT a.id AS a, b.id AS b
    FROM all_stations AS a
    JOIN all_stations AS b
        ON a.name = b.name OR sqrt((a.geom.x - b.geom.x) ^ 2 + (a.geom.y - b.geom.y) ^ 2) <= 0.001
), reached AS (
    SELECT id, id AS other FROM all_stations
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
