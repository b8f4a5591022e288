WITH RECURSIVE points AS (
    SELECT id, unnest(geom, recursive := true) FROM osm_ways
), links AS (
    SELECT DISTINCT p.id AS a, q.id AS b FROM points AS p JOIN points AS q USING (x, y)
), reached AS (
    SELECT id, id AS other FROM osm_ways
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
)
SELECT id AS way_id, min(other) AS component_id, count(*) AS component_ways FROM reached GROUP BY id
