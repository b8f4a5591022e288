-- Remove each node in turn, and see what is still reached from each of its neighbours.
WITH RECURSIVE segments AS (
    SELECT id AS way_id, idx::INT - 1 AS idx, geom[idx] AS a, geom[idx + 1] AS b
    FROM (SELECT id, geom, unnest(range(1, len(geom))) AS idx FROM osm_ways)
    WHERE a <> b
), nodes AS MATERIALIZED (
    SELECT point, row_number() OVER () AS node FROM (SELECT a AS point FROM segments UNION SELECT b FROM segments)
), numbered AS MATERIALIZED (
    SELECT way_id, idx, p.node AS a, q.node AS b,
           min([way_id, idx]) OVER (PARTITION BY least(p.node, q.node), greatest(p.node, q.node)) AS edge
    FROM segments JOIN nodes p ON p.point = segments.a JOIN nodes q ON q.point = segments.b
), arcs AS MATERIALIZED (
    SELECT a AS tail, b AS head, edge FROM numbered UNION SELECT b, a, edge FROM numbered
), reached AS (
    SELECT tail AS removed, head AS start, head AS node FROM arcs
    UNION
    SELECT removed, start, head FROM reached JOIN arcs ON tail = node WHERE head <> removed
), on_one_cycle AS MATERIALIZED (
    SELECT one.edge, other.edge AS partner
    FROM reached
    JOIN arcs one ON one.tail = removed AND one.head = start
    JOIN arcs other ON other.tail = removed AND other.head = node
), labels AS (
    SELECT edge, edge AS label FROM on_one_cycle GROUP BY edge HAVING edge = min(partner)
    UNION
    SELECT partner, label FROM labels JOIN on_one_cycle USING (edge) WHERE label < partner
), blocks AS MATERIALIZED (
    SELECT edge, min(label) AS block, count(*) OVER (PARTITION BY min(label)) = 1 AS critical FROM labels GROUP BY edge
), sides AS (
    SELECT edge, min(size) AS smaller
    FROM arcs
    JOIN (SELECT removed AS tail, start AS head, count(*) AS size FROM reached GROUP BY ALL) USING (tail, head)
    GROUP BY edge
), joints AS MATERIALIZED (
    SELECT tail FROM arcs JOIN blocks USING (edge) GROUP BY tail HAVING count(DISTINCT block) > 1
)
SELECT way_id, idx, block[1] AS block_way, block[2]::INT AS block_idx, critical, if(critical, smaller, 0) AS cut_off,
       a IN (FROM joints) AS start_critical, b IN (FROM joints) AS end_critical
FROM numbered JOIN blocks USING (edge) JOIN sides USING (edge)
