SELECT a.id, a.name,
    min(b.id) FILTER (a.name = b.name) AS name_rival_id,
    min(b.id) FILTER (sqrt((a.geom.x - b.geom.x) ^ 2 + (a.geom.y - b.geom.y) ^ 2) <= 0.001) AS near_rival_id
FROM all_stations AS a
JOIN all_stations AS b ON b.id < a.id
GROUP BY a.id, a.name
HAVING coalesce(name_rival_id, near_rival_id) IS NOT NULL
