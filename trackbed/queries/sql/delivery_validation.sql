WITH deliveries AS (
    SELECT DISTINCT ON (delivery_id) * FROM route_deliveries
), pieces AS (
    SELECT delivery_id, relcislo, unnest(geom) AS piece FROM deliveries
), points AS (
    SELECT delivery_id, relcislo, unnest(piece) AS p FROM pieces
), hits AS (
    SELECT delivery_id, 'null_key' AS rule, relcislo FROM deliveries WHERE relcislo IS NULL
    UNION ALL
    SELECT delivery_id, 'unknown_route', relcislo
    FROM deliveries ANTI JOIN osm_data_index USING (relcislo) WHERE relcislo IS NOT NULL
    UNION ALL
    SELECT delivery_id, 'no_geometry', relcislo FROM deliveries WHERE coalesce(len(geom), 0) = 0
    UNION ALL
    SELECT delivery_id, 'short_piece', relcislo FROM pieces WHERE coalesce(len(piece), 0) < 2
    UNION ALL
    SELECT delivery_id, 'bad_position', relcislo FROM points WHERE (isfinite(p.x) AND isfinite(p.y)) IS NOT TRUE
    UNION ALL
    SELECT delivery_id, 'no_height', relcislo FROM points WHERE p IS NOT NULL AND isfinite(p.z) IS NOT TRUE
)
SELECT delivery_id, rule, relcislo, count(*) AS n_hits FROM hits GROUP BY ALL
