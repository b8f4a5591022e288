WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.elements') = 'ARRAY' THEN json_extract(body, '$.elements[*]') END
    END AS entries
    FROM osm_responses
), elements AS (
    SELECT response_id, fetched_at, request, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS e
    FROM bodies
), listed AS (
    SELECT unnest(json_extract(e, '$.members[*].ref'))::BIGINT AS relcislo FROM elements WHERE request = 'catalogue'
), mentions AS (
    SELECT 'catalogue' AS source, relcislo FROM listed
    UNION ALL
    SELECT 'delivery', relcislo FROM route_deliveries GROUP BY delivery_id, relcislo
), relations AS (
    SELECT (e ->> 'id')::BIGINT AS id FROM elements WHERE request = 'route' AND (e ->> 'type') = 'relation'
)
SELECT source, relcislo, count(*) AS n, EXISTS (FROM relations WHERE id = relcislo) AS fetched
FROM mentions
ANTI JOIN osm_data_index USING (relcislo)
WHERE relcislo IS NOT NULL
GROUP BY source, relcislo
