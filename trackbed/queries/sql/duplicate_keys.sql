WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.elements') = 'ARRAY' THEN json_extract(body, '$.elements[*]') END
    END AS entries
    FROM osm_responses
), elements AS (
    SELECT response_id, fetched_at, request, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS e
    FROM bodies
), records AS (
    SELECT e ->> 'type' AS source, (e ->> 'id')::BIGINT AS key_id, fetched_at AS seen
    FROM elements
    WHERE source IN ('node', 'way', 'relation')
    UNION ALL
    SELECT 'delivery', relcislo, sent_at FROM route_deliveries GROUP BY delivery_id, relcislo, sent_at
)
SELECT source, key_id, count(*) AS n,
    make_timestamp(epoch_us(min(seen))) AS first_seen, make_timestamp(epoch_us(max(seen))) AS last_seen
FROM records
WHERE key_id IS NOT NULL
GROUP BY source, key_id
HAVING n > 1
