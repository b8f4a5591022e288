WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.elements') = 'ARRAY' THEN json_extract(body, '$.elements[*]') END
    END AS entries
    FROM osm_responses
)
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, request, count(*) AS n_responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
    count(*) FILTER (http_status = 200 AND entries IS NULL) AS n_unreadable,
    coalesce(sum(len(entries)), 0)::BIGINT AS n_elements
FROM bodies
GROUP BY ALL
