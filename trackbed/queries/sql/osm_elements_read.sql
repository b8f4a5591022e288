WITH bodies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.elements') = 'ARRAY' THEN json_extract(body, '$.elements[*]') END
    END AS entries
    FROM osm_responses
), elements AS (
    SELECT response_id, fetched_at, request, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS e
    FROM bodies
)
SELECT response_id, pos, e ->> 'type' AS element_type, (e ->> 'id')::BIGINT AS element_id,
    (e ->> 'lon')::DOUBLE AS x, (e ->> 'lat')::DOUBLE AS y,
    e ->> '$.tags.railway' AS railway, e ->> '$.tags.name' AS name,
    coalesce(len(json_keys(e, '$.tags')), 0)::INT AS n_tags,
    coalesce(json_array_length(e, '$.geometry'), 0)::INT AS n_points,
    coalesce(json_array_length(e, '$.members'), 0)::INT AS n_members
FROM elements
