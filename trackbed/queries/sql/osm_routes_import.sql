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
), first_copies AS (
    SELECT *, (e ->> 'id')::BIGINT AS relcislo, e ->> '$.tags.ref' AS ref, e ->> '$.tags.name' AS nazevtrasy
    FROM elements
    WHERE request = 'route' AND (e ->> 'type') = 'relation'
    QUALIFY row_number() OVER (PARTITION BY relcislo ORDER BY fetched_at, response_id, pos) = 1
), added AS (
    SELECT *, CASE WHEN contains(ref, ' ') THEN regexp_extract(replace(ref, ' ', ''), '^0*([0-9]+)$', 1)
        ELSE nullif(ref, '-') END AS id
    FROM first_copies
    SEMI JOIN listed USING (relcislo)
    WHERE relcislo NOT IN (SELECT relcislo FROM osm_data_index)
        AND (e ->> '$.tags.abandoned') IS DISTINCT FROM 'yes'
        AND length(nazevtrasy) <= 200
        AND (id IS NULL OR length(id) <= 6 AND NOT (id = '' AND contains(ref, ' ')))
)
SELECT relcislo, id, nazevtrasy, false AS is_new FROM osm_data_index
UNION ALL
SELECT relcislo, id, nazevtrasy, true FROM added
