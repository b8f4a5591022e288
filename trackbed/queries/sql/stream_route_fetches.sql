-- The batch join that the streams end up equal to.
WITH responses AS (
    SELECT *, epoch_us(fetched_at) AS micros,
           micros < max(epoch_us(fetched_at)) OVER (PARTITION BY download ORDER BY response_id) - 86400000000 AS late
    FROM (SELECT *, 1 AS download FROM osm_responses UNION ALL SELECT *, 2 FROM route_responses)
), elements AS (
    SELECT response_id, request, micros, late,
           unnest(json_extract(if(http_status = 200 AND json_valid(body), body, NULL), '$.elements[*]')) AS element
    FROM responses
), listings AS (
    SELECT DISTINCT response_id, micros, late, ref::BIGINT AS relcislo
    FROM (SELECT *, unnest(json_extract(element, '$.members[*].ref')) AS ref FROM elements WHERE request = 'catalogue')
), fetches AS (
    SELECT DISTINCT response_id, micros, late, (element ->> 'id')::BIGINT AS relcislo
    FROM elements
    WHERE request = 'route' AND (element ->> 'type') = 'relation' AND relcislo IS NOT NULL
)
SELECT coalesce(l.relcislo, f.relcislo) AS relcislo,
       coalesce(l.response_id, -1) AS listing_id,
       coalesce(f.response_id, -1) AS fetch_id,
       if(f.micros IS NULL, 'unanswered', if(l.micros IS NULL, 'unrequested', 'matched')) AS status,
       (f.micros - l.micros) // 1000000 AS wait_s,
       greatest(l.late, f.late) AS late
FROM listings l
FULL JOIN fetches f ON l.relcislo = f.relcislo AND f.micros BETWEEN l.micros AND l.micros + 7 * 86400000000
