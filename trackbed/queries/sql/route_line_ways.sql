WITH vertices AS (
    SELECT relcislo, (generate_subscripts(geom, 1) - 1)::INT AS idx, unnest(geom, recursive := true)
    FROM processed_routes_line
), on_sphere AS (
    -- The inverse Krovak projection, with its derived constants written out.
    SELECT relcislo, idx, radians(30 + 17 / 60 + 17.30311 / 3600) AS axis, sin(radians(78.5)) AS n,
        atan2(-x, -y) / n AS d,
        2 * atan((1298039.0046228222 / sqrt(x * x + y * y)) ^ (1 / n) * tan(radians(84.25))) - pi() / 2 AS t,
        asin(cos(axis) * sin(t) - sin(axis) * cos(t) * cos(d)) AS u
    FROM vertices
), on_bessel AS (
    SELECT relcislo, idx, sqrt(1 - (1 - 1 / 299.1528128) ^ 2) AS e,
        radians(24 + 50 / 60) - asin(cos(t) * sin(d) / cos(u)) / 1.0005974983716484 AS lon,
        (atanh(sin(u)) - ln(1.0034191639671806)) / 1.0005974983716484 AS isometric
    FROM on_sphere
), latitudes AS (
    SELECT *, list_reduce(range(8)::DOUBLE[], lambda s, step: tanh(isometric + e * atanh(e * s))) AS sine
    FROM on_bessel
), geocentric AS (
    SELECT relcislo, idx, 1.00000356 * 6377397.155 / sqrt(1 - (e * sine) ^ 2) AS normal,
        normal * sqrt(1 - sine ^ 2) * cos(lon) AS x, normal * sqrt(1 - sine ^ 2) * sin(lon) AS y,
        normal * (1 - e ^ 2) * sine AS z
    FROM latitudes
), shifted AS (
    SELECT relcislo, idx, 1 - (1 - 1 / 298.257223563) ^ 2 AS e2,
        570.8 + x + radians(1.587 * z - 5.261 * y) / 3600 AS gx,
        85.7 + y + radians(5.261 * x - 4.998 * z) / 3600 AS gy,
        462.8 + z + radians(4.998 * y - 1.587 * x) / 3600 AS gz
    FROM geocentric
), points AS (
    SELECT relcislo, idx, degrees(atan2(gy, gx)) AS x,
        degrees(list_reduce(range(8)::DOUBLE[], lambda lat, step:
            atan2(gz + e2 * 6378137 * sin(lat) / sqrt(1 - e2 * sin(lat) ^ 2), sqrt(gx * gx + gy * gy)))) AS y
    FROM shifted
), segments AS (
    SELECT id, maxspeed, unnest(geom[:-2]) AS a, unnest(geom[2:]) AS b FROM osm_ways WHERE maxspeed IS NOT NULL
), distances AS (
    SELECT relcislo, idx, id, maxspeed, b.x - a.x AS dx, b.y - a.y AS dy,
        least(greatest(((x - a.x) * dx + (y - a.y) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along,
        sqrt((x - a.x - along * dx) ^ 2 + (y - a.y - along * dy) ^ 2) AS dist
    FROM points, segments
), nearest AS (
    SELECT relcislo, idx, min({id: id, maxspeed: maxspeed}) AS way
    FROM (FROM distances QUALIFY dist <= min(dist) OVER (PARTITION BY relcislo, idx) + 1e-12)
    GROUP BY ALL
), despiked AS (
    SELECT relcislo, idx,
        if(lag(way.maxspeed) OVER route = lead(way.maxspeed) OVER route AND lag(way.maxspeed) OVER route <> way.maxspeed,
            lag(way) OVER route, way) AS kept
    FROM nearest
    WINDOW route AS (PARTITION BY relcislo ORDER BY idx)
), runs AS (
    SELECT *, idx - row_number() OVER (PARTITION BY relcislo, kept.maxspeed ORDER BY idx) AS run FROM despiked
)
SELECT relcislo, min(idx) AS start_order, max(idx) AS end_order, kept.id AS way_id, kept.maxspeed AS maxspeed
FROM runs
GROUP BY relcislo, run, kept
