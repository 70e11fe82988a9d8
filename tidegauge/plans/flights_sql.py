"""DuckDB reference queries for the flight plans."""

INGEST_STATE_VECTORS = """
WITH answers AS (SELECT try_cast(body AS JSON) AS answer FROM flight_polls),
vectors AS (
    SELECT to_timestamp((answer ->> 'time')::BIGINT) AS ts,
        unnest(json_extract(answer, '$.states[*]')) AS state
    FROM answers WHERE json_type(answer, '$.time') IN ('BIGINT', 'UBIGINT')
)
SELECT DISTINCT state ->> 0 AS icao24, ts, trunc((state ->> 3)::DOUBLE)::BIGINT AS time_position,
    (state ->> 5)::DOUBLE AS longitude, (state ->> 6)::DOUBLE AS latitude,
    (state ->> 9)::DOUBLE AS velocity, (state ->> 7)::DOUBLE AS baro_altitude,
    (state ->> 13)::DOUBLE AS geo_altitude
FROM vectors
WHERE json_array_length(state) >= 17 AND json_type(state, '$[0]') = 'VARCHAR'
    AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
        json_type(state, ['$[3]', '$[5]', '$[6]', '$[7]', '$[9]', '$[13]']))
"""

FLIGHT_AIRCRAFT = f"""
SELECT icao24, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS states
FROM ({INGEST_STATE_VECTORS}) GROUP BY 1
"""

_RANKED_STATES_CTE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY ts DESC, time_position DESC,
        longitude DESC, latitude DESC, velocity DESC, baro_altitude DESC, geo_altitude DESC)
        AS place
    FROM ({INGEST_STATE_VECTORS})
)"""

FLIGHT_LATEST = f"""{_RANKED_STATES_CTE}
SELECT icao24, max(ts) AS last_ts,
    arg_min(ts, place) FILTER (longitude + latitude IS NOT NULL) AS position_ts,
    arg_min(longitude, place) FILTER (longitude + latitude IS NOT NULL) AS longitude,
    arg_min(latitude, place) FILTER (longitude + latitude IS NOT NULL) AS latitude,
    arg_min(velocity, place) AS velocity, arg_min(baro_altitude, place) AS baro_altitude
FROM ranked GROUP BY 1
"""

FLIGHT_TRACK = f"""{_RANKED_STATES_CTE},
strips AS (
    SELECT *, least(floor((longitude + 180) / 360 * 262144), 262143)::BIGINT AS x,
        least(floor((latitude + 90) / 180 * 131072), 131071)::BIGINT AS y
    FROM ranked WHERE place <= 500
),
codes AS (
    SELECT *, list_sum(list_transform(range(18), lambda i:
        (((x >> i) & 1) << (2 * i)) + (((y >> i) & 1) << (2 * i + 1))))::BIGINT AS code
    FROM strips
)
SELECT icao24, place::INTEGER AS place, ts, longitude, latitude, velocity, baro_altitude,
    geo_altitude,
    CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN array_to_string(
        list_transform(range(6, -1, -1), lambda i:
            '0123456789bcdefghjkmnpqrstuvwxyz'[((code >> (5 * i)) & 31) + 1]), '') END AS geohash
FROM codes
"""

TRACKED_FLIGHTS = f"""
WITH picked AS (
    SELECT departure_airport, icao24, max(first_seen) AS first_seen FROM flight_departures
    WHERE departure_airport IS NOT NULL AND first_seen
        BETWEEN epoch(TIMESTAMP '2025-03-10 11:30:00') AND epoch(TIMESTAMP '2025-03-10 12:00:00')
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY departure_airport
        ORDER BY max(first_seen) DESC, icao24) <= 10
)
SELECT departure_airport, first_seen, states.*
FROM picked JOIN ({INGEST_STATE_VECTORS}) AS states USING (icao24)
WHERE ts >= TIMESTAMPTZ '2025-03-10 12:00:00+00'
"""
