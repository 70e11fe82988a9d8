"""DuckDB reference queries for the edge plans."""

INGEST_EDGE_EVENTS = r"""
SELECT ts, coalesce(colo, 'DEV') AS colo, coalesce(country, 'XX') AS country, http_method,
    coalesce(nullif(array_to_string(list_transform(string_split(url_path, '/')[1:9], lambda piece:
        CASE WHEN regexp_full_match(piece, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN ':uuid'
            WHEN regexp_full_match(piece, '[0-9]+') THEN ':id'
            WHEN regexp_full_match(piece, '(?i)[0-9a-f]{16,}') THEN ':hex'
            ELSE piece END), '/'), ''), '/') AS path_group,
    http_status, latency_ms,
    CASE WHEN regexp_full_match(header, '\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN coalesce(try_cast(trunc(try_cast(header AS DECIMAL(38, 12))) AS BIGINT), 0)
        ELSE 0 END AS bytes_out,
    coalesce(ray_id, '') AS cf_ray, left(coalesce(user_agent, ''), 128) AS ua,
    left(url_path || url_query, 256) AS full_path
FROM (SELECT *, trim(content_length, ' ' || chr(9)) AS header FROM edge_requests)
"""

_EVENTS_CTE = f"WITH shaped AS ({INGEST_EDGE_EVENTS})"

EXPORT_LINE_PROTOCOL = rf"""{_EVENTS_CTE}
SELECT concat_ws(',', 'worker_events',
        'colo=' || regexp_replace(nullif(colo, ''), '([, =])', '\\\1', 'g'),
        'country=' || regexp_replace(nullif(country, ''), '([, =])', '\\\1', 'g'),
        'http_method=' || regexp_replace(nullif(http_method, ''), '([, =])', '\\\1', 'g'))
    || ' ' || concat_ws(',',
        'bytes_out=' || bytes_out || 'i',
        'cf_ray="' || regexp_replace(cf_ray, '(["\\])', '\\\1', 'g') || '"',
        'full_path="' || regexp_replace(full_path, '(["\\])', '\\\1', 'g') || '"',
        'http_status=' || http_status || 'i',
        'latency_ms=' || regexp_replace(latency_ms::VARCHAR, '\.0$', ''),
        'path_group="' || regexp_replace(path_group, '(["\\])', '\\\1', 'g') || '"',
        'ua="' || regexp_replace(ua, '(["\\])', '\\\1', 'g') || '"')
    || ' ' || epoch_ns(ts) AS line
FROM shaped
"""

EDGE_REQUESTS_OVER_TIME = f"""{_EVENTS_CTE}
SELECT date_trunc('minute', ts) AS minute, 'colo' AS dimension, colo AS member, count(*) AS requests
FROM shaped GROUP BY ALL
UNION ALL
SELECT date_trunc('minute', ts), 'country', country, count(*) FROM shaped GROUP BY ALL
"""

EDGE_ERROR_RATE = """
SELECT date_trunc('minute', ts) AS minute, count(*) AS total,
    count(*) FILTER (http_status >= 400) AS errors,
    ((20000 * errors + total) // (2 * total)) / 100 AS error_rate_pct
FROM edge_requests GROUP BY 1
"""

_MEAN_LATENCY = """floor((20 * sum(latency_ms::DECIMAL(24, 9)) + count(latency_ms))::DOUBLE
    / (2 * count(latency_ms))) / 10"""

EDGE_SLOWEST_ROUTES = f"""{_EVENTS_CTE}
SELECT path_group, count(*) AS requests, {_MEAN_LATENCY} AS avg_latency_ms,
    round(max(latency_ms)::DECIMAL(24, 9), 1)::DOUBLE AS max_latency_ms
FROM shaped GROUP BY 1 ORDER BY avg_latency_ms DESC NULLS LAST, path_group LIMIT 10
"""

EDGE_COUNTRIES = f"""{_EVENTS_CTE}
SELECT country, count(*) AS requests, {_MEAN_LATENCY} AS avg_latency_ms
FROM shaped GROUP BY 1 ORDER BY requests DESC, country LIMIT 20
"""

EDGE_COLOS = f"""{_EVENTS_CTE}
SELECT colo, count(*) AS requests, count(DISTINCT country) AS countries_served
FROM shaped GROUP BY 1
"""

EDGE_RECENT_ERRORS = f"""{_EVENTS_CTE}
SELECT ts, http_status, colo, country, http_method, full_path, latency_ms, cf_ray
FROM shaped WHERE http_status >= 400 AND ts > TIMESTAMPTZ '2025-03-10 23:45:00+00'
ORDER BY ts DESC, cf_ray, http_status, colo, country, http_method, full_path, latency_ms LIMIT 50
"""

# The remaining plans use approximate percentiles, checked against each group's sorted latencies.
_LATENCIES = "list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS sorted_values"

OVERALL_LATENCIES = f"""{_EVENTS_CTE}
SELECT count(*) AS requests, count(DISTINCT colo) AS colos, {_LATENCIES},
    ((20000 * count(*) FILTER (http_status >= 400) + requests) // (2 * greatest(requests, 1))) / 100
        AS error_rate_pct
FROM shaped
"""

LATENCIES_BY_ROUTE = f"""{_EVENTS_CTE}
SELECT path_group, count(*) AS requests, {_LATENCIES} FROM shaped GROUP BY 1
"""

LATENCIES_BY_ROUTE_AND_MINUTE = f"""{_EVENTS_CTE}
SELECT date_trunc('minute', ts) AS minute, path_group, {_LATENCIES} FROM shaped GROUP BY 1, 2
"""

RECENT_LATENCIES_BY_COLO_AND_ROUTE = f"""{_EVENTS_CTE}
SELECT colo, path_group, count(*) AS requests, count(*) FILTER (http_status >= 400) AS errors,
    {_LATENCIES}
FROM shaped
WHERE ts > TIMESTAMPTZ '2025-03-10 23:55:00+00' AND regexp_full_match(colo, '[A-Z]{{3,4}}')
GROUP BY 1, 2
"""
