"""DuckDB SQL equivalents of the web plans."""

from tidegauge.plans.metrics_sql import WEB_SERVER_STATUS

_LOG_TIME = r"""
    CASE WHEN regexp_full_match(line.time, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}')
    THEN try_strptime(line.time, '%d/%b/%Y:%H:%M:%S %z') END"""


def _build_parsed_lines_sql(topic: str, pattern: str, group_names: str) -> str:
    """Build a subquery for matching records with valid timestamps; ``line`` holds the captures."""
    return f"""(
    SELECT *, {_LOG_TIME} AS logged_at
    FROM (SELECT *, regexp_extract(raw_line, '^{pattern}$', {group_names.split()}) AS line
        FROM topic_records WHERE topic = '{topic}')
    WHERE logged_at IS NOT NULL)"""


_COMBINED_FORMAT = (
    r'(\S+) \S+ \S+ \[([^\]]+)\] "(\S+)\s+(\S+)\s+(\S+)" (\d{3}) (\d+) "([^"]*)" "([^"]*)".*',
    "client time method uri protocol status size referer agent",
)
_SITE_FORMAT = (
    r'(.*?) - - \[(.*?)\] "(.*?) (.*?) (.*?)" (.*?) (.*?) "-" "(.*?)"',
    "ip time method path protocol status size agent",
)
_COMMON_FORMAT = (
    r'(.*?) - (.*?) \[(.*?)\] "(.*?) (.*?) HTTP/(.*?)" (.*?) (.*?)',
    "ip account time method path version status size",
)
_NUMERIC_RANGE_CHECK = r"""regexp_full_match(line.status || ' ' || line.size, '\d+ \d+')
    AND greatest(try_cast(line.status AS DOUBLE), try_cast(line.size AS DOUBLE)) <="""

COMBINED_PROXY_LINES = _build_parsed_lines_sql("proxy_access", *_COMBINED_FORMAT)

STREAM_ACCESS_LOGS = f"""
SELECT record_id, logged_at AS access_time, line.client, line.method, line.uri, line.protocol,
    line.status::INTEGER AS status, line.size::DOUBLE AS size, line.agent
FROM {_build_parsed_lines_sql("site_access", *_COMBINED_FORMAT)}
"""

STREAM_TOPIC_LOGS = f"""
SELECT record_id, logged_at AS event_time, date_trunc('millisecond', received_at) AS received_at,
    line.ip, line.method, line.path, line.protocol, line.agent AS user_agent,
    try_cast(line.status AS BIGINT) AS status, try_cast(line.size AS BIGINT) AS size
FROM {_build_parsed_lines_sql("site_access", *_SITE_FORMAT)} WHERE {_NUMERIC_RANGE_CHECK} 4294967295
"""

FAN_OUT_COMMON_LOGS = f"""
SELECT 'raw' AS sink, record_id, received_at AS ts, shipper, raw_line AS message
FROM topic_records WHERE topic = 'common_access'
UNION ALL BY NAME
SELECT 'parsed' AS sink, record_id, logged_at AS ts, line.ip AS ip_address,
    line.account AS user_name, line.method AS http_method, line.path AS request_path,
    line.version AS http_version, try_cast(line.status AS INTEGER) AS status_code,
    try_cast(line.size AS INTEGER) AS response_size
FROM {_build_parsed_lines_sql("common_access", *_COMMON_FORMAT)} WHERE {_NUMERIC_RANGE_CHECK} 2147483647
"""

_REQUESTS_WITH_HOST = rf"""
SELECT shipper AS host, logged_at AS access_time, line.client,
    regexp_extract(line.agent, ' \((.*?); ', 1) AS ua_platform, line.referer, line.method,
    nullif(regexp_extract(line.uri, '/[a-zA-Z]+'), '') AS endpoint,
    CASE WHEN endpoint IS NOT NULL THEN regexp_extract(line.uri, '/[a-zA-Z]+/?(.*)', 1) END
        AS trace_id,
    line.protocol, line.status::INTEGER AS status, line.size::DOUBLE AS size, line.agent
FROM {_build_parsed_lines_sql("proxy_access", *_COMBINED_FORMAT)} WHERE line.agent LIKE '% (%; %'
"""

PROXY_REQUESTS = f"SELECT * EXCLUDE (host) FROM ({_REQUESTS_WITH_HOST})"

_SERVER_LINES = r"""(
    SELECT record_id, shipper, date_trunc('millisecond', logged_at) AT TIME ZONE 'UTC' AS ts,
        line ->> 'trace_id' AS trace_id,
        try_cast(line ->> 'payload_size' AS DOUBLE) AS payload_size,
        try_cast(line ->> 'delay' AS DOUBLE) AS delay
    FROM (SELECT *, try_cast(raw_line AS JSON) AS line,
            try_cast(regexp_extract(line ->> 'timestamp',
                '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?$') AS TIMESTAMP) AS logged_at
        FROM topic_records WHERE topic = 'app_server')
    WHERE logged_at IS NOT NULL
        AND list_has_all(['VARCHAR', 'NULL'], json_type(line, ['$.trace_id']))
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
            json_type(line, ['$.delay', '$.payload_size']))
)"""

LOAD_SERVER_LOGS = f"SELECT * EXCLUDE (shipper) FROM {_SERVER_LINES}"

WEB_RECENT_REQUESTS = (
    f"{PROXY_REQUESTS} ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11 LIMIT 50"
)

WEB_PLATFORM_SHARE = f"""
SELECT ua_platform, count(*) AS requests, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({PROXY_REQUESTS}) GROUP BY 1
"""

WEB_SLOW_TRACES = f"""
SELECT trace_id, max(delay) AS delay FROM {_SERVER_LINES}
WHERE trace_id IS NOT NULL AND delay IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

SLOW_REQUEST_DETAILS = rf"""
SELECT trace_id, delay, payload_size, access_time, client, ua_platform, method, status, size
FROM ({PROXY_REQUESTS}) JOIN {_SERVER_LINES} USING (trace_id)
WHERE list_contains(regexp_extract_all(trace_id, '[\p{{L}}\p{{Nd}}]+'), 'amber')
ORDER BY 2 DESC, 1, 3, 4, 5, 6, 7, 8, 9 LIMIT 10
"""

OBSERVATIONS_TO_HISTOGRAM = f"""
WITH observed AS (
    SELECT shipper, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS step, delay
    FROM {_SERVER_LINES} WHERE delay IS NOT NULL
),
added AS (
    SELECT shipper, step, 'query_latency_bucket' AS metric, le, (delay <= le)::DOUBLE AS amount
    FROM (SELECT *, unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5,
        10, 'inf'::DOUBLE]) AS le FROM observed)
    UNION ALL SELECT shipper, step, 'query_latency_count', NULL, 1 FROM observed
    UNION ALL SELECT shipper, step, 'query_latency_sum', NULL, delay FROM observed
)
SELECT shipper, step, metric, le,
    sum(sum(amount)) OVER (PARTITION BY shipper, metric, le ORDER BY step) AS val
FROM added GROUP BY shipper, step, metric, le
"""

WEB_METRICS_WITH_LOGS = f"""
SELECT host, minute, count(access_time) AS requests, count(delay) AS timed_requests,
    avg(delay) AS avg_delay,
    sum(val) FILTER (metric = 'nginx_connections_active') AS active_connections,
    sum(val) FILTER (metric = 'nginx_http_requests_total') AS requests_per_sec
FROM (
    SELECT host, date_trunc('minute', access_time) AS minute, access_time, delay
    FROM ({_REQUESTS_WITH_HOST}) LEFT JOIN (
        SELECT trace_id, avg(delay) AS delay FROM {_SERVER_LINES} GROUP BY 1) USING (trace_id)
    UNION ALL BY NAME
    SELECT regexp_replace(nullif(regexp_extract(label_text, '(?:^|,)instance=([^,]*)', 1), ''),
            ':[0-9]+$', '') AS host,
        step - INTERVAL 1 MINUTE AS minute, metric, val
    FROM ({WEB_SERVER_STATUS})
    WHERE metric IN ('nginx_connections_active', 'nginx_http_requests_total'))
GROUP BY 1, 2
"""
