"""DuckDB reference queries for the rollup plans, computed from raw rows in a single batch."""

from tidegauge.plans.web_sql import PROXY_REQUESTS

_SIZE_AGGREGATES = """min(size) AS min_size, max(size) AS max_size, avg(size) AS avg_size,
    (count(*) FILTER (size > 550))::DOUBLE AS high_size_count"""

# Omits the sink's ``update_at`` column, which depends on processing time.
ACCESS_STATS_BY_MINUTE = f"""
SELECT status, date_trunc('minute', access_time) AS time_window, count(*) AS total_logs, {_SIZE_AGGREGATES}
FROM ({PROXY_REQUESTS}) GROUP BY 1, 2
"""

DOWNSAMPLE_ACCESS_STATS = f"""
SELECT status, date_trunc('hour', access_time) AS hour, count(*) AS total_logs,
    count(DISTINCT date_trunc('minute', access_time)) AS minutes, {_SIZE_AGGREGATES}
FROM ({PROXY_REQUESTS}) GROUP BY 1, 2
"""

_MINUTE_WINDOW = "date_trunc('minute', ts) AS time_window"
_HALF_MINUTE_WINDOW = "time_bucket(INTERVAL 30 SECOND, ts) AS time_window"
_ON_TIME_CALLS = (
    "spans WHERE gen_ai_system IS NOT NULL AND received_at <= ts + INTERVAL 24 HOUR"
)

FLOW_TOKEN_USAGE = f"""
SELECT request_model AS model, {_MINUTE_WINDOW}, count(request_model) AS request_count,
    sum(input_tokens)::DOUBLE AS total_input_tokens,
    sum(output_tokens)::DOUBLE AS total_output_tokens
FROM {_ON_TIME_CALLS} GROUP BY 1, 2
"""

FLOW_MODEL_STATUS = f"""
SELECT request_model AS model, span_status_code AS span_status, {_MINUTE_WINDOW},
    count(request_model) AS request_count
FROM {_ON_TIME_CALLS} GROUP BY 1, 2, 3
"""

FLOW_OPERATION_THROUGHPUT = f"""
SELECT span_name, span_kind, {_HALF_MINUTE_WINDOW}, count(span_name) AS total_count
FROM spans WHERE received_at <= ts + INTERVAL 1 HOUR GROUP BY 1, 2, 3
"""

FLOW_GAME_EVENTS = f"""
WITH judged AS (
    SELECT *, {_MINUTE_WINDOW}, time_window + INTERVAL 61 MINUTE AS closes_at,
        max(ts) OVER (ORDER BY write_id) AS watermark, max(ts) OVER () AS last_watermark
    FROM game_events
), ranked AS (
    SELECT *, write_id = max(write_id) FILTER (watermark < closes_at) OVER (
        PARTITION BY event_type, platform, game_version, player_id, session_id, level_id, ts
    ) AS counts
    FROM judged
)
SELECT time_window, event_type, count(*) FILTER (counts) AS events,
    coalesce(sum(amount_usd) FILTER (counts AND event_type = 'iap_purchase'), 0) AS revenue_usd,
    count(*) FILTER (watermark >= closes_at) AS late_writes,
    bool_and(last_watermark >= closes_at) AS closed
FROM ranked GROUP BY 1, 2
"""

# The plans below estimate quantiles, so the queries return each group's sorted durations for validation.
_SORTED_DURATIONS = """list(duration_nano ORDER BY duration_nano) FILTER (duration_nano IS NOT NULL)
    AS sorted_values"""

DURATIONS_BY_MODEL = f"""
SELECT request_model AS model, {_MINUTE_WINDOW}, count(request_model) AS request_count, {_SORTED_DURATIONS}
FROM {_ON_TIME_CALLS} GROUP BY 1, 2
"""

DURATIONS_BY_ENDPOINT = f"""
SELECT span_name, {_HALF_MINUTE_WINDOW}, count(span_name) AS request_count, {_SORTED_DURATIONS}
FROM spans WHERE span_kind = 'SPAN_KIND_SERVER' AND received_at <= ts + INTERVAL 1 HOUR
GROUP BY 1, 2
"""

LATEST_SCOPE_DURATIONS = f"""
SELECT span_name, {_HALF_MINUTE_WINDOW}, {_SORTED_DURATIONS} FROM spans
WHERE scope_name = 'opentelemetry.instrumentation.django' AND received_at <= ts + INTERVAL 30 MINUTE
GROUP BY 1, 2 ORDER BY 2 DESC, 1 LIMIT 100
"""

HOURLY_DURATIONS_BY_ENDPOINT = f"""
SELECT span_name, date_trunc('hour', ts) AS hour, count(*) AS span_count,
    count(DISTINCT time_bucket(INTERVAL 30 SECOND, ts)) AS windows, {_SORTED_DURATIONS}
FROM spans WHERE span_kind = 'SPAN_KIND_SERVER' GROUP BY 1, 2
"""

DURATIONS_BY_REFRESH = f"""
WITH refreshes AS (
    SELECT DISTINCT time_bucket(INTERVAL 6 HOUR, received_at) + INTERVAL 6 HOUR AS refresh_at
    FROM spans
), timely AS (
    SELECT span_name, received_at, {_HALF_MINUTE_WINDOW}, span_kind = 'SPAN_KIND_SERVER' AS is_request,
        CASE WHEN is_request THEN spans.duration_nano END AS duration_nano
    FROM spans WHERE received_at <= ts + INTERVAL 1 HOUR
)
SELECT refresh_at, span_name, count(span_name) AS total_count,
    count(span_name) FILTER (is_request) AS request_count, count(DISTINCT time_window) AS windows,
    {_SORTED_DURATIONS}
FROM refreshes JOIN timely ON received_at < refresh_at AND time_window < refresh_at
    AND time_window >= refresh_at - INTERVAL 24 HOUR
GROUP BY 1, 2
"""
