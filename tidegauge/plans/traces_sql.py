"""DuckDB reference queries for the trace plans."""

from tidegauge.plans.edge_sql import INGEST_EDGE_EVENTS
from tidegauge.plans.model_calls_sql import LLM_RECENT_CALLS

_IS_ERROR = "span_status_code IN ('STATUS_CODE_ERROR', 'Error')"

TRACE_SERVICES_OPERATIONS = """
SELECT 'operations' AS listing, service_name, span_name, span_kind FROM spans
WHERE service_name IS NOT NULL AND span_name IS NOT NULL
UNION
SELECT 'services', service_name, NULL, NULL FROM spans WHERE service_name IS NOT NULL
"""

LATENCY_SKETCH_STATE = """
WITH candidates AS (
    SELECT service_name, level::INTEGER AS level, count(*) AS n,
        ceil(ceil(ln(nullif(duration_nano, 0)) / ln(1.01::DOUBLE / 0.99)) / 2 ** level)::INTEGER
            AS bucket
    FROM (SELECT *, unnest(range(8)) AS level FROM spans WHERE duration_nano >= 0) GROUP BY ALL
),
fitting AS (
    SELECT * FROM candidates QUALIFY count(bucket) OVER (PARTITION BY service_name, level) <= 128
)
SELECT service_name, bucket, level, n FROM fitting
QUALIFY level = min(level) OVER (PARTITION BY service_name)
"""

SPAN_OVERVIEW = f"""
SELECT count(*) AS spans, count(*) FILTER ({_IS_ERROR}) AS errors,
    count(DISTINCT trace_id) AS traces, avg(duration_nano) / 1e6 AS avg_ms
FROM spans
"""

SPAN_VOLUME = f"""
SELECT 'spans' AS measure, time_bucket(INTERVAL 30 SECOND, ts) AS time_window, count(*) AS n
FROM spans GROUP BY ALL
UNION ALL
SELECT 'errors', date_trunc('minute', ts), count(*) FROM spans WHERE {_IS_ERROR} GROUP BY ALL
"""

TOP_OPERATIONS = """
SELECT span_name, service_name, span_kind, count(*) AS spans, avg(duration_nano) / 1e6 AS avg_ms,
    max(duration_nano) / 1e6 AS max_ms
FROM spans GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2, 3 LIMIT 30
"""

_LISTING_COLUMNS = (
    "trace_id, span_id, ts, span_name, service_name, span_kind, span_status_code"
)

LIST_SPANS = f"""
SELECT 'slowest' AS listing,
    (row_number() OVER (ORDER BY duration_nano DESC, {_LISTING_COLUMNS}))::INTEGER AS place,
    {_LISTING_COLUMNS}, duration_nano / 1e6 AS duration_ms
FROM spans QUALIFY place <= 30
UNION ALL
SELECT 'newest', (row_number() OVER (ORDER BY ts DESC, {_LISTING_COLUMNS}, duration_nano))::INTEGER AS place,
    {_LISTING_COLUMNS}, duration_nano / 1e6
FROM spans QUALIFY place <= 20
"""

TRACE_SEARCH = f"""
WITH found AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY coalesce(parent_span_id, '') <> '',
        ts, span_id, service_name NULLS FIRST, span_name NULLS FIRST) AS place
    FROM spans WHERE trace_id IN (
        SELECT trace_id FROM spans WHERE duration_nano >= 100000000
        GROUP BY 1 ORDER BY max(ts) DESC, 1 LIMIT 20)
)
SELECT trace_id, max(service_name) FILTER (place = 1) AS service_name,
    max(span_name) FILTER (place = 1) AS span_name, min(ts) AS started,
    (max(epoch_us(ts) + coalesce(duration_nano, 0) // 1000) - epoch_us(min(ts))) / 1000
        AS duration_ms,
    count(*) AS spans, count(*) FILTER ({_IS_ERROR}) AS errors,
    count(DISTINCT service_name) AS services
FROM found GROUP BY 1
"""

TRACE_WATERFALL = f"""
SELECT trace_id, span_id, coalesce(parent_span_id, '') AS parent_span_id, service_name, span_name,
    epoch_us(ts) // 1000 AS start_ms, duration_nano // 1000000 AS duration_ms,
    CASE WHEN {_IS_ERROR} THEN 2 ELSE 0 END AS status_code, span_events, request_model
FROM spans WHERE trace_id = (SELECT trace_id FROM spans ORDER BY ts DESC, trace_id LIMIT 1)
"""

TRACE_TREE_DEPTHS = """
WITH RECURSIVE links AS (
    SELECT trace_id, span_id, min(nullif(parent_span_id, '')) AS parent FROM spans GROUP BY 1, 2
),
trees AS (
    SELECT trace_id, span_id, 0 AS depth, span_id AS top_span_id, parent IS NOT NULL AS orphaned
    FROM links WHERE NOT EXISTS (
        SELECT 1 FROM links AS up WHERE up.trace_id = links.trace_id AND up.span_id = links.parent)
    UNION ALL
    SELECT links.trace_id, links.span_id, depth + 1, top_span_id, orphaned
    FROM trees JOIN links ON links.trace_id = trees.trace_id AND links.parent = trees.span_id
)
SELECT trace_id, span_id, depth, top_span_id, orphaned
FROM links LEFT JOIN trees USING (trace_id, span_id)
"""

OPEN_TRACES_WITH_LOGS = f"""
WITH linked AS (
    SELECT trace_id FROM ({LIST_SPANS}) UNION SELECT trace_id FROM ({LLM_RECENT_CALLS})
), entries AS (
    SELECT trace_id, 'span' AS kind, span_id, ts, parent_span_id, service_name, span_name,
        duration_nano
    FROM spans
    UNION ALL BY NAME
    SELECT trace_id, 'log' AS kind, span_id, ts, body FROM log_records
)
SELECT *, epoch_us(ts) - epoch_us(min(ts) FILTER (kind = 'span') OVER (PARTITION BY trace_id))
    AS offset_us
FROM entries WHERE trace_id IN (FROM linked)
"""

SERVICE_ROLLING_HEALTH = f"""
SELECT service_name, make_timestamptz((epoch_us(ts) // 30000000 - back) * 30000000) AS slot,
    count(*) AS span_count, count(*) FILTER ({_IS_ERROR}) AS error_spans,
    100 * error_spans / span_count AS error_rate_pct, min(duration_nano) / 1e6 AS min_ms,
    max(duration_nano) / 1e6 AS max_ms, avg(duration_nano) / 1e6 AS avg_ms
FROM (SELECT *, unnest(range(2880)) AS back FROM spans) GROUP BY 1, 2
"""

_PERCENTILES = """count(ms) AS n, quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms"""
_GRAIN = "CASE grouping(group_name) WHEN 0 THEN 'group' ELSE 'total' END AS grain"

EXACT_LATENCY_PERCENTILES = f"""
SELECT 'edge' AS source, {_GRAIN}, group_name, {_PERCENTILES}
FROM (SELECT path_group AS group_name, latency_ms AS ms FROM ({INGEST_EDGE_EVENTS}))
GROUP BY ROLLUP (group_name)
UNION ALL
SELECT 'span', {_GRAIN}, group_name, {_PERCENTILES}
FROM (SELECT service_name AS group_name, duration_nano / 1e6 AS ms FROM spans)
GROUP BY ROLLUP (group_name)
"""
