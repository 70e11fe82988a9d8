"""DuckDB reference queries for the metric plans."""

_WRITES_CTE = """
WITH writes AS (
    SELECT sample_id, metric, ts, val, map_from_entries(label_set) AS labels,
        coalesce(array_to_string(list_transform(list_sort(label_set),
            lambda pair: pair.label_name || '=' || pair.label_value), ','), '') AS label_text
    FROM metric_samples
),
in_force AS (
    SELECT * FROM writes
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY metric, label_text, ts)
),
samples AS (SELECT *, epoch_us(ts) AS micros FROM in_force WHERE isfinite(val))"""

UPSERT_METRIC_SAMPLES = (
    f"{_WRITES_CTE} SELECT metric, label_text, ts, sample_id, val FROM in_force"
)

RELABEL_AND_FORWARD_METRICS = f"""{_WRITES_CTE},
kept AS (SELECT * FROM writes WHERE labels['env'] IS DISTINCT FROM 'dev')
SELECT 'remote_write' AS route, sample_id, metric, label_text, ts, val FROM kept
UNION ALL
SELECT 'otlp', sample_id, 'otel_' || metric, label_text, ts, val FROM kept
"""

VEHICLE_GAUGES = """
WITH charge AS (
    SELECT snapshot_id, vehicle_id, ts, charge_state.* EXCLUDE (charging_state, battery_heater_on)
    FROM vehicle_snapshots
),
drive AS (
    SELECT snapshot_id, vehicle_id, ts, drive_state.* EXCLUDE (shift_state) FROM vehicle_snapshots
),
readings AS (
    SELECT 'ChargeState_' AS prefix, *
    FROM (UNPIVOT charge ON COLUMNS(* EXCLUDE (snapshot_id, vehicle_id, ts)))
    UNION ALL
    SELECT 'DriveState_', * FROM (UNPIVOT drive ON COLUMNS(* EXCLUDE (snapshot_id, vehicle_id, ts)))
)
SELECT prefix || name AS metric, vehicle_id, ts, arg_max(value, snapshot_id) AS val
FROM readings GROUP BY 1, 2, 3
"""

SELECT_SERIES = f"""{_WRITES_CTE}
SELECT label_text, ts, val FROM in_force
WHERE metric = 'node_cpu_seconds_total' AND labels['job'] = 'node'
    AND labels['mode'] IS DISTINCT FROM 'idle' AND coalesce(labels['env'], 'prod') = 'prod'
    AND ts BETWEEN TIMESTAMPTZ '2025-03-09 00:00:00+00' AND TIMESTAMPTZ '2025-03-10 23:55:00+00'
"""

METRIC_RECENT_SAMPLES = f"""{_WRITES_CTE}
SELECT metric, label_text, ts, val FROM in_force
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts DESC, sample_id DESC) <= 15
"""

METRIC_LABEL_VALUES = """
WITH distinct_series AS (SELECT DISTINCT metric, list_sort(label_set) AS pairs FROM metric_samples)
SELECT metric, pair.label_name, pair.label_value, count(*) AS series_count
FROM (SELECT metric, unnest(pairs) AS pair FROM distinct_series) GROUP BY ALL
UNION ALL
SELECT metric, NULL, NULL, 1 FROM distinct_series WHERE len(pairs) = 0
"""

REDUCE_SERIES = f"""{_WRITES_CTE}
SELECT metric, label_text, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_min(val, ts) AS first_val, arg_max(val, ts) AS last_val, min(val) AS min_val,
    max(val) AS max_val, avg(val) AS mean_val, sum(val) AS sum_val
FROM samples GROUP BY 1, 2
"""


def _windows_cte(condition: str, window_seconds: int) -> str:
    """Build the ``windowed`` CTE: a row per sample and sliding window, with the previous sample."""
    return f"""{_WRITES_CTE},
spread AS (
    SELECT *, unnest(range((micros + 59999999) // 60000000 * 60000000,
        micros + {window_seconds}000000, 60000000)) AS step_micros
    FROM samples WHERE {condition}
),
windowed AS (
    SELECT *, to_timestamp(step_micros // 1000000) AS step, lag(val) OVER w AS previous_val,
        lag(micros) OVER w AS previous_micros, lead(micros) OVER w IS NULL AS is_newest
    FROM spread WINDOW w AS (PARTITION BY metric, label_text, step_micros ORDER BY ts)
)"""


def _rates_cte(condition: str, window_seconds: int) -> str:
    """Build the ``rates`` CTE: the per-second rate of each series at each evaluation step."""
    return f"""{_windows_cte(condition, window_seconds)},
summed AS (
    SELECT metric, label_text, step, any_value(labels) AS labels, count(*) - 1 AS intervals,
        arg_min(val, ts) AS first_val, max(micros) - min(micros) AS span,
        arg_max(val, ts) - first_val + coalesce(sum(previous_val) FILTER (val < previous_val), 0)
            AS delta,
        min(micros - step_micros) + {window_seconds}000000 AS head, min(step_micros - micros) AS tail
    FROM windowed GROUP BY 1, 2, 3 HAVING count(*) >= 2
),
rates AS (
    SELECT *, delta / span / {window_seconds} * (span
        + if(10 * tail * intervals >= 11 * span, span / intervals / 2, tail)
        + least(if(10 * head * intervals >= 11 * span, span / intervals / 2, head),
            CASE WHEN delta > 0 AND first_val >= 0 THEN span * first_val / delta END)) AS rate
    FROM summed
)"""


def _buckets_cte(metric_glob: str, window_seconds: int, group_expr: str) -> str:
    """Build the ``buckets`` CTE: rates summed by step, numeric upper bound and ``group_expr``."""
    return rf"""{_rates_cte(f"metric GLOB '{metric_glob}'", window_seconds)},
buckets AS (
    SELECT coalesce({group_expr}, '') AS member, step, labels['le']::DOUBLE AS le, sum(rate) AS rate
    FROM rates WHERE regexp_full_match(labels['le'], '\+Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    GROUP BY 1, 2, 3
)"""


def _quantiles_sql(
    metric_glob: str,
    window_seconds: int,
    group_expr: str,
    aliases: tuple[str, str, str],
) -> str:
    """Build a query for the histogram median and 95th percentile per step and group."""
    group_alias, p50_alias, p95_alias = aliases
    quantile_exprs = [
        f"""arg_min_null(CASE WHEN isinf(le) THEN lower_le ELSE coalesce(lower_le, 0)
            + (le - coalesce(lower_le, 0)) * ({q} * total - lower_peak) / (peak - lower_peak)
            END, le)
            FILTER (total > 0 AND peak >= {q} * total * (1 - 1e-9)) AS {alias}"""
        for alias, q in ((p50_alias, 0.5), (p95_alias, 0.95))
    ]
    return f"""{_buckets_cte(metric_glob, window_seconds, group_expr)},
raised AS (SELECT *, max(rate) OVER (PARTITION BY member, step ORDER BY le) AS peak FROM buckets),
linked AS (
    SELECT *, lag(le) OVER w AS lower_le, lag(peak, 1, 0) OVER w AS lower_peak,
        max(peak) FILTER (isinf(le)) OVER (PARTITION BY member, step) AS total
    FROM raised WINDOW w AS (PARTITION BY member, step ORDER BY le)
)
SELECT member AS {group_alias}, step, {", ".join(quantile_exprs)} FROM linked GROUP BY 1, 2"""


COUNTER_RATES = f"""{_rates_cte("regexp_matches(metric, '_(total|count|sum|bucket)$')", 300)}
SELECT metric, label_text, step, rate FROM rates
"""

LLM_REQUEST_RATE = f"""{_rates_cte("metric = 'gen_ai_client_operation_duration_seconds_count'", 300)}
SELECT coalesce(labels['gen_ai_request_model'], '') AS model, step, sum(rate) AS requests_per_sec
FROM rates GROUP BY 1, 2
"""

LLM_TOKEN_QUANTILES = _quantiles_sql(
    "gen_ai_client_token_usage_bucket",
    300,
    "labels['gen_ai_token_type']",
    ("token_type", "p50", "p95"),
)

GAME_FRAME_TIME_QUANTILES = _quantiles_sql(
    "game_frame_time_bucket",
    120,
    "labels['platform']",
    ("platform", "p50_ms", "p95_ms"),
)

ALL_HISTOGRAM_QUANTILES = _quantiles_sql(
    "*_bucket", 300, "metric[:-8]", ("histogram", "p50", "p95")
)

LLM_LATENCY_HEATMAP = f"""{_buckets_cte("gen_ai_client_operation_duration_seconds_bucket", 300, "''")},
own AS (SELECT *, rate - lag(rate, 1, 0) OVER (PARTITION BY step ORDER BY le) AS gain FROM buckets)
SELECT step, le, rate AS cumulative_rate, if(gain < 1e-9, 0, gain) AS bucket_rate FROM own
"""

GAME_CLIENT_GAUGES = f"""{_windows_cte("metric IN ('game_fps', 'game_memory', 'game_draw_calls')", 300)}
SELECT metric,
    coalesce(labels[if(metric = 'game_draw_calls', 'scene_name', 'platform')], '') AS member, step,
    count(*) AS series_count, avg(val) AS avg_value
FROM windowed WHERE is_newest GROUP BY 1, 2, 3
"""

WEB_SERVER_STATUS = f"""{_windows_cte("starts_with(metric, 'nginx_')", 300)}
SELECT metric, label_text, step, val FROM windowed
WHERE is_newest
    AND regexp_full_match(metric, 'nginx_(up|connections_(active|reading|waiting|writing))')
UNION ALL
SELECT metric, label_text, step,
    if(val < previous_val, val, val - previous_val) / ((micros - previous_micros) / 1e6)
FROM windowed
WHERE is_newest AND previous_micros IS NOT NULL
    AND regexp_full_match(metric, 'nginx_(connections_(accepted|handled)|http_requests_total)')
"""

_GRID_CTE = """grid AS (
    SELECT metric, label_text,
        unnest(generate_series(min(slot), max(slot), INTERVAL 30 SECOND)) AS slot
    FROM slots GROUP BY 1, 2
)"""

COUNTER_ACTIVITY = f"""{_WRITES_CTE},
covered AS (
    SELECT metric, val,
        CASE WHEN metric = 'http_server_response_count_total'
            THEN coalesce('status_code=' || labels['status_code'], '')
            ELSE label_text END AS label_text,
        unnest([time_bucket(INTERVAL 30 SECOND, ts),
            time_bucket(INTERVAL 30 SECOND, ts) - INTERVAL 30 SECOND]) AS slot
    FROM samples
    WHERE metric IN ('http_server_response_count_total', 'http_server_duration_milliseconds_count',
        'flower_task_runtime_seconds_count', 'flower_task_runtime_seconds_sum')
),
slots AS (
    SELECT metric, label_text, slot,
        (max(val) - min(val)) / if(ends_with(metric, '_count'), 60, 1) AS val
    FROM covered GROUP BY 1, 2, 3
),
{_GRID_CTE}
SELECT * FROM grid LEFT JOIN slots USING (metric, label_text, slot)
"""

GAUGE_LEVELS = f"""{_WRITES_CTE},
slots AS (
    SELECT metric, label_text, time_bucket(INTERVAL 30 SECOND, ts) AS slot, max(val) AS val
    FROM samples WHERE metric IN ('http_server_active_requests', 'db_client_connections_usage')
    GROUP BY 1, 2, 3
),
{_GRID_CTE}
SELECT grid.*, val FROM grid ASOF JOIN slots USING (metric, label_text, slot)
"""

TOP_ENDPOINTS = f"""{_WRITES_CTE}
SELECT labels['http_target'] AS http_target, labels['http_method'] AS http_method,
    labels['status_code'] AS status_code, max(val) AS total_count
FROM samples WHERE metric = 'http_server_response_count_total'
GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1, 2, 3 LIMIT 30
"""
