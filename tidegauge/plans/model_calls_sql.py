"""DuckDB reference queries for the LLM plans. Costs are computed in units of 1e-8 USD."""

_CALLS_CTE = """
WITH model_calls AS (
    SELECT *, request_model AS model, date_trunc('minute', ts) AS minute,
        span_status_code IN ('STATUS_CODE_ERROR', 'Error') AS failed
    FROM spans WHERE gen_ai_system IS NOT NULL
)"""
_COST = "(15 * sum(model_calls.input_tokens) + 60 * sum(model_calls.output_tokens))"


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    adjusted_numerator = f"2 * {10**scale} * ({numerator}) + ({denominator})"
    return f"((({adjusted_numerator}) // nullif(2 * ({denominator}), 0)) / {10**scale})"


_TOTAL_TOKENS = "sum(input_tokens + output_tokens)"
_ELAPSED_SECONDS = "greatest(floor(epoch(max(ts))) - floor(epoch(min(ts))), 1)::BIGINT"
_ERROR_RATE = _rounded_ratio_sql("100 * count(*) FILTER (failed)", "count(*)", 1)

LLM_OVERVIEW = f"""{_CALLS_CTE}
SELECT count(*) AS calls, {_TOTAL_TOKENS}::BIGINT AS total_tokens,
    {_rounded_ratio_sql(_COST, "100000000", 4)} AS cost_usd,
    {_rounded_ratio_sql("100 * count(model) FILTER (failed)", "count(model)", 1)} AS error_rate_pct,
    {_rounded_ratio_sql(_TOTAL_TOKENS, _ELAPSED_SECONDS, 1)} AS tokens_per_sec
FROM model_calls
"""

LLM_USAGE_OVER_TIME = f"""{_CALLS_CTE}
SELECT minute, model, count(*) AS requests, sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens, avg(duration_nano) / 1e6 AS avg_ms
FROM model_calls GROUP BY 1, 2
"""

LLM_MODEL_COMPARISON = f"""{_CALLS_CTE}
SELECT model, count(*) AS requests, sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens,
    {_rounded_ratio_sql("sum(input_tokens)", "count(input_tokens)", 0)} AS avg_input,
    {_rounded_ratio_sql("sum(output_tokens)", "count(output_tokens)", 0)} AS avg_output,
    {_rounded_ratio_sql("sum(output_tokens)", "greatest(sum(input_tokens), 1)", 2)} AS output_input_ratio,
    {_rounded_ratio_sql(_COST, "100000000", 4)} AS cost_usd, count(*) FILTER (failed) AS errors,
    {_ERROR_RATE} AS error_rate_pct
FROM model_calls GROUP BY 1
"""

LLM_STATUS_TREND = f"""{_CALLS_CTE}
SELECT minute AS time_window, model, count(*) FILTER (NOT failed) AS successful,
    count(*) FILTER (failed) AS errors, 100 * errors / count(*) AS error_rate_pct
FROM model_calls WHERE model IS NOT NULL GROUP BY GROUPING SETS ((minute, model), (minute))
"""

LLM_ERROR_RATE = f"""{_CALLS_CTE}
SELECT model, count(*) AS requests, count(*) FILTER (failed) AS errors,
    {_ERROR_RATE} AS error_rate_pct
FROM model_calls WHERE model IS NOT NULL GROUP BY 1
"""

LLM_COST_OVER_TIME = f"""{_CALLS_CTE}
SELECT minute AS time_window, model,
    {_rounded_ratio_sql(_COST, "100000000 * greatest(count(model), 1)", 6)} AS cost_per_request,
    sum({_COST}) OVER (ORDER BY minute) / 1e8 AS cumulative_cost
FROM model_calls GROUP BY minute, model
"""

LLM_SINK_PANELS = f"""{_CALLS_CTE}
SELECT minute AS time_window, model,
    count(model) FILTER (NOT failed) AS successful, count(model) FILTER (failed) AS errors,
    {_COST} / 1e8 AS cost_usd,
    {_rounded_ratio_sql(_COST, "100000000 * greatest(count(model), 1)", 6)} AS cost_per_request,
    sum({_COST}) OVER (ORDER BY minute) / 1e8 AS cumulative_cost
FROM model_calls
WHERE received_at <= ts + INTERVAL 24 HOUR
    AND minute BETWEEN '2025-03-08 09:15:30+00' AND '2025-03-10 23:55:30+00'
GROUP BY minute, model
"""

LLM_FINISH_REASONS = f"""{_CALLS_CTE}
SELECT to_json(finish_reasons)::VARCHAR AS finish_reason, count(*) AS calls,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM model_calls WHERE finish_reasons IS NOT NULL GROUP BY 1
"""

LLM_RECENT_CALLS = f"""{_CALLS_CTE}
SELECT ts, trace_id, model, span_name, span_status_code AS status,
    {_rounded_ratio_sql("duration_nano", "1000000", 0)} AS duration_ms, input_tokens, output_tokens,
    to_json(finish_reasons)::VARCHAR AS finish_reason
FROM model_calls ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8, 9 LIMIT 50
"""

_MESSAGE_PARTS = """(
    SELECT *, try_cast(body AS JSON) AS document,
        CASE json_type(document, '$.message.role')
            WHEN 'VARCHAR' THEN document ->> '$.message.role' END AS reply_role,
        CASE json_type(document, '$.message.content')
            WHEN 'VARCHAR' THEN document ->> '$.message.content' END AS reply_text,
        CASE json_type(document, '$.content')
            WHEN 'VARCHAR' THEN document ->> '$.content' END AS prompt_text
    FROM log_records WHERE channel = 'conversation'
)"""
_MESSAGE_COLUMNS = (
    "coalesce(reply_role, 'user') AS role, coalesce(reply_text, prompt_text) AS content"
)

CONVERSATION_MESSAGES = (
    f"SELECT ts, trace_id, span_id, {_MESSAGE_COLUMNS} FROM {_MESSAGE_PARTS}"
)

LLM_SEARCH_CONVERSATIONS = rf"""
SELECT ts, trace_id, {_MESSAGE_COLUMNS} FROM {_MESSAGE_PARTS}
WHERE list_contains(regexp_extract_all(body, '[\p{{L}}\p{{Nd}}]+'), 'Lumen')
ORDER BY 1 DESC, 2, 3, 4 LIMIT 100
"""

TOP_TOKEN_PROMPTS = f"""{_CALLS_CTE}
SELECT trace_id, model, input_tokens, output_tokens, prompt_text AS user_message
FROM model_calls JOIN {_MESSAGE_PARTS} USING (trace_id, span_id) WHERE reply_role IS NULL
ORDER BY input_tokens DESC, trace_id, model, output_tokens, user_message LIMIT 10
"""
