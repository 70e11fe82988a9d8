"""DuckDB reference queries for the game plans."""

_EVENTS_CTE = """
WITH played AS (
    SELECT *, date_trunc('minute', ts) AS minute FROM game_events
    QUALIFY write_id = max(write_id) OVER (
        PARTITION BY event_type, platform, game_version, player_id, session_id, level_id, ts)
)"""

GAME_ACTIVITY = f"""{_EVENTS_CTE}
SELECT count(DISTINCT session_id) AS active_sessions,
    count(*) FILTER (ts > TIMESTAMPTZ '2025-03-10 23:59:00+00') AS events_1m
FROM played WHERE ts > TIMESTAMPTZ '2025-03-10 23:55:00+00'
"""

GAME_EVENT_COUNTS = f"""{_EVENTS_CTE}
SELECT minute, event_type, count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY event_type))::BIGINT AS type_total
FROM played GROUP BY 1, 2
"""

GAME_PLATFORM_SHARE = f"""{_EVENTS_CTE}
SELECT platform, count(*) AS events, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    count(*) FILTER (event_type = 'level_started') AS level_started,
    count(*) FILTER (event_type = 'level_completed') AS level_completed,
    count(*) FILTER (event_type = 'player_death') AS player_death,
    count(*) FILTER (event_type = 'iap_purchase') AS iap_purchase,
    count(*) - level_started - level_completed - player_death - iap_purchase AS other_events
FROM played GROUP BY 1
"""

_FUNNEL_AGGREGATES = """count(*) FILTER (event_type = 'level_started') AS attempts,
    count(*) FILTER (event_type = 'level_completed') AS completions,
    100 * completions / greatest(attempts, 1) AS completion_rate"""

GAME_LEVEL_FUNNEL = f"""{_EVENTS_CTE}
SELECT level_id, {_FUNNEL_AGGREGATES} FROM played
WHERE level_id <> '' AND event_type IN ('level_started', 'level_completed') GROUP BY 1
UNION ALL
SELECT NULL, {_FUNNEL_AGGREGATES} FROM played
"""

GAME_LEVEL_DURATION = f"""{_EVENTS_CTE}
SELECT minute, level_id, avg(duration_ms) / 1000 AS avg_seconds
FROM played WHERE event_type = 'level_completed' GROUP BY 1, 2
"""

GAME_DEATHS = f"""{_EVENTS_CTE}
SELECT level_id, reason, count(*) AS deaths,
    (sum(count(*)) OVER (PARTITION BY reason))::BIGINT AS reason_total
FROM played WHERE event_type = 'player_death' GROUP BY 1, 2
"""

GAME_REVENUE = f"""{_EVENTS_CTE}
SELECT CASE grouping(minute) WHEN 0 THEN 'platform_minute' ELSE 'total' END AS grain, platform,
    minute, coalesce(sum(amount_usd), 0) AS revenue_usd, count(DISTINCT player_id) AS paying_users
FROM played WHERE event_type = 'iap_purchase' GROUP BY GROUPING SETS ((platform, minute), ())
"""
