"""DuckDB reference queries for the table maintenance plans."""

APPLY_RETENTION = """
WITH judged AS (
    SELECT 'edge_requests' AS table_name, ts, ts >= TIMESTAMPTZ '2025-02-09 06:00:00+00' AS stays
    FROM edge_requests
    UNION ALL
    SELECT 'key_events', ts, ts >= TIMESTAMPTZ '2024-12-11 06:00:00+00' FROM key_events
)
SELECT table_name, ts::DATE AS day, count(*) FILTER (stays) AS kept_rows,
    count(*) FILTER (NOT stays) AS expired_rows, min(ts) FILTER (stays) AS oldest_kept
FROM judged GROUP BY 1, 2
"""
