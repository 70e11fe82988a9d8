"""DuckDB reference queries for the log plans."""

FEDERATED_METHOD_COUNTS = """
SELECT date_trunc('minute', received_at) AS minute,
    CASE json_type(line, '$.method') WHEN 'VARCHAR' THEN line ->> 'method' END AS method,
    count(*) AS request_count, (sum(count(*)) OVER (PARTITION BY method))::BIGINT AS method_total,
    (sum(count(*)) OVER ())::BIGINT AS overall_total
FROM (SELECT *, try_cast(raw_line AS JSON) AS line FROM topic_records WHERE topic = 'json_access')
WHERE json_type(line) = 'OBJECT' GROUP BY 1, 2
"""

LOG_VOLUME = """
SELECT 'logs' AS measure, time_bucket(INTERVAL 30 SECOND, ts) AS time_window, count(*) AS n
FROM log_records WHERE channel = 'container' GROUP BY ALL
UNION ALL
SELECT 'errors', date_trunc('minute', ts), count(*)
FROM log_records WHERE channel = 'container' AND contains(body, 'ERROR') GROUP BY ALL
"""


def _attribute_sql(key: str) -> str:
    path = f'$."{key}"'
    return f"CASE json_type(details, '{path}') WHEN 'VARCHAR' THEN details ->> '{path}' END"


LOG_VIEWER = f"""
SELECT ts, body, severity_text AS level, {_attribute_sql("container_name")} AS container_name,
    {_attribute_sql("container_id")} AS container_id, {_attribute_sql("source")} AS source,
    {_attribute_sql("fluent.tag")} AS fluent_tag
FROM (SELECT *, try_cast(log_attributes AS JSON) AS details FROM log_records)
WHERE channel = 'container' AND body LIKE '%timed_out%' ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7 LIMIT 500
"""
