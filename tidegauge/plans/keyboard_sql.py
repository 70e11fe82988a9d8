"""DuckDB reference queries for the keyboard plans."""

STREAM_KEY_CHORDS = r"""
WITH strokes AS (
    SELECT *, coalesce(regexp_full_match(key_name, 'Key\.((shift|alt|ctrl|cmd)(_l|_r)?|alt_gr)'),
        false) AS is_modifier
    FROM key_events
),
holds AS (
    SELECT device, key_name, stroke_id AS since,
        lead(stroke_id) OVER (PARTITION BY device, key_name ORDER BY stroke_id) AS ended
    FROM strokes WHERE is_modifier QUALIFY pressed
)
SELECT press.stroke_id, press.device, press.ts,
    concat_ws('+', string_agg(holds.key_name, '+' ORDER BY holds.key_name),
        coalesce(press.key_name, 'None')) AS hits
FROM strokes AS press LEFT JOIN holds ON holds.device = press.device
    AND since < press.stroke_id AND press.stroke_id <= coalesce(ended, 9223372036854775807)
WHERE press.pressed AND NOT press.is_modifier
GROUP BY press.stroke_id, press.device, press.ts, press.key_name
"""

KEYBOARD_TOP = f"""
SELECT CASE WHEN contains(hits, '+') THEN 'combo' ELSE 'key' END AS kind, hits, count(*) AS times
FROM ({STREAM_KEY_CHORDS}) GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY times DESC, hits) <= 10
"""

KEYBOARD_HOURLY = f"""
SELECT timezone('America/St_Johns', ts)::DATE AS local_day,
    hour(timezone('America/St_Johns', ts))::INTEGER AS local_hour, count(*) AS times
FROM ({STREAM_KEY_CHORDS}) GROUP BY 1, 2
"""
