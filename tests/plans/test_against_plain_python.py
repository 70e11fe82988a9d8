"""Plans that decode nested formats must match a plain-Python reference on the same datasets."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import duckdb
import pytest

from tests.support import plain_json, plain_text
from tests.support.compare import assert_same_rows
from tests.support.plain_json import last_per_key
from tests.support.plain_text import (
    TYPE_NAMES,
    from_nanos,
    format_key_value_pairs,
    to_nanos,
    value_columns,
    widest_type,
)
from tests.support.rows import make_arrow_table
from tidegauge.functions.times import utc
from tidegauge.plans import game, metrics, metrics_sql, model_calls, traces, web
from tidegauge.plans.runs import PANEL_END, PANEL_START
from tidegauge.plans.web_sql import STREAM_TOPIC_LOGS
from tidegauge.sources.landed import METRIC_SAMPLES


@pytest.fixture
def bodies(sql):
    return lambda route: sql(
        f"FROM push_bodies WHERE route = '{route}' ORDER BY request_id"
    )


@pytest.fixture
def decoded_points(sql):
    return plain_text.points(sql("FROM protocol_lines ORDER BY line_id"))


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def merge_fields_by_key(lines):
    """Merge fields by tag set and timestamp, with later lines overwriting earlier ones."""
    merged = defaultdict(dict)
    for line in lines:
        merged[format_key_value_pairs(line["tags"]), line["ts_ns"]] |= line["fields"]
    return merged


def numeric_fields(point):
    return [
        (name, float(v))
        for name, v in point["fields"].items()
        if type(v) in (int, float)
    ]


def test_ingest_otlp_traces(spark, data_dir, bodies):
    result = traces.ingest_otlp_traces(spark, data_dir)
    spans = plain_json.spans(bodies("otlp_traces"))
    assert_same_rows(
        result, [{name: span[name] for name in result.columns} for span in spans]
    )


def test_append_evolving_spans(spark, data_dir, bodies):
    spans = plain_json.spans(bodies("otlp_traces"))
    attributes = [
        (key, value, span)
        for span in spans
        for key, value in span["attributes"].items()
    ]
    expected = [
        {
            "column_name": f"span_attributes.{key}",
            "data_type": widest_type(
                {TYPE_NAMES[type(value)] for _, value, _ in group}
            ),
            "first_day": min(span["received_at"].date() for _, _, span in group),
            "filled_rows": len(group),
            "null_rows": len(spans) - len(group),
        }
        for key, group in grouped(attributes, lambda attribute: attribute[0])
    ]
    assert_same_rows(traces.append_evolving_spans(spark, data_dir), expected)


def test_stream_attribute_columns(spark, data_dir, bodies):
    attributes = [
        (f"{prefix}_attributes.{key}", value, span)
        for span in plain_json.spans(bodies("otlp_traces"))
        for prefix, attribute_map in (
            ("span", span["attributes"]),
            ("resource", span["resource"]),
        )
        for key, value in attribute_map.items()
    ]
    expected = []
    for name, group in grouped(attributes, lambda attribute: attribute[0]):
        data_type = widest_type({TYPE_NAMES[type(value)] for _, value, _ in group})
        for _, value, span in group:
            if data_type in ("string", "json") and type(value) is not str:
                value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            span_key = {
                column: span[column] for column in ("trace_id", "span_id", "ts")
            }
            value_cols = value_columns(float(value) if data_type == "double" else value)
            expected.append(
                {**span_key, "column_name": name, "data_type": data_type, **value_cols}
            )
    assert_same_rows(traces.stream_attribute_columns(spark, data_dir), expected)


def test_pivot_rows_to_columns(spark, data_dir, sql):
    calls = sql(
        """SELECT request_model, coalesce(to_json(finish_reasons)::VARCHAR, '(null)') AS reasons
        FROM spans WHERE gen_ai_system IS NOT NULL"""
    )
    zero_counts = {call["reasons"]: 0 for call in calls}
    expected = [
        {"model": model, **zero_counts, **Counter(call["reasons"] for call in group)}
        for model, group in grouped(calls, lambda call: call["request_model"])
    ]
    assert_same_rows(model_calls.pivot_rows_to_columns(spark, data_dir), expected)


def test_stream_llm_telemetry(spark, data_dir, bodies):
    def sum_non_null(calls, name):
        counts = [call[name] for call in calls if call[name] is not None]
        return float(sum(counts)) if counts else None

    def get_group_key(call):
        return call["request_model"], call["ts"].replace(second=0, microsecond=0)

    on_time_calls = [
        span
        for span in plain_json.spans(bodies("otlp_traces"))
        if span["gen_ai_system"] is not None
        and (span["received_at"] - span["ts"]).total_seconds() <= 24 * 3600
    ]
    expected = []
    for (model, minute), calls in grouped(on_time_calls, get_group_key):
        requests = [] if model is None else calls
        durations = [
            call["duration_nano"] for call in calls if call["duration_nano"] is not None
        ]
        expected.append(
            {
                "model": model,
                "time_window": minute,
                "request_count": len(requests),
                "errors": sum(
                    call["span_status_code"] == "STATUS_CODE_ERROR" for call in requests
                ),
                "total_input_tokens": sum_non_null(calls, "input_tokens"),
                "total_output_tokens": sum_non_null(calls, "output_tokens"),
                "timed_calls": sum(duration >= 0 for duration in durations),
            }
        )
    assert_same_rows(model_calls.stream_llm_telemetry(spark, data_dir), expected)


def test_load_bulk_access_logs(spark, data_dir, bodies):
    expected = plain_json.parse_indexed_requests(bodies("bulk"))
    assert_same_rows(web.load_bulk_access_logs(spark, data_dir), expected)


def test_ingest_game_events(spark, data_dir, bodies):
    expected = last_per_key(
        plain_json.game_events(bodies("game")), *plain_json.GAME_TAGS, "ts"
    )
    assert_same_rows(game.ingest_game_events(spark, data_dir), expected)


def test_ingest_otlp_metrics(spark, data_dir, bodies):
    expected = plain_json.otlp_samples(bodies("otlp_metrics"))
    assert_same_rows(metrics.ingest_otlp_metrics(spark, data_dir), expected)


def run_sql_on_samples(statement, samples):
    """Run SQL against a ``metric_samples`` table built from ``samples``, given in write order."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    rows = [
        {**sample, "sample_id": sample_id} for sample_id, sample in enumerate(samples)
    ]
    connection.register("metric_samples", make_arrow_table(METRIC_SAMPLES, rows))
    return connection.sql(statement).to_arrow_table().to_pylist()


@pytest.mark.parametrize(
    ("plan", "exports"),
    [
        (
            metrics.otlp_histogram_quantiles,
            "FROM push_bodies WHERE route = 'otlp_metrics'",
        ),
        (
            metrics.exported_histogram_quantiles,
            "FROM metric_exports exports(request_id)",
        ),
    ],
    ids=["pushed", "exported"],
)
def test_histogram_quantiles_from_exports(spark, data_dir, sql, plan, exports):
    def build_labels(sample):
        return [
            ("le", str(sample["le"]).replace("inf", "+Inf")),
            ("rest", sample["label_text"]),
        ]

    samples = plain_json.otlp_samples(sql(f"{exports} ORDER BY 1"))
    labeled_samples = [{**row, "label_set": build_labels(row)} for row in samples]
    expected = run_sql_on_samples(metrics_sql.ALL_HISTOGRAM_QUANTILES, labeled_samples)
    assert_same_rows(plan(spark, data_dir), expected)


def test_ingest_scrapes(spark, data_dir, bodies):
    expected = plain_text.scraped_samples(bodies("scrape"))
    assert_same_rows(metrics.ingest_scrapes(spark, data_dir), expected)


def test_ingest_remote_write(spark, data_dir, bodies):
    samples = plain_json.remote_samples(bodies("remote_write"))
    expected = last_per_key(samples, "metric", "label_text", "ts")
    assert_same_rows(metrics.ingest_remote_write(spark, data_dir), expected)


def expected_topic_samples(sql, keep_tags=False):
    records = sql(
        "FROM topic_records WHERE topic = 'monitor_metrics' ORDER BY record_id"
    )
    return [
        {
            "metric": f"{point['measurement']}_{name}",
            "label_text": format_key_value_pairs(point["tags"]),
            "ts": from_nanos(point["ts_ns"] // 10**6 * 10**6),
            "val": value,
            **({"tags": point["tags"]} if keep_tags else {}),
        }
        for point in plain_text.points(records)
        for name, value in numeric_fields(point)
    ]


def test_stream_topic_metrics(spark, data_dir, sql):
    expected = last_per_key(expected_topic_samples(sql), "metric", "label_text", "ts")
    assert_same_rows(metrics.stream_topic_metrics(spark, data_dir), expected)


def test_query_tables_by_name(spark, data_dir, sql):
    roles = {
        "event_time": "TIMESTAMP",
        "method": "TAG",
        "protocol": "TAG",
        "status": "TAG",
    }
    lines = sql(f"SELECT * EXCLUDE record_id FROM ({STREAM_TOPIC_LOGS})")
    log_rows = [
        {(name, roles.get(name, "FIELD")): v for name, v in x.items()} for x in lines
    ]
    tables = defaultdict(list, demo_logs=log_rows)
    for record in last_per_key(
        expected_topic_samples(sql, keep_tags=True), "metric", "label_text", "ts"
    ):
        sample = {("ts", "TIMESTAMP"): record["ts"], ("val", "FIELD"): record["val"]}
        tables[record["metric"]].append(
            sample | {(k, "TAG"): v for k, v in record["tags"].items()}
        )
    expected = []
    for table, rows in tables.items():
        dtypes = {
            key: TYPE_NAMES.get(type(v), "timestamp")
            for row in rows
            for key, v in row.items()
        }
        [ts_key] = [key for key in dtypes if key[1] == "TIMESTAMP"]
        range_rows = [
            row
            for row in rows
            if utc("2025-03-09 09:15:30") <= row[ts_key] <= utc(PANEL_END)
        ]
        for (name, role), dtype in dtypes.items():
            values = [row[name, role] for row in range_rows if (name, role) in row]
            column = {
                "table_name": table,
                "column_name": name,
                "role": role,
                "data_type": dtype,
            }
            stats = {"filled_rows": len(values), "distinct_values": len(set(values))}
            expected.append(
                {
                    **column,
                    "table_rows": len(rows),
                    "range_rows": len(range_rows),
                    **stats,
                }
            )
    assert_same_rows(web.query_tables_by_name(spark, data_dir), expected)


def reference_rates(window, step):
    """Return the extrapolated and instant rates for a five-minute window of two or more samples."""
    offsets = [
        Fraction(to_nanos(sample["ts"]) - to_nanos(step), 10**9) for sample in window
    ]
    values = [sample["val"] for sample in window]
    increases = [
        curr - prev if curr >= prev else curr for prev, curr in pairwise(values)
    ]
    delta = sum(increases)
    duration = offsets[-1] - offsets[0]
    avg_interval = duration / len(increases)
    start_gap, end_gap = (
        avg_interval / 2 if 10 * gap >= 11 * avg_interval else gap
        for gap in (offsets[0] + 300, -offsets[-1])
    )
    if delta > 0 and values[0] >= 0:
        start_gap = min(start_gap, duration * values[0] / delta)
    return delta * (duration + start_gap + end_gap) / duration / 300, increases[-1] / (
        offsets[-1] - offsets[-2]
    )


def test_stored_metric_panels(spark, data_dir, sql, bodies):
    sources = {
        "scrape": plain_text.scraped_samples(bodies("scrape")),
        "remote_write": plain_json.remote_samples(bodies("remote_write")),
        "otlp": plain_json.otlp_samples(bodies("otlp_metrics")),
        "topic": expected_topic_samples(sql),
        "vehicle": sql(
            "SELECT *, coalesce('vehicle_id=' || vehicle_id, '') AS label_text "
            f"FROM ({metrics_sql.VEHICLE_GAUGES})"
        ),
    }
    samples = [
        {"le": None, **row, "source": name}
        for name, rows in sources.items()
        for row in rows
    ]
    series_cols = ("source", "metric", "label_text", "le")
    minute = timedelta(minutes=1)
    start = utc(PANEL_START)
    end = utc(PANEL_END)
    windows = defaultdict(list)
    for sample in sorted(
        last_per_key(samples, *series_cols, "ts"), key=lambda row: row["ts"]
    ):
        first_step = sample["ts"] + (start - sample["ts"]) % minute
        for step in (first_step + n * minute for n in range(5)):
            if start <= step <= end and math.isfinite(sample["val"]):
                windows[*(sample[name] for name in series_cols), step].append(sample)
    result = metrics.stored_metric_panels(spark, data_dir)
    expected = []
    for key, window in windows.items():
        has_rate = len(window) > 1 and key[1].endswith(
            ("_total", "_count", "_sum", "_bucket")
        )
        rates = reference_rates(window, key[-1]) if has_rate else (None, None)
        expected.append(
            dict(zip(result.columns, (*key, window[-1]["val"], *rates), strict=True))
        )
    assert_same_rows(result, expected)
