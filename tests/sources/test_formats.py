"""Test edge cases of the wire formats. All log lines and payloads are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tests.support.plain_text import points
from tests.support.rows import at, make_column_df, make_df, pushed, topic
from tidegauge.sources import access_logs, edge, flights, kafka, otlp, vehicles
from tidegauge.sources.landed import (
    FLIGHT_POLLS,
    PUSH_BODIES,
    TOPIC_RECORDS,
    VEHICLE_SNAPSHOTS,
)
from tidegauge.sources.rejects import accepted, rejected


def make_combined_log_line(
    uri="/query/a-b", size="512", agent="Client/1 (Plan 9; arm)", time="05:00:07"
):
    return f'10.1.1.1 - - [09/Mar/2025:{time} -0700] "GET {uri} HTTP/1.1" 200 {size} "-" "{agent}"'


def test_decode_proxy_extracts_platform_endpoint_and_trace_id(spark):
    lines = [
        make_combined_log_line(uri) for uri in ("/query/a-b", "/about", "/7/x9//y", "/")
    ]
    requests = accepted(
        access_logs.decode_proxy(make_df(spark, TOPIC_RECORDS, topic("t", lines)))
    )
    assert collect_values(requests, "endpoint") == ["/query", "/about", "/x", None]
    assert collect_values(requests, "trace_id") == ["a-b", "", "9//y", None]
    assert set(collect_values(requests, "ua_platform")) == {"Plan 9"}
    assert set(collect_values(requests, "access_time")) == {at(7)}


def test_malformed_proxy_lines_are_rejected_with_raw_payload(spark):
    lines = [
        None,
        "",
        make_combined_log_line(size="-"),
        make_combined_log_line(time="25:00:00"),
        make_combined_log_line(agent="a; b (c)"),
    ]
    rejected_df = rejected(
        access_logs.decode_proxy(make_df(spark, TOPIC_RECORDS, topic("t", lines)))
    )
    assert collect_values(rejected_df, "payload") == lines
    stages = collect_values(rejected_df, F.substring_index("reason", ":", 1))
    assert stages == ["pattern", "pattern", "pattern", "date", "pattern"]


def test_normalize_route_replaces_ids_with_placeholders(spark):
    expected = {
        "/users/42/x42": "/users/:id/x42",
        "/o/0A1B2C3D-0000-4000-8000-00000000000f": "/o/:uuid",
        "/" + "1" * 16 + "/" + "aF" * 8 + "/" + "a" * 15: "/:id/:hex/" + "a" * 15,
        "/1/2/3/4/5/6/7/8/9/10": "/:id" * 8,
        "//7//": "//:id//",
        "7/٣": ":id/٣",
        "": "/",
    }
    paths = make_column_df(spark, "string", list(expected))
    assert collect_values(paths, edge.normalize_route(F.col("x"))) == list(
        expected.values()
    )


def test_content_length_truncates_decimals_and_defaults_to_zero(spark):
    expected = {
        "12.9": 12,
        " 42 ": 42,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): 0,
    }
    invalid_values = [None, "", "-1", "abc", "Infinity", "0x10", "1e-999999999", "1e99"]
    expected |= dict.fromkeys(invalid_values, 0)
    headers = make_column_df(spark, "string", list(expected))
    assert collect_values(headers, edge.parse_content_length(F.col("x"))) == list(
        expected.values()
    )


def test_decode_spans_preserves_attributes_and_types(spark):
    values = {
        "big": {"intValue": str(2**63 - 1)},
        "share": {"doubleValue": 0.5},
        "gen_ai.usage.input_tokens": {"stringValue": "12"},
        "gen_ai.response.finish_reasons": {
            "arrayValue": {"values": [{"stringValue": "stop"}]}
        },
    }
    attributes = [{"key": key, "value": value} for key, value in values.items()]
    span = {
        "traceId": "AB",
        "spanId": "CD",
        "startTimeUnixNano": 1999,
        "attributes": attributes,
    }
    body = json.dumps({"resourceSpans": [{"scopeSpans": [{"spans": [span]}]}]})
    [row] = collect_rows(
        accepted(otlp.decode_spans(make_df(spark, PUSH_BODIES, pushed("r", [body]))))
    )
    assert [
        (attribute["kind"], attribute["text"])
        for _, attribute in row["span_attributes"]
    ] == [
        ("bigint", str(2**63 - 1)),
        ("double", "0.5"),
        ("string", "12"),
        ("json", '["stop"]'),
    ]
    assert (row["trace_id"], row["input_tokens"], row["finish_reasons"]) == (
        "ab",
        None,
        ["stop"],
    )


def test_invalid_state_vectors_are_rejected_individually(spark):
    valid = [
        "abc",
        None,
        None,
        9.9,
        None,
        None,
        50,
        100.5,
        False,
        200,
        0,
        0,
        None,
        110,
        0,
        0,
        0,
    ]
    states = [
        valid,
        valid[:16],
        [7, *valid[1:]],
        [*valid[:9], "200", *valid[10:]],
        None,
    ]
    bodies = [json.dumps({"time": time, "states": states}) for time in (60, "60", 1.5)]
    polls = [
        {"poll_id": i, "received_at": at(), "body": body}
        for i, body in enumerate(bodies)
    ]
    decoded = flights.decode_states(make_df(spark, FLIGHT_POLLS, polls))
    accepted_df = accepted(decoded).select(
        "icao24", "time_position", "longitude", "latitude"
    )
    assert accepted_df.collect() == [("abc", 9, None, 50.0)]
    assert collect_values(rejected(decoded), "source_id") == ["0"] * 4 + ["1", "2"]


def test_only_selected_vehicle_fields_are_exported(spark):
    snapshot = {"snapshot_id": 1, "ts": at(), "drive_state": {"speed": 3.5, "power": 9}}
    snapshots = make_df(
        spark, VEHICLE_SNAPSHOTS, [snapshot, {"snapshot_id": 2, "ts": at(1)}]
    )
    gauges = vehicles.snapshot_gauges(
        snapshots, ["drive_state.speed", "charge_state.charge_rate"]
    )
    assert_same_rows(
        gauges.select("metric", "val"), [{"metric": "DriveState_speed", "val": 3.5}]
    )
    with pytest.raises(ValueError, match="shift_state"):
        vehicles.snapshot_gauges(snapshots, ["drive_state.shift_state"])


def test_kafka_messages_are_converted_to_topic_records(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp"""
    messages = [
        {
            "value": make_combined_log_line().encode(),
            "topic": "t",
            "partition": p,
            "offset": o,
            "timestamp": at(),
        }
        for p, o in ((0, 5), (1, 5), (0, 6))
    ]
    records = kafka.topic_records(make_df(spark, schema, messages))
    assert records.dtypes == make_df(spark, TOPIC_RECORDS, []).dtypes
    ids = collect_values(accepted(access_logs.decode_combined(records)), "record_id")
    assert ids == sorted(set(ids))
    assert len(ids) == 3
