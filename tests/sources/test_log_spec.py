"""Test log specs against synthetic log lines."""

import random
import re

import pytest

from tests.support.compare import assert_same_rows, collect_values
from tests.support.rows import at, make_df, topic
from tidegauge.plans import web_sql
from tidegauge.sources import access_logs
from tidegauge.sources.landed import TOPIC_RECORDS
from tidegauge.sources.log_spec import Dissect, LogSpec, OutputColumn
from tidegauge.sources.log_spec_yaml import log_spec_from_yaml
from tidegauge.sources.rejects import accepted, rejected
from tidegauge.tables.spec import TIMESTAMP

RECEIVED_AT_OUTPUT = OutputColumn("received_at", "timestamp", TIMESTAMP)

JOB_LOG_SPEC_YAML = """
processors:
  - json: {field: message, members: [at, job, size, note]}
  - dissect: {field: job, patterns: ["%{team}/%{task}#%{?attempt}", "%{task}!"]}
  - regex: {field: note, patterns: ['(a|[(])(?:-)(?P<exit_code>\\d+)'], ignore_missing: true}
  - epoch: {field: at, resolution: millisecond}
transform:
  - {field: "at, ts", type: "epoch, millisecond", index: timestamp}
  - {fields: [team, task], type: string, index: tag}
  - {fields: [size, "note_exit_code, code"], type: uint8}
"""


def decode(spark, spec, lines):
    return spec.decode(make_df(spark, TOPIC_RECORDS, topic("t", lines)))


def test_spec_runs_processors_in_order_and_reports_failing_stage(spark):
    millis = int(at(0.5).timestamp() * 1000)
    lines = [
        f'{{"at": {millis}, "job": "ops/sync#2", "size": 255, "note": "ended a-7"}}',
        f'{{"at": "{millis}", "job": "purge!"}}',
        "not json",
        f'{{"at": {millis}}}',
        f'{{"at": {millis}, "job": "purge"}}',
        '{"at": "noon", "job": "purge!"}',
        f'{{"at": {millis}, "job": "purge!", "size": 256}}',
    ]
    spec = log_spec_from_yaml(JOB_LOG_SPEC_YAML)
    decoded = decode(spark, spec, lines)
    assert_same_rows(
        accepted(decoded).drop("record_id"),
        [
            {"ts": at(0.5), "team": "ops", "task": "sync", "size": 255, "code": 7},
            {"ts": at(0.5), "team": None, "task": "purge", "size": None, "code": None},
        ],
    )
    assert collect_values(rejected(decoded), "reason") == [
        "pattern: message is no JSON object",
        "pattern: job is missing",
        "pattern: job does not match",
        "date: at is no real time",
        "type: size is no uint8",
    ]
    assert (spec.table_spec.time, spec.table_spec.tags) == ("ts", ("team", "task"))


def test_over_json_matches_explicit_json_processor(spark):
    lines = [
        '{"at": 5, "job": "ops/sync#2", "size": 1, "note": "(-3", "team": "ignored"}',
        "[]",
    ]
    yaml_without_json = re.sub(r"  - json: .*\n", "", JOB_LOG_SPEC_YAML)
    decoded = decode(spark, log_spec_from_yaml(yaml_without_json).over_json(), lines)
    assert_same_rows(
        decoded, decode(spark, log_spec_from_yaml(JOB_LOG_SPEC_YAML), lines)
    )
    assert accepted(decoded).select("team", "code").collect() == [("ops", 3)]


def test_float32_overflow_is_rejected(spark):
    decoded = decode(
        spark,
        LogSpec([], [RECEIVED_AT_OUTPUT, OutputColumn("message", "float32")]),
        ["0.5", "1e39"],
    )
    assert accepted(decoded).select("message").dtypes == [("message", "float")]
    assert collect_values(accepted(decoded), "message") == [0.5]
    assert collect_values(rejected(decoded), "reason") == [
        "type: message is no float32"
    ]


COMMON_LOG_LINE = (
    '10.1.1.1 - - [09/Mar/2025:05:00:07 -0700] "GET /query/a-b HTTP/1.1" 200 512'
)
USER_AGENT = "Client/1 (Plan 9; arm)"
COMBINED_LOG_LINE = f'{COMMON_LOG_LINE} "-" "{USER_AGENT}"'
COMMON_FIELDS = {"ts": at(7), "ip_address": "10.1.1.1", "http_method": "GET"}
NUMERIC_FIELDS = {"status_code": 200, "response_size": 512}


@pytest.mark.parametrize(
    ("spec", "line", "row", "reasons"),
    [
        (
            access_logs.SITE_LOG,
            COMBINED_LOG_LINE,
            {
                "event_time": at(7),
                "received_at": at(1),
                "ip": "10.1.1.1",
                "method": "GET",
            }
            | {"path": "/query/a-b", "protocol": "HTTP/1.1", "user_agent": USER_AGENT}
            | {"status": 200, "size": 512},
            ["message does not match", "time is no real time", "size is no uint32"],
        ),
        (
            access_logs.INDEXED_LOG,
            COMBINED_LOG_LINE,
            COMMON_FIELDS
            | NUMERIC_FIELDS
            | {"request_line": "/query/a-b HTTP/1.1", "user_agent": USER_AGENT},
            [
                "message does not match",
                "time is no real time",
                "response_size is no uint31",
            ],
        ),
        (
            access_logs.COMMON_LOG,
            COMMON_LOG_LINE,
            COMMON_FIELDS
            | NUMERIC_FIELDS
            | dict(user_name="-", request_path="/query/a-b", http_version="1.1"),
            [
                "message does not match",
                "time is no real time",
                "response_size is no uint31",
            ],
        ),
        (
            access_logs.PROXY_LOG,
            COMBINED_LOG_LINE,
            {
                "access_time": at(7),
                "host": "host",
                "client": "10.1.1.1",
                "ua_platform": "Plan 9",
            }
            | {"referer": "-", "method": "GET", "endpoint": "/query", "trace_id": "a-b"}
            | {
                "protocol": "HTTP/1.1",
                "status": 200,
                "size": 512.0,
                "agent": USER_AGENT,
            },
            [
                "message does not match",
                "message_time is no real time",
                "message does not match",
            ],
        ),
        (
            access_logs.SERVER_LOG,
            '{"timestamp": "2025-03-09 12:00:07.250999", "trace_id": "a-b", "payload_size": 512}',
            {"ts": at(7.25), "trace_id": "a-b", "payload_size": 512.0, "delay": None},
            [
                "message is no JSON object",
                "timestamp is no real time",
                "a member of message has the wrong type",
            ],
        ),
    ],
    ids=["site", "indexed", "common", "proxy", "server"],
)
def test_builtin_specs_return_expected_rows_and_rejects(
    spark, spec, line, row, reasons
):
    malformed_lines = [
        line[:30],
        line.replace("09", "39", 1),
        line.replace("512", '"x"'),
    ]
    decoded = decode(spark, spec, [line, *malformed_lines])
    assert_same_rows(accepted(decoded), [{"record_id": 1, **row}])
    assert [
        x.partition(": ")[2] for x in collect_values(rejected(decoded), "reason")
    ] == reasons
    assert collect_values(rejected(decoded), "payload") == malformed_lines


def test_proxy_and_server_specs_match_reference_sql(spark, data_dir, sql):
    proxy, server = (
        TOPIC_RECORDS.load(spark, data_dir, topic=x)
        for x in ("proxy_access", "app_server")
    )
    requests = accepted(access_logs.PROXY_LOG.decode(proxy)).drop("record_id", "host")
    assert_same_rows(requests, sql(web_sql.PROXY_REQUESTS))
    assert_same_rows(
        accepted(access_logs.SERVER_LOG.decode(server)), sql(web_sql.LOAD_SERVER_LOGS)
    )


def test_dissect_matches_non_greedy_regex(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('a "[.', k=rng.randrange(14))) + '"' for _ in range(3000)
    ]
    output_cols = [OutputColumn(name) for name in "xyz"]
    spec = LogSpec(
        [Dissect("message", ['%{x} %{y} "%{z}"'])], [RECEIVED_AT_OUTPUT, *output_cols]
    )
    matches = enumerate(
        (re.fullmatch('(?P<x>.*?) (?P<y>.*?) "(?P<z>.*?)"', s) for s in lines), 1
    )
    expected = [
        {"record_id": record_id, **match.groupdict()}
        for record_id, match in matches
        if match
    ]
    assert len(expected) > 100
    assert_same_rows(accepted(decode(spark, spec, lines)).drop("received_at"), expected)


def test_long_near_match_is_rejected_without_backtracking(spark):
    spec = LogSpec(
        [Dissect("message", ["%{a} %{b} %{c} %{d} %{e}!"])], [RECEIVED_AT_OUTPUT]
    )
    assert rejected(decode(spark, spec, ["x " * 100_000])).count() == 1


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (("json:", "grok:"), "unknown processor"),
        (("uint8", "money"), "unknown type"),
        (("index: timestamp", "index: tag"), "time index"),
        (("[team, task]", "[crew]"), "no step sets"),
        (("?P<exit_code>", ""), "no named group"),
        (("resolution: millisecond", "resolution: day"), "unit"),
    ],
)
def test_invalid_spec_raises_before_reading_rows(spark, mistake, message):
    with pytest.raises(ValueError, match=message):
        decode(spark, log_spec_from_yaml(JOB_LOG_SPEC_YAML.replace(*mistake)), [])
