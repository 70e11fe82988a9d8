"""The example log specs must match a plain-Python reference parser, field by field."""

import re
from datetime import UTC, datetime

from tests.support.compare import assert_same_rows
from tests.support.plain_text import DECIMAL_PATTERN
from tidegauge.functions.times import to_epoch
from tidegauge.plans import web

ACCESS_LOG_PATTERN = (
    r'(?P<client>.*?) .*? (?P<account>.*?) \[(?P<time>.*?)\] "(?P<method>.*?) (?P<target>.*?) '
    r'HTTP/(?P<version>.*?)" (?P<code>.*?) (?P<sent>.*?)'
)
SPACE_DELIMITED_PATTERN = r'(.*?) (.*?) \[(.*?)\] "(.*?) (.*?)" (.*?) (.*?) (.*?)'
PIPE_DELIMITED_PATTERN = r"\|".join(["(.*?)"] * 7) + "(){0}"
LOG_TIME_PATTERN = r"\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}"


def needed(value, reason: str):
    if value is None:
        raise ValueError(reason)
    return value


def parse_integer(text: str, min_value: int, max_exclusive: int) -> int | None:
    is_digits = re.fullmatch("-?[0-9]+" if min_value else "[0-9]+", text)
    return int(text) if is_digits and min_value <= int(text) < max_exclusive else None


def parse_decimal(text: str) -> float | None:
    return (
        float(text)
        if DECIMAL_PATTERN.fullmatch(text) and abs(float(text)) < float("inf")
        else None
    )


def parse_timestamp(text: str, iso_pattern: str) -> datetime | None:
    try:
        if re.fullmatch(LOG_TIME_PATTERN, text):
            return datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").astimezone(UTC)
        return datetime.fromisoformat(text) if re.fullmatch(iso_pattern, text) else None
    except ValueError:
        return None


def access_line(record: dict) -> dict:
    line = needed(record["raw_line"], "pattern: message is missing")
    combined = re.fullmatch(
        ACCESS_LOG_PATTERN + r' "(?P<referer>.*?)" "(?P<agent>.*?)".*', line
    )
    match = needed(
        combined or re.fullmatch(ACCESS_LOG_PATTERN, line),
        "pattern: message does not match",
    )
    section, query = (re.search(x, match["target"]) for x in ("^/([^/?]*)", r"\?(.*)"))
    return {
        **{
            name: match.groupdict().get(name)
            for name in ("method", "client", "account")
        },
        **{name: match.groupdict().get(name) for name in ("referer", "agent")},
        "ts": needed(
            parse_timestamp(match["time"], r".{10}T.*(Z|:\d\d)"),
            "date: logged is no real time",
        ),
        "received_at": record["received_at"].replace(microsecond=0),
        "section": section and section[1],
        "query": query and query[1],
        "status": needed(
            parse_integer(match["code"], 0, 2**16), "type: code is no uint16"
        ),
        "http_version": needed(
            parse_decimal(match["version"]), "type: version is no float64"
        ),
        "bytes_sent": needed(
            parse_integer(match["sent"], -(2**63), 2**63), "type: sent is no int64"
        ),
    }


def gateway_line(record: dict) -> dict:
    line = needed(record["raw_line"], "pattern: message is missing")
    match = re.fullmatch(SPACE_DELIMITED_PATTERN, line) or re.fullmatch(
        PIPE_DELIMITED_PATTERN, line
    )
    ended, client, started, method, uri, status, size, delay = needed(
        match, "pattern: message does not match"
    ).groups()
    trace_id = re.match("/query/(.+)", uri)
    return {
        "ts": needed(
            parse_integer(ended, -(2**63) // 1000, 2**63 // 1000),
            "date: ended is no real time",
        ),
        "started_at": needed(
            parse_timestamp(started, r".{19}(\.\d{3})?Z"),
            "date: started is no real time",
        ),
        **{
            "client": client,
            "method": method,
            "uri": uri,
            "trace_id": trace_id and trace_id[1],
        },
        "status": needed(parse_integer(status, 0, 2**16), "type: status is no uint16"),
        "size": needed(parse_integer(size, 0, 2**32), "type: size is no uint32"),
        "delay": (
            None
            if delay is None
            else needed(parse_decimal(delay), "type: delay is no float64")
        ),
    }


def assert_matches_reference_parser(result, records: list[dict], parser) -> None:
    expected = []
    for record in records:
        try:
            fields = parser(record)
        except ValueError as error:
            fields = {"reject_reason": str(error), "reject_line": record["raw_line"]}
        expected.append(
            dict.fromkeys(result.columns) | fields | {"record_id": record["record_id"]}
        )
    assert sum(row["reject_reason"] is None for row in expected) > 0.7 * len(expected)
    assert_same_rows(result, expected)


def test_access_lines(spark, data_dir, sql):
    topic_filter = "topic IN ('site_access', 'proxy_access', 'common_access')"
    records = sql(f"FROM topic_records WHERE {topic_filter}")
    assert_matches_reference_parser(
        web.run_log_parse_spec(spark, data_dir), records, access_line
    )


def test_gateway_lines(spark, data_dir, sql):
    # Compare epoch values, since inputs in a finer time unit overflow Python's datetime range.
    result = web.parse_gateway_lines(spark, data_dir).withColumn(
        "ts", to_epoch("ts", "ms")
    )
    assert_matches_reference_parser(
        result, sql("SELECT *, entry_id AS record_id FROM gateway_lines"), gateway_line
    )
