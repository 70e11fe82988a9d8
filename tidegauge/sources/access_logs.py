"""Parsers for web access logs (combined and common formats) and application server request logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.json_values import as_number, as_string, is_present, parse_json
from tidegauge.functions.text import capture_groups
from tidegauge.functions.times import parse_time, time_bucket
from tidegauge.sources.log_spec import (
    Date,
    Dissect,
    Epoch,
    JsonFields,
    LogSpec,
    OutputColumn,
    Regex,
)
from tidegauge.sources.rejects import first_reason, reject
from tidegauge.tables.spec import TAG, TIMESTAMP

# Timestamp formats for access logs and server logs.
LOG_TIME_FORMAT = "%d/%b/%Y:%H:%M:%S %z"
SERVER_TIME_FORMAT = "%Y-%m-%d %H:%M:%S%.6f"

# Regex for the combined log format. Captures the client, the timestamp and REQUEST_FIELDS.
COMBINED_LINE_PATTERN = r'(\S+) \S+ \S+ \[([^\]]+)\] "(\S+)\s+(\S+)\s+(\S+)" (\d{3}) (\d+) "([^"]*)" "([^"]*)".*'
REQUEST_FIELDS = ("method", "uri", "protocol", "status", "size", "referer", "agent")

# Regexes that extract the platform from a user agent, and the endpoint and trace ID from a URI.
PLATFORM_PATTERN = r"(?>.*? \()(.*?); .*"
ENDPOINT_AND_TRACE_PATTERN = r".*?(/[a-zA-Z]+)/?(.*)"

# Dissect patterns for site logs with no user or referer, the same format with the request line
# left unsplit, and the common log format.
SITE_LINE_PATTERN = '%{ip} - - [%{time}] "%{method} %{path} %{protocol}" %{status} %{size} "-" "%{user_agent}"'
INDEXED_LINE_PATTERN = (
    '%{ip_address} - - [%{time}] "%{http_method} %{request_line}" '
    '%{status_code} %{response_size} "-" "%{user_agent}"'
)
COMMON_LINE_PATTERN = (
    '%{ip_address} - %{user_name} [%{time}] "%{http_method} %{request_path} HTTP/%{http_version}" '
    "%{status_code} %{response_size}"
)

SITE_LOG = LogSpec(
    steps=[
        Dissect("message", [SITE_LINE_PATTERN]),
        Date("time", [LOG_TIME_FORMAT]),
        Epoch("received_at", "ms"),
    ],
    outputs=[
        OutputColumn("event_time", "timestamp", TIMESTAMP, source="time"),
        OutputColumn("received_at", "timestamp"),
        OutputColumn("ip"),
        OutputColumn("method", role=TAG),
        OutputColumn("path", fulltext=True),
        OutputColumn("protocol", role=TAG),
        OutputColumn("user_agent", fulltext=True),
        OutputColumn("status", "uint32", TAG),
        OutputColumn("size", "uint32"),
    ],
)
INDEXED_LOG = LogSpec(
    steps=[Dissect("message", [INDEXED_LINE_PATTERN]), Date("time", [LOG_TIME_FORMAT])],
    outputs=[
        OutputColumn("ts", "timestamp", TIMESTAMP, source="time"),
        OutputColumn("ip_address", role=TAG),
        OutputColumn("http_method", role=TAG),
        OutputColumn("request_line", fulltext=True),
        OutputColumn("user_agent", fulltext=True),
        OutputColumn("status_code", "uint31", TAG),
        OutputColumn("response_size", "uint31"),
    ],
)
COMMON_LOG = LogSpec(
    steps=[Dissect("message", [COMMON_LINE_PATTERN]), Date("time", [LOG_TIME_FORMAT])],
    outputs=[
        OutputColumn("ts", "timestamp", TIMESTAMP, source="time"),
        OutputColumn("ip_address", role=TAG),
        OutputColumn("user_name"),
        OutputColumn("http_method", role=TAG),
        OutputColumn("request_path", fulltext=True),
        OutputColumn("http_version", role=TAG),
        OutputColumn("status_code", "uint31", TAG),
        OutputColumn("response_size", "uint31"),
    ],
)

# Template specs for proxy and application logs, to copy and customize. They accept the same lines
# as ``decode_proxy`` and ``decode_server``, which compute only the columns that a report reads.
PROXY_LOG = LogSpec(
    steps=[
        Regex(
            "message",
            [
                r"(?s)\A(?<client>\S+) \S+ \S+ \[(?<time>[^\]]+)\] "
                r'"(?<method>\S+)\s+(?<uri>\S+)\s+(?<protocol>\S+)" (?<status>\d{3}) (?<size>\d+) '
                r'"(?<referer>[^"]*)" "(?<agent>[^"]*)"'
            ],
            must_match=True,
        ),
        Date("message_time", [LOG_TIME_FORMAT]),
        Dissect("message_agent", ["%{} (%{ua_platform}; %{}"]),
        Regex("message_uri", [r"(?s)(?<endpoint>/[a-zA-Z]+)/?(?<trace_id>.*)"]),
    ],
    outputs=[
        OutputColumn("access_time", "timestamp", TIMESTAMP, source="message_time"),
        OutputColumn("host", role=TAG, source="shipper"),
        OutputColumn("client", source="message_client"),
        OutputColumn("ua_platform"),
        OutputColumn("referer", source="message_referer"),
        OutputColumn("method", source="message_method"),
        OutputColumn("endpoint", source="message_uri_endpoint"),
        OutputColumn("trace_id", source="message_uri_trace_id", fulltext=True),
        OutputColumn("protocol", source="message_protocol"),
        OutputColumn("status", "uint16", source="message_status"),
        OutputColumn("size", "float64", source="message_size"),
        OutputColumn("agent", source="message_agent"),
    ],
)
SERVER_LOG = LogSpec(
    steps=[
        JsonFields(
            "message",
            dict(
                timestamp="string",
                trace_id="string",
                payload_size="number",
                delay="number",
            ),
        ),
        Date("timestamp", [SERVER_TIME_FORMAT]),
        Epoch("timestamp", "ms"),
    ],
    outputs=[
        OutputColumn("ts", "timestamp", TIMESTAMP, source="timestamp"),
        OutputColumn("trace_id", fulltext=True),
        OutputColumn("payload_size", "float64"),
        OutputColumn("delay", "float64"),
    ],
)


def decode_combined(records: DataFrame, source_id: str = "record_id") -> DataFrame:
    """Parse each ``raw_line`` in the combined log format, converting its timestamp to UTC."""
    requests, reject_reason = _parse_combined(records)
    rejection = reject(reject_reason, source_id, "raw_line")
    return requests.select(
        source_id, "access_time", "client", *REQUEST_FIELDS, rejection
    )


def with_combined_fields(records: DataFrame) -> DataFrame:
    """Add the combined log fields parsed from ``raw_line``; all are null if the line is invalid."""
    requests, reject_reason = _parse_combined(records)
    field_names = ("access_time", "client", *REQUEST_FIELDS)
    parsed_columns = [
        F.when(reject_reason.isNull(), F.col(name)).alias(name) for name in field_names
    ]
    return requests.select(*records.columns, *parsed_columns)


def decode_proxy(records: DataFrame, source_id: str = "record_id") -> DataFrame:
    """Parse combined logs, extracting the user agent platform and the URI's endpoint and trace ID.

    For example, ``/query/a-b`` yields the endpoint ``/query`` and the trace ID ``a-b``. Lines whose
    user agent has no platform are rejected.
    """
    requests, reject_reason = _parse_combined(records)
    platform = F.get(capture_groups(F.col("agent"), PLATFORM_PATTERN, 1), 0)
    uri_groups = capture_groups(F.col("uri"), ENDPOINT_AND_TRACE_PATTERN, 2)
    missing_platform_reason = F.when(
        F.col("ua_platform").isNull(), "pattern: the agent names no platform"
    )
    return with_column_computed_once(requests, "ua_platform", platform).select(
        "access_time",
        "client",
        "ua_platform",
        "referer",
        "method",
        F.get(uri_groups, 0).alias("endpoint"),
        F.get(uri_groups, 1).alias("trace_id"),
        "protocol",
        "status",
        "size",
        "agent",
        reject(
            F.coalesce(reject_reason, missing_platform_reason), source_id, "raw_line"
        ),
    )


def decode_server(
    records: DataFrame, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Parse JSON server logs into ``ts``, ``trace_id``, ``payload_size`` and ``delay``.

    Only the timestamp is required, but a line is rejected if one of these has the wrong type.
    """
    field_parsers = {
        "trace_id": as_string,
        "payload_size": as_number,
        "delay": as_number,
    }
    json_schema = ", ".join(f"{name} variant" for name in ("timestamp", *field_parsers))
    line = F.col("line")
    parsed_lines = with_column_computed_once(
        records, "line", parse_json("raw_line", json_schema)
    )
    parsed_lines = parsed_lines.withColumn("time", as_string(line["timestamp"]))
    field_values = {name: parse(line[name]) for name, parse in field_parsers.items()}
    reject_reason = first_reason(
        (line.isNull(), "pattern: the line is no JSON object"),
        (F.col("ts").isNull(), "date: timestamp is no real time"),
        *[
            (
                is_present(line[name]) & value.isNull(),
                f"type: {name} has the wrong type",
            )
            for name, value in field_values.items()
        ],
    )
    return with_column_computed_once(
        parsed_lines, "ts", parse_time(F.col("time"), [SERVER_TIME_FORMAT])
    ).select(
        *keep,
        time_bucket("ts", "1ms").alias("ts"),
        *[value.alias(name) for name, value in field_values.items()],
        reject(reject_reason, "record_id", "raw_line"),
    )


def _parse_combined(records: DataFrame) -> tuple[DataFrame, Column]:
    """Return the records with parsed field columns, and a reject reason that is null if valid."""
    field_names = ("client", "time", *REQUEST_FIELDS)
    groups = capture_groups(F.col("raw_line"), COMBINED_LINE_PATTERN, len(field_names))
    fields = {name: F.get("groups", i) for i, name in enumerate(field_names)}
    fields |= {
        "status": fields["status"].cast("int"),
        "size": fields["size"].cast("double"),
    }
    requests = with_column_computed_once(records, "groups", groups).withColumns(fields)
    reject_reason = first_reason(
        (F.col("client").isNull(), "pattern: not a combined log line"),
        (F.col("access_time").isNull(), "date: no real time"),
    )
    return (
        with_column_computed_once(
            requests, "access_time", parse_time(F.col("time"), [LOG_TIME_FORMAT])
        ),
        reject_reason,
    )
