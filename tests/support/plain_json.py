"""Plain-Python reference parsers for JSON request bodies, used to verify the decoders."""

import itertools
import json
import math
import re
from datetime import datetime

from tests.support.plain_text import from_nanos, format_key_value_pairs, to_nanos

GAME_TAGS = (
    "event_type",
    "platform",
    "game_version",
    "player_id",
    "session_id",
    "level_id",
)
SPAN_KINDS = {1: "INTERNAL", 2: "SERVER", 3: "CLIENT", 4: "PRODUCER", 5: "CONSUMER"}


def parse(text: str | None):
    """Parse strict JSON, returning None for missing or invalid input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def member(parent, key, *types):
    """Return an object member or array element if its type is in ``types``, otherwise None."""
    if isinstance(key, int):
        value = parent[key] if type(parent) is list and key < len(parent) else None
    else:
        value = parent.get(key) if type(parent) is dict else None
    return value if type(value) in types else None


def items(parent, key) -> list:
    return member(parent, key, list) or []


def int64(parent, key) -> int | None:
    text = str(member(parent, key, int, str))
    return (
        int(text) if re.fullmatch("-?[0-9]+", text) and abs(int(text)) < 2**63 else None
    )


def number(parent, key) -> float | None:
    value = member(parent, key, int, float)
    return None if value is None else float(value)


def attributes(parent) -> dict:
    entries = items(parent, "attributes")
    pairs = [
        (member(x, "key", str), _attribute_value(member(x, "value", dict)))
        for x in entries
    ]
    return {key: value for key, value in pairs if key is not None and value is not None}


def _attribute_value(value):
    array_value = member(value, "arrayValue", dict)
    candidates = [
        member(value, "stringValue", str),
        int64(value, "intValue"),
        number(value, "doubleValue"),
        member(value, "boolValue", bool),
        (
            None
            if array_value is None
            else [*map(_attribute_value, items(array_value, "values"))]
        ),
    ]
    return next((candidate for candidate in candidates if candidate is not None), None)


def _format_attributes(attrs: dict) -> str:
    printable = {k: v for k, v in attrs.items() if type(v) in (str, int, bool)}
    return format_key_value_pairs(
        {k: v if type(v) is str else json.dumps(v) for k, v in printable.items()}
    )


def _hex_id(record, key) -> str | None:
    return (member(record, key, str) or "").lower() or None


def _iter_otlp_records(requests: list[dict], signal: str, key: str):
    for request in requests:
        for resource in items(parse(request["body"]), f"resource{signal}"):
            resource_attrs = attributes(member(resource, "resource", dict))
            service, envelope = member(resource_attrs, "service.name", str), {
                **request,
                "resource": resource_attrs,
            }
            for scope in items(resource, f"scope{signal}"):
                scope_name = member(member(scope, "scope", dict), "name", str)
                source_fields = {"service_name": service, "scope_name": scope_name}
                yield from (
                    (envelope, source_fields, record) for record in items(scope, key)
                )


def spans(requests: list[dict]) -> list[dict]:
    """Parse OTLP spans, including the request's ``received_at`` and all span ``attributes``."""
    rows = []
    for request, source_fields, span in _iter_otlp_records(requests, "Spans", "spans"):
        start = int64(span, "startTimeUnixNano")
        end = int64(span, "endTimeUnixNano")
        if start is None or not _hex_id(span, "traceId") or not _hex_id(span, "spanId"):
            continue
        attrs = attributes(span)
        status_code = member(member(span, "status", dict), "code", int)
        rows.append(
            {
                **source_fields,
                "request_id": request["request_id"],
                "trace_id": _hex_id(span, "traceId"),
                "span_id": _hex_id(span, "spanId"),
                "parent_span_id": _hex_id(span, "parentSpanId"),
                "ts": from_nanos(start),
                "ts_ns": start,
                "duration_nano": None if end is None else end - start,
                "span_name": member(span, "name", str),
                "span_kind": "SPAN_KIND_"
                + SPAN_KINDS.get(member(span, "kind", int), "UNSPECIFIED"),
                "span_status_code": "STATUS_CODE_"
                + {1: "OK", 2: "ERROR"}.get(status_code, "UNSET"),
                "gen_ai_system": member(attrs, "gen_ai.system", str),
                "request_model": member(attrs, "gen_ai.request.model", str),
                "input_tokens": member(attrs, "gen_ai.usage.input_tokens", int),
                "output_tokens": member(attrs, "gen_ai.usage.output_tokens", int),
                "received_at": request["received_at"],
                "attributes": attrs,
                "resource": request["resource"],
            }
        )
    return rows


def parse_otlp_logs(requests: list[dict]) -> list[dict]:
    """Parse OTLP log records, defaulting the hostname to the request's sender."""
    rows = []
    for request, source_fields, log in _iter_otlp_records(
        requests, "Logs", "logRecords"
    ):
        if type(log) is not dict:
            continue
        attrs = (
            {} if request["sender"] is None else {"hostname": request["sender"]}
        ) | attributes(log)
        ts_ns = int64(log, "timeUnixNano") or int64(log, "observedTimeUnixNano")
        rows.append(
            {
                **source_fields,
                "request_id": request["request_id"],
                "ts": from_nanos(ts_ns) if ts_ns else request["received_at"],
                "trace_id": _hex_id(log, "traceId"),
                "span_id": _hex_id(log, "spanId"),
                "severity_text": member(log, "severityText", str),
                "body": member(member(log, "body", dict), "stringValue", str),
                "hostname": member(attrs, "hostname", str),
                "attribute_text": _format_attributes(attrs),
            }
        )
    return rows


def otlp_samples(requests: list[dict]) -> list[dict]:
    rows = []
    for request, _, metric in _iter_otlp_records(requests, "Metrics", "metrics"):
        if (name := member(metric, "name", str)) is None:
            continue
        name, unit = name.replace(".", "_"), member(metric, "unit", str)
        is_counter = member(member(metric, "sum", dict), "isMonotonic", bool)
        unit_suffix = {"s": "_seconds", "ms": "_milliseconds", "By": "_bytes"}.get(
            unit, ""
        )
        for suffix in (unit_suffix, "_total" if is_counter else ""):
            name += "" if name.endswith(suffix) else suffix
        for metric_type in ("gauge", "sum", "histogram"):
            for point in items(member(metric, metric_type, dict), "dataPoints"):
                if (ts_ns := int64(point, "timeUnixNano")) is None:
                    continue
                labels = {
                    key.replace(".", "_"): value
                    for key, value in attributes(point).items()
                }
                common_fields = {
                    "request_id": request["request_id"],
                    "label_text": _format_attributes(labels),
                }
                rows += [
                    dict(
                        common_fields,
                        metric=name + sample_suffix,
                        le=le,
                        ts=from_nanos(ts_ns),
                        val=float(val),
                    )
                    for sample_suffix, le, val in _extract_metric_samples(
                        metric_type, point
                    )
                    if val is not None
                ]
    return rows


def _extract_metric_samples(metric_type: str, point: dict) -> list[tuple]:
    if metric_type != "histogram":
        value = number(point, "asDouble")
        return [("", None, int64(point, "asInt") if value is None else value)]
    counts, bounds = items(point, "bucketCounts"), items(point, "explicitBounds")
    counts = [int64(counts, i) for i in range(len(counts))]
    bounds = [number(bounds, i) for i in range(len(bounds))] + [math.inf]
    if len(counts) != len(bounds) or None in counts + bounds:
        return []
    buckets = zip(itertools.repeat("_bucket"), bounds, itertools.accumulate(counts))
    return [
        *buckets,
        ("_count", None, int64(point, "count")),
        ("_sum", None, number(point, "sum")),
    ]


def remote_samples(requests: list[dict]) -> list[dict]:
    """Parse Prometheus remote-write samples, in write order."""
    rows = []
    for request in sorted(requests, key=lambda request: request["request_id"]):
        for series in items(parse(request["body"]), "timeseries"):
            raw_labels = items(series, "labels")
            pairs = [
                (member(pair, "name", str), member(pair, "value", str))
                for pair in raw_labels
            ]
            labels = {
                name: value for name, value in pairs if name is not None and value
            }
            common_fields = {
                "metric": labels.pop("__name__", None),
                "label_text": format_key_value_pairs(labels),
            }
            for sample in items(series, "samples"):
                val = (
                    math.nan
                    if member(sample, "value", str) == "NaN"
                    else number(sample, "value")
                )
                ts_ms = member(sample, "timestamp", int)
                if None not in (common_fields["metric"], val, ts_ms):
                    rows.append(
                        {**common_fields, "ts": from_nanos(ts_ms * 10**6), "val": val}
                    )
    return rows


def parse_loki_logs(requests: list[dict], default_labels: dict) -> list[dict]:
    rows = []
    for request in requests:
        for stream in items(parse(request["body"]), "streams"):
            stream_labels = member(stream, "stream", dict) or {}
            labels = default_labels | {
                name: value
                for name, value in stream_labels.items()
                if type(value) is str
            }
            common_fields = {
                "request_id": request["request_id"],
                "label_text": format_key_value_pairs(labels),
            }
            for entry in items(stream, "values"):
                raw_ts = member(entry, 0, str) or ""
                line = member(entry, 1, str)
                if (
                    re.fullmatch("[0-9]+", raw_ts)
                    and int(raw_ts) < 2**63
                    and line is not None
                ):
                    rows.append(
                        dict(
                            common_fields,
                            ts_ns=int(raw_ts),
                            ts=from_nanos(int(raw_ts)),
                            line=line,
                        )
                    )
    return rows


def parse_container_logs(requests: list[dict]) -> list[dict]:
    rows = []
    for request in requests:
        for entry in items([parse(request["body"])], 0):
            tag, ts_seconds, record = (
                member(entry, 0, str),
                member(entry, 1, int),
                member(entry, 2, dict),
            )
            if None in (tag, ts_seconds, record):
                continue
            field_names = ("container_name", "container_id", "source")
            rows.append(
                {
                    "request_id": request["request_id"],
                    "ts": from_nanos(ts_seconds * 10**9),
                    "body": member(record, "log", str),
                    **{name: member(record, name, str) for name in field_names},
                    "fluent_tag": tag,
                }
            )
    return rows


def parse_indexed_requests(requests: list[dict]) -> list[dict]:
    log_pattern = re.compile(
        r'(?s)(.*?) - - \[(.*?)\] "(.*?) (.*?)" (.*?) (.*?) "-" "(.*?)"'
    )
    rows = []
    for request in requests:
        lines = [
            parse(line) for line in (request["body"] or "").split("\n") if line.strip()
        ]
        for item, (action, document) in enumerate(
            zip(lines[::2], lines[1::2], strict=False)
        ):
            target = member(action, "index", dict) or member(action, "create", dict)
            match = log_pattern.fullmatch(member(document, "message", str) or "")
            if not member(target, "_index", str) or not match:
                continue
            ip_address, raw_ts, method, request_line, status, size, user_agent = (
                match.groups()
            )
            if not all(
                re.fullmatch("[0-9]+", n) and int(n) < 2**31 for n in (status, size)
            ):
                continue
            try:
                ts = datetime.strptime(raw_ts, "%d/%b/%Y:%H:%M:%S %z")
            except ValueError:
                continue
            rows.append(
                {
                    "request_id": request["request_id"],
                    "item": item,
                    "index_name": target["_index"],
                    "ts": ts,
                    "ip_address": ip_address,
                    "http_method": method,
                    "request_line": request_line,
                    "user_agent": user_agent,
                    "status_code": int(status),
                    "response_size": int(size),
                }
            )
    return rows


def game_events(requests: list[dict]) -> list[dict]:
    """Parse game events in write order, skipping any batch that contains an invalid event."""
    defaults = dict.fromkeys(GAME_TAGS) | {"level_id": "", "reason": ""}
    defaults |= {"score": 0, "gold_delta": 0, "duration_ms": 0.0, "amount_usd": 0.0}
    allowed_types = {type(None): (str,), str: (str,), int: (int,), float: (int, float)}

    def decode(event, request: dict) -> dict:
        timestamp_default = {"timestamp_ms": to_nanos(request["received_at"]) // 10**6}
        row = {}
        for name, default in (defaults | timestamp_default).items():
            value = default if event.get(name) is None else event[name]
            if value is not None and type(value) not in allowed_types[type(default)]:
                raise TypeError(name)
            row[name] = float(value) if type(default) is float else value
        return {"ts": from_nanos(row.pop("timestamp_ms") * 10**6), **row}

    rows = []
    for request in sorted(requests, key=lambda request: request["request_id"]):
        payload = parse(request["body"])
        try:
            events = payload if type(payload) is list else [payload]
            rows += [decode(event, request) for event in events]
        except (AttributeError, OverflowError, TypeError):
            continue
    return rows


def last_per_key(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
