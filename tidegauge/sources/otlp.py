"""OpenTelemetry exports in OTLP/JSON: traces, metrics and logs."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.cells import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    JSON,
    STRING,
    cell,
    typed_value,
)
from tidegauge.functions.columns import (
    array_sum,
    evaluate_once,
    last_per_key,
    with_column_computed_once,
)
from tidegauge.functions.json_values import (
    as_boolean,
    as_int64,
    as_integer,
    as_number,
    as_string,
    is_present,
)
from tidegauge.functions.labels import label_pair
from tidegauge.functions.numbers import INFINITY
from tidegauge.functions.text import null_if_empty
from tidegauge.functions.times import from_epoch
from tidegauge.operators.relabel import insert_attributes
from tidegauge.sources.bodies import explode_json_items, build_reject_column, unnest
from tidegauge.sources.rejects import REJECT_COLUMN

# The names of the protocol's span kinds and status codes, by their numbers from 0.
SPAN_KINDS = ("UNSPECIFIED", "INTERNAL", "SERVER", "CLIENT", "PRODUCER", "CONSUMER")
STATUS_CODES = ("UNSET", "OK", "ERROR")

# The suffix that a metric's unit adds to its name.
UNIT_SUFFIXES = {"s": "_seconds", "ms": "_milliseconds", "By": "_bytes"}

# Span attributes that get a column of their own, so that scans can prune and filter on them.
PROMOTED_SPAN_ATTRIBUTES = {
    "gen_ai_system": ("gen_ai.system", STRING),
    "gen_ai_operation": ("gen_ai.operation.name", STRING),
    "request_model": ("gen_ai.request.model", STRING),
    "response_model": ("gen_ai.response.model", STRING),
    "input_tokens": ("gen_ai.usage.input_tokens", BIGINT),
    "output_tokens": ("gen_ai.usage.output_tokens", BIGINT),
}

_SCALAR_FIELDS = (
    "stringValue: variant, intValue: variant, doubleValue: variant, boolValue: variant"
)
_ELEMENTS_SCHEMA = f"array<struct<{_SCALAR_FIELDS}, arrayValue: variant>>"
_VALUE_SCHEMA = (
    f"struct<{_SCALAR_FIELDS}, arrayValue: struct<values: {_ELEMENTS_SCHEMA}>>"
)
_ATTRIBUTES_FIELD = f"attributes: array<struct<key: variant, value: {_VALUE_SCHEMA}>>"
_SPAN_SCHEMA = f"""struct<traceId: variant, spanId: variant, parentSpanId: variant, name: variant,
    kind: variant, startTimeUnixNano: variant, endTimeUnixNano: variant, {_ATTRIBUTES_FIELD},
    events: variant, status: struct<code: variant>>"""
_LOG_RECORD_SCHEMA = f"""struct<timeUnixNano: variant, observedTimeUnixNano: variant,
    severityText: variant, body: struct<stringValue: variant>, {_ATTRIBUTES_FIELD}, traceId: variant,
    spanId: variant>"""
_POINTS_SCHEMA = f"""struct<isMonotonic: variant, dataPoints: array<struct<{_ATTRIBUTES_FIELD},
    timeUnixNano: variant, asDouble: variant, asInt: variant, count: variant, sum: variant,
    bucketCounts: array<variant>, explicitBounds: array<variant>>>>"""
_METRIC_SCHEMA = f"""struct<name: variant, unit: variant, gauge: {_POINTS_SCHEMA}, sum: {_POINTS_SCHEMA},
    histogram: {_POINTS_SCHEMA}>"""

# The parts of a list's compact JSON besides its scalars, each with its plain form.
_ARRAY_TOKEN_REPLACEMENTS = {
    '{"arrayValue":{"values":[': "[",
    '{"arrayValue":{}}': "[]",
    "]}}": "]",
    "{}": "null",
    "null": "null",
    ",": ",",
}
_ARRAY_SCALAR_PATTERN = r'\{"\w+Value":(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[]++)\}'
_ARRAY_TOKEN_PATTERN = "|".join(
    [_ARRAY_SCALAR_PATTERN, *map(re.escape, _ARRAY_TOKEN_REPLACEMENTS)]
)


def decode_spans(bodies: DataFrame) -> DataFrame:
    """One row per span, with the columns of the landed span table and all attributes as cells."""
    span = F.col("record")
    attributes = F.col("span_attributes")
    records = _flatten_records(bodies, "Spans", "spans", _SPAN_SCHEMA).withColumns(
        {
            "trace_id": _normalize_hex_id(span["traceId"]),
            "span_id": _normalize_hex_id(span["spanId"]),
            "ts_ns": as_int64(span["startTimeUnixNano"]),
            "span_attributes": _parse_attributes(span["attributes"]),
        }
    )
    checks = [
        (
            F.col("trace_id").isNull() | F.col("span_id").isNull(),
            "span lacks a trace or span id",
        ),
        (F.col("ts_ns").isNull(), "span lacks a start time"),
    ]
    reasons = _get_attribute(attributes, "gen_ai.response.finish_reasons", JSON)
    return records.select(
        "request_id",
        "trace_id",
        "span_id",
        _normalize_hex_id(span["parentSpanId"]).alias("parent_span_id"),
        from_epoch(F.col("ts_ns"), "ns").alias("ts"),
        "ts_ns",
        "received_at",
        F.try_subtract(as_int64(span["endTimeUnixNano"]), F.col("ts_ns")).alias(
            "duration_nano"
        ),
        "service_name",
        "scope_name",
        as_string(span["name"]).alias("span_name"),
        _enum_name(span["kind"], "SPAN_KIND_", SPAN_KINDS).alias("span_kind"),
        _enum_name(span["status"]["code"], "STATUS_CODE_", STATUS_CODES).alias(
            "span_status_code"
        ),
        F.when(is_present(span["events"]), F.to_json(span["events"])).alias(
            "span_events"
        ),
        *[
            _get_attribute(attributes, key, kind).alias(name)
            for name, (key, kind) in PROMOTED_SPAN_ATTRIBUTES.items()
        ],
        F.from_json(reasons, "array<string>").alias("finish_reasons"),
        "span_attributes",
        "resource_attributes",
        build_reject_column(checks, F.to_json(span)),
    )


def decode_logs(
    bodies: DataFrame,
    insert: Mapping[str, str | Column] | None = None,
    promote: Sequence[str] = (),
) -> DataFrame:
    """One row per log record, timed by its own clock, else its observer's, else its arrival.

    Args:
        insert: Text attributes to add where a record lacks them: constants, or columns of a body.
        promote: Attributes whose text also becomes a column of the same name.
    """
    log = F.col("record")
    records = _flatten_records(bodies, "Logs", "logRecords", _LOG_RECORD_SCHEMA)
    records = with_column_computed_once(
        records, "sent", _parse_attributes(log["attributes"])
    )
    records = records.withColumn(
        "log_attributes", insert_attributes(F.col("sent"), insert or {})
    )
    times = [as_int64(log[name]) for name in ("timeUnixNano", "observedTimeUnixNano")]
    timed = records.withColumn(
        "ts_ns", F.coalesce(*[F.when(time != 0, time) for time in times])
    )
    return timed.select(
        "request_id",
        F.coalesce(from_epoch(F.col("ts_ns"), "ns"), F.col("received_at")).alias("ts"),
        _normalize_hex_id(log["traceId"]).alias("trace_id"),
        _normalize_hex_id(log["spanId"]).alias("span_id"),
        as_string(log["severityText"]).alias("severity_text"),
        as_string(log["body"]["stringValue"]).alias("body"),
        "scope_name",
        "service_name",
        *[
            F.try_element_at("log_attributes", F.lit(key))["text"].alias(key)
            for key in promote
        ],
        "log_attributes",
        "resource_attributes",
        build_reject_column(
            [(log.isNull(), "log record is no object")], F.to_json(log)
        ),
    )


def decode_metrics(bodies: DataFrame) -> DataFrame:
    """Samples under Prometheus-style names: ``metric``, ``label_set``, ``le``, ``ts`` and ``val``.

    Gauges and sums give a sample per point. Histograms give the cumulative ``_bucket`` series,
    with their bound in ``le``, and ``_count`` and ``_sum``. Summaries give nothing. ``position``
    rises through a body, to tell which write came last.
    """
    metric, point = F.col("record"), F.col("point")
    is_counter = as_boolean(metric["sum"]["isMonotonic"])
    metrics = _flatten_records(
        bodies, "Metrics", "metrics", _METRIC_SCHEMA
    ).withColumns(
        {
            "name": normalize_metric_name(
                as_string(metric["name"]), as_string(metric["unit"]), is_counter
            ),
            "is_histogram": metric["gauge"].isNull() & metric["sum"].isNull(),
            "points": F.coalesce(metric["gauge"], metric["sum"], metric["histogram"])[
                "dataPoints"
            ],
        }
    )
    value = F.coalesce(as_number(point["asDouble"]), as_int64(point["asInt"]))
    single = F.when(value.isNotNull(), F.array(_build_sample("", F.lit(None), value)))
    readings = F.when(F.col("is_histogram"), _build_histogram_samples(point)).otherwise(
        single
    )
    points = with_column_computed_once(
        unnest(metrics.drop("record"), "points", "point"), "readings", readings
    )
    checks = [
        (F.col("name").isNull(), "metric lacks a name"),
        (F.col("ts_ns").isNull(), "point lacks a time"),
        (
            F.col("readings").isNull() & F.col("is_histogram"),
            "bucket counts do not fit the bounds",
        ),
        (F.col("readings").isNull(), "point lacks a value"),
    ]
    decoded = points.withColumn("ts_ns", as_int64(point["timeUnixNano"])).select(
        "request_id",
        F.array("item_at", "scoped_at", "record_at", "point_at").alias("position"),
        "name",
        "readings",
        attributes_to_labels(_parse_attributes(point["attributes"]), dots="_").alias(
            "label_set"
        ),
        from_epoch(F.col("ts_ns"), "ns").alias("ts"),
        build_reject_column(checks, F.to_json(point)),
    )
    numbered = F.posexplode_outer(
        F.when(F.col(REJECT_COLUMN).isNull(), F.col("readings"))
    )
    return decoded.select("*", numbered.alias("reading_at", "reading")).select(
        "request_id",
        F.array_append("position", F.col("reading_at")).alias("position"),
        F.concat("name", "reading.suffix").alias("metric"),
        "label_set",
        "reading.le",
        "ts",
        "reading.val",
        REJECT_COLUMN,
    )


def normalize_metric_name(name: Column, unit: Column, is_counter: Column) -> Column:
    """Replace dots, then add the unit's suffix and a counter's ``_total`` unless they are there."""

    def suffixed(text: Column, suffix: Column) -> Column:
        return F.when(~text.endswith(suffix), F.concat(text, suffix)).otherwise(text)

    unit_suffix = F.coalesce(
        *[F.when(unit == key, end) for key, end in UNIT_SUFFIXES.items()]
    )
    suffixes = F.array(unit_suffix, F.when(is_counter, "_total"))
    return F.aggregate(suffixes, F.translate(name, ".", "_"), suffixed)


def attributes_to_labels(attributes: Column, dots: str = ".") -> Column:
    """The string, integer and boolean cells as a label set, with ``dots`` for dots in names."""
    printable = F.map_filter(
        attributes, lambda _, item: item["kind"].isin(STRING, BIGINT, BOOLEAN)
    )
    pairs = F.transform(
        F.map_entries(printable),
        lambda entry: label_pair(
            F.translate(entry["key"], ".", dots), entry["value"]["text"]
        ),
    )
    return F.sort_array(pairs)


def _flatten_records(
    bodies: DataFrame, signal: str, member: str, shape: str
) -> DataFrame:
    """Flatten resources and scopes into a row per ``record``. Each level is decoded only once."""
    scope_shape = f"struct<scope: struct<name: variant>, {member}: array<{shape}>>"
    item_shape = f"struct<resource: struct<{_ATTRIBUTES_FIELD}>, scope{signal}: array<{scope_shape}>>"
    service = _get_attribute(F.col("resource_attributes"), "service.name", STRING)
    resources = (
        explode_json_items(bodies, f"resource{signal}", item_shape)
        .withColumn(
            "resource_attributes", _parse_attributes(F.col("item.resource.attributes"))
        )
        .withColumn("service_name", service)
    )
    scopes = unnest(resources, f"item.scope{signal}", "scoped")
    named_scopes = scopes.withColumn(
        "scope_name", as_string(F.col("scoped.scope.name"))
    )
    return unnest(named_scopes, f"scoped.{member}", "record")


def _parse_attributes(attributes: Column) -> Column:
    """An attribute list as a map of cells, empty if absent. Unreadable attributes are left out."""

    def entry(item: Column) -> Column:
        return F.struct(
            as_string(item["key"]).alias("key"),
            _value_to_cell(item["value"]).alias("value"),
        )

    entries = F.transform(F.coalesce(attributes, F.array()), entry)
    readable = F.filter(
        entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull()
    )
    return F.map_from_entries(last_per_key(readable, "key"))


def _value_to_cell(value: Column) -> Column:
    def element_json(item: Column) -> Column:
        others = [item[name] for name in ("stringValue", "doubleValue", "boolValue")]
        number = item["intValue"].try_cast("long").cast("string")
        inner_list = _unwrap_array_json(F.to_json(item["arrayValue"]))
        return F.coalesce(
            number, F.to_json(F.coalesce(*others)), inner_list, F.lit("null")
        )

    elements = F.array_join(
        F.transform(value["arrayValue"]["values"], element_json), ","
    )
    array_text = F.concat_ws("", F.lit("["), elements, F.lit("]"))
    by_kind = {
        STRING: as_string(value["stringValue"]),
        BIGINT: as_int64(value["intValue"]),
        DOUBLE: as_number(value["doubleValue"]),
        BOOLEAN: as_boolean(value["boolValue"]),
        JSON: F.when(value["arrayValue"].isNotNull(), array_text),
    }
    return F.coalesce(
        *[F.when(v.isNotNull(), cell(kind, v)) for kind, v in by_kind.items()]
    )


def _unwrap_array_json(list_json: Column) -> Column:
    """The JSON of an ``arrayValue`` as a plain list. A declared shape cannot nest without end."""

    def plain(part: Column) -> Column:
        scalar = F.regexp_replace(
            part, r'^\{"intValue":"?(-?\d+)"?\}$|^\{"\w+":|\}$', "$1"
        )
        return F.coalesce(F.try_element_at(marks, part), scalar)

    marks = F.from_json(
        F.lit(json.dumps(_ARRAY_TOKEN_REPLACEMENTS)), "map<string, string>"
    )
    wrapped = F.concat(F.lit('{"arrayValue":'), list_json, F.lit("}"))
    parts = F.regexp_extract_all(wrapped, F.lit(_ARRAY_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(parts, plain), "")


def _get_attribute(attributes: Column, key: str, kind: str) -> Column:
    return typed_value(F.try_element_at(attributes, F.lit(key)), kind)


def _normalize_hex_id(value: Column) -> Column:
    return F.lower(null_if_empty(as_string(value)))


def _enum_name(value: Column, prefix: str, names: Sequence[str]) -> Column:
    """The name of a number; the first name for one that is absent or unknown."""
    full_names = [prefix + name for name in names]
    known = F.get(F.lit(full_names), as_integer(value).try_cast("int"))
    return F.coalesce(known, F.lit(full_names[0]))


def _build_sample(suffix: str, le: Column, value: Column) -> Column:
    bound = le.cast("double").alias("le")
    number = value.cast("double").alias("val")
    return F.struct(F.lit(suffix).alias("suffix"), bound, number)


def _build_histogram_samples(point: Column) -> Column:
    """Running bucket counts, then count and sum; null unless counts outnumber bounds by one."""
    counts = F.transform(point["bucketCounts"], as_int64)
    finite_bounds = F.transform(
        F.coalesce(point["explicitBounds"], F.array()), as_number
    )
    bounds = F.array_append(finite_bounds, INFINITY)
    totals = F.array(
        _build_sample("_count", F.lit(None), as_int64(point["count"])),
        _build_sample("_sum", F.lit(None), as_number(point["sum"])),
    )

    def readings(buckets: Column) -> Column:
        running = F.transform(
            buckets,
            lambda b, i: _build_sample(
                "_bucket", b["le"], array_sum(F.slice(buckets, 1, i + 1)["n"])
            ),
        )
        fits = F.forall(
            buckets, lambda bucket: bucket["le"].isNotNull() & bucket["n"].isNotNull()
        )
        return F.when(
            fits, F.concat(running, F.filter(totals, lambda r: r["val"].isNotNull()))
        )

    buckets = F.zip_with(
        bounds, counts, lambda le, n: F.struct(le.alias("le"), n.alias("n"))
    )
    return evaluate_once(buckets, readings)
