"""Distributed tracing reports built from a table of spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import floor_div, percent
from tidegauge.functions.text import null_if_empty
from tidegauge.functions.times import Duration, Instant, to_epoch
from tidegauge.operators.filters import filter_time_range, apply_optional_filters
from tidegauge.operators.ranges import sliding_aggregate
from tidegauge.operators.ranking import top, top_per_group
from tidegauge.operators.rollups import additive, maximum, aggregate_measures, minimum
from tidegauge.operators.totals import count_over_time, union_with_label
from tidegauge.reports.rollups import NANOS_PER_MS, SKETCH_COLUMN, duration_sketch

# Status codes that different services use for a failed span.
ERROR_STATUSES = ("STATUS_CODE_ERROR", "Error")

OPERATION_KEYS = ("service_name", "span_name", "span_kind")


def is_error(status_column: str = "span_status_code") -> Column:
    """Return whether the span has an error status, or null if the status is null."""
    return F.col(status_column).isin(*ERROR_STATUSES)


def overview(spans: DataFrame) -> DataFrame:
    """Summarize span, error and trace counts and mean duration in a single row."""
    return spans.agg(
        F.count("*").alias("spans"),
        F.count_if(is_error()).alias("errors"),
        F.count_distinct("trace_id").alias("traces"),
        (F.avg("duration_nano") / NANOS_PER_MS).alias("avg_ms"),
    )


def volume(spans: DataFrame, trace_id: str = "") -> DataFrame:
    """Count spans per 30 seconds and failed spans per minute, optionally for a single trace."""
    measures = {"spans": ("30s", F.lit(True)), "errors": ("1m", is_error())}
    return count_over_time(apply_optional_filters(spans, trace_id=trace_id), measures)


def top_operations(spans: DataFrame, trace_id: str = "", n: int = 30) -> DataFrame:
    """Return the ``n`` most frequent operations with their mean and maximum duration."""
    group_keys = ["span_name", "service_name", "span_kind"]
    stats = (
        apply_optional_filters(spans, trace_id=trace_id)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("spans"),
            (F.avg("duration_nano") / NANOS_PER_MS).alias("avg_ms"),
            (F.max("duration_nano") / NANOS_PER_MS).alias("max_ms"),
        )
    )
    return top(stats, n, ["-spans", *group_keys])


def span_listings(
    spans: DataFrame, n_slowest: int = 30, n_latest: int = 20
) -> DataFrame:
    """Return the slowest and latest spans, with each span's rank in its listing as ``place``."""
    operation_columns = ["span_name", "service_name", "span_kind", "span_status_code"]
    output_columns = ["trace_id", "span_id", "ts", *operation_columns, "duration_ms"]
    spans_with_duration = spans.withColumn(
        "duration_ms", F.col("duration_nano") / NANOS_PER_MS
    )
    sort_keys = ["-measure", *output_columns]

    def get_top_spans(n: int, measure: Column) -> DataFrame:
        return top(
            spans_with_duration.select(*output_columns, measure.alias("measure")),
            n,
            sort_keys,
        )

    listings = {
        "slowest": get_top_spans(n_slowest, F.col("duration_nano")),
        "newest": get_top_spans(n_latest, F.unix_micros("ts")),
    }
    ranked = top_per_group(
        union_with_label("listing", listings),
        ["listing"],
        max(n_slowest, n_latest),
        sort_keys,
    )
    return ranked.select("listing", "place", *output_columns)


def search(
    spans: DataFrame,
    service: str = "",
    operation: str = "",
    min_ms: int = 0,
    n: int = 20,
) -> DataFrame:
    """Find the ``n`` traces with the latest matching spans and summarize each full trace.

    A trace is named after its earliest root span, or its earliest span if it has no root.
    """
    matching_spans = apply_optional_filters(
        spans, service_name=service, span_name=operation
    )
    if min_ms:
        matching_spans = matching_spans.filter(
            F.col("duration_nano") >= min_ms * NANOS_PER_MS
        )
    matching_traces = matching_spans.groupBy("trace_id").agg(
        F.max("ts").alias("matched_at")
    )
    latest_traces = top(matching_traces, n, ["-matched_at", "trace_id"])

    has_parent = null_if_empty(F.col("parent_span_id")).isNotNull()
    root_span = F.min(
        F.struct(has_parent, "ts", "span_id", "service_name", "span_name")
    )
    end_micros = F.unix_micros("ts") + floor_div(
        F.coalesce("duration_nano", F.lit(0)), 1000
    )
    per_trace = spans.join(F.broadcast(latest_traces), "trace_id", "left_semi").groupBy(
        "trace_id"
    )
    return per_trace.agg(
        root_span["service_name"].alias("service_name"),
        root_span["span_name"].alias("span_name"),
        F.min("ts").alias("started"),
        ((F.max(end_micros) - F.unix_micros(F.min("ts"))) / 1000).alias("duration_ms"),
        F.count("*").alias("spans"),
        F.count_if(is_error()).alias("errors"),
        F.count_distinct("service_name").alias("services"),
    )


def waterfall(
    spans: DataFrame,
    trace_id: str = "",
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Return all spans of one trace, regardless of the time range, formatted for a waterfall view.

    If ``trace_id`` is empty, use the trace with the latest span between ``start`` and ``end``.
    """
    candidates = filter_time_range(spans, start, end).select("ts", "trace_id")
    target_trace_id = (
        trace_id or top(candidates, 1, ["-ts", "trace_id"]).select("trace_id").scalar()
    )
    return spans.filter(F.col("trace_id") == target_trace_id).select(
        "trace_id",
        "span_id",
        F.coalesce("parent_span_id", F.lit("")).alias("parent_span_id"),
        "service_name",
        "span_name",
        to_epoch("ts", "ms").alias("start_ms"),
        floor_div(F.col("duration_nano"), NANOS_PER_MS).alias("duration_ms"),
        F.when(is_error(), 2).otherwise(0).alias("status_code"),
        "span_events",
        "request_model",
    )


def timeline(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Union spans and logs, adding each entry's time offset from the first span of its trace."""
    common_columns = ["trace_id", "span_id", "ts"]
    span_columns = ["parent_span_id", "service_name", "span_name", "duration_nano"]
    inputs = {
        "span": spans.select(*common_columns, *span_columns),
        "log": logs.select(*common_columns, "body"),
    }
    trace_starts = spans.groupBy("trace_id").agg(F.min("ts").alias("start"))
    offset = (F.unix_micros("ts") - F.unix_micros("start")).alias("offset_us")
    entries = union_with_label("kind", inputs).join(trace_starts, "trace_id", "left")
    return entries.select(
        "trace_id", "kind", "span_id", "ts", offset, *span_columns, "body"
    )


def rolling_health(
    spans: DataFrame,
    window_duration: Duration = "24h",
    slide_duration: Duration = "30s",
) -> DataFrame:
    """Aggregate each service's span counts, errors and durations over sliding windows.

    The ``slot`` column holds the start of each window.
    """
    duration = F.col("duration_nano")
    measures = {
        "span_count": additive(F.count("*")),
        "error_spans": additive(F.count_if(is_error())),
        "timed": additive(F.count(duration)),
        "total": additive(F.sum(duration.cast("double"))),
        "shortest": minimum(duration),
        "longest": maximum(duration),
    }
    return sliding_aggregate(
        spans, ["service_name"], measures, slide_duration, window_duration
    ).select(
        "service_name",
        "slot",
        "span_count",
        "error_spans",
        percent(F.col("error_spans"), F.col("span_count")).alias("error_rate_pct"),
        (F.col("shortest") / NANOS_PER_MS).alias("min_ms"),
        (F.col("longest") / NANOS_PER_MS).alias("max_ms"),
        (F.try_divide("total", "timed") / NANOS_PER_MS).alias("avg_ms"),
    )


def services(spans: DataFrame) -> DataFrame:
    """Return the distinct non-null service names."""
    return spans.select("service_name").dropna().distinct()


def operations(spans: DataFrame) -> DataFrame:
    """Return the distinct named operations of each service, with their span kinds."""
    return (
        spans.select(*OPERATION_KEYS)
        .dropna(subset=["service_name", "span_name"])
        .distinct()
    )


def service_latency_sketches(spans: DataFrame) -> DataFrame:
    """Build a sketch of span durations for each service."""
    measures = {SKETCH_COLUMN: duration_sketch()}
    return aggregate_measures(spans, {"service_name": F.col("service_name")}, measures)


def sketch_buckets(sketches: DataFrame) -> DataFrame:
    """Explode each sketch into one row per non-empty bucket. Zero values get a null bucket."""
    keys = [name for name in sketches.columns if name != SKETCH_COLUMN]
    bins = sketches.select(
        *keys, f"{SKETCH_COLUMN}.level", F.inline(f"{SKETCH_COLUMN}.bins")
    )
    bucket = F.when(F.col("sign") != 0, F.col("bucket")).alias("bucket")
    return bins.select(*keys, bucket, "level", "n")
