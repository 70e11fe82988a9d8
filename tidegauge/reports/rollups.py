"""Standard rollup definitions for access logs and spans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.sketch import LATENCY_SKETCH
from tidegauge.operators.rollups import (
    WINDOW_COLUMN,
    Measure,
    Rollup,
    additive,
    maximum,
    minimum,
    sketched,
)
from tidegauge.operators.totals import union_inputs

# Responses above this many bytes count as large.
LARGE_SIZE_THRESHOLD = 550

SKETCH_COLUMN = "duration_sketch"
NANOS_PER_MS = 1_000_000

ENDPOINT_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def is_model_call() -> Column:
    """Return whether a span is a call to a language model."""
    return F.col("gen_ai_system").isNotNull()


def access_stats() -> Rollup:
    """Define a rollup of requests and response sizes per HTTP status and minute, with no expiry."""
    size = F.col("size")
    return Rollup(
        "access_stats",
        every="1m",
        time="access_time",
        keys={"status": "status"},
        measures={
            "total_logs": additive(F.count("*")),
            "min_size": minimum(size),
            "max_size": maximum(size),
            "total_size": additive(F.sum(size)),
            "high_size_count": additive(
                F.count_if(size > LARGE_SIZE_THRESHOLD).cast("double")
            ),
        },
        derived={"avg_size": F.col("total_size") / F.col("total_logs")},
    )


def token_usage() -> Rollup:
    """Define a rollup of call and token counts per model and minute."""
    token_measures = {
        "total_input_tokens": additive(F.sum(F.col("input_tokens").cast("double"))),
        "total_output_tokens": additive(F.sum(F.col("output_tokens").cast("double"))),
    }
    return _build_model_rollup("token_usage", {}, token_measures)


def model_status() -> Rollup:
    """Define a rollup of call counts per model, status and minute."""
    return _build_model_rollup("model_status", {"span_status": "span_status_code"}, {})


def model_latency() -> Rollup:
    """Define a rollup of call counts and latency sketches per model and minute."""
    return _build_model_rollup("model_latency", {}, {SKETCH_COLUMN: duration_sketch()})


def server_latency() -> Rollup:
    """Define a 30-second rollup of request counts and latency sketches per HTTP endpoint."""
    return Rollup(
        "server_latency",
        every="30s",
        where=F.col("span_kind") == "SPAN_KIND_SERVER",
        keys={"span_name": "span_name"},
        measures={
            "request_count": additive(F.count("span_name")),
            "span_count": additive(F.count("*")),
            SKETCH_COLUMN: duration_sketch(),
        },
        expire_after="1h",
    )


def operation_throughput() -> Rollup:
    """Define a 30-second rollup of spans per operation and kind, counting only named spans."""
    return Rollup(
        "operation_throughput",
        every="30s",
        keys={"span_name": "span_name", "span_kind": "span_kind"},
        measures={"total_count": additive(F.count("span_name"))},
        expire_after="1h",
    )


def scope_latency(scope: str = "opentelemetry.instrumentation.django") -> Rollup:
    """Define a 30-second rollup of latency sketches per operation for one instrumentation scope."""
    return Rollup(
        "scope_latency",
        every="30s",
        where=F.col("scope_name") == scope,
        keys={"span_name": "span_name"},
        measures={SKETCH_COLUMN: duration_sketch()},
        expire_after="30m",
    )


STANDARD_ROLLUPS = {
    "access_stats": access_stats,
    "token_usage": token_usage,
    "model_status": model_status,
    "model_latency": model_latency,
    "server_latency": server_latency,
    "operation_throughput": operation_throughput,
    "scope_latency": scope_latency,
}


def duration_sketch() -> Measure:
    """Return a sketch measure of span durations, excluding negative durations."""
    return sketched(F.when(F.col("duration_nano") >= 0, F.col("duration_nano")))


def with_latency_quantiles(
    rollup: DataFrame, quantiles: Mapping[str, float], unit_nanos: int = NANOS_PER_MS
) -> DataFrame:
    """Add a column per quantile of a rollup's latency sketch, in milliseconds by default."""
    return rollup.withColumns(
        {
            name: LATENCY_SKETCH.quantile(SKETCH_COLUMN, q) / unit_nanos
            for name, q in quantiles.items()
        }
    )


def operation_totals(throughput: DataFrame, latency: DataFrame) -> DataFrame:
    """Aggregate both rollups into span, request and window counts and percentiles per operation.

    Bucket counts are pre-aggregated before the sketches are merged, so task memory stays bounded
    regardless of the time range.
    """
    combined = union_inputs(throughput, latency.drop(SKETCH_COLUMN))
    counts = combined.groupBy("span_name").agg(
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("total_count", "request_count")
        ],
        F.count_distinct(WINDOW_COLUMN).alias("windows"),
    )
    bins = latency.select(
        "span_name", f"{SKETCH_COLUMN}.level", F.inline(f"{SKETCH_COLUMN}.bins")
    )
    bin_totals = bins.groupBy("span_name", "level", "sign", "bucket").agg(
        F.sum("n").alias("n")
    )
    single_bin_sketch = F.struct(
        "level", F.array(F.struct("sign", "bucket", "n")).alias("bins")
    )
    merged_sketch = LATENCY_SKETCH.merge(F.collect_list(single_bin_sketch)).alias(
        SKETCH_COLUMN
    )
    sketches = bin_totals.groupBy(F.col("span_name").alias("sketched")).agg(
        merged_sketch
    )
    joined = counts.join(
        sketches, F.col("span_name").eqNullSafe(F.col("sketched")), "left"
    )
    return with_latency_quantiles(joined, ENDPOINT_QUANTILES).drop(
        "sketched", SKETCH_COLUMN
    )


def _build_model_rollup(
    name: str, keys: Mapping[str, str], measures: Mapping[str, Measure]
) -> Rollup:
    """Build a rollup of model calls per model and minute.

    Calls with a null model form their own group but are excluded from ``request_count``.
    """
    return Rollup(
        name,
        every="1m",
        where=is_model_call(),
        keys={"model": "request_model", **keys},
        measures={"request_count": additive(F.count("request_model")), **measures},
        expire_after="24h",
    )
