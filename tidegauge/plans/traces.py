"""Plans for ingesting spans and querying service traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.times import Duration, utc_day
from tidegauge.jobs import traces as jobs
from tidegauge.operators.span_trees import span_depths
from tidegauge.operators.totals import union_inputs, union_with_label
from tidegauge.operators.wide import to_cells
from tidegauge.plans.runs import run_batch, run_replay, run_stream
from tidegauge.reports import latency, model_calls, storage, traces
from tidegauge.reports.rollups import NANOS_PER_MS
from tidegauge.sources.edge import edge_events
from tidegauge.sources.landed import (
    EDGE_REQUESTS,
    LOG_RECORDS,
    PUSH_BODIES,
    SPANS,
    During,
)


def ingest_otlp_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream OTLP trace exports into a span table and its service and operation lookup tables."""
    spans_df = run_stream(jobs.stream_otlp_traces, spark, PUSH_BODIES, data_dir).read(
        "spans"
    )
    id_cols = ["request_id", "trace_id", "span_id", "parent_span_id"]
    operation_cols = [
        "service_name",
        "scope_name",
        "span_name",
        "span_kind",
        "span_status_code",
    ]
    llm_cols = ["gen_ai_system", "request_model", "input_tokens", "output_tokens"]
    return spans_df.select(
        *id_cols, "ts", "ts_ns", "duration_nano", *operation_cols, *llm_cols
    )


def append_evolving_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily span batches with schema evolution, and report attribute column completeness."""
    warehouse = run_batch(jobs.append_evolving_spans, spark, PUSH_BODIES, data_dir)
    return storage.column_completeness(
        warehouse.table("wide_spans"), jobs.SPAN_ATTRIBUTES
    )


def stream_attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily trace batches in one stream that adds attribute columns, then unpivot them."""
    payloads_df = PUSH_BODIES.load(spark, data_dir, route="otlp_traces")
    arrival_day = F.unix_date(utc_day("received_at"))
    spans_df = run_replay(
        jobs.stream_wide_spans, payloads_df, arrival_day, "request_id"
    ).read("wide_spans")
    id_cols = ["trace_id", "span_id", "ts"]
    unpivoted_dfs = [
        to_cells(spans_df, source, id_cols, show_kinds=True)
        for source in jobs.ATTRIBUTE_MAPS
    ]
    return union_inputs(*unpivoted_dfs).withColumnRenamed("column_type", "data_type")


def open_traces_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store spans and logs, and fetch every trace referenced by the span and call listings."""
    input_dir = str(data_dir)
    spans_df = SPANS.load(spark, data_dir)
    warehouse = run_batch(
        jobs.store_traces, spark, SPANS, input_dir, logs=LOG_RECORDS.location(input_dir)
    )
    listing_dfs = traces.span_listings(spans_df), model_calls.recent_calls(spans_df)
    trace_id_rows = union_inputs(
        *[df.select("trace_id") for df in listing_dfs]
    ).collect()
    return jobs.open_traces(
        spark, warehouse.path, sorted({row.trace_id for row in trace_id_rows})
    )


def service_rolling_health(
    spark: SparkSession,
    data_dir: str,
    length: Duration = "24h",
    every: Duration = "30s",
) -> DataFrame:
    """Return each service's span count, error rate and duration statistics over a sliding window."""
    health_df = traces.rolling_health(SPANS.load(spark, str(data_dir)), length, every)
    return During.of(data_dir).narrow(health_df, "slot")


def exact_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per edge route, per traced service and per source."""
    requests_df = edge_events(EDGE_REQUESTS.load(spark, data_dir))
    spans_df = SPANS.load(spark, data_dir)
    sources = {
        "edge": requests_df.select("path_group", "latency_ms"),
        "span": spans_df.select("service_name", F.col("duration_nano") / NANOS_PER_MS),
    }
    return latency.percentiles(
        {name: df.toDF("group_name", "ms") for name, df in sources.items()}
    )


def trace_services_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service and operation lookup tables used to browse traces."""
    warehouse = run_batch(jobs.build_trace_lists, spark, SPANS, data_dir)
    return union_with_label(
        "listing", {name: warehouse.read(name) for name in ("services", "operations")}
    )


def latency_sketch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a latency sketch per service, and list its buckets."""
    warehouse = run_batch(jobs.store_service_sketches, spark, SPANS, data_dir)
    return traces.sketch_buckets(warehouse.read("service_latency"))


def span_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return span, error and trace counts and the mean span duration."""
    return traces.overview(SPANS.load(spark, data_dir))


def span_volume(spark: SparkSession, data_dir: str, trace_id: str = "") -> DataFrame:
    """Count spans per 30-second window and failed spans per minute."""
    return traces.volume(SPANS.load(spark, data_dir), trace_id)


def top_operations(spark: SparkSession, data_dir: str, trace_id: str = "") -> DataFrame:
    """Return the 30 most frequent operations."""
    return traces.top_operations(SPANS.load(spark, data_dir), trace_id)


def list_spans(spark: SparkSession, data_dir: str, trace_id: str = "") -> DataFrame:
    """Return the 30 slowest and the 20 most recent spans."""
    return traces.span_listings(SPANS.load(spark, data_dir, trace_id=trace_id))


def trace_search(
    spark: SparkSession,
    data_dir: str,
    service: str = "",
    operation: str = "",
    min_ms: int = 100,
) -> DataFrame:
    """Return the 20 latest traces with a slow span, optionally filtered by service and operation."""
    return traces.search(SPANS.load(spark, data_dir), service, operation, min_ms)


def trace_waterfall(
    spark: SparkSession, data_dir: str, trace_id: str = ""
) -> DataFrame:
    """Return all spans of a trace, defaulting to the one with the latest span in the time range."""
    time_range = During.of(data_dir)
    return traces.waterfall(
        SPANS.load(spark, time_range.location),
        trace_id,
        time_range.start,
        time_range.end,
    )


def trace_tree_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's depth and root ancestor, used to nest it in a waterfall view."""
    return span_depths(SPANS.load(spark, data_dir))
