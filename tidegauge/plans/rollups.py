"""Plans that incrementally maintain rollups from streams and downsample stored rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.times import (
    Duration,
    floor_micros,
    duration_micros,
    nearest_moment,
)
from tidegauge.jobs import panels, sql
from tidegauge.jobs import rollups as jobs
from tidegauge.operators.ranking import top
from tidegauge.operators.rollups import WINDOW_COLUMN, Rollup
from tidegauge.operators.totals import equal_blocks, union_inputs
from tidegauge.plans.runs import run_in_steps, run_replay, run_stream
from tidegauge.reports import rollups
from tidegauge.reports.rollups import ENDPOINT_QUANTILES, with_latency_quantiles
from tidegauge.scratch import materialize, new_scratch_path
from tidegauge.sources.access_logs import decode_proxy
from tidegauge.sources.landed import GAME_EVENTS, SPANS, TOPIC_RECORDS
from tidegauge.sources.rejects import accepted

_SIZE_COLUMNS = ("min_size", "max_size", "avg_size", "high_size_count")


def flow_access_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate request counts and sizes per HTTP status and minute."""
    sink_df = run_stream(jobs.start_access_flow, spark, TOPIC_RECORDS, data_dir).read(
        "access_stats"
    )
    return sink_df.select(
        "status", WINDOW_COLUMN, "total_logs", *_SIZE_COLUMNS, "update_at"
    )


def flow_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate request counts and token usage per model and minute."""
    sink_df = _run_span_flow(spark, data_dir, rollups.token_usage())
    return sink_df.drop("update_at")


def flow_model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count calls per model, status and minute."""
    return _run_span_flow(spark, data_dir, rollups.model_status()).drop("update_at")


def flow_operation_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count spans per operation, span kind and 30-second window."""
    return _run_span_flow(spark, data_dir, rollups.operation_throughput()).drop(
        "update_at"
    )


def flow_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a latency sketch per model and minute, and return its p50 and p95."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    latency_df = with_latency_quantiles(
        _run_span_flow(spark, data_dir, rollups.model_latency()), quantiles
    )
    rounded_cols = [F.round(name, 1).alias(name) for name in quantiles]
    return latency_df.select("model", WINDOW_COLUMN, "request_count", *rounded_cols)


def flow_server_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a latency sketch per endpoint and 30-second window, and return three percentiles."""
    sink_df = _run_span_flow(spark, data_dir, rollups.server_latency())
    latency_df = with_latency_quantiles(sink_df, ENDPOINT_QUANTILES)
    return latency_df.select(
        "span_name", WINDOW_COLUMN, "request_count", *ENDPOINT_QUANTILES
    )


def endpoint_latency_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the server latency flow, and query its sink in SQL for SLO violations per endpoint."""
    rollup = rollups.server_latency()
    warehouse = run_stream(jobs.start_span_flow, spark, SPANS, data_dir, rollup=rollup)
    return sql.report_latency_objective(spark, warehouse.path)


def flow_scope_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain latency sketches for Django spans, and return p90 for the latest 100 sketches."""
    sink_df = _run_span_flow(spark, data_dir, rollups.scope_latency())
    latest_df = top(sink_df, 100, [f"-{WINDOW_COLUMN}", "span_name"])
    latency_df = with_latency_quantiles(latest_df, {"p90_nano": 0.9}, unit_nanos=1)
    return latency_df.select("span_name", WINDOW_COLUMN, "p90_nano")


def flow_game_events(
    spark: SparkSession, data_dir: str, expiry: Duration = "1h", batches: int = 3
) -> DataFrame:
    """Incrementally aggregate game event counts and revenue per minute, and count late writes."""
    events_df = GAME_EVENTS.load(spark, data_dir)
    step = equal_blocks(events_df, "write_id", batches)
    warehouse = run_replay(
        jobs.start_game_flow, events_df, step, "write_id", expiry=expiry
    )
    output_cols = ["event_type", "events", "revenue_usd", "late_writes", "closed"]
    return warehouse.read("game_minutes").select(WINDOW_COLUMN, *output_cols)


def live_service_panels(
    spark: SparkSession,
    data_dir: str,
    every: Duration = "6h",
    lookback: Duration = "24h",
) -> DataFrame:
    """Replay spans by arrival time through the service flows, querying the sinks at each refresh."""
    next_refresh = floor_micros(
        "received_at", duration_micros(every)
    ) + duration_micros(every)
    spans_df = SPANS.load(spark, data_dir)
    warehouse, refresh_times = run_in_steps(
        jobs.start_service_flows, spans_df, next_refresh, "span_id"
    )

    def query_panel(refresh_us: int) -> DataFrame:
        time_range = map(
            nearest_moment, (refresh_us - duration_micros(lookback), refresh_us - 1)
        )
        totals_df = panels.chart_services(spark, warehouse.path, *time_range)
        return totals_df.select(
            F.timestamp_micros(F.lit(refresh_us)).alias("refresh_at"), "*"
        )

    return union_inputs(
        *[materialize(query_panel(ts), "panel") for ts in refresh_times]
        or [query_panel(0)]
    )


def downsample_access_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute access statistics, and derive hourly ones without rereading raw rows."""
    requests_df = accepted(
        decode_proxy(TOPIC_RECORDS.load(spark, data_dir, topic="proxy_access"))
    )
    hourly_df = _downsample_hourly(
        requests_df, rollups.access_stats()
    ).withColumnRenamed("windows", "minutes")
    return hourly_df.select("status", "hour", "total_logs", "minutes", *_SIZE_COLUMNS)


def downsample_latency_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 30-second endpoint sketches, merge them into hourly ones, and return percentiles."""
    hourly_df = _downsample_hourly(
        SPANS.load(spark, data_dir), rollups.server_latency()
    )
    latency_df = with_latency_quantiles(hourly_df, ENDPOINT_QUANTILES)
    return latency_df.select(
        "span_name", "hour", "span_count", "windows", *ENDPOINT_QUANTILES
    )


def _run_span_flow(spark: SparkSession, data_dir: str, rollup: Rollup) -> DataFrame:
    return run_stream(jobs.start_span_flow, spark, SPANS, data_dir, rollup=rollup).read(
        rollup.name
    )


def _downsample_hourly(rows: DataFrame, rollup: Rollup) -> DataFrame:
    destination = new_scratch_path(rows.sparkSession, rollup.name)
    jobs.store_rollup(rows, destination, rollup)
    hourly_table = jobs.downsample_rollup(rows.sparkSession, destination, rollup, "1h")
    return hourly_table.read().withColumnRenamed(WINDOW_COLUMN, "hour")
