"""Metric plans: sample ingestion from all sources, and counter, gauge and histogram panels."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.labels import Matcher, label
from tidegauge.functions.times import Instant
from tidegauge.jobs import metrics as jobs
from tidegauge.jobs import panels
from tidegauge.operators import series
from tidegauge.operators.series import SERIES_KEY, Grid, with_label_text
from tidegauge.operators.totals import union_with_label
from tidegauge.plans.runs import PANEL_END, PANEL_START, run_batch, run_stream
from tidegauge.reports import metrics
from tidegauge.scratch import materialize, new_scratch_path
from tidegauge.sources.landed import (
    METRIC_EXPORTS,
    METRIC_SAMPLES,
    PUSH_BODIES,
    TOPIC_RECORDS,
    VEHICLE_SNAPSHOTS,
    During,
)
from tidegauge.sources.otlp import decode_metrics
from tidegauge.sources.rejects import accepted
from tidegauge.streaming.runner import await_queries
from tidegauge.tables import Warehouse
from tidegauge.tables.parallel import write_in_parallel

# Match non-idle CPU time on production nodes and nodes without an env label.
BUSY_PRODUCTION_NODES = (
    Matcher("job", "=", "node"),
    Matcher("mode", "!=", "idle"),
    Matcher("env", "=~", "(prod)?"),
)


def ingest_otlp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest OTLP gauges, sums and histograms as samples with normalised metric names."""
    tables = run_batch(jobs.load_otlp_metrics, spark, PUSH_BODIES, data_dir)
    return _format_request_samples(tables.read("otlp_samples"))


def ingest_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scrape responses as samples labelled with their job and instance."""
    tables = run_batch(jobs.load_scrapes, spark, PUSH_BODIES, data_dir)
    return _format_request_samples(tables.read("scraped_samples")).drop("le")


def ingest_remote_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest remote-write requests, deduplicating samples by series and timestamp."""
    tables = run_batch(jobs.load_remote_writes, spark, PUSH_BODIES, data_dir)
    return with_label_text(
        tables.read("remote_samples").select(*SERIES_KEY, "ts", "val")
    )


def stream_topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a line-protocol topic into one series per numeric field."""
    tables = run_stream(jobs.stream_topic_metrics, spark, TOPIC_RECORDS, data_dir)
    return with_label_text(
        tables.read("topic_samples").select(*SERIES_KEY, "ts", "val")
    )


def upsert_metric_samples(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert late-arriving and duplicate samples into a keyed table in batches."""
    tables = run_batch(
        jobs.upsert_samples, spark, METRIC_SAMPLES, data_dir, batches=batches
    )
    return with_label_text(
        tables.read("samples").select(*SERIES_KEY, "ts", "sample_id", "val")
    )


def relabel_and_forward_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop development series and forward the rest to two sinks, renaming them for one sink."""
    tables = run_stream(jobs.relabel_and_forward, spark, METRIC_SAMPLES, data_dir)
    routes = {route: tables.read(route) for route in ("remote_write", "otlp")}
    return with_label_text(union_with_label("route", routes)).drop("position", "le")


def vehicle_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshots as one gauge series per vehicle and numeric field."""
    tables = run_batch(jobs.load_vehicle_gauges, spark, VEHICLE_SNAPSHOTS, data_dir)
    vehicle_id = label("vehicle_id").alias("vehicle_id")
    return tables.read("vehicle_samples").select("metric", vehicle_id, "ts", "val")


def select_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = "node_cpu_seconds_total",
    start: Instant = "2025-03-09 00:00:00",
    end: Instant = "2025-03-10 23:55:00",
    matchers: Sequence[Matcher] = BUSY_PRODUCTION_NODES,
) -> DataFrame:
    """Return a metric's samples in a time range for series that satisfy all label matchers."""
    raw_samples = METRIC_SAMPLES.load(spark, data_dir)
    return with_label_text(
        metrics.select_series(raw_samples, metric, start, end, matchers)
    )


def metric_recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 samples for each metric."""
    return with_label_text(
        metrics.get_latest_samples(METRIC_SAMPLES.load(spark, data_dir))
    )


def otlp_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p95 of each histogram directly from OTLP exports."""
    payloads = PUSH_BODIES.load(spark, str(data_dir), route="otlp_metrics")
    raw_samples = accepted(decode_metrics(payloads)).withColumnRenamed(
        "request_id", "sample_id"
    )
    # Materialize to avoid decoding each payload twice: the panel counts its input before reading it.
    raw_samples = materialize(raw_samples, "otlp_writes")
    return metrics.all_histogram_quantiles(raw_samples, step=_build_grid(data_dir))


def exported_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest metric exports from running processes and compute their histogram quantiles."""
    payloads = METRIC_EXPORTS.load(spark, str(data_dir)).withColumnRenamed(
        "export_id", "request_id"
    )
    tables = Warehouse(spark, new_scratch_path(spark, "metric_exports"))
    jobs.load_otlp_metrics(
        spark, payloads.withColumn("route", F.lit("otlp_metrics")), tables.path
    )
    return metrics.all_histogram_quantiles(
        tables.read("otlp_samples"), step=_build_grid(data_dir)
    )


def stored_metric_panels(
    spark: SparkSession,
    data_dir: str,
    start: Instant = PANEL_START,
    end: Instant = PANEL_END,
) -> DataFrame:
    """Ingest all metric sources, then compute each series' values and rates from the tables."""
    scratch_dir = new_scratch_path(spark, "metric_panels")
    tables_dir = f"{scratch_dir}/tables"
    checkpoint = f"{scratch_dir}/checkpoint"
    datasets = (PUSH_BODIES, TOPIC_RECORDS, VEHICLE_SNAPSHOTS)
    payloads_dir, records_dir, snapshots_dir = (
        dataset.location(str(data_dir)) for dataset in datasets
    )
    loaders = [
        lambda: jobs.load_scrapes(spark, payloads_dir, tables_dir),
        lambda: jobs.load_remote_writes(spark, payloads_dir, tables_dir),
        lambda: jobs.load_otlp_metrics(spark, payloads_dir, tables_dir),
        lambda: await_queries(
            jobs.stream_topic_metrics(
                spark, records_dir, tables_dir, checkpoint, also_echo=()
            )
        ),
        lambda: jobs.load_vehicle_gauges(spark, snapshots_dir, tables_dir),
    ]
    write_in_parallel(spark, lambda loader: loader(), loaders)
    return During.of(data_dir).narrow(
        panels.chart_metrics(spark, tables_dir, start, end), "step"
    )


def metric_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each metric's label names and values, for dashboard filters and cardinality checks."""
    return series.label_values(METRIC_SAMPLES.load(spark, data_dir))


def reduce_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' time range, first and last value, min, max, mean and sum."""
    samples = series.get_current_samples(METRIC_SAMPLES.load(spark, data_dir))
    return with_label_text(series.reduce_each_series(samples))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's per-second rate at one-minute steps, adjusted for counter resets."""
    rates = _run_stepped_panel(metrics.counter_rates, spark, data_dir)
    return with_label_text(rates).withColumnRenamed("val", "rate")


def web_server_status(
    spark: SparkSession, data_dir: str, instances: str = ".*"
) -> DataFrame:
    """Return each web server's up status, connection gauges and instant rates."""
    status = _run_stepped_panel(
        metrics.web_server_status, spark, data_dir, instances=instances
    )
    return with_label_text(status)


def counter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, response and task activity over sliding minute windows; gaps are null."""
    return _run_gap_filled_panel(metrics.counter_activity, spark, data_dir)


def gauge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active requests and pool connections per 30-second bucket, forward-filling gaps."""
    return _run_gap_filled_panel(metrics.gauge_levels, spark, data_dir)


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 busiest combinations of endpoint, method and status."""
    return metrics.top_endpoints(METRIC_SAMPLES.load(spark, data_dir))


def llm_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per second for each language model."""
    return _run_stepped_panel(metrics.model_request_rate, spark, data_dir)


def llm_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p95 tokens per call by token type."""
    return _run_stepped_panel(metrics.model_token_quantiles, spark, data_dir)


def llm_latency_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model calls per second for each latency bucket."""
    return _run_stepped_panel(metrics.model_latency_heatmap, spark, data_dir)


def game_frame_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p95 frame time per platform."""
    return _run_stepped_panel(metrics.frame_time_quantiles, spark, data_dir)


def game_client_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean frame rate and memory usage by platform, and draw calls by scene."""
    return _run_stepped_panel(metrics.game_client_gauges, spark, data_dir)


def _format_request_samples(samples: DataFrame) -> DataFrame:
    return with_label_text(
        samples.drop("position").withColumnRenamed("sample_id", "request_id")
    )


def _build_grid(data_dir: str | During) -> Grid:
    time_range = During.of(data_dir)
    return Grid("1m", time_range.start, time_range.end)


def _run_stepped_panel(
    panel: Callable, spark: SparkSession, data_dir: str | During, **options
) -> DataFrame:
    """Evaluate a panel at each step in ``data_dir``'s time range. The panel widens the scan range."""
    return panel(
        METRIC_SAMPLES.load(spark, str(data_dir)), step=_build_grid(data_dir), **options
    )


def _run_gap_filled_panel(
    panel: Callable, spark: SparkSession, data_dir: str | During
) -> DataFrame:
    """Evaluate a panel on all samples, then filter the result to the requested time range.

    Gaps can be arbitrarily long, so slots in the range may depend on any sample outside it.
    """
    slots = panel(METRIC_SAMPLES.load(spark, str(data_dir)))
    return with_label_text(During.of(data_dir).narrow(slots, "slot"))
