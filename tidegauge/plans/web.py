"""Plans for ingesting web server logs and reporting on traffic and latency."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.times import Instant
from tidegauge.jobs import panels, sql, web_logs
from tidegauge.operators.histograms import histogram_counters
from tidegauge.operators.totals import union_with_label
from tidegauge.plans.runs import PANEL_END, run_batch, run_stream
from tidegauge.reports import storage, web
from tidegauge.scratch import new_scratch_path
from tidegauge.sources import access_logs
from tidegauge.sources.landed import (
    GATEWAY_LINES,
    METRIC_SAMPLES,
    PUSH_BODIES,
    TOPIC_RECORDS,
    During,
)
from tidegauge.sources.log_spec import LogSpec
from tidegauge.sources.log_spec_yaml import log_spec_from_yaml
from tidegauge.sources.rejects import accepted
from tidegauge.tables import Warehouse
from tidegauge.tables.catalog import Catalog

# The default bucket bounds of a Prometheus client's latency histogram, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

_ACCESS_TOPICS = ("site_access", "proxy_access", "common_access")


def stream_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Combined Log Format lines from a topic into a typed table."""
    warehouse = run_stream(web_logs.stream_access_logs, spark, TOPIC_RECORDS, data_dir)
    return warehouse.read("access_logs")


def stream_topic_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a log stream with a configured pattern, preserving event time and ingestion time."""
    return run_stream(web_logs.stream_parsed_logs, spark, TOPIC_RECORDS, data_dir).read(
        "site_logs"
    )


def query_tables_by_name(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2025-03-09 09:15:30",
    end: Instant = PANEL_END,
) -> DataFrame:
    """Ingest log and metric topics, then query schemas and counts with SQL in a new session."""
    warehouse = run_stream(sql.stream_topics_to_tables, spark, TOPIC_RECORDS, data_dir)
    catalog = Catalog(Warehouse(spark.newSession(), warehouse.path))
    table_filter = "origin = 'metric' OR table_name = 'demo_logs'"
    report_path = new_scratch_path(spark, "column-counts")
    storage.sql_column_counts(catalog, table_filter, start, end).write.parquet(
        report_path
    )
    return spark.read.parquet(report_path)


def fan_out_common_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Common Log Format lines to raw and parsed tables, and return their union."""
    warehouse = run_stream(
        web_logs.stream_raw_and_parsed_logs, spark, TOPIC_RECORDS, data_dir
    )
    return union_with_label(
        "sink",
        {"raw": warehouse.read("raw_logs"), "parsed": warehouse.read("parsed_logs")},
    )


def load_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an application server's JSON request logs into a typed table."""
    return run_batch(web_logs.load_server_logs, spark, TOPIC_RECORDS, data_dir).read(
        "server_logs"
    )


def load_bulk_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bulk index requests into one table per index and return the combined rows."""
    return run_batch(web_logs.load_bulk_requests, spark, PUSH_BODIES, data_dir).read(
        "indexes"
    )


def web_metrics_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and join proxy logs, application logs and server metrics."""
    data_path = str(data_dir)
    samples_path = METRIC_SAMPLES.location(data_path)
    warehouse = run_batch(
        web_logs.load_web_monitoring,
        spark,
        TOPIC_RECORDS,
        data_path,
        samples=samples_path,
    )
    return During.of(data_dir).narrow(
        panels.chart_web_hosts(spark, warehouse.path), "minute"
    )


def run_log_parse_spec(
    spark: SparkSession,
    data_dir: str,
    spec: LogSpec | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Parse a topic with a log spec, returning typed fields or a reject reason for each record.

    Defaults to the spec in ``access_lines.yaml`` and the three access log topics.
    """
    topics = [topic] if topic else _ACCESS_TOPICS
    records = TOPIC_RECORDS.load(spark, data_dir).filter(F.col("topic").isin(*topics))
    return _parse_with_reject_reason(
        spec or _load_example_spec("access_lines"), records
    )


def parse_gateway_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request logs with epoch timestamps using the spec in ``gateway_lines.yaml``."""
    records = GATEWAY_LINES.load(spark, data_dir).withColumnRenamed(
        "entry_id", "record_id"
    )
    return _parse_with_reject_reason(_load_example_spec("gateway_lines"), records)


def web_recent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent proxy requests."""
    return web.newest_requests(_read_proxy_requests(spark, data_dir))


def web_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and percentage share for each client platform."""
    return web.platform_share(_read_proxy_requests(spark, data_dir))


def web_slow_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trace IDs with the highest application latency."""
    return web.slow_traces(_read_server_logs(spark, data_dir))


def slow_request_details(
    spark: SparkSession, data_dir: str, term: str = "amber"
) -> DataFrame:
    """Join proxy and application logs for the ten slowest requests with ``term`` in the trace ID."""
    # Filter before parsing. Keep lines with backslashes, since the term could be JSON-escaped.
    line, topic = F.col("raw_line"), F.col("topic")
    records = TOPIC_RECORDS.load(spark, data_dir).filter(
        line.contains(term) | line.contains("\\")
    )
    proxy_requests = access_logs.decode_proxy(records.filter(topic == "proxy_access"))
    server_logs = access_logs.decode_server(records.filter(topic == "app_server"))
    return web.slow_request_details(
        accepted(proxy_requests), accepted(server_logs), term
    )


def observations_to_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each host's request latencies to cumulative histogram counters."""
    server_logs = _read_server_logs(spark, str(data_dir))
    counters = histogram_counters(
        server_logs, "delay", "query_latency", LATENCY_BOUNDS, by=["shipper"]
    )
    return During.of(data_dir).narrow(counters, "step")


def _load_example_spec(name: str) -> LogSpec:
    return log_spec_from_yaml(
        (resources.files(__package__) / f"{name}.yaml").read_text()
    )


def _parse_with_reject_reason(spec: LogSpec, records: DataFrame) -> DataFrame:
    is_valid = F.col("reject").isNull()
    return spec.decode(records).select(
        "record_id",
        *[
            F.when(is_valid, named(output.name)).alias(output.name)
            for output in spec.outputs
        ],
        F.col("reject.reason").alias("reject_reason"),
        F.col("reject.payload").alias("reject_line"),
    )


def _read_proxy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    records = TOPIC_RECORDS.load(spark, data_dir, topic="proxy_access")
    return accepted(access_logs.decode_proxy(records))


def _read_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    records = TOPIC_RECORDS.load(spark, data_dir, topic="app_server")
    return accepted(access_logs.decode_server(records, keep=["shipper"]))
