"""Edge traffic plans: request ingestion, export and dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.times import Instant
from tidegauge.jobs import events
from tidegauge.plans.runs import REPORT_TIME, run_batch
from tidegauge.reports import edge
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.edge import edge_events
from tidegauge.sources.landed import EDGE_REQUESTS


def ingest_edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform requests into events with templated routes and store them."""
    return run_batch(events.load_edge_events, spark, EDGE_REQUESTS, data_dir).read(
        "edge_events"
    )


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as line-protocol files for another time-series store."""
    destination = new_scratch_path(spark, "edge_lines")
    events.export_edge_events(spark, EDGE_REQUESTS.location(data_dir), destination)
    return spark.read.text(destination, lineSep="\n").toDF("line")


def edge_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, p95 latency, error rate and number of active colos."""
    return edge.overview(_load_events(spark, data_dir))


def edge_requests_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute by colo and by country."""
    return edge.requests_over_time(_load_events(spark, data_dir))


def edge_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request error rate per minute."""
    return edge.error_rate(_load_events(spark, data_dir))


def edge_route_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the highest p95 latency."""
    return edge.route_latency(_load_events(spark, data_dir))


def edge_slowest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 routes with the highest mean latency."""
    return edge.slowest_routes(_load_events(spark, data_dir))


def edge_route_p95_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p95 latency per route and minute."""
    return edge.route_p95_over_time(_load_events(spark, data_dir))


def edge_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by request count."""
    return edge.top_countries(_load_events(spark, data_dir))


def edge_colos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and distinct countries served by each colo."""
    return edge.colos(_load_events(spark, data_dir))


def edge_recent_errors(
    spark: SparkSession, data_dir: str, now: Instant = REPORT_TIME
) -> DataFrame:
    """Return the latest 50 failed requests from the last 15 minutes."""
    return edge.recent_errors(_load_events(spark, data_dir), now)


def edge_colo_stats(
    spark: SparkSession,
    data_dir: str,
    now: Instant = REPORT_TIME,
    minutes: str | None = None,
    colo: str | None = None,
) -> DataFrame:
    """Return the 20 slowest routes in the lookback window, for one colo or for each colo."""
    return edge.colo_stats(_load_events(spark, data_dir), now, minutes, colo)


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_events(EDGE_REQUESTS.load(spark, data_dir))
