"""SQL access to a destination's tables from any Spark session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.times import Duration, duration_micros
from tidegauge.jobs.metrics import stream_topic_metrics
from tidegauge.reports.rollups import SKETCH_COLUMN
from tidegauge.sources import access_logs
from tidegauge.sources.landed import TOPIC_RECORDS, Source
from tidegauge.sources.log_spec import LogSpec
from tidegauge.sources.rejects import accepted
from tidegauge.streaming.fan_out import Route, quarantine_route, stream_to_tables
from tidegauge.streaming.runner import CATCH_UP_TRIGGER, Pace
from tidegauge.tables import Warehouse
from tidegauge.tables.catalog import COLUMNS_VIEW, Catalog


def register_tables(spark: SparkSession, destination: str) -> DataFrame:
    """Register every table, measurement and metric in a destination and list their columns."""
    return query_tables(spark, destination, f"SELECT * FROM {COLUMNS_VIEW}")


def query_tables(spark: SparkSession, destination: str, query: str) -> DataFrame:
    """Run a SQL query that references a destination's tables, measurements and metrics by name.

    A predicate on a table's time index prunes the files of other days. Use SHOW TABLES, DESCRIBE
    or the table_columns view to explore the catalog. In addition to Spark's built-in functions,
    queries can use date_bin, has_term, sketch_count and sketch_quantile.
    """
    return Catalog(Warehouse(spark, destination), only_for=query).sql(query)


def report_latency_objective(
    spark: SparkSession,
    destination: str,
    objective_ms: float = 500.0,
    every: Duration = "1h",
) -> DataFrame:
    """Count the windows whose p99 latency exceeded the SLO, per endpoint and period.

    Queries the server latency flow's sink with SQL, without reading raw spans.
    """
    query = f"""
    SELECT span_name, date_bin(INTERVAL {duration_micros(every)} MICROSECONDS, time_window) AS period,
        sum(sketch_count({SKETCH_COLUMN})) AS timed_requests, count(*) AS windows,
        count_if(p99_ms > {float(objective_ms)}) AS slow_windows, max(p99_ms) AS worst_p99_ms
    FROM (SELECT *, sketch_quantile({SKETCH_COLUMN}, 0.99) / 1e6 AS p99_ms FROM server_latency)
    GROUP BY span_name, period"""
    return query_tables(spark, destination, query)


def stream_topics_to_tables(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    spec: LogSpec = access_logs.SITE_LOG,
    log_topic: str = "site_access",
    metric_topic: str = "monitor_metrics",
    table: str = "demo_logs",
    pace: Pace = CATCH_UP_TRIGGER,
) -> list[StreamingQuery]:
    """Stream a log topic into a table with the spec's schema, and ingest a metric topic."""
    logs = spec.decode(TOPIC_RECORDS.stream(spark, source, pace, topic=log_topic))
    log_route = Route(
        table, spec.table_spec, lambda batch: accepted(batch).drop("record_id")
    )
    metric_queries = stream_topic_metrics(
        spark, source, destination, checkpoint, metric_topic, pace=pace
    )
    routes = [log_route, quarantine_route(table)]
    return [
        stream_to_tables(logs, destination, f"{checkpoint}/logs", routes, pace),
        *metric_queries,
    ]
