"""Jobs that parse web and application logs into typed tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.jobs.metrics import upsert_samples
from tidegauge.operators.filters import match_series
from tidegauge.reports.metrics import WEB_SERVER_COUNTERS, WEB_SERVER_GAUGES
from tidegauge.sources import access_logs, text_files
from tidegauge.sources.landed import METRIC_SAMPLES, PUSH_BODIES, TOPIC_RECORDS, Source
from tidegauge.sources.log_shippers import decode_bulk
from tidegauge.sources.log_spec import LogSpec
from tidegauge.sources.rejects import fail_on_reject
from tidegauge.streaming.fan_out import (
    Route,
    load_tables,
    quarantine_route,
    stream_to_tables,
    unchanged,
)
from tidegauge.streaming.runner import (
    CATCH_UP_TRIGGER,
    SINGLE_BATCH_TRIGGER,
    Pace,
    start_recoverable_query,
)
from tidegauge.tables import TableSpec
from tidegauge.tables.parallel import write_in_parallel

ACCESS_LOG_TABLE = TableSpec(time="access_time")


def stream_access_logs(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    topic: str = "site_access",
    table: str = "access_logs",
    stop_on_bad_line: bool = False,
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Stream a topic of Combined Log Format lines into an append-only table."""
    records = TOPIC_RECORDS.stream(spark, source, pace, topic=topic)
    requests = access_logs.decode_combined(records).drop("referer")
    if stop_on_bad_line:
        requests = fail_on_reject(requests)
    routes = [Route(table, ACCESS_LOG_TABLE), quarantine_route(table)]
    return stream_to_tables(requests, destination, checkpoint, routes, pace)


def stream_proxy_log_files(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    table: str = "proxy_logs",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Stream a directory of proxy log files, extracting platform, endpoint and trace ID."""
    lines = text_files.stream_lines(spark, source, pace)
    requests = access_logs.decode_proxy(lines, source_id="file")
    routes = [Route(table, ACCESS_LOG_TABLE), quarantine_route(table)]
    return stream_to_tables(requests, destination, checkpoint, routes, pace)


def follow_access_logs(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    pattern: str = "*",
    table: str = "access_lines",
    skip_lost_files: bool = False,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> StreamingQuery:
    """Tail a log file or directory across rotations, storing each line exactly once.

    Each row holds the raw line as ``message``, its source position and, for Combined Log Format
    lines, the parsed fields. ``ts`` is the request time, falling back to the file's mtime.
    """
    lines = text_files.follow_lines(spark, source, pattern, skip_lost_files)
    parsed_df = access_logs.with_combined_fields(lines).withColumnRenamed(
        "raw_line", "message"
    )
    timestamped_df = parsed_df.withColumn(
        "ts", F.coalesce("access_time", "received_at")
    )
    routes = [Route(table, TableSpec(tags=("file",), fulltext=("message",)), unchanged)]
    start_query = partial(
        stream_to_tables, timestamped_df, destination, checkpoint, routes, pace
    )
    return start_recoverable_query(spark, start_query)


def load_server_logs(
    spark: SparkSession,
    source: Source,
    destination: str,
    topic: str = "app_server",
    table: str = "server_logs",
    load_id: str | None = None,
) -> None:
    """Validate an application server's JSON request logs and append them to a table."""
    parsed_df = access_logs.decode_server(
        TOPIC_RECORDS.read(spark, source, topic=topic)
    )
    load_tables(
        parsed_df,
        destination,
        [Route(table, TableSpec()), quarantine_route(table)],
        load_id,
    )


def load_parsed_logs(
    spark: SparkSession,
    source: Source,
    destination: str,
    spec: LogSpec,
    topic: str | None = None,
    table: str = "parsed_logs",
    json_lines: bool = False,
    load_id: str | None = None,
) -> None:
    """Parse one or all topics with a log spec into a typed table, quarantining invalid lines.

    The spec reads each line from ``message``. With ``json_lines``, it reads the line's JSON fields.
    """
    spec = spec.over_json() if json_lines else spec
    parsed_df = spec.decode(TOPIC_RECORDS.read(spark, source, topic=topic))
    load_tables(
        parsed_df,
        destination,
        [Route(table, spec.table_spec), quarantine_route(table)],
        load_id,
    )


def stream_parsed_logs(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    spec: LogSpec = access_logs.SITE_LOG,
    topic: str = "site_access",
    table: str = "site_logs",
    json_lines: bool = False,
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Stream a log topic through a log spec into a typed table, quarantining invalid lines."""
    spec = spec.over_json() if json_lines else spec
    parsed_df = spec.decode(TOPIC_RECORDS.stream(spark, source, pace, topic=topic))
    routes = [Route(table, spec.table_spec), quarantine_route(table)]
    return stream_to_tables(parsed_df, destination, checkpoint, routes, pace)


def stream_raw_and_parsed_logs(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    spec: LogSpec = access_logs.COMMON_LOG,
    topic: str = "common_access",
    raw_table: str = "raw_logs",
    parsed_table: str = "parsed_logs",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Read a log topic once, writing all raw lines to one table and parsed records to another."""

    def select_raw_columns(df: DataFrame) -> DataFrame:
        message = F.col("raw_line").alias("message")
        ts = F.col("received_at").alias("ts")
        return df.select("record_id", ts, "shipper", message)

    def with_spec_outputs(route: Route) -> Route:
        return route._replace(shape=lambda df: route.shape(spec.outputs_of(df)))

    routes = [
        Route(raw_table, TableSpec(), select_raw_columns),
        with_spec_outputs(Route(parsed_table, spec.table_spec)),
        with_spec_outputs(quarantine_route(parsed_table)),
    ]
    parsed_df = spec.parse_records(
        TOPIC_RECORDS.stream(spark, source, pace, topic=topic)
    )
    return stream_to_tables(parsed_df, destination, checkpoint, routes, pace)


def load_bulk_requests(
    spark: SparkSession,
    source: Source,
    destination: str,
    spec: LogSpec = access_logs.INDEXED_LOG,
    table: str = "indexes",
    load_id: str | None = None,
) -> None:
    """Parse the documents in bulk index requests into one table per index.

    The tables form one family, so a single write populates them all and a client cannot target
    another job's table. Use ``Table.read(first_tag=index)`` to read one index.
    """
    documents = decode_bulk(PUSH_BODIES.read(spark, source, route="bulk"), spec)
    family_spec = replace(
        spec.table_spec, tags=("index_name", *spec.table_spec.tags), family=True
    )
    load_tables(
        documents,
        destination,
        [Route(table, family_spec), quarantine_route("bulk")],
        load_id,
    )


def load_web_monitoring(
    spark: SparkSession,
    source: Source,
    destination: str,
    samples: Source,
    load_id: str | None = None,
) -> None:
    """Load ``proxy_requests`` and ``server_requests`` via their log specs, plus ``server_samples``.

    ``source`` contains both log topics, and ``samples`` contains the web server metric samples.
    """
    metrics = [*WEB_SERVER_GAUGES, *WEB_SERVER_COUNTERS]
    server_samples = match_series(METRIC_SAMPLES.read(spark, samples), metrics)
    load_logs = partial(load_parsed_logs, spark, source, destination, load_id=load_id)
    loaders = [
        partial(load_logs, access_logs.PROXY_LOG, "proxy_access", "proxy_requests"),
        partial(load_logs, access_logs.SERVER_LOG, "app_server", "server_requests"),
        partial(
            upsert_samples,
            spark,
            server_samples,
            destination,
            "server_samples",
            load_id=load_id,
        ),
    ]
    write_in_parallel(spark, lambda loader: loader(), loaders)
