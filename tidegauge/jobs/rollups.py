"""Jobs that maintain the standard rollups through streaming, recomputation and downsampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.times import (
    Duration,
    Instant,
    epoch_micros,
    from_epoch_micros,
    duration_micros,
)
from tidegauge.operators.rollups import Rollup
from tidegauge.reports import game, rollups
from tidegauge.sources.access_logs import decode_proxy
from tidegauge.sources.game import EVENT_TAGS
from tidegauge.sources.landed import GAME_EVENTS, SPANS, TOPIC_RECORDS, Source
from tidegauge.sources.rejects import accepted
from tidegauge.streaming.flows import (
    get_or_create_sink,
    start_flow,
    start_flows,
    upsert_results,
)
from tidegauge.streaming.runner import CATCH_UP_TRIGGER, SINGLE_BATCH_TRIGGER, Pace
from tidegauge.streaming.watermarks import WatermarkConfig, start_watermarked_flow
from tidegauge.tables import Table, Warehouse


def start_access_flow(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    topic: str = "proxy_access",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Maintain request counts and sizes per status and minute from a stream of proxy logs.

    Like every flow, it appears in ``streaming.flows.list_active_flows`` under its rollup's name.
    """
    requests = accepted(
        decode_proxy(TOPIC_RECORDS.stream(spark, source, pace, topic=topic))
    )
    return start_flow(rollups.access_stats(), requests, destination, checkpoint, pace)


def start_span_flow(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    rollup: Rollup,
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Maintain a span rollup, regardless of arrival order or batch boundaries."""
    return start_flow(
        rollup, SPANS.stream(spark, source, pace), destination, checkpoint, pace
    )


def start_model_flows(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    pace: Pace = CATCH_UP_TRIGGER,
) -> list[StreamingQuery]:
    """Maintain the status and token usage rollups used by the model call panels."""
    return [
        start_span_flow(
            spark, source, destination, f"{checkpoint}/{rollup.name}", rollup, pace
        )
        for rollup in (rollups.model_status(), rollups.token_usage())
    ]


def start_service_flows(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Maintain the throughput and latency rollups used by the service panel."""
    service_rollups = rollups.operation_throughput(), rollups.server_latency()
    return start_flows(
        service_rollups,
        SPANS.stream(spark, source, pace),
        destination,
        checkpoint,
        pace,
    )


def start_game_flow(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    expiry: Duration = "1h",
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> StreamingQuery:
    """Maintain per-minute gameplay counts and revenue, closing windows by event-time watermark.

    The feed has no arrival timestamps. Events are processed in ``write_id`` order, so all
    available files are read as a single batch.
    """
    watermark = WatermarkConfig(expiry, order="write_id", identity=(*EVENT_TAGS, "ts"))
    events = GAME_EVENTS.stream(spark, source, pace)
    rollup = game.minute_rollup()
    return start_watermarked_flow(
        rollup, watermark, events, destination, checkpoint, pace
    )


def store_rollup(rows: DataFrame, destination: str, rollup: Rollup) -> Table:
    """Recompute a rollup from stored rows, including late data, and upsert the affected windows."""
    results = rollup.aggregate(rows)
    table = get_or_create_sink(rollup, results, destination)
    upsert_results(table, results)
    return table


def downsample_rollup(
    spark: SparkSession,
    destination: str,
    rollup: Rollup,
    every: str = "1h",
    since: Instant | None = None,
) -> Table:
    """Downsample a stored rollup into the table ``<name>_<every>`` without reading raw data.

    Scheduled runs pass ``since`` to recompute only the window containing it and later windows.
    """
    start = since and from_epoch_micros(
        epoch_micros(since) // duration_micros(every) * duration_micros(every)
    )
    results = rollup.downsample(
        Warehouse(spark, destination).table(rollup.name).read(start), every
    )
    table = get_or_create_sink(rollup, results, destination, f"{rollup.name}_{every}")
    upsert_results(table, results)
    return table
