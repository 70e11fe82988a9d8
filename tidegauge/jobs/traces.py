"""Jobs that ingest spans and maintain the tables derived from them at ingestion time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.times import utc_day
from tidegauge.operators import wide
from tidegauge.operators.rollups import Rollup
from tidegauge.reports import rollups, traces
from tidegauge.scratch import StagedPartitions
from tidegauge.session import persisted
from tidegauge.sources import otlp
from tidegauge.sources.landed import LOG_RECORDS, PUSH_BODIES, SPANS, Source
from tidegauge.sources.rejects import accepted
from tidegauge.streaming.fan_out import (
    Route,
    load_tables,
    quarantine_route,
    stream_to_tables,
    unchanged,
    with_day_index,
)
from tidegauge.streaming.flows import make_merge_handler
from tidegauge.streaming.runner import (
    CATCH_UP_TRIGGER,
    SINGLE_BATCH_TRIGGER,
    BatchHandler,
    Pace,
    await_queries,
    start_foreach_batch_query,
)
from tidegauge.tables import Load, Mode, Table, TableSpec, Warehouse
from tidegauge.tables.evolving import growing_writer, write_wide
from tidegauge.tables.lookup import lookup_by_ids
from tidegauge.tables.parallel import write_in_parallel

SPAN_TABLE = TableSpec(tags=("service_name",))
TRACED_SPAN_TABLE = TableSpec(tags=("service_name",), lookup="trace_id")
TRACED_LOG_TABLE = TableSpec(tags=("channel",), lookup="trace_id", fulltext=("body",))
SERVICE_TABLE = TableSpec(time=None, tags=("service_name",), mode=Mode.LAST_ROW)
OPERATION_TABLE = TableSpec(time=None, tags=traces.OPERATION_KEYS, mode=Mode.LAST_ROW)

SPAN_ATTRIBUTES = wide.CellMap("span_attributes", prefix="span_attributes.")
RESOURCE_ATTRIBUTES = wide.CellMap("resource_attributes", prefix="resource_attributes.")
ATTRIBUTE_MAPS = (SPAN_ATTRIBUTES, RESOURCE_ATTRIBUTES)


def stream_otlp_traces(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    table: str = "spans",
    pace: Pace = CATCH_UP_TRIGGER,
    index_traces: bool = False,
) -> StreamingQuery:
    """Flatten OTLP trace exports into a span table plus service and operation dimension tables.

    Enable ``index_traces`` from the first run onward so that ``open_waterfall`` can read the table.
    """
    spans = otlp.decode_spans(
        PUSH_BODIES.stream(spark, source, pace, route="otlp_traces")
    )
    update_dimensions = _make_dimension_updater(
        accepted(spans), destination, prefix=f"{table}_"
    )
    span_routes = (
        with_day_index(Route(table, TRACED_SPAN_TABLE))
        if index_traces
        else [Route(table, SPAN_TABLE)]
    )
    routes = [*span_routes, quarantine_route(table)]
    extra_handlers = [lambda batch, load: update_dimensions(accepted(batch), load)]
    return stream_to_tables(
        spans, destination, checkpoint, routes, pace, extra_handlers
    )


def stream_model_telemetry(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    table: str = "spans",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Ingest OTLP traces and maintain the token, status and latency rollups for model calls.

    One query writes all four tables, so each export is decoded once. The rollup input columns are
    declared in the schema, so they are null rather than missing until a span has the attribute.
    """
    spans = otlp.decode_spans(
        PUSH_BODIES.stream(spark, source, pace, route="otlp_traces")
    )

    def make_rollup_handler(rollup: Rollup) -> BatchHandler:
        merge = make_merge_handler(rollup, accepted(spans), destination)
        return lambda batch, load: merge(accepted(batch), load)

    model_rollups = [
        rollups.token_usage(),
        rollups.model_status(),
        rollups.model_latency(),
    ]
    routes = [Route(table, SPAN_TABLE), quarantine_route(table)]
    return stream_to_tables(
        spans,
        destination,
        checkpoint,
        routes,
        pace,
        [*map(make_rollup_handler, model_rollups)],
    )


def stream_wide_spans(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    table: str = "wide_spans",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Stream OTLP traces into a table whose schema evolves to add a typed column per attribute.

    New columns are null for existing rows. No values are lost when an attribute changes type.
    """
    spans, target_table = _prepare_wide_spans(spark, source, destination, table, pace)
    write_batch = growing_writer(target_table, ATTRIBUTE_MAPS)
    extra_handlers = [lambda batch, load: write_batch(accepted(batch), load)]
    return stream_to_tables(
        spans, destination, checkpoint, [quarantine_route(table)], pace, extra_handlers
    )


def append_evolving_spans(
    spark: SparkSession, source: Source, destination: str, table: str = "wide_spans"
) -> None:
    """Append spans, one arrival day at a time, to a table with a column per attribute.

    Source files are checkpointed with the table, so each run decodes only new files, regardless of
    their day. Each day's spans are committed atomically, so a restart creates no duplicates.
    """
    spans, target_table = _prepare_wide_spans(
        spark, source, destination, table, SINGLE_BATCH_TRIGGER
    )
    arrival_day = utc_day("received_at")

    def append_batch(batch: DataFrame, load: Load | None) -> None:
        spans_with_day = accepted(batch).withColumn("day", arrival_day.cast("string"))
        with StagedPartitions(spans_with_day, "day", "span_id") as staged:
            first_seen_days = wide.first_sightings(
                staged.all(), ATTRIBUTE_MAPS, arrival_day
            )
            for (day,) in sorted(staged.all().select("day").distinct().collect()):
                new_keys = [
                    key
                    for key, first_day in first_seen_days.items()
                    if str(first_day) == day
                ]
                day_load = load and load._replace(writer=f"{load.writer} on {day}")
                write_wide(
                    target_table,
                    staged.group(day),
                    new_keys,
                    day_load,
                    note={"first_day": day},
                )

    if spans.isStreaming:
        await_queries(
            start_foreach_batch_query(
                spans,
                f"ingest:{table}",
                f"{target_table.path}/source",
                append_batch,
                SINGLE_BATCH_TRIGGER,
            )
        )
    else:
        append_batch(spans, None)


def store_traces(
    spark: SparkSession,
    source: Source,
    destination: str,
    logs: Source | None = None,
    load_id: str | None = None,
) -> None:
    """Append spans and optional log records to tables indexed by trace ID."""
    inputs = {
        "spans": (SPANS, source, TRACED_SPAN_TABLE),
        "logs": (LOG_RECORDS, logs, TRACED_LOG_TABLE),
    }

    def write_table(table: str) -> None:
        dataset, location, spec = inputs[table]
        table_source = (
            spark.createDataFrame([], dataset.schema) if location is None else location
        )
        routes = with_day_index(Route(table, spec, unchanged))
        load_tables(
            dataset.read(spark, table_source), destination, routes, load_id, cache=False
        )

    write_in_parallel(spark, write_table, inputs)


def open_traces(
    spark: SparkSession, destination: str, trace_ids: Sequence[str]
) -> DataFrame:
    """Return the traces' spans and logs as one timeline, scanning only the days they occur on."""
    warehouse = Warehouse(spark, destination)
    return traces.timeline(
        *[lookup_by_ids(warehouse, table, trace_ids) for table in ("spans", "logs")]
    )


def open_waterfall(
    spark: SparkSession, destination: str, trace_id: str, table: str = "spans"
) -> DataFrame:
    """Return the waterfall view of a stored trace, scanning only the days it occurs on."""
    return traces.waterfall(
        lookup_by_ids(Warehouse(spark, destination), table, [trace_id]), trace_id
    )


def build_trace_lists(spark: SparkSession, source: Source, destination: str) -> None:
    """Upsert the distinct services and operations in stored spans into their dimension tables."""
    spans = SPANS.read(spark, source)
    _make_dimension_updater(spans, destination)(spans, None)


def store_service_sketches(
    spark: SparkSession,
    source: Source,
    destination: str,
    table: str = "service_latency",
) -> None:
    """Store a latency sketch per service, to be merged with others or queried later."""
    sketches = traces.service_latency_sketches(SPANS.read(spark, source))
    load_tables(sketches, destination, [Route(table, SERVICE_TABLE, unchanged)])


def _prepare_wide_spans(
    spark: SparkSession, source: Source, destination: str, table: str, pace: Pace
) -> tuple[DataFrame, Table]:
    """Return the decoded spans and their target table, which starts with no attribute columns."""
    spans = otlp.decode_spans(
        PUSH_BODIES.stream(spark, source, pace, route="otlp_traces")
    )
    spans = spans.drop(*otlp.PROMOTED_SPAN_ATTRIBUTES, "finish_reasons")
    base_schema = (
        accepted(spans).drop(*[attr_map.column for attr_map in ATTRIBUTE_MAPS]).schema
    )
    return spans, Warehouse(spark, destination).create(table, SPAN_TABLE, base_schema)


def _make_dimension_updater(
    spans: DataFrame, destination: str, prefix: str = ""
) -> BatchHandler:
    """Build a handler that inserts new services and operations, scanning each batch once.

    A batch with no new values writes no files, so dimension table reads stay cheap over time.
    """
    warehouse = Warehouse(spans.sparkSession, destination)
    routes = [
        Route(f"{prefix}services", SERVICE_TABLE, traces.services),
        Route(f"{prefix}operations", OPERATION_TABLE, traces.operations),
    ]
    dim_tables = {
        x.table: warehouse.create(x.table, x.spec, x.shape(spans).schema)
        for x in routes
    }

    def update_dimensions(batch: DataFrame, load: Load | None) -> None:
        distinct_keys = batch.select(*traces.OPERATION_KEYS).distinct()

        def insert_new_rows(route: Route) -> None:
            incoming_df = route.shape(distinct_keys)
            dim_table = dim_tables[route.table]
            dim_table.write(
                incoming_df.subtract(dim_table.read().select(*incoming_df.columns)),
                load,
            )

        with persisted(distinct_keys):
            write_in_parallel(batch.sparkSession, insert_new_rows, routes)

    return update_dimensions
