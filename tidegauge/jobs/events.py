"""Ingestion jobs for product events: edge requests, gameplay, aircraft states and keystrokes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.times import Duration, from_epoch_micros, duration_micros
from tidegauge.operators import chords
from tidegauge.operators.filters import split_by_id_range
from tidegauge.operators.totals import union_inputs
from tidegauge.sources import flights, game
from tidegauge.sources.edge import edge_events
from tidegauge.sources.landed import (
    EDGE_REQUESTS,
    FLIGHT_POLLS,
    KEY_EVENTS,
    PUSH_BODIES,
    Source,
)
from tidegauge.sources.line_protocol import encode_lines
from tidegauge.sources.rejects import REJECT_COLUMN, reject, rejected
from tidegauge.streaming.fan_out import (
    QUARANTINE_SPEC,
    Route,
    load_tables,
    quarantine_route,
    stream_to_tables,
    unchanged,
)
from tidegauge.streaming.runner import (
    CATCH_UP_TRIGGER,
    SINGLE_BATCH_TRIGGER,
    BatchHandler,
    Pace,
    start_foreach_batch_query,
)
from tidegauge.tables import Load, Mode, TableSpec, Warehouse

EDGE_TABLE = TableSpec(tags=("colo", "country", "http_method"), ttl="30d")
GAME_TABLE = TableSpec(
    tags=game.EVENT_TAGS, mode=Mode.LAST_ROW, order=("request_id", "position")
)
FLIGHT_STATE_TABLE = TableSpec(
    tags=("icao24", *flights.READING_COLUMNS), mode=Mode.LAST_ROW
)
KEY_HIT_TABLE = TableSpec(
    tags=("device", "stroke_id"), mode=Mode.LAST_ROW, ttl="3months"
)
RECENT_KEYSTROKE_TABLE = TableSpec(
    time="received_at", tags=("device",), nanos="stroke_id"
)
MODIFIER_TABLE = TableSpec(
    None, ("device", "key_name"), Mode.LAST_ROW, order=("stroke_id",)
)


def load_edge_events(
    spark: SparkSession,
    source: Source,
    destination: str,
    table: str = "edge_events",
    load_id: str | None = None,
) -> None:
    """Convert edge proxy requests to events and append them to a table with a 30-day TTL."""
    events = edge_events(EDGE_REQUESTS.read(spark, source))
    load_tables(events, destination, [Route(table, EDGE_TABLE, unchanged)], load_id)


def export_edge_events(
    spark: SparkSession,
    source: Source,
    destination: str,
    measurement: str = "worker_events",
) -> None:
    """Export edge events as UTF-8 line protocol files. ``destination`` must not already exist."""
    events = edge_events(EDGE_REQUESTS.read(spark, source))
    fields = sorted(set(events.columns) - {*EDGE_TABLE.tags, EDGE_TABLE.time})
    encode_lines(events, measurement, EDGE_TABLE.tags, fields).write.text(
        str(destination)
    )


def stream_game_events(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    table: str = "game_events",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Upsert gameplay events and record each request's accepted count in ``<table>_receipts``."""

    def build_receipts(decoded: DataFrame) -> DataFrame:
        accepted_count = F.count_if(F.col(REJECT_COLUMN).isNull()).alias("accepted")
        return decoded.groupBy("request_id", "received_at").agg(accepted_count)

    events = game.decode_game_batches(
        PUSH_BODIES.stream(spark, source, pace, route="game")
    )
    routes = [
        Route(table, GAME_TABLE),
        Route(f"{table}_receipts", TableSpec(time="received_at"), build_receipts),
        quarantine_route(table),
    ]
    return stream_to_tables(events, destination, checkpoint, routes, pace)


def stream_aircraft_states(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    table: str = "aircraft_states",
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Upsert polled aircraft states, keyed on all columns so only exact duplicates are dropped."""
    states = flights.decode_states(FLIGHT_POLLS.stream(spark, source, pace))
    routes = [Route(table, FLIGHT_STATE_TABLE), quarantine_route(table)]
    return stream_to_tables(states, destination, checkpoint, routes, pace)


def stream_key_hits(
    spark: SparkSession,
    source: Source,
    destination: str,
    checkpoint: str,
    table: str = "key_hits",
    strokes_per_commit: int = 10**9,
    reorder_for: Duration = "5m",
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> StreamingQuery:
    """Convert keystrokes to key hits in ``stroke_id`` order.

    All available files are read as one batch, regardless of keystroke order, and processed in ID
    ranges that commit sequentially. Hits are written immediately, but the last range's keystrokes
    stay in the reorder buffer ``<table>_recent`` until a batch ends ``reorder_for`` later.
    An out-of-order keystroke within the buffer is inserted in sequence and the affected hits are
    upserted. One that arrives after later keystrokes from the same device have been evicted is
    quarantined in ``<table>_rejects`` without failing the stream.

    Evicted keystrokes are reduced to the latest one per modifier in ``<table>_modifiers``.
    Unlike per-key state in a stateful operator, tables let many tasks share a hot device's batch.
    """
    strokes = KEY_EVENTS.stream(spark, source, pace)
    # In a streaming query this is the batch timestamp, which is stable across replays.
    timestamped_strokes = strokes.withColumn("received_at", F.current_timestamp())
    reject_col = reject(
        F.lit("later strokes are settled"), "stroke_id", F.to_json(F.struct("*"))
    )
    warehouse = Warehouse(spark, destination)
    hits_table = warehouse.create(
        table, KEY_HIT_TABLE, StructType.fromDDL(chords.HIT_SCHEMA)
    )
    modifiers_table = warehouse.create(
        f"{table}_modifiers", MODIFIER_TABLE, strokes.schema
    )
    buffer_table = warehouse.create(
        f"{table}_recent", RECENT_KEYSTROKE_TABLE, timestamped_strokes.schema
    )
    rejects_df = rejected(timestamped_strokes.select(reject_col))
    rejects_table = warehouse.create(
        f"{table}_rejects", QUARANTINE_SPEC, rejects_df.schema
    )

    def upsert_modifier_state(df: DataFrame, load: Load) -> None:
        modifiers_table.write(chords.get_latest_strokes(df.drop("received_at")), load)

    def process_range(
        range_df: DataFrame, load: Load, write_state: BatchHandler
    ) -> None:
        modifier_state = modifiers_table.read()
        flagged_df = chords.flag_late_strokes(range_df, modifier_state)
        on_time_df = flagged_df.filter("NOT is_late").drop("is_late")
        rejects_table.write(
            rejected(flagged_df.filter("is_late").drop("is_late").select(reject_col)),
            load,
        )
        hits_table.write(
            chords.compute_hit_updates(
                on_time_df, union_inputs(modifier_state, buffer_table.read())
            ),
            load,
        )
        # Write state last so that a replay after an earlier failure still reads the previous state.
        write_state(on_time_df, load)

    def process_batch(batch: DataFrame, load: Load) -> None:
        row_count, now_micros = batch.agg(
            F.count("*"), F.unix_micros(F.max("received_at"))
        ).first()
        if not row_count:
            return
        range_dfs = split_by_id_range(
            batch, "stroke_id", math.ceil(row_count / strokes_per_commit)
        )
        for range_number, range_df in enumerate(range_dfs, 1):
            range_load = load._replace(
                writer=f"{load.writer}, range {range_number} of {len(range_dfs)}"
            )
            if not modifiers_table.has_load(range_load) and not buffer_table.has_load(
                range_load
            ):
                process_range(
                    range_df,
                    range_load,
                    (
                        buffer_table.write
                        if range_number == len(range_dfs)
                        else upsert_modifier_state
                    ),
                )
        expired_df = buffer_table.read(
            end=from_epoch_micros(now_micros - duration_micros(reorder_for) - 1)
        )
        if not expired_df.isEmpty():
            upsert_modifier_state(expired_df, load)
            buffer_table.expire(from_epoch_micros(now_micros), reorder_for)
            buffer_table.sweep()

    return start_foreach_batch_query(
        timestamped_strokes, f"ingest:{table}", checkpoint, process_batch, pace
    )
