"""Schemas and readers for the Parquet datasets landed by collectors."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.labels import LABEL_SET_TYPE
from tidegauge.functions.times import Instant
from tidegauge.operators.filters import filter_time_range, apply_optional_filters
from tidegauge.streaming.runner import Pace
from tidegauge.tables.files import Folder


@dataclass(frozen=True)
class During:
    """A data directory or dataset path with a time range filter.

    Accepted wherever a plain path is. Raw, undecoded records are filtered by arrival time.
    Queries that depend on earlier data also read that history and filter their output instead.
    """

    location: str
    start: Instant | None = None
    end: Instant | None = None

    def __str__(self) -> str:
        return self.location

    @classmethod
    def of(cls, location: "str | During") -> "During":
        """Coerce a location to ``During``. A plain path gets an unbounded time range."""
        return location if isinstance(location, During) else cls(location)

    def narrow(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter rows to the time range."""
        return filter_time_range(df, self.start, self.end, time_col)


Source = str | During | DataFrame
"""The path to a Parquet file or directory, or an existing DataFrame."""


@dataclass(frozen=True)
class Dataset:
    """A landed dataset. The explicit schema avoids schema inference from Parquet footers.

    Attributes:
        time: The column used for time range filters, if any.
        spread_by: The ID column to repartition by, for text that is expensive to decode. Applies
            only to single files, which would otherwise use one core; directories are not shuffled.
    """

    name: str
    schema: str
    time: str | None = "ts"
    spread_by: str | None = None

    def location(self, data_dir: str | During) -> str | During:
        """Return the dataset's path under ``data_dir``, preserving any time range."""
        path = f"{str(data_dir).rstrip('/')}/{self.name}.parquet"
        return (
            replace(data_dir, location=path) if isinstance(data_dir, During) else path
        )

    def load(
        self, spark: SparkSession, data_dir: str | During, **filters: str | None
    ) -> DataFrame:
        """Read the dataset from a data directory; see ``read``."""
        return self.read(spark, self.location(data_dir), **filters)

    def read(
        self, spark: SparkSession, source: Source, **filters: str | None
    ) -> DataFrame:
        """Read the dataset with optional equality filters, such as ``topic="app_server"``."""
        if not isinstance(source, DataFrame):
            source = self._prepared(
                spark.read.schema(self.schema).parquet(str(source)), source
            )
        return apply_optional_filters(source, **filters)

    def stream(
        self, spark: SparkSession, source: Source, pace: Pace, **filters: str | None
    ) -> DataFrame:
        """Like ``read``, but as a stream that starts at the oldest file and picks up new ones."""
        if not isinstance(source, DataFrame):
            reader = spark.readStream.schema(self.schema).options(
                **pace.source_options()
            )
            source = self._prepared(
                reader.parquet(to_streaming_path(spark, str(source))), source
            )
        return apply_optional_filters(source, **filters)

    def _prepared(self, df: DataFrame, source: str | During) -> DataFrame:
        spark = df.sparkSession
        if self.time:
            df = During.of(source).narrow(df, self.time)
        if self.spread_by and Folder(spark, str(source)).is_file():
            df = df.repartition(spark.sparkContext.defaultParallelism, self.spread_by)
        return df


def to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    if not Folder(spark, path).is_file():
        return str(path)
    return re.sub(r"[^/]+$", lambda match: f"{{{match[0]}}}", str(path))


METRIC_SAMPLES = Dataset(
    "metric_samples",
    f"sample_id bigint, metric string, label_set {LABEL_SET_TYPE}, ts timestamp, val double",
)
TOPIC_RECORDS = Dataset(
    "topic_records",
    "record_id bigint, topic string, shipper string, received_at timestamp, raw_line string",
    time="received_at",
    spread_by="record_id",
)
PROTOCOL_LINES = Dataset(
    "protocol_lines",
    "line_id bigint, feed string, received_at timestamp, raw_line string",
    time="received_at",
    spread_by="line_id",
)
PUSH_BODIES = Dataset(
    "push_bodies",
    """request_id bigint, route string, sender string, scrape_job string, received_at timestamp,
    body string""",
    time="received_at",
    spread_by="request_id",
)
GATEWAY_LINES = Dataset(
    "gateway_lines",
    "entry_id bigint, received_at timestamp, raw_line string",
    time="received_at",
    spread_by="entry_id",
)
METRIC_EXPORTS = Dataset(
    "metric_exports",
    "export_id bigint, received_at timestamp, body string",
    time="received_at",
    spread_by="export_id",
)
SPANS = Dataset(
    "spans",
    """trace_id string, span_id string, parent_span_id string, ts timestamp, received_at timestamp,
    duration_nano bigint, service_name string, scope_name string, span_name string,
    span_kind string, span_status_code string, span_events string, gen_ai_system string,
    gen_ai_operation string, request_model string, response_model string, input_tokens bigint,
    output_tokens bigint, finish_reasons array<string>""",
)
LOG_RECORDS = Dataset(
    "log_records",
    """ts timestamp, channel string, trace_id string, span_id string, severity_text string,
    scope_name string, body string, log_attributes string""",
)
EDGE_REQUESTS = Dataset(
    "edge_requests",
    """ts timestamp, ray_id string, colo string, country string, http_method string,
    url_path string, url_query string, user_agent string, http_status bigint, latency_ms double,
    content_length string""",
)
GAME_EVENTS = Dataset(
    "game_events",
    """write_id bigint, event_type string, platform string, game_version string, player_id string,
    session_id string, level_id string, duration_ms double, score bigint, gold_delta bigint,
    amount_usd double, reason string, ts timestamp""",
)
FLIGHT_POLLS = Dataset(
    "flight_polls",
    "poll_id bigint, received_at timestamp, body string",
    time="received_at",
    spread_by="poll_id",
)
FLIGHT_DEPARTURES = Dataset(
    "flight_departures",
    """icao24 string, callsign string, departure_airport string, arrival_airport string,
    first_seen bigint, last_seen bigint""",
    time=None,
)
KEY_EVENTS = Dataset(
    "key_events",
    "stroke_id bigint, device string, ts timestamp, key_name string, pressed boolean",
)
VEHICLE_SNAPSHOTS = Dataset(
    "vehicle_snapshots",
    """snapshot_id bigint, vehicle_id string, ts timestamp,
    charge_state struct<
        battery_level: bigint, usable_battery_level: bigint, charger_voltage: bigint,
        charger_power: bigint, charger_actual_current: bigint, charger_phases: bigint,
        charger_pilot_current: bigint, charge_amps: bigint, charge_current_request: bigint,
        charge_current_request_max: bigint, charge_limit_soc: bigint, charge_limit_soc_max: bigint,
        charge_limit_soc_min: bigint, charge_limit_soc_std: bigint,
        max_range_charge_counter: bigint, minutes_to_full_charge: bigint,
        scheduled_charging_start_time: bigint, scheduled_departure_time: bigint, timestamp: bigint,
        charge_energy_added: double, charge_miles_added_ideal: double,
        charge_miles_added_rated: double, charge_rate: double, battery_range: double,
        est_battery_range: double, ideal_battery_range: double, time_to_full_charge: double,
        charging_state: string, battery_heater_on: boolean>,
    drive_state struct<
        gps_as_of: bigint, heading: bigint, native_location_supported: bigint, power: bigint,
        timestamp: bigint, speed: double, latitude: double, longitude: double,
        native_latitude: double, native_longitude: double, shift_state: string>""",
)
