"""Flight tracking reports over deduplicated aircraft states."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.geo import geohash, hex_cell_id
from tidegauge.functions.times import SECOND, Duration, Instant, earlier, epoch_micros
from tidegauge.operators.filters import filter_time_range, apply_optional_filters
from tidegauge.operators.latest import last_non_null
from tidegauge.operators.ranking import top_per_group
from tidegauge.sources.flights import READING_COLUMNS

# Order states by timestamp, with the readings as tiebreakers for deterministic results.
_RECENCY_ORDER = ("ts", *READING_COLUMNS)


def list_aircraft(states: DataFrame) -> DataFrame:
    """List aircraft for the map selector, with first and last timestamps and state counts."""
    return states.groupBy("icao24").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("states"),
    )


def get_flight_track(
    states: DataFrame, icao24: str = "", n: int = 500, with_cells: bool = False
) -> DataFrame:
    """Return the latest ``n`` positions per aircraft, with speed, altitude and geohash.

    ``icao24`` filters to one aircraft. ``with_cells`` adds each position's hex cell ID.
    """
    filtered_states = apply_optional_filters(states, icao24=icao24)
    latest_states = top_per_group(
        filtered_states, ["icao24"], n, [f"-{name}" for name in _RECENCY_ORDER]
    )
    geohash_col = geohash("latitude", "longitude").alias("geohash")
    positions = latest_states.select(
        "icao24", "place", "ts", *READING_COLUMNS, geohash_col
    ).drop("time_position")
    return with_hex_cells(positions) if with_cells else positions


def get_latest_readings(states: DataFrame) -> DataFrame:
    """Return each aircraft's latest non-null position, speed and altitude.

    These values may come from states with different timestamps.
    """
    sort_key = F.struct(*_RECENCY_ORDER)
    has_position = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    position = F.struct(F.col("ts").alias("position_ts"), "longitude", "latitude")
    latest_readings = states.groupBy("icao24").agg(
        F.max("ts").alias("last_ts"),
        last_non_null(F.when(has_position, position), sort_key).alias("position"),
        last_non_null(F.col("velocity"), sort_key).alias("velocity"),
        last_non_null(F.col("baro_altitude"), sort_key).alias("baro_altitude"),
    )
    return latest_readings.select(
        "icao24", "last_ts", "position.*", "velocity", "baro_altitude"
    )


def with_hex_cells(states: DataFrame, resolution: int = 7) -> DataFrame:
    """Add a ``cell`` column with each position's hex cell ID."""
    return with_column_computed_once(
        states, "cell", hex_cell_id("latitude", "longitude", resolution)
    )


def filter_same_cell(
    states: DataFrame, point: tuple[float, float] | None = None, resolution: int = 3
) -> DataFrame:
    """Return the states in the same hex cell as a (latitude, longitude) point.

    If ``point`` is omitted, use each aircraft's last known position.
    """
    states_with_cell = with_hex_cells(states, resolution).filter(
        F.col("cell").isNotNull()
    )
    if point is None:
        last_cell = F.max_by("cell", F.struct(*_RECENCY_ORDER)).alias("last_cell")
        joined = states_with_cell.join(
            states_with_cell.groupBy("icao24").agg(last_cell), "icao24"
        )
        matching_states = joined.filter(F.col("cell") == F.col("last_cell"))
    else:
        matching_states = states_with_cell.filter(
            F.col("cell") == hex_cell_id(*map(F.lit, point), resolution)
        )
    return matching_states.select("icao24", "ts", "cell", *READING_COLUMNS).drop(
        "time_position"
    )


def tracked_flights(
    departures: DataFrame,
    states: DataFrame,
    start: Instant,
    airport: str = "",
    lookback: Duration = "30m",
    n: int = 10,
) -> DataFrame:
    """Return states from ``start`` onward for the last ``n`` aircraft to depart each airport.

    Only departures within ``lookback`` before ``start`` qualify. ``airport`` filters to one airport.
    """
    min_epoch_sec, max_epoch_sec = (
        epoch_micros(ts) / SECOND for ts in (earlier(start, lookback), start)
    )
    recent_departures = apply_optional_filters(
        departures, departure_airport=airport
    ).filter(
        F.col("departure_airport").isNotNull()
        & F.col("first_seen").between(
            math.ceil(min_epoch_sec), math.floor(max_epoch_sec)
        )
    )
    per_aircraft = recent_departures.groupBy("departure_airport", "icao24")
    latest_departures = per_aircraft.agg(F.max("first_seen").alias("first_seen"))
    tracked_aircraft = top_per_group(
        latest_departures, ["departure_airport"], n, ["-first_seen", "icao24"]
    )
    tracked_states = filter_time_range(states, start).join(tracked_aircraft, "icao24")
    return tracked_states.select(
        "departure_airport", "first_seen", "icao24", "ts", *READING_COLUMNS
    )
