"""Flight plans: aircraft state ingestion, flight tracks and map cells."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.times import Instant
from tidegauge.jobs import events
from tidegauge.plans.runs import run_stream
from tidegauge.reports import flights
from tidegauge.sources.flights import distinct_states
from tidegauge.sources.landed import FLIGHT_DEPARTURES, FLIGHT_POLLS


def ingest_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polled API responses into a table of aircraft states."""
    tables = run_stream(events.stream_aircraft_states, spark, FLIGHT_POLLS, data_dir)
    return tables.read("aircraft_states")


def tracked_flights(
    spark: SparkSession,
    data_dir: str,
    now: Instant = "2025-03-10 12:00:00",
    airport: str = "",
) -> DataFrame:
    """Track the last 10 aircraft to depart each airport before ``now``."""
    departures = FLIGHT_DEPARTURES.load(spark, data_dir)
    return flights.tracked_flights(
        departures, _load_states(spark, data_dir), now, airport
    )


def flight_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """List aircraft with recorded states, for the map's aircraft selector."""
    return flights.list_aircraft(_load_states(spark, data_dir))


def flight_track(
    spark: SparkSession, data_dir: str, icao24: str = "", with_cells: bool = False
) -> DataFrame:
    """Return each aircraft's latest 500 positions with speed, altitude and geohash."""
    return flights.get_flight_track(
        _load_states(spark, data_dir), icao24, with_cells=with_cells
    )


def flight_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position, speed and altitude of each aircraft."""
    return flights.get_latest_readings(_load_states(spark, data_dir))


def flight_hex_cells(
    spark: SparkSession, data_dir: str, resolution: int = 7
) -> DataFrame:
    """Return the hexagonal map cell for each position."""
    cells = flights.with_hex_cells(_load_states(spark, data_dir), resolution)
    return cells.select("icao24", "ts", "longitude", "latitude", "cell")


def same_cell_points(
    spark: SparkSession, data_dir: str, point: tuple[float, float] | None = None
) -> DataFrame:
    """Return each aircraft's speed and altitude within the cell containing ``point``.

    Defaults to the cell of the aircraft's last position.
    """
    return flights.filter_same_cell(_load_states(spark, data_dir), point)


def _load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_states(FLIGHT_POLLS.load(spark, data_dir))
