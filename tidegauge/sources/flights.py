"""Decode flight-state API responses, which encode each aircraft as a mixed-type array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    is_present,
    parse_json,
)
from tidegauge.functions.times import from_epoch
from tidegauge.sources.bodies import build_reject_column, unnest, with_body_error
from tidegauge.sources.rejects import accepted

# State vector layout: the minimum length and the indexes of the extracted fields.
STATE_VECTOR_LENGTH = 17
AIRCRAFT_ID_INDEX = 0
NUMERIC_FIELD_INDEXES = {
    "time_position": 3,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "velocity": 9,
    "geo_altitude": 13,
}

READING_COLUMNS = (
    "time_position",
    "longitude",
    "latitude",
    "velocity",
    "baro_altitude",
    "geo_altitude",
)


def decode_states(polls_df: DataFrame) -> DataFrame:
    """Return one row per state with the response timestamp, rejecting invalid states individually."""
    response = parse_json("body", "time variant, states array<array<variant>>")
    responses_df = with_column_computed_once(polls_df, "answer", response)
    responses_df = responses_df.withColumn(
        "ts", from_epoch(as_integer(F.col("answer.time")), "s")
    )
    is_invalid = F.col("ts").isNull() | F.col("answer.states").isNull()
    responses_df = with_body_error(
        responses_df, F.when(is_invalid, "answer lacks a time or a list of states")
    )

    elements = {
        name: F.get("state", index) for name, index in NUMERIC_FIELD_INDEXES.items()
    }
    numeric_cols = {name: as_number(element) for name, element in elements.items()}
    numeric_cols["time_position"] = F.coalesce(
        as_integer(elements["time_position"]),
        numeric_cols["time_position"].try_cast("long"),
    )
    states_df = unnest(responses_df, "answer.states", "state").withColumns(
        {"icao24": as_string(F.get("state", AIRCRAFT_ID_INDEX)), **numeric_cols}
    )
    checks = [
        (
            F.col("state").isNull() | (F.size("state") < STATE_VECTOR_LENGTH),
            "state is too short",
        ),
        (F.col("icao24").isNull(), "state names no aircraft"),
        *[
            (is_present(element) & F.col(name).isNull(), f"{name} has the wrong type")
            for name, element in elements.items()
        ],
    ]
    reject_col = build_reject_column(checks, F.to_json("state"), source_id="poll_id")
    return states_df.select("icao24", "ts", *READING_COLUMNS, reject_col)


def distinct_states(polls_df: DataFrame) -> DataFrame:
    """Return the valid states, deduplicated because the API may repeat a response."""
    return accepted(decode_states(polls_df)).distinct()
