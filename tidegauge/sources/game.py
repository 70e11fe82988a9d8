"""Decode batches of gameplay events posted by game clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import evaluate_once, with_column_computed_once
from tidegauge.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    is_present,
    parse_json,
    reshape,
)
from tidegauge.functions.times import epoch_micros, from_epoch, time_bucket
from tidegauge.sources.bodies import build_reject_column, unnest, with_body_error
from tidegauge.sources.rejects import first_reason

# These tags and the timestamp form an event's unique key.
EVENT_TAGS = (
    "event_type",
    "platform",
    "game_version",
    "player_id",
    "session_id",
    "level_id",
)

# Maps each event field to its type converter and default value.
EVENT_FIELDS = {
    "event_type": (as_string, None),
    "platform": (as_string, None),
    "game_version": (as_string, None),
    "player_id": (as_string, None),
    "session_id": (as_string, None),
    "level_id": (as_string, ""),
    "duration_ms": (as_number, 0.0),
    "score": (as_integer, 0),
    "gold_delta": (as_integer, 0),
    "amount_usd": (as_number, 0.0),
    "reason": (as_string, ""),
}
TIME_FIELD = "timestamp_ms"

_MIN_EPOCH_MS = epoch_micros("0001-01-01") // 1000
_MAX_EPOCH_MS = epoch_micros("9999-12-31 23:59:59.999") // 1000
_EVENT_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: variant" for name in (*EVENT_FIELDS, TIME_FIELD))
    + ">"
)


def decode_game_batches(bodies_df: DataFrame) -> DataFrame:
    """Return one row per event with its ``position``. Any invalid event rejects its whole batch.

    A body is a single event or an array of events. A missing timestamp defaults to ``received_at``.
    """
    body_error = first_reason(
        (F.col("events").isNull(), "the body is not JSON"),
        (F.size("events") == 0, "the batch is empty"),
    )
    event_error = F.array_min(F.transform("events", _event_reject_reason))
    batches_df = with_column_computed_once(
        bodies_df, "events", evaluate_once(parse_json("body"), _parse_events)
    )
    batches_df = with_column_computed_once(
        batches_df, "fault", F.coalesce(body_error, event_error)
    )

    event = F.col("event")
    event_time = from_epoch(as_integer(event[TIME_FIELD]), "ms")
    return unnest(
        with_body_error(batches_df, F.col("fault")), "events", "event"
    ).select(
        "request_id",
        "received_at",
        F.col("event_at").alias("position"),
        F.coalesce(event_time, time_bucket("received_at", "1ms")).alias("ts"),
        *[
            F.coalesce(convert(event[name]), F.lit(default)).alias(name)
            for name, (convert, default) in EVENT_FIELDS.items()
        ],
        build_reject_column([], F.lit(None)),
    )


def _parse_events(body: Column) -> Column:
    events = F.coalesce(
        reshape(body, f"array<{_EVENT_SCHEMA}>"), F.array(reshape(body, _EVENT_SCHEMA))
    )
    return F.when(body.isNotNull(), events)


def _event_reject_reason(event: Column) -> Column:
    timestamp = event[TIME_FIELD]
    is_valid_timestamp = as_integer(timestamp).between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)
    return first_reason(
        (event.isNull(), "an event is no JSON object"),
        *[
            (
                is_present(event[name]) & convert(event[name]).isNull(),
                f"{name} has the wrong type",
            )
            for name, (convert, _) in EVENT_FIELDS.items()
        ],
        (
            is_present(timestamp) & ~is_valid_timestamp.eqNullSafe(True),
            f"{TIME_FIELD} is no real time",
        ),
    )
