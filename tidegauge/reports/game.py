"""Gameplay reports over a table with one row per event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import percent
from tidegauge.functions.times import Duration, Instant, earlier, timestamp_literal
from tidegauge.operators.filters import filter_recent
from tidegauge.operators.latest import last_row_per_key
from tidegauge.operators.rollups import Rollup, additive
from tidegauge.operators.totals import (
    aggregate_by_time_bucket,
    union_with_label,
    with_share,
    with_subtotal,
)
from tidegauge.sources.game import EVENT_TAGS

# Event types sent by game clients.
EVENT_TYPES = ("level_started", "level_completed", "player_death", "iap_purchase")
STARTED, COMPLETED, DEATH, PURCHASE = EVENT_TYPES


def deduplicate_events(writes: DataFrame) -> DataFrame:
    """Keep the latest write for each event, dropping duplicates such as retries."""
    return last_row_per_key(writes, [*EVENT_TAGS, "ts"], ["write_id"])


def recent_activity(events: DataFrame, now: Instant) -> DataFrame:
    """Count active sessions in the last five minutes and events in the last minute."""
    return filter_recent(events, "5m", now).agg(
        F.count_distinct("session_id").alias("active_sessions"),
        F.count_if(F.col("ts") > timestamp_literal(earlier(now, "1m"))).alias(
            "events_1m"
        ),
    )


def event_counts(events: DataFrame, interval: Duration = "1m") -> DataFrame:
    """Count events per time bucket and event type, with a subtotal for each type."""
    counts = aggregate_by_time_bucket(
        events, interval, {"events": F.count("*")}, ["event_type"], "minute"
    )
    return with_subtotal(counts, "events", "event_type", "type_total")


def platform_share(events: DataFrame) -> DataFrame:
    """Return each platform's event count and percentage share, with a column per event type."""
    type_counts = [F.count_if(_is_event_type(name)).alias(name) for name in EVENT_TYPES]
    other_count = (F.count("*") - F.count_if(_is_event_type(*EVENT_TYPES))).alias(
        "other_events"
    )
    platform_counts = events.groupBy("platform").agg(
        F.count("*").alias("events"), *type_counts, other_count
    )
    shares = with_share(platform_counts, "events")
    return shares.select(
        "platform", "events", "share_pct", *EVENT_TYPES, "other_events"
    )


def level_funnel(events: DataFrame) -> DataFrame:
    """Compute attempts, completions and completion rate per level and overall (null level ID)."""
    level_events = events.filter(_is_event_type(STARTED, COMPLETED)).select(
        "level_id", "event_type"
    )
    # The placeholder ensures a grand total row for empty input without affecting the counts.
    placeholder = events.sparkSession.range(1).select(F.lit(""), F.lit(""))
    attempts = F.count_if(_is_event_type(STARTED))
    completions = F.count_if(_is_event_type(COMPLETED))
    level_rollup = level_events.union(placeholder).rollup("level_id")
    return level_rollup.agg(
        attempts.alias("attempts"),
        completions.alias("completions"),
        percent(completions, F.greatest(attempts, F.lit(1))).alias("completion_rate"),
    ).filter(~F.col("level_id").eqNullSafe(""))


def level_duration(events: DataFrame, interval: Duration = "1m") -> DataFrame:
    """Compute the mean completion time in seconds per level and time bucket."""
    measures = {"avg_seconds": F.avg("duration_ms") / 1000}
    return aggregate_by_time_bucket(
        events.filter(_is_event_type(COMPLETED)),
        interval,
        measures,
        ["level_id"],
        "minute",
    )


def deaths(events: DataFrame) -> DataFrame:
    """Count player deaths per level and reason, with a subtotal for each reason."""
    death_events = events.filter(_is_event_type(DEATH))
    counts = death_events.groupBy("level_id", "reason").agg(
        F.count("*").alias("deaths")
    )
    return with_subtotal(counts, "deaths", "reason", "reason_total")


def revenue(events: DataFrame, interval: Duration = "1m") -> DataFrame:
    """Compute revenue and paying users per platform and time bucket, plus a grand total."""
    purchases = events.filter(_is_event_type(PURCHASE))
    measures = {
        "revenue_usd": F.coalesce(F.sum("amount_usd"), F.lit(0.0)),
        "paying_users": F.count_distinct("player_id"),
    }
    bucket_totals = aggregate_by_time_bucket(
        purchases, interval, measures, ["platform"], "minute"
    )
    grand_total = purchases.agg(*[expr.alias(name) for name, expr in measures.items()])
    combined = union_with_label(
        "grain", {"platform_minute": bucket_totals, "total": grand_total}
    )
    return combined.select("grain", "platform", "minute", *measures)


def minute_rollup() -> Rollup:
    """Define a rollup of event counts and purchase revenue per event type and minute."""
    revenue_usd = F.sum(
        F.when(_is_event_type(PURCHASE), F.col("amount_usd")).otherwise(0.0)
    )
    measures = {"events": additive(F.count("*")), "revenue_usd": additive(revenue_usd)}
    return Rollup(
        "game_minutes", every="1m", keys={"event_type": "event_type"}, measures=measures
    )


def _is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)
