"""Game plans: event ingestion and gameplay dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.times import Instant
from tidegauge.jobs import events
from tidegauge.plans.runs import REPORT_TIME, run_stream
from tidegauge.reports import game
from tidegauge.sources.game import EVENT_TAGS
from tidegauge.sources.landed import GAME_EVENTS, PUSH_BODIES


def ingest_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posted event batches, apply defaults and upsert the events."""
    stored = run_stream(events.stream_game_events, spark, PUSH_BODIES, data_dir).read(
        "game_events"
    )
    fields = ["duration_ms", "score", "gold_delta", "amount_usd", "reason"]
    return stored.select(*EVENT_TAGS, "ts", *fields)


def game_activity(
    spark: SparkSession, data_dir: str, now: Instant = REPORT_TIME
) -> DataFrame:
    """Count active sessions in the last five minutes and events in the last minute."""
    return game.recent_activity(_load_events(spark, data_dir), now)


def game_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute and type, with a total for each type."""
    return game.event_counts(_load_events(spark, data_dir))


def game_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's share of events, with counts pivoted by event type."""
    return game.platform_share(_load_events(spark, data_dir))


def game_level_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, completions and completion rate per level and overall."""
    return game.level_funnel(_load_events(spark, data_dir))


def game_level_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean completion time per level and minute."""
    return game.level_duration(_load_events(spark, data_dir))


def game_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player deaths by level and cause."""
    return game.deaths(_load_events(spark, data_dir))


def game_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and paying player counts, overall and per platform and minute."""
    return game.revenue(_load_events(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return game.deduplicate_events(GAME_EVENTS.load(spark, data_dir))
