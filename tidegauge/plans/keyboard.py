"""Keyboard plans: convert raw key events into key presses and aggregate them."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs import events
from tidegauge.operators.chords import key_hits, key_presses
from tidegauge.plans.runs import run_stream
from tidegauge.reports import keyboard
from tidegauge.sources.landed import KEY_EVENTS, During


def stream_key_chords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream key events into a table of key presses with their active modifiers."""
    return run_stream(events.stream_key_hits, spark, KEY_EVENTS, data_dir).read(
        "key_hits"
    )


def keyboard_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keys and top 10 key combinations by press count."""
    hits = key_hits(KEY_EVENTS.load(spark, str(data_dir)))
    return keyboard.top_hits(During.of(data_dir).narrow(hits, "ts"))


def keyboard_hourly(
    spark: SparkSession, data_dir: str, zone: str = "America/St_Johns", day: str = ""
) -> DataFrame:
    """Count key presses by local day and hour. The counts do not require modifier state."""
    return keyboard.hourly_hits(
        key_presses(KEY_EVENTS.load(spark, data_dir)), zone, day
    )
