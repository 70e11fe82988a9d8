"""Keyboard usage reports over keystroke events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.times import local_day_and_hour, utc
from tidegauge.operators.filters import filter_time_range
from tidegauge.operators.ranking import top_per_group


def top_hits(keystrokes: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` single keys and top ``n`` combinations (containing ``+``) by count."""
    kind = F.when(F.col("hits").contains("+"), "combo").otherwise("key").alias("kind")
    counts = keystrokes.groupBy(kind, "hits").agg(F.count("*").alias("times"))
    return top_per_group(counts, ["kind"], n, ["-times", "hits"]).drop("place")


def hourly_hits(keystrokes: DataFrame, time_zone: str, day: str = "") -> DataFrame:
    """Count keystrokes per local day and hour in a time zone such as ``Europe/Paris``.

    ``day`` filters to a single local date.
    """
    local_day, local_hour = local_day_and_hour("ts", time_zone)
    if day:
        # This range is pushed down to the scan. UTC offsets are under 24h, so it covers the local day.
        prefiltered = filter_time_range(
            keystrokes, utc(day) - timedelta(days=1), utc(day) + timedelta(days=2)
        )
        keystrokes = prefiltered.filter(local_day == utc(day).date())
    grouped = keystrokes.groupBy(
        local_day.alias("local_day"), local_hour.alias("local_hour")
    )
    return grouped.agg(F.count("*").alias("times"))
