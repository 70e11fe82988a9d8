"""Table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.times import Duration, Instant, utc_day
from tidegauge.scratch import materialize
from tidegauge.tables import Table, Warehouse


def enforce_retention(
    table: Table, now: Instant, ttl: Duration | None = None
) -> DataFrame:
    """Remove rows older than ``ttl`` (default: the table's TTL) and return a per-day report.

    Expired files are deleted only if this ``Table`` instance wrote them. Files from earlier runs
    are dereferenced and listed in ``Table.unused_folders``, but the library never deletes them.
    """
    time_col = named(table.spec.time)
    day = utc_day(time_col).alias("day")
    counts_before = materialize(table.read().groupBy(day).count(), "rows-per-day")
    table.expire(now, ttl)
    table.sweep()
    counts_after = (
        table.read()
        .groupBy(day)
        .agg(F.count("*").alias("kept"), F.min(time_col).alias("oldest"))
    )
    retained_count = F.coalesce("kept", F.lit(0))
    return counts_before.join(counts_after, "day", "left").select(
        F.lit(table.name).alias("table_name"),
        "day",
        retained_count.alias("kept_rows"),
        (F.col("count") - retained_count).alias("expired_rows"),
        F.col("oldest").alias("oldest_kept"),
    )


def read_table(
    table: Table,
    start: Instant | None = None,
    end: Instant | None = None,
    first_tag: str | None = None,
) -> DataFrame:
    """Read a table, optionally filtered to a time range or a single metric."""
    return table.read(start, end, first_tag)


def describe_destination(spark: SparkSession, destination: str) -> DataFrame:
    """List every column of a destination's tables with its type and role."""
    return Warehouse(spark, destination).describe()


def compact_table(
    table: Table, start: Instant | None = None, end: Instant | None = None
) -> None:
    """Compact the given days (default: all) and deduplicate by key. Run this on past days."""
    table.compact(start, end)


def list_unused_folders(table: Table) -> DataFrame:
    """List the data folders the table no longer references, for storage-level cleanup."""
    folders = [(folder,) for folder in table.unused_folders()]
    return table.spark.createDataFrame(folders, "folder string")
