"""Helpers for inspecting how rows are distributed across Spark tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
