"""Last-write-wins deduplication.

These use aggregates rather than window functions, so duplicates of a hot key are combined before
the shuffle. Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, as ranked by the ``order`` columns."""
    values = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*map(named, keys))
    if len(order) == 1:
        # One aggregate per column allows hash aggregation for numeric types, and column pruning.
        latest = grouped.agg(
            *[F.max_by(named(v), _ordering_key(order)).alias(v) for v in values]
        )
    else:
        latest_row = F.max_by(
            F.struct(*map(named, values)), _ordering_key(order)
        ).alias("_winner")
        latest = grouped.agg(latest_row).select(*map(named, keys), "_winner.*")
    return latest.select(*map(named, df.columns))


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key with the latest non-null value of each column."""
    values = [name for name in df.columns if name not in keys]
    latest = [
        last_non_null(named(name), _ordering_key(order)).alias(name) for name in values
    ]
    return df.groupBy(*map(named, keys)).agg(*latest).select(*map(named, df.columns))


def last_non_null(value: Column, order: Column) -> Column:
    """Aggregate function: return the non-null value with the highest ``order``."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def _ordering_key(order: Sequence[str]) -> Column:
    return named(order[0]) if len(order) == 1 else F.struct(*map(named, order))
