"""Top-k operators for tables, groups and joins.

A sort order is a list of column names; a leading ``-`` means descending. Nulls always sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import named


def sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert a sort order into ``orderBy`` expressions."""
    return [
        (
            named(key[1:]).desc_nulls_last()
            if key.startswith("-")
            else named(key).asc_nulls_last()
        )
        for key in order
    ]


def top(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps a heap of size ``n``, avoiding a full sort."""
    return df.orderBy(*sort_keys(order)).limit(n)


def top_per_group(
    df: DataFrame, by: Sequence[str], n: int, order: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the
    limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(*map(named, by)).orderBy(*sort_keys(order))
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def top_n_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], n: int, order: Sequence[str]
) -> DataFrame:
    """Return the exact top ``n`` rows of an inner join without building all pairs of a hot key.

    Each side is pruned to its top ``n`` rows per join key. Any other row is outranked by those
    ``n`` whichever row it joins to, so it cannot be in the result. Each join key therefore produces
    at most ``n * n`` pairs.
    """

    def get_candidates(df: DataFrame) -> DataFrame:
        side_order = [key for key in order if key.lstrip("-") in df.columns]
        return top_per_group(df.dropna(subset=list(on)), on, n, side_order or on).drop(
            "place"
        )

    return top(get_candidates(left).join(get_candidates(right), list(on)), n, order)
