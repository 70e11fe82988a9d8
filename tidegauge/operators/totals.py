"""Time-bucketed aggregates, percentage shares, totals and running aggregates."""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, array_literal
from tidegauge.functions.numbers import percent
from tidegauge.functions.times import EPOCH, Duration, Instant, time_bucket
from tidegauge.operators.latest import last_non_null


def aggregate_by_time_bucket(
    df: DataFrame,
    interval: Duration,
    aggregates: Mapping[str, Column],
    by: Sequence[ColumnOrName] = (),
    name: str = "time_window",
    time_col: str = "ts",
    origin: Instant = EPOCH,
) -> DataFrame:
    """Aggregate by time bucket and group. Empty buckets are omitted."""
    grouped = df.groupBy(time_bucket(time_col, interval, origin).alias(name), *by)
    return grouped.agg(*[expr.alias(alias) for alias, expr in aggregates.items()])


def count_over_time(
    df: DataFrame, measures: Mapping[str, tuple[Duration, Column]]
) -> DataFrame:
    """Count rows as ``n`` per ``measure`` and ``time_window``, for several measures in one scan.

    Each measure has its own bucket interval and filter condition.
    """
    buckets = [
        F.when(condition, time_bucket("ts", interval)).alias(name)
        for name, (interval, condition) in measures.items()
    ]
    unpivoted = df.select(*buckets).unpivot([], None, "measure", "time_window").dropna()
    return unpivoted.groupBy("measure", "time_window").agg(F.count("*").alias("n"))


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs
    )


def union_with_label(name: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column ``name`` that identifies each row's source."""
    return union_inputs(
        *[df.select(F.lit(label).alias(name), "*") for label, df in inputs.items()]
    )


def grand_total(df: DataFrame, value_col: str) -> Column:
    """Return a column's sum as a scalar subquery, avoiding a single-partition global window."""
    return df.select(F.sum(value_col)).scalar()


def with_share(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``share_pct``, each aggregated row's percentage of the column's total."""
    return df.withColumn(
        "share_pct", percent(F.col(value_col), grand_total(df, value_col))
    )


def with_subtotal(df: DataFrame, value_col: str, by: str, name: str) -> DataFrame:
    """Add the sum of ``value_col`` for each ``by`` group. Null keys form their own group.

    Uses a join instead of a window because Spark can split a skewed join key across tasks.
    """
    subtotals = df.groupBy(F.col(by).alias("_group")).agg(F.sum(value_col).alias(name))
    return df.join(subtotals, F.col(by).eqNullSafe(F.col("_group"))).drop("_group")


def equal_blocks(df: DataFrame, order_col: str, num_blocks: int) -> Column:
    """Return a block index that splits a unique bigint column into about ``num_blocks`` ranges.

    Boundaries are approximate quantiles, so blocks have similar row counts even when the IDs are
    sparse or skewed.
    """
    fractions = array_literal(
        [i / num_blocks for i in range(1, num_blocks + 1)], "double"
    )
    [quantiles] = df.select(
        F.percentile_approx(order_col, fractions, 4 * num_blocks)
    ).first()
    bounds = array_literal(quantiles or [], "bigint")
    strides = array_literal(
        [2**power for power in reversed(range(num_blocks.bit_length()))], "int"
    )

    def advance(block: Column, stride: Column) -> Column:
        exceeds_bound = F.get(bounds, block + stride - 1) < F.col(order_col)
        return F.when(exceeds_bound, block + stride).otherwise(block)

    return F.aggregate(strides, F.lit(0), advance)


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    block: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each value within its group; null until the first non-null value.

    ``order_col`` must be non-null, and tied rows get the same sum. ``block`` splits ``order_col``
    into ranges and must be non-decreasing with it, e.g. the date of a timestamp. Each window
    partition holds at most one block of a group.
    """
    return _scan_in_blocks(df, by, order_col, block, values, F.sum, F.sum)


def with_running_max(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    block: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running maximum of each value. See ``with_running_sums`` for the arguments."""
    return _scan_in_blocks(df, by, order_col, block, values, F.max, F.max)


def with_last_known(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    block: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a forward-filled column for each value. See ``with_running_sums`` for the arguments."""
    return _scan_in_blocks(
        df,
        by,
        order_col,
        block,
        values,
        summarise=lambda value: last_non_null(value, F.col(order_col)),
        accumulate=lambda value: F.last(value, ignorenulls=True),
    )


def _scan_in_blocks(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    block: Column,
    values: Mapping[str, Column],
    summarise: Callable[[Column], Column],
    accumulate: Callable[[Column], Column],
) -> DataFrame:
    """Run a two-level prefix scan, seeding each block with a row aggregating all prior blocks."""
    df = df.withColumns({**values, "_block": block})
    summaries = df.groupBy(*by, "_block").agg(
        *[summarise(F.col(v)).alias(v) for v in values]
    )
    prior_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = summaries.select(
        *by,
        "_block",
        *[accumulate(F.col(name)).over(prior_blocks).alias(name) for name in values]
    )
    running_window = Window.partitionBy(*by, "_block").orderBy(
        F.col(order_col).asc_nulls_first()
    )
    return (
        union_inputs(df, seed_rows)
        .withColumns(
            {name: accumulate(F.col(name)).over(running_window) for name in values}
        )
        .filter(F.col(order_col).isNotNull())
        .drop("_block")
    )
