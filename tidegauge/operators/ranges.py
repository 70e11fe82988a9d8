"""Aggregates over aligned, possibly overlapping time ranges, with optional gap filling."""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.numbers import floor_div
from tidegauge.functions.times import Duration, floor_micros, duration_micros
from tidegauge.operators.rollups import Measure

# Gaps are filled in runs of this many slots, so a multi-year gap is distributed across many tasks.
_SLOTS_PER_RUN = 4096


class FillStrategy(StrEnum):
    """How to fill empty slots between a group's first and last slot."""

    NONE = "none"
    """Omit the slot."""
    NULL = "null"
    """Emit the slot with null values."""
    PREVIOUS = "previous"
    """Forward-fill from the previous slot."""


def range_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    align: Duration,
    length: Duration | None = None,
    fill: FillStrategy = FillStrategy.NONE,
    time: str = "ts",
) -> DataFrame:
    """Aggregate per group and ``slot``, a range of ``length`` starting at a multiple of ``align``.

    ``length`` defaults to ``align``; longer ranges overlap. Any aggregate is supported because each
    row is replicated to all its slots. For long ranges use ``sliding_aggregate``.
    """
    stride = duration_micros(align)
    span = duration_micros(length or align)
    if span < stride:
        raise ValueError("a range cannot be shorter than its alignment")
    last_slot = floor_micros(time, stride)
    first_slot = (floor_div(F.unix_micros(time) - span, stride) + 1) * stride
    slots = F.explode(F.sequence(first_slot, last_slot, F.lit(stride)))
    aggregated = (
        rows.withColumn("slot", last_slot if span == stride else slots)
        .groupBy(*by, F.timestamp_micros("slot").alias("slot"))
        .agg(*[value.alias(name) for name, value in aggregates.items()])
    )
    return fill_gaps(aggregated, by, align, fill)


def sliding_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Measure],
    align: Duration,
    length: Duration,
    fill: FillStrategy = FillStrategy.NONE,
    time: str = "ts",
) -> DataFrame:
    """Compute ``range_aggregate`` for count, sum, min and max at a cost independent of ``length``.

    Slots are grouped into blocks as long as a range, so each range is a suffix of one block plus a
    prefix of the next. Rows are first pre-aggregated into panes, whose rows contribute to the same
    slots. Forward and backward running aggregates over the panes then give each slot its two
    partial results. Nothing is subtracted, so min and max work and sums lose no precision. A task
    holds one block of a group.
    """
    stride = duration_micros(align)
    span = duration_micros(length)
    if span < stride or any(measure.pack for measure in measures.values()):
        raise ValueError(
            "a range cannot be shorter than its alignment, and takes no sketches"
        )
    width = span // stride
    ts = F.unix_micros(named(time))
    keys = [*map(named, by)]
    bounds = (floor_div(ts - span, stride) + 1).alias("_first"), floor_div(
        ts, stride
    ).alias("_last")
    panes = rows.filter(named(time).isNotNull()).groupBy(*keys, *bounds)
    panes = panes.agg(
        *[measure.over_rows.alias(name) for name, measure in measures.items()]
    )

    # A pane contributes to the last slots of one block and the first slots of the next. Positions
    # count from the block's opposite end, so in both directions it applies from its position on.
    def build_side(block: Column, direction: int, position: Column) -> Column:
        direction_col = F.lit(direction).alias("_direction")
        return F.struct(block.alias("_block"), direction_col, position.alias("_place"))

    block = floor_div(F.col("_last"), width)
    forward = build_side(block - 1, 1, F.col("_first") - (block - 1) * width)
    backward = build_side(block, -1, (block + 1) * width - 1 - F.col("_last"))
    sides = panes.select(*keys, *measures, F.inline(F.array(forward, backward)))
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    blocks = sides.filter(F.col("_place") < width).repartition(
        num_partitions, *keys, "_block"
    )

    window = Window.partitionBy(*keys, "_block", "_direction").orderBy("_place")
    merged = {
        name: measure.over_results(F.col(name)) for name, measure in measures.items()
    }
    running = {name: value.over(window) for name, value in merged.items()}
    cumulative = blocks.withColumns(
        {**running, "_next": F.lead("_place", 1, width).over(window)}
    )
    positions = F.explode(F.sequence("_place", F.col("_next") - 1))
    partials = cumulative.filter(F.col("_place") < F.col("_next")).withColumn(
        "_place", positions
    )

    offset = F.when(F.col("_direction") > 0, F.col("_place")).otherwise(
        width - 1 - F.col("_place")
    )
    slot = F.timestamp_micros((F.col("_block") * width + offset) * stride).alias("slot")
    slots = partials.groupBy(*keys, "_block", slot).agg(
        *[x.alias(n) for n, x in merged.items()]
    )
    return fill_gaps(slots.drop("_block"), by, align, fill)


def fill_gaps(
    slots: DataFrame, by: Sequence[str], align: Duration, fill: FillStrategy
) -> DataFrame:
    """Add rows for missing slots. The input must be unique per group and ``slot``.

    Each row generates the missing slots that follow it, so no grid is built or joined. The window
    holds one row per slot, so its size depends on the time span rather than on data skew.
    """
    if FillStrategy(fill) is FillStrategy.NONE:
        return slots
    stride = duration_micros(align)
    slot = F.unix_micros("slot")
    next_slot = F.lead(slot).over(Window.partitionBy(*by).orderBy("slot"))
    run_length = stride * _SLOTS_PER_RUN
    run_end = F.least(F.col("_run") + (run_length - stride), F.col("_until"))
    expanded = (
        slots.withColumn("_until", F.coalesce(next_slot - stride, slot))
        .withColumn(
            "_run", F.explode(F.sequence(slot, F.col("_until"), F.lit(run_length)))
        )
        .repartition(slots.sparkSession.sparkContext.defaultParallelism, *by, "_run")
        .withColumn(
            "_slot", F.explode(F.sequence(F.col("_run"), run_end, F.lit(stride)))
        )
    )
    keep_values = (
        F.lit(True)
        if FillStrategy(fill) is FillStrategy.PREVIOUS
        else F.col("_slot") == slot
    )
    values = [name for name in slots.columns if name not in (*by, "slot")]
    return expanded.select(
        *by,
        F.timestamp_micros("_slot").alias("slot"),
        *[F.when(keep_values, F.col(name)).alias(name) for name in values],
    )
