"""Operators on metric samples: ``(metric, label_set, ts, val)``.

Stepped operators evaluate each series at every step of a ``Grid``, over the samples in
``(step - window, step]``, and return ``(metric, label_set, step, val)``. Samples are exploded to
the steps they contribute to; the grid is never built or joined. Work is partitioned by series *and*
time block, so a skewed series, even one with a third of all samples, is spread across many tasks.

The number of tasks scales with the row count, so an operator that takes ``count`` eagerly counts
its input. Callers can pass an approximate row count to skip that scan. It does not affect results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.labels import label_or_empty, label_text
from tidegauge.functions.numbers import floor_div, is_finite
from tidegauge.functions.times import (
    EPOCH,
    SECOND,
    Duration,
    Instant,
    earlier,
    epoch_micros,
    duration_micros,
)
from tidegauge.operators.filters import filter_time_range
from tidegauge.operators.histograms import with_bound_label
from tidegauge.operators.latest import last_row_per_key
from tidegauge.operators.tasks import repartition_for_memory

SERIES_KEY = ("metric", "label_set")

# Length of a time block, in windows. Samples in its last window are also copied to the next block.
_WINDOWS_PER_TIME_BLOCK = 12

# A series' writes in a bucket this wide are deduplicated in one task, which can then aggregate them.
_DEDUP_BUCKET_WIDTH = "10m"


@dataclass(frozen=True)
class Grid:
    """Evaluation times: the multiples of ``step`` from ``origin`` between ``start`` and ``end``.

    Narrowing a grid does not affect the remaining steps, since samples before the start still count.
    """

    step: Duration = "1m"
    start: Instant | None = None
    end: Instant | None = None
    origin: Instant = EPOCH

    def reaches_back_to(self, window: Duration) -> Instant | None:
        """Return the start of the first step's window, or None if the grid has no start."""
        return self.start and earlier(self.start, window)


Steps = Duration | Grid
"""A grid, or a step duration as shorthand for an unbounded, epoch-aligned grid."""


def get_latest_writes(
    writes: DataFrame, by: Sequence[str] = SERIES_KEY, count: int | None = None
) -> DataFrame:
    """Return the latest write for each series and timestamp, regardless of label order.

    The highest ``sample_id`` wins. Stored tables also have a ``position`` within that record, which
    breaks ties, and a bucket bound ``le``, which becomes a label unless it is in ``by``.

    Duplicates are rare, so writes are repartitioned before grouping. Map-side aggregation would
    barely reduce the shuffle and would hold each task's entire input in memory.
    """
    count = writes.count() if count is None else count
    if "le" in writes.columns and "le" not in by:
        writes = with_bound_label(writes)
    elif "label_set" in by:
        writes = writes.withColumn("label_set", F.sort_array("label_set"))
    order = ["sample_id", "position"] if "position" in writes.columns else ["sample_id"]
    bucket = floor_div(F.unix_micros("ts"), duration_micros(_DEDUP_BUCKET_WIDTH))
    shuffled = repartition_for_memory(
        writes.withColumn("_share", F.xxhash64(*by, bucket)), ["_share"], count
    )
    return last_row_per_key(shuffled, ["_share", *by, "ts"], order).drop("_share")


def get_current_samples(
    writes: DataFrame, by: Sequence[str] = SERIES_KEY, count: int | None = None
) -> DataFrame:
    """Return the latest writes with a finite value. A null or NaN write retracts its sample."""
    return (
        get_latest_writes(writes, by, count)
        .filter(is_finite("val"))
        .select(*by, "ts", "val")
    )


def with_label_text(df: DataFrame) -> DataFrame:
    """Replace ``label_set`` with its display form, ``label_text``."""
    return df.withColumn("label_set", label_text()).withColumnRenamed(
        "label_set", "label_text"
    )


def filter_to_window_range(df: DataFrame, window: Duration, step: Steps) -> DataFrame:
    """Return samples or writes from the start of the first step's window to the last step."""
    if not isinstance(step, Grid):
        return df
    return filter_time_range(df, step.reaches_back_to(window), step.end)


def instant_values(
    samples: DataFrame,
    lookback: Duration = "5m",
    step: Steps = "1m",
    count: int | None = None,
) -> DataFrame:
    """Return each series' latest value at every step, if it is less than ``lookback`` old."""
    return _select_step_values(
        _summarise_windows(samples, lookback, step, count), F.col("last_val")
    )


def instant_rate(
    samples: DataFrame,
    window: Duration = "5m",
    step: Steps = "1m",
    count: int | None = None,
) -> DataFrame:
    """Compute a counter's per-second rate from its last two samples; resets count from zero."""
    windows = _summarise_windows(samples, window, step, count).filter(F.col("n") >= 2)
    return _select_step_values(windows, F.col("last_slope"))


def rate(
    samples: DataFrame,
    window: Duration = "5m",
    step: Steps = "1m",
    count: int | None = None,
) -> DataFrame:
    """Compute a counter's mean per-second rate, adjusted for resets and extrapolated to the window.

    The increase is extrapolated to a window boundary if the nearest sample is less than 1.1
    sampling intervals from it, else by half an interval, and never back past the counter's zero.
    """
    windows = _summarise_windows(samples, window, step, count).filter(F.col("n") >= 2)
    return _select_step_values(windows, _extrapolated_rate(duration_micros(window)))


def values_and_rates(
    samples: DataFrame,
    is_counter: Column,
    window: Duration = "5m",
    step: Steps = "1m",
    by: Sequence[str] = SERIES_KEY,
    count: int | None = None,
) -> DataFrame:
    """Compute the instant value (``val``), ``rate`` and ``instant_rate`` in a single pass.

    The rates are null unless the series is a counter and the window has at least two samples.
    """
    has_rate = is_counter & (F.col("n") >= 2)
    return _summarise_windows(samples, window, step, count, by).select(
        *by,
        "step",
        F.col("last_val").alias("val"),
        F.when(has_rate, _extrapolated_rate(duration_micros(window))).alias("rate"),
        F.when(has_rate, F.col("last_slope")).alias("instant_rate"),
    )


def aggregate_by(
    series: DataFrame,
    labels: Mapping[str, str],
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Aggregate series at each step.

    ``labels`` maps output columns to label names. A missing label is treated as ``''``.
    """
    label_cols = [label_or_empty(name).alias(alias) for alias, name in labels.items()]
    return series.groupBy(*label_cols, "step").agg(aggregate("val").alias("val"))


def reduce_each_series(samples: DataFrame) -> DataFrame:
    """Return each series' count, time range, first and last value, min, max, mean and sum."""
    return samples.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("val", "ts").alias("first_val"),
        F.max_by("val", "ts").alias("last_val"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
        F.avg("val").alias("mean_val"),
        F.sum("val").alias("sum_val"),
    )


def label_values(samples: DataFrame) -> DataFrame:
    """Count the series for each metric, label name and label value."""
    series = samples.select(
        "metric", F.sort_array("label_set").alias("label_set")
    ).distinct()
    pairs = series.select("metric", F.inline_outer(F.array_distinct("label_set")))
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("series_count"))


def label_names(samples: DataFrame) -> DataFrame:
    """Return distinct ``(metric, label_name)`` pairs, with a null name for unlabeled series."""
    names = F.explode_outer("label_set.label_name").alias("label_name")
    return samples.select("metric", names).distinct()


def _select_step_values(windows: DataFrame, value: Column) -> DataFrame:
    return windows.select(*SERIES_KEY, "step", value.alias("val"))


def _extrapolated_rate(length: int) -> Column:
    intervals = F.col("n") - 1
    first_val = F.col("first_val")
    span = F.col("last_at") - F.col("first_at")
    delta = F.col("last_val") - first_val + F.col("lost")

    def extrapolate(gap: Column) -> Column:
        is_near_boundary = (
            gap.cast("double") * intervals * 10 < span.cast("double") * 11
        )
        return F.when(is_near_boundary, gap).otherwise(span / intervals / 2)

    time_to_zero = F.when((delta > 0) & (first_val >= 0), span * first_val / delta)
    head = F.least(
        extrapolate(F.col("first_at") - (F.col("step_at") - length)), time_to_zero
    )
    tail = extrapolate(F.col("step_at") - F.col("last_at"))
    return delta * (span + head + tail) / span / (length / SECOND)


def _summarise_windows(
    samples: DataFrame,
    window: Duration,
    step: Steps,
    count: int | None,
    by: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Summarise each series' samples per ``step``, in one shuffle.

    Columns ending in ``_at`` are microseconds since a step near the epoch.
    Samples are pre-aggregated into panes, the largest intervals that no window boundary splits, so
    only one row per pane is copied to the overlapping windows. Catalyst prunes unused aggregates.
    """
    grid = step if isinstance(step, Grid) else Grid(step)
    length = duration_micros(window)
    stride = duration_micros(grid.step)
    pane_width = math.gcd(length, stride)
    phase = epoch_micros(grid.origin) % stride
    block_width = stride * math.ceil(_WINDOWS_PER_TIME_BLOCK * length / stride)
    ts = F.unix_micros("ts") - phase
    block_ids = F.sequence(
        floor_div(ts, block_width), floor_div(ts + (length - 1), block_width)
    )
    samples = filter_to_window_range(samples, window, grid)
    # Worst case: an isolated sample produces its own summary row at every step it contributes to.
    max_rows = (samples.count() if count is None else count) * math.ceil(
        length / stride
    )
    exploded = samples.select(
        *by, ts.alias("at"), "val", F.explode(block_ids).alias("stretch")
    )
    # Partition by series and time block. The hash comes first, so sorting rarely compares labels.
    partition_cols = ["share", *by, "stretch"]
    shuffled = repartition_for_memory(
        exploded.withColumn("share", F.xxhash64(*by, "stretch")), ["share"], max_rows
    )
    panes = _summarise_panes(shuffled, partition_cols, pane_width)

    pane_end = F.col("pane_end")
    block_start = F.col("stretch") * block_width
    first_step = F.greatest(_ceil_to(pane_end, stride), block_start)
    last_step = F.least(
        pane_end + (length - pane_width), block_start + (block_width - stride)
    )
    steps = F.when(
        first_step <= last_step, F.sequence(first_step, last_step, F.lit(stride))
    )
    is_prev_in_window = F.col("entered_from") > F.col("step_at") - length
    boundary_correction = F.when(is_prev_in_window, F.col("lost_on_entry")).otherwise(
        0.0
    )
    windows = (
        panes.withColumn("step_at", F.explode(steps))
        .groupBy(*partition_cols, "step_at")
        .agg(
            F.sum("n").alias("n"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("first_val", pane_end).alias("first_val"),
            F.max_by("last_val", pane_end).alias("last_val"),
            F.max_by("last_slope", pane_end).alias("last_slope"),
            F.sum(F.col("lost_within") + boundary_correction).alias("lost"),
        )
    )
    with_step = windows.withColumn("step", F.timestamp_micros(F.col("step_at") + phase))
    return filter_time_range(with_step, grid.start, grid.end, "step")


def _summarise_panes(
    df: DataFrame, partition_cols: Sequence[str], pane_width: int
) -> DataFrame:
    """Aggregate samples into panes. The ``lost_*`` columns hold counter reset corrections."""
    ts, val, prev_ts, prev_val = map(F.col, ("at", "val", "before_at", "before_val"))
    window_spec = Window.partitionBy(*partition_cols).orderBy(ts)
    lagged = df.withColumns(
        {
            "before_at": F.lag(ts).over(window_spec),
            "before_val": F.lag(val).over(window_spec),
        }
    )
    correction = F.when(val < prev_val, prev_val).otherwise(0.0)
    increase = F.when(val < prev_val, val).otherwise(val - prev_val)
    pane_end = _ceil_to(ts, pane_width)
    return lagged.groupBy(*partition_cols, pane_end.alias("pane_end")).agg(
        F.count("*").alias("n"),
        F.min(ts).alias("first_at"),
        F.max(ts).alias("last_at"),
        F.min_by(val, ts).alias("first_val"),
        F.max_by(val, ts).alias("last_val"),
        F.max_by(F.try_divide(increase, (ts - prev_ts) / SECOND), ts).alias(
            "last_slope"
        ),
        F.sum(F.when(prev_ts > pane_end - pane_width, correction).otherwise(0.0)).alias(
            "lost_within"
        ),
        F.min_by(correction, ts).alias("lost_on_entry"),
        F.min_by(prev_ts, ts).alias("entered_from"),
    )


def _ceil_to(value: Column, width: int) -> Column:
    return value + F.pmod(-value, F.lit(width))
