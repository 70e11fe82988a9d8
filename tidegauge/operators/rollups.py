"""Rollups: grouped aggregates per time window whose partial results can be merged."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName
from tidegauge.functions.sketch import LATENCY_SKETCH, QuantileSketch
from tidegauge.functions.times import Duration, duration_micros, time_bucket

WINDOW_COLUMN = "time_window"
ARRIVAL_TIME_COLUMN = "received_at"


class Measure(NamedTuple):
    """An aggregate over raw rows, paired with the aggregate that merges its partial results.

    If ``split`` is set, rows are first aggregated with it as an extra grouping key. The ``pack``
    aggregate then combines the split values and their partial results into one result.
    """

    over_rows: Column
    over_results: Callable[[Column], Column]
    split: Column | None = None
    pack: Callable[[Column, Column], Column] | None = None


def additive(aggregate: Column) -> Measure:
    """Create a measure that is merged by summing, such as a count or a sum."""
    return Measure(aggregate, F.sum)


def minimum(value: ColumnOrName) -> Measure:
    """Create a measure for the minimum value."""
    return Measure(F.min(value), F.min)


def maximum(value: ColumnOrName) -> Measure:
    """Create a measure for the maximum value."""
    return Measure(F.max(value), F.max)


def sketched(value: ColumnOrName, sketch: QuantileSketch = LATENCY_SKETCH) -> Measure:
    """Create a quantile sketch measure. Buckets are counted in a hash aggregate, then packed.

    Merging collects one bounded-size sketch per window, regardless of the window's row count.
    """
    return Measure(
        F.count("*"),
        lambda results: sketch.merge(F.collect_list(results)),
        split=sketch.bucket_code(value),
        pack=sketch.of_counts,
    )


def aggregate_measures(
    df: DataFrame, keys: Mapping[str, Column], measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per group with the result of each measure."""

    def merge_partials(name: str) -> Column:
        measure, partials = measures[name], F.col(name)
        if measure.pack:
            return measure.pack(F.col(f"{name}_split"), partials).alias(name)
        return measure.over_results(partials).alias(name)

    splits = {
        f"{name}_split": measure.split
        for name, measure in measures.items()
        if measure.pack
    }
    grouped = df.groupBy(
        *[value.alias(name) for name, value in {**keys, **splits}.items()]
    )
    results = grouped.agg(
        *[measure.over_rows.alias(name) for name, measure in measures.items()]
    )
    return (
        results.groupBy(*keys).agg(*map(merge_partials, measures))
        if splits
        else results
    )


@dataclass(frozen=True, eq=False)
class Rollup:
    """A rollup definition shared by batch jobs, streaming jobs and downsampling.

    Attributes:
        keys: Maps each grouping column to its source column.
        derived: Columns computed from the measures, such as a mean from a sum and a count.
        where: Filter predicate applied to the input rows.
        expire_after: Allowed lateness. A flow ignores rows that arrive more than this long after
            their event time.
    """

    name: str
    every: Duration
    keys: Mapping[str, str]
    measures: Mapping[str, Measure]
    derived: Mapping[str, Column] = field(default_factory=dict)
    where: Column | None = None
    time: str = "ts"
    expire_after: Duration | None = None

    def unexpired(self, df: DataFrame) -> DataFrame:
        """Return rows within the allowed lateness. Checked per row, independent of batching."""
        if self.expire_after is None:
            return df
        delay = F.unix_micros(ARRIVAL_TIME_COLUMN) - F.unix_micros(self.time)
        return df.filter(delay <= duration_micros(self.expire_after))

    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input to one row per key and ``time_window``."""
        df = df if self.where is None else df.filter(self.where)
        keys = {name: F.col(source) for name, source in self.keys.items()}
        keys[WINDOW_COLUMN] = time_bucket(self.time, self.every)
        return aggregate_measures(df, keys, self.measures).withColumns(
            dict(self.derived)
        )

    def merge(self, results: DataFrame) -> DataFrame:
        """Merge partial results with the same key and window."""
        return self.downsample(results, self.every).drop("windows")

    def downsample(self, results: DataFrame, every: Duration) -> DataFrame:
        """Merge results into longer windows; ``windows`` counts the source windows in each."""
        if duration_micros(every) % duration_micros(self.every):
            raise ValueError(f"{every} is not a multiple of the rollup's {self.every}")
        window_count = (
            F.sum("windows") if "windows" in results.columns else F.count("*")
        )
        measures = [
            m.over_results(F.col(name)).alias(name) for name, m in self.measures.items()
        ]
        grouped = results.groupBy(
            *self.keys, time_bucket(WINDOW_COLUMN, every).alias(WINDOW_COLUMN)
        )
        return grouped.agg(*measures, window_count.alias("windows")).withColumns(
            dict(self.derived)
        )
