"""Build cumulative histograms from observations, and derive quantiles and heatmaps from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.labels import label, label_or_empty, label_pairs, to_label_set
from tidegauge.functions.numbers import INFINITY, parse_decimal, format_decimal
from tidegauge.functions.times import Duration, floor_micros, duration_micros, utc_day
from tidegauge.operators.totals import with_running_sums

# Sums of rates that differ by less than this are treated as equal.
TOLERANCE = 1e-9


def upper_bound() -> Column:
    """Parse the ``le`` label as a number, so ``1`` and ``1.0`` map to the same bucket.

    Returns null if the label is missing or not numeric.
    """
    text = label("le")
    return F.when(text == "+Inf", INFINITY).otherwise(parse_decimal(text))


def with_bound_label(samples: DataFrame) -> DataFrame:
    """Move the numeric ``le`` column into the label set, making each bucket its own series."""
    le = F.col("le")
    bound = F.when(le == INFINITY, "+Inf").when(le.isNotNull(), format_decimal(le))
    labels = F.concat("label_set", label_pairs({"le": bound}))
    return samples.withColumn("label_set", to_label_set(labels)).drop("le")


def sum_buckets(
    series: DataFrame, labels: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum bucket series by step, numeric bound ``le``, and the given labels and columns.

    ``labels`` maps output columns to label names. Series without a numeric bound are dropped.
    """
    label_cols = [label_or_empty(name).alias(alias) for alias, name in labels.items()]
    grouped = series.groupBy(*by, *label_cols, "step", upper_bound().alias("le"))
    return grouped.agg(F.sum("val").alias("val")).filter(F.col("le").isNotNull())


def histogram_quantiles(
    buckets: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Interpolate quantiles from the output of ``sum_buckets``, per group and step.

    A quantile in the ``+Inf`` bucket is capped at the highest finite bound. The result is null if
    the histogram has no ``+Inf`` bucket, no finite bound or no observations.
    """
    le = F.col("le")
    count = F.col("count")
    total = F.col("total")
    window = Window.partitionBy(*by, "step").orderBy("le")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Scrape times differ slightly, so sums can be non-monotonic; correct with a running maximum.
    monotonic = buckets.withColumns(
        {
            "count": F.greatest("val", F.max("val").over(preceding)),
            "lower_count": F.coalesce(F.max("val").over(preceding), F.lit(0.0)),
            "lower_le": F.max("le").over(preceding),
            "total": F.when(
                F.max("le").over(unbounded) == INFINITY, F.max("val").over(unbounded)
            ),
        }
    )

    def quantile(q: float) -> Column:
        start = F.coalesce("lower_le", F.lit(0.0))
        fraction = F.try_divide(
            q * total - F.col("lower_count"), count - F.col("lower_count")
        )
        value = F.when(le == INFINITY, F.col("lower_le")).otherwise(
            start + (le - start) * fraction
        )
        return F.min_by(
            value, F.when((total > 0) & (count >= q * total * (1 - TOLERANCE)), le)
        )

    return monotonic.groupBy(*by, "step").agg(
        *[quantile(q).alias(n) for n, q in quantiles.items()]
    )


def histogram_heatmap(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``in_bucket``, each bucket's cumulative ``val`` minus that of the previous bucket."""
    window = Window.partitionBy(*by, "step").orderBy("le")
    delta = F.col("val") - F.lag("val", 1, 0.0).over(window)
    return buckets.withColumn(
        "in_bucket", F.when(delta >= TOLERANCE, delta).otherwise(0.0)
    )


def histogram_counters(
    observations: DataFrame,
    value_column: str,
    name: str,
    bounds: Sequence[float],
    by: Sequence[str],
    step: Duration = "1m",
) -> DataFrame:
    """Convert raw observations into the counters ``<name>_bucket``, ``_count`` and ``_sum``.

    Each period with observations produces a ``step`` at its end, with counters covering all of the
    group's earlier observations. Observations are pre-aggregated to one row per step before the
    running sums are computed, and no task holds more than a day of a group's steps.
    """
    value = F.col(value_column)
    counters = [
        *[
            ("bucket", bound, F.count_if(value <= bound))
            for bound in (*bounds, INFINITY)
        ],
        ("count", None, F.count(value)),
        ("sum", None, F.sum(value)),
    ]
    period_end = F.timestamp_micros(
        floor_micros("ts", duration_micros(step)) + duration_micros(step)
    )
    per_step = (
        observations.filter(value.isNotNull())
        .groupBy(*by, period_end.alias("step"))
        .agg(
            *[
                increment.alias(f"added_{i}")
                for i, (_, _, increment) in enumerate(counters)
            ]
        )
    )
    totals = {f"total_{i}": F.col(f"added_{i}") for i in range(len(counters))}
    cumulative = with_running_sums(per_step, by, "step", utc_day("step"), totals)
    sample_structs = [
        F.struct(
            F.lit(f"{name}_{suffix}").alias("metric"),
            F.lit(bound).cast("double").alias("le"),
            F.col(f"total_{i}").cast("double").alias("val"),
        )
        for i, (suffix, bound, _) in enumerate(counters)
    ]
    return cumulative.select(*by, "step", F.inline(F.array(*sample_structs)))
