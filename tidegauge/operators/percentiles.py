"""Exact percentiles for groups of any size, using histogram refinement instead of sorting.

An initial histogram locates the bin containing each target rank. Only the values in those bins are
kept and split into finer bins, until every rank is at the edge of a bin or in a bin with a single
distinct value. Only counts are shuffled, so no task ever holds an entire group.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.numbers import is_finite
from tidegauge.operators.totals import union_inputs
from tidegauge.scratch import ScratchWorkspace, materialize

_BINS_PER_DOUBLING = 32


def exact_percentiles(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    percentiles: Mapping[str, float],
    num_bins: int = 4096,
) -> DataFrame:
    """Return one row per group with its non-null count ``n`` and a column per percentile.

    Percentile ``q`` is at position ``q * (n - 1)`` of the sorted values, linearly interpolated
    between positions. It is null if ``n`` is 0. Null keys form a group; NaN sorts above infinity.

    The input is scanned twice. Each refinement pass splits the unresolved bins into ``num_bins``
    each and reads only their values.
    """
    if num_bins < 2 or not all(0 <= q <= 1 for q in percentiles.values()):
        raise ValueError("percentiles lie between 0 and 1, and a pass needs two bins")
    group = F.struct(F.lit(0), *map(named, by)).alias("group")
    value = named(value_column).cast("double") + 0.0
    values = df.select(group, value.alias("x")).withColumn(
        "bin", _initial_bin(F.col("x"))
    )
    fractions = {
        name: F.lit(str(q)).cast("decimal(16,15)") for name, q in percentiles.items()
    }
    positions = {
        name: fraction * (F.col("n") - 1) for name, fraction in fractions.items()
    }

    with ScratchWorkspace(df.sparkSession, "percentiles") as scratch:
        passes = [
            scratch.store(
                _find_rank_bins(_build_initial_histogram(values, positions.values()))
            )
        ]
        while not (
            unresolved := passes[-1].filter(~F.forall("ranks", _is_rank_resolved))
        ).isEmpty():
            values = scratch.store(_rebin_values(unresolved, values, num_bins))
            passes.append(
                scratch.store(_find_rank_bins(_refine_histogram(values, unresolved)))
            )

        ranks = union_inputs(*passes).withColumn("rank", F.explode_outer("ranks"))
        entry = F.when(
            _is_rank_resolved(F.col("rank")),
            F.struct("rank", _value_at_rank(F.col("rank"))),
        )
        value_by_rank = F.map_from_entries(F.collect_list(entry)).alias("found")
        groups = ranks.groupBy("group", "n").agg(value_by_rank)
        keys = [F.col("group")[name].alias(name) for name in by]
        results = [
            _interpolate(position).alias(name) for name, position in positions.items()
        ]
        return materialize(groups.select(*keys, "n", *results), "percentiles")


def _initial_bin(x: Column) -> Column:
    """Assign a logarithmic bin, which suits values of any range.

    A bin id is an array of numbers. A child bin's id is its parent's with one element appended.
    """
    magnitude = F.floor(F.log2(F.abs(x)) * _BINS_PER_DOUBLING)
    return F.array(
        F.signum(x), F.when(is_finite(x) & (x != 0), magnitude).cast("double")
    )


def _build_histogram(values: DataFrame) -> DataFrame:
    min_max = F.min("x").alias("low"), F.max("x").alias("high")
    return values.groupBy("group", "bin").agg(F.count("x").alias("size"), *min_max)


def _build_initial_histogram(
    values: DataFrame, positions: Iterable[Column]
) -> DataFrame:
    bins = _build_histogram(values).withColumn(
        "n", F.sum("size").over(Window.partitionBy("group"))
    )
    ranks = [
        round_fn(pos).cast("long")
        for pos in positions
        for round_fn in (F.floor, F.ceil)
    ]
    root_cols = {
        "parent": F.lit(0),
        "before": F.lit(0),
        "ranks": F.array_distinct(F.array(*ranks)),
    }
    return bins.withColumns(root_cols)


def _refine_histogram(values: DataFrame, parents: DataFrame) -> DataFrame:
    unresolved = F.filter("ranks", lambda rank: ~_is_rank_resolved(rank)).alias("ranks")
    parent_state = parents.select(
        "group", F.col("bin").alias("parent"), "n", "before", unresolved
    )
    children = _build_histogram(values).withColumn(
        "parent", F.slice("bin", 1, F.size("bin") - 1)
    )
    return children.join(parent_state, ["group", "parent"])


def _find_rank_bins(histogram: DataFrame) -> DataFrame:
    """Return the bins containing target ``ranks``; ``before`` counts the values below each bin."""
    window = Window.partitionBy("group", "parent").orderBy("low")
    offset, size = F.col("before"), F.col("size")
    with_offsets = histogram.withColumn(
        "before", offset + F.sum(size).over(window) - size
    )
    ranks_in_bin = F.filter(
        "ranks", lambda rank: (offset <= rank) & (rank < offset + size)
    )
    bins = with_offsets.withColumn("ranks", ranks_in_bin).drop("parent")
    return bins.filter((F.size("ranks") > 0) | (F.col("n") == 0))


def _rebin_values(parents: DataFrame, values: DataFrame, num_bins: int) -> DataFrame:
    matched = values.join(
        parents.select("group", "bin", "low", "high"), ["group", "bin"]
    )
    child = F.floor(
        (F.col("x") - F.col("low")) / (F.col("high") - F.col("low")) * num_bins
    )
    return matched.select(
        "group", "x", F.array_append("bin", child.cast("double")).alias("bin")
    )


def _value_at_rank(rank: Column) -> Column:
    """Return the value at ``rank`` if its bin's minimum or maximum determines it, else null."""
    is_low = (rank == F.col("before")) | (F.col("low") == F.col("high"))
    is_high = rank == F.col("before") + F.col("size") - 1
    return F.when(is_low, F.col("low")).when(is_high, F.col("high"))


def _is_rank_resolved(rank: Column) -> Column:
    return _value_at_rank(rank).isNotNull()


def _interpolate(position: Column) -> Column:
    low, high = (
        F.try_element_at("found", fn(position).cast("long")) for fn in (F.floor, F.ceil)
    )
    fraction = (position - F.floor(position)).cast("double")
    weighted = low * (1 - fraction) + high * fraction
    interpolated = F.when(
        is_finite(high - low), low + fraction * (high - low)
    ).otherwise(weighted)
    return F.when(low == high, low).otherwise(interpolated)
