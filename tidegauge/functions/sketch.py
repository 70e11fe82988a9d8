"""A mergeable quantile sketch with bounded relative error.

Implements Masson, Rim and Lee, "DDSketch" (PVLDB 2019), with the uniform collapse of
Epicoco et al., "UDDSketch" (IEEE Access 2020): values are counted in buckets of geometrically
increasing width, and adjacent buckets are merged pairwise until the bucket limit is met.

A sketch is stored as a plain struct that any reader of the table can use::

    struct<level: int, bins: array<struct<sign: int, bucket: int, n: bigint>>>

``level`` is the number of collapses. Bins are in ascending order of value; zeros have sign 0 and
do not count towards the bucket limit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, array_sum, evaluate_once, column
from tidegauge.functions.numbers import is_finite

# Upper bound on abs(ln(x)) for any finite positive double.
_MAX_LOGARITHM = 745


@dataclass(frozen=True)
class QuantileSketch:
    """Builds, merges and queries sketches. Each collapse roughly doubles ``relative_error``."""

    max_buckets: int = 128
    relative_error: float = 0.01

    def __post_init__(self) -> None:
        # A smaller error would allow more buckets than ``approx_top_k`` can track.
        if self.max_buckets < 4 or not 0.003 <= self.relative_error < 1:
            raise ValueError(
                "a sketch needs at least 4 buckets and an error from 0.003 to below 1"
            )

    @property
    def log_growth(self) -> float:
        """The log of the ratio of a bucket's upper bound to its lower, before any collapse."""
        return math.log((1 + self.relative_error) / (1 - self.relative_error))

    @property
    def _bucket_reach(self) -> int:
        """An exclusive upper bound on the absolute value of a bucket index."""
        return math.ceil(_MAX_LOGARITHM / self.log_growth) + 1

    def bucket_code(self, values: ColumnOrName) -> Column:
        """Encode each value's sign and bucket as an integer; return null for non-finite values."""
        value = column(values).cast("double")
        bucket = F.ceil(F.ln(F.abs(value)) / self.log_growth) + self._bucket_reach
        return (
            F.when(value == 0, 0)
            .when(is_finite(value), F.signum(value) * bucket)
            .cast("int")
        )

    def of_counts(self, codes: Column, counts: Column) -> Column:
        """Aggregate function: build a sketch from a group with one row per ``bucket_code``."""
        return self._decode(
            F.collect_list(F.struct(codes.alias("item"), counts.alias("count")))
        )

    def of(self, values: ColumnOrName) -> Column:
        """Aggregate function: build a sketch of a group's finite values in a single aggregation.

        Counts come from ``approx_top_k``, which is exact when sized for every possible bucket. It
        falls back to sort-based aggregation once a task has many groups; counting codes for
        ``of_counts`` does not.
        """
        capacity = F.lit(4 * self._bucket_reach)
        return self._decode(
            F.call_function(
                "approx_top_k", self.bucket_code(values), capacity, capacity
            )
        )

    def merge(self, sketches: Column) -> Column:
        """Merge an array of sketches. The result equals the sketch of all their values."""

        def extract_bins(sketch: Column) -> Column:
            return F.transform(
                sketch["bins"],
                lambda b: _make_bin(sketch["level"], b["sign"], b["bucket"], b["n"]),
            )

        return evaluate_once(
            F.flatten(F.transform(sketches, extract_bins)), self._assemble
        )

    @staticmethod
    def count(sketch: ColumnOrName) -> Column:
        """Return the number of values in a sketch."""
        return array_sum(column(sketch)["bins"]["n"])

    def quantile(self, sketch: ColumnOrName, q: float) -> Column:
        """Estimate the value at rank ``floor(q * (n - 1))``; return null for an empty sketch."""
        if not 0 <= q <= 1:
            raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
        sketch_col = column(sketch)
        rank = F.floor(
            F.lit(str(q)).cast("decimal(13,12)") * (self.count(sketch_col) - 1)
        ).cast("long")

        def scan_bin(acc: Column, bin_count: Column) -> Column:
            remaining = acc["left"] - bin_count
            bins_passed = acc["passed"] + (remaining >= 0).cast("int")
            return F.struct(remaining.alias("left"), bins_passed.alias("passed"))

        def estimate_value(bin_: Column) -> Column:
            width = self.log_growth * F.pow(2, sketch_col["level"])
            return (
                bin_["sign"]
                * 2
                * F.exp((bin_["bucket"] - 1) * width)
                / (1 + F.exp(-width))
            )

        initial = F.struct(rank.alias("left"), F.lit(0).alias("passed"))
        bin_index = F.aggregate(sketch_col["bins"]["n"], initial, scan_bin)["passed"]
        return evaluate_once(F.get(sketch_col["bins"], bin_index), estimate_value)

    def _decode(self, counts: Column) -> Column:
        def decode_bin(entry: Column) -> Column:
            code = entry["item"]
            bucket = F.when(code == 0, 0).otherwise(F.abs(code) - self._bucket_reach)
            return _make_bin(
                F.lit(0), F.signum(code).cast("int"), bucket, entry["count"]
            )

        valid_counts = F.filter(counts, lambda entry: entry["item"].isNotNull())
        return evaluate_once(F.transform(valid_counts, decode_bin), self._assemble)

    def _assemble(self, bins: Column) -> Column:
        """Merge mixed-level bins into a sketch at the finest level within the bucket limit."""
        base_level = F.coalesce(F.array_max(bins["level"]), F.lit(0))

        def is_within_limit(level: Column) -> Column:
            nonzero_bins = F.filter(bins, lambda b: b["sign"] != 0)
            buckets = F.transform(
                nonzero_bins, lambda b: _bucket_at_level(b, level) * 3 + b["sign"]
            )
            return F.size(F.array_distinct(buckets)) <= self.max_buckets

        collapse_level = F.aggregate(
            F.sequence(base_level, base_level + self._bucket_reach.bit_length()),
            F.lit(None).cast("int"),
            lambda acc, level: F.coalesce(acc, F.when(is_within_limit(level), level)),
        )
        return evaluate_once(
            F.when(F.size(bins) <= self.max_buckets, base_level).otherwise(
                collapse_level
            ),
            lambda level: F.struct(
                level.alias("level"), _merge_bins_at_level(bins, level).alias("bins")
            ),
        )


def _make_bin(level: Column, sign: Column, bucket: Column, n: Column) -> Column:
    return F.struct(
        level.alias("level"), sign.alias("sign"), bucket.alias("bucket"), n.alias("n")
    )


def _bucket_at_level(bin_: Column, level: Column) -> Column:
    """Return the bin's bucket index at ``level``, applying ``ceil(bucket / 2)`` per collapse."""
    return -F.call_function("shiftright", -bin_["bucket"], level - bin_["level"])


def _merge_bins_at_level(bins: Column, level: Column) -> Column:
    """Sort bins by value at ``level`` and sum the counts of bins that share a bucket."""

    def with_sort_key(bin_: Column) -> Column:
        rank = (bin_["sign"] * _bucket_at_level(bin_, level)).alias("rank")
        sort_key = F.struct(bin_["sign"].alias("sign"), rank)
        return F.struct(sort_key.alias("place"), bin_["n"].alias("n"))

    def merge_runs(sorted_bins: Column) -> Column:
        def mark_run_start(bin_: Column, i: Column) -> Column:
            return F.when(
                ~bin_["place"].eqNullSafe(F.get(sorted_bins, i - 1)["place"]), i
            )

        def sum_run(start: Column, end: Column) -> Column:
            sort_key = F.get(sorted_bins, start)["place"]
            run = F.slice(
                sorted_bins, start + 1, F.coalesce(end, F.size(sorted_bins)) - start
            )
            bucket = (sort_key["sign"] * sort_key["rank"]).alias("bucket")
            return F.struct(
                sort_key["sign"].alias("sign"), bucket, array_sum(run["n"]).alias("n")
            )

        return evaluate_once(
            F.filter(
                F.transform(sorted_bins, mark_run_start),
                lambda start: start.isNotNull(),
            ),
            lambda starts: F.transform(
                starts, lambda s, i: sum_run(s, F.get(starts, i + 1))
            ),
        )

    return evaluate_once(F.sort_array(F.transform(bins, with_sort_key)), merge_runs)


# Size and accuracy settings shared by all stored latency sketches.
LATENCY_SKETCH = QuantileSketch(max_buckets=128, relative_error=0.01)
