"""Mix sources to target weights with Pareto order sampling, using native Spark expressions.

Each source is repeated in full as many times as fits within its target. The remainder is sampled
as in Rosén, "On sampling with probability proportional to size" (1997):
documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks are
selected. The sample size is fixed in words rather than documents, as mixes are measured in words.

No source is fully sorted and no document is shuffled. A histogram of the ranks locates the bucket
where the sample ends, and only that boundary is sorted to find each source's rank cutoff.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm.frames import uniform, unwrap_rows, wrap_rows
from tidegauge.scratch import ScratchWorkspace, materialize

# Maps a source's name and zero-based index (in name order) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Decimal sums are deterministic regardless of summation order.
_DECIMAL_TYPE = "decimal(38, 9)"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    count = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(count, F.lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(x)) for name, x in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, with null last."""
    return lambda _, index: F.get(F.lit([float(x) for x in cycle]), index % len(cycle))


def mix_sources(
    documents: DataFrame,
    weights: WeightFunction,
    size: Column,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    importance: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add each document's number of ``copies``, plus ``size``, ``source_size`` and ``target``.

    ``budget`` times the total size is allocated across sources by ``weights``. Each ``target`` is
    capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed by weight.
    A document's inclusion probability scales with ``importance``, which receives its ``size`` and
    may use any other column; the default favors full documents over fragments. Each source ends up
    within half a document of its target. Sampling is deterministic given the key and ``seed``.

    Null is treated as a separate source, and a null size as 0. A document with no size or
    importance gets its source's whole copies but is never sampled for the remainder. Rows with
    equal rank, such as duplicates, are sampled together; null is a valid key. Other columns pass
    through unless their names collide with an output column. Documents are never split. Empty
    input produces empty output.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    rows = wrap_rows(
        documents,
        stratum=F.struct(named(source).alias("name")),
        size=size,
        importance=F.greatest(importance(size).cast("double"), F.lit(0.0)),
        chance=uniform(F.lit(seed), named(key)),
    )
    with ScratchWorkspace(documents.sparkSession, "mixing") as workspace:
        doc_stats = workspace.store(rows.drop("row"))
        quotas = workspace.store(
            _compute_quotas(doc_stats, weights, budget, max_repeats)
        )
        rank_cutoffs = _compute_rank_cutoffs(
            doc_stats.join(quotas, "stratum"), workspace
        )
        plan = materialize(quotas.join(rank_cutoffs, "stratum", "left"), "mix-plan")
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    return unwrap_rows(
        rows.join(plan, "stratum", "left"),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("whole_copies") + is_sampled.cast("int")).cast("int"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode ``mix_sources`` output to one row per copy, with a zero-based ``copy`` index."""
    selected = mixed.filter(F.col("copies") > 0)
    return selected.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: WeightFunction, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target by water-filling, split into whole copies and a remainder.

    Sources saturate in order of cap per unit weight. For any prefix assumed to be saturated, the
    remaining budget per unit of remaining weight is at most the true level, and the correct prefix
    attains it. The maximum over all prefixes is therefore the final level. The unpartitioned
    windows process only one row per source.
    """
    sources = doc_stats.groupBy("stratum").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum((F.col("size") * F.col("importance")).cast(_DECIMAL_TYPE))
        .cast("double")
        .alias("mass"),
    )
    name = F.col("stratum.name")
    weight = F.col("weight")
    source_size = F.col("source_size")
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    cap = source_size * float(max_repeats)
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "place")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0.0))

    remaining_budget = F.sum(source_size).over(full_window) * float(
        budget
    ) - sum_preceding(cap)
    level = F.try_divide(
        remaining_budget, F.sum(weight).over(full_window) - sum_preceding(weight)
    )
    allocation = F.coalesce(weight * F.max("level").over(full_window), F.lit(0.0))
    whole_copies = F.coalesce(F.floor(F.try_divide("target", source_size)), F.lit(0))
    return (
        sources.withColumn("place", source_index)
        .withColumn("weight", F.greatest(weights(name, F.col("place")), F.lit(0.0)))
        .withColumn("level", level)
        .withColumn("target", F.least(allocation, cap))
        .withColumn("whole_copies", whole_copies)
        .withColumn("remainder", F.col("target") - F.col("whole_copies") * source_size)
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _pareto_rank() -> Column:
    """Return the Pareto rank: 0 if inclusion is certain, null if the document cannot be sampled."""
    inclusion_prob = F.try_divide(F.col("remainder") * F.col("importance"), "mass")
    rank = F.when(inclusion_prob >= 1, 0.0).otherwise(
        F.try_divide(_odds(F.col("chance")), _odds(inclusion_prob))
    )
    return F.when(F.col("size") > 0, rank)


def _compute_rank_cutoffs(
    doc_stats: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Find the rank at which each source's cumulative sample size is closest to its remainder."""
    # Scaling by the source's mean odds maps ranks to roughly uniform probabilities.
    scaled_rank = F.col("rank") * _odds(F.try_divide("remainder", "source_size"))
    bucket = F.floor((1 - 1 / (1 + scaled_rank)) * F.sqrt("documents"))
    ranked = (
        doc_stats.withColumn("rank", _pareto_rank())
        .dropna(subset="rank")
        .withColumn("block", bucket)
    )

    def accumulate_sizes(df: DataFrame, order_col: str, *extra_cols: str) -> DataFrame:
        sums = df.groupBy("stratum", order_col, *extra_cols).agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("stratum").orderBy(order_col)
        )
        return sums.withColumn("before", running_total - F.col("size"))

    candidates = accumulate_sizes(ranked, "block", "remainder").filter(
        F.col("before") <= F.col("remainder")
    )
    # Also keep the second-to-last bucket, in case nothing is sampled from the last one.
    reverse_position = F.row_number().over(
        Window.partitionBy("stratum").orderBy(F.desc("block"))
    )
    boundary = candidates.withColumn("place", reverse_position).filter(
        F.col("place") <= 2
    )
    boundary = workspace.store(
        boundary.select("stratum", "block", F.col("before").alias("earlier"))
    )
    rank_totals = accumulate_sizes(
        ranked.join(boundary, ["stratum", "block"]), "rank", "remainder", "earlier"
    )
    base_offset = F.min("earlier").over(Window.partitionBy("stratum"))
    midpoints = rank_totals.withColumn(
        "middle", base_offset + F.col("before") + F.col("size") / 2
    )
    sampled = midpoints.filter(F.col("middle") <= F.col("remainder"))
    return sampled.groupBy("stratum").agg(F.max("rank").alias("last_rank"))
