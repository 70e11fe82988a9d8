"""Shard assignment by jump consistent hashing, implemented with native Spark expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.columns import evaluate_once, named
from tidegauge.functions.numbers import floor_div
from tidegauge.llm.frames import unwrap_rows, wrap_rows
from tidegauge.scratch import materialize

# Multiplier of the paper's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key jumps ln(num_shards) times on average. With 2^31 shards, the probability of exceeding this
# limit is below 10^-50. With at most this many shards, it cannot be exceeded.
_MAX_JUMPS = 128

_LOW_32_MASK = (1 << 32) - 1

# Skew threshold: a block larger than this multiple of its expected size contains a hot key.
_CROWDING = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. Adding a shard moves keys only to that shard."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError("shards must be a positive 32-bit number")

    def jump(state: Column, _: Column) -> Column:
        def advance(next_key: Column) -> Column:
            scale = float(1 << 31) / (F.shiftrightunsigned(next_key, 33) + 1)
            return _jump_state(
                next_key, state["next"], F.floor((state["next"] + 1) * scale)
            )

        return F.when(
            state["next"] < num_shards, evaluate_once(_next_key(state["key"]), advance)
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, _jump_state(key.cast("long"), zero, zero), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string so 7 and '7' share a shard."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
    laps: int = 1,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index in pseudorandom order.

    The shard depends only on the key and the shard count. Slots are numbered per block and offset
    by the row count of earlier blocks, so no task holds a whole shard or all rows of a hot key.
    Rows with the same key get adjacent slots unless they differ in the ``spread_by`` columns. With
    ``laps`` above 1, adjacent rows are distributed round-robin across that many segments of the
    shard, so up to ``laps`` duplicates of a row are spaced as far apart as possible.

    Null is treated as a regular key. Rows with equal keys, including duplicate rows, share a shard
    and get distinct slots. Other columns pass through unless their names collide with the added
    columns. Empty input produces empty output.
    """
    num_blocks = math.isqrt(df.count() // max(num_shards, 1)) + 1
    sort_key = F.xxhash64(F.lit("slot"), *map(named, (key, *spread_by)))
    assigned = wrap_rows(
        df,
        shard=shard_for_key(named(key), num_shards),
        block=F.pmod(sort_key, F.lit(num_blocks)),
        order=sort_key,
    )
    assigned = _split_skewed_blocks(assigned, size=num_blocks)
    block_sizes = assigned.groupBy("shard", "block").count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    shard_size = F.sum("count").over(Window.partitionBy("shard")).alias("slots")
    offsets = block_sizes.select(
        "shard",
        "block",
        (running_total - F.col("count")).alias("first_slot"),
        shard_size,
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("order")
    )
    numbered = assigned.withColumn("place", row_number).join(
        offsets, ["shard", "block"], "left"
    )
    slot = F.col("first_slot") + F.col("place") - 1
    final_slot = _round_robin_slot(slot, F.col("slots"), laps) if laps > 1 else slot
    return unwrap_rows(numbered, shard=F.col("shard"), slot=final_slot)


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": shard_for_key(named(key), num_shards),
        "new_shard": shard_for_key(named(key), new_num_shards),
    }
    return df.withColumns(shard_columns).filter(F.col("shard") != F.col("new_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    Each file contains one sorted range of slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _split_skewed_blocks(df: DataFrame, size: int) -> DataFrame:
    """Salt skewed blocks into sub-blocks of about ``size`` rows, preserving the sort order.

    Duplicate rows differ only by position, which can change when a task is retried. The salted
    rows are therefore materialized before they are counted and numbered.
    """
    block_keys = ["shard", "block"]
    skewed_blocks = (
        df.groupBy(block_keys).count().filter(F.col("count") > _CROWDING * size)
    )
    skewed_blocks = materialize(skewed_blocks, "crowded-blocks")
    if skewed_blocks.isEmpty():
        return df
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.ceil(F.col("count") / size)
    )
    salted = df.join(skewed_blocks, block_keys).withColumn(
        "block", F.array("block", "order", salt)
    )
    unsalted = df.join(skewed_blocks, block_keys, "left_anti").withColumn(
        "block", F.array("block")
    )
    return unsalted.unionByName(materialize(salted.drop("count"), "crowded-rows"))


def _round_robin_slot(slot: Column, num_slots: Column, laps: int) -> Column:
    segment = slot % laps
    return (
        segment * floor_div(num_slots, laps)
        + F.least(segment, num_slots % laps)
        + floor_div(slot, laps)
    )


def _jump_state(key: Column, shard: Column, next_shard: Column) -> Column:
    return F.struct(key.alias("key"), shard.alias("shard"), next_shard.alias("next"))


def _next_key(key: Column) -> Column:
    """Compute ``key * MULTIPLIER + 1`` mod 2^64 in 32-bit halves to avoid ANSI overflow errors."""
    high_factor = (MULTIPLIER + (1 << 31)) >> 32
    low_factor = MULTIPLIER - (high_factor << 32)
    high = F.shiftrightunsigned(key, 32)
    low = key.bitwiseAND(_LOW_32_MASK)
    low_product = low * low_factor + 1
    high_product = (
        (high * low_factor).bitwiseAND(_LOW_32_MASK)
        + low * high_factor
        + F.shiftright(low_product, 32)
    )
    return F.shiftleft(high_product, 32).bitwiseOR(low_product.bitwiseAND(_LOW_32_MASK))
