"""A blocked Bloom filter, built and probed with native Spark expressions.

As in Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007), all bits
of a key fall in one 512-bit block, here one bit in each of its eight words. The filter is a table
with one row per block, so a probe is a single lookup.
"""

import functools
import operator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.scratch import materialize

BLOCK_BYTES = 64

_BLOCK_COLUMN = "bloom_block"
_WORD_COLUMNS = [f"bloom_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``blocks`` blocks, of which ``table`` stores only the non-empty ones."""

    table: DataFrame
    blocks: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: Column,
        bits_per_key: int = 16,
        max_bytes: int = 64 << 20,
    ) -> Self:
        """Build a filter from the keys in ``df``. The default false positive rate is about 0.1%.

        The size is capped at ``max_bytes`` to bound the broadcast. Exceeding that capacity raises
        the false positive rate but never causes false negatives.
        """
        target_bytes = df.count() * bits_per_key // 8
        num_blocks = max(1, min(target_bytes, max_bytes) // BLOCK_BYTES)
        word_aggs = [
            F.bit_or(mask).alias(name)
            for name, mask in zip(_WORD_COLUMNS, _bit_masks(key), strict=True)
        ]
        blocks_df = df.groupBy(_block(key, num_blocks).alias(_BLOCK_COLUMN)).agg(
            *word_aggs
        )
        return cls(materialize(blocks_df, "bloom-filter"), num_blocks)

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col``, false if the key is definitely absent. Does not shuffle."""
        joined_df = df.join(
            F.broadcast(self.table),
            _block(key, self.blocks) == F.col(_BLOCK_COLUMN),
            "left",
        )
        bit_checks = [
            F.col(name).bitwiseAND(mask) != 0
            for name, mask in zip(_WORD_COLUMNS, _bit_masks(key), strict=True)
        ]
        might_contain = F.coalesce(
            functools.reduce(operator.and_, bit_checks), F.lit(False)
        )
        return joined_df.withColumn(output_col, might_contain).drop(
            _BLOCK_COLUMN, *_WORD_COLUMNS
        )


def _block(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return a one-bit mask per word, each chosen by six hash bits independent of the block."""
    salted_hash = F.xxhash64(F.lit(_BLOCK_COLUMN), key)
    shifts = [
        F.shiftrightunsigned(salted_hash, 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    ]
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
