"""DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.scratch import ScratchWorkspace


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_cols))


def unwrap_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_cols``, replacing any columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in names], *_alias_columns(new_cols)
    )


def with_derived_columns(
    rows: DataFrame, expr: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add or replace columns derived from a single expensive expression."""
    temp_col = f"value_{uuid.uuid4().hex}"
    return (
        rows.withColumn(temp_col, expr)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def sample_per_label(
    examples: DataFrame, value_col: str, size: int, work: ScratchWorkspace
) -> DataFrame:
    """Sample about ``size`` distinct values per ``label``, or all of them if there are fewer.

    Sampling hashes ``value_col``, so it is deterministic and duplicates do not reduce the sampling
    rate of other values. Rows with a null label or value are dropped.
    """
    examples = examples.select("label", value_col).dropna()
    rate = (size / F.approx_count_distinct(value_col)).alias("rate")
    rates_df = work.store(examples.groupBy("label").agg(rate))
    sampled_df = examples.join(rates_df, "label").filter(
        uniform(value_col) < F.col("rate")
    )
    return sampled_df.drop("rate").distinct()


def tiled(
    rows: DataFrame, group: Sequence[str], salt: str, work: ScratchWorkspace
) -> DataFrame:
    """Add a ``tile`` key so that each (probe, non-probe) pair in a group shares exactly one tile.

    ``rows`` must have a boolean ``is_probe`` and a ``load``: the fraction of one side of a tile
    that the row occupies. A small group fits in one tile. Each side of a large group is
    hash-partitioned into blocks on the ``salt`` column, and a tile pairs one block from each side.
    """
    is_probe = F.col("is_probe")

    def count_blocks(is_on_side: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(is_on_side, F.col("load")))), F.lit(1))

    def explode_block_ids(is_on_side: Column, num_blocks: str) -> Column:
        num_blocks = F.coalesce(num_blocks, F.lit(1))
        salted_block = F.array(F.pmod(F.xxhash64(salt), num_blocks))
        return F.explode(
            F.when(is_on_side, salted_block).otherwise(
                F.sequence(F.lit(0), num_blocks - 1)
            )
        )

    block_counts_df = rows.groupBy(*group).agg(
        count_blocks(is_probe).alias("downs"), count_blocks(~is_probe).alias("acrosses")
    )
    large_groups_df = work.store(
        block_counts_df.filter(F.col("downs") * F.col("acrosses") > 1)
    )
    return (
        rows.join(large_groups_df, list(group), "left")
        .withColumn("down", explode_block_ids(is_probe, "downs"))
        .withColumn("across", explode_block_ids(~is_probe, "acrosses"))
        .select(*rows.columns, F.xxhash64(*group, "down", "across").alias("tile"))
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
