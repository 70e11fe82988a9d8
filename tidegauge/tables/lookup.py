"""Point lookups by ID, without a time range.

A table whose spec sets a ``lookup`` column has Bloom filters on that column. Its index table
``<table>_days`` records the days on which each ID occurs, so a lookup reads only those partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.times import floor_micros, duration_micros
from tidegauge.tables.spec import Mode, TableSpec
from tidegauge.tables.table import stored_day
from tidegauge.tables.warehouse import Warehouse

# Index entries are timestamped with the end of their period, so retention can expire them, but
# never before the rows they reference.
_INDEX_PERIOD_MICROS = duration_micros("30d")
_NUM_SHARDS = 16


def day_index_name(table_name: str) -> str:
    """Return the name of a table's day index."""
    return f"{table_name}_days"


def day_index_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the day index, which is sharded and sorted by ID."""
    tags = (spec.lookup, "day")
    return TableSpec(
        "until",
        tags,
        Mode.LAST_ROW,
        ttl=spec.ttl,
        shards=_NUM_SHARDS,
        lookup=spec.lookup,
    )


def build_day_index_entries(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the day index entries for ``df``. Write them before the data so no row is unindexed."""
    period_end = F.timestamp_micros(
        floor_micros(named(spec.time), _INDEX_PERIOD_MICROS) + _INDEX_PERIOD_MICROS
    ).alias("until")
    index_df = df.select(named(spec.lookup), stored_day(spec).alias("day"), period_end)
    return index_df.filter(named(spec.lookup).isNotNull()).distinct()


def lookup_by_ids(
    warehouse: Warehouse, table_name: str, ids: str | Sequence[str]
) -> DataFrame:
    """Return all rows matching any of the IDs, across all loads and days."""
    table = warehouse.table(table_name)
    ids = [ids] if isinstance(ids, str) else list(ids)
    index_df = warehouse.table(day_index_name(table_name)).read(first_tag=ids)
    days = [day for (day,) in index_df.select("day").distinct().collect()]
    return table.read_days(days).filter(named(table.spec.lookup).isin(ids))
