"""Table specifications: time index, tags, key and TTL."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TAG = "TAG"
FIELD = "FIELD"
TIMESTAMP = "TIMESTAMP"


class Mode(StrEnum):
    """The merge strategy for rows with the same tags and timestamp."""

    APPEND = "append"
    """Keep all rows, including duplicates."""
    LAST_ROW = "last_row"
    """Keep only the last row written."""
    LAST_NON_NULL = "last_non_null"
    """Keep the last non-null value of each field."""


@dataclass(frozen=True)
class TableSpec:
    """A table's key, partitioning, merge mode and retention settings.

    Attributes:
        time: The time index. Rows are partitioned by its UTC day. None for a lookup table.
        tags: The columns that identify a series. Stored rows are clustered by them.
        mode: Whether tags and time form a unique key, and how writes to the same key are merged.
        order: Columns that order writes to the same key, so loads can arrive out of order.
            Without them, the later load wins.
        nanos: A bigint column that adds nanosecond precision to the time index within the key.
        ttl: The retention period, such as ``30d`` or ``3months``.
        shards: The number of hash partitions per day, keyed on the first tag, so that a read of
            one tag value skips the other shards.
        family: Whether to partition by the first tag so each value can be read as its own table.
            Used when table names come from the data, so that one job can write them all.
        fulltext: The text columns included in full-text search.
        lookup: An ID column used for point lookups. Files get Bloom filters for it.
    """

    time: str | None = "ts"
    tags: tuple[str, ...] = ()
    mode: Mode = Mode.APPEND
    order: tuple[str, ...] = ()
    nanos: str | None = None
    ttl: str | None = None
    shards: int = 1
    family: bool = False
    fulltext: tuple[str, ...] = ()
    lookup: str | None = None

    def __post_init__(self) -> None:
        if self.time is None and not self.tags:
            raise ValueError("a table needs a time index or tags")
        if (self.shards > 1 or self.family) and not self.tags:
            raise ValueError("a table is split by its first tag, so it needs one")

    @classmethod
    def from_json(cls, data: dict) -> "TableSpec":
        """Deserialize a spec from parsed JSON."""
        tuple_fields = {
            name: tuple(data[name]) for name in ("tags", "order", "fulltext")
        }
        return cls(**{**data, **tuple_fields, "mode": Mode(data["mode"])})

    def file_options(self) -> dict[str, bool]:
        """Return the Parquet writer options."""
        bloom_options = (
            [f"enabled#{self.lookup}", "adaptive.enabled"] if self.lookup else []
        )
        return {f"parquet.bloom.filter.{name}": True for name in bloom_options}

    def part_of(self, first_tag: Column) -> Column | None:
        """Return the subpartition for a first tag value, or None if days are not subpartitioned."""
        tag_value = F.coalesce(first_tag.cast("string"), F.lit(""))
        if self.family:
            slug = F.regexp_replace(
                F.lower(F.left(tag_value, F.lit(60))), "[^a-z0-9]+", "_"
            )
            return F.concat_ws("-", slug, F.left(F.sha1(tag_value), F.lit(16)))
        return (
            (F.crc32(tag_value) % self.shards).cast("string")
            if self.shards > 1
            else None
        )

    def with_roles(self, schema: StructType) -> StructType:
        """Return the table schema: all columns nullable, with their role and kind as metadata.

        Columns inferred from keys in the data already have both and keep their metadata.
        """
        declared_cols = {
            self.time,
            self.nanos,
            self.lookup,
            *self.tags,
            *self.order,
            *self.fulltext,
        }
        if missing := declared_cols - {None, *schema.names}:
            raise ValueError(
                f"declared columns are not in the schema: {sorted(missing)}"
            )
        roles = {**dict.fromkeys(self.tags, TAG), self.time: TIMESTAMP}
        table_schema = StructType()
        for field in schema.toNullable():
            spec_metadata = {
                "role": roles.get(field.name, FIELD),
                "kind": field.dataType.simpleString(),
            }
            spec_metadata |= {"fulltext": True} if field.name in self.fulltext else {}
            metadata = field.metadata if "key" in field.metadata else spec_metadata
            table_schema.add(field.name, field.dataType, metadata=metadata)
        return table_schema


def to_storage_schema(schema: StructType) -> StructType:
    """Return the physical file schema. Inferred columns store each value's original string, so
    their types can evolve in any order without losing precision."""
    type_overrides = {x.name: StringType() for x in schema if "key" in x.metadata}
    return StructType(
        [
            StructField(
                x.name, type_overrides.get(x.name, x.dataType), metadata=x.metadata
            )
            for x in schema
        ]
    )


def tag_columns(schema: StructType) -> list[str]:
    """Return the names of the columns whose metadata marks them as tags."""
    return [field.name for field in schema if field.metadata.get("role") == TAG]
