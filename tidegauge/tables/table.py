"""A time-indexed table: day-partitioned Parquet with atomic, idempotent writes.

Each write stores its rows once. Keys are deduplicated on read, and Spark prunes the partitions.
Keyed tables also merge their recent loads periodically to keep reads cheap under streaming writes.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidegauge.functions.columns import named
from tidegauge.functions.times import (
    Duration,
    Instant,
    earlier,
    timestamp_literal,
    utc,
    utc_day,
)
from tidegauge.operators.filters import filter_time_range
from tidegauge.operators.latest import last_non_null_per_key, last_row_per_key
from tidegauge.operators.tasks import repartition_for_memory
from tidegauge.session import scoped_settings
from tidegauge.tables.commits import (
    MERGE,
    REWRITE,
    Commit,
    Load,
    commits_of,
    in_force,
    next_id_prefix,
)
from tidegauge.tables.files import Folder, OwnFolder
from tidegauge.tables.spec import Mode, TableSpec, to_storage_schema, tag_columns

WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The rebalance hint requires adaptive query execution.
    "spark.sql.adaptive.enabled": "true",
    # Each task sorts its whole partition, and samples take many times their compressed size to sort.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

COMMIT = "stored_commit"
DAY = "stored_day"
PART = "stored_part"
_LOAD = "stored_load"
_SALT = "stored_salt"
_KEY = "stored_key"
_FIRST_DAY = date.min.isoformat()
_LAST_DAY = date.max.isoformat()
_NUM_SALT_BUCKETS = 4

# Every N loads, the last N are merged, so merging rewrites a row at most three times.
_MERGED_LOADS = (512, 64, 8)

RESERVED_COLUMNS = (COMMIT, DAY, PART, _LOAD, _SALT, _KEY)


class Table:
    """A handle to a stored table, exposing its ``name``, ``spec`` and ``schema``.

    Only one job should load a table at a time. Readers and one maintenance job may run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        if not self.exists(spark, path):
            raise FileNotFoundError(f"no table at {path}")
        self._read_declaration()
        self._own_folders: list[OwnFolder] = []
        self._has_rows = False

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table declaration exists at ``path``."""
        return Folder(spark, path).exists(_declaration_file(0))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        name: str,
        spec: TableSpec,
        schema: StructType,
    ) -> "Table":
        """Open the table at ``path``, creating it if it does not exist."""
        if not cls.exists(spark, path):
            _declare(Folder(spark, path), 0, name, spec, spec.with_roles(schema))
        return cls(spark, path)

    @property
    def declaration_path(self) -> str:
        """The path of the JSON file that holds the current declaration."""
        return self._folder.child(_declaration_file(self._version))

    @property
    def data_path(self) -> str:
        """The fully qualified path of the data folder, as it appears in Spark query plans."""
        return self._folder.qualified("data")

    @property
    def key(self) -> list[str]:
        """Tag columns, then time columns: a keyed table's primary key and any table's sort order."""
        names = [
            *self.spec.tags,
            *tag_columns(self.schema),
            self.spec.time,
            self.spec.nanos,
        ]
        return [name for name in dict.fromkeys(names) if name]

    def read(
        self,
        start: Instant | None = None,
        end: Instant | None = None,
        first_tag: str | Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by time range and first tag value."""
        return self.reader(start, end)(first_tag)

    def read_counted(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> tuple[DataFrame, int]:
        """Return the current rows in a large time range and the row count before deduplication.

        The count scans at most the time index and is used to size partitions for deduplication.
        """
        scanned_df = self._scan_range(start, end)
        row_count = scanned_df.count()
        if self.spec.mode is not Mode.APPEND:
            scanned_df = repartition_for_memory(scanned_df, self.key, row_count)
        return self._current(scanned_df), row_count

    def reader(
        self, start: Instant | None, end: Instant | None
    ) -> Callable[..., DataFrame]:
        """Return ``read`` as a function of the first tag, listing the files only once."""
        return partial(self._current, self._scan_range(start, end))

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Return the current rows for the given UTC days, formatted like ``2025-03-09``."""
        return self._current(self._scan_days(days))

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``df``, scanning only their time range."""
        time_col = (
            named(self.spec.time) if self.spec.time else F.lit(None).cast("timestamp")
        )
        bound_exprs = F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
        days, *bounds = df.agg(
            F.collect_set(stored_day(self.spec)), *bound_exprs
        ).first()
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds
        )
        stored_df = self._scan_days(days).filter(
            time_col.between(min_ts, max_ts) | time_col.isNull()
        )
        key = F.struct(*map(named, self.key)).alias(_KEY)
        return self._current(
            stored_df.select("*", key).join(df.select(key), _KEY, "left_semi")
        )

    def is_empty(self) -> bool:
        """Return whether no rows have ever been written."""
        self._has_rows = self._has_rows or any(
            x.last_day for x in commits_of(self._folder)
        )
        return not self._has_rows

    def has_load(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return load is not None and load.digest in (
            x.origin for x in commits_of(self._folder)
        )

    def write(self, df: DataFrame, load: Load | None = None) -> None:
        """Append or upsert, depending on the table's mode. Replaying a ``load`` is a no-op."""
        commits = commits_of(self._folder)
        origin = load.digest if load else ""
        if load and any(commit.origin == origin for commit in commits):
            return
        if unknown := set(df.columns) - set(self.schema.names):
            raise ValueError(
                f"table {self.name} has no columns {sorted(unknown)}; evolve it first"
            )
        commit_id = self._store(df, next_id_prefix(commits, is_rewrite=False))
        days = self._days_in(commit_id) or [""]
        Commit(commit_id, days[0], days[-1], origin).publish(self._folder)
        load_number = int(commit_id.partition(".")[0])
        merge_sizes = [size for size in _MERGED_LOADS if load_number % size == 0]
        if merge_sizes and self.spec.mode is not Mode.APPEND:
            self._merge_loads(since=f"{load_number - merge_sizes[0] + 1:010d}")

    def evolve(self, schema: StructType) -> None:
        """Add columns or change the types of inferred columns, without rewriting any files."""
        new_schema = self.spec.with_roles(schema)
        types = {field.name: field.dataType for field in to_storage_schema(new_schema)}
        if incompatible := [
            x.name
            for x in to_storage_schema(self.schema)
            if types.get(x.name) != x.dataType
        ]:
            raise ValueError(
                f"table {self.name} cannot lose or retype the columns {incompatible}"
            )
        if new_schema != self.schema:
            _declare(self._folder, self._version + 1, self.name, self.spec, new_schema)
            self._version, self.schema = self._version + 1, new_schema

    def compact(self, start: Instant | None = None, end: Instant | None = None) -> None:
        """Rewrite the day partitions in a time range into few files, deduplicating keyed tables."""
        commits = commits_of(self._folder)
        days = day_range(start, end)
        self._rewrite(commits, days, self._scan(commits, *days))

    def expire(self, now: Instant, ttl: Duration | None = None) -> None:
        """Drop any rows older than the TTL. Only the day containing the cutoff is rewritten."""
        ttl = ttl or self.spec.ttl
        if ttl is None or self.spec.time is None:
            raise ValueError(
                f"table {self.name} needs a time index and a time to live to expire"
            )
        cutoff = earlier(now, ttl)
        commits = commits_of(self._folder)
        days = day_range(None, cutoff)
        df = self._scan(commits, *days)
        is_expired = named(self.spec.time) < timestamp_literal(cutoff)
        if not df.filter(is_expired).isEmpty():
            self._rewrite(
                commits, days, df.filter((F.col(DAY) == days[1]) & ~is_expired)
            )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded days and uncommitted writes, for external cleanup."""
        return self._unused(
            [name.partition("=")[2] for name in self._folder.list("data")]
        )

    def sweep(self) -> None:
        """Delete only the unused folders that this instance wrote."""
        unused = set(
            self._unused(
                [folder.name.partition("=")[2] for folder in self._own_folders]
            )
        )
        for folder in list(self._own_folders):
            for entry in self._folder.list(folder.name):
                if f"{folder.path}/{entry}" in unused:
                    folder.delete(entry)
            if not self._folder.list(folder.name):
                self._own_folders.remove(folder)

    def _unused(self, commit_ids: Sequence[str]) -> list[str]:
        active = {commit.id: commit for commit in in_force(commits_of(self._folder))}
        rewrites = [commit for commit in active.values() if commit.origin == REWRITE]
        return [
            self._folder.child(f"{data_folder(commit_id)}/{DAY}={day}")
            for commit_id in commit_ids
            for day in self._days_in(commit_id)
            if commit_id not in active
            or any(x.replaces(active[commit_id], day) for x in rewrites)
        ]

    def _read_declaration(self) -> None:
        self._version = len(self._folder.list("declarations")) - 1
        declaration = json.loads(
            self._folder.read_text(_declaration_file(self._version))
        )
        self.name, self.spec = declaration["name"], TableSpec.from_json(
            declaration["spec"]
        )
        self.schema = StructType.fromJson(declaration["schema"])

    def _scan(
        self, commits: Sequence[Commit], first_day: str, last_day: str
    ) -> DataFrame:
        """Read all stored columns for a range of days, excluding rows superseded by a rewrite."""
        if self._folder.exists(_declaration_file(self._version + 1)):
            self._read_declaration()
        commits = in_force(
            [commit for commit in commits if commit.overlaps(first_day, last_day)]
        )
        paths = [self._folder.child(data_folder(commit.id)) for commit in commits]
        partition_fields = [
            StructField(name, StringType()) for name in (COMMIT, DAY, PART)
        ]
        schema = StructType([*to_storage_schema(self.schema), *partition_fields])
        if not paths:
            return conform_to_schema(self.spark.range(0).limit(0).drop("id"), schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder.child("data")
        )
        df = reader.parquet(*paths)
        day_col, commit_col = F.col(DAY), F.col(COMMIT)
        for i, (commit_id, *days, origin) in enumerate(commits):
            if origin == REWRITE and any(
                previous.overlaps(*days) for previous in commits[:i]
            ):
                df = df.filter(~day_col.between(*days) | (commit_col >= commit_id))
        return df.filter(day_col.between(first_day, last_day))

    def _scan_range(self, start: Instant | None, end: Instant | None) -> DataFrame:
        scanned_df = self._scan(commits_of(self._folder), *day_range(start, end))
        return filter_time_range(scanned_df, start, end, self.spec.time)

    def _scan_days(self, days: Sequence[str]) -> DataFrame:
        commits = [
            x
            for x in commits_of(self._folder)
            if any(x.overlaps(day, day) for day in days)
        ]
        return self._scan(commits, _FIRST_DAY, _LAST_DAY).filter(
            F.col(DAY).isin(list(days))
        )

    def _current(
        self, df: DataFrame, first_tag: str | Sequence[str] | None = None
    ) -> DataFrame:
        if first_tag is not None:
            tag_values = [
                *map(F.lit, [first_tag] if isinstance(first_tag, str) else first_tag)
            ]
            df = df.filter(named(self.key[0]).isin(tag_values))
            if self.spec.family or self.spec.shards > 1:
                partitions = F.transform(F.array(*tag_values), self.spec.part_of)
                df = df.filter(F.array_contains(partitions, F.col(PART)))
        return conform_to_schema(self._settled(df), self.schema)

    def _settled(self, scanned_df: DataFrame) -> DataFrame:
        df = scanned_df.withColumn(
            _LOAD, F.substring_index(COMMIT, ".", 1).cast("long")
        )
        order_cols = self.spec.order or (_LOAD,)
        df = df.drop(*set(RESERVED_COLUMNS).difference(order_cols))
        if self.spec.mode is Mode.LAST_ROW:
            return last_row_per_key(df, self.key, order_cols)
        if self.spec.mode is Mode.LAST_NON_NULL:
            return last_non_null_per_key(df, self.key, order_cols)
        return df

    def _rewrite(
        self, commits: list[Commit], days: tuple[str, str], scanned_df: DataFrame
    ) -> None:
        commit_id = self._store(
            self._settled(scanned_df), next_id_prefix(commits, is_rewrite=True)
        )
        Commit(commit_id, *days, REWRITE).publish(self._folder)

    def _merge_loads(self, since: str) -> None:
        """Merge the loads from commit ID ``since`` onward into one commit, deduplicated by key."""
        commits = commits_of(self._folder)
        recent = in_force([commit for commit in commits if commit.id >= since])
        loads = [commit for commit in recent if commit.origin != REWRITE]
        if len(loads) > 1:
            days = min(x.first_day for x in loads), max(x.last_day for x in loads)
            df = self._scan(recent, *days).filter(
                F.col(COMMIT).isin([x.id for x in loads])
            )
            commit_id = self._store(
                self._settled(df), next_id_prefix(commits, is_rewrite=True)
            )
            Commit(commit_id, *days, MERGE + since).publish(self._folder)

    def _store(self, df: DataFrame, id_prefix: str) -> str:
        """Write ``df`` to a new commit folder and return the commit ID."""
        folder = self._folder.new_subfolder(data_folder(id_prefix))
        self._own_folders.append(folder)
        partition_cols = {
            DAY: stored_day(self.spec),
            PART: self.spec.part_of(named(self.key[0])),
        }
        partition_cols = {
            name: expr for name, expr in partition_cols.items() if expr is not None
        }
        schema = StructType(
            [StructField(x.name, x.dataType) for x in to_storage_schema(self.schema)]
        )
        with scoped_settings(df.sparkSession, WRITE_SETTINGS):
            sorted_df = repartition_and_sort(
                conform_to_schema(df, schema).withColumns(partition_cols),
                list(partition_cols),
                self.key,
            )
            sorted_df.write.options(**self.spec.file_options()).partitionBy(
                *partition_cols
            ).parquet(folder.path)
        return folder.name.partition("=")[2]

    def _days_in(self, commit_id: str) -> list[str]:
        return [
            name.partition("=")[2] for name in self._folder.list(data_folder(commit_id))
        ]


def _declare(
    folder: Folder, version: int, name: str, spec: TableSpec, schema: StructType
) -> None:
    declaration = {"name": name, "spec": asdict(spec), "schema": schema.jsonValue()}
    folder.publish_text(_declaration_file(version), json.dumps(declaration))


def _declaration_file(version: int) -> str:
    return f"declarations/{version:06d}.json"


def data_folder(commit_id: str) -> str:
    """Return a commit's data folder, relative to the table root."""
    return f"data/{COMMIT}={commit_id}"


def day_range(start: Instant | None, end: Instant | None) -> tuple[str, str]:
    """Return the first and last day of a time range, either end of which may be unbounded."""
    return (
        utc(start or _FIRST_DAY).date().isoformat(),
        utc(end or _LAST_DAY).date().isoformat(),
    )


def stored_day(spec: TableSpec) -> Column:
    """Return a row's day partition, clamped to four-digit years because days compare as strings."""
    if not spec.time:
        return F.lit(_FIRST_DAY)
    min_day, max_day = (F.lit(bound).cast("date") for bound in (_FIRST_DAY, _LAST_DAY))
    return F.least(F.greatest(utc_day(named(spec.time)), min_day), max_day).cast(
        "string"
    )


def repartition_and_sort(
    df: DataFrame, partition_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Repartition by ``partition_cols``, then sort within partitions by those columns and ``key``.

    A few salt buckets spread a skewed partition without splitting small ones into many files.
    Rebalancing then splits partitions that are still too large for a task and coalesces small ones.
    """
    salted_df = df.withColumn(
        _SALT, F.pmod(F.hash(named(key[-1])), F.lit(_NUM_SALT_BUCKETS))
    )
    return _sort_within_partitions(
        salted_df.hint("rebalance", *partition_cols, _SALT).drop(_SALT),
        [*partition_cols, *key],
    )


def _sort_within_partitions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort each partition by ``key``. Label sets only need clustering, so they sort by hash."""
    array_cols = [
        name for name in key if isinstance(df.schema[name].dataType, ArrayType)
    ]
    hash_cols = {f"hash of {name}": F.xxhash64(named(name)) for name in array_cols}
    order_cols = [
        named(f"hash of {name}" if name in array_cols else name) for name in key
    ]
    return df.withColumns(hash_cols).sortWithinPartitions(*order_cols).drop(*hash_cols)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    source_fields = {field.name: field for field in df.schema.toNullable()}

    def conform_column(field: StructField) -> Column:
        source = source_fields.get(field.name)
        if (
            source
            and source.dataType == field.dataType
            and field.metadata in ({}, source.metadata)
        ):
            return named(field.name)
        value = named(field.name) if source else F.lit(None)
        return value.cast(field.dataType).alias(field.name, metadata=field.metadata)

    return df.select(*map(conform_column, schema))
