"""One wide, typed table per measurement, for any number of measurements.

A single job writes all tables and a single scan validates them, so nothing loops over measurements.
Each load is a folder holding the schemas of the affected tables in ``columns`` and one Parquet
folder per table under ``tables``. Its commit marker makes both visible atomically.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from tidegauge.functions.cells import SPARK_TYPES, STRING, common_type_agg
from tidegauge.functions.labels import LABEL_SET_TYPE, label_pair
from tidegauge.functions.times import Instant, utc_day
from tidegauge.operators.filters import filter_time_range
from tidegauge.operators.latest import last_non_null_per_key, last_row_per_key
from tidegauge.operators.points import merge_points
from tidegauge.operators.totals import union_inputs
from tidegauge.session import scoped_settings
from tidegauge.tables import typed_files
from tidegauge.tables.commits import Commit, Load, commits_of, next_id_prefix
from tidegauge.tables.files import Folder, OwnFolder
from tidegauge.tables.spec import FIELD, TAG, TIMESTAMP, TableSpec, tag_columns
from tidegauge.tables.table import (
    COMMIT,
    DAY,
    PART,
    RESERVED_COLUMNS,
    WRITE_SETTINGS,
    conform_to_schema,
    data_folder,
    day_range,
    repartition_and_sort,
)
from tidegauge.tables.warehouse import Warehouse

_SECTION = "migrated"
_POINTS_SPEC = TableSpec(tags=("measurement",), nanos="ts_ns", family=True)
_TIME_SCHEMA = StructType().add("ts", TimestampType()).add("ts_ns", LongType())

_COLUMN_KEY = ("table_name", "column_name", "role")
_LAYOUT_SCHEMA = """table_name string, column_name string, role string, data_type string,
    stored_name string, place int, folder string"""


class MeasurementTables:
    """Reads and writes the measurement tables of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._folder = Folder(self._spark, warehouse.section(_SECTION).path)
        self.data_path = self._folder.qualified("data")

    def has_load(self, load: Load) -> bool:
        """Return whether this load has already been merged."""
        return any(commit.origin == load.digest for commit in commits_of(self._folder))

    def declare_absent(self, points_df: DataFrame) -> None:
        """Create any missing tables for the decoded points, leaving existing tables unchanged."""
        new_columns_df = _infer_columns(points_df).join(
            self._layouts(), "table_name", "left_anti"
        )
        self._publish(self._declare(new_columns_df), origin="")

    def merge(self, points_df: DataFrame, load: Load) -> None:
        """Upsert decoded points field by field, adding columns and widening types as needed.

        For each field, the last input line wins, and later loads override earlier ones. Files
        from earlier loads keep their types and are widened on read.
        """
        if self.has_load(load):
            return
        commit_folder = self._declare(_infer_columns(points_df))
        with scoped_settings(self._spark, WRITE_SETTINGS):
            uris = [
                self._folder.uri(f"{commit_folder.name}/{name}")
                for name in ("tables", "columns")
            ]
            typed_files.write_typed_files(_to_file_rows(merge_points(points_df)), *uris)
        self._publish(commit_folder, load.digest)

    def describe(self) -> DataFrame:
        """Return one row per table and column, with its role and widened data type."""
        grouped = self._layouts().groupBy(*_COLUMN_KEY)
        columns_df = grouped.agg(F.max_by("data_type", COMMIT).alias("data_type"))
        return columns_df.withColumn("nullable", F.col("role") != TIMESTAMP)

    def read(
        self, measurement: str, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Read a measurement's table, with one column per tag and field.

        Names that collide case-insensitively get a suffix such as ``~2``. Spark reads only the
        requested days and columns, and shuffles only if several loads have to be merged.
        """
        layout = self._layouts().filter(F.col("table_name") == measurement).collect()
        if not layout:
            raise FileNotFoundError(
                f"no measurement {measurement!r} in {self._folder.path}"
            )
        return self.read_layout(layout, start, end)

    def layouts(self) -> dict[str, list[Row]]:
        """Return each table's column layout, keyed by table name, for use by the catalog."""
        by_table = defaultdict(list)
        for column in self._layouts().collect() if commits_of(self._folder) else ():
            by_table[column.table_name].append(column)
        return by_table

    def read_layout(
        self,
        layout: Sequence[Row],
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Read the table described by one entry of ``layouts``."""
        commit_ids = sorted({column[COMMIT] for column in layout})
        schemas = {
            commit_id: _schema([x for x in layout if x[COMMIT] == commit_id])
            for commit_id in commit_ids
        }
        latest_schema, dfs = schemas[commit_ids[-1]], []
        for commit_id, schema in schemas.items():
            folder = f"{data_folder(commit_id)}/tables/{layout[0].folder}"
            if self._folder.exists(folder):
                reader = self._spark.read.schema(
                    StructType([*schema]).add(DAY, "string")
                )
                stored_df = reader.parquet(self._folder.child(folder))
                df = filter_time_range(stored_df, start, end)
                df = df.filter(F.col(DAY).between(*day_range(start, end)))
                dfs.append(
                    conform_to_schema(df, latest_schema).withColumn(
                        COMMIT, F.lit(len(dfs))
                    )
                )
        if len(dfs) > 1:
            merge_key = [*tag_columns(latest_schema), *_TIME_SCHEMA.names]
            dfs = [last_non_null_per_key(union_inputs(*dfs), merge_key, [COMMIT])]
        return conform_to_schema(
            dfs[0] if dfs else self._spark.range(0).drop("id"), latest_schema
        )

    def cells(self) -> DataFrame:
        """Return all tables' current values in long format, with their stored name, role and type.

        A table row is identified by ``table_name``, ``tags`` and ``ts_ns``. It produces one cell
        per tag and field, plus one with no value for its timestamp.
        """
        load_paths = [
            f"{data_folder(commit.id)}/tables" for commit in commits_of(self._folder)
        ]
        load_paths = [
            self._folder.child(name) for name in load_paths if self._folder.exists(name)
        ]
        files_df = self._spark.read.load(
            load_paths, "binaryFile", recursiveFileLookup=True
        )
        tags = F.filter("cells", lambda cell: cell["role"] == TAG)
        tag_pairs = F.transform(
            tags, lambda tag: label_pair(tag["column_name"], tag["string_value"])
        )
        df = typed_files.read_cells(files_df)
        time_cell = (
            f'{{"column_name": "ts", "role": "{TIMESTAMP}", "data_type": "timestamp"}}'
        )
        time_cell = F.from_json(
            F.lit(time_cell), df.schema["cells"].dataType.elementType
        )
        cells_df = df.select(
            "path",
            "table_name",
            F.sort_array(tag_pairs).cast(LABEL_SET_TYPE).alias("tags"),
            "ts_ns",
            F.inline(F.array_append("cells", time_cell)),
        )
        if len(load_paths) > 1:
            cells_df = last_row_per_key(
                cells_df, [*_COLUMN_KEY, "tags", "ts_ns"], ["path"]
            )
        return cells_df.drop("path")

    def _layouts(self) -> DataFrame:
        """Read the column layouts that each load recorded for the tables it affected."""
        load_paths = [
            self._folder.child(data_folder(commit.id))
            for commit in commits_of(self._folder)
        ]
        reader = self._spark.read.schema(f"{_LAYOUT_SCHEMA}, {COMMIT} string")
        return reader.parquet(*[f"{path}/columns" for path in load_paths])

    def _declare(self, required_df: DataFrame) -> OwnFolder:
        """Start a load by writing its tables' merged schemas: existing columns, then new ones."""
        existing_df = self._layouts().join(required_df, "table_name", "left_semi")
        grouped = union_inputs(required_df, existing_df).groupBy(*_COLUMN_KEY)
        data_type = common_type_agg(F.col("data_type")).alias("data_type")
        layout_df = _assign_stored_names(
            grouped.agg(data_type, F.min("place").alias("place"))
        )
        prefix = next_id_prefix(commits_of(self._folder), is_rewrite=False)
        commit_folder = self._folder.new_subfolder(data_folder(prefix))
        location_cols = {
            "folder": _partition_folder(F.col("table_name")),
            COMMIT: F.lit(_parse_commit_id(commit_folder)),
        }
        layout_df.withColumns(location_cols).write.parquet(
            f"{commit_folder.path}/columns"
        )
        return commit_folder

    def _publish(self, commit_folder: OwnFolder, origin: str) -> None:
        Commit(_parse_commit_id(commit_folder), *day_range(None, None), origin).publish(
            self._folder
        )


def _parse_commit_id(commit_folder: OwnFolder) -> str:
    return commit_folder.name.partition("=")[2]


def _partition_folder(measurement: Column) -> Column:
    return F.concat(F.lit(f"{PART}="), _POINTS_SPEC.part_of(measurement))


def _infer_columns(points_df: DataFrame) -> DataFrame:
    """Infer each table's columns, returning one row per column and observed data type."""

    def build_column_def(
        name: str | Column, role: str, data_type: str | Column
    ) -> Column:
        name_and_role = F.lit(name).alias("column_name"), F.lit(role).alias("role")
        return F.struct(*name_and_role, F.lit(data_type).alias("data_type"))

    columns = F.concat(
        F.array(build_column_def("ts", TIMESTAMP, "timestamp")),
        F.transform(
            "tags", lambda tag: build_column_def(tag["label_name"], TAG, STRING)
        ),
        F.transform(
            F.map_entries("fields"),
            lambda x: build_column_def(x["key"], FIELD, x["value"]["kind"]),
        ),
    )
    return points_df.select(
        F.col("measurement").alias("table_name"), F.inline(columns)
    ).distinct()


def _assign_stored_names(columns_df: DataFrame) -> DataFrame:
    """Assign each column an ordinal and a name that is unique in its table, ignoring case.

    A name that already ends in ``~<n>`` always gets another suffix, so suffixes cannot collide.
    """
    name = F.col("column_name")
    sort_order = F.asc_nulls_last("place"), F.desc("role"), name
    ordinal = F.row_number().over(Window.partitionBy("table_name").orderBy(*sort_order))
    casefolded = F.lower(F.upper(name))
    is_reserved = casefolded.isin(*_TIME_SCHEMA.names, *RESERVED_COLUMNS) | name.rlike(
        r"~\d+\z"
    )
    collision_window = Window.partitionBy(
        "table_name", casefolded, F.col("role") == TIMESTAMP
    )
    occurrence = F.row_number().over(
        collision_window.orderBy(*sort_order)
    ) + is_reserved.cast("int")
    keeps_name = (occurrence == 1) | (F.col("role") == TIMESTAMP)
    stored_name = F.when(keeps_name, name).otherwise(F.concat_ws("~", name, occurrence))
    return columns_df.withColumns({"place": ordinal, "stored_name": stored_name})


def _schema(layout: Sequence[Row]) -> StructType:
    schema = TableSpec(nanos="ts_ns").with_roles(_TIME_SCHEMA)
    for column in sorted(layout, key=lambda column: column.place):
        if column.role != TIMESTAMP:
            metadata = {
                "title": column.column_name,
                "role": column.role,
                "kind": column.data_type,
            }
            schema.add(
                column.stored_name, SPARK_TYPES[column.data_type], metadata=metadata
            )
    return schema


def _to_file_rows(points_df: DataFrame) -> DataFrame:
    """Convert points to the schema and sort order that ``write_typed_files`` expects."""

    def build_cell(role: str, name: Column, text: Column) -> Column:
        return F.struct(
            F.concat(F.lit(f"{role} "), name).alias("key"), text.alias("value")
        )

    tags = F.transform(
        "tags", lambda tag: build_cell(TAG, tag["label_name"], tag["label_value"])
    )
    entries = F.map_entries("fields")
    fields = F.transform(
        entries, lambda field: build_cell(FIELD, field["key"], field["value"]["text"])
    )
    df = points_df.select(
        _partition_folder(F.col("measurement")).alias("folder"),
        F.concat(F.lit(f"{DAY}="), utc_day("ts").cast("string")).alias("partition"),
        F.xxhash64("tags").alias("series"),
        *_TIME_SCHEMA.names,
        F.map_from_entries(F.concat(tags, fields)).alias("cells"),
    )
    return repartition_and_sort(df, ["folder", "partition"], ["series", "ts_ns"]).drop(
        "series"
    )
