"""A folder of named tables: the destination of every ingest job."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.tables.files import Folder
from tidegauge.tables.spec import TIMESTAMP, TableSpec
from tidegauge.tables.table import Table

# The warehouse section for measurements that were loaded individually.
MEASUREMENTS = "measurements"

# The subset of a table declaration that describes its columns.
_DECLARATION_SCHEMA = """name string, spec struct<nanos: string>,
    schema struct<fields: array<struct<name: string,
        metadata: struct<title: string, role: string, kind: string, fulltext: boolean>>>>"""


class Warehouse:
    """Lists, creates and describes the tables under a root path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def create(self, name: str, spec: TableSpec, schema: StructType) -> Table:
        """Open a table, creating it if it does not exist."""
        return Table.create(
            self.spark, self._folder.child(folder_name(name)), name, spec, schema
        )

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse that keeps data-derived table names from colliding with others."""
        return Warehouse(self.spark, self._folder.child(name))

    def table(self, name: str) -> Table:
        """Open an existing table."""
        return Table(self.spark, self._folder.child(folder_name(name)))

    def read(self, name: str) -> DataFrame:
        """Return all current rows of a table."""
        return self.table(name).read()

    def tables(self) -> list[Table]:
        """List the tables directly under the warehouse root."""
        paths = map(self._folder.child, self._folder.list())
        return [
            Table(self.spark, path) for path in paths if Table.exists(self.spark, path)
        ]

    def describe(self) -> DataFrame:
        """Return one row per table column with its type and role, from the stored declarations.

        Columns are listed under their names in the source data. The nanosecond column of a time
        index is part of that index and is omitted.
        """
        declaration_paths = [table.declaration_path for table in self.tables()]
        tables_df = self.spark.read.schema(_DECLARATION_SCHEMA).json(declaration_paths)
        columns_df = tables_df.select(
            F.col("name").alias("table_name"),
            "spec.nanos",
            F.inline("schema.fields"),
        )
        return columns_df.filter(~F.col("name").eqNullSafe(F.col("nanos"))).select(
            "table_name",
            F.coalesce("metadata.title", "name").alias("column_name"),
            "metadata.role",
            F.col("metadata.kind").alias("data_type"),
            (F.col("metadata.role") != TIMESTAMP).alias("nullable"),
            F.col("metadata.fulltext").isNotNull().alias("fulltext"),
        )


def folder_name(table_name: str) -> str:
    """Return a safe folder name for a table. Data-derived names may contain any characters."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", table_name):
        return table_name
    slug = re.sub(r"[^a-z0-9]+", "_", table_name.lower()).strip("_")[:60] or "table"
    return f"{slug}-{hashlib.sha256(table_name.encode()).hexdigest()[:16]}"
