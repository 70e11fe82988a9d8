"""Register a warehouse's tables as Spark SQL views.

Stored tables, migrated measurements and the metrics of sample tables each become a temporary view.
``SHOW TABLES`` lists them, ``DESCRIBE`` shows each column's role as its comment, and the
``table_columns`` view has one row per column of every view. The SQL functions in
``functions.in_sql`` are registered as well.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidegauge.functions.columns import array_literal, named, quote_identifier
from tidegauge.functions.in_sql import register_functions
from tidegauge.functions.labels import label
from tidegauge.functions.times import Instant
from tidegauge.operators.series import SERIES_KEY, label_names
from tidegauge.operators.wide import distinct_names
from tidegauge.tables.measurements import MeasurementTables
from tidegauge.tables.scanned_days import days_needed, scans_of
from tidegauge.tables.spec import FIELD, TAG, TIMESTAMP
from tidegauge.tables.table import Table
from tidegauge.tables.warehouse import MEASUREMENTS, Warehouse

COLUMNS_VIEW = "table_columns"

# A query containing one of these keywords can access tables without naming them explicitly.
_FULL_CATALOG_KEYWORDS = ("show", "identifier", "execute", COLUMNS_VIEW)

# Holds both the original names from the data and the identifiers to use in SQL.
_COLUMNS_VIEW_SCHEMA = """struct<table_name: string, column_name: string, role: string, data_type: string,
    sql_table: string, sql_column: string, origin: string>"""


class View(NamedTuple):
    """A named view over stored data. Its ``origin`` is ``table``, ``measurement`` or ``metric``.

    Metric views also have ``share``, which filters a single plan shared by all metrics in the
    table. It is faster to set up than ``read``, but does not prune other metrics' partitions.
    """

    name: str
    origin: str
    data_path: str
    time: str | None
    read: Callable[[Instant | None, Instant | None], DataFrame]
    share: Callable[[], DataFrame] | None = None


class Catalog:
    """Registers a snapshot of a warehouse's tables as temporary views in its Spark session.

    If ``only_for`` is set, only tables that this query may reference are registered. Spark names
    are case-insensitive, so colliding names get a suffix such as ``~2``. Registering again writes
    nothing and picks up any data stored since.
    """

    def __init__(self, warehouse: Warehouse, only_for: str | None = None) -> None:
        self._spark = warehouse.spark
        register_all = only_for is None or any(
            _may_be_referenced(word, only_for) for word in _FULL_CATALOG_KEYWORDS
        )
        views = _views(
            warehouse,
            None if register_all else partial(_may_be_referenced, query=only_for),
        )
        names = distinct_names([view.name for view in views], reserved=[COLUMNS_VIEW])
        self._views = dict(zip(names, views, strict=True))
        self._whole = {
            name: _register_view(
                name, view.share() if view.share else view.read(None, None)
            )
            for name, view in self._views.items()
        }
        if register_all:
            columns = [
                self._describe(name, field)
                for name in names
                for field in self._schema(name)
            ]
            columns_df = self._spark.range(1).select(
                F.inline(array_literal(columns, _COLUMNS_VIEW_SCHEMA))
            )
            columns_df.createOrReplaceTempView(COLUMNS_VIEW)
        register_functions(self._spark)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query with partition pruning by day and metric.

        ``spark.sql`` returns the same rows, but has to read every file's footer to skip data.
        """
        result_df = self._spark.sql(query)
        scans = list(scans_of(result_df))
        referenced = {
            name: view
            for name, view in self._views.items()
            if scans and _may_be_referenced(name, query)
        }
        day_ranges = {
            name: days_needed(scans, view.data_path, view.time)
            for name, view in referenced.items()
        }
        prunable = {
            name: days
            for name, days in day_ranges.items()
            if any(days) or referenced[name].share
        }
        try:
            for name, days in prunable.items():
                _register_view(name, referenced[name].read(*days))
            return self._spark.sql(query) if prunable else result_df
        finally:
            for name in prunable:
                self._whole[name].createOrReplaceTempView(quote_identifier(name))

    def _schema(self, name: str) -> StructType:
        return self._whole[name].schema

    def _describe(self, name: str, field: StructField) -> dict[str, str]:
        return {
            "table_name": self._views[name].name,
            "column_name": field.metadata.get("title", field.name),
            "role": field.metadata["role"],
            "data_type": field.dataType.simpleString(),
            "sql_table": quote_identifier(name),
            "sql_column": quote_identifier(field.name),
            "origin": self._views[name].origin,
        }


def _may_be_referenced(name: str, query: str) -> bool:
    """Return whether the query may reference ``name``, ignoring case and any collision suffix."""
    base_name = name.partition("~")[0].replace("`", "``").lower()
    return re.search(rf"(?<!\w){re.escape(base_name)}(?!\w)", query.lower()) is not None


def _register_view(name: str, df: DataFrame) -> DataFrame:
    """Register a temporary view, with each column's role as its comment."""
    metadata_by_col = {
        field.name: {**field.metadata, "comment": field.metadata["role"]}
        for field in df.schema
    }
    if any(field.metadata != metadata_by_col[field.name] for field in df.schema):
        df = df.select(
            *[
                named(col).alias(col, metadata=metadata)
                for col, metadata in metadata_by_col.items()
            ]
        )
    df.createOrReplaceTempView(quote_identifier(name))
    return df


def _views(
    warehouse: Warehouse, name_filter: Callable[[str], bool] | None
) -> list[View]:
    tables = {table.name: table for table in warehouse.tables()}
    tables_by_origin = {
        "table": tables.values(),
        "measurement": warehouse.section(MEASUREMENTS).tables(),
    }
    views = [
        View(table.name, origin, table.data_path, table.spec.time, table.read)
        for origin, origin_tables in tables_by_origin.items()
        for table in origin_tables
    ]
    measurements = MeasurementTables(warehouse)
    for name, layout in sorted(measurements.layouts().items()):
        read = partial(measurements.read_layout, layout)
        views.append(View(name, "measurement", measurements.data_path, "ts", read))
    for samples_table in filter(
        lambda table: table.spec.tags == SERIES_KEY, tables.values()
    ):
        labels_by_metric = _get_labels_by_metric(
            samples_table, tables.get(f"{samples_table.name}_labels"), name_filter
        )
        views += (
            _build_metric_views(samples_table, labels_by_metric)
            if labels_by_metric
            else ()
        )
    return [view for view in views if not name_filter or name_filter(view.name)]


def _get_labels_by_metric(
    samples_table: Table,
    labels_table: Table | None,
    name_filter: Callable[[str], bool] | None,
) -> dict[str, list[str]]:
    """Return the label names of each metric that passes ``name_filter``.

    Without a labels table, this scans all samples for metric names, then the matches for labels.
    """
    metrics = None
    if name_filter:
        metric_rows = (
            (labels_table or samples_table).read().select("metric").distinct().collect()
        )
        if not (
            metrics := [metric for (metric,) in metric_rows if name_filter(metric)]
        ):
            return {}
    df = (labels_table or samples_table).read(first_tag=metrics)
    labels_df = df if labels_table else label_names(df.select(*SERIES_KEY).distinct())
    sorted_names = F.sort_array(F.collect_set("label_name"))
    return dict(sorted(labels_df.groupBy("metric").agg(sorted_names).collect()))


def _build_metric_views(
    samples_table: Table, labels_by_metric: dict[str, list[str]]
) -> Iterator[View]:
    reader = cache(samples_table.reader)
    samples_df = reader(None, None)()
    metric_col = F.col("metric")
    base_cols = [
        _alias_with_role(F.col("ts"), "ts", TIMESTAMP),
        _alias_with_role(F.col("val"), "val", FIELD),
    ]

    @cache
    def build_tag_column(key: str, name: str) -> Column:
        return _alias_with_role(label(key), name, TAG, title=key)

    def read_pruned(
        metric: str, columns: Sequence[Column], *time_range: Instant | None
    ) -> DataFrame:
        return reader(*time_range)(metric).select(*columns)

    def read_shared(metric: str, columns: Sequence[Column]) -> DataFrame:
        return samples_df.filter(metric_col == metric).select(*columns)

    for metric, keys in labels_by_metric.items():
        columns = [
            *base_cols,
            *map(build_tag_column, keys, distinct_names(keys, reserved=["ts", "val"])),
        ]
        read_fns = partial(read_pruned, metric, columns), partial(
            read_shared, metric, columns
        )
        yield View(metric, "metric", samples_table.data_path, "ts", *read_fns)


def _alias_with_role(
    column: Column, name: str, role: str, **extra_metadata: str
) -> Column:
    return column.alias(
        name, metadata={"role": role, "comment": role, **extra_metadata}
    )
