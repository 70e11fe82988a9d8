"""Data profiling reports for validating stored tables after a migration or schema change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.cells import BIGINT, BOOLEAN, DOUBLE, common_type_agg
from tidegauge.functions.columns import named
from tidegauge.functions.times import Instant, utc
from tidegauge.operators.totals import union_inputs
from tidegauge.operators.wide import CellMap, discovered_fields
from tidegauge.tables import Table
from tidegauge.tables.catalog import COLUMNS_VIEW, Catalog
from tidegauge.tables.spec import FIELD, TAG, TIMESTAMP


def column_completeness(table: Table, source: CellMap) -> DataFrame:
    """Report the type, first day, and non-null and null counts of columns discovered from a map."""
    stats_schema = "struct<column_name: string, data_type: string, first_day: date, filled_rows: bigint>"
    stats_structs = [
        F.struct(
            F.lit(field.metadata["title"]),
            F.lit(field.metadata["kind"]),
            F.lit(field.metadata.get("first_day")),
            F.count(named(field.name)),
        ).cast(stats_schema)
        for field in discovered_fields(table.schema, source)
    ]
    table_stats = table.read().agg(
        F.count("*").alias("rows"),
        F.array(*stats_structs).cast(f"array<{stats_schema}>").alias("columns"),
    )
    column_stats = table_stats.select("rows", F.inline("columns"))
    return column_stats.withColumn(
        "null_rows", F.col("rows") - F.col("filled_rows")
    ).drop("rows")


def summarize_measurements(cells: DataFrame) -> DataFrame:
    """Compute each measurement's series, row and value counts and time range from table cells."""
    series_stats = cells.groupBy(F.col("table_name").alias("measurement"), "tags").agg(
        F.count_if(F.col("role") == TIMESTAMP).alias("rows"),
        F.count_if(F.col("role") == FIELD).alias("values"),
        F.min("ts_ns").alias("first"),
        F.max("ts_ns").alias("last"),
    )
    return series_stats.groupBy("measurement").agg(
        F.count("*").alias("series_count"),
        F.sum("rows").alias("row_count"),
        F.sum("values").alias("value_count"),
        F.min("first").alias("first_ts_ns"),
        F.max("last").alias("last_ts_ns"),
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Profile the type, completeness and value range of each tag and field from table cells.

    Statistics that do not apply to a column's type are null.
    """
    role = F.col("role")
    data_type = F.col("data_type")
    numeric_value = F.coalesce("double_value", F.col("long_value").cast("double"))
    tag_value = F.when(role == TAG, F.col("string_value"))
    stat_specs = {
        "distinct_values": (role == TAG, F.count_distinct(tag_value)),
        "min_long": (data_type == BIGINT, F.min("long_value")),
        "max_long": (data_type == BIGINT, F.max("long_value")),
        "min_double": (data_type == DOUBLE, F.min(numeric_value)),
        "max_double": (data_type == DOUBLE, F.max(numeric_value)),
        "avg_value": (data_type.isin(BIGINT, DOUBLE), F.avg(numeric_value)),
        "true_rows": (data_type == BOOLEAN, F.count_if("bool_value")),
    }
    column_stats = cells.groupBy(
        F.col("table_name").alias("measurement"), "column_name", "role"
    ).agg(
        common_type_agg(data_type).alias("data_type"),
        F.count("*").alias("filled_rows"),
        *[agg_expr.alias(name) for name, (_, agg_expr) in stat_specs.items()],
    )
    # The timestamp is never null, so the highest non-null count equals the table's row count.
    table_row_count = F.max("filled_rows").over(Window.partitionBy("measurement"))
    return column_stats.select(
        *column_stats.columns[:5],
        (table_row_count - F.col("filled_rows")).alias("null_rows"),
        *[
            F.when(is_applicable, F.col(name)).alias(name)
            for name, (is_applicable, _) in stat_specs.items()
        ],
    ).filter(role != TIMESTAMP)


def sql_column_counts(
    catalog: Catalog, table_filter: str, start: Instant, end: Instant
) -> DataFrame:
    """Count rows and values via SQL for the tables matching a predicate on ``table_columns``.

    Returns one row per column, with the table's total row count, its row count between ``start``
    and ``end``, and the column's non-null and distinct counts within that range.
    """
    column_metadata = catalog.sql(f"SELECT * FROM {COLUMNS_VIEW} WHERE {table_filter}")
    time_range_sql = " AND ".join(
        f"TIMESTAMP '{utc(bound).isoformat()}'" for bound in (start, end)
    )
    time_index = F.max(F.when(F.col("role") == TIMESTAMP, F.col("sql_column")))
    table_metadata = column_metadata.groupBy("sql_table").agg(
        time_index, F.collect_list("sql_column")
    )

    def count_column_values(
        table: str, time_column: str, columns: list[str]
    ) -> DataFrame:
        count_pairs_sql = ", ".join(
            f"array(count({name}), count(DISTINCT {name}))" for name in columns
        )
        range_counts = catalog.sql(
            f"""SELECT count(*) AS range_rows, array({count_pairs_sql}) AS pairs
            FROM {table} WHERE {time_column} BETWEEN {time_range_sql}"""
        )
        table_row_count = catalog.sql(f"SELECT count(*) FROM {table}").scalar()
        counts_by_column = F.explode(F.map_from_arrays(F.lit(columns), "pairs"))
        table_level_columns = F.lit(table).alias("sql_table"), table_row_count.alias(
            "table_rows"
        )
        return range_counts.select(
            *table_level_columns,
            "range_rows",
            counts_by_column.alias("sql_column", "pair"),
        )

    column_counts = union_inputs(
        *[count_column_values(*table) for table in table_metadata.collect()]
    )
    return column_metadata.join(column_counts, ["sql_table", "sql_column"]).select(
        *column_metadata.columns[:4],
        "table_rows",
        "range_rows",
        F.col("pair")[0].alias("filled_rows"),
        F.col("pair")[1].alias("distinct_values"),
    )
