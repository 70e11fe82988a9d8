import itertools
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tests.support.rows import at, make_column_df, make_df
from tests.support.tasks import count_rows_per_task
from tidegauge.jobs.upkeep import enforce_retention
from tidegauge.tables import Mode, Table, TableSpec, Warehouse

SCHEMA = "host string, ts timestamp, seq bigint, a double, b string"
APPEND = TableSpec(tags=("host",), ttl="1d")
KEYED_TABLE_SPEC = TableSpec(
    tags=("host",), mode=Mode.LAST_ROW, order=("seq",), shards=2
)


@pytest.fixture
def create(spark, tmp_path):
    schema = make_df(spark, SCHEMA, []).schema
    return lambda spec: Warehouse(spark, tmp_path).create("t", spec, schema)


@pytest.fixture
def batch(spark):
    columns = ("host", "ts", "seq", "a", "b")
    return lambda *rows: make_df(
        spark, SCHEMA, [dict(zip(columns, row, strict=False)) for row in rows]
    )


def read_all_parquet_rows(table):
    """Count the rows in all Parquet files under the table path, including unreferenced files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )


def test_create_preserves_existing_table_definition(create, batch):
    create(APPEND).write(batch(("h", at())))
    reopened = create(KEYED_TABLE_SPEC)
    assert (reopened.spec, reopened.read().count()) == (APPEND, 1)
    assert [field.metadata["role"] for field in reopened.schema][:3] == [
        "TAG",
        "TIMESTAMP",
        "FIELD",
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_upsert_result_is_independent_of_batch_order(create, batch, order):
    latest_rows = [
        (None, at(), 5, None),
        ("h", at(), 4, 4.0),
        ("h", at(days=1), 3, 3.0),
    ]
    batches = [
        batch((None, at(), 1, 1.0), (None, at(), 2, 2.0), latest_rows[2]),
        batch(("h", at(), 0, 0.0), latest_rows[1]),
        batch(latest_rows[0]),
    ]
    table = create(KEYED_TABLE_SPEC)
    for index in order:
        table.write(batches[index])
    assert_same_rows(table.read(), batch(*latest_rows))
    table.compact()
    table.sweep()
    assert_same_rows(table.read(), batch(*latest_rows))
    assert read_all_parquet_rows(table) == 3


def test_upsert_evaluates_and_writes_batch_once_without_rewriting_files(
    spark, create, batch
):
    table = create(KEYED_TABLE_SPEC)
    rows_evaluated = spark.sparkContext.accumulator(0)
    table.write(batch(("h", at(), 1), ("h", at(days=1), 2)))
    files_before = set(table.read().inputFiles())

    def count_rows(batches):
        for record_batch in batches:
            rows_evaluated.add(record_batch.num_rows)
            yield record_batch

    table.write(batch(("h", at(days=1), 3)).mapInArrow(count_rows, SCHEMA))
    assert files_before < set(table.read().inputFiles())
    assert (rows_evaluated.value, read_all_parquet_rows(table)) == (1, 3)


def test_read_counted_deduplicates_rows_in_bounded_partitions(
    create, batch, monkeypatch
):
    monkeypatch.setattr("tidegauge.operators.tasks.ROWS_PER_TASK", 20)
    table = create(KEYED_TABLE_SPEC)
    hosts = [None, *map(str, range(99))]
    table.write(batch(*itertools.product(hosts, (at(), at(60)), (1, 2))))
    df, count = table.read_counted(at(), at(30))
    assert count == 200
    assert_same_rows(df, batch(*[(host, at(), 2) for host in hosts]))
    assert max(count_rows_per_task(df)) <= 20


def test_multilevel_merges_preserve_retention_and_compacted_partitions(
    create, batch, monkeypatch
):
    monkeypatch.setattr("tidegauge.tables.table._MERGED_LOADS", (4, 2))
    table = create(TableSpec(tags=("host",), mode=Mode.LAST_ROW))
    for seq in (1, 2, 3):
        table.write(
            batch(*[(host, at(days=day), seq) for host in "gh" for day in (-5, 0, 1)])
        )
    table.expire(at(), "1d")
    table.compact(at(), at())
    table.write(batch(("h", at(), 4)))
    next_day_rows = [(host, at(days=1), 3) for host in "gh"]
    assert_same_rows(
        table.read(), batch(("g", at(), 3), ("h", at(), 4), *next_day_rows)
    )
    assert_same_rows(table.read(at(days=1)), batch(*next_day_rows))
    assert table.read(end=at(days=-1)).count() == 0


def test_last_non_null_mode_merges_fields_independently(create, batch):
    table = create(TableSpec(tags=("host",), mode=Mode.LAST_NON_NULL))
    table.write(batch(("h", at(), 1, 1.0, "kept")))
    table.write(batch(("h", at(), None, 2.0)))
    assert_same_rows(table.read(), batch(("h", at(), 1, 2.0, "kept")))


def test_compaction_preserves_concurrent_writes(spark, create, batch, monkeypatch):
    writer = create(APPEND)
    writer.write(batch(("h", at(), 1)))
    writer.write(batch(("h", at(), 2)))
    compactor = Table(spark, writer.path)
    original_store = compactor._store

    def store_after_concurrent_write(*args):
        writer.write(batch(("h", at(), 3)))
        return original_store(*args)

    monkeypatch.setattr(compactor, "_store", store_after_concurrent_write)
    compactor.compact()
    assert sorted(collect_values(writer.read(), "seq")) == [1, 2, 3]
    assert len(writer.read().inputFiles()) == 2


def test_compaction_preserves_column_added_after_table_was_opened(spark, create, batch):
    writer = create(APPEND)
    compactor = Table(spark, writer.path)
    evolved_df = batch(("h", at())).withColumn("extra", F.lit(7))
    writer.evolve(evolved_df.schema)
    writer.write(evolved_df)
    compactor.compact()
    assert collect_values(writer.read(), "extra") == [7]


def test_compacting_one_day_skips_other_days_and_later_writes_take_precedence(
    create, batch
):
    table = create(TableSpec(tags=("host",), mode=Mode.LAST_ROW))
    for seq in (1, 2):
        table.write(batch(("h", at(), seq), ("g", at(), seq), ("h", at(days=1), seq)))
    table.compact(at(), at())
    table.write(batch(("g", at(), 3)))
    table.sweep()
    assert_same_rows(
        table.read(), batch(("h", at(), 2), ("g", at(), 3), ("h", at(days=1), 2))
    )
    assert read_all_parquet_rows(table) == 5


def test_files_are_sorted_by_tags_and_have_timestamp_statistics(spark, create, batch):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    table = create(APPEND)
    table.write(
        batch(*[(host, at(second)) for second, host in itertools.product((2, 1), "ba")])
    )
    [path] = Path(table.path).rglob("*.parquet")
    rows = [(row["host"], row["ts"]) for row in pq.ParquetFile(path).read().to_pylist()]
    assert rows == sorted(rows)
    assert pq.read_metadata(path).row_group(0).column(1).statistics.max == at(2)
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_large_write_to_one_partition_is_sorted_by_multiple_tasks(spark, create):
    table = create(APPEND)
    host = F.sha2(F.col("id").cast("string"), 512).alias("host")
    table.write(
        spark.range(200_000, numPartitions=8).select(host, F.lit(at()).alias("ts"))
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 200_000
    assert max(rows_per_file) <= 100_000


def test_extreme_timestamps_round_trip(spark, create):
    table = create(APPEND)
    micros = [-(2**62), -(10**16), 0, 2**62]
    table.write(
        make_column_df(spark, "bigint", micros).selectExpr("timestamp_micros(x) AS ts")
    )
    assert (
        sorted(collect_values(table.read().selectExpr("unix_micros(ts) AS m"), "m"))
        == micros
    )


def test_write_rejects_unknown_columns(create, batch):
    with pytest.raises(ValueError, match="evolve"):
        create(APPEND).write(batch(("h", at())).withColumnRenamed("a", "surprise"))


def test_retention_removes_expired_rows_from_storage(create, batch):
    table = create(APPEND)
    table.write(
        batch(*[("h", ts) for ts in (at(days=-1), at(-0.001), at(), at(), at(days=5))])
    )
    report = collect_rows(
        enforce_retention(table, now=at(days=1)).orderBy("day").drop("table_name")
    )
    assert [tuple(row.values()) for row in report] == [
        (date(2025, 3, 8), 0, 1, None),
        (date(2025, 3, 9), 2, 1, at()),
        (date(2025, 3, 14), 1, 0, at(days=5)),
    ]
    assert read_all_parquet_rows(table) == 3
    paths_before = set(Path(table.path).rglob("*"))
    assert (
        sum(collect_values(enforce_retention(table, now=at(days=1)), "expired_rows"))
        == 0
    )
    assert set(Path(table.path).rglob("*")) == paths_before


def test_retention_lists_files_of_earlier_runs_instead_of_deleting_them(
    spark, create, batch
):
    earlier_run = create(APPEND)
    earlier_run.write(batch(("h", at(days=-3)), ("h", at())))
    table = Table(spark, earlier_run.path)
    enforce_retention(table, now=at())
    assert collect_values(table.read(), "ts") == [at()]
    assert (read_all_parquet_rows(table), len(table.unused_folders())) == (2, 1)


def test_arbitrary_table_names_are_supported(spark, tmp_path, batch):
    warehouse = Warehouse(spark, tmp_path / "tables")
    names = ["logs", "Logs", "../up", "_hidden", "a/b*", "星", "x" * 300]
    for name in names:
        warehouse.create(name, APPEND, batch().schema)
    assert sorted(table.name for table in warehouse.tables()) == sorted(names)
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]
