"""Write and read Parquet files with a different schema per folder in a single job.

Spark's built-in writer uses one schema for all files in a job. This Python data source looks up
each folder's columns in a stored layout instead. It accesses storage through Arrow file systems.
"""

import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each supported column type to its Arrow type and the cell field that holds its values.
_TYPES = {
    "bigint": (pa.int64(), "long_value"),
    "double": (pa.float64(), "double_value"),
    "boolean": (pa.bool_(), "bool_value"),
    "string": (pa.string(), "string_value"),
}
_CELL_ROWS_SCHEMA = """path string, table_name string, ts_ns bigint, cells array<struct<
    column_name: string, role: string, data_type: string,
    long_value: bigint, double_value: double, bool_value: boolean, string_value: string>>"""

_PARTITION_COLUMNS = ("folder", "partition")
_BYTES_PER_FILE = 128 << 20
_CELLS_PER_BATCH = 1 << 18
_CONCURRENT_RENAMES = 16


def write_typed_files(df: DataFrame, location: str, layout: str) -> None:
    """Write rows to ``<location>/<folder>/<partition>``. Input should be sorted by that path.

    Rows also have ``ts``, ``ts_ns`` and ``cells``, which maps ``<role> <column_name>`` to a string
    value. ``layout`` is the URI of a Parquet dataset with one row per column of each ``folder``,
    with ``table_name``, ``column_name``, ``role``, ``data_type``, ``stored_name`` and ``place``.
    """
    df.sparkSession.dataSource.register(TypedFilesDataSource)
    df.write.format(TypedFilesDataSource.name()).mode("append").save(
        location, layout=layout
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Parse typed files, given by ``path`` and ``content``, into rows with a ``cells`` array.

    Column names, roles and types come from each file's own schema.
    """
    return files_df.select("path", "content").mapInArrow(
        _read_cell_batches, _CELL_ROWS_SCHEMA
    )


class TypedFilesDataSource(DataSource):
    """The data source used by ``write_typed_files``."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "tidegauge_typed_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        """Create a writer from the ``path`` and ``layout`` options."""
        return _TypedFilesWriter(self.options["path"], self.options["layout"])


@dataclass
class _StagedFiles(WriterCommitMessage):
    paths: list[str]


@dataclass
class _TypedFilesWriter(DataSourceArrowWriter):
    """Stages files under hidden names and renames only those from committed task attempts."""

    location: str
    layout: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        fs, root = FileSystem.from_uri(self.location)
        staged_paths = []
        for folder, table in self._files(iterator):
            fs.create_dir(f"{root}/{folder}")
            staged_paths.append(f"{root}/{folder}/_part-{uuid.uuid4().hex}.parquet")
            pq.write_table(table, staged_paths[-1], filesystem=fs)
        return _StagedFiles(staged_paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        fs, _ = FileSystem.from_uri(self.location)
        staged_paths = [path for message in messages for path in message.paths]
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    fs.move,
                    staged_paths,
                    ["/".join(x.rsplit("/_", 1)) for x in staged_paths],
                )
            )

    def _files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, pa.Table]]:
        current_folder = None
        buffer = []
        buffered_bytes = 0
        for folder, typed_batch in (
            part for batch in batches for part in self._typed_parts(batch)
        ):
            if buffer and (
                folder != current_folder or buffered_bytes >= _BYTES_PER_FILE
            ):
                yield current_folder, pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(typed_batch)
            current_folder = folder
            buffered_bytes = buffered_bytes + typed_batch.nbytes
        if buffer:
            yield current_folder, pa.Table.from_batches(buffer)

    def _typed_parts(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        fs, path = FileSystem.from_uri(self.layout)
        predicate = pc.field("folder").isin(batch["folder"].unique())
        predicate &= pc.field("data_type").isin(list(_TYPES))
        layout = pq.read_table(
            path, filesystem=fs, filters=predicate, partitioning=None
        )
        runs = pc.run_end_encode(
            pc.binary_join_element_wise(*map(batch.column, _PARTITION_COLUMNS), "/")
        )
        for start, end in pairwise([0, *runs.run_ends.to_pylist()]):
            folder, partition = (
                batch[name][start].as_py() for name in _PARTITION_COLUMNS
            )
            columns = (
                layout.filter(pc.field("folder") == folder).sort_by("place").to_pylist()
            )
            yield f"{folder}/{partition}", _typed(
                batch.slice(start, end - start), columns
            )


def _typed(batch: pa.RecordBatch, columns: list[dict]) -> pa.RecordBatch:
    fields = [pa.field("ts", pa.timestamp("us", "UTC")), pa.field("ts_ns", pa.int64())]
    arrays = [batch["ts"].cast(fields[0].type), batch["ts_ns"]]
    for column in columns:
        metadata = {name: column[name] for name in ("role", "column_name")}
        data_type, _ = _TYPES[column["data_type"]]
        fields.append(pa.field(column["stored_name"], data_type, metadata=metadata))
        raw_values = pc.map_lookup(
            batch["cells"], pa.scalar(" ".join(metadata.values())), "first"
        )
        arrays.append(raw_values.cast(data_type))
    return pa.record_batch(
        arrays, pa.schema(fields, {"table_name": columns[0]["table_name"]})
    )


def _read_cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        for path, content in zip(*file_batch.columns, strict=True):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            table_name = file.schema_arrow.metadata[b"table_name"].decode()
            for batch in file.iter_batches(_CELLS_PER_BATCH // len(file.schema) + 1):
                source_cols = [
                    pa.repeat(value, len(batch)) for value in (path, table_name)
                ]
                names = ["path", "table_name", "ts_ns", "cells"]
                yield pa.record_batch(
                    [*source_cols, batch["ts_ns"], _to_cell_arrays(batch)], names
                )


def _to_cell_arrays(batch: pa.RecordBatch) -> pa.ListArray:
    """Collect each row's non-null values into a list of cells. Each row must have at least one."""
    type_names = {arrow_type: name for name, (arrow_type, _) in _TYPES.items()}
    cell_tables = []
    for field in filter(lambda field: field.metadata, batch.schema):
        values = batch[field.name].drop_null()
        metadata = {
            name: field.metadata[name.encode()].decode()
            for name in ("column_name", "role")
        }
        metadata["data_type"] = type_names[field.type]
        cells = {name: pa.repeat(text, len(values)) for name, text in metadata.items()}
        for data_type, name in _TYPES.values():
            cells[name] = (
                values if data_type == field.type else pa.nulls(len(values), data_type)
            )
        cell_tables.append(
            pa.table({"row": pc.indices_nonzero(batch[field.name].is_valid()), **cells})
        )
    sorted_cells = (
        pa.concat_tables(cell_tables).sort_by("row").combine_chunks().to_batches()[0]
    )
    run_ends = pc.run_end_encode(sorted_cells["row"]).run_ends
    offsets = pa.concat_arrays([pa.array([0], run_ends.type), run_ends])
    return pa.ListArray.from_arrays(
        offsets, sorted_cells.drop_columns("row").to_struct_array()
    )
