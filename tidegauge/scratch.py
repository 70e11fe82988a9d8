"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import hashlib
import itertools
import re
import tempfile
import uuid
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.session import scoped_settings
from tidegauge.tables.files import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_GROUP, _SALT = "staged_group", "staged_salt"
_NUM_SALT_BUCKETS = 16


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_owned_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a unique scratch folder that the caller owns and may delete."""
    return Folder(spark, _get_scratch_root(spark)).new_subfolder(f"{prefix}-")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, prefix))


class ScratchWorkspace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Use ``materialize`` instead for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = new_owned_scratch_folder(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.delete()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back, giving Spark size statistics for join planning."""
        return _write_and_read_back(rows, f"{self._folder.path}/{next(self._numbers)}")


class StagedPartitions:
    """Context manager that stages a DataFrame in scratch storage, partitioned by a string column.

    A job that writes one table per group can then read only that group's partition instead of
    scanning the whole input for every table. Hot keys are salted with the ``salt_by`` column to
    spread them across tasks. The staged copy is deleted on exit.
    """

    def __init__(self, rows: DataFrame, partition_column: str, salt_by: str) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._copy = new_owned_scratch_folder(self._spark, f"by-{partition_column}")
        shuffle_keys = {
            _GROUP: F.sha1(partition_column),
            _SALT: F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS)),
        }
        rebalanced = (
            rows.withColumns(shuffle_keys).hint("rebalance", *shuffle_keys).drop(_SALT)
        )
        rebalanced.write.partitionBy(_GROUP).parquet(self._copy.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._copy.delete()

    def group(self, value: str) -> DataFrame:
        """Read the partition for ``value``, which must occur in the staged data."""
        partition_dir = f"{_GROUP}={hashlib.sha1(value.encode()).hexdigest()}"
        return self._spark.read.schema(self._schema).parquet(
            f"{self._copy.path}/{partition_dir}"
        )

    def all(self) -> DataFrame:
        """Read all staged partitions."""
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._copy.path, recursiveFileLookup=True)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    with scoped_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tidegauge-")).as_uri()
