"""Temporary workspace fixture for job tests."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import rows
from tidegauge.streaming.runner import await_queries
from tidegauge.tables import Warehouse


@dataclass
class JobWorkspace:
    """Source, destination and checkpoint directories that are reused across job runs."""

    spark: SparkSession
    root: Path

    @property
    def source(self) -> Path:
        return self.root / "source"

    @property
    def tables(self) -> Warehouse:
        return Warehouse(self.spark, str(self.root / "tables"))

    def land(self, dataset, records: list[dict]) -> None:
        rows.land(self.source, dataset, records)

    def load(self, job, **settings):
        return job(self.spark, str(self.source), self.tables.path, **settings)

    def start(self, job, **settings):
        return self.load(job, checkpoint=str(self.root / "checkpoint"), **settings)

    def stream(self, job, **settings):
        queries = self.start(job, **settings)
        await_queries(queries)
        return queries

    def read(self, table: str) -> DataFrame:
        return self.tables.read(table)


@pytest.fixture
def site(spark, tmp_path):
    return JobWorkspace(spark, tmp_path)
