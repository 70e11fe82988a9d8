"""Shared fixtures. ``TEST_DATA_DIR`` is the dataset root, with one directory per scale factor."""

import os
from pathlib import Path

import duckdb
import pytest

from tidegauge.session import build_session

SCALE_FACTOR = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default=SCALE_FACTOR, help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone, since results must not depend on it."""
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(work_dir / "scratch"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(
        "tidegauge-tests", local_cores=os.cpu_count(), settings=settings
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("scale", SCALE_FACTOR)
    )


@pytest.fixture(scope="session")
def sql(data_dir):
    """Provide a function that queries the datasets with DuckDB and returns a list of dicts."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()
