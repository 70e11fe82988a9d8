"""Builders for small test inputs. Columns omitted from a row default to null."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tidegauge.sources.landed import Dataset

BASE_TIME = datetime(2025, 3, 9, 12, tzinfo=UTC)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_df(spark: SparkSession, schema: Dataset | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_column_df(spark: SparkSession, data_type: str, values: list) -> DataFrame:
    """Create a DataFrame with the single column ``x``."""
    return make_df(spark, f"x {data_type}", [{"x": value} for value in values])


def land(directory: Path, dataset: Dataset, rows: list[dict]) -> str:
    """Write rows to a new Parquet file in the landing directory, as a collector would."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(dataset, rows), directory / "_draft")
    (directory / "_draft").rename(directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def topic(name: str, lines: list[str | None], first_id: int = 1) -> list[dict]:
    """Build topic records received one second apart."""
    return [
        {
            "record_id": i,
            "topic": name,
            "shipper": "host",
            "received_at": at(i),
            "raw_line": line,
        }
        for i, line in enumerate(lines, first_id)
    ]


def pushed(route: str, bodies: list[str | None], first_id: int = 1) -> list[dict]:
    """Build request records for the given bodies, received one second apart."""
    envelope = {"route": route, "sender": "host", "scrape_job": "job"}
    return [
        {
            **envelope,
            "request_id": i,
            "received_at": at(i, microseconds=1234),
            "body": body,
        }
        for i, body in enumerate(bodies, first_id)
    ]


def protocol_lines(feed: str, lines: list[str], first_id: int = 1) -> list[dict]:
    """Build line protocol records received one second apart."""
    return [
        {"line_id": i, "feed": feed, "received_at": at(i), "raw_line": line}
        for i, line in enumerate(lines, first_id)
    ]


def make_arrow_table(schema: Dataset | str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from the given rows."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else schema.schema
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
