"""Line readers for folders of text files. Compressed files are decompressed automatically."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.sources.landed import to_streaming_path
from tidegauge.sources.tailing import GrowingFiles
from tidegauge.streaming.runner import Pace
from tidegauge.tables.files import Folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``raw_line`` with its ``file``, using the file's mtime as ``received_at``.

    ``line_id`` orders lines by file name and then by position within the file.
    """
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("within_block"),
    )
    return spark.read.text(str(folder)).select(
        line_id.alias("line_id"), *_line_columns()
    )


def stream_lines(spark: SparkSession, folder: str, trigger: Pace) -> DataFrame:
    """Stream lines as files arrive in a folder. Like ``read_lines``, but without ``line_id``.

    Each file is read once from the beginning. Use ``follow_lines`` for files still being appended to.
    """
    lines_df = spark.readStream.options(**trigger.source_options()).text(
        to_streaming_path(spark, folder)
    )
    return lines_df.select(*_line_columns())


def follow_lines(
    spark: SparkSession, path: str, pattern: str = "*", skip_lost_files: bool = False
) -> DataFrame:
    """Tail log files, streaming each complete ``raw_line`` with its ``byte_offset``.

    ``path`` is either a log file, including its rotations, or a folder in which all files matching
    ``pattern`` are tailed. It must also be accessible from the executors. ``file`` is the path a
    line was read under, and ``received_at`` is that file's modification time.

    A line is emitted only once its trailing newline is written. Files may be renamed, or copied and
    truncated between batches. They may also be gzipped in the same folder, even before the reader
    has seen them: an archive yields its unread lines, so the first run ingests all existing
    archives. If a file is deleted while a batch needs it, or an archive is corrupt, the stream
    fails unless ``skip_lost_files`` is set.
    """
    spark.dataSource.register(GrowingFiles)
    settings = json.dumps({"pattern": pattern, "skip_lost_files": skip_lost_files})
    reader = spark.readStream.format(GrowingFiles.name()).option("settings", settings)
    lines_df = reader.load(Folder(spark, path).uri())
    return lines_df.withColumn(
        "raw_line", F.make_valid_utf8(F.col("raw_line").cast("string"))
    )


def _line_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("raw_line"),
    ]
