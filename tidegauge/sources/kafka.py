"""Read Kafka topics as topic records, usable as the source of any job that consumes a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTITION_BITS = 16


def stream_topics(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream topics from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return topic_records(
        spark.readStream.format("kafka").options(**default_options | options).load()
    )


def topic_records(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to topic records. IDs increase monotonically within a partition."""
    record_id = F.shiftleft(F.col("offset"), _PARTITION_BITS) + F.col("partition")
    return messages_df.select(
        record_id.alias("record_id"),
        "topic",
        F.col("key").cast("string").alias("shipper"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("raw_line"),
    )
