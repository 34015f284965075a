"""Live topic reads through Spark's Kafka source, shaped as topic frames.

The connector jar (spark-sql-kafka) must be on the classpath; this module only
maps its columns to the topic frame: rec_offset, shard, rec_key, rec_value, rec_time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_topic_frame(kafka_rows: DataFrame) -> DataFrame:
    return kafka_rows.select(F.col("offset").alias("rec_offset"), F.col("partition").alias("shard"),
                             F.col("key").cast("string").alias("rec_key"),
                             F.col("value").cast("string").alias("rec_value"),
                             F.col("timestamp").alias("rec_time"))


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                       starting_timestamp_ms: int | None = None) -> DataFrame:
    """Subscribe to a topic. With no saved position the stream starts at ``starting``
    ('earliest' or 'latest'), or at the first offset per partition whose record
    time is at or after ``starting_timestamp_ms``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp_ms:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    else:
        reader = reader.option("startingOffsets", starting)
    return to_topic_frame(reader.load())
