"""Topic writers: records as (key, value JSON, partition) to a topic folder or a live topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.hashing import key_partition


def keyed_records(df: DataFrame, key: Column, value_cols: list[str], num_partitions: int = 4,
                  ignore_nulls: bool = True) -> DataFrame:
    """(rec_key, rec_value, partition): value as JSON of the columns; the partition is the
    producers' key hash, so topics sharing a key line up."""
    options = {} if ignore_nulls else {"ignoreNullFields": "false"}
    return df.select(key.cast("string").alias("rec_key"),
                     F.to_json(F.struct(*value_cols), options).alias("rec_value"),
                     key_partition(key.cast("string"), num_partitions).alias("partition"))


def write_topic_folder(records: DataFrame, path: str, source_path: str | None = None,
                       mode: str = "append") -> None:
    """Append records to a topic stored as a parquet folder, one sub-folder per partition.
    Writing to the folder that was read would loop, so it is refused."""
    if source_path and path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a job may not write to the topic it reads")
    records.write.mode(mode).partitionBy("partition").parquet(path)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish to a live topic with Spark's Kafka sink; write errors fail the job."""
    (records.select(F.col("rec_key").alias("key"), F.col("rec_value").alias("value"),
                    F.col("partition").cast("int").alias("partition"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
