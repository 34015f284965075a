"""Streaming readers for tables that arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.sources.topics import KEYED_TOPIC_SCHEMA, UNKEYED_TOPIC_SCHEMA

VERSE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, arrived_at timestamp"
EVENTS_SCHEMA = ("event_id bigint, event_date string, member_id bigint, event_time timestamp, "
                 "event_kind string, device string")
MESSAGES_SCHEMA = "msg_id bigint, channel string, payload string, received_at timestamp"


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a folder, oldest first, with an explicit schema.

    A table stored as a single file is streamed from its folder with a
    file-name filter, since a stream source must be a folder.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name.endswith(".parquet") and all(
            file.endswith("/" + name) for file in spark.read.schema(schema).parquet(path).inputFiles()):
        reader, path = reader.option("pathGlobFilter", name), folder
    return reader.parquet(path)


def keyed_topic_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return parquet_stream(spark, path, KEYED_TOPIC_SCHEMA, **kw)


def metric_topic_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return parquet_stream(spark, path, UNKEYED_TOPIC_SCHEMA, **kw)


def text_lines_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Lines of text files as they arrive, stamped with their arrival (processing) time."""
    from pyspark.sql import functions as F
    reader = spark.readStream
    if kw.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", kw["max_files_per_trigger"])
    return (reader.text(path)
            .select(F.col("value").alias("line"),
                    F.current_timestamp().alias("arrived_at")))


TIME_MODES = ("event", "ingestion", "processing")


def with_time_mode(df: DataFrame, mode: str, event_col: str = "arrived_at", out_col: str = "arrived_at") -> DataFrame:
    """Choose the clock windows run on: the rows' own ``event_col`` ('event'), or the
    time rows enter the job ('ingestion' and 'processing', both the micro-batch clock
    here). Any other mode is refused rather than silently falling back."""
    from pyspark.sql import functions as F
    if mode not in TIME_MODES:
        raise ValueError(f"unknown time mode {mode!r}; expected one of {TIME_MODES}")
    if mode == "event":
        return df if event_col == out_col else df.withColumn(out_col, F.col(event_col))
    return df.withColumn(out_col, F.current_timestamp())
