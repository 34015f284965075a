"""Text file sources: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files (gzip is read transparently) with the file they came from."""
    return spark.read.text(path).select(F.col("value").alias("line"),
                                        F.col("_metadata.file_path").alias("file_name"))
